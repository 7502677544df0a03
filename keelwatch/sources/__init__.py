"""Readers and writers for catalog tables, files, databases and stored results."""
