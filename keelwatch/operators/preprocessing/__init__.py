"""Preprocessing steps that are fitted on one dataset and applied to others."""
