"""Nearest-neighbour joins and embedding metrics."""
