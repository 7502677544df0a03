"""Drift detection: compare current values against a baseline for many models and features in one query plan."""
