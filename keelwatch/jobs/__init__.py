"""Batch jobs that persist their results to a store and are safe to rerun."""
