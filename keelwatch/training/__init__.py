"""Model training, validation, tuning and registration."""
