"""Data quality checks that the feature tables must pass before training."""
