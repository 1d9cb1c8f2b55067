"""Scheduler entry points for the data, feature and model layers and the end-to-end pipeline."""
