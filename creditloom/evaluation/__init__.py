"""Evaluation of model predictions against observed outcomes."""
