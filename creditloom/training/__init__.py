"""Training and experiment tracking for the logistic baseline and the boosted trees."""
