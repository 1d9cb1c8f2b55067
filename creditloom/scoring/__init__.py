"""Customer scoring with stored models, and prediction explanations."""
