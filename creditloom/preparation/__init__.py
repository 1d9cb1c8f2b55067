"""Training data preparation from the master table: feature selection, imputation, splitting, balancing and scaling."""
