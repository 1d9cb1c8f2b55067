"""The customer dimension, the repayment fact table and the one-row-per-customer portfolio mart."""
