"""Portfolio management reports built on the mart."""
