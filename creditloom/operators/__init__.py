"""Domain-independent distributed operators that have no scalable built-in equivalent in Spark."""
