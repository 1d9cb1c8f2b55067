"""The event lake: raw line parsing, schema validation, loading, merging and profiling."""
