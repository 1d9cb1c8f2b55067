"""Data sources and storage: schemas, readers, versioned tables and the workspace layout."""
