"""Feature groups derived from the mart, the store that serves them, and their statistics."""
