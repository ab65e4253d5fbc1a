"""Column-level building blocks: text handling, casts and time helpers."""
