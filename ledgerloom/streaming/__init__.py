"""Structured Streaming jobs: export files as they land, and the transaction stream."""
