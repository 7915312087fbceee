"""Structured Streaming jobs: landing broker messages, loading lake files, keeping live state."""
