"""Structured Streaming jobs: the continuous load and always-current summaries."""
