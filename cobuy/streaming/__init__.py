"""Structured Streaming jobs: dump files and export rows processed as they arrive."""
