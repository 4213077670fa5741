"""Structured Streaming jobs: streamed validation, windowed quality, running counts, landing, refresh."""
