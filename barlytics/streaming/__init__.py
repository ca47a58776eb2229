"""Structured Streaming jobs over the tick and signal feeds."""
