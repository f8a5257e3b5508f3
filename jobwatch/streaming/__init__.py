"""Structured Streaming jobs over landed live-state captures."""
