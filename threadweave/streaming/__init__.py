"""Structured Streaming jobs that keep the realtime layer current."""
