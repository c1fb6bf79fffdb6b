"""Structured Streaming jobs: notifications are processed as they arrive."""
