"""Structured Streaming jobs: the live feeds, windows, state and recovery."""
