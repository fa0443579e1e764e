"""Structured Streaming jobs: the landing job and live tables updated directly from the topic."""
