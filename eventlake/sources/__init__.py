"""Data sources and sinks: topics, message directories and lake tables."""
