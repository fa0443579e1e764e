"""Data quality checks for the topic, the raw lake, the published metrics and their files."""
