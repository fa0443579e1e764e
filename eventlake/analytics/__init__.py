"""User behaviour reports computed from the lake's raw events."""
