"""An event lake on Spark: publish, ingest, aggregate and analyse user events."""

__version__ = "0.1.0"
