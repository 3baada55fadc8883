"""Build a validated star schema from a numbered JSON feed of comics with Spark."""

__version__ = "0.1.0"
