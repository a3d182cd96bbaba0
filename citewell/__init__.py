"""Daily recommendations, catalog counts and citation analytics for scholarly works, on Spark."""

__version__ = "0.1.0"
