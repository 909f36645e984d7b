"""Inventory analytics for fresh-food store networks, built on Apache Spark."""

__version__ = "0.1.0"
