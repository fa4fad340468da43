"""Onefold: clean, deduplicate and migrate customer and sales data with Apache Spark."""

__version__ = "0.1.0"
