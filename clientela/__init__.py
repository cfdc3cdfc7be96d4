"""Consolidate a shop's raw customer feeds into Bronze and Silver tables with PySpark."""

__version__ = "0.1.0"
