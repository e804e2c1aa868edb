"""Ferryline: migrate tables between databases with Spark and verify data integrity."""

__version__ = "0.1.0"
