"""Reusable row-level column expressions."""
