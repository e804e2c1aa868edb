"""Test data and plain single-machine models to compare the jobs with."""
