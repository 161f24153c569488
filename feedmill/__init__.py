"""Spark jobs that turn landed CSV, JSON and database feeds into validated, published tables."""

__version__ = "0.1.0"
