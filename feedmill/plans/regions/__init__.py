"""Flat exports, data quality checks and trends built from nested regional epidemic statistics."""
