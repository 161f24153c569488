"""Readers for Parquet tables, landed files and databases. File schemas are declared, never inferred."""
