"""Jobs and reports, one package per domain.

Each module provides functions that take DataFrames or input and output locations, plus queries with the signature
`(spark, data_dir)` that run on the tables in a data directory. Queries that need to write use a new directory
under `spark.checkpoint.dir`. A `.sql` file implements the query of the same name in DuckDB, as a cross-check.
"""
