"""Exposes each library result as a `query(spark, data_dir)` function over a directory of raw Parquet extracts.

No existing lake is required. Queries that write data use a temporary lake under `spark.checkpoint.dir`,
which lasts for the lifetime of the application. A module's companion `<module>_sql.py` implements the same
queries independently in DuckDB SQL, and the tests compare each query against that reference.
"""
