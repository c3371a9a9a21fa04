"""Jobs and analyses per dataset: accidents, taxi rides, property sales, film ratings.

Each module's table-level functions take ``(spark, source_dir)`` where
``source_dir`` holds the raw Parquet tables, and return a lazy DataFrame.
SQL files beside the modules state the same results for DuckDB over the
raw tables; the tests compare both.
"""
