"""strata: turn related raw tables into clean, partitioned, queryable data with Spark.

Modules:

- ``strata.specs``: declared schemas, keys, bounds and partition columns.
- ``strata.functions``: column helpers (parsing, bounds, dates, ratios).
- ``strata.operators``: cleaning, profiling, aggregation, window, join,
  sketch and model operators over DataFrames.
- ``strata.sources``: typed readers and partitioned or single-file writers.
- ``strata.streaming``: file-stream aggregates kept current with checkpoints.
- ``strata.plans``: the jobs and analyses of each dataset.
"""
