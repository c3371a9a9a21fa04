"""Writers: partitioned silver tables, single-file gold results, keyed upserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def parquet_write_partitioned(df: DataFrame, path: str, by: str) -> None:
    """Replace ``path`` with a Parquet table, one folder per value of ``by``.

    The rebalance hint lets adaptive execution cut the rows of each partition
    value into evenly sized tasks: a value holding a third of the rows is
    written by several tasks instead of one, and small values are merged, so
    neither a straggler nor a flood of tiny files appears.  A null value gets
    its own folder.
    """
    (
        df.hint("rebalance", by)
        .write.mode("overwrite")
        .partitionBy(by)
        .parquet(path)
    )


def gold_write(df: DataFrame, path: str, fmt: str = "parquet", sep: str = ";") -> None:
    """Replace ``path`` with a single-file copy of a small aggregated result.

    Only meant for gold aggregates whose size is bounded by the number of
    groups; it moves the result into one task to produce one file.
    """
    writer = df.coalesce(1).write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", True).option("sep", sep).csv(path)
    else:
        writer.format(fmt).save(path)


def upsert_by_key(target: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``target`` whose key is absent from ``changes``, plus every change row.

    A key present several times in the changes keeps all its change rows;
    every target row with that key is replaced.  Applying the same changes
    twice gives the same table.  Write the result to a new location: the
    target stays readable until the new table is complete.
    """
    kept = target.join(changes.select(*keys), list(keys), "left_anti")
    return kept.unionByName(changes.select(*target.columns))
