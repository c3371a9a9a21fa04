"""Grouped aggregations.

All of these are hash aggregates with a map-side partial step: a hot group
(one department holding a third of the rows) is summed inside each task
before the shuffle, so the reducer for that group only receives one partial
row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import percent_half_up


def count_by_key(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per group; a null key value forms its own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def outcome_rate_by_group(
    persons: DataFrame,
    parents: DataFrame,
    key: str,
    group: str,
    outcome: Column,
    count_name: str = "nb_usagers",
    pct_name: str = "pct_tues",
) -> DataFrame:
    """Per parent group: child rows joined to parents and the percentage meeting ``outcome``.

    The result equals grouping the inner join ``persons JOIN parents USING (key)``
    by ``group``, but the children are first reduced to one row per key
    (number of rows, number meeting the outcome).  The join then runs at
    parent grain: a key holding a third of all children becomes one row
    before it is shuffled, so the join cannot be skewed by it.
    A null outcome counts in the denominator only.
    """
    per_key = persons.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.coalesce(outcome, F.lit(False))).alias("_k"),
    )
    joined = per_key.join(parents.select(key, group), key, "inner")
    agg = joined.groupBy(group).agg(F.sum("_n").alias("_n"), F.sum("_k").alias("_k"))
    return agg.select(
        group,
        F.col("_n").cast("long").alias(count_name),
        percent_half_up("_k", "_n").alias(pct_name),
    )


def group_cardinalities(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Row count and number of groups per column, a null group counted as one."""
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_distinct(F.struct(F.col(c))).alias(f"n_{c}") for c in columns],
    )


def category_shares(df: DataFrame, category: str) -> DataFrame:
    """Count and share of the total per category value (null is a category).

    The total is a window over the grouped result, whose size is the number
    of categories, never the number of rows.
    """
    counts = count_by_key(df, [category], "n_rows")
    return counts.withColumn("share", F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy()))
