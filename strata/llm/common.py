"""Helpers that several text operators share."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Space, tab, line feed, vertical tab, form feed and carriage return.
BLANKS = r"[\x20\x09-\x0D]+"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def shuffle_width(spark: SparkSession) -> int:
    """The session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def range_splits(df: DataFrame, column: str, ranges: int) -> list:
    """At most ``ranges - 1`` ascending values that cut a numeric column into about equal parts."""
    if ranges < 2:
        return []
    shares = [i / ranges for i in range(1, ranges)]
    cuts = df.agg(F.percentile_approx(column, shares, max(10_000, 20 * ranges))).first()[0]
    return sorted(set(cuts or []))


def range_number(value: Column, splits: Sequence) -> Column:
    """How many of the ascending ``splits`` are at most ``value``: a binary search; null gives 0."""
    if not splits:
        return F.lit(0)
    steps = [1 << i for i in reversed(range(len(splits).bit_length()))]
    cuts = F.array(*[F.lit(s) for s in splits])
    return F.aggregate(
        F.array(*[F.lit(s) for s in steps]),
        F.lit(0),
        lambda at, step: F.when(F.get(cuts, at + step - 1) <= value, at + step).otherwise(at),
    )
