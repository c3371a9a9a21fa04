"""Ranking, running and trailing window operators.

Ranks that are filtered (``rank <= k``) are planned by Spark with a
``WindowGroupLimit`` before the shuffle, so each task forwards only its own
top candidates per partition key.  Unpartitioned windows gather their input
in one task, so they are only applied to already aggregated results whose
size is the number of groups (departments, zones, days, months).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.workspace import stored


def dense_rank_by(
    df: DataFrame,
    order: Sequence[Column],
    within: Sequence[str] = (),
    name: str = "rang",
    top: int | None = None,
) -> DataFrame:
    """Dense rank (ties share a rank, no gaps), optionally per partition and cut at ``top``."""
    w = Window.partitionBy(*within).orderBy(*order)
    out = df.withColumn(name, F.dense_rank().over(w))
    if top is not None:
        out = out.where(F.col(name) <= top)
    return out


def running_total(
    df: DataFrame, order: Sequence[Column], value: str, name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Cumulative sum of ``value`` up to and including each row."""
    w = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn(name, F.sum(value).over(w))


def totals_by_slice(
    df: DataFrame, by: Sequence[str], order: str, slices: Mapping[str, Column], totals: Mapping[str, str], earlier_only: bool = False
) -> DataFrame:
    """Running sums within groups of any size: each ``name: value`` of ``totals`` adds one.

    A group's rows are cut into slices that follow ``order``, such as its days.
    Running sums are taken within each slice, and what the slices before it sum
    to is carried in from a table with one row per group and slice; so the
    largest group is spread over as many tasks as it has slices.  Rows of equal
    ``order`` count for each other, or with ``earlier_only``, for which ``order``
    must be an integer, not.
    """
    rows = stored(df.withColumns(dict(slices)), "slices")  # read for the sums of slices and again for those within
    keys, names = [*by, *slices], [f"_{name}" for name in totals]
    sums = rows.groupBy(*keys).agg(*[F.sum(value).alias(n) for n, value in zip(names, totals.values())])
    before = Window.partitionBy(*by).orderBy(*slices).rowsBetween(Window.unboundedPreceding, -1)
    carried = sums.select(*keys, *[F.coalesce(F.sum(n).over(before), F.lit(0)).alias(n) for n in names])
    within = Window.partitionBy(*keys).orderBy(order).rangeBetween(Window.unboundedPreceding, -1 if earlier_only else 0)
    running = rows.withColumns({name: F.coalesce(F.sum(value).over(within), F.lit(0)) for name, value in totals.items()})
    joined = running.join(carried, keys)
    return joined.withColumns({name: F.col(name) + F.col(n) for name, n in zip(totals, names)}).drop(*names, *slices)


def moving_average(
    df: DataFrame, order: Sequence[Column], value: str, n: int, name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Mean of ``value`` over the row and up to ``n - 1`` preceding rows."""
    w = Window.partitionBy(*by).orderBy(*order).rowsBetween(1 - n, 0)
    return df.withColumn(name, F.avg(value).over(w))


def previous_value(df: DataFrame, order: Sequence[Column], value: str, by: Sequence[str] = ()) -> Column:
    """Value of the row before in ``order`` (null for the first row)."""
    return F.lag(value).over(Window.partitionBy(*by).orderBy(*order))


def top_n(df: DataFrame, order: Sequence[Column], n: int, position: str = "position") -> DataFrame:
    """First ``n`` rows in a fully determined order, numbered from 1.

    Spark plans sort-then-limit as a ``TakeOrderedAndProject``: every task
    keeps its own best ``n`` rows and only those reach the final merge.
    """
    limited = df.orderBy(*order).limit(n)
    return limited.withColumn(position, F.row_number().over(Window.orderBy(*order))).select(
        position, *df.columns
    )
