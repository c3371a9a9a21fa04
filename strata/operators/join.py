"""Joins between fact tables and their parents or lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A lookup is shipped whole to every task only below this many rows; above
# it the join falls back to a shuffle join chosen by Spark.
BROADCAST_MAX_ROWS = 1_000_000


def join_child_parent(child: DataFrame, parent: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Inner equi-join with one output key column.

    Children without a parent drop out; a parent key present twice yields
    two rows per child.  Spark picks the strategy; adaptive execution splits
    a skewed key's partition at run time.
    """
    return child.join(parent, key, "inner")


def broadcast_lookup(
    fact: DataFrame,
    lookup: DataFrame,
    on,
    how: str = "left",
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Enrich a large table from a small lookup without shuffling the large side.

    The lookup is broadcast only after its row count is checked against
    ``max_rows``; a lookup that grew beyond it is joined by an ordinary
    shuffle join instead, so the broadcast never scales with the data.
    """
    n = lookup.count()
    side = F.broadcast(lookup) if n <= max_rows else lookup
    return fact.join(side, on, how)


def first_per_key(df: DataFrame, key: Sequence[str], value: str, name: str) -> DataFrame:
    """Smallest ``value`` per key: reduces a one-to-many child to one row per key."""
    return df.groupBy(*key).agg(F.min(value).alias(name))


def attach_to_small(small: DataFrame, lookup: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Add lookup columns to a frame of bounded size, such as a top-k result.

    Only the small frame's keys are broadcast, into a semi-join that narrows
    the lookup to the matching rows; the lookup itself is never shuffled or
    broadcast, whatever its size.  Rows of ``small`` without a match keep
    nulls.  ``small`` is read twice, so pass a materialized result
    (:func:`strata.workspace.materialize`).
    """
    keys = [key] if isinstance(key, str) else list(key)
    narrowed = lookup.join(F.broadcast(small.select(*keys).distinct()), keys, "left_semi")
    return small.join(narrowed, keys, "left")
