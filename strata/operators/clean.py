"""Cleaning: deduplication, keyless rows, locale-formatted numbers, range bounds.

Cleaning never drops a row for an out-of-range value: the value becomes null
and the row stays, so that counts joined from other tables keep their
denominators.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import parse_decimal_comma, within_bounds
from strata.specs import RangeRule, TableSpec


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """Keep one copy of rows equal in every column (nulls equal to nulls).

    Spark plans this as a hash aggregate over all columns with a map-side
    partial step, so a row repeated millions of times collapses before the
    shuffle instead of piling onto one reducer.
    """
    return df.dropDuplicates()


def drop_null_keys(df: DataFrame, key: str) -> DataFrame:
    """Drop rows whose join key is null."""
    return df.where(F.col(key).isNotNull())


def deduplicate_keyed(df: DataFrame, key: str | None) -> DataFrame:
    """Distinct rows with a non-null key.

    The key filter is applied first; it commutes with deduplication and lets
    the scan skip null keys before anything is shuffled.
    """
    if key is not None:
        df = drop_null_keys(df, key)
    return drop_exact_duplicates(df)


def parse_decimal_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace decimal-comma text columns by doubles (unreadable text gives null)."""
    return df.withColumns({c: parse_decimal_comma(c) for c in columns})


def apply_bounds(df: DataFrame, rules: Iterable[RangeRule]) -> DataFrame:
    """Null every value outside its inclusive bounds; each column on its own."""
    return df.withColumns({r.column: within_bounds(r.column, r.lower, r.upper) for r in rules})


def clean_table(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Silver form of a raw table: distinct keyed rows, parsed and bounded.

    Deduplication compares the values as read, before parsing, so two rows
    that only become equal after parsing both stay.
    """
    out = deduplicate_keyed(df, spec.key)
    out = parse_decimal_columns(out, spec.decimal_comma)
    return apply_bounds(out, spec.rules)


def fill_missing(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace nulls of the listed columns by their defaults; other values unchanged."""
    return df.withColumns(
        {c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType)) for c, v in defaults.items()}
    )


def drop_missing(df: DataFrame, required: Iterable[str]) -> DataFrame:
    """Drop rows missing any required value."""
    return df.na.drop(how="any", subset=list(required))


def keep_valid(df: DataFrame, *conditions: Column) -> DataFrame:
    """Keep rows meeting every condition; a null condition counts as false.

    The conditions are passed to the filter as they are, so comparisons of
    a column with a constant reach the Parquet scan as pushed filters.
    """
    out = df
    for c in conditions:
        out = out.where(c)
    return out
