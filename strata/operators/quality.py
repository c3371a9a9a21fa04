"""Profiling and data-quality audits.

Each audit is a single aggregate per table (one scan, partial aggregation
before the shuffle) and returns a small DataFrame; only file headers are collected.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.specs import RangeRule


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows per table, copies and null keys included."""
    return union_all(
        [
            df.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(name).alias("table_name"), "n_rows"
            )
            for name, df in tables.items()
        ]
    )


def _copies(df: DataFrame) -> DataFrame:
    """One row per distinct row with its number of copies."""
    return df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_copies"))


def duplicate_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, distinct rows and surplus copies per table (three copies count as two)."""
    frames = []
    for name, df in tables.items():
        frames.append(
            _copies(df)
            .agg(
                F.sum("_copies").cast("long").alias("n_rows"),
                F.count(F.lit(1)).alias("n_distinct"),
            )
            .select(
                F.lit(name).alias("table_name"),
                F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
                "n_distinct",
                (F.coalesce("n_rows", F.lit(0)) - F.col("n_distinct")).alias("n_duplicates"),
            )
        )
    return union_all(frames)


def cleaning_audit(tables: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Rows before and after deduplication plus null-key removal, with the split of removals."""
    frames = []
    for name, df in tables.items():
        agg = _copies(df).agg(
            F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("rows_before"),
            F.count(F.lit(1)).alias("n_distinct"),
            F.count_if(F.col(key).isNull()).alias("removed_null_key"),
        )
        frames.append(
            agg.select(
                F.lit(name).alias("table_name"),
                "rows_before",
                (F.col("n_distinct") - F.col("removed_null_key")).alias("rows_after"),
                (F.col("rows_before") - F.col("n_distinct") + F.col("removed_null_key")).alias(
                    "rows_removed"
                ),
                (F.col("rows_before") - F.col("n_distinct")).alias("removed_duplicates"),
                "removed_null_key",
            )
        )
    return union_all(frames)


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Nulls per column in one pass; NaN, empty text and sentinel codes are values."""
    counts = df.agg(
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"c{i}") for i, c in enumerate(df.columns)]
    )
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("n_null"))
                for i, c in enumerate(df.columns)
            ]
        )
    ).alias("s")
    return counts.select(stacked).select(
        F.lit(table_name).alias("table_name"), "s.column_name", "s.n_null"
    )


def describe_numeric(measures: Mapping[str, tuple[DataFrame, Column]]) -> DataFrame:
    """Count, mean, sample standard deviation, min and max per named measure."""
    frames = []
    for name, (df, c) in measures.items():
        v = c.cast("double")
        frames.append(
            df.agg(
                F.count(v).alias("n"),
                F.avg(v).alias("mean"),
                F.stddev_samp(v).alias("stddev"),
                F.min(v).alias("min_value"),
                F.max(v).alias("max_value"),
            ).select(F.lit(name).alias("measure"), "n", "mean", "stddev", "min_value", "max_value")
        )
    return union_all(frames)


def range_audit(checks: Sequence[tuple[DataFrame, RangeRule]]) -> DataFrame:
    """Per rule, values below, inside and above the inclusive bounds, and nulls."""
    frames = []
    for df, rule in checks:
        c = F.col(f"`{rule.column}`").cast("double")
        frames.append(
            df.agg(
                F.count_if(c < rule.lower).alias("n_below"),
                F.count_if(c.between(rule.lower, rule.upper)).alias("n_inside"),
                F.count_if(c > rule.upper).alias("n_above"),
                F.count_if(c.isNull()).alias("n_null"),
            ).select(
                F.lit(rule.column).alias("column_name"),
                F.lit(float(rule.lower)).alias("lower"),
                F.lit(float(rule.upper)).alias("upper"),
                "n_below",
                "n_inside",
                "n_above",
                "n_null",
            )
        )
    return union_all(frames)


def partition_reconcile(source: DataFrame, written: DataFrame, by: str) -> DataFrame:
    """Rows per partition value on both sides, matched null-safely, with an equality flag."""
    s = source.groupBy(by).agg(F.count(F.lit(1)).alias("n_source"))
    w = written.groupBy(by).agg(F.count(F.lit(1)).alias("n_written")).withColumnRenamed(by, "_w")
    joined = s.join(w, s[by].eqNullSafe(w["_w"]), "full_outer")
    return joined.select(
        F.when(s[by].isNotNull(), s[by]).otherwise(w["_w"]).alias(by),
        F.coalesce("n_source", F.lit(0)).alias("n_source"),
        F.coalesce("n_written", F.lit(0)).alias("n_written"),
        (F.coalesce("n_source", F.lit(0)) == F.coalesce("n_written", F.lit(0))).alias("equal"),
    )


def first_lines(spark: SparkSession, path: str) -> DataFrame:
    """The first line of every file that ``path`` names: ``file, line``; empty files have none.

    All files are read in one job, each up to the end of its first split.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("place"),  # ascends within a split
        F.col("value").alias("line"),
    )
    return lines.where("start = 0").groupBy("file").agg(F.min_by("line", "place").alias("line"))


def header_conformance(
    spark: SparkSession, files: Mapping[str, str], declared: Mapping[str, Sequence[str]], sep: str = ";"
) -> DataFrame:
    """Compare each file's header with the declared column names, position by position.

    A path may name one file or a folder of them.  However many files there are,
    their headers are read and compared in one distributed job.
    """
    headers = union_all([first_lines(spark, path).withColumn("table_name", F.lit(name)) for name, path in files.items()])
    names = F.split(F.rtrim("line", F.lit("\r")), re.escape(sep))
    found = headers.select("table_name", F.posexplode(names).alias("at", "header_name"))
    wanted = spark.createDataFrame(
        [(name, at + 1, column) for name in files for at, column in enumerate(declared[name])],
        "table_name string, position int, declared_name string",
    )
    joined = wanted.join(found.withColumn("position", F.col("at") + 1), ["table_name", "position"], "full_outer")
    matches = F.coalesce(F.trim("declared_name") == F.trim("header_name"), F.lit(False))
    return joined.select("table_name", "position", "declared_name", "header_name", matches.alias("matches"))


def encoding_audit(spark: SparkSession, files: Mapping[str, str]) -> DataFrame:
    """Per file, lines of plain ASCII, other valid UTF-8, and invalid UTF-8.

    The text source keeps each line's raw bytes, so validity is checked on
    the bytes as delivered; a valid line is ASCII exactly when it has as many
    bytes as characters.
    """
    frames = []
    for name, path in files.items():
        v = F.col("value")
        valid = F.is_valid_utf8(v)
        ascii_only = valid & (F.octet_length(v) == F.length(v))
        frames.append(
            spark.read.text(path)
            .agg(
                F.count(F.lit(1)).alias("n_lines"),
                F.count_if(ascii_only).alias("n_ascii"),
                F.count_if(valid & ~ascii_only).alias("n_utf8"),
                F.count_if(~valid).alias("n_invalid"),
            )
            .select(F.lit(name).alias("file_name"), "n_lines", "n_ascii", "n_utf8", "n_invalid")
        )
    return union_all(frames)


def link_audit(child: DataFrame, parent: DataFrame, keys: Sequence[str], child_name: str, parent_name: str) -> DataFrame:
    """One row: child rows, those with no and with several parent rows, and parent rows without a child.

    Both sides are reduced to one count per key before they meet.  A row with
    a null among its keys matches nothing.
    """
    children = child.groupBy(*keys).agg(F.count(F.lit(1)).alias("_children"))
    parents = parent.groupBy(*keys).agg(F.count(F.lit(1)).alias("_parents"))
    n, of = F.coalesce("_children", F.lit(0)), F.coalesce("_parents", F.lit(0))
    total = lambda value, where: F.coalesce(F.sum(F.when(where, value)), F.lit(0))
    return children.join(parents, list(keys), "full_outer").agg(
        F.lit(child_name).alias("child"),
        F.lit(parent_name).alias("parent"),
        total(n, F.lit(True)).alias("n_rows"),
        total(n, of == 0).alias("n_orphans"),
        total(n, of > 1).alias("n_repeated"),
        total(of, n == 0).alias("n_childless"),
    )
