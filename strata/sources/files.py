"""Readers: typed delimited text, Parquet tables, pruned silver scans."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from strata.specs import TableSpec


# Marks an absent field while a line is read; no text holds this character.
_NO_TEXT = "\uffff"


def read_table(spark: SparkSession, folder: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read the Parquet table ``{folder}/{name}.parquet``."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def csv_scan_typed(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType,
    sep: str = ";",
    header: bool = True,
    encoding: str = "UTF-8",
    quoted: bool = False,
) -> DataFrame:
    """Read delimited text with a declared schema, binding fields by position.

    No inference pass runs over the data.  A field that does not parse as its
    declared type becomes null (permissive mode); a short line gets nulls
    for its missing fields.  Compression is picked from the file extension.
    An empty field is null, and two quotes alone are empty text.  With
    ``quoted``, fields in quotes may hold line breaks and doubled quotes; such
    files are not split.
    """
    if isinstance(paths, str):
        paths = [paths]
    reader = spark.read
    if quoted:
        reader = reader.option("multiLine", True).option("escape", '"')
    return (
        reader.schema(schema)
        .option("sep", sep)
        .option("header", header)
        .option("encoding", encoding)
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", True)
        .option("nullValue", _NO_TEXT)
        .csv(list(paths))
    )


def dataset_load(
    spark: SparkSession,
    paths: Mapping[str, str | Sequence[str]],
    specs: Mapping[str, TableSpec],
    sep: str = ";",
    encoding: str = "UTF-8",
) -> dict[str, DataFrame]:
    """Load several related delimited tables, each with its registered schema."""
    return {
        name: csv_scan_typed(spark, p, specs[name].schema, sep=sep, encoding=encoding)
        for name, p in paths.items()
    }


def parquet_scan_multi(spark: SparkSession, paths: Sequence[str], schema: StructType) -> DataFrame:
    """Read many Parquet files of one schema (for example one per month) as one table."""
    return spark.read.schema(schema).parquet(*paths)


def parquet_scan_layouts(spark: SparkSession, paths: Sequence[str], schema: StructType) -> DataFrame:
    """Read Parquet files whose column types, order or capitals differ as one table with the given schema.

    Paths of one layout are read together.  A value that does not fit its
    declared type raises an error.
    """
    layouts: dict[str, list[str]] = {}
    for path in paths:
        layouts.setdefault(spark.read.parquet(path).schema.json(), []).append(path)
    tables = []
    for same in layouts.values():
        table = spark.read.parquet(*same)
        names = {name.lower(): name for name in table.columns}
        tables.append(table.select(*[table[names[f.name.lower()]].cast(f.dataType).alias(f.name) for f in schema]))
    return reduce(DataFrame.unionByName, tables)


def silver_scan_pruned(spark: SparkSession, path: str, schema: StructType, predicate: Column) -> DataFrame:
    """Re-read a partitioned silver table with its schema, keeping rows matching ``predicate``.

    With the schema declared, partition values keep their text form (``01``
    stays ``01``) and a predicate on the partition column lists only the
    matching folders.  Columns come back in the schema's order, partition
    column included.
    """
    df = spark.read.schema(schema).parquet(path).where(predicate)
    return df.select(*[f"`{c}`" for c in schema.fieldNames()])
