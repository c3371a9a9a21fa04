"""Readers and writers of raw, silver and gold tables."""

from strata.sources.files import (
    csv_scan_typed,
    dataset_load,
    parquet_scan_layouts,
    parquet_scan_multi,
    read_table,
    silver_scan_pruned,
)
from strata.sources.sinks import gold_write, parquet_write_partitioned, upsert_by_key
from strata.sources.versions import VersionWriter, newest_parts, newest_version, write_update, write_version

__all__ = [
    "VersionWriter",
    "csv_scan_typed",
    "dataset_load",
    "gold_write",
    "newest_parts",
    "newest_version",
    "parquet_scan_layouts",
    "parquet_scan_multi",
    "parquet_write_partitioned",
    "read_table",
    "silver_scan_pruned",
    "upsert_by_key",
    "write_update",
    "write_version",
]
