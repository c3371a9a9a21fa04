import os

import pytest
from pyspark.sql import functions as F

from strata.workspace import fresh_dir, materialize, shared_root, stored, stored_in_turn, temporary_tables


def folder_of(df) -> str:
    return os.path.dirname(df.inputFiles()[0].removeprefix("file://"))


def test_fresh_dirs_are_distinct_and_under_the_shared_root(spark):
    root = shared_root(spark)
    a, b = fresh_dir(spark, "job"), fresh_dir(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)
    assert spark.sparkContext.getCheckpointDir()


def test_materialize_keeps_rows_and_cuts_lineage(spark):
    df = spark.range(10).withColumn("sq", F.col("id") * F.col("id")).orderBy(F.col("id").desc()).limit(3)
    kept = materialize(df)
    assert sorted(tuple(r) for r in kept.collect()) == [(7, 49), (8, 64), (9, 81)]
    assert "Range" not in kept._jdf.queryExecution().optimizedPlan().toString()


def test_temporary_tables_go_and_others_stay(spark):
    before = stored(spark.range(3), "before")
    with temporary_tables(spark):
        outer = folder_of(stored(spark.range(4), "outer"))
        with pytest.raises(ZeroDivisionError), temporary_tables(spark):
            inner = folder_of(stored(spark.range(5), "inner"))
            1 / 0
        assert os.path.exists(outer) and not os.path.exists(inner)
    assert not os.path.exists(outer)
    assert before.count() == 3 and stored(spark.range(6), "after").count() == 6


def test_parts_are_stored_as_one_table(spark):
    with temporary_tables(spark):
        rows = stored_in_turn((spark.range(i, i + 2) for i in (0, 2, 4)), "parts")
        assert sorted(r[0] for r in rows.collect()) == [0, 1, 2, 3, 4, 5]
