import hashlib
import re

import pytest
from pyspark.sql import functions as F

from strata.llm.exact_dedup import drop_copies, flag_repeats, mark_copies

ROWS = [
    (5, "same  text"), (2, "same\ttext"), (9, "same text"), (1, "other"), (3, None), (4, ""), (7, " "), (8, "\n"),
    (10, "a\u00a0b"), (11, "a b"), (12, "long " * 50_000), (13, "long  " * 50_000), (14, "alone"), (14, "alone"),
]


def expected(rows):
    groups = {}
    for key, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(key)
    return sorted(
        (key, min(keys), len(keys), key == min(keys), hashlib.sha256(body.encode()).hexdigest())
        for body, keys in groups.items()
        for key in keys
    )


def test_marks_every_row_as_brute_force_does(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string")
    assert sorted(map(tuple, mark_copies(docs).collect())) == expected(ROWS)


@pytest.mark.parametrize("filters", [{"bits_per_text": 0}, {"texts_per_filter": 5}])
def test_a_full_filter_and_several_filters_change_nothing(spark, filters):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string")
    assert sorted(map(tuple, mark_copies(docs, **filters).collect())) == expected(ROWS)
    assert sorted(r["doc_id"] for r in drop_copies(docs, **filters).collect()) == sorted({e[1] for e in expected(ROWS)})


@pytest.mark.parametrize("texts_per_filter", [10_000, 2_000])
def test_few_texts_that_occur_once_are_suspected(spark, texts_per_filter):
    once = spark.range(5_000).select(F.sha2(F.col("id").cast("string"), 256).alias("sha"), F.lit(False).alias("copied"))
    twice = spark.range(500).select(F.sha2(F.concat(F.lit("c"), F.col("id") % 250), 256).alias("sha"), F.lit(True).alias("copied"))
    rows = flag_repeats(once.union(twice), texts_per_filter=texts_per_filter)
    suspects = {r["copied"]: r["count"] for r in rows.filter("suspect").groupBy("copied").count().collect()}
    assert suspects[True] == 500 and suspects[False] < 150


def test_drop_keeps_columns_with_any_name(spark):
    docs = spark.createDataFrame([(*r, "x") for r in ROWS], "doc_id long, text string, suspect string")
    kept = drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({e[1] for e in expected(ROWS)})


def test_empty_table_and_null_keys(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert mark_copies(empty).count() == 0 and drop_copies(empty).count() == 0
    docs = spark.createDataFrame([(None, "a"), (None, "b"), (4, "b")], "doc_id long, text string")
    assert {(r["doc_id"], r["kept"]) for r in mark_copies(docs).collect()} == {(None, True), (None, False), (4, True)}
    assert {(r["doc_id"], r["text"]) for r in drop_copies(docs).collect()} == {(None, "a"), (4, "b")}
