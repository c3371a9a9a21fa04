import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from strata.llm import queries


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stages_narrow_the_documents(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    docs = first = queries.documents(spark, path)
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, path).checkpoint()
        assert docs.columns == first.columns
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] > counts[3] == counts[4] > counts[0] // 2
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, path)
    assert pieces.agg(F.count_distinct("doc_id")).first()[0] == docs.select("doc_id").distinct().count()


@pytest.mark.parametrize("query", [
    queries.packed_pieces, queries.encoded_documents, queries.near_copies, queries.quality_scores, queries.personal_data, queries.exact_copies,
    queries.repeated_passages, queries.token_files_read_back, queries.document_fingerprints, queries.url_verdicts,
])
def test_queries_cover_every_row(spark, data_root, query):
    path = os.path.join(data_root, "odd")
    table, key = ("pages", "page_id") if query is queries.url_verdicts else ("documents", "doc_id")
    want = spark.read.parquet(f"{path}/{table}.parquet").select(key)
    got = query(spark, path).select(key)
    if query is queries.packed_pieces:
        want, got = want.distinct(), got.distinct()
    assert want.exceptAll(got).count() == 0 and got.exceptAll(want).count() == 0


def test_counts_of_personal_data_follow_the_spans(spark, data_root):
    rows = queries.personal_data(spark, os.path.join(data_root, "sf0.01")).collect()
    for r in rows:
        kinds = [s.split(":")[0] for s in r["spans"].split(",") if s]
        assert len(kinds) == r["n_email"] + r["n_ip"] + r["n_card"] + r["n_phone"] + r["n_added"]
        assert r["n_added"] or kinds.count("email") == r["n_email"]
    assert sum(r["n_email"] for r in rows) > 5
