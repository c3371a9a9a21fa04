import random

from pyspark.sql import functions as F

from strata.llm import quality
from strata.llm.quality import CUT, keep_good, learn, score


def documents(count):
    """Invented texts: plain words are good, shouted or repeated ones bad."""
    rng = random.Random(5)
    rows = []
    for key in range(count):
        words = ["".join(rng.choices("abcdefghij", k=rng.randrange(2, 8))) for _ in range(rng.randrange(30, 200))]
        bad = key % 4 == 0
        rows.append((key, " ".join(w.upper() + "!!" for w in words) if bad and key % 8 else " ".join(words[:1] * 90 if bad else words), int(not bad)))
    return rows


def test_held_out_documents_are_told_apart(spark):
    rows = documents(400)
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, ""), (902, "x" * 300_000), (None, "a b")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, q) for k, _, q in rows] + [(901, None), (None, 1)], "doc_id long, quality int")
    ranking = learn(docs, labels.filter("doc_id % 3 > 0 or doc_id is null"))
    scores = {r["doc_id"]: r["score"] for r in score(docs, ranking).collect()}
    assert len(scores) == 404 and all(0 <= s <= 1 for s in scores.values())
    held = [(scores[k] >= CUT) == (q == 1) for k, _, q in rows if k % 3 == 0]
    assert sum(held) > 0.97 * len(held)
    kept = keep_good(docs.withColumn("score", F.lit("own")), ranking)
    assert kept.columns == ["doc_id", "text", "score"]
    assert {r["doc_id"] for r in kept.collect()} == {k for k, s in scores.items() if s >= CUT}


def test_every_labelled_document_is_learned_from(spark):
    rows = documents(300)
    docs = spark.createDataFrame([(k, t) for k, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(k, q) for k, _, q in rows], "doc_id long, quality int")
    ranking = learn(docs, labels, block=60)
    raw = sorted(float(quality.features(t) @ ranking.weights) for _, t, _ in rows)
    assert abs(ranking.threshold - (raw[74] + raw[75]) / 2) < 1e-5
    scores = {r["doc_id"]: r["score"] for r in score(docs, ranking).collect()}
    assert sum((scores[k] >= CUT) == (q == 1) for k, _, q in rows) > 290


def test_without_labels_all_are_good(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    ranking = learn(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert keep_good(docs, ranking).count() == 2
    assert score(docs.limit(0), ranking).count() == 0
