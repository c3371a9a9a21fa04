"""Laws of the merge, upsert and streaming jobs, on small rows built here."""

import os

import pytest
from pyspark.sql import functions as F

from strata.plans import films
from strata.sources import newest_version, parquet_write_partitioned, upsert_by_key, write_version
from strata.specs import RATINGS
from strata.streaming import file_aggregate

# Invented ratings: a re-rating, a timestamp tie, an exact copy and a single rating.
RATING_ROWS = [
    (1, 10, 3.0, 100),
    (1, 10, 4.5, 200),
    (1, 10, 2.0, 200),
    (2, 10, 5.0, 50),
    (2, 10, 5.0, 50),
    (2, 11, 1.0, 70),
    (3, 12, 0.5, 10),
]


def _ratings(spark, rows):
    return spark.createDataFrame(rows, RATINGS.schema)


def _sorted(df):
    return sorted(map(tuple, df.collect()))


def test_latest_rating_prefers_time_then_higher_rating(spark):
    got = {(r.userId, r.movieId): (r.rating, r.timestamp) for r in films.latest_ratings(_ratings(spark, RATING_ROWS)).collect()}
    assert got == {(1, 10): (4.5, 200), (2, 10): (5.0, 50), (2, 11): (1.0, 70), (3, 12): (0.5, 10)}


def test_merge_in_any_split_and_order_gives_the_same_table(spark):
    whole = _sorted(films.merge_latest(None, _ratings(spark, RATING_ROWS)))
    a, b = _ratings(spark, RATING_ROWS[::2]), _ratings(spark, RATING_ROWS[1::2])
    assert _sorted(films.merge_latest(films.merge_latest(None, a), b)) == whole
    assert _sorted(films.merge_latest(films.merge_latest(None, b), a)) == whole
    twice = films.merge_latest(films.merge_latest(None, a), a)
    assert _sorted(twice) == _sorted(films.merge_latest(None, a))


def test_stored_versions_leave_the_previous_one_readable(spark, tmp_path):
    store = str(tmp_path / "latest")
    v1 = films.store_merged(_ratings(spark, RATING_ROWS[:3]), store)
    v2 = films.store_merged(_ratings(spark, RATING_ROWS[3:]), store)
    assert spark.read.parquet(v1).count() == 1
    assert _sorted(spark.read.schema(RATINGS.schema).parquet(v2)) == _sorted(films.merge_latest(None, _ratings(spark, RATING_ROWS)))


def test_interrupted_write_leaves_the_last_version_in_place(spark, tmp_path):
    store = str(tmp_path / "table")
    assert newest_version(spark, store) is None
    good = write_version(spark.range(3), store)
    failing = spark.range(0, 100, 1, 4).select(F.when(F.col("id") < 90, F.col("id")).otherwise(F.raise_error(F.lit("stopped"))).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        write_version(failing, store)
    os.makedirs(f"{store}/version=7/_temporary")  # as left by a writer that was killed
    assert newest_version(spark, store) == good and spark.read.parquet(good).count() == 3
    later = write_version(spark.range(5), store)
    assert newest_version(spark, store) == later != good


def test_upsert_replaces_keys_and_is_idempotent(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (4, "d")], "k long, v string")
    changes = spark.createDataFrame([(2, "B"), (2, "B2"), (3, "C")], "k long, v string")
    once = upsert_by_key(target, changes, ["k"])
    assert _sorted(once) == [(1, "a"), (2, "B"), (2, "B2"), (3, "C"), (4, "d")]
    assert _sorted(upsert_by_key(once, changes, ["k"])) == _sorted(once)


def test_partitioned_write_keeps_null_folder_and_text_values(spark, tmp_path):
    df = spark.createDataFrame([(1, "01"), (2, "75"), (3, None), (4, "75")], "id long, dep string")
    path = str(tmp_path / "silver")
    parquet_write_partitioned(df, path, "dep")
    back = spark.read.schema("id long, dep string").parquet(path)
    assert _sorted(back.select("id", "dep")) == [(1, "01"), (2, "75"), (3, None), (4, "75")]
    parquet_write_partitioned(df.where(F.col("id") < 3), path, "dep")
    assert spark.read.schema("id long, dep string").parquet(path).count() == 2


def test_stream_restarts_count_each_file_once(spark, tmp_path):
    rows = _ratings(spark, RATING_ROWS)
    source, out, ckpt = (str(tmp_path / n) for n in ("in", "out", "ckpt"))
    rows.where(F.col("userId") == 1).write.parquet(source)
    file_aggregate.keep_current(spark, source, RATINGS.schema, file_aggregate.movie_rating_stats, out, ckpt)
    rows.where(F.col("userId") != 1).write.mode("append").parquet(source)
    file_aggregate.keep_current(spark, source, RATINGS.schema, file_aggregate.movie_rating_stats, out, ckpt)
    file_aggregate.keep_current(spark, source, RATINGS.schema, file_aggregate.movie_rating_stats, out, ckpt)
    got = {r.movieId: (r.n_ratings, r.rating_sum) for r in spark.read.parquet(newest_version(spark, out)).collect()}
    assert got == {10: (5, 19.5), 11: (1, 1.0), 12: (1, 0.5)}
    assert os.path.isdir(ckpt)


def test_stream_can_run_as_a_service(spark, tmp_path):
    rows = _ratings(spark, RATING_ROWS)
    source, out, ckpt = (str(tmp_path / n) for n in ("in", "out", "ckpt"))
    rows.write.parquet(source)
    query = file_aggregate.keep_current(
        spark, source, RATINGS.schema, file_aggregate.movie_rating_stats, out, ckpt, every="1 second"
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    got = {r.movieId: r.n_ratings for r in spark.read.parquet(newest_version(spark, out)).collect()}
    assert got == {10: 5, 11: 1, 12: 1}
