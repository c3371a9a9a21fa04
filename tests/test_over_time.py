"""Running counts, rating history and sessions, and streams that deliver rows twice or late."""

import random

import pytest
from pyspark.sql import functions as F

from strata.operators.window import totals_by_slice
from strata.plans import films, sql, taxi
from strata.sources import VersionWriter, newest_version
from strata.specs import RATINGS, TRIPS
from strata.streaming import deliveries, file_aggregate
from tests.helpers import compare_with_sql, duck

CASES = [(taxi, "peak_rides_per_zone"), (films, "rating_against_user_mean"), (films, "rating_history")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
def test_query_matches_sql(spark, data_root, module, name, folder):
    path = f"{data_root}/{folder}"
    compare_with_sql(getattr(module, name)(spark, path), sql.statement(name), path)


def ratings_of(spark, rows):
    return spark.createDataFrame([(1, film, float(score), at) for film, score, at in rows], RATINGS.schema)


def test_history_is_the_same_in_any_order_of_batches(spark, tmp_path):
    rng = random.Random(1)
    rows = [(rng.randint(1, 3), rng.randint(1, 5), rng.randint(1, 30)) for _ in range(60)]
    stores = []
    for order in (rows, rows[::-1]):
        store = str(tmp_path / f"history{len(stores)}")
        for at in (0, 20, 20, 40):  # one batch comes twice
            films.add_to_history(ratings_of(spark, order[at : at + 20]), store)
        stores.append(sorted(map(tuple, films.history(spark, store).collect()), key=str))
    assert stores[0] == stores[1] == sorted(map(tuple, films.with_periods(ratings_of(spark, rows)).collect()), key=str)
    latest = films.latest_ratings(ratings_of(spark, rows)).select("userId", "movieId", "rating", "timestamp")
    held = films.history(spark, store).where("valid_to is null").select("userId", "movieId", "rating", "valid_from")
    assert sorted(map(tuple, held.collect())) == sorted(map(tuple, latest.collect()))


def test_a_batch_rewrites_only_the_buckets_of_its_users(spark, tmp_path):
    store = str(tmp_path / "history")
    many = spark.createDataFrame([(user, 1, 3.0, 10) for user in range(50)], RATINGS.schema)
    films.add_to_history(many, store)
    films.add_to_history(ratings_of(spark, [(1, 4, 20)]), store)
    assert len([p for p in (tmp_path / "history" / "update=2").iterdir() if p.name.startswith("bucket=")]) == 1
    assert films.history(spark, store).count() == 51


def test_an_unfinished_batch_leaves_the_history_as_it_was(spark, tmp_path):
    store = str(tmp_path / "history")
    films.add_to_history(ratings_of(spark, [(1, 4, 20)]), store)
    broken = tmp_path / "history" / "update=2"  # without the mark of a complete version
    (broken / "bucket=0").mkdir(parents=True)
    assert [r.valid_from for r in films.history(spark, store).collect()] == [20]


def test_a_pause_of_exactly_the_limit_joins_a_session(spark):
    day = 86_400
    found = films.sessions(ratings_of(spark, [(1, 2, 0), (1, 4, day), (2, 3, 2 * day + 1), (2, 3, 2 * day + 1)]))
    assert sorted(map(tuple, found.collect())) == [(1, 0, day, 1, 3.0), (1, 2 * day + 1, 2 * day + 1, 1, 3.0)]


def test_a_late_rating_joins_two_streamed_sessions(spark, tmp_path):
    source, out, state = (str(tmp_path / name) for name in ("in", "out", "state"))
    found = []
    for rows in ([(1, 2, 0), (2, 4, 100_000)], [(3, 3, 50_000)]):
        ratings_of(spark, rows).write.mode("append").parquet(source)
        file_aggregate.keep_current(spark, source, RATINGS.schema, films.sessions, out, state)
        found.append(sorted((r.session_start, r.session_end, r.n_movies) for r in spark.read.parquet(newest_version(spark, out)).collect()))
    assert found == [[(0, 0, 1), (100_000, 100_000, 1)], [(0, 100_000, 3)]]


def test_rides_delivered_again_are_stored_once(spark, data_root, tmp_path):
    trips = spark.read.schema(TRIPS.schema).parquet(f"{data_root}/odd/trips.parquet")
    source, out, state = (str(tmp_path / name) for name in ("in", "out", "state"))
    for part in (trips.limit(500), trips.limit(500), trips):
        part.write.mode("append").parquet(source)
        deliveries.store_deliveries(spark, source, out, state)
    stored = deliveries.stored_rides(spark, out)
    assert stored.count() == trips.distinct().count()
    accepted = stored.where("accepted").drop("accepted")
    assert accepted.exceptAll(taxi.clean_trips(trips)).isEmpty() and accepted.count() == taxi.clean_trips(trips).count()


def test_similar_audiences_are_exact_and_nearly_complete(spark, data_root):
    path = f"{data_root}/sf0.01"
    wanted = {(a, b): (n, s) for a, b, n, s in duck(path).execute(sql.statement("films_with_similar_audiences")).fetchall()}
    found = {(r.movie_a, r.movie_b): (r.n_common, r.similarity) for r in films.films_with_similar_audiences(spark, path).collect()}
    assert all(found[pair] == pytest.approx(wanted[pair]) for pair in found)
    assert len(found) >= 0.9 * len(wanted) > 0


def test_a_version_writer_removes_its_own_old_versions_only(spark, tmp_path):
    store = str(tmp_path / "table")
    VersionWriter(store).write(spark.range(1))
    writer = VersionWriter(store, keep=2)
    for n in range(2, 6):
        writer.write(spark.range(n))
    assert sorted(p.name for p in (tmp_path / "table").iterdir()) == ["version=1", "version=4", "version=5"]
    assert spark.read.parquet(newest_version(spark, store)).count() == 5


def test_running_totals_cross_slices(spark):
    rows = [("a", t, 1) for t in (1, 1, 9, 10, 25)] + [("b", 30, 1)]
    df = spark.createDataFrame(rows, "k string, t long, one long")
    for earlier, wanted in ((False, [2, 2, 3, 4, 5, 1]), (True, [0, 0, 2, 3, 4, 0])):
        found = totals_by_slice(df, ["k"], "t", {"ten": F.floor(F.col("t") / 10)}, {"n": "one"}, earlier)
        assert [r.n for r in found.orderBy("k", "t").collect()] == wanted
