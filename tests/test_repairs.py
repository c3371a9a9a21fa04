"""Hand-worked cases of results that are easy to get nearly right."""

import pytest
from pyspark.sql import functions as F

from strata.functions import parse_decimal_comma
from strata.operators.sketch import approx_distinct_per_group
from strata.plans import accidents, films, sql, taxi
from tests.helpers import compare_with_sql


def test_only_decimal_numbers_are_parsed(spark):
    cases = {"48,85": 48.85, " -1.5 ": -1.5, ",5": 0.5, "7": 7.0, "48.85d": None, "12f": None, "0x1p3": None, "NaN": None, "Infinity": None, "-": None, "": None, "1,2,3": None}
    rows = spark.createDataFrame(list(cases.items()), "t string, want double").select("t", parse_decimal_comma("t").alias("got")).collect()
    assert {r["t"]: r["got"] for r in rows} == cases


def test_distinct_estimates_stay_within_their_error(spark):
    rows = spark.range(120_000).select(F.when(F.col("id") < 100, "small").otherwise("large").alias("g"), (F.col("id") % 60_000).alias("v"))
    got = {r["g"]: r["n"] for r in approx_distinct_per_group(rows.union(rows), "g", "v", "n").collect()}
    assert got["small"] == 100 and abs(got["large"] - 60_000) < 0.04 * 60_000


def test_stored_takings_equal_the_query(spark, sf001, tmp_path):
    taxi.bronze_to_gold(taxi.load_trips(spark, sf001), taxi.load_zones(spark, sf001), str(tmp_path))
    for name in ("revenue_by_weekday_hour", "top_zone_routes", "zones_ranked_by_mean_tip"):
        compare_with_sql(spark.read.parquet(f"{tmp_path}/gold/{name}"), sql.statement(name), sf001)


def test_recommended_films_are_new_to_the_user(spark, sf001):
    found = films.movie_recommendations_als(spark, sf001)
    rated = films.load_ratings(spark, sf001)
    assert found.count() > 0 and found.join(rated, ["userId", "movieId"]).count() == 0


def test_every_user_with_two_times_has_a_held_out_rating(spark):
    rows = [(1, 1, 3.0, 10), (1, 2, 3.0, 20), (2, 1, 3.0, 10), (2, 2, 3.0, 10), (3, 1, 3.0, 5)]
    tagged = films.tag_recent(spark.createDataFrame(rows, "userId long, movieId long, rating double, timestamp long"))
    assert [(r["userId"], r["timestamp"]) for r in tagged.where("_test").collect()] == [(1, 20)]


@pytest.mark.parametrize("query", [accidents.four_table_crosstab, accidents.severity_by_vehicle_category])
def test_persons_are_grouped_by_hash(spark, sf001, query):
    assert "SortAggregate" not in query(spark, sf001)._jdf.queryExecution().executedPlan().toString()


def test_incomplete_accidents_are_dropped(spark, odd):
    kept = accidents.accidents_complete(spark, odd)
    needed = ["an", "mois", "jour", "hrmn", "atm", "dep"]
    whole = accidents.caract_deduplicated(spark, odd)
    assert kept.count() == whole.dropna(subset=needed).count() < whole.count()
