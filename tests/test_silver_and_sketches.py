import duckdb
import pytest
from pyspark.sql import functions as F

from strata.plans import accidents, films, sql, taxi
from strata.specs import CARACT
from tests.helpers import compare_with_sql, duck, rows_of


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "name", ["accident_silver_write", "accident_silver_pruned_read", "partition_reconcile", "accident_gold_store"]
)
def test_written_tables_match_sql(spark, data_root, name, folder):
    path = f"{data_root}/{folder}"
    compare_with_sql(getattr(accidents, name)(spark, path), sql.statement(name), path)


def test_pruned_read_scans_one_partition(spark, sf001):
    df = accidents.accident_silver_pruned_read(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "dep" in plan
    files = {r[0] for r in df.select(F.input_file_name()).distinct().collect()}
    assert files and all("dep=75" in f for f in files)


def test_silver_keeps_types_and_leading_zeros(spark, odd):
    df = accidents.accident_silver_pruned_read(spark, odd, dep="01")
    assert dict(df.dtypes)["dep"] == "string"
    assert dict(df.dtypes)["lat"] == "double"
    assert {r.dep for r in df.select("dep").distinct().collect()} <= {"01"}


def test_gold_csv_copy_has_same_rows(spark, sf001):
    stored = accidents.accident_gold_store(spark, sf001)
    root = stored.inputFiles()[0].rsplit("/severity_by_weather.parquet", 1)[0]
    csv = (
        spark.read.schema("atm int, nb_usagers bigint, pct_tues double")
        .option("header", True)
        .option("sep", ";")
        .csv(f"{root}/severity_by_weather.csv")
    )
    assert sorted(map(tuple, csv.collect()), key=str) == sorted(map(tuple, stored.collect()), key=str)
    assert len([f for f in csv.inputFiles() if f.endswith(".csv")]) == 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_persons_within_bounds(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    got = {r.dep: r.approx_persons for r in accidents.approx_persons_per_department(spark, path).collect()}
    exact = dict(
        duck(path)
        .execute(
            "SELECT c.dep, count(DISTINCT u.id_usager) FROM usagers u JOIN caract c USING (Num_Acc) "
            "WHERE u.Num_Acc IS NOT NULL GROUP BY c.dep"
        )
        .fetchall()
    )
    assert set(got) == set(exact)
    for dep, n in exact.items():
        if n <= 100:
            assert abs(got[dep] - n) <= 1
        else:
            assert abs(got[dep] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_fare_quantiles_within_rank_error(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    got = taxi.approx_fare_quantiles_by_zone(spark, path).collect()
    fares = {}
    for zone, fare in (
        duck(path)
        .execute(
            "SELECT PULocationID, fare_amount FROM trips WHERE fare_amount >= 0 AND total_amount >= 0 "
            "AND trip_distance > 0 AND tpep_dropoff_datetime > tpep_pickup_datetime "
            "AND tpep_pickup_datetime >= TIMESTAMP '2024-01-01' AND tpep_pickup_datetime < TIMESTAMP '2024-04-01'"
        )
        .fetchall()
    ):
        fares.setdefault(zone, []).append(fare)
    assert {r.PULocationID for r in got} == set(fares)
    for r in got:
        values = sorted(fares[r.PULocationID])
        n = len(values)
        assert r.n_trips == n
        for p, v in ((0.5, r.fare_p50), (0.9, r.fare_p90)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert v in values
            assert lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n + 1


def test_preview_rows_come_from_the_table(spark, odd):
    rows = rows_of(map(tuple, accidents.accident_table_preview(spark, odd).collect()))
    table = rows_of(duck(odd).execute("SELECT * FROM caract").fetchall())
    assert len(rows) == 5
    for r in rows:
        assert r in table
    assert accidents.accident_table_preview(spark, odd).columns == CARACT.columns


def test_als_recommends_ten_known_films_per_user(spark, sf001):
    recs = films.movie_recommendations_als(spark, sf001)
    assert recs.columns == ["userId", "rank", "movieId", "title", "predicted_rating"]
    per_user = recs.groupBy("userId").agg(F.count("*").alias("n"), F.countDistinct("movieId").alias("d"))
    assert per_user.where((F.col("n") > 10) | (F.col("n") != F.col("d"))).count() == 0
    n_users = duckdb.sql(f"SELECT count(DISTINCT userId) FROM '{sf001}/ratings.parquet'").fetchall()[0][0]
    assert per_user.count() == n_users


def test_als_holdout_error_is_finite(spark, sf001):
    row = films.als_holdout_rmse(spark, sf001).collect()[0]
    assert row.n_test > 0 and row.n_train > row.n_test
    assert 0 < row.n_scored <= row.n_test
    assert 0.0 < row.rmse < 5.0
