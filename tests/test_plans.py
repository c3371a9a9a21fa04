"""Plan shapes that matter at scale: no Python evaluation, narrow scans, bounded broadcasts, early limits."""

import pytest
from strata.operators.join import broadcast_lookup
from strata.plans import accidents, films, property_sales, taxi


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


BATCH_QUERIES = [
    (accidents, "severity_by_weather"),
    (accidents, "accidents_by_weekday_hour"),
    (accidents, "department_ranking"),
    (accidents, "four_table_crosstab"),
    (accidents, "null_counts_per_column"),
    (accidents, "accident_worst_outcome"),
    (accidents, "approx_persons_per_department"),
    (taxi, "top_zone_routes"),
    (taxi, "fare_anomalies"),
    (taxi, "trips_with_zones"),
    (taxi, "trip_duration_bands"),
    (property_sales, "communes_ranked_by_price"),
    (films, "genre_popularity"),
    (films, "movies_ranked_within_genre"),
]


@pytest.mark.parametrize("module,name", BATCH_QUERIES, ids=[n for _, n in BATCH_QUERIES])
def test_no_python_evaluation(spark, sf001, module, name):
    plan = executed(getattr(module, name)(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_person_scan_reads_only_needed_columns(spark, sf001):
    plan = formatted(accidents.severity_by_weather(spark, sf001))
    assert "ReadSchema: struct<Num_Acc:bigint,id_usager:string,grav:int>" in plan
    assert "PushedFilters: [IsNotNull(Num_Acc)]" in plan


def test_validity_filters_reach_the_scan(spark, sf001):
    plan = formatted(taxi.trips_invalid_filtered(spark, sf001))
    for pushed in (
        "GreaterThanOrEqual(fare_amount,0.0)",
        "GreaterThan(trip_distance,0.0)",
        "GreaterThanOrEqual(tpep_pickup_datetime,2024-01-01T00:00)",
        "LessThan(tpep_pickup_datetime,2024-04-01T00:00)",
    ):
        assert pushed in plan


def test_zone_lookup_is_broadcast(spark, sf001):
    assert "BroadcastHashJoin" in executed(taxi.trips_with_zones(spark, sf001))


def test_oversized_lookup_is_not_forced_to_broadcast(spark, sf001):
    trips = taxi.load_trips(spark, sf001).select("PULocationID")
    zones = taxi.pickup_zone_lookup(taxi.load_zones(spark, sf001))
    hinted = broadcast_lookup(trips, zones, "PULocationID", max_rows=10**6)
    unhinted = broadcast_lookup(trips, zones, "PULocationID", max_rows=10)
    assert "broadcast" in optimized(hinted).lower()
    assert "strategy=broadcast" not in optimized(unhinted).lower() and "broadcast" not in optimized(unhinted).lower()


@pytest.mark.parametrize(
    "module,name",
    [(films, "movies_ranked_within_genre"), (property_sales, "communes_ranked_by_price"), (accidents, "department_monthly_top3")],
)
def test_ranked_top_k_is_limited_before_the_shuffle(spark, sf001, module, name):
    df = getattr(module, name)(spark, sf001)
    assert "WindowGroupLimit" in df._jdf.queryExecution().sparkPlan().toString()


def test_outcome_rate_joins_at_accident_grain(spark, sf001):
    plan = optimized(accidents.severity_by_weather(spark, sf001))
    join_at = plan.index("Join Inner")
    assert "Aggregate [Num_Acc" in plan[join_at:]


def test_top_routes_attach_names_without_touching_rides(spark, sf001):
    plan = formatted(taxi.top_zone_routes(spark, sf001))
    assert "trips.parquet" not in plan
    assert "LeftSemi" in plan
