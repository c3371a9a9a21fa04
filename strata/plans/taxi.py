"""Taxi-ride jobs: validity filters, zone enrichment, takings, routes, trends and fare checks.

``trips`` holds one row per metered ride (no ride id) and ``zones`` is a
fixed lookup of pickup and drop-off zones.  The study covers pickups from
January to March 2024.  Identical rows are copies of one ride; analyses that
count rides first keep one copy of each.  Validity filters run before
deduplication: they look at one row at a time, so the order does not change
the result, and filtering first shrinks what is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.functions import band, duration_minutes, exact_money, month_text, safe_ratio, weekday_label
from strata.operators import aggregate, clean, ml, sketch, window
from strata.operators.join import attach_to_small, broadcast_lookup
from strata.sources import (
    gold_write,
    newest_parts,
    parquet_scan_layouts,
    parquet_scan_multi,
    read_table,
    write_update,
    write_version,
)
from strata.specs import TRIPS, ZONES
from strata.workspace import fresh_dir, materialize, stored

# Study window of pickups, as wall-clock times without time zone: [start, end).
STUDY_START = "2024-01-01 00:00:00"
STUDY_END = "2024-04-01 00:00:00"

# Defaults for rides without a meter record.
METER_DEFAULTS = {
    "passenger_count": 1,
    "RatecodeID": 1,
    "store_and_fwd_flag": "N",
    "congestion_surcharge": 0.0,
    "Airport_fee": 0.0,
}

# Duration bands in minutes: lower edges inclusive; negative durations are invalid.
DURATION_EDGES = (0.0, 5.0, 15.0, 30.0, 60.0)
DURATION_LABELS = ("0-5", "5-15", "15-30", "30-60", "60+")

CARD = 1


def load_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, TRIPS.name, TRIPS.schema)


def load_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, ZONES.name, ZONES.schema)


def in_study_window(ts: str = "tpep_pickup_datetime") -> Column:
    start = F.lit(STUDY_START).cast("timestamp_ntz")
    end = F.lit(STUDY_END).cast("timestamp_ntz")
    return (F.col(ts) >= start) & (F.col(ts) < end)


def validity_conditions() -> list[Column]:
    """Non-negative amounts, a real distance, drop-off after pickup, pickup in the study window."""
    return [
        F.col("fare_amount") >= 0,
        F.col("total_amount") >= 0,
        F.col("trip_distance") > 0,
        F.col("tpep_dropoff_datetime") > F.col("tpep_pickup_datetime"),
        in_study_window(),
    ]


def valid_trips(trips: DataFrame) -> DataFrame:
    """Rides passing every validity rule; nulls elsewhere never drop a ride."""
    return clean.keep_valid(trips, *validity_conditions())


def clean_trips(trips: DataFrame) -> DataFrame:
    """Valid rides with one copy of each identical row."""
    return clean.drop_exact_duplicates(valid_trips(trips))


def trips_invalid_filtered(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rides kept by the validity rules, copies kept as they are."""
    return valid_trips(load_trips(spark, source_dir))


def trips_fill_missing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every ride, with usable defaults where the meter record is missing."""
    return clean.fill_missing(load_trips(spark, source_dir), METER_DEFAULTS)


def trip_duration_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ride duration in minutes and its band, one row per ride."""
    trips = load_trips(spark, source_dir).select(
        "tpep_pickup_datetime",
        "PULocationID",
        duration_minutes("tpep_pickup_datetime", "tpep_dropoff_datetime").alias("duration_min"),
    )
    return trips.withColumn(
        "band", band("duration_min", DURATION_EDGES, DURATION_LABELS, below="invalid")
    )


def pickup_zone_lookup(zones: DataFrame) -> DataFrame:
    return zones.select(
        F.col("LocationID").alias("PULocationID"),
        F.col("Borough").alias("pu_borough"),
        F.col("Zone").alias("pu_zone"),
    )


def trips_with_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every ride with its pickup zone's borough and name; the lookup is broadcast."""
    trips = load_trips(spark, source_dir).select("tpep_pickup_datetime", "PULocationID", "total_amount")
    zones = pickup_zone_lookup(load_zones(spark, source_dir))
    return broadcast_lookup(trips, zones, "PULocationID", "left").select(
        "tpep_pickup_datetime", "PULocationID", "total_amount", "pu_borough", "pu_zone"
    )


def busiest_routes(rides: DataFrame, zones: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest pickup-to-drop-off pairs, ranked, with both zone names.

    Counting is a partial aggregate; the ``k`` winners are computed once and
    kept, then joined to the lookup, so the name join never touches the rides.
    """
    counts = aggregate.count_by_key(rides, ["PULocationID", "DOLocationID"], "n_trips")
    order = [F.col("n_trips").desc(), F.col("PULocationID").asc(), F.col("DOLocationID").asc()]
    top = materialize(window.top_n(counts, order, k, "rank"))
    names = zones.select("LocationID", "Zone")
    pu = names.select(F.col("LocationID").alias("PULocationID"), F.col("Zone").alias("pu_zone"))
    do = names.select(F.col("LocationID").alias("DOLocationID"), F.col("Zone").alias("do_zone"))
    out = attach_to_small(attach_to_small(top, pu, "PULocationID"), do, "DOLocationID")
    return out.select(
        F.col("rank").cast("int"), "PULocationID", "DOLocationID", "pu_zone", "do_zone", "n_trips"
    ).orderBy("rank")


def top_zone_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten busiest zone pairs among valid, distinct rides."""
    rides = clean_trips(load_trips(spark, source_dir))
    return busiest_routes(rides, load_zones(spark, source_dir))


def weekday_hour_revenue(rides: DataFrame, *by: str) -> DataFrame:
    """Rides and exact takings per weekday and hour of pickup, and per further columns."""
    slots = rides.select(
        *by,
        weekday_label("tpep_pickup_datetime").alias("weekday"),
        F.hour("tpep_pickup_datetime").alias("hour"),
        exact_money("total_amount").alias("amount"),
    )
    return slots.groupBy(*by, "weekday", "hour").agg(
        F.count(F.lit(1)).alias("n_trips"), F.sum("amount").cast("decimal(18,2)").alias("revenue")
    )


def revenue_by_weekday_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Takings per weekday and hour of distinct rides picked up in the study window."""
    rides = clean.drop_exact_duplicates(load_trips(spark, source_dir).where(in_study_window()))
    return weekday_hour_revenue(rides)


def zone_tip_ranking(rides: DataFrame, zones: DataFrame) -> DataFrame:
    """Card-paid rides per pickup zone, their mean tip and a dense rank by it.

    The mean is an exact decimal total (ten decimal places) divided by the
    ride count, so two zones with equal means tie whatever order their rows
    were summed in.  The rank window runs over one row per zone.
    """
    per_zone = (
        rides.where(F.col("payment_type") == CARD)
        .groupBy("PULocationID")
        .agg(F.count(F.lit(1)).alias("n_trips"), F.sum(F.col("tip_amount").cast("decimal(38,10)")).alias("_tips"))
        .select("PULocationID", "n_trips", (F.col("_tips").cast("double") / F.col("n_trips")).alias("mean_tip"))
    )
    ranked = window.dense_rank_by(per_zone, [F.col("mean_tip").desc()], name="rang")
    names = zones.select(F.col("LocationID").alias("PULocationID"), "Zone")
    return ranked.join(names, "PULocationID", "left").select(
        "PULocationID", "Zone", "n_trips", "mean_tip", F.col("rang").cast("int")
    )


def zones_ranked_by_mean_tip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pickup zones ranked by mean tip on card-paid rides."""
    rides = clean_trips(load_trips(spark, source_dir))
    return zone_tip_ranking(rides, load_zones(spark, source_dir))


def monthly_summary(rides: DataFrame) -> DataFrame:
    """Rides and exact takings per pickup month."""
    return (
        rides.select(
            month_text("tpep_pickup_datetime").alias("pickup_month"),
            exact_money("total_amount").alias("amount"),
        )
        .groupBy("pickup_month")
        .agg(F.count(F.lit(1)).alias("n_trips"), F.sum("amount").cast("decimal(18,2)").alias("revenue"))
    )


def trips_monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly rides, takings and mean fare, with the change in rides from the month before."""
    rides = clean_trips(load_trips(spark, source_dir))
    months = (
        rides.select(
            month_text("tpep_pickup_datetime").alias("pickup_month"),
            exact_money("total_amount").alias("amount"),
            "fare_amount",
        )
        .groupBy("pickup_month")
        .agg(
            F.count(F.lit(1)).alias("n_trips"),
            F.sum("amount").cast("decimal(18,2)").alias("revenue"),
            F.avg("fare_amount").alias("mean_fare"),
        )
    )
    prev = window.previous_value(months, [F.col("pickup_month")], "n_trips")
    return months.withColumn("n_trips_change", F.col("n_trips") - prev)


def daily_trips_moving_average(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rides per pickup date with a trailing seven-row mean."""
    rides = clean_trips(load_trips(spark, source_dir))
    days = aggregate.count_by_key(
        rides.select(F.to_date("tpep_pickup_datetime").alias("pickup_date")), ["pickup_date"], "n_trips"
    )
    return window.moving_average(days, [F.col("pickup_date")], "n_trips", 7, "avg_7")


def fare_per_mile_by_pickup_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean fare per mile of valid distinct rides per pickup zone.

    Valid rides have a positive distance, so the per-ride ratio is always defined.
    """
    rides = clean_trips(load_trips(spark, source_dir))
    per_ride = rides.select("PULocationID", safe_ratio("fare_amount", "trip_distance").alias("fare_per_mile"))
    return per_ride.groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("n_trips"), F.avg("fare_per_mile").alias("mean_fare_per_mile")
    )

def trips_by_payment_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid distinct rides per payment type: rides, exact takings and mean tip share of the fare.

    The tip share of a ride is its tip over its fare, null for rides with no fare.
    """
    rides = clean_trips(load_trips(spark, source_dir))
    return rides.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.sum(exact_money("total_amount")).cast("decimal(18,2)").alias("revenue"),
        F.avg(safe_ratio("tip_amount", "fare_amount")).alias("mean_tip_share"),
    )

def fare_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rides whose fare lies outside the 1.5-interquartile fences of their pickup zone.

    Quartiles are exact and computed per zone from one count per distinct
    fare; they are joined back to the rides at zone grain.
    """
    rides = clean.drop_exact_duplicates(load_trips(spark, source_dir)).select(
        "PULocationID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "fare_amount"
    )
    rides = stored(rides, "distinct-fares")  # read for the quartiles and again for the fences
    quartiles = sketch.exact_percentiles_per_group(
        rides, "PULocationID", "fare_amount", [0.25, 0.75], ["q1", "q3"]
    )
    joined = rides.join(quartiles, "PULocationID", "inner")
    iqr = F.col("q3") - F.col("q1")
    return joined.where(
        (F.col("fare_amount") < F.col("q1") - 1.5 * iqr) | (F.col("fare_amount") > F.col("q3") + 1.5 * iqr)
    ).select("PULocationID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "fare_amount", "q1", "q3")


def most_at_once(rides: DataFrame) -> DataFrame:
    """The most rides of each pickup zone under way at one moment, and when that was first reached.

    A ride adds one at its pickup and takes one away at its drop-off.  The sums
    of each zone's changes are swept in order of time, hour by hour, so neither
    a busy zone nor a ride of several days has to be held in one task.
    """
    changes = rides.select(
        "PULocationID",
        F.explode(
            F.array(
                F.struct(F.col("tpep_pickup_datetime").alias("moment"), F.lit(1).alias("change")),
                F.struct(F.col("tpep_dropoff_datetime").alias("moment"), F.lit(-1).alias("change")),
            )
        ).alias("event"),
    ).groupBy("PULocationID", "event.moment").agg(F.sum("event.change").alias("change"))
    hours = {"day": F.to_date("moment"), "hour": F.hour("moment")}
    under_way = window.totals_by_slice(changes, ["PULocationID"], "moment", hours, {"rides": "change"})
    peaks = under_way.groupBy("PULocationID", "rides").agg(F.min("moment").alias("first"))
    return peaks.groupBy("PULocationID").agg(F.max("rides").alias("peak_rides"), F.max_by("first", "rides").alias("peak_start"))


def peak_rides_per_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """The greatest number of valid distinct rides from each zone under way at once."""
    return most_at_once(clean_trips(load_trips(spark, source_dir)))


def trips_per_vendor_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid distinct rides and exact takings per meter vendor and pickup month."""
    rides = clean_trips(load_trips(spark, source_dir))
    return rides.groupBy("VendorID", month_text("tpep_pickup_datetime").alias("pickup_month")).agg(
        F.count(F.lit(1)).alias("n_trips"), F.sum(exact_money("total_amount")).cast("decimal(18,2)").alias("revenue")
    )


def approx_fare_quantiles_by_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile fare per pickup zone, exact ride counts."""
    rides = valid_trips(load_trips(spark, source_dir))
    return sketch.approx_quantiles_per_group(
        rides, "PULocationID", "fare_amount", [0.5, 0.9], ["fare_p50", "fare_p90"], count_name="n_trips"
    )


def tip_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least-squares fit of the tip on distance and fare over card-paid valid rides; model saved."""
    rides = clean_trips(load_trips(spark, source_dir)).where(F.col("payment_type") == CARD)
    features, label = ["trip_distance", "fare_amount"], "tip_amount"
    rows = stored(rides.select(*features, label), "tip-training")  # read for the fit and again for its summary
    return ml.fit_least_squares(rows, features, label, fresh_dir(spark, "tip-model"), ["coef_distance", "coef_fare"])


def monthly_load(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read monthly ride files as one table and summarise rides and takings per month."""
    rides = parquet_scan_multi(spark, paths, TRIPS.schema).select(*TRIPS.columns)
    out = monthly_summary(rides)
    return out.withColumnRenamed("revenue", "total_amount_sum")


def changed_layout_load(spark: SparkSession, paths: list[str]) -> DataFrame:
    """All rides of monthly files whose column names differ in capitals, or whose types or order changed."""
    return parquet_scan_layouts(spark, paths, TRIPS.schema)


def _stored_months(spark: SparkSession, store: str, schema: StructType | str) -> DataFrame:
    """The newest version of every month of a table stored by pickup month."""
    paths = newest_parts(spark, store, "pickup_month").values()
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


TAKINGS = "weekday string, hour int, n_trips long, revenue decimal(18,2)"


def _takings(trips: DataFrame, *by: str) -> DataFrame:
    """Takings per weekday and hour of the rides as delivered.

    Voided rides are no valid rides, but their negative amounts belong in the takings.
    """
    return weekday_hour_revenue(clean.drop_exact_duplicates(trips.where(in_study_window())), *by)


def _store_gold(spark: SparkSession, zones: DataFrame, out_dir: str) -> DataFrame:
    """Store the three analyses of all stored months; returns the rides."""
    kept = _stored_months(spark, f"{out_dir}/silver/trips", TRIPS.schema)
    takings = _stored_months(spark, f"{out_dir}/silver/takings", TAKINGS).groupBy("weekday", "hour").agg(
        F.sum("n_trips").alias("n_trips"), F.sum("revenue").cast("decimal(18,2)").alias("revenue")
    )
    gold_write(takings, f"{out_dir}/gold/revenue_by_weekday_hour")
    gold_write(busiest_routes(kept, zones), f"{out_dir}/gold/top_zone_routes")
    gold_write(zone_tip_ranking(kept, zones), f"{out_dir}/gold/zones_ranked_by_mean_tip")
    return kept


def bronze_to_gold(trips: DataFrame, zones: DataFrame, out_dir: str) -> DataFrame:
    """The taxi job: clean rides, store silver by pickup month, store the three analyses.

    Returns rides and takings per pickup month of the silver table.
    """
    month = month_text("tpep_pickup_datetime").alias("pickup_month")
    write_version(clean_trips(trips).select("*", month), f"{out_dir}/silver/trips", "pickup_month")
    write_version(_takings(trips.select("*", month), "pickup_month"), f"{out_dir}/silver/takings", "pickup_month")
    return monthly_summary(_store_gold(trips.sparkSession, zones, out_dir))


def refresh_month(corrected: DataFrame, zones: DataFrame, month: str, out_dir: str) -> DataFrame:
    """Replace one month (``YYYY-MM``) of the stored rides and bring the analyses up to date.

    ``corrected`` are the rides delivered for it.  Only that month is cleaned and
    written; its old version can be read until the new one is complete.  Returns
    rides and takings per pickup month before and after; a month absent from
    either counts as 0.
    """
    spark = corrected.sparkSession
    before = materialize(monthly_summary(_stored_months(spark, f"{out_dir}/silver/trips", TRIPS.schema)))
    corrected = corrected.where(month_text("tpep_pickup_datetime") == month)
    write_update(clean_trips(corrected), f"{out_dir}/silver/trips", "pickup_month", month)
    write_update(_takings(corrected), f"{out_dir}/silver/takings", "pickup_month", month)
    kept = _store_gold(spark, zones, out_dir)
    before = before.select("pickup_month", F.col("n_trips").alias("n_trips_before"), F.col("revenue").alias("revenue_before"))
    both = before.join(monthly_summary(kept), "pickup_month", "full_outer")
    counts = {c: F.coalesce(c, F.lit(0)).cast("long") for c in ("n_trips_before", "n_trips")}
    sums = {c: F.coalesce(c, F.lit(0)).cast("decimal(18,2)") for c in ("revenue_before", "revenue")}
    return both.withColumns(counts | sums).select("pickup_month", "n_trips_before", "revenue_before", "n_trips", "revenue")


def taxi_bronze_to_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the taxi job into a fresh folder of the session's shared storage."""
    return bronze_to_gold(
        load_trips(spark, source_dir), load_zones(spark, source_dir), fresh_dir(spark, "taxi")
    )
