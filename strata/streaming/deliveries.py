"""Rides stored once each as their files arrive, although files are delivered again.

A ride that equals one seen before in every column is the same ride delivered
again.  Seen rides are remembered as keyed state for a stated time after they
arrived, counted by the clock and not by the ride's own time: no ride is late,
however old, and the state holds the rides of the last days only.  Jobs with
much state can set Spark's RocksDB state store, which keeps it off the heap.

Spark's file sink notes each finished batch in the table's own log, and the
checkpoint notes the files read and the rides remembered.  A job that stops at
any point goes on from there without losing or repeating a ride.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import month_text
from strata.plans.taxi import validity_conditions
from strata.specs import TRIPS

REMEMBERED = "7 days"


def store_deliveries(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, remembered: str = REMEMBERED) -> None:
    """Add the rides of all files not yet read under ``source_dir`` to the table in ``out_dir``.

    Valid and rejected rides lie apart (``accepted=true`` and ``accepted=false``),
    each by pickup month.
    """
    rides = spark.readStream.schema(TRIPS.schema).parquet(source_dir)
    valid = F.coalesce(reduce(and_, validity_conditions()), F.lit(False))
    arrived = rides.withColumn("_arrived", F.current_timestamp()).withWatermark("_arrived", remembered)
    once = arrived.dropDuplicatesWithinWatermark(TRIPS.columns).drop("_arrived")
    kept = once.withColumns({"accepted": valid, "pickup_month": month_text("tpep_pickup_datetime")})
    writer = kept.writeStream.format("parquet").partitionBy("accepted", "pickup_month").option("checkpointLocation", checkpoint_dir)
    writer.trigger(availableNow=True).start(out_dir).awaitTermination()


def stored_rides(spark: SparkSession, out_dir: str) -> DataFrame:
    """All stored rides, each with ``accepted``: whether it meets the validity rules."""
    schema = TRIPS.schema.add("accepted", "boolean").add("pickup_month", "string")
    return spark.read.schema(schema).parquet(out_dir).select(*TRIPS.columns, "accepted")
