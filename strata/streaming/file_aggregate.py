"""Aggregates kept current while files keep arriving in a folder.

A job reads the folder as a file stream with the table's declared schema,
aggregates, and writes the complete result as a new version after each
micro-batch; readers take the newest complete one (``newest_version``).
The checkpoint records which files were processed and holds the running
aggregate state, so a job that stops and restarts from the same checkpoint
counts every file exactly once.  No watermark is set: late rows are added
to their own group whenever they arrive.  The state holds one row per group,
so groups must come from a bounded domain (zones, days, films).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from strata.functions import date_from_parts, exact_money
from strata.sources import VersionWriter


def keep_current(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    aggregate: Callable[[DataFrame], DataFrame],
    store: str,
    checkpoint_dir: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    every: str | None = None,
    keep: int = 5,
) -> StreamingQuery | None:
    """Process every file not yet seen under ``source_dir`` and replace the result table in ``store``.

    Without ``every``, runs until the files present at start are processed
    (``availableNow``) and returns, so it can be scheduled repeatedly.  With
    ``every`` (such as ``"1 minute"``), it keeps running as a service that
    checks for new files at that interval, and the running query is returned.
    Of the results that it writes, the newest ``keep`` stay.
    """
    stream = spark.readStream.schema(schema).format(fmt).options(**(options or {})).load(source_dir)
    result = aggregate(stream)

    versions = VersionWriter(store, keep)

    def rewrite(batch: DataFrame, batch_id: int) -> None:
        versions.write(batch)

    writer = (
        result.writeStream.outputMode("complete")
        .foreachBatch(rewrite)
        .option("checkpointLocation", checkpoint_dir)
    )
    if every:
        return writer.trigger(processingTime=every).start()
    writer.trigger(availableNow=True).start().awaitTermination()
    return None


def zone_totals(rides: DataFrame) -> DataFrame:
    """Rides and exact takings per pickup zone, copies and voided rides included."""
    return rides.groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.sum(exact_money("total_amount")).cast("decimal(18,2)").alias("takings"),
    )


def daily_accident_counts(accidents: DataFrame) -> DataFrame:
    """Accidents per calendar day (null day for missing or impossible dates); keyless rows skipped."""
    return (
        accidents.where(F.col("Num_Acc").isNotNull())
        .select(date_from_parts("an", "mois", "jour").alias("accident_date"))
        .groupBy("accident_date")
        .agg(F.count(F.lit(1)).alias("n_accidents"))
    )


def movie_rating_stats(ratings: DataFrame) -> DataFrame:
    """Ratings, rating sum and mean per film, every arriving row counted."""
    agg = ratings.groupBy("movieId").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("rating_sum")
    )
    return agg.select("movieId", "n_ratings", "rating_sum", (F.col("rating_sum") / F.col("n_ratings")).alias("mean_rating"))
