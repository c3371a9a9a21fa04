"""Points near each other on the globe, found through a grid.

The globe is cut into bands of latitude as high as the search radius, and each
band into cells at least as wide.  A point is looked up in the few cells that
its circle can touch; only points that share such a cell are measured.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def distance_m(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Distance in metres along the great circle of a sphere."""
    rise, turn = (F.radians(b - a) / 2 for a, b in ((lat, other_lat), (lon, other_lon)))
    half = F.sin(rise) * F.sin(rise) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * F.sin(turn) * F.sin(turn)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def _reach(lat: Column, angle: float) -> Column:
    """Degrees of longitude that a circle around a point of this latitude spans to each side; 180 around a pole."""
    slope = F.lit(math.sin(angle)) / F.greatest(F.cos(F.radians(lat)), F.lit(1e-12))
    return F.when(slope < 1, F.degrees(F.asin(F.least(slope, F.lit(1.0))))).otherwise(F.lit(180.0))


def _cells_around(band: Column, height: float, angle: float) -> Column:
    """Number of cells in a band: each as wide as a circle's reach at the band's end nearer the pole."""
    edge = F.least(F.greatest(F.abs(band * height), F.abs((band + 1) * height)), F.lit(90.0))
    return F.greatest(F.floor(F.lit(360.0) / _reach(edge, angle)), F.lit(1))


def near_together(lat: Column, lon: Column, radius_m: float) -> Column:
    """Cell of a point on a finer grid: any two points that share one are at most ``radius_m`` apart."""
    side = math.degrees(radius_m * (1 - 1e-6) / EARTH_RADIUS_M / math.sqrt(2))
    band = F.floor(lat / side)
    # Cells are widest at the edge nearer the equator.
    edge = F.least(F.abs(band * side), F.abs((band + 1) * side))
    around = F.ceil(F.lit(360.0 / side) * F.greatest(F.cos(F.radians(edge)), F.lit(1e-12)))
    return F.struct(band.alias("band"), F.floor((lon + 180) * around / 360).alias("column"))


def _dealt(points: DataFrame, others: DataFrame, radius_m: float) -> tuple[DataFrame, DataFrame]:
    """The others with their cell, and the points once for each cell that their circle can touch."""
    angle = radius_m * (1 + 1e-9) / EARTH_RADIUS_M
    height = math.degrees(angle)
    lat, lon, band = F.col("lat"), F.col("lon"), F.col("_band")
    homes = others.withColumn("_band", F.floor(F.col("other_lat") / height))
    homes = homes.withColumn("_around", _cells_around(band, height, angle))
    homes = homes.withColumn("_cell", F.pmod(F.floor((F.col("other_lon") + 180) * F.col("_around") / 360), F.col("_around"))).drop("_around")

    bands = F.sequence(F.floor((lat - height) / height), F.floor((lat + height) / height))
    asked = points.withColumn("_band", F.explode(bands)).withColumn("_around", _cells_around(band, height, angle))
    ends = [F.floor((lon + side * _reach(lat, angle) + 180) * F.col("_around") / 360) for side in (-1, 1)]
    cells = F.array_distinct(F.transform(F.sequence(*ends), lambda cell: F.pmod(cell, F.col("_around"))))
    asked = asked.withColumn("_cell", F.explode(cells)).drop("_around")
    return homes, asked


def near_pairs(points: DataFrame, others: DataFrame, radius_m: float) -> DataFrame:
    """Pairs of different tables' points at most ``radius_m`` apart, with ``metres`` between them.

    ``points`` has ``lat, lon``, and ``others`` has ``other_lat, other_lon``, all
    in degrees; their other columns stay.  Each pair comes once for each two
    rows.  Reduce both tables to different places first: a place that holds a
    million rows is then measured once.
    """
    homes, asked = _dealt(points, others, radius_m)
    metres = distance_m(*map(F.col, ("lat", "lon", "other_lat", "other_lon")))
    return asked.join(homes, ["_band", "_cell"]).drop("_band", "_cell").withColumn("metres", metres).filter(F.col("metres") <= radius_m)


def near_any(points: DataFrame, others: DataFrame, radius_m: float, by: str) -> DataFrame:
    """Others at most ``radius_m`` from any of a group's points: ``by``, their sum of ``n``, and the least ``metres``.

    Each of the others counts once for a group.  It lies in one cell, where it meets all of
    the group's points that can be near it, so pairs are summed up where they are found.
    """
    homes, asked = _dealt(points, others, radius_m)
    groups = asked.groupBy(by, "_band", "_cell").agg(F.collect_set(F.struct("lat", "lon")).alias("places"))
    lat, lon = F.col("other_lat"), F.col("other_lon")
    metres = F.array_min(F.transform("places", lambda p: distance_m(p["lat"], p["lon"], lat, lon)))
    met = groups.join(homes, ["_band", "_cell"]).select(by, "n", metres.alias("metres")).filter(F.col("metres") <= radius_m)
    return met.groupBy(by).agg(F.sum("n").alias("n"), F.min("metres").alias("metres"))
