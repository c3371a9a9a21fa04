"""Jobs that bring accidents and property sales together by place: distances, clusters and street names.

An accident counts at the one position that its rows state.  Positions are
parsed and bounded as everywhere; accidents without a position, or with several
different ones, are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import parse_decimal_comma, within_bounds
from strata.operators.graph import reachable_minimum
from strata.operators.near import distance_m, near_any, near_pairs, near_together
from strata.operators.spelled import made_alike, within_edits
from strata.plans.accidents import KEY, load_raw
from strata.plans.property_sales import load_mutations
from strata.specs import CARACT, LAT_RULE, LONG_RULE
from strata.workspace import stored

NEAR_SALE_M = 500.0
CLUSTER_M, CLUSTER_LEAST = 1000.0, 3


def located_accidents(caract: DataFrame) -> DataFrame:
    """Accidents with their one position: ``Num_Acc, lat, lon``."""
    lat = within_bounds(parse_decimal_comma("lat"), LAT_RULE.lower, LAT_RULE.upper)
    lon = within_bounds(parse_decimal_comma("long"), LONG_RULE.lower, LONG_RULE.upper)
    placed = caract.where(F.col(KEY).isNotNull()).select(KEY, lat.alias("lat"), lon.alias("lon")).where("lat is not null and lon is not null")
    ends = placed.groupBy(KEY).agg(*[f(c).alias(f"{f.__name__}_{c}") for f in (F.min, F.max) for c in ("lat", "lon")])
    return ends.where("min_lat = max_lat and min_lon = max_lon").select(KEY, F.col("min_lat").alias("lat"), F.col("min_lon").alias("lon"))


def accidents_around(sales: DataFrame, accidents: DataFrame, radius_m: float = NEAR_SALE_M) -> DataFrame:
    """Per sale the accidents at most ``radius_m`` from any of its places, and the distance of the nearest.

    Sales with the same places are measured once, and so are accidents at one place.
    """
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    place = F.when(located, F.struct(F.col("latitude").alias("lat"), F.col("longitude").alias("lon")))
    sold = stored(sales.groupBy("id_mutation").agg(F.sort_array(F.collect_set(place)).alias("places")), "sale-places")
    spots = accidents.groupBy(F.col("lat").alias("other_lat"), F.col("lon").alias("other_lon")).agg(F.count(F.lit(1)).alias("n"))
    once = stored(sold.where(F.size("places") > 0).groupBy("places").agg(F.min("id_mutation").alias("first")), "different-places")
    near = near_any(once.select("first", F.inline("places")), spots, radius_m, "first")
    counted = once.join(near, "first", "left").select("places", F.coalesce("n", F.lit(0)).alias("n_accidents"), F.col("metres").alias("nearest_m"))
    return sold.join(counted, "places", "left").select("id_mutation", F.col("n_accidents").cast("long"), "nearest_m")


def accidents_near_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each property sale, the accidents within 500 metres and the distance of the nearest."""
    return accidents_around(load_mutations(spark, source_dir), located_accidents(load_raw(spark, source_dir, CARACT)))


def _linked_cells(dense: DataFrame, radius_m: float) -> DataFrame:
    """Cells whose places are linked, directly or through others: ``cell, cluster``.

    ``dense`` has ``cell, spot, lat, lon``.  A cell is named after one of its
    places, and all of its places are near each other.  Most cells are linked by
    those namesakes alone; other places are measured only between cells that are
    still apart.
    """
    one, two = (dense.where("cell = spot").select("cell", *[F.col(c).alias(f"{p}{c}") for c in ("lat", "lon")]) for p in ("", "other_"))
    met = near_pairs(one, two.withColumnRenamed("cell", "other"), radius_m).where("cell < other")
    joined = reachable_minimum(stored(met.select(F.col("cell").alias("a"), F.col("other").alias("b")), "linked-cells"))
    groups = one.join(joined.withColumnRenamed("node", "cell"), "cell", "left").withColumn("root", F.coalesce("root", "cell"))
    groups = stored(groups, "cell-groups")
    others = groups.select(*[F.col(c).alias(f"other_{c}") for c in groups.columns])
    # Each place is at most a radius away from its cell's namesake.
    apart = near_pairs(groups, others, 3 * radius_m).where("root < other_root").select("cell", "other_cell", "root", "other_root")
    places = dense.select("cell", "lat", "lon")
    pairs = apart.join(places, "cell").join(places.select(*[F.col(c).alias(f"other_{c}") for c in places.columns]), "other_cell")
    near = pairs.where(distance_m(*map(F.col, ("lat", "lon", "other_lat", "other_lon"))) <= radius_m)
    roots = reachable_minimum(stored(near.select(F.col("root").alias("a"), F.col("other_root").alias("b")).distinct(), "linked-groups"))
    named = groups.select("cell", "root").join(roots.select(F.col("node").alias("root"), F.col("root").alias("cluster")), "root", "left")
    return named.select("cell", F.coalesce("cluster", "root").alias("cluster"))


def dense_groups(accidents: DataFrame, radius_m: float = CLUSTER_M, least: int = CLUSTER_LEAST) -> DataFrame:
    """Accidents with the cluster they belong to: ``Num_Acc, lat, long, dense, cluster``.

    An accident is dense if ``least`` accidents, itself included, are near it.
    Dense ones near each other share a cluster, named after its smallest number;
    others near a dense one belong to the smallest such cluster.  Accidents at one
    place are near the same ones, so places are measured and linked, not accidents.

    Places are dealt into cells so small that all in one are near each other.  A
    cell with ``least`` accidents is dense as a whole; only places of emptier
    cells are measured, so the pairs grow with the accidents, not with their square.
    """
    spots = accidents.groupBy("lat", "lon").agg(F.min(KEY).alias("spot"), F.count(F.lit(1)).alias("n"))
    spots = stored(spots.withColumn("at", near_together(F.col("lat"), F.col("lon"), radius_m)), "accident-places")
    spots = stored(spots.join(spots.groupBy("at").agg(F.sum("n").alias("held")), "at"), "places-in-cells")
    emptier = spots.where(F.col("held") < least)
    others = spots.select(F.col("lat").alias("other_lat"), F.col("lon").alias("other_lon"), F.col("spot").alias("other"), F.col("n").alias("others"))
    pairs = stored(near_pairs(emptier.select("spot", "lat", "lon"), others, radius_m).select("spot", "other", "others"), "near-places")
    reached = pairs.groupBy("spot").agg(F.sum("others").alias("near")).where(F.col("near") >= least).select("spot")
    dense = stored(spots.where(F.col("held") >= least).unionByName(emptier.join(reached, "spot")), "dense-places")
    dense = stored(dense.join(dense.groupBy("at").agg(F.min("spot").alias("cell")), "at").select("cell", "spot", "lat", "lon"), "dense-cells")
    named = stored(dense.select("cell", "spot").join(_linked_cells(dense, radius_m), "cell").select("spot", "cluster"), "place-clusters")
    around = pairs.join(named.withColumnRenamed("spot", "other"), "other").groupBy("spot").agg(F.min("cluster").alias("smallest"))
    found = spots.join(named, "spot", "left").join(around, "spot", "left")
    found = found.select("lat", "lon", F.col("cluster").isNotNull().alias("dense"), F.coalesce("cluster", "smallest").alias("cluster"))
    return accidents.join(found, ["lat", "lon"]).select(KEY, "lat", F.col("lon").alias("long"), "dense", "cluster")


def accident_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accident black spots of any shape: groups of accidents that lie densely together."""
    return dense_groups(stored(located_accidents(load_raw(spark, source_dir, CARACT)), "located-accidents"))


def matching_streets(accidents: DataFrame, sales: DataFrame, edits: int = 2) -> DataFrame:
    """Streets of accidents with those of sales in the same department, although spelled a little differently.

    Both tables have ``dep, street, id``.  Names are made alike first; each
    pair comes with its edit distance and the accidents and sales of either street.
    """
    named = []
    for rows, count in ((accidents, "n_accidents"), (sales, "n_sales")):
        # Made alike once for each spelling and id, after copies have gone.
        spelled = rows.where("street is not null and id is not null").distinct().withColumn("street", made_alike("street"))
        counted = spelled.where("street <> ''").groupBy("dep", "street").agg(F.count_distinct("id").alias(count))
        named.append(stored(counted, "streets"))
    one, two = (streets.select(F.col("dep").alias("group"), F.col("street").alias("name")) for streets in named)
    pairs = within_edits(one, two, edits).toDF("dep", "accident_street", "sale_street", "distance")
    found = pairs.join(named[0].withColumnRenamed("street", "accident_street"), ["dep", "accident_street"])
    found = found.join(named[1].withColumnRenamed("street", "sale_street"), ["dep", "sale_street"])
    return found.select("dep", "accident_street", "sale_street", "distance", "n_accidents", "n_sales")


def streets_in_accidents_and_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streets that occur both in accidents and in property sales of a department."""
    return matching_streets(
        load_raw(spark, source_dir, CARACT).select("dep", F.col("adr").alias("street"), F.col(KEY).alias("id")),
        load_mutations(spark, source_dir).select(
            F.col("code_departement").alias("dep"), F.col("adresse_nom_voie").alias("street"), F.col("id_mutation").alias("id")
        ),
    )
