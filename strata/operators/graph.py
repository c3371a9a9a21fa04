"""Connected components of a graph given as links between integer nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.workspace import materialize


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """Smallest node that each linked node reaches: ``node, root``, for all nodes but the roots.

    ``links`` has the columns ``a`` and ``b``.  Each round first hangs a
    node's larger neighbours below its smallest one, then does the same with
    its smaller neighbours, until every component is a star.  Rounds grow with
    the logarithm of a component's size; a node's neighbours are reduced to
    their minimum before any shuffle.
    """
    now = links.filter("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    now = materialize(now)
    state = _state(now)
    while True:
        both = now.unionByName(now.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least")).withColumn("least", F.least("node", "least"))
        larger = both.join(least, "node").filter("root > node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        larger = materialize(larger.distinct())
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node").filter("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        now = materialize(smaller.unionByName(least.select("node", F.col("least").alias("root"))).distinct())
        before, state = state, _state(now)
        if state == before:
            return now


def reachable_minimum(links: DataFrame) -> DataFrame:
    """Smallest node that each linked node reaches: ``node, root``, roots included.

    ``links`` has ``a`` and ``b``.  Rounds grow with the logarithm of a
    component's size, also for long chains.
    """
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return nodes.join(components(links), "node", "left").select("node", F.coalesce("root", "node").alias("root"))
