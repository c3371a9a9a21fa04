"""Allow and block rules for URLs, matched by a sort-merge range join.

A rule names a host and the start of a path and covers all subdomains.  Written
as reversed host labels, a slash and the path, a rule's text is the prefix of
every address it fits, so the rule is an interval in sorted order.  Intervals
of prefixes either nest or lie apart.  A sweep over the sorted interval ends
keeps a stack of the rules that are open; the addresses are sorted among those
ends, and each takes the rule on top of the stack at its place.

An address is looked up once for each domain above it that a rule could name,
since a rule of a parent domain fits it too; the longest rule found wins.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.common import shuffle_width
from strata.workspace import stored

LONGEST = ("length(rule)", "length(rule_host)", "rule", "verdict")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3)).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\.", -1))


def _key(labels: Column, path: Column) -> Column:
    """A host holds no slash, so the first one ends it."""
    return F.concat(F.array_join(labels, "."), F.lit("/"), path).cast("binary")


def open_rules(rules: DataFrame) -> DataFrame:
    """Sorted interval ends with the innermost rule open after each: ``at, top``.

    The stack's height is a running sum, and its top is the rule opened last at
    that height.  Both are found within ranges of the sorted ends; the height
    and the open rules are carried from range to range.
    """
    named = rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict")).select(
        _key(_labels(F.col("host")), F.col("path")).alias("first"),
        F.struct(F.concat("host", "path").alias("rule"), F.col("host").alias("rule_host"), "verdict").alias("rule"),
    )
    ends = named.select(
        F.explode(
            F.array(
                F.struct(F.col("first").alias("at"), F.lit(1).alias("step"), F.col("rule").alias("opened")),
                # No UTF-8 text holds the byte FF: it closes the interval after all that start with the prefix.
                F.struct(
                    F.concat("first", F.unhex(F.lit("FF"))).alias("at"),
                    F.lit(-1).alias("step"),
                    F.when(F.lit(False), F.col("rule")).alias("opened"),
                ),
            )
        ).alias("end")
    ).select("end.*")
    placed = ends.repartitionByRange(shuffle_width(rules.sparkSession), "at")
    placed = stored(placed.withColumn("part", F.spark_partition_id()), "url-rule-ends")

    earlier = (Window.unboundedPreceding, -1)
    rises = placed.groupBy("part").agg(F.sum("step").alias("rise"))
    below = F.coalesce(F.sum("rise").over(Window.orderBy("part").rowsBetween(*earlier)), F.lit(0))
    climb = F.sum("step").over(Window.partitionBy("part").orderBy("at"))
    high = placed.withColumn("climb", climb).join(F.broadcast(rises.select("part", below.alias("below"))), "part")
    high = high.select("part", "at", "opened", (F.col("below") + F.col("climb")).alias("height"))

    left_open = high.groupBy("part", "height").agg(F.max_by("opened", F.when(F.col("opened").isNotNull(), F.col("at"))).alias("opened"))
    carried = F.last("opened", ignorenulls=True).over(Window.partitionBy("height").orderBy("part").rowsBetween(*earlier))
    top = F.last("opened", ignorenulls=True).over(Window.partitionBy("part", "height").orderBy("at"))
    return (
        high.withColumn("top", top)
        .join(left_open.select("part", "height", carried.alias("carried")), ["part", "height"])
        .select("at", F.when(F.col("height") > 0, F.coalesce("top", "carried")).alias("top"))
    )


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", key: str = "page_id", default: str = "allow") -> DataFrame:
    """For every row of ``pages``: ``key, host, path, rule, verdict``.

    ``rules`` has ``host, path, verdict``.  The longest fitting rule decides,
    and ``default`` where none fits.  Rows with equal keys or URLs are judged
    one by one; a null URL has an empty host and path.
    """
    host, path = url_parts(F.col(url))
    rows = pages.select(F.col(key).alias("key"), host.alias("host"), path.alias("path"))
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "url-parts")
    # No rule looks at more labels of a host, or more of a path, than the longest one has.
    depth, reach = rules.agg(F.max(F.size(_labels(F.col("host")))), F.max(F.length("path"))).first()
    labels = F.slice(_labels(F.col("host")), 1, max(depth or 0, 1))
    start = F.substring("path", 1, reach or 0)
    asked = rows.select(
        "row",
        F.explode(F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: _key(F.slice(labels, 1, n), start))).alias("at"),
    )
    ends = stored(open_rules(rules), "url-rules")
    events = ends.select("at", F.lit(-1).cast("long").alias("row"), F.struct("top").alias("mark")).unionByName(
        asked.select("at", "row"), allowMissingColumns=True
    )
    # The row number takes part in the order, so a URL that fills many ranges is split among them.
    placed = events.repartitionByRange(shuffle_width(pages.sparkSession), "at", "row")
    placed = stored(placed.withColumn("part", F.spark_partition_id()), "url-sweep")

    order = Window.partitionBy("part").orderBy("at", "row")
    left_open = placed.filter("mark is not null").groupBy("part").agg(F.max_by("mark", "at").alias("mark"))
    parts = placed.select("part").distinct().join(left_open, "part", "left")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select("part", F.last("mark", ignorenulls=True).over(before).alias("carried"))
    found = (
        placed.withColumn("open", F.last("mark", ignorenulls=True).over(order))
        .filter("row >= 0")
        .join(F.broadcast(carried), "part")
        .select("row", F.coalesce("open", "carried")["top"].alias("top"))
        .filter("top is not null")
        .select("row", "top.*")
    )
    best = found.groupBy("row").agg(F.max(F.struct(*[F.expr(e) for e in LONGEST])).alias("best"))
    return rows.join(best, "row", "left").select(
        F.col("key").alias(key),
        "host",
        "path",
        F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )
