"""Document fingerprints by winnowing.

Every run of ``gram`` words is hashed, and of each ``window`` consecutive
hashes the smallest is chosen, the rightmost one on ties.  The chosen hashes
and their word positions are the fingerprint.  Two texts that share a passage
of ``gram + window - 1`` words share at least one chosen hash.

Hashes of long runs and minima of wide windows are built by doubling: each
step combines an array with itself, shifted, so the work per word grows with
the logarithm of the window.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.common import BLANKS, let, range_number, range_splits, shuffle_width

GRAM, WINDOW = 4, 16
# A text of under 2 GB has fewer words than this.
_PLACES = (1 << 30) - 1


def _spans(items: Column, width: int, join: Callable[[Column, Column], Column]) -> Column:
    """``join`` over every run of ``width`` consecutive items; of overlapping halves at the last step."""

    def widen(values: Column, have: int) -> Column:
        if have == width:
            return values
        shift = min(have, width - have)
        return let(
            values,
            lambda v: widen(
                F.zip_with(
                    F.slice(v, 1, F.greatest(F.size(v) - shift, F.lit(0))),
                    F.slice(v, shift + 1, F.greatest(F.size(v) - shift, F.lit(0))),
                    join,
                ),
                have + shift,
            ),
        )

    return widen(items, 1)


def winnow(text: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """Fingerprint of a text: ``array<struct<hash: bigint, position: int>>`` in text order.

    A text with fewer than ``gram`` words is hashed as a whole; one without
    words, or null, has an empty fingerprint.
    """
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\x0c\r"))
    hashes = let(
        F.transform(F.split(trimmed, BLANKS), lambda w: F.xxhash64(w)),
        lambda h: F.when(F.size(h) < gram, F.array(F.xxhash64(h))).otherwise(_spans(h, gram, lambda a, b: F.xxhash64(a, b))),
    )

    def chosen(grams: Column) -> Column:
        # The hash leads and the place follows backwards, so the smallest value is the rightmost minimum.
        ranked = F.transform(grams, lambda g, i: g.bitwiseAND(F.lit(~_PLACES)).bitwiseOR((F.lit(_PLACES) - i).cast("long")))
        least = let(
            ranked,
            lambda r: F.when(F.size(r) < window, F.array(F.array_min(r))).otherwise(_spans(r, window, lambda a, b: F.least(a, b))),
        )
        places = F.transform(F.array_distinct(least), lambda v: (F.lit(_PLACES) - v.bitwiseAND(F.lit(_PLACES))).cast("int"))
        return F.transform(places, lambda p: F.struct(F.get(grams, p).alias("hash"), p.alias("position")))

    nothing = F.array().cast("array<struct<hash:bigint,position:int>>")
    return F.when(F.length(trimmed) == 0, nothing).otherwise(let(hashes, chosen))


def likeness(one: Column, other: Column) -> Column:
    """Share of distinct hashes that two arrays have in common, 0 to 1; two empty ones are alike."""
    shared = F.size(F.array_intersect(one, other))
    total = F.size(F.array_union(one, other))
    return F.when(total == 0, F.lit(1.0)).otherwise(shared / total)


def with_next(docs: DataFrame, key: str, values: list[str]) -> DataFrame:
    """Pair each row with the one that follows in ascending ``key`` order; the last with the first.

    Adds ``next``, a struct of the columns ``values``.  Rows are dealt to
    ranges of the key, each with a copy of the next range's first row, so the
    table is shuffled once and no task sees more than its range.
    """
    splits = range_splits(docs, key, 4 * shuffle_width(docs.sparkSession))
    ranged = docs.withColumn("range", range_number(F.col(key), splits))
    # One row per range, at most four for each shuffle partition.
    firsts = sorted((r["range"], r["first"]) for r in ranged.groupBy("range").agg(F.min(key).alias("first")).collect())
    if not firsts:
        return ranged.withColumn("next", F.struct(*values)).drop("range")
    before = {n: firsts[i - 1][0] for i, (n, _) in enumerate(firsts)}
    numbers = range(len(splits) + 1)
    first = F.get(F.array(*[F.lit(dict(firsts).get(n)).cast(docs.schema[key].dataType) for n in numbers]), F.col("range"))
    previous = F.get(F.array(*[F.lit(before.get(n)).cast("int") for n in numbers]), F.col("range"))
    own = F.struct(F.col("range"), F.lit(0).alias("guest"))
    guest = F.struct(previous.alias("range"), F.lit(1).alias("guest"))
    dealt = ranged.withColumn("place", F.explode(F.when(F.col(key).eqNullSafe(first), F.array(own, guest)).otherwise(F.array(own))))
    order = Window.partitionBy("place.range").orderBy("place.guest", key)
    following = dealt.withColumn("next", F.lead(F.struct(*values)).over(order))
    return following.filter("place.guest = 0").drop("range", "place")


def _written(hashes: Column) -> Column:
    return F.array_join(F.transform(hashes, lambda h: F.lower(F.hex(h))), " ")


def fingerprint_edits(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Fingerprint every text and an edited copy of it, and compare both with the next text.

    The edit replaces the last half of the characters by the start of the next
    text in ascending key order.  Null texts count as empty.  ``positions`` holds
    for each hash of the fingerprint the place of its words in the text, by which
    a match can be found again.
    """
    rows = docs.select(F.col(key).alias("id"), F.coalesce(text, F.lit("")).alias("body"))
    rows = rows.withColumn("marks", winnow(F.col("body")))
    rows = rows.select("id", "body", F.col("marks.hash").alias("prints"), F.col("marks.position").alias("places"))
    rows = with_next(rows, "id", ["body", "prints"])
    half = F.floor(F.length("body") / 2).cast("int")
    edited = F.concat(F.substr("body", F.lit(1), F.length("body") - half), F.substr("next.body", F.lit(1), half))
    rows = rows.select("id", F.length("body").cast("long").alias("n_chars"), "prints", "places", F.col("next.prints").alias("following"), edited.alias("edited"))
    rows = rows.withColumn("edited_prints", winnow(F.col("edited"))["hash"])
    return rows.select(
        F.col("id").alias(key),
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        _written(F.col("prints")).alias("fingerprint"),
        _written(F.col("edited_prints")).alias("edited_fingerprint"),
        likeness(F.col("prints"), F.col("edited_prints")).alias("near_edited"),
        likeness(F.col("prints"), F.col("following")).alias("near_next"),
        F.col("places").alias("positions"),
    )
