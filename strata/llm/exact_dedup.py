"""Exact deduplication with a two-pass Bloom filter.

The first pass hashes every text's SHA-256 to two slots of a bit array and sets
the bits of slots that were hit more than once.  The second pass asks that
filter about each row: a text whose two bits are not both set occurs once, and
its row passes straight through.  Only the remaining rows, the copies and a few
false alarms, are shuffled and compared, by key and digest.

The filter grows with the number of texts, sixteen bits each, so the share of
false alarms stays near one in a hundred.  Executors hold it in parts of a
fixed size: beyond that many texts the digests are dealt into ranges, each with
a filter of its own, and the ranges are asked one after another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.common import BLANKS
from strata.operators.join import broadcast_lookup
from strata.workspace import stored, stored_in_turn

BITS_PER_TEXT = 16
# Texts that share a filter: 128 MB in each executor.
TEXTS_PER_FILTER = 1 << 26


def normalised(text: Column) -> Column:
    """A text with each run of blanks replaced by one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), BLANKS, " ")


def _slots(bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(F.lit(seed), "sha"), F.lit(bits)) + 1 for seed in (1, 2)]


def repeat_filter(rows: DataFrame, bits: int) -> DataFrame:
    """Bit arrays of the slots hit by more than one row, in pieces of 4 KB: ``part, bucket, bitmap``.

    ``rows`` has ``sha`` and ``part``, the range that the digest belongs to.
    """
    slots = rows.select("part", F.explode(F.array(*_slots(bits))).alias("slot"))
    repeated = slots.groupBy("part", "slot").count().filter("count > 1")
    return repeated.groupBy("part", F.bitmap_bucket_number("slot").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bitmap")
    )


def _flagged(rows: DataFrame, seen: DataFrame, bits: int) -> DataFrame:
    """Add ``suspect``: whether both slots of the digest were hit more than once."""
    out = rows
    tests = []
    for i, slot in enumerate(_slots(bits)):
        position = F.bitmap_bit_position(slot)
        byte = F.expr(f"conv(hex(substring(bitmap{i}, cast(position{i} div 8 as int) + 1, 1)), 16, 10)")
        out = out.withColumns({f"bucket{i}": F.bitmap_bucket_number(slot), f"position{i}": position}).join(
            F.broadcast(seen.select(F.col("bucket").alias(f"bucket{i}"), F.col("bitmap").alias(f"bitmap{i}"))),
            f"bucket{i}",
            "left",
        )
        tests.append(F.coalesce(F.getbit(byte.cast("long"), (F.col(f"position{i}") % 8).cast("int")) == 1, F.lit(False)))
    return out.select(*rows.columns, (tests[0] & tests[1]).alias("suspect"))


def flag_repeats(
    rows: DataFrame, bits_per_text: int = BITS_PER_TEXT, texts_per_filter: int = TEXTS_PER_FILTER
) -> DataFrame:
    """Add ``suspect`` to rows with a digest ``sha``: false only where no other row has that digest.

    No row is shuffled, only the slots of the digests are.  With several ranges
    the rows are written sorted by range within each task, so that asking one
    range reads that range's rows alone.
    """
    count = rows.count()
    parts = max(1, -(-count // texts_per_filter))
    bits = max(1, -(-count * bits_per_text // parts))
    ranged = rows.withColumn("part", F.pmod(F.xxhash64("sha"), F.lit(parts)))
    if parts > 1:
        ranged = stored(ranged.sortWithinPartitions("part"), "text-ranges")
    seen = stored(repeat_filter(ranged, bits), "repeat-filter")
    if parts == 1:
        return _flagged(ranged.drop("part"), seen, bits)
    asked = (
        _flagged(ranged.filter(F.col("part") == part).drop("part"), seen.filter(F.col("part") == part), bits)
        for part in range(parts)
    )
    return stored_in_turn(asked, "text-flags")


def _groups(suspects: DataFrame) -> DataFrame:
    """For every digest: the smallest ``id``, the number of rows, and how many of them have that id."""
    ids = suspects.groupBy("sha", "id").agg(F.count("*").alias("rows"))
    groups = ids.groupBy("sha").agg(F.min("id").alias("keep"), F.sum("rows").alias("n"), F.min_by("rows", "id").alias("twins"))
    return groups.withColumn("twins", F.coalesce("twins", "n"))


def mark_copies(docs: DataFrame, text: str = "text", key: str = "doc_id", **filters: int) -> DataFrame:
    """For every row: ``key, keep_id, group_size, kept, text_sha256``.

    Rows are copies when their normalised texts are equal; null counts as
    empty.  The smallest key of a group stays.  Rows that repeat a key within
    a group are marked alike; a null key stays only if its group has no other.
    ``filters`` are the settings of :func:`flag_repeats`.
    """
    digests = docs.select(F.col(key).alias("id"), F.sha2(normalised(F.col(text)), 256).alias("sha"))
    rows = stored(flag_repeats(stored(digests, "text-digests"), **filters), "text-suspects")
    alone = rows.filter(~F.col("suspect")).select("id", "sha", F.col("id").alias("keep"), F.lit(1).cast("long").alias("n"))
    suspects = rows.filter("suspect").select("id", "sha")
    groups = stored(suspects.groupBy("sha").agg(F.min("id").alias("keep"), F.count("*").alias("n")), "text-groups")
    return alone.unionByName(suspects.join(groups, "sha")).select(
        F.col("id").alias(key),
        F.col("keep").alias("keep_id"),
        F.col("n").alias("group_size"),
        F.col("id").eqNullSafe(F.col("keep")).alias("kept"),
        F.col("sha").alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, text: str = "text", key: str = "doc_id", **filters: int) -> DataFrame:
    """The rows of ``docs`` with one row per normalised text, that of the smallest key.

    All columns are kept, whatever their names; null texts count as empty, so
    one row of those stays.  Copies are found by key and digest.  Rows that
    occur once are never shuffled, and others only where the list of copied
    texts is too long to broadcast.  Of rows that repeat both key and text, one
    stays.  ``filters`` are the settings of :func:`flag_repeats`.
    """
    whole = docs.select(
        F.struct("*").alias("row"), F.col(key).alias("id"), F.sha2(normalised(F.col(text)), 256).alias("sha")
    )
    rows = flag_repeats(whole, **filters)
    suspects = rows.filter("suspect")
    groups = stored(_groups(suspects.select("id", "sha")), "text-groups")
    kept = broadcast_lookup(suspects, groups.drop("n"), "sha", "inner").filter(F.col("id").eqNullSafe(F.col("keep")))
    result = rows.filter(~F.col("suspect")).unionByName(kept.filter("twins = 1").select(*rows.columns))
    # Another pass over the texts, only for tables with such rows.
    if not groups.filter("twins > 1").isEmpty():
        result = result.unionByName(kept.filter("twins > 1").dropDuplicates(["sha"]).select(*rows.columns))
    return result.select("row.*")
