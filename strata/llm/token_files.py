"""Token-id files with patched frame-of-reference blocks.

Ids are stored in blocks.  A block keeps its smallest id and, for every id, the
difference to it in as many bits as all but a few of them need; the few that
need more are listed with their places as exceptions.  An index holds the byte
at which each block starts, so any stretch of ids can be decoded alone.

Rows of blocks, documents and indexes are written by Spark as Parquet files, so
a lost task leaves no half-written file and any store will do.  Files, and the
rows in them, follow the ascending order of the documents' keys.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.common import range_number, range_splits, shuffle_width
from strata.llm.tokens import ID, load_encoder, shared_vocabulary

BLOCK = 1024
# Share of a block's ids that fit its bit width; a row is closed at this many ids.
FITTING, ROW_IDS = 0.97, 1 << 17
_HEAD = struct.Struct("<IIBI")


def encode_block(ids: np.ndarray) -> bytes:
    """One block: count, smallest id, bit width, number of exceptions, packed bits, places and differences."""
    least = int(ids.min())
    over = (ids - least).astype(ID)
    width = int(np.partition(over, int(FITTING * (len(over) - 1)))[int(FITTING * (len(over) - 1))]).bit_length()
    places = np.flatnonzero(over >> np.uint32(width)) if width < 32 else np.zeros(0, np.int64)
    bits = np.unpackbits(over.view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :width]
    packed = np.packbits(bits, bitorder="little").tobytes()
    return _HEAD.pack(len(ids), least, width, len(places)) + packed + places.astype(ID).tobytes() + over[places].tobytes()


def decode_block(data: bytes, at: int = 0) -> np.ndarray:
    """The ids of the block that starts at byte ``at``."""
    count, least, width, patched = _HEAD.unpack_from(data, at)
    at += _HEAD.size
    size = -(-count * width // 8)
    bits = np.zeros((count, 32), np.uint8)
    packed = np.frombuffer(data, np.uint8, size, at)
    bits[:, :width] = np.unpackbits(packed, count=count * width, bitorder="little").reshape(count, width)
    over = np.packbits(bits, axis=1, bitorder="little").view(ID).ravel()
    at += size
    over[np.frombuffer(data, ID, patched, at)] = np.frombuffer(data, ID, patched, at + 4 * patched)
    return over + np.uint32(least)


def _halves(ids: bytes) -> bytes:
    """The low halves of all ids, then the high ones: those are mostly zero and take no room in a shuffle."""
    return np.frombuffer(ids, "<u2").reshape(-1, 2).T.tobytes()


def _joined(halves: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(halves, "<u2").reshape(2, -1).T).view(ID).ravel()


def write_tokens(
    docs: DataFrame, path: str, vocabulary: str, text: str = "text", key: str = "doc_id", end_id: int = 2
) -> None:
    """Tokenise every text, close it with ``end_id`` and write all ids to ``path`` in ascending key order.

    Null texts count as empty; null keys come first.
    """
    shared = shared_vocabulary(docs.sparkSession, vocabulary)
    end = np.array([end_id], ID).tobytes()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = load_encoder(shared.value)
        for rows in batches:
            yield rows.assign(body=[_halves(encoder.ids(t) + end) for t in rows["body"]])

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size, start = [], 0, 0

        def row() -> pd.DataFrame:
            ids = np.concatenate([_joined(body) for _, _, body in held])
            blocks = [encode_block(ids[a : a + BLOCK]) for a in range(0, len(ids), BLOCK)]
            index = np.cumsum([0, *map(len, blocks)])[:-1]
            keys, lengths = [k for _, k, _ in held], [len(body) // 4 for _, _, body in held]
            whole = {"range": held[0][0], "start": start, "n_ids": len(ids), "keys": keys, "lengths": lengths}
            return pd.DataFrame([whole | {"index": index.tolist(), "blocks": b"".join(blocks)}])

        for rows in batches:
            for number, name, body in zip(rows["range"], rows["id"].astype(object), rows["body"]):
                held.append((number, None if pd.isna(name) else int(name), body))
                size += len(body) // 4
                if size >= ROW_IDS:
                    yield row()
                    held, size, start = [], 0, start + size
        if held:
            yield row()

    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("body"))
    splits = range_splits(rows, "id", shuffle_width(docs.sparkSession))
    encoded = rows.mapInPandas(encode, "id long, body binary").withColumn("range", range_number(F.col("id"), splits))
    ordered = encoded.repartitionById(len(splits) + 1, F.col("range")).sortWithinPartitions("id")
    ordered.mapInPandas(
        pack,
        "range int, start long, n_ids long, keys array<long>, lengths array<long>, index array<long>, blocks binary",
    ).write.parquet(path)


def read_tokens(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """The documents of :func:`write_tokens`: ``key, start, ids``.

    ``start`` counts the ids of all documents before; ``ids`` are little-endian
    unsigned 32-bit integers.
    """

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for keys, lengths, start, index, blocks in zip(*(rows[c] for c in ("keys", "lengths", "start", "index", "blocks"))):
                ids = np.concatenate([decode_block(blocks, at) for at in index]).tobytes()
                ends = np.cumsum(lengths)
                starts = ends - lengths
                bodies = [ids[4 * a : 4 * b] for a, b in zip(starts, ends)]
                yield pd.DataFrame({"id": pd.array(keys, "Int64"), "start": starts + start, "ids": bodies})

    files = spark.read.parquet(path)
    # One row for each range of keys, no more than the files.
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = files.groupBy("range").agg(F.sum("n_ids").alias("n")).select(
        "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")
    )
    placed = files.join(F.broadcast(ranges), "range").withColumn("start", F.col("start") + F.col("before"))
    read = placed.select("keys", "lengths", "start", "index", "blocks").mapInPandas(decode, "id long, start long, ids binary")
    return read.withColumnRenamed("id", key)
