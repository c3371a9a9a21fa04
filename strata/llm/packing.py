"""Packing documents into training sequences by Karmarkar-Karp differencing.

Full sequences are cut off a document first.  What is left of the documents in
a group is spread over windows of near-equal length: every piece starts as a
partial partition of its own, and the two partitions with the largest spread
are merged again and again, the fullest windows of one with the emptiest of
the other.  If a window then exceeds the capacity, the number of windows rises
by one and the group is spread anew.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.tokens import KEPT_UNITS, load_encoder, shared_vocabulary

CAPACITY = 1024
# Documents that are packed together; bounds what a task holds.
TOGETHER = 2000
# Pieces of at most this length, in groups of this many: small enough to fill windows evenly.
PIECE, GROUP = 256, 2048


def difference(sizes: np.ndarray, windows: int) -> np.ndarray:
    """Window of each size, such that the windows' sums are nearly equal."""
    joined = np.arange(len(sizes))  # parent of each piece within its window
    partitions = [(-int(s), i, np.array([s]), np.array([i])) for i, s in enumerate(sizes)]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        _, order, sums, tops = heapq.heappop(partitions)
        _, _, more, others = heapq.heappop(partitions)
        # Sums are kept in descending order, without the windows that are still empty.
        shared = max(len(sums) + len(more) - windows, 0)
        if shared:
            at, by = len(sums) - shared, len(more) - shared
            joined[others[by:]] = tops[at:][::-1]
            sums = np.concatenate((sums[:at], sums[at:] + more[by:][::-1], more[:by]))
            tops = np.concatenate((tops, others[:by]))
        else:
            sums, tops = np.concatenate((sums, more)), np.concatenate((tops, others))
        rank = np.argsort(-sums, kind="stable")
        sums, tops = sums[rank], tops[rank]
        spread = sums[0] - (sums[-1] if len(sums) == windows else 0)
        heapq.heappush(partitions, (-int(spread), order, sums, tops))
    while (joined != joined[joined]).any():
        joined = joined[joined]
    return np.unique(joined, return_inverse=True)[1]


def spread(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Window of each size; as few near-equal windows as hold at most ``capacity`` each."""
    windows = -(-int(sizes.sum()) // capacity)
    while True:
        chosen = difference(sizes, windows)
        if np.bincount(chosen, sizes).max() <= capacity:
            return chosen
        windows += 1


def pack(lengths: np.ndarray, capacity: int = CAPACITY) -> pd.DataFrame:
    """Cut texts of the given lengths into pieces: ``text, start, length, sequence, offset``.

    Each token lies in one piece; sequences are numbered from 0 and filled
    without gaps.
    """
    whole = lengths // capacity
    texts = np.repeat(np.arange(len(lengths)), whole)
    starts = (np.arange(len(texts)) - np.repeat(np.cumsum(whole) - whole, whole)) * capacity
    full = pd.DataFrame({"text": texts, "start": starts, "length": capacity, "sequence": np.arange(len(texts)), "offset": 0})
    left = lengths % capacity
    parts = -(-left // PIECE)
    texts = np.repeat(np.arange(len(lengths)), parts)
    nth = np.arange(len(texts)) - np.repeat(np.cumsum(parts) - parts, parts)
    starts = whole[texts] * capacity + nth * PIECE
    sizes = np.minimum(left[texts] - nth * PIECE, PIECE)
    chosen, first = np.zeros(len(sizes), np.int64), len(full)
    for at in range(0, len(sizes), GROUP):
        chosen[at : at + GROUP] = first + spread(sizes[at : at + GROUP], capacity)
        first = int(chosen[at : at + GROUP].max()) + 1
    rest = pd.DataFrame({"text": texts, "start": starts, "length": sizes, "sequence": chosen})
    rest["offset"] = rest.groupby("sequence")["length"].cumsum() - rest["length"]
    return pd.concat([full, rest], ignore_index=True).astype("int64")


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    text: str = "text",
    key: str = "doc_id",
    capacity: int = CAPACITY,
    end_id: int = 0,
    kept_units: int = KEPT_UNITS,
) -> DataFrame:
    """Tokenise every text, close it with ``end_id`` and pack all tokens into sequences.

    Returns one row per piece: ``key, start, length, ids, doc_tokens,
    sequence_id, offset``, with ``ids`` as little-endian unsigned 32-bit
    integers.  Documents that are read together are packed together, so nothing
    is shuffled.  A null or empty text is its end id alone; rows with equal or
    null keys are packed one by one.  ``kept_units`` trades the workers' memory
    for time: it is the number of encoded pieces of text that each remembers.
    """
    shared = shared_vocabulary(docs.sparkSession, vocabulary)
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(shared.value, kept_units)
        used = TaskContext.get().partitionId() << 36
        for rows in (batch.slice(at, TOGETHER) for batch in batches for at in range(0, batch.num_rows, TOGETHER)):
            ids = [encoder.ids(t) + end for t in rows["body"].to_pylist()]
            lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
            pieces = pack(lengths, capacity)
            spans = zip(pieces["text"], pieces["start"] * 4, (pieces["start"] + pieces["length"]) * 4)
            yield pa.RecordBatch.from_pydict(
                {
                    "id": rows["id"].take(pa.array(pieces["text"])),
                    "start": pa.array(pieces["start"]),
                    "length": pa.array(pieces["length"]),
                    "ids": pa.array([ids[t][a:b] for t, a, b in spans], pa.binary()),
                    "doc_tokens": pa.array(lengths[pieces["text"]]),
                    "sequence_id": pa.array(pieces["sequence"] + used),
                    "offset": pa.array(pieces["offset"]),
                }
            )
            used += int(pieces["sequence"].max()) + 1

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("body"))
    packed = rows.mapInArrow(
        run, f"id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )
    return packed.withColumnRenamed("id", key)
