"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A document's fingerprint has 64 bits; each is the majority vote of the hashes
of its word shingles.  Documents are linked when their fingerprints differ in
few bits, and linked documents form groups.

A BK-tree keeps each fingerprint below a parent, keyed by its Hamming distance
to it, so a search for all values within a radius follows only the edges whose
distance is within that radius of its own.  One tree over a whole corpus could
not be held by a task, so fingerprints are dealt to shards: the 64 bits are cut
into six blocks, and four differing bits leave at least two blocks untouched.
Each pair of blocks gives a shard key, and any two linked fingerprints meet in
some shard.  A crowded shard is cut into chunks, and a tree is built for each
pair of chunks, so no task holds more than two chunks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.graph import components
from strata.workspace import stored

SHINGLE, RADIUS = 4, 4
CHUNK = 4096


def simhash(text: str | None, shingle: int = SHINGLE) -> int:
    """Fingerprint of a text; 0 without words.  Only A-Z are lower-cased."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(len(words) - shingle, 0) + 1
    spans = zip(starts[:last].tolist(), ends[-last:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in spans), np.uint64, last)
    votes = np.zeros(64, np.int64)
    for at in range(0, last, 65_536):
        part = hashes[at : at + 65_536].astype("<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return sum(1 << i for i in np.flatnonzero(2 * votes > last).tolist())


def fingerprints(docs: DataFrame, text: str, key: str, shingle: int = SHINGLE) -> DataFrame:
    """``id, print, digest`` for every row; the fingerprint is kept as a signed 64-bit integer.

    ``digest`` tells apart the texts of rows that share a key.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            prints = np.array([simhash(t, shingle) for t in rows["body"]], np.uint64).view(np.int64)
            yield pd.DataFrame({"id": rows["id"], "print": prints, "digest": rows["digest"]})

    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("body"), F.xxhash64(text).alias("digest"))
    return rows.mapInPandas(digest, "id long, print long, digest long")


class BKTree:
    """64-bit values, each below a parent at its Hamming distance to it."""

    def __init__(self) -> None:
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []

    def within(self, value: int, radius: int) -> Iterator[int]:
        """Positions of the values that differ from ``value`` in at most ``radius`` bits."""
        todo = [0] if self.values else []
        while todo:
            at = todo.pop()
            distance = (self.values[at] ^ value).bit_count()
            if distance <= radius:
                yield at
            todo += [child for edge, child in self.children[at].items() if abs(edge - distance) <= radius]

    def add(self, value: int) -> None:
        self.values.append(value)
        self.children.append({})
        at, new = 0, len(self.values) - 1
        while at != new:
            at = self.children[at].setdefault((self.values[at] ^ value).bit_count(), new)


def links_within(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Pairs of positions that connect all values linked within ``radius``, one fewer than each group has."""
    tree, group, links = BKTree(), list(range(len(values))), []

    def top(i: int) -> int:
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return i

    for i, value in enumerate(values):
        for j in tree.within(value, radius):
            a, b = top(i), top(j)
            if a != b:
                group[a] = b
                links.append((i, j))
        tree.add(value)
    return links


def _shard_keys(radius: int) -> F.Column:
    """Keys of the shards of ``print``: ``radius + 2`` blocks of bits, taken two at a time."""
    blocks = radius + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    part = [
        F.shiftrightunsigned("print", a).bitwiseAND(F.lit((1 << (b - a)) - 1)) for a, b in zip(edges, edges[1:])
    ]
    return F.array(*[F.xxhash64(F.lit(i), F.lit(j), part[i], part[j]) for i, j in combinations(range(blocks), 2)])


def near_links(prints: DataFrame, radius: int = RADIUS, chunk: int = CHUNK) -> DataFrame:
    """Links ``a, b`` that connect all rows of ``node, print`` whose prints differ in at most ``radius`` bits.

    ``print`` must not repeat.  Not every pair is listed, but linked rows
    always stay connected.
    """

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = None
        for rows in _closed_by_last(batches):
            rows = rows if kept is None else pd.concat([kept, rows], ignore_index=True)
            cells, nodes, values = (rows[c].to_numpy() for c in ("cell", "node", "print"))
            cuts = np.flatnonzero(np.diff(cells)) + 1
            starts, ends = np.concatenate(([0], cuts)), np.concatenate((cuts, [len(cells)]))
            if len(cells) and cells[-1] != _END:  # the last cell may go on in the next batch
                kept = rows.iloc[starts[-1] :]
                starts, ends = starts[:-1], ends[:-1]
            found: list[tuple[int, int]] = []
            several = ends - starts > 1
            for a, b in zip(starts[several].tolist(), ends[several].tolist()):
                if cells[a] != _END:
                    found += [(nodes[a + i], nodes[a + j]) for i, j in links_within(values[a:b].view(np.uint64).tolist(), radius)]
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    dealt = prints.withColumn("shard", F.explode(_shard_keys(radius)))
    crowded = stored(dealt.groupBy("shard").count().filter(F.col("count") > chunk), "crowded-shards")
    chunks = F.ceil(F.coalesce("count", F.lit(1)) / chunk).cast("int")
    own = F.pmod(F.xxhash64("print"), F.col("chunks")).cast("int")
    cells = (
        dealt.join(crowded, "shard", "left")
        .withColumn("chunks", chunks)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
        .select(F.xxhash64("shard", F.least("own", "other"), F.greatest("own", "other")).alias("cell"), "node", "print")
    )
    return cells.repartition("cell").sortWithinPartitions("cell").mapInPandas(search, "a long, b long")


_END = np.iinfo(np.int64).max


def _closed_by_last(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The batches, then one row that ends the last cell."""
    yield from batches
    yield pd.DataFrame({"cell": [_END], "node": [0], "print": [0]})


def _grouped(docs: DataFrame, text: str, key: str, shingle: int, radius: int) -> DataFrame:
    """``id, print, digest, group`` for every row; ``group`` is the smallest key of its near copies."""
    rows = stored(fingerprints(docs, text, key, shingle), "simhash-prints")
    # Copies share a fingerprint: each one is searched once, under its smallest key.
    prints = stored(rows.groupBy("print").agg(F.min("id").alias("node")), "simhash-distinct")
    groups = components(near_links(prints.filter("node is not null"), radius))
    grouped = prints.join(groups, "node", "left").select("print", F.coalesce("root", "node").alias("group"))
    return rows.join(stored(grouped, "simhash-groups"), "print")


def near_duplicates(
    docs: DataFrame, text: str = "text", key: str = "doc_id", shingle: int = SHINGLE, radius: int = RADIUS
) -> DataFrame:
    """For every row: ``key, fingerprint, component_id``.

    ``component_id`` is the smallest key that can be reached over links between
    fingerprints that differ in at most ``radius`` bits.  Texts without words,
    null included, have fingerprint zero and are linked like any other.  Rows
    with a null key get the group of their fingerprint.
    """
    return _grouped(docs, text, key, shingle, radius).select(
        F.col("id").alias(key),
        F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
        F.col("group").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, text: str = "text", key: str = "doc_id", shingle: int = SHINGLE, radius: int = RADIUS
) -> DataFrame:
    """The rows of ``docs`` whose key is the smallest of their group; rows with a null key stay.

    Each row is judged by its own text, also where several texts share a key.
    """
    found = _grouped(docs, text, key, shingle, radius).filter("id != group")
    dropped = stored(found.select(F.col("id").alias("dropped"), "digest"), "simhash-dropped")
    same = (docs[key] == dropped["dropped"]) & (F.xxhash64(docs[text]) == dropped["digest"])
    return docs.join(dropped, same, "left_anti")
