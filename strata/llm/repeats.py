"""Removal of passages that occur more than once in a corpus.

A passage is a window of consecutive words, whole documents long or short.  It
is found in three steps:

1. Of the short phrases within each window, the one with the smallest hash is
   its seed.  Equal windows have equal seeds, so a window can only recur if its
   seed does.  Counting seeds confirms the recurring phrases.
2. The documents that hold recurring phrases are read in shards of bounded
   size.  For each shard an Aho-Corasick automaton is compiled from its
   phrases, and streaming the documents through it locates every occurrence.
3. Around the occurrences all windows are hashed.  Neighbouring windows with
   the same seed form a block, and copies of a block are counted first.  Only
   then are single windows compared, each block being taken once.

Seeds, blocks and windows are counted within each task before the shuffle, so a
passage that half of all documents share stays cheap.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.workspace import stored


PASSAGE, PHRASE = 35, 12
# Characters of the documents that share an automaton, unless one document has more.
SHARD = 500_000
_BASE = 0x9E3779B97F4A7C15
_KNOWN_WORDS = 500_000


class Words(dict):
    """Numbers words in the order they are met and keeps their hashes."""

    def __init__(self) -> None:
        super().__init__()
        self.hashes = np.zeros(1024, np.uint64)

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        if number == len(self.hashes):
            self.hashes = np.concatenate((self.hashes, np.zeros_like(self.hashes)))
        self.hashes[number] = xxhash.xxh64_intdigest(word)
        return number

    def numbers(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter((self[w] for w in words), np.int64, len(words))


def split(text: str | None) -> list[bytes]:
    """Words of a text in UTF-8, cut at ASCII blanks."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def run_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` consecutive word hashes."""
    count = max(len(hashes) - width + 1, 0)
    out = np.zeros(count, np.uint64)
    for i in range(width if count else 0):
        out = out * np.uint64(_BASE) + hashes[i : i + count]
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    return out ^ (out >> np.uint64(32))


def seed_places(phrases: np.ndarray, passage: int, phrase: int) -> np.ndarray:
    """For every window its seed: the place of the phrase with the smallest hash within it."""
    width = passage - phrase + 1
    if len(phrases) < width:
        return np.zeros(0, np.int64)
    return sliding_window_view(phrases, width).argmin(axis=1) + np.arange(len(phrases) - width + 1)


def _shards(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    sizes = rows["body"].str.len().cumsum()
    yield from (part for _, part in rows.groupby(sizes // SHARD))


def _seeds(texts: DataFrame, passage: int, phrase: int) -> DataFrame:
    """For every text the number of its words, their digest and its seeds."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = Words()
        for rows in batches:
            counts, digests, seeds = [], [], []
            for text in rows["body"]:
                if len(known) > _KNOWN_WORDS:
                    known = Words()
                words = split(text)
                numbers = known.numbers(words)
                phrases = run_hashes(known.hashes[numbers], phrase)
                counts.append(len(words))
                digests.append(hashlib.sha256(b" ".join(words)).hexdigest())
                seeds.append(phrases[np.unique(seed_places(phrases, passage, phrase))].view(np.int64))
            yield pd.DataFrame({"doc": rows["doc"], "id": rows["id"], "n_words": counts, "digest": digests, "seeds": seeds})

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInPandas(run, f"doc long, id {kind}, n_words long, digest string, seeds array<long>")


def _blocks(texts: DataFrame, passage: int, phrase: int) -> DataFrame:
    """Hashes of all windows around recurring phrases: ``doc, id, body, blocks``.

    ``texts`` has ``doc, id, body`` and ``seeds``, the hashes of the recurring
    phrases in it.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows in _shards(batch):
                known = Words()
                numbers = [known.numbers(split(t)) for t in rows["body"]]
                phrases = [run_hashes(known.hashes[n], phrase) for n in numbers]
                automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH, ahocorasick.KEY_SEQUENCE)
                for n, p, seeds in zip(numbers, phrases, rows["seeds"]):
                    for at in np.flatnonzero(np.isin(p, np.asarray(seeds, np.int64).view(np.uint64))).tolist():
                        automaton.add_word(tuple(n[at : at + phrase].tolist()))
                automaton.make_automaton()
                found = []
                for n, p in zip(numbers, phrases):
                    met = np.zeros(len(n), bool)
                    met[[end - phrase + 1 for end, _ in automaton.iter(tuple(n.tolist()))]] = True
                    places = seed_places(p, passage, phrase)
                    windows = run_hashes(known.hashes[n], passage).view(np.int64)
                    cuts = np.flatnonzero(np.diff(places)) + 1
                    edges = zip(np.concatenate(([0], cuts)).tolist(), np.concatenate((cuts, [len(places)])).tolist())
                    found.append(
                        [{"start": a, "windows": windows[a:b]} for a, b in edges if met[places[a]]]
                    )
                yield rows[["doc", "id", "body"]].assign(blocks=found)

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInPandas(run, f"doc long, id {kind}, body string, blocks array<struct<start: int, windows: array<long>>>")


def _repeated(blocks: DataFrame) -> DataFrame:
    """Windows that also start elsewhere: ``doc, start, count``, for runs of ``count`` neighbouring windows."""
    blocks = blocks.select("doc", "start", F.xxhash64("windows").alias("block"), F.size("windows").alias("count"), "windows")
    variants = blocks.groupBy("block").agg(
        F.count("*").alias("copies"), F.first("doc").alias("doc"), F.first("start").alias("start"), F.first("windows").alias("windows")
    )
    variants = stored(variants, "passage-variants")
    copied = variants.filter("copies > 1").select("block")
    whole = blocks.select("doc", "start", "count", "block").join(copied, "block", "left_semi")
    # The windows of a block without a copy may still occur in others; each of those is taken once.
    counted = variants.select(F.explode("windows").alias("window"), "copies").groupBy("window").agg(F.sum("copies").alias("n"))
    single = variants.filter("copies = 1").select("doc", "start", F.posexplode("windows").alias("i", "window"))
    parts = single.join(counted.filter("n > 1").select("window"), "window", "left_semi")
    parts = parts.select("doc", (F.col("start") + F.col("i")).alias("start"), F.lit(1).alias("count"))
    return whole.select("doc", "start", "count").unionByName(parts)


def _kept(texts: DataFrame, passage: int) -> DataFrame:
    """The words left of each text; ``texts`` has ``id, body, runs``, with null runs where nothing is removed."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            texts, counts, removed = [], [], []
            for text, runs in zip(rows["body"], rows["runs"]):
                words = split(text)
                counts.append(len(words))
                change = np.zeros(len(words) + 1, np.int64)
                for r in runs if runs is not None else ():
                    change[r["start"]] += 1
                    change[r["start"] + r["count"] + passage - 1] -= 1
                gone = np.cumsum(change)[:-1] > 0
                removed.append(int(gone.sum()))
                texts.append(b" ".join([words[i] for i in np.flatnonzero(~gone).tolist()]))
            digests = [hashlib.sha256(t).hexdigest() for t in texts]
            kept = [t.decode("utf-8", "surrogatepass") if n else None for t, n in zip(texts, removed)]
            yield pd.DataFrame({"id": rows["id"], "n_words": counts, "n_removed": removed, "kept": kept, "kept_sha256": digests})

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInPandas(run, f"id {kind}, n_words long, n_removed long, kept string, kept_sha256 string")


def remove_repeats(
    docs: DataFrame, text: str = "text", key: str = "doc_id", passage: int = PASSAGE, phrase: int = PHRASE
) -> DataFrame:
    """Remove every word that lies in a passage of ``passage`` words which also starts elsewhere.

    Returns for every row ``key, n_words, n_removed, kept, kept_sha256``.
    ``kept`` holds the words that stay, joined by spaces, and is null where no
    word was removed; the digest is that of the words that stay in any case.
    Null texts have no words.  Rows that repeat both key and text count as
    places of their own and get equal results.
    """
    body = F.coalesce(text, F.lit(""))
    texts = docs.select(F.xxhash64(F.col(key), body).alias("doc"), F.col(key).alias("id"), body.alias("body"))
    seeds = stored(_seeds(texts, passage, phrase), "passage-seeds")
    places = seeds.select("doc", F.explode("seeds").alias("seed"))
    recurring = stored(places.groupBy("seed").count().filter("count > 1").select("seed"), "passage-recurring")
    phrases = places.join(recurring, "seed", "left_semi").groupBy("doc").agg(F.collect_set("seed").alias("seeds"))
    located = stored(_blocks(texts.join(phrases, "doc"), passage, phrase), "passage-blocks")
    runs = _repeated(located.select("doc", F.explode("blocks").alias("block")).select("doc", "block.*"))
    runs = runs.distinct().groupBy("doc").agg(F.collect_list(F.struct("start", "count")).alias("runs"))
    changed = _kept(located.select("doc", "id", "body").join(runs, "doc", "left").select("id", "body", "runs"), passage)
    untouched = seeds.join(located.select("doc").distinct(), "doc", "left_anti").select(
        "id", "n_words", F.lit(0).cast("long").alias("n_removed"), F.lit(None).cast("string").alias("kept"), F.col("digest").alias("kept_sha256")
    )
    return changed.unionByName(untouched).withColumnRenamed("id", key)
