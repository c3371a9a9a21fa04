"""Byte-level BPE encoding of long texts in overlapping chunks, and decoding.

A text is cut into chunks that overlap, and the chunks are split into
pre-tokens in parallel.  A chunk may begin inside a pre-token, but its
boundaries soon agree with those of the chunk before it.  The texts are
stitched at the first boundary both chunks found, and the pieces between
stitches are encoded.  Where an overlap has no common boundary, the chunks on
both sides stay one piece, so the ids always equal those of the whole text.

Decoding concatenates the bytes of the ids, which need not be whole characters.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.tokens import shared_vocabulary

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK, OVERLAP = 32_768, 1024
# Texts whose ids and bytes a task holds at a time.
TOGETHER = 500
_SPLIT = regex.compile(PATTERN)
# The library's splitter needs more stack the longer a run of white space is; longer runs than this are split here.
_LONG_BLANKS = regex.compile(r"\p{White_Space}{10000,}+")
# A pre-token is settled if so many characters follow it: no alternative looks further.
_AHEAD = 3


@lru_cache(maxsize=4)
def load_encoding(ranks: str, pattern: str = PATTERN) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines())
    merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=merges, special_tokens={})


def encode_piece(ranks: str, piece: str) -> list[int]:
    """Token ids of a text, whatever runs of white space it has.

    By the pattern a run is one pre-token, without its last character if more
    text follows: that character belongs to what comes next.
    """
    encoding, ids, begun = load_encoding(ranks), [], 0
    for run in _LONG_BLANKS.finditer(piece):
        end = run.end() - (run.end() < len(piece))
        ids += encoding.encode_ordinary(piece[begun : run.start()])
        ids += load_encoding(ranks, "(?s:.+)").encode_ordinary(piece[run.start() : end])
        begun = end
    return ids + encoding.encode_ordinary(piece[begun:])


def boundaries(chunk: str, first: int, last: int) -> list[int]:
    """Places from ``first`` to ``last`` where a settled pre-token with blanks in front begins after a non-blank."""
    found = []
    for match in _SPLIT.finditer(chunk):
        at = match.start()
        if at > min(last, len(chunk) - _AHEAD):
            break
        if at >= max(first, 1) and chunk[at] in " \n\t" and not chunk[at - 1].isspace():
            found.append(at)
    return found


def stitch(chunks: list[str], heads: list[list[int]], tails: list[list[int]], step: int) -> list[str]:
    """Pieces of a text, cut at the first boundary that neighbouring chunks agree on.

    ``heads`` and ``tails`` are boundaries in each chunk's first and last
    overlap, counted from the chunk's start; chunks start ``step`` apart.
    """
    pieces, begun = [], 0
    text = ""  # of the piece that is being built, from its start to that of the next chunk
    for i, chunk in enumerate(chunks):
        if i + 1 == len(chunks):
            pieces.append(text + chunk[begun:])
            break
        common = set(heads[i + 1]).intersection(at - step for at in tails[i])
        if common:
            cut = min(common)
            pieces.append(text + chunk[begun : step + cut])
            text, begun = "", cut
        else:
            text, begun = text + chunk[begun:step], 0
    return pieces


def encode_documents(
    docs: DataFrame, ranks: str, text: str = "text", key: str = "doc_id", chunk: int = CHUNK, overlap: int = OVERLAP
) -> DataFrame:
    """Token ids of every text and the bytes they decode to: ``key, ids, decoded``.

    Null texts count as empty; rows with equal or null keys are encoded one by
    one.  Texts of one chunk are encoded where they are read; only the chunks
    of longer ones are dealt out and brought together again.
    """
    shared = shared_vocabulary(docs.sparkSession, ranks)
    kind = docs.schema[key].dataType.simpleString()
    result = f"id {kind}, ids array<int>, decoded binary"

    def encoded(name: object, pieces: list[str]) -> dict:
        ids = [encode_piece(shared.value, piece) for piece in pieces]
        decoded = b"".join(map(load_encoding(shared.value).decode_bytes, ids))
        return {"id": name, "ids": np.concatenate([np.array(part, np.int32) for part in ids]), "decoded": decoded}

    def whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in (batch.iloc[at : at + TOGETHER] for batch in batches for at in range(0, len(batch), TOGETHER)):
            yield pd.DataFrame([encoded(i, [t]) for i, t in zip(rows["id"].astype(object), rows["body"])], columns=["id", "ids", "decoded"])

    def pre_tokenise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            heads = [boundaries(c, 0, overlap) for c in rows["chunk"]]
            tails = [boundaries(c, chunk, chunk + overlap) for c in rows["chunk"]]
            yield rows.assign(heads=heads, tails=tails)

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("part")
        pieces = stitch(*(rows[c].tolist() for c in ("chunk", "heads", "tails")), chunk)
        return pd.DataFrame([encoded(rows["id"].iloc[0], pieces)])

    rows = docs.select(F.col(key).alias("id"), F.coalesce(text, F.lit("")).alias("body"))
    short = rows.filter(F.length("body") <= chunk).mapInPandas(whole, result)
    last = F.floor((F.length("body") - 1) / chunk).cast("int")
    cut = (
        rows.filter(F.length("body") > chunk)
        .withColumn("row", F.monotonically_increasing_id())
        .withColumn("part", F.explode(F.sequence(F.lit(0), last)))
        .select("id", "row", "part", F.substr("body", F.col("part") * chunk + 1, F.lit(chunk + overlap)).alias("chunk"))
    )
    split = cut.repartition("row", "part").mapInPandas(
        pre_tokenise, f"id {kind}, row long, part int, chunk string, heads array<int>, tails array<int>"
    )
    return short.unionByName(split.groupBy("row").applyInPandas(join, result)).withColumnRenamed("id", key)
