"""Document quality by Bradley-Terry ranking.

Every document has a score, and of two documents the one with the higher score
is the better one with a probability that grows with the difference.  The
scores are learned from preference pairs, a good document before a bad one, by
logistic loss on the difference of their features.  Every labelled document takes
part: blocks of them are learned side by side, and their weights averaged.  The
cut between good and bad is the quantile of all training scores that leaves as
large a share below it as there are bad documents.

Features are the square roots of the shares of hashed byte pairs and triples,
and how short and how repetitive the text is; all are taken over the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.join import broadcast_lookup
from strata.workspace import stored

BUCKETS = 1024
WIDTH = 2 * BUCKETS + 4
# Labelled documents that are learned together, about.
BLOCK = 6000
# Scores from here on mean a good document.
CUT = 0.3


def features(text: str | None) -> np.ndarray:
    """Fixed-size description of a text; all zeros for an empty or null one."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    counts = np.zeros(2 * BUCKETS)
    for at in range(0, len(data), 1 << 20):
        part = data[at : at + (1 << 20) + 2].astype(np.uint32)
        pairs = part[:-1] << np.uint32(8) | part[1:]
        triples = pairs[:-1] << np.uint32(8) | part[2:]
        for first, grams in ((0, pairs[: 1 << 20]), (BUCKETS, triples[: 1 << 20])):
            slots = (grams * np.uint32(2654435761)) >> np.uint32(22)
            counts[first : first + BUCKETS] += np.bincount(slots, minlength=BUCKETS)
    words = (text or "").split()
    again = sum(map(eq, words, words[1:])) / max(len(words), 1)
    fresh = len(set(words)) / max(len(words), 1)
    short = [1 / np.sqrt(1 + len(words)), float(len(words) < 20)]
    return np.concatenate((np.sqrt(counts / max(len(data), 1)), [np.sqrt(again), fresh], short)).astype(np.float32)


@dataclass
class Ranking:
    """Weights of the features, and the raw score and spread that give the cut."""

    weights: np.ndarray
    threshold: float
    spread: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Between 0 and 1; at least ``CUT`` from the threshold on."""
        raw = (rows @ self.weights - self.threshold) / self.spread
        return 1 / (1 + np.exp(-np.clip(4 * raw, -30, 30)) * (1 - CUT) / CUT)


def fit(rows: np.ndarray, good: np.ndarray, steps: int = 400, decay: float = 1e-4) -> np.ndarray | None:
    """Learn weights from feature rows and whether each is good; None without both kinds, as there is no pair then."""
    better, worse = np.flatnonzero(good), np.flatnonzero(~good)
    weights = np.zeros(rows.shape[1], np.float32)
    if not len(better) or not len(worse):
        return None
    rng = np.random.default_rng(0)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    pairs = max(len(better), len(worse))
    for step in range(1, steps + 1):
        high, low = (np.resize(rng.permutation(side), pairs) for side in (better, worse))
        raw = rows @ weights
        doubt = 1 / (1 + np.exp(np.clip(raw[high] - raw[low], -30, 30)))
        pull = np.bincount(high, doubt, len(rows)) - np.bincount(low, doubt, len(rows))
        slope = decay * weights - (pull / pairs).astype(np.float32) @ rows
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights


def learn(
    docs: DataFrame, labels: DataFrame, label: str = "quality", text: str = "text", key: str = "doc_id", block: int = BLOCK
) -> Ranking:
    """Fit a ranking on all labelled documents, about ``block`` of them at a time.

    Labels are 1 for good and 0 for bad; rows with a null label or key are left
    out.  Without both kinds every document counts as good.
    """

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield rows.drop(columns="body").assign(row=[features(t).tobytes() for t in rows["body"]])

    def fit_block(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id")
        weights = fit(np.frombuffer(b"".join(rows["row"]), np.float32).reshape(-1, WIDTH), rows["good"].to_numpy(bool))
        return pd.DataFrame({"weights": [] if weights is None else [weights]})

    marked = labels.select(F.col(key).alias("id"), (F.col(label) == 1).alias("good")).dropna()
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("body"))
    found = stored(broadcast_lookup(texts, marked, "id", "inner"), "labelled-texts")
    blocks = max(round(found.count() / block), 1)
    kind = found.schema["id"].dataType.simpleString()
    dealt = found.select("id", "good", "body", F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"))
    described = dealt.mapInPandas(describe, f"id {kind}, good boolean, block long, row binary")
    fitted = described.groupBy("block").applyInPandas(fit_block, "weights array<float>")
    means = fitted.select(F.posexplode("weights")).groupBy("pos").agg(F.avg("col").alias("weight")).orderBy("pos").collect()
    if not means:
        return Ranking(np.zeros(WIDTH, np.float32), 0.0, 1.0)
    weights = np.array([r["weight"] for r in means], np.float32)

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield pd.DataFrame({"good": rows["good"], "raw": [float(features(t) @ weights) for t in rows["body"]]})

    raw = stored(found.select("good", "body").mapInPandas(judge, "good boolean, raw double"), "training-scores")
    count, bad, spread = raw.agg(F.count("raw"), F.count_if(~F.col("good")), F.stddev_pop("raw")).first()
    # Halfway between the two scores on either side of the quantile.
    sides = raw.agg(F.percentile_approx("raw", [(bad - 0.5) / count, (bad + 0.5) / count], 100_000)).first()[0]
    return Ranking(weights, sum(sides) / 2, spread or 1.0)


def score(docs: DataFrame, ranking: Ranking, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key, score`` for every row; the score of an empty or null text is that of no features."""
    shared = docs.sparkSession.sparkContext.broadcast(ranking)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            values = [shared.value.scores(features(t)) for t in rows["body"]]
            yield pd.DataFrame({"id": rows["id"], "score": np.array(values, float)})

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("body"))
    return rows.mapInPandas(run, f"id {kind}, score double").withColumnRenamed("id", key)


def keep_good(docs: DataFrame, ranking: Ranking, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose score reaches the cut, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(ranking)

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series([float(shared.value.scores(features(t))) for t in texts], dtype=float)

    return docs.filter(scored(F.col(text)) >= CUT)
