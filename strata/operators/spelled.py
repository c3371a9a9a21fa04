"""Join of texts that differ in a few characters, without comparing all of them.

Two texts at most ``k`` edits apart have equal rests when the right ``k`` characters
are taken out of either.  The same holds for their ends of one length, texts that
are shorter being filled up in front.  So texts meet by what is left of their ends,
which few others share, and only those that meet are compared.
"""

from __future__ import annotations

import unicodedata
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Characters of a text's end that make its keys: more are shared by fewer texts, but make more keys.
END = 12
FACTOR = 0x9E3779B97F4A7C15


def alike(text: str) -> str:
    """Lower case, without accents, each run of white space one space and none at the ends."""
    letters = (c for c in unicodedata.normalize("NFD", text.lower()) if not unicodedata.combining(c))
    return " ".join("".join(letters).split())


@F.pandas_udf(StringType())
def made_alike(texts: pd.Series) -> pd.Series:
    return pd.Series([None if t is None else alike(t) for t in texts.astype(object).where(texts.notna(), None)], dtype=object)


def end_keys(texts: pd.Series, edits: int) -> np.ndarray:
    """Per text a number for everything that is left of its end without ``edits`` of its characters.

    Equal rests have equal numbers; different ones hardly ever do.
    """
    ends = np.array([t[-END:].rjust(END, "\n") for t in texts], dtype=f"U{END}").view(np.uint32).reshape(-1, END).astype(np.uint64)
    factors = np.array([pow(FACTOR, at + 1, 2**64) for at in range(END - edits)], dtype=np.uint64)
    rests = [ends[:, list(kept)] @ factors for kept in combinations(range(END), END - edits)]
    return np.stack(rests, axis=1).view(np.int64)


def _keyed(texts: DataFrame, edits: int) -> DataFrame:
    """One row per text and key; texts of a group within reach of each other share a key."""

    @F.pandas_udf("array<long>")
    def keys(names: pd.Series) -> pd.Series:
        return pd.Series(list(end_keys(names, edits)), dtype=object)

    return texts.withColumn("key", F.explode(F.array_distinct(keys("name"))))


def within_edits(texts: DataFrame, others: DataFrame, edits: int = 2) -> DataFrame:
    """Pairs of texts of one group at most ``edits`` characters apart: ``group, name, other, distance``.

    Both tables have ``group`` and ``name``, without nulls or repeated rows.  The
    distance is the fewest characters to insert, delete or replace.
    """
    equal = texts.join(others, ["group", "name"]).select("group", "name", F.col("name").alias("other"), F.lit(0).alias("distance"))
    mine = _keyed(texts.select("group", "name"), edits)
    theirs = _keyed(others.select("group", "name"), edits).withColumnRenamed("name", "other")
    # Keys are far more than the texts that Spark would judge small enough to send to every task.
    met = mine.join(theirs.hint("merge"), ["group", "key"]).where("name <> other").where(F.abs(F.length("name") - F.length("other")) <= edits)
    # Measured where they meet, so that only pairs within reach are shuffled.
    near = met.select("group", "name", "other", F.levenshtein("name", "other", edits).alias("distance")).where("distance >= 0")
    return near.distinct().unionByName(equal)
