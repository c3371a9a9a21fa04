"""Words of a corpus grouped with the spelling they are variants of.

Two words are near if one letter is inserted, deleted or replaced.  A word
becomes a vector: how often it has letters of each group.  One edit adds at most
one to one count and takes at most one from another.  The vectors form a trie,
one level for each group, and a depth-first search from a word's vector may spend
one surplus and one deficit on its way to a leaf.  Words of the leaves it reaches
are then verified: they must be equal once the letter that made the difference
is taken out.

The trie's upper levels are cut into shards.  A word is sent to the shards that
its budget reaches, with what is left of it, and each shard searches its part.
The cut is made as deep as it takes for every shard to fit in a task.
"""

from __future__ import annotations

import math
import string
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.workspace import stored

RUNS = "[A-Za-zÀ-ÿ]"
# Groups of letters, frequent ones alone; letters of no group share the last count.
GROUPS = ("e", "a", "n", "i", "t", "r", "s", "o", "dh", "l", "cgw", "bfmu", "kpvy")
SHALLOWEST, SHARD_WORDS = 3, 50_000
_GROUP_OF = {letter: i for i, group in enumerate(GROUPS) for letter in group}
_DEPTH = len(GROUPS) + 1


def count_words(docs: DataFrame, text: str = "text", shortest: int = 7, least: int = 2) -> DataFrame:
    """Runs of letters of at least ``shortest`` letters with their number: ``word, n``.

    Only A-Z are lower-cased; words that occur fewer than ``least`` times are
    left out.  Null and empty texts have no words.
    """
    runs = docs.select(F.explode(F.regexp_extract_all(text, F.lit(f"({RUNS}{{{shortest},}})"), 1)).alias("run"))
    # Counted as written first, so that few words are lower-cased.
    written = runs.groupBy("run").agg(F.count("*").alias("n"))
    word = F.translate("run", string.ascii_uppercase, string.ascii_lowercase).alias("word")
    return written.groupBy(word).agg(F.sum("n").alias("n")).filter(F.col("n") >= least)


def letter_counts(word: str = "word") -> Column:
    """How many letters of each group a word has, and how many of none."""
    counts = [F.length(word) - F.length(F.translate(word, group, "")) for group in GROUPS]
    return F.array(*counts, F.length(F.translate(word, "".join(GROUPS), "")))


class Leaf:
    """The words of one vector, and what is left of them without a letter of a given group."""

    def __init__(self, vector: tuple[int, ...]) -> None:
        self.vector, self.words = vector, set()
        self._marked, self._shorter = {}, {}

    def marked(self, group: int) -> dict[str, list[str]]:
        """Words by their text with one letter of the group replaced by a mark."""
        if group not in self._marked:
            self._marked[group] = self._without(group, "*")
        return self._marked[group]

    def shorter(self, group: int) -> dict[str, list[str]]:
        """Words by their text with one letter of the group taken out."""
        if group not in self._shorter:
            self._shorter[group] = self._without(group, "")
        return self._shorter[group]

    def _without(self, group: int, mark: str) -> dict[str, list[str]]:
        found = defaultdict(list)
        for word in self.words:
            for at, letter in enumerate(word):
                # Taking out either of two equal neighbours leaves the same text.
                if _GROUP_OF.get(letter, _DEPTH - 1) == group and (mark or word[at - 1 : at] != letter):
                    found[word[:at] + mark + word[at + 1 :]].append(word)
        return found


def _pairs(one: Leaf, other: Leaf, surplus: int, deficit: int) -> Iterator[tuple[str, str]]:
    """Words of two leaves that are one edit apart, given the groups of which ``other`` has one letter more or less."""
    if surplus >= 0 and deficit >= 0:
        mine, its = one.marked(deficit), other.marked(surplus)
        for text in mine.keys() & its.keys():
            yield from ((a, b) for a in mine[text] for b in its[text])
    elif surplus >= 0:
        its = other.shorter(surplus)
        yield from ((a, b) for a in one.words & its.keys() for b in its[a])
    elif deficit >= 0:
        mine = one.shorter(deficit)
        yield from ((a, b) for b in other.words & mine.keys() for a in mine[b])


def _within(leaf: Leaf) -> Iterator[tuple[str, str]]:
    """Words of one leaf that differ in one letter, both letters of one group."""
    for group in range(_DEPTH):
        if leaf.vector[group] and (group == _DEPTH - 1 or len(GROUPS[group]) > 1):
            for words in leaf.marked(group).values():
                yield from ((a, b) for i, a in enumerate(words) for b in words[i + 1 :])


def search(trie: dict, leaf: Leaf, depth: int, surplus: int, deficit: int) -> Iterator[tuple[Leaf, int, int]]:
    """Leaves of the trie that ``leaf`` reaches, with the groups its budget was spent on; -1 is unspent."""
    open_nodes = [(trie, depth, surplus, deficit)]
    while open_nodes:
        node, level, more, less = open_nodes.pop()
        if level == _DEPTH:
            yield node, more, less
            continue
        count = leaf.vector[level]
        if count in node:
            open_nodes.append((node[count], level + 1, more, less))
        if more < 0 and count + 1 in node:
            open_nodes.append((node[count + 1], level + 1, level, less))
        if less < 0 and count - 1 in node:
            open_nodes.append((node[count - 1], level + 1, more, level))


def near_in_shard(rows: pd.DataFrame, depth: int) -> list[tuple[str, str]]:
    """All near pairs of a shard's own words, and of its own with visiting ones.

    ``rows`` has ``word``, ``counts`` (joined by points) and the groups ``more`` and ``less`` that a visitor's
    budget was spent on before it came; both are -1 for the shard's own words.
    """
    leaves: dict[tuple, Leaf] = {}
    for word, counts, more, less in zip(rows["word"], rows["counts"], rows["more"], rows["less"]):
        leaf = leaves.get((counts, more, less))
        if leaf is None:
            leaf = leaves[counts, more, less] = Leaf(tuple(map(int, counts.split("."))))
        leaf.words.add(word)
    trie: dict = {}
    for (_, more, less), leaf in leaves.items():
        if more < 0 and less < 0:
            node = trie
            for count in leaf.vector[depth:-1]:
                node = node.setdefault(count, {})
            node[leaf.vector[-1]] = leaf
    pairs = []
    for (_, more, less), leaf in leaves.items() if trie else ():
        own = more < 0 and less < 0
        if own:
            pairs += _within(leaf)
        for other, up, down in search(trie, leaf, depth, more, less):
            # Two leaves of one shard find each other; the smaller one counts.
            if not own or leaf.vector < other.vector:
                pairs += _pairs(leaf, other, up, down)
    return pairs


def _shard_depth(words: DataFrame, most: int) -> int:
    """The fewest upper levels by which no shard has more than ``most`` words, or all levels but the last."""
    for depth in range(SHALLOWEST, _DEPTH - 1):
        largest = words.groupBy(F.slice("counts", 1, depth)).count().agg(F.max("count")).first()[0]
        if (largest or 0) <= most:
            return depth
    return _DEPTH - 1


def near_words(words: DataFrame, shard_words: int) -> DataFrame:
    """Every pair of near words, both ways: ``word, near, n``, where ``n`` is that of ``near``.

    ``words`` has different words in ``word``, and ``n``.
    """
    arranged = words.withColumn("counts", letter_counts())
    depth = _shard_depth(arranged, shard_words)
    # A word visits only shards that come after its own: of two shards in reach, the earlier one's words travel.
    moves = [(-1, -1)] + [(up, down) for up in range(depth) for down in (-1, *range(up + 1, depth))]
    moved = F.transform(
        F.slice("counts", 1, depth),
        lambda count, level: count + (level == F.col("more")).cast("int") - (level == F.col("less")).cast("int"),
    )
    rows = arranged.select("*", F.explode(F.array(*[F.struct(F.lit(a).alias("more"), F.lit(b).alias("less")) for a, b in moves])).alias("move"))
    rows = rows.select("word", "n", "counts", "move.*").withColumn("shard", moved).filter(~F.exists("shard", lambda count: count < 0))
    rows = rows.select("word", "n", "more", "less", *[F.array_join(F.col(c).cast("array<string>"), ".").alias(c) for c in ("counts", "shard")])

    def search_shard(rows: pd.DataFrame) -> pd.DataFrame:
        pairs = near_in_shard(rows, depth)
        n = dict(zip(rows["word"], rows["n"]))
        both = [*pairs, *((b, a) for a, b in pairs)]
        return pd.DataFrame([(a, b, n[b]) for a, b in both], columns=["word", "near", "n"], dtype=object)

    return rows.groupBy("shard").applyInPandas(search_shard, "word string, near string, n long")


def _followed(forms: DataFrame, hops: int) -> DataFrame:
    """The last form that each word leads to: ``word, root``, for chains of up to ``hops`` forms."""
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(hops)) if hops > 1 else 0):
        # Each round follows twice as many forms as the one before.
        roots = stored(roots, "spelling-roots")
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
    return roots


def group_spellings(
    docs: DataFrame, text: str = "text", shortest: int = 7, least: int = 2, ratio: int = 10, shard_words: int = SHARD_WORDS
) -> DataFrame:
    """The corpus's words with the form each is a variant of: ``word, form, root, n, n_near, form_n``.

    A word's form is its most frequent near word, the first in code-point order
    of equally frequent ones, if that occurs at least ``ratio`` times as often.
    ``root`` follows the forms to the last one.  A table without words gives none.
    """
    words = stored(count_words(docs, text, shortest, least), "word-counts")
    best = near_words(words, shard_words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("n")).alias("n"), "near")).alias("best")
    )
    joined = words.join(best, "word", "left")
    frequent = -F.col("best.n") >= ratio * F.col("n")
    forms = stored(
        joined.select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(frequent, F.col("best.near")).alias("form"),
            F.when(frequent, -F.col("best.n")).alias("form_n"),
        ),
        "word-forms",
    )
    largest = words.agg(F.max("n")).first()[0] or 0
    # Each form occurs ``ratio`` times as often as the word before it.
    hops = int(math.log(max(largest / least, 1), ratio)) + 1
    roots = _followed(forms.filter("form is not null"), hops)
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
