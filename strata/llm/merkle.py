"""A hash tree over a table, which shows for every row whether a copy still holds it.

Rows are the leaves of one tree for each branch (such as a language), and the
branches' roots are the leaves of the tree above them.  A node is the hash of up
to eight consecutive nodes below it.

A tree is built in chunks of consecutive leaves.  Within a chunk the nodes of a
level stand on the row of their first leaf, a fixed number of rows apart: lag and
lead windows at those distances supply a node's siblings, and the first child's
row hashes the parent.  The tops of all chunks are the leaves of the next tier,
a fraction of the rows, so no task ever holds more than one chunk of a branch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.common import shuffle_width
from strata.operators.join import broadcast_lookup
from strata.workspace import stored

RUN, LEVELS = 8, 3
SPAN = RUN**LEVELS
_PATH = "array<struct<left: string, right: string>>"


def row_hash(columns: Sequence[str]) -> Column:
    """SHA-256 of a row's values, each with its length in bytes in front; null is a dash."""
    texts = [F.col(f"`{c}`").cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _numbered(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``at``, each leaf's place in its branch from 0, and ``n``, the branch's number of leaves.

    The leaves are sorted into ranges; only the number of leaves that each
    branch has in each range is brought together.
    """
    keys = ["branch", *order]
    # Equal rows are told apart by their number, so that any number of them can be split among ranges.
    rows = leaves.withColumn("tie", F.monotonically_increasing_id())
    placed = rows.repartitionByRange(shuffle_width(leaves.sparkSession), *keys, "tie").sortWithinPartitions(*keys, "tie")
    placed = stored(placed.drop("tie").withColumn("place", F.monotonically_increasing_id()), "tree-leaves")
    placed = placed.withColumn("range", F.shiftright("place", 33))
    held = placed.groupBy("branch", "range").agg(F.min("place").alias("first"), F.count("*").alias("held"))
    branch = Window.partitionBy("branch")
    before = F.sum("held").over(branch.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    starts = stored(
        held.select("branch", "range", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("held").over(branch).alias("n")),
        "tree-ranges",
    )
    return broadcast_lookup(placed, starts, ["branch", "range"], "inner").withColumn("at", F.col("place") + F.col("shift")).drop("place", "range", "shift")


def _within_chunks(nodes: DataFrame) -> DataFrame:
    """Climb the levels of one chunk: ``path`` lists each row's siblings, ``node`` on a chunk's first row is its top."""
    order = Window.partitionBy("branch", "chunk").orderBy("at")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    rows = nodes.withColumns({"chunk": F.floor(F.col("at") / SPAN), "node": F.col("hash")})
    for level in range(LEVELS):
        step = RUN**level
        count = F.ceil(F.col("n") / step)  # nodes on this level
        place = F.floor(F.col("at") / step)
        slot = place % RUN
        run = F.least(F.lit(RUN), count - place + slot)
        left = [F.when(slot >= k, F.lag("node", k * step).over(order)) for k in range(RUN - 1, 0, -1)]
        right = [F.when(slot + k < run, F.lead("node", k * step).over(order)) for k in range(1, RUN)]
        siblings = F.struct(F.concat_ws("", *left).alias("left"), F.concat_ws("", *right).alias("right"))
        rows = rows.withColumns(
            {
                "climbing": count > 1,
                "siblings": F.when(F.col("at") % step == 0, siblings),
                "first_child": F.col("at") % (step * RUN) == 0,
            }
        )
        rows = rows.withColumns(
            {
                f"level{level}": F.when(F.col("climbing"), F.last("siblings", ignorenulls=True).over(so_far)),
                "node": F.when(
                    F.col("first_child"),
                    F.when(F.col("climbing"), F.sha2(F.concat("node", "siblings.right"), 256)).otherwise(F.col("node")),
                ),
            }
        )
    path = F.array_compact(F.array(*[f"level{level}" for level in range(LEVELS)]))
    return rows.select(*nodes.columns, "chunk", "node", path.alias("path"))


def _tree(nodes: DataFrame, most: int) -> tuple[DataFrame, DataFrame]:
    """Add ``path``, the siblings up to the branch's root, to the nodes; and the roots: ``branch, root``.

    ``most`` is the number of nodes of the largest branch.
    """
    if most <= 1:
        return nodes.withColumn("path", F.array().cast(_PATH)), nodes.select("branch", F.col("hash").alias("root"))
    rows = _within_chunks(nodes)
    tops = rows.filter(F.col("at") % SPAN == 0).select(
        "branch", F.col("chunk").alias("at"), F.ceil(F.col("n") / SPAN).alias("n"), F.col("node").alias("hash")
    )
    above, roots = _tree(stored(tops, "tree-tops"), -(-most // SPAN))
    above = above.select("branch", F.col("at").alias("chunk"), F.col("path").alias("above"))
    joined = rows.join(above, ["branch", "chunk"]).withColumn("path", F.concat("path", "above"))
    return joined.drop("chunk", "node", "above"), roots


def _grown(leaves: DataFrame, order: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    numbered = _numbered(leaves, order)
    return _tree(numbered, numbered.agg(F.max("n")).first()[0] or 0)


def prove(leaves: DataFrame, key: str, branch: str, leaf: str = "leaf") -> DataFrame:
    """Add ``subroot``, ``root`` and ``path`` to rows that hold the hashes of a table's rows.

    Leaves stand in ascending order of ``key`` within their branch, equal keys
    by hash; branches in ascending order of their names as bytes, null first.
    ``path`` lists for each level, from the leaf to the root, the hashes left and
    right of the row's node.  Other columns stay; an empty table gives an empty one.
    """
    whole = leaves.select(F.struct("*").alias("row"), F.col(key).alias("key"), F.col(leaf).alias("hash"), F.col(branch).cast("string").alias("name"))
    named = whole.select("row", "key", "hash", F.coalesce(F.concat(F.lit("="), "name"), F.lit("")).alias("branch"))
    rows, subroots = _grown(named, ["key", "hash"])
    subroots = stored(subroots, "tree-branches")
    trunk, root = _grown(subroots.select(F.lit("").alias("branch"), F.col("branch").alias("name"), F.col("root").alias("hash")), ["name"])
    trunk = trunk.select(F.col("name").alias("branch"), F.col("hash").alias("subroot"), F.col("path").alias("above")).crossJoin(
        F.broadcast(root.select("root"))  # one row
    )
    joined = broadcast_lookup(rows, stored(trunk, "tree-trunk"), "branch", "inner")
    return joined.select("row.*", "subroot", "root", F.concat("path", "above").alias("path"))


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf's hash and the siblings on its path lead to."""
    return F.aggregate(path, leaf, lambda node, at: F.sha2(F.concat(at["left"], node, at["right"]), 256))


def path_hash(path: Column) -> Column:
    """SHA-256 of all siblings on a path, level by level, from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda at: F.concat(at["left"], at["right"])), ""), 256)


def verify_copy(docs: DataFrame, copy: DataFrame, columns: Sequence[str], key: str = "doc_id", branch: str = "lang") -> DataFrame:
    """Whether ``copy`` still holds each row of ``docs``: ``key, leaf, subroot, root, proof_sha256, folded_root, verified``.

    Each row of the copy is hashed and folded with the original's siblings; the
    row is verified if that gives the original's root.  A row missing from the
    copy has no folded root.  Where rows share a key, a row counts as held if any
    of the copy's rows with that key equals it; a null key is a key like others.
    """
    original = docs.select(F.col(key).alias("key"), F.col(branch).alias("branch"), row_hash(columns).alias("leaf"))
    found = copy.select(F.col(key).alias("id"), row_hash(columns).alias("found"))
    other = found.groupBy("id").agg(F.min("found").alias("other"))
    rows = original.join(other, F.col("key").eqNullSafe(F.col("id")), "left").drop("id")
    rows = rows.join(found.distinct(), F.col("key").eqNullSafe(F.col("id")) & (F.col("leaf") == F.col("found")), "left")
    rows = rows.select("key", "branch", "leaf", F.coalesce("found", "other").alias("found"))
    proven = prove(rows, "key", "branch").withColumn("folded_root", fold(F.col("found"), F.col("path")))
    return proven.select(
        F.col("key").alias(key),
        "leaf",
        "subroot",
        "root",
        path_hash(F.col("path")).alias("proof_sha256"),
        "folded_root",
        F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified"),
    )
