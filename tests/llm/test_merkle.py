import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from strata.llm import merkle

SCHEMA = "doc_id long, lang string, text string, leaf string, root string"
COLUMNS = ["doc_id", "lang", "text"]


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def hashed(row) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]])


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root of the nodes and, for each, the hashes left and right of it on every level."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        parents, above = [], []
        for at in range(0, len(nodes), 8):
            run = nodes[at : at + 8]
            for slot in range(len(run)):
                for i in members[at + slot]:
                    paths[i].append(("".join(run[:slot]), "".join(run[slot + 1 :])))
            parents.append(digest(*run))
            above.append([i for m in members[at : at + 8] for i in m])
        nodes, members = parents, above
    return nodes[0], paths


def expected(rows, copy):
    branches = defaultdict(list)
    for row in rows:
        branches[row[1]].append(row)
    names = sorted(branches, key=lambda n: (n is not None, (n or "").encode()))
    grown = {}
    for name in names:
        ordered = sorted(branches[name], key=lambda r: (r[0] is not None, r[0] or 0, hashed(r)))
        grown[name] = ordered, *climb([hashed(r) for r in ordered])
    root, trunk = climb([grown[name][1] for name in names])
    found = []
    for name, above in zip(names, trunk):
        ordered, subroot, paths = grown[name]
        for row, path in zip(ordered, paths):
            node = copy.get(row[0])
            for left, right in path + above:
                node = node and digest(left, node, right)
            proof = digest(*[left + right for left, right in path + above])
            found.append((row[0], hashed(row), subroot, root, proof, node, node == root))
    return found


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 9, None: 1}, {"en": 1300, "de": 513, "": 64, None: 3}])
def test_proofs_equal_those_of_a_plain_tree(spark, sizes):
    rng = random.Random(5)
    ids = rng.sample(range(10_000), sum(sizes.values()))
    rows = [(ids.pop(), lang, rng.choice(["", "é", "A b", None]), "x", "y") for lang, n in sizes.items() for _ in range(n)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    copy = docs.filter("doc_id % 7 <> 0").withColumn("text", F.lower("text"))
    changed = {r[0]: hashed((r[0], r[1], r[2] and r[2].lower())) for r in rows if r[0] % 7}
    found = merkle.verify_copy(docs, copy, COLUMNS)
    assert sorted(map(tuple, found.collect())) == sorted(expected(rows, changed))


def test_repeated_rows_null_keys_and_no_rows(spark):
    rows = [(1, "en", "a", "", ""), (1, "en", "a", "", ""), (1, "en", "b", "", ""), (None, "en", "c", "", "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = merkle.verify_copy(docs, docs, COLUMNS).collect()
    assert len(found) == 4 and all(row.verified for row in found)
    assert sorted(row.leaf for row in found) == sorted(map(hashed, rows))
    assert merkle.verify_copy(docs.limit(0), docs, COLUMNS).count() == 0
