import random
import re

import xxhash

from strata.operators.graph import components
from strata.llm.simhash import drop_near_duplicates, near_duplicates, near_links, simhash


def plain_print(text):
    low = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    if not words:
        return 0
    parts = [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def grouped(items, linked):
    """Smallest item reachable from each, by plain search."""
    root = {}
    for start in sorted(items):
        todo = [start]
        while todo:
            x = todo.pop()
            if x not in root:
                root[x] = start
                todo += [y for y in items if y not in root and linked(x, y)]
    return root


def texts():
    rng = random.Random(1)
    word = lambda: "".join(rng.choices("abcdeÉZ", k=4))
    out = [None, "", " \n", "ONE", "one", "two words", "É é", "a " * 30_000]
    for _ in range(25):
        base = [word() for _ in range(400)]
        out.append(" ".join(base))
        for _ in range(4):
            edited = list(base)
            edited[rng.randrange(400)] = word()
            out.append("\t".join(edited))
    return out


def test_groups_equal_brute_force(spark):
    docs = dict(enumerate(texts(), 5))
    prints = {k: plain_print(t) for k, t in docs.items()}
    assert prints == {k: simhash(t) for k, t in docs.items()}
    want = grouped(list(docs), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    table = spark.createDataFrame([(k, t, "x") for k, t in docs.items()], "doc_id long, text string, node string")
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in near_duplicates(table).collect()}
    assert got == {k: (f"{prints[k]:016x}", want[k]) for k in docs}
    assert len(set(want.values())) < len(docs) - 50
    kept = drop_near_duplicates(table)
    assert kept.columns == table.columns and {r["doc_id"] for r in kept.collect()} == set(want.values())


def test_texts_that_share_a_key_are_judged_one_by_one(spark):
    rows = [(1, "one two three"), (5, "one  two three"), (5, "quite another text"), (6, None), (7, None), (7, "a third text"), (None, "one two three")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {tuple(r) for r in kept.collect()} == {rows[i] for i in (0, 2, 3, 5, 6)}


def test_crowded_shards_lose_no_link(spark):
    rng = random.Random(2)
    values = {0}
    while len(values) < 300:
        values.add(rng.choice(sorted(values)) ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64))
    values = sorted(values)
    table = spark.createDataFrame([(i, v - (v >> 63 << 64)) for i, v in enumerate(values)], "node long, print long")
    want = grouped(range(300), lambda a, b: (values[a] ^ values[b]).bit_count() <= 4)
    for chunk in (7, 4096):
        found = {r["node"]: r["root"] for r in components(near_links(table, 4, chunk)).collect()}
        assert {i: found.get(i, i) for i in range(300)} == want


def test_components_of_a_long_chain(spark):
    order = random.Random(3).sample(range(200), 200)
    links = spark.createDataFrame(list(zip(order, order[1:])) + [(500, 501), (7, 7)], "a long, b long")
    found = {r["node"]: r["root"] for r in components(links).collect()}
    assert found == {**dict.fromkeys(range(1, 200), 0), 501: 500}


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
