import hashlib
import random
import re
from collections import Counter

from strata.llm.repeats import remove_repeats


def brute_force(rows, width):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in rows]
    seen = Counter(tuple(w[i : i + width]) for w in words for i in range(len(w) - width + 1))
    out = []
    for (key, _), w in zip(rows, words):
        gone = {j for i in range(len(w) - width + 1) if seen[tuple(w[i : i + width])] > 1 for j in range(i, i + width)}
        kept = " ".join(x for j, x in enumerate(w) if j not in gone)
        out.append((key, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out, key=str)


def corpus(seed, words, width):
    """Invented texts with shared passages around the window's width, copies, and words that repeat."""
    rng = random.Random(seed)
    some = lambda n: [f"w{rng.randrange(words)}é" for _ in range(n)]
    shared = [some(rng.choice([width - 1, width, width + 1, 3 * width])) for _ in range(12)]
    rows = [(None, "a b"), (1, None), (2, ""), (3, " \n "), (4, "same " * (3 * width)), (5, "a b " * width), (5, "a b " * width)]
    for key in range(10, 60):
        parts = [some(rng.randrange(2 * width))]
        for passage in rng.sample(shared, rng.randrange(4)):
            cut = rng.randrange(len(passage))
            parts += [passage[cut:] if rng.random() < 0.3 else passage, some(rng.randrange(width))]
        rows.append((key, rng.choice([" ", "\n", "  "]).join(w for p in parts for w in p)))
    return rows + [(k + 100, t) for k, t in rows[20:30]]


def test_equals_brute_force(spark):
    for seed, words, width, phrase in ((1, 5000, 35, 12), (2, 3, 8, 3), (3, 40, 10, 4)):
        rows = corpus(seed, words, width)
        docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, doc int")
        got = remove_repeats(docs, passage=width, phrase=phrase).collect()
        found = sorted(((r["doc_id"], r["n_words"], r["n_removed"], r["kept_sha256"]) for r in got), key=str)
        assert found == brute_force(rows, width)
        assert all(r["kept"] is None or hashlib.sha256(r["kept"].encode()).hexdigest() == r["kept_sha256"] for r in got)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
