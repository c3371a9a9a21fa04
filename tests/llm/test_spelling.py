import random
import re
from collections import Counter

import pytest

from strata.llm import spelling
from tests.llm.odd_texts import ODD


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(texts, shortest=7, least=2, ratio=10):
    runs = [run for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or "") if len(run) >= shortest]
    counts = Counter(re.sub("[A-Z]", lambda m: m.group().lower(), run) for run in runs)
    counts = {word: n for word, n in counts.items() if n >= least}
    near = {word: [other for other in counts if one_edit(word, other)] for word in counts}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        forms[word] = best if best and counts[best] >= ratio * counts[word] else None
    rows = []
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        form = forms[word]
        rows.append((word, form, root, n, len(near[word]), counts.get(form)))
    return sorted(rows)


def texts_with_variants(seed: int) -> list[str]:
    """Made-up words of few letters with variants one or two edits away, some of them frequent."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("eanhdkyzéÉ", k=rng.randint(7, 9))) for _ in range(12)]
    texts = []
    for word in words:
        texts.append(" ".join([word] * rng.choice([1, 2, 40, 400])))
        for _ in range(8):
            at, letter = rng.randrange(len(word)), rng.choice("eandDhkx")
            changed = rng.choice([word[:at] + word[at + 1 :], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :]])
            texts.append(f"{changed}, " * rng.choice([1, 2, 4, 30]))
            word = rng.choice([word, changed])
    return texts


@pytest.mark.parametrize("seed,shard_words", [(4, 50_000), (15, 20), (16, 1)])
def test_variants_equal_those_of_comparing_all_words(spark, seed, shard_words):
    texts = texts_with_variants(seed) + ODD
    docs = spark.createDataFrame([(t, "n") for t in texts], "text string, word string").repartition(3)
    found = sorted(map(tuple, spelling.group_spellings(docs, shard_words=shard_words).collect()))
    wanted = expected(texts)
    assert found == wanted
    assert any(row[1] for row in wanted) and any(row[2] != (row[1] or row[0]) for row in wanted)


def test_no_words(spark):
    docs = spark.createDataFrame([("a few short words",), ("",), (None,)], "text string")
    assert spelling.group_spellings(docs).count() == 0


def test_letter_counts_sum_to_the_length(spark):
    words = spark.createDataFrame([("zébrahat",), ("eeeeeee",)], "word string")
    found = [row[0] for row in words.select(spelling.letter_counts()).collect()]
    assert [sum(counts) for counts in found] == [8, 7] and found[1][0] == 7
