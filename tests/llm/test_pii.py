import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from strata.llm import pii
from strata.llm.pii import KINDS, find_personal_data, learn, mask_personal_data, masked, pattern_spans
from strata.llm.tagger import Tagger

# All personal data in this file is made up for the tests.
PATTERNS = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]


def plain_spans(text):
    def luhn(d):
        return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0

    out = []
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = (True, kind == 1 and all(int(p) <= 255 for p in m[0].split(".")), 14 <= len(digits) <= 19 and luhn(digits), 10 <= len(digits) <= 15)
            if good[kind]:
                out.append((m.start(), kind, m.end()))
    return sorted(out)


@settings(deadline=None, max_examples=600)
@given(st.lists(st.sampled_from(["a", "b@", "@", ".", "c.de", "_", "+", "1", "25", "255.", "0.0.1", " ", "-", "(0", ") 555-", "4111 1111 1111 1111", "+1 (", "é", "7" * 9]), max_size=14).map("".join))
def test_patterns_equal_plain_matching(text):
    assert pattern_spans(text) == plain_spans(text)


def test_long_runs_take_linear_time():
    for text in ("9" * 300_000, "a" * 300_000, "1." * 100_000 + "x", "a@" * 100_000):
        assert len(pattern_spans(text)) <= 25_000


def test_gradients():
    tagger, rng = Tagger.new(4), np.random.default_rng(0)
    codes, tags = rng.integers(0, 128, (3, 6)), rng.integers(0, 4, (3, 6))
    _, slopes = tagger.loss(codes, tags)
    for field, slope in zip(vars(tagger).values(), slopes):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        field[at] += 1e-5
        up = tagger.loss(codes, tags)[0]
        field[at] -= 2e-5
        down = tagger.loss(codes, tags)[0]
        field[at] += 1e-5
        assert abs((up - down) / 2e-5 - slope[at]) < 1e-4


def texts(seed):
    rng = random.Random(seed)
    number = lambda n: "".join(rng.choices("0123456789", k=n))
    data = lambda: rng.choice([f"{number(2)}@mail{number(1)}.example.com", f"10.{number(2)}.1.{number(1)}", f"+1 ({number(3)}) 555-{number(4)}"])
    words = lambda: " ".join("".join(rng.choices("abcdef", k=5)) for _ in range(rng.randrange(5, 40)))
    return [f"{words()} {data()} {words()}" for _ in range(400)]


def test_tagger_learns_spans_and_base_spans_stay(spark):
    rows = [*enumerate(texts(6)), (900, None), (901, ""), (None, "x" * 200_000 + " a@b.cd")]
    docs = spark.createDataFrame([(*r, "own") for r in rows], "doc_id long, text string, base string")
    tagger = learn(docs)
    held = texts(7)
    marks = tagger.decode([t[-96:] for t in held], 96)
    hits = total = 0
    for text, row in zip(held, marks):
        shift = max(len(text) - 96, 0)
        for a, kind, b in pattern_spans(text):
            if a > shift + 5:
                total += 1
                hits += (row[a - shift + 1 : b - shift - 1] == 2 * kind + 2).all()
    assert hits > 0.9 * total > 50
    found = {r["doc_id"]: r for r in find_personal_data(docs, tagger).collect()}
    for key, text in rows:
        base = [(s["start"], KINDS.index(s["kind"]), s["end"]) for s in found[key]["base"]]
        assert base == pattern_spans(text or "")
        assert not any(s["start"] < b and a < s["end"] for s in found[key]["added"] for a, _, b in base)
    clean = {r["doc_id"]: r["text"] for r in mask_personal_data(docs, tagger).collect()}
    assert clean[900] is None and clean[901] == "" and clean[None].endswith(" [EMAIL]")
    assert not any(pattern_spans(t or "") for t in clean.values())


def test_tagger_adds_forms_that_the_patterns_reject(spark):
    tagger = learn(spark.createDataFrame([(t,) for t in texts(8)], "text string"))
    rng, rows = random.Random(9), []
    for n, text in enumerate(texts(10)[:200]):
        a, kind, b = pattern_spans(text)[0]
        d = re.findall("[0-9]+", text[a:b])
        form = [text[a:b].replace("@", " @ "), " . ".join(d), rng.choice(["-", " ", "."]).join(d[1:]) if n % 2 else f"({d[1]}) {'-'.join(d[2:])}"][min(kind, 2)]
        assert not pattern_spans(form)
        rows.append((n, text[:a] + form + text[b:], kind, a, a + len(form)))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    added = {r["doc_id"]: [tuple(s) for s in r["added"]] for r in find_personal_data(docs, tagger).collect()}
    for kind in (0, 1, 3):
        hits = [added[n] == [(KINDS[k], a, b)] for n, _, k, a, b in rows if k == kind]
        assert sum(hits) > 0.8 * len(hits) > 30


def test_copies_do_not_crowd_out_other_windows(spark, monkeypatch):
    learned = []
    monkeypatch.setattr(pii, "train", lambda found, *_: learned.extend(t for t, _ in found))
    rows = [(f"write to {n % 8 if n < 40 else 0}@mail.example.com",) for n in range(4000)]
    learn(spark.createDataFrame(rows, "text string").repartition(3), sample=8)
    assert {r[0] for r in rows} <= set(learned) and len(learned) <= 16


def test_every_word_with_a_digit_or_at_sign_is_read():
    # A phone number with slashes and an address longer than a window.
    for word in ("06/12/34/56/78", "a" * 150 + "@mail.example.com"):
        text = "plain words " * 30 + word + " plain words" * 30
        covered = {at + i for at in pii.windows(text) for i in range(pii.WINDOW)}
        assert covered.issuperset(range(360, 360 + len(word)))


def test_overlapping_spans_are_masked_once():
    assert masked("ab cd ef", [(0, 0, 4), (3, 1, 5), (6, 2, 8)]) == "[EMAIL] [CARD]"


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "plain words")], "doc_id long, text string")
    assert learn(docs) is None
    assert find_personal_data(docs, None).collect()[0]["base"] == []
    assert find_personal_data(docs.limit(0), None).count() == 0
