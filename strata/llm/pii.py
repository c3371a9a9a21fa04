"""Personal data in texts: fixed patterns, and a learned tagger that finds what they miss.

The patterns find email addresses, IPv4 addresses, card numbers and phone
numbers that are complete and well formed.  The tagger, a character-level
bidirectional LSTM with CRF transitions, learns from spans what personal data
looks like and where it ends.  It reads every stretch of text with a digit or an
at sign, without which nothing identifies somebody, in overlapping windows; each
character's tag comes from the window it lies deepest in, and spans are put
together across windows.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.tagger import Tagger, train

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # start, number of the kind, end

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Every well-formed number of the three kinds holds such a stretch.
_NUMBER = re.compile(r"[0-9][0-9 .()+-]{5,}[0-9]")
# Whatever is written between blanks and holds a digit or an at sign.
_SIGNED = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")

WINDOW, CONTEXT = 96, 24
# The tagger is fitted on at most this many windows of the corpus.
SAMPLE = 1500
# Texts that are masked at a time.
TOGETHER = 500


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            end = found.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def pattern_spans(text: str) -> list[Span]:
    """Well-formed personal data: leftmost matches of each kind, sorted by start, then kind."""
    spans = [(a, 0, b) for a, b in _emails(text)] if "@" in text else []
    if _NUMBER.search(text):
        for m in _IP.finditer(text):
            if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
                spans.append((m.start(), 1, m.end()))
        for m in _CARD.finditer(text):
            digits = _digits(m[0])
            if 14 <= len(digits) <= 19 and _luhn(digits):
                spans.append((m.start(), 2, m.end()))
        spans += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(spans)


def windows(text: str) -> list[int]:
    """Starts of overlapping windows that cover all words with a digit or an at sign, and what is around them."""
    starts: list[int] = []
    for a, b in (m.span() for m in _SIGNED.finditer(text)):
        at = max(a - CONTEXT, 0)
        if starts and at < starts[-1] + WINDOW // 2:
            at = starts[-1] + WINDOW // 2
        while not starts or starts[-1] + WINDOW < b + CONTEXT:
            starts.append(at)
            at += WINDOW // 2
    return starts


def _tags(text: str, spans: list[Span]) -> np.ndarray:
    """0 outside, then for each kind the tags of a first and of a later character."""
    tags = np.zeros(len(text), np.int64)
    for start, kind, end in spans:
        tags[start:end] = 2 * kind + 2
        tags[start] = 2 * kind + 1
    return tags


def examples(text: str, spans: list[Span]) -> list[tuple[str, np.ndarray]]:
    """Each window of a text with the tags of its characters."""
    tags = _tags(text, spans)
    return [(text[at : at + WINDOW], tags[at : at + WINDOW]) for at in windows(text)]


def _loose_forms(kind: int, body: str) -> list[str]:
    """Other ways to write a well-formed piece of personal data."""
    if kind == 0:
        return [body.replace("@", at) for at in (" @ ", " @", "@ ")]
    groups = re.findall("[0-9]+", body)
    if kind == 1:
        return [dot.join(groups) for dot in (" . ", ". ", " .")]
    digits = "".join(groups)
    if kind == 2:
        fours = [digits[i : i + 4] for i in range(0, len(digits), 4)]
        return [gap.join(fours) for gap in (".", " - ", "  ")]
    # The country code is the first group, or what goes beyond ten digits.
    area = "".join(groups[1:]) if len(groups) > 2 else digits[-10:]
    parts = [area[:-7], area[-7:-4], area[-4:]] if len(area) > 7 else [area[:-4], area[-4:]]
    local = [gap.join(parts) for gap in ("-", " ", ".")]
    return [*local, f"({parts[0]}) {'-'.join(parts[1:])}", f"0{local[1]}", f"{digits[: -len(area)]} {local[0]}".strip()]


def loosened(text: str, spans: list[Span], turn: int) -> tuple[str, list[Span]]:
    """The text with each span written in a form that the patterns reject, and where the spans are then.

    ``turn`` chooses among the forms.
    """
    parts, moved, end, size = [], [], 0, 0
    for start, kind, stop in spans:
        if start < end:
            continue
        forms = [f for f in _loose_forms(kind, text[start:stop]) if not pattern_spans(f)] or [text[start:stop]]
        form = forms[turn % len(forms)]
        size += start - end
        moved.append((size, kind, size + len(form)))
        parts += [text[end:start], form]
        end, size = stop, size + len(form)
    return "".join([*parts, text[end:]]), moved


def with_loose_forms(found: list[tuple[str, np.ndarray]]) -> list[tuple[str, np.ndarray]]:
    """The windows, and those with personal data once more with another way to write it."""
    out = list(found)
    for text, tags in found:
        spans = _reconciled(text, [0], tags[None])
        # A span at the edge may go on outside the window.
        if spans and spans[0][0] > 0 and spans[-1][2] < WINDOW:
            other, moved = loosened(text, spans, len(out))
            out.append((other[:WINDOW], _tags(other, moved)[:WINDOW]))
    return out


def _reconciled(text: str, starts: list[int], tags: np.ndarray) -> list[Span]:
    """Spans of a text from the tags of its windows."""
    best: dict[int, tuple[int, int]] = {}
    for at, row in zip(starts, tags):
        for i in np.flatnonzero(row).tolist():
            best.setdefault(at + i, (-1, 0))
    for at, row in zip(starts, tags):
        for i in range(min(WINDOW, len(text) - at)):
            if at + i in best:
                best[at + i] = max(best[at + i], (min(i, WINDOW - i), int(row[i])))
    spans: list[list[int]] = []
    for place, (_, tag) in sorted(best.items()):
        if not tag:
            continue
        kind = (tag - 1) // 2
        if spans and spans[-1][2] == place and spans[-1][1] == kind and tag % 2 == 0:
            spans[-1][2] = place + 1
        else:
            spans.append([place, kind, place + 1])
    return [(a, k, b) for a, k, b in spans]


def _plausible(text: str, span: Span) -> bool:
    """Whether a tagged span can identify somebody: an at sign inside an address, or enough digits, for a card also their check digit."""
    start, kind, end = span
    body = text[start:end]
    if kind == 0:
        return "@" in body[1:-1]
    if kind == 2 and not _luhn(_digits(body)):
        return False
    return len(_digits(body)) >= (4, 14, 7)[kind - 1] and (kind != 1 or body.count(".") == 3)


def find_all(texts: list[str], tagger: Tagger | None) -> list[tuple[list[Span], list[Span]]]:
    """For each text the spans of the patterns, and those that the tagger adds apart from them."""
    starts = [windows(t) for t in texts]
    cut = [t[at : at + WINDOW] for t, places in zip(texts, starts) for at in places]
    tags = tagger.decode(cut, WINDOW) if tagger and cut else np.zeros((len(cut), WINDOW), int)
    found, used = [], 0
    for text, places in zip(texts, starts):
        base = pattern_spans(text)
        tagged = _reconciled(text, places, tags[used : used + len(places)])
        used += len(places)
        apart = [s for s in tagged if _plausible(text, s) and not any(s[0] < b and a < s[2] for a, _, b in base)]
        found.append((base, apart))
    return found


def learn(docs: DataFrame, text: str = "text", sample: int = SAMPLE) -> Tagger | None:
    """Fit a tagger on windows of the corpus, labelled with the spans of the patterns.

    The windows are learned as they are and with their personal data written
    in ways that the patterns reject, such as phone numbers without a plus.
    Takes at most ``sample`` different windows, those that come first by hash.
    None if no text holds a place to look at.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # What comes first among all windows also does among those of its task.
        first: set[tuple[int, str, bytes]] = set()
        for rows in batches:
            for t in rows["body"]:
                for part, tags in examples(t, pattern_spans(t)):
                    place = xxhash.xxh64_intdigest(part.encode("utf-8", "surrogatepass")) >> 1
                    first.add((place, part, tags.astype(np.uint8).tobytes()))
                if len(first) > 4 * sample:
                    first = set(heapq.nsmallest(sample, first))
        yield pd.DataFrame(heapq.nsmallest(sample, first), columns=["place", "body", "tags"])

    texts = docs.select(F.col(text).alias("body")).filter(F.col("body").rlike("[0-9@]"))
    cuts = texts.mapInPandas(cut, "place long, body string, tags binary").distinct()
    rows = cuts.orderBy("place", "body", "tags").limit(sample).collect()
    found = with_loose_forms([(r["body"], np.frombuffer(r["tags"], np.uint8).astype(np.int64)) for r in rows])
    return train(found, WINDOW, 2 * len(KINDS) + 1) if found else None


def find_personal_data(docs: DataFrame, tagger: Tagger | None, text: str = "text", key: str = "doc_id") -> DataFrame:
    """For every row ``key, base, added``: two lists of spans ``kind, start, end``.

    ``base`` holds what the patterns find, ``added`` what only the tagger
    finds.  Places count code points, ends are exclusive.  Null and empty texts
    have none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        named = lambda spans: [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans]
        for rows in batches:
            found = find_all([t or "" for t in rows["body"]], shared.value)
            yield pd.DataFrame({"id": rows["id"], "base": [named(b) for b, _ in found], "added": [named(a) for _, a in found]})

    kind = docs.schema[key].dataType.simpleString()
    spans = "array<struct<kind: string, start: int, end: int>>"
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("body"))
    return rows.mapInPandas(run, f"id {kind}, base {spans}, added {spans}").withColumnRenamed("id", key)


def masked(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by its kind in brackets; spans that overlap become one."""
    parts, end = [], 0
    for start, kind, stop in sorted(spans):
        if start >= end:
            parts += [text[end:start], f"[{KINDS[kind].upper()}]"]
        end = max(end, stop)
    return "".join([*parts, text[end:]])


def mask_personal_data(docs: DataFrame, tagger: Tagger | None, text: str = "text") -> DataFrame:
    """``docs`` with all personal data in ``text`` masked; null stays null."""
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    @F.arrow_udf("string")
    def clean(texts: pa.Array) -> pa.Array:
        parts = []
        for at in range(0, len(texts), TOGETHER):
            some = texts.slice(at, TOGETHER).to_pylist()
            found = find_all([t or "" for t in some], shared.value)
            parts.append(pa.array([t if t is None else masked(t, b + a) for t, (b, a) in zip(some, found)], pa.string()))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    return docs.withColumn(text, clean(F.col(text)))
