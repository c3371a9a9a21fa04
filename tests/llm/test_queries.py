"""The queries' digest columns, against the tokenizers' own libraries and plain Python over whole tables."""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from strata.llm import queries
from strata.llm.bpe import load_encoding
from strata.llm.tokens import vocabulary_file


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def texts_of(folder):
    table = pq.read_table(f"{folder}/documents.parquet", columns=["doc_id", "text"])
    return [(key, text or "") for key, text in zip(*(column.to_pylist() for column in table.columns))]


def token_bytes(folder, end):
    """For every document its key and its ids with an end id, as little-endian integers."""
    tokenizer = Tokenizer.from_file(vocabulary_file("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    rows = texts_of(folder)
    encoded = tokenizer.encode_batch([text for _, text in rows], add_special_tokens=False)
    return [(key, np.array([*e.ids, end], "<u4")) for (key, _), e in zip(rows, encoded)]


def in_order(rows):
    return sorted(rows, key=lambda row: tuple((value is not None, value) for value in row))


def test_pieces_carry_the_checksum_of_their_ids(spark, folder):
    documents = {}
    for key, ids in token_bytes(folder, 0):
        documents.setdefault(key, []).append(ids)
    covered = Counter()
    for piece in queries.packed_pieces(spark, folder).collect():
        start, end = piece["start"], piece["start"] + piece["length"]
        candidates = [ids for ids in documents[piece["doc_id"]] if len(ids) == piece["doc_tokens"]]
        assert piece["ids_crc32"] in {zlib.crc32(ids[start:end].tobytes()) for ids in candidates}
        covered[piece["doc_id"]] += piece["length"]
    assert covered == {key: sum(map(len, ids)) for key, ids in documents.items()}


def test_encoded_documents_carry_digests_of_ids_and_bytes(spark, folder):
    with open(vocabulary_file("byte_bpe_multi_50k.tiktoken"), encoding="utf-8") as f:
        encoding = load_encoding(f.read())
    want = []
    for key, text in texts_of(folder):
        ids = encoding.encode_ordinary(text)
        listed = ",".join(map(str, ids)).encode()
        want.append((key, len(ids), hashlib.sha256(listed).hexdigest(), hashlib.sha256(text.encode()).hexdigest()))
    assert in_order(map(tuple, queries.encoded_documents(spark, folder).collect())) == in_order(want)


def test_token_files_give_back_all_ids(spark, folder):
    rows = queries.token_files_read_back(spark, folder).collect()
    want = [(key, len(ids), zlib.crc32(ids.tobytes())) for key, ids in token_bytes(folder, 2)]
    assert in_order((r["doc_id"], r["n_tokens"], r["ids_crc32"]) for r in rows) == in_order(want)
    at = 0
    for row in sorted(rows, key=lambda r: r["start"]):
        assert row["start"] == at
        at += row["n_tokens"]


def test_repeated_passages_equal_a_count_of_all_windows(spark, folder):
    rows = [(key, re.findall(r"[^\x20\x09-\x0D]+", text)) for key, text in texts_of(folder)]
    seen = Counter(tuple(words[i : i + 35]) for _, words in rows for i in range(len(words) - 34))
    want = []
    for key, words in rows:
        gone = set()
        for i in range(len(words) - 34):
            if seen[tuple(words[i : i + 35])] > 1:
                gone.update(range(i, i + 35))
        kept = " ".join(word for i, word in enumerate(words) if i not in gone)
        want.append((key, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    found = queries.repeated_passages(spark, folder).select("doc_id", "n_words", "n_removed", "kept_sha256")
    assert in_order(map(tuple, found.collect())) == in_order(want)
    assert any(row[2] for row in want)
