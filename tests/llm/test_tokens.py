import base64
import zlib

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from strata.llm.bpe import PATTERN, encode_documents, encode_piece, load_encoding
from strata.llm.packing import pack, pack_documents
from strata.llm.token_files import decode_block, encode_block, read_tokens, write_tokens
from strata.llm.tokens import Encoder, vocabulary_file
from strata.workspace import fresh_dir
from tests.llm.odd_texts import ODD

VOCABULARY = vocabulary_file("byte_bpe_50k.json")
RANKS = vocabulary_file("byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_file(VOCABULARY)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def cached():
    with open(VOCABULARY, encoding="utf-8") as f:
        return Encoder(f.read())


def test_unit_cache_equals_plain_encoding(plain, cached):
    for text in ODD:
        assert np.frombuffer(cached.ids(text), "<u4").tolist() == plain(text)


@settings(deadline=None, max_examples=300)
@given(st.text(st.sampled_from(" \n\t\r\x0b\x1c\x85\xa0 　ab'sl1!é日"), max_size=30))
def test_unit_cache_on_any_blanks(plain, cached, text):
    assert np.frombuffer(cached.ids(text), "<u4").tolist() == plain(text)


def test_pieces_hold_each_token_once(spark, plain):
    texts = dict(enumerate(ODD * 20, 3))
    rows = pack_documents(spark.createDataFrame([(k, t, 1) for k, t in texts.items()], "doc_id long, text string, start int"), VOCABULARY).collect()
    found, sequences = {}, {}
    for r in rows:
        found.setdefault(r["doc_id"], []).append((r["start"], bytes(r["ids"])))
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        assert len(r["ids"]) == 4 * r["length"]
    for key, text in texts.items():
        assert np.frombuffer(b"".join(b for _, b in sorted(found[key])), "<u4").tolist() == [*plain(text), 0]
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at and length > 0
            at += length
        assert at <= 1024


def test_little_padding():
    lengths = np.random.default_rng(4).lognormal(6, 1, 5000).astype(int) + 1
    pieces = pack(lengths)
    assert pieces["length"].sum() == lengths.sum()
    assert pieces["sequence"].nunique() * 1024 < 1.01 * lengths.sum()
    assert len(pack(np.zeros(0, int))) == 0


def test_long_texts_encode_as_whole_ones(spark):
    with open(RANKS, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    encoding = tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD)], "doc_id long, text string, part string")
    for chunk, overlap in ((32_768, 1024), (50, 20), (7, 5)):
        got = {r["doc_id"]: r for r in encode_documents(docs, RANKS, chunk=chunk, overlap=overlap).collect()}
        for i, text in enumerate(ODD):
            assert got[i]["ids"] == encoding.encode_ordinary(text or ""), (chunk, text[:40])
            assert bytes(got[i]["decoded"]) == (text or "").encode()


def test_runs_of_white_space_of_any_length(spark):
    with open(RANKS, encoding="utf-8") as f:
        ranks = f.read()
    whole = load_encoding(ranks)
    for text in (" " * 20_000, " " * 20_000 + "a", "a" + "\n" * 15_000 + "b c", "x" + " \t" * 9000 + " ,", "é" + "\u3000" * 12_000 + "é"):
        assert encode_piece(ranks, text) == whole.encode_ordinary(text), text[:3]
    runs = [" " * 3_000_000, "a" + "\n" * 2_000_000 + "b", " \n\t" * 700_000 + "c"]
    docs = spark.createDataFrame(list(enumerate(runs)), "doc_id long, text string")
    found = {r["doc_id"]: bytes(r["decoded"]) for r in encode_documents(docs, RANKS).collect()}
    assert found == {i: run.encode() for i, run in enumerate(runs)}


@given(st.lists(st.integers(0, 2**32 - 1), min_size=1, max_size=200))
def test_blocks_round_trip(ids):
    assert decode_block(b"xx" + encode_block(np.array(ids, np.uint32)), 2).tolist() == ids


def test_files_follow_the_keys(spark, plain):
    texts = dict(zip(range(900, 0, -7), ODD * 5))
    path = fresh_dir(spark, "token-test")
    write_tokens(spark.createDataFrame([(k, t, 0) for k, t in texts.items()], "doc_id long, text string, range int"), path, VOCABULARY)
    rows = {r["doc_id"]: r for r in read_tokens(spark, path).collect()}
    at = 0
    for key in sorted(texts):
        ids = np.array([*plain(texts[key]), 2], "<u4").tobytes()
        assert rows[key]["start"] == at and zlib.crc32(rows[key]["ids"]) == zlib.crc32(ids)
        at += len(ids) // 4
    ordered = [k for r in spark.read.parquet(path).orderBy("range", "start").collect() for k in r["keys"]]
    assert ordered == sorted(texts)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    path = fresh_dir(spark, "token-test")
    write_tokens(docs, path, VOCABULARY)
    assert read_tokens(spark, path).count() == pack_documents(docs, VOCABULARY).count() == encode_documents(docs, RANKS).count() == 0
