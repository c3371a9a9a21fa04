"""Token ids of whole texts with a byte-level BPE vocabulary file.

A byte-level BPE never merges across the start of a run of blanks, so a text
can be cut there and each unit, blanks and the word after them, be encoded on
its own.  Plain text is cut further, into the vocabulary's own pre-tokens, so
that a word and the same word before a comma are one.  Pieces recur: each worker
encodes a piece once and looks it up from then on, up to a fixed number of
pieces; those met first are the frequent ones.
"""

from __future__ import annotations

import os
import re
import struct
from functools import lru_cache

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession

ID = np.dtype("<u4")
_UNITS = re.compile(r"[ \t\n\r]*[^ \t\n\r]+|[ \t\n\r]+")
# Any other white space may join a run of blanks, which must then not be cut.
_RARE_BLANKS = re.compile("[\x0b\x0c\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
# Pieces that a worker process keeps; 600,000 take about 150 MB.
KEPT_UNITS, _KEPT_LENGTH = 600_000, 64
# Blanks, Latin letters and visible ASCII: such texts are split here as the vocabulary's own splitter does.
_PLAIN = re.compile(r"[ \t\n\r!-~À-ÖØ-öø-ɏ]*")
_PRE_TOKENS = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-zÀ-ÖØ-öø-ɏ]+| ?[0-9]+| ?[^\s0-9A-Za-zÀ-ÖØ-öø-ɏ]+|\s+(?!\S)|\s+"
)
# Vocabulary files write a byte as its Latin-1 character if that is visible, and the others as characters from 256 on.
_HIDDEN = [*range(33), *range(127, 161), 173]
_BYTES = {byte: 256 + i for i, byte in enumerate(_HIDDEN)}


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def shared_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """The file's text, read here and sent to the executors, which may not see the file."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


class Encoder(dict):
    """Maps texts to token ids; as a dictionary it holds the ids of units, as bytes."""

    def __init__(self, vocabulary: str, kept: int = KEPT_UNITS) -> None:
        super().__init__()
        self.kept = kept
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.merge = self.tokenizer.model.tokenize

    def _encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, ID).tobytes()

    def __missing__(self, unit: str) -> bytes:
        if _PLAIN.fullmatch(unit):
            written = unit.encode().decode("latin-1").translate(_BYTES)
            found = [token.id for token in self.merge(written)]
            ids = struct.pack(f"<{len(found)}I", *found)
        else:
            ids = self._encode(unit)
        if len(unit) <= _KEPT_LENGTH and len(self) < self.kept:
            self[unit] = ids
        return ids

    def ids(self, text: str | None) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers; none for an empty or null text."""
        if not text:
            return b""
        if _PLAIN.fullmatch(text):
            return self._joined(_PRE_TOKENS.findall(text))
        if _RARE_BLANKS.search(text):
            return self._encode(text)
        # A plain unit may be several pre-tokens; the others are left to the library.
        return b"".join([self._joined(_PRE_TOKENS.findall(u)) if _PLAIN.fullmatch(u) else self[u] for u in _UNITS.findall(text)])

    def _joined(self, parts: list[str]) -> bytes:
        return b"".join([self[part] for part in parts])


@lru_cache(maxsize=2)
def load_encoder(vocabulary: str, kept: int = KEPT_UNITS) -> Encoder:
    """One encoder for each worker process and vocabulary."""
    return Encoder(vocabulary, kept)
