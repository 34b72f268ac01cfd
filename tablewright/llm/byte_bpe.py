"""Byte-level BPE with a sentencepiece model written from a rank file.

The model is serialised straight from the vocabulary: every byte stands for a
printable character, so a token's bytes become a piece, and its score is its
negative rank, so that sentencepiece merges in rank order.  Texts are cut into
pre-tokens first and each is encoded by itself.
"""

from __future__ import annotations

import base64
import os
import re
import struct
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How texts are split before encoding with the ``.tiktoken`` rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes as characters: none of these is white space or a control character.
BYTE_CHARS = "".join(chr(0x100 + b) for b in range(256))
#: Longer parts of a text are encoded each time; others are remembered, up to so
#: many characters and ids in all.
LONGEST, MOST = 40, 4_000_000
#: Rows that a task hands back at a time, which bounds its memory.
ROWS = 500

_NORMAL, _UNKNOWN, _BPE = 1, 2, 2


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a ``.tiktoken`` file by rank, which must run from 0."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks[rank] for rank in range(len(ranks))]


def default_ranks() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def _varint(value: int) -> bytes:
    out = bytearray()
    while value > 127:
        out.append(value & 127 | 128)
        value >>= 7
    return bytes([*out, value])


def _number(field: int, value: int) -> bytes:
    return _varint(field << 3) + _varint(value)


def _block(field: int, value: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(value)) + value


def _piece(text: str, score: float, kind: int) -> bytes:
    return _block(1, _block(1, text.encode()) + _varint(2 << 3 | 5) + struct.pack("<f", score) + _number(3, kind))


def model_bytes(tokens: list[bytes]) -> bytes:
    """A sentencepiece BPE model of the tokens, whose ids are their ranks.

    Fields: 1 pieces (text, score, type); 2 trainer settings (3 model type,
    40-43 ids of the unknown, begin, end and padding pieces, here only the
    first); 3 normaliser (1 name, 3-5 no change to white space).
    """
    none = (1 << 64) - 1
    pieces = b"".join(
        _piece("".join(BYTE_CHARS[b] for b in token), -rank, _NORMAL) for rank, token in enumerate(tokens)
    )
    trainer = _number(3, _BPE) + _number(40, len(tokens)) + b"".join(_number(f, none) for f in (41, 42, 43))
    normaliser = _block(1, b"identity") + b"".join(_number(f, 0) for f in (3, 4, 5))
    return pieces + _piece(" ", 0, _UNKNOWN) + _block(2, trainer) + _block(3, normaliser)


class Encoder:
    """Turns a text into its token ids; ``Encoder(model)(text)``.

    Pre-tokens never reach across a space, except where white space stands on
    both sides of it.  So most texts are looked up word by word, and the words
    not met before are encoded together.
    """

    def __init__(self, model: bytes, most: int = MOST):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.split = regex.compile(SPLIT).findall
        self.inside_space = re.compile(r"\s (?:\s|\Z)").search
        self.known: dict[str, bytes] = {}
        self.most = self.room = most

    def learn(self, parts: set[str]) -> None:
        """Remember the ids of each part of a text, as 32-bit numbers."""
        tokens = list(map(self.split, parts))
        new = list(set(chain.from_iterable(tokens)))
        raw = [token.encode("utf-8", "replace").decode("latin-1").translate(BYTE_CHARS) for token in new]
        ids = {
            token: array("i", found).tobytes()
            for token, found in zip(new, self.processor.encode(raw, num_threads=1), strict=True)
        }
        for part, own in zip(parts, tokens, strict=True):
            self.known[part] = b"".join(map(ids.__getitem__, own))
            self.room -= len(part) + len(own)

    def __call__(self, text: str | None) -> np.ndarray:
        if not text:
            return np.empty(0, np.int32)
        if self.inside_space(text):
            parts = self.split(text)
        else:
            parts = text.replace(" ", "\0 ").split("\0") if "\0" not in text else self.split(text)
        if self.room < 0:
            self.known.clear()
            self.room = self.most
        new = set(parts).difference(self.known)
        if new:
            self.learn(new)
        ids = np.frombuffer(b"".join(map(self.known.__getitem__, parts)), np.int32)
        for part in new:
            if len(part) > LONGEST:
                del self.known[part]
        return ids


def spelled(ids: np.ndarray | None, tokens: list[bytes]) -> bytes:
    """The bytes that token ids stand for; NULL gives no bytes."""
    return b"" if ids is None else b"".join(map(tokens.__getitem__, ids.tolist()))


def encode(text: Column, tokens: list[bytes]) -> Column:
    """The token ids of each text as ``array<int>``; NULL and empty texts have
    none.  Special tokens' names are ordinary text."""
    model = model_bytes(tokens)

    @F.pandas_udf("array<int>")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        to_ids = Encoder(model)
        for texts in batches:
            for start in range(0, len(texts), ROWS):
                yield pd.Series([to_ids(text) for text in texts[start : start + ROWS]], dtype=object)

    return ids(text)


def decode(ids: Column, tokens: list[bytes]) -> Column:
    """The bytes that token ids stand for; NULL gives no bytes."""

    @F.pandas_udf("binary")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                yield pd.Series([spelled(found, tokens) for found in batch[start : start + ROWS]], dtype=object)

    return text(ids)


def coded(texts: pa.Array, to_ids: Encoder, tokens: list[bytes]) -> Iterator[pa.Array]:
    """Structs of ``ids`` and ``decoded`` for an Arrow batch of texts, ROWS at a
    time.  Only so many texts are ever Python strings, which a batch of long
    texts would have no room for."""
    for start in range(0, len(texts), ROWS):
        ids = [to_ids(text) for text in texts.slice(start, ROWS).to_pylist()]
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        decoded = pa.array([spelled(found, tokens) for found in ids], pa.binary())
        yield pa.StructArray.from_arrays([pa.ListArray.from_arrays(ends, np.concatenate(ids)), decoded], ["ids", "decoded"])


def round_trip(text: Column, tokens: list[bytes]) -> Column:
    """A struct of ``ids``, the text encoded as by :func:`encode`, and
    ``decoded``, these ids decoded as by :func:`decode`.

    One Python process of a task does both.  With two columns each task has a
    process for either, which takes more memory.
    """

    @F.arrow_udf("ids array<int>, decoded binary")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        to_ids = Encoder(model_bytes(tokens))
        for texts in batches:
            yield from coded(texts, to_ids, tokens)

    return both(text)
