"""Byte-level BPE by a rank file, run by a sentencepiece model that is built from the vocabulary alone."""

from __future__ import annotations

import base64
import hashlib
import os
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from boardstats.llm.common import read_table, slices
from boardstats.llm.tokens import SpacedWords, read_file

# How the rank files' vocabulary splits a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A byte becomes one character from 256 up, where no white space or control character lies.
_TO_CHARACTER = {b: 256 + b for b in range(256)}
_UNKNOWN, _NORMAL, _BPE = 2, 1, 2


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def _field(number: int, value: int | float | bytes) -> bytes:
    """One protocol-buffer field: an integer, a 32-bit float or bytes."""
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, bytes):
        return _varint(number << 3 | 2) + _varint(len(value)) + value
    return _varint(number << 3) + _varint(value)


def spelled(data: bytes) -> str:
    """Bytes as the model's characters."""
    return data.decode("latin-1").translate(_TO_CHARACTER)


def model_bytes(ranks: dict[bytes, int]) -> bytes:
    """A serialised sentencepiece BPE model whose ids are the ranks.

    Pieces are scored by negative rank, so the merge of lowest rank comes
    first. Normalisation is the identity, without a dummy prefix and with white
    space kept. The unknown piece follows the last rank and never occurs, as
    every byte has a piece.
    """
    tokens = sorted(ranks, key=ranks.__getitem__)
    if [ranks[t] for t in tokens] != list(range(len(tokens))):
        raise ValueError("ranks must run from 0 without gaps")
    pieces = [_field(1, spelled(t).encode()) + _field(2, float(-i)) + _field(3, _NORMAL) for i, t in enumerate(tokens)]
    pieces.append(_field(1, b"<unk>") + _field(2, 0.0) + _field(3, _UNKNOWN))
    trainer = _field(3, _BPE) + _field(4, len(pieces)) + _field(40, len(tokens))
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, p) for p in pieces) + _field(2, trainer) + _field(3, normalizer)


class RankedWords(SpacedWords):
    """Encoder that runs the split pattern and the model once for every distinct word."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        import regex
        import sentencepiece

        self.split = regex.compile(pattern).findall
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model_bytes(ranks))
        self.ranks = ranks
        self.forget()
        # The inverse mapping, from the model's own pieces.
        self.spelling = [self.model.id_to_piece(i).translate({256 + b: b for b in range(256)}).encode("latin-1") for i in range(len(ranks))]

    def learn(self, words: Iterable) -> None:
        words = list(words)
        parts = [[p.encode() for p in self.split(self.whole(w))] for w in words]
        new = list({p for part in parts for p in part})
        # A pre-token that is itself in the vocabulary is that token.
        ids = {p: struct.pack("<I", self.ranks[p]) for p in new if p in self.ranks}
        others = [p for p in new if p not in ids]
        merged = self.model.encode([spelled(p) for p in others], num_threads=1) if others else []
        ids.update((p, np.array(m, "<u4").tobytes()) for p, m in zip(others, merged, strict=True))
        self.known.update((w, b"".join([ids[p] for p in part])) for w, part in zip(words, parts, strict=True))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.spelling.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def parse_ranks(file_text: str) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file: one base64 token and its rank to a line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, file_text.splitlines()) if token}


def encoded(documents: DataFrame, ranks: str, pattern: str = PATTERN, with_ids: bool = False) -> DataFrame:
    """Encode every document's text and decode it again.

    Returns doc_id, n_tokens, ids_sha256 (of the ids as little-endian unsigned
    32-bit integers), decoded_sha256 (of the decoded bytes) and, if asked, the
    ids. A null text counts as empty and has no tokens. `ranks` is the text of
    the rank file. Rows with a null or repeated id are encoded like any other.
    """
    sent = documents.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = RankedWords(parse_ranks(sent.value), pattern)
        for batch in slices(batches):
            ids = encoder(batch.column("text").to_pylist())
            columns = [
                batch.column("doc_id"),
                pa.array([len(x) // 4 for x in ids], pa.int64()),
                pa.array([hashlib.sha256(x).hexdigest() for x in ids]),
                pa.array([hashlib.sha256(encoder.decode(x)).hexdigest() for x in ids]),
            ]
            names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
            if with_ids:
                columns.append(pa.array([np.frombuffer(x, "<u4").astype(np.int64) for x in ids], pa.list_(pa.int64())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return documents.select("doc_id", "text").mapInArrow(encode, schema + ", ids array<long>" * with_ids)


def document_encodings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and digests of the whole documents table."""
    folder = os.environ["TOKENIZER_DIR"]
    return encoded(read_table(spark, sf_dir, "documents"), read_file(f"{folder}/byte_bpe_50k.tiktoken"))
