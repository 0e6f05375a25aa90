"""Byte-level BPE that encodes passages shared by documents once.

A rolling hash over the last bytes cuts every text into chunks, so a passage
that returns in another document falls into the same chunks whatever stands
before it. Each task encodes a chunk when it first meets it and reuses the ids
afterwards. Ids next to a join of two chunks may be wrong; the text around the
join is encoded again from and to the nearest places that no token crosses, and
beyond those places the ids of the chunks hold exactly.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from boardstats.llm.common import mixed, read_table, slices
from boardstats.llm.tokens import SpacedWords, read_file

WINDOW = 32  # bytes that decide about a cut
CHUNK_BITS = 8  # one place in 2**CHUNK_BITS is a cut
REMEMBERED_BYTES = 48 << 20
_GEAR = (mixed(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)
# A visible character before a space: no token holds both.
_SURE = re.compile(r"(?<=\S) ").search


def chunk_ends(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Ends of the chunks of texts that lie side by side in `data`; `ends` are the texts' own ends.

    A cut depends on the WINDOW bytes before it, falls between two characters
    and is at least WINDOW bytes into its text. Of adjacent cuts the first counts.
    """
    rolling = _GEAR[data]
    span = 1
    while span < WINDOW:  # doubles the bytes that each hash covers
        wider = rolling.copy()
        wider[span:] += rolling[:-span] << np.uint32(span)
        rolling, span = wider, 2 * span
    cut = rolling >> np.uint32(32 - CHUNK_BITS) == 0
    cut[:-1] &= (data[1:] & 0xC0) != 0x80
    cut[1:] &= ~cut[:-1]
    places = np.flatnonzero(cut) + 1
    starts = np.concatenate([[0], ends])[np.searchsorted(ends, places, side="left")]
    return np.union1d(places[places - starts >= WINDOW], ends)


class ChunkReuse:
    """Encoder and decoder of a byte-level tokenizer file, with a bounded memory of encoded chunks."""

    def __init__(self, file_text: str):
        self.words = SpacedWords(file_text)
        added = {t.content: i for i, t in self.words.tokenizer.get_added_tokens_decoder().items() if t.special}
        self.special = {content: np.array([i], "<u4").tobytes() for content, i in added.items()}
        self.split = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")").split if added else None
        self.recent: dict[bytes, tuple] = {}
        self.earlier: dict[bytes, tuple] = {}
        self.size = 0
        vocabulary = self.words.tokenizer.get_vocab()
        to_byte = {ord(c): b for b, c in enumerate(byte_characters())}
        self.spelling = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.spelling[i] = token.encode() if i in added.values() else token.translate(to_byte).encode("latin-1")

    def learn(self, chunks: list[bytes]) -> None:
        """Encode new chunks between their first and last sure place; the text outside is kept for the joins."""
        found, inner = [], []
        for text in map(bytes.decode, chunks):
            first = _SURE(text)
            if not first:
                found.append((text, None, ""))
                continue
            start, end = first.start(), text.rfind(" ")
            while text[end - 1].isspace():
                end = text.rfind(" ", 0, end)
            found.append((text[:start], len(inner), text[end:]))
            inner.append(text[start:end])
        ids = self.words(inner)
        for chunk, (head, at, tail) in zip(chunks, found, strict=True):
            self.recent[chunk] = head, None if at is None else ids[at], tail
            self.size += len(chunk)

    def encode_plain(self, texts: list[str]) -> list[bytes]:
        """Ids of texts in which special tokens have no meaning."""
        coded = [t.encode() for t in texts]
        whole = b"".join(coded)
        edges = np.cumsum([len(c) for c in coded])
        ends = chunk_ends(np.frombuffer(whole, np.uint8), edges) if whole else np.zeros(0, np.int64)
        chunks = [whole[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist(), strict=False) if b > a]
        if self.size > REMEMBERED_BYTES // 2:
            self.earlier, self.recent, self.size = self.recent, {}, 0
        new = set(chunks) - self.recent.keys()
        self.recent.update((c, self.earlier[c]) for c in new & self.earlier.keys())
        self.learn(list(new - self.earlier.keys()))
        plans, joins, at = [], set(), 0
        for text in coded:
            parts, around, left = [], "", len(text)
            while left:
                head, ids, tail = self.recent[chunks[at]]
                left, at, around = left - len(chunks[at]), at + 1, around + head
                if ids is not None:  # else the join reaches into the next chunk
                    parts += [around, ids]
                    around = tail
            plans.append([*parts, around])
            joins.update(plans[-1][::2])
        repaired = dict(zip(joins, self.words(list(joins)), strict=True))
        return [b"".join([repaired[p] if isinstance(p, str) else p for p in parts]) for parts in plans]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; special tokens' strings become their ids."""
        parts = [self.split(t) if self.split and any(s in t for s in self.special) else [t] for t in (t or "" for t in texts)]
        ids = iter(self.encode_plain([p for part in parts for p in part if p not in self.special]))
        return [b"".join([self.special[p] if p in self.special else next(ids) for p in part]) for part in parts]

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.spelling.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode(errors="replace")


def byte_characters() -> list[str]:
    """The character that byte-level vocabularies write for each byte: itself when visible in Latin-1, else from 256 up."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return [chr(b if b in visible else next(hidden)) for b in range(256)]


def encoded(documents: DataFrame, tokenizer: str, with_ids: bool = False) -> DataFrame:
    """Encode every document's text and decode it again.

    Returns doc_id, n_tokens, ids_sha256 (of the ids as little-endian unsigned
    32-bit integers), decoded_sha256 (of the decoded text in UTF-8) and, if
    asked, the ids. `tokenizer` is the text of the tokenizer file. Null and
    empty texts have no tokens. Rows with a null or repeated id are encoded like
    any other; an empty table gives no rows.
    """
    sent = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = ChunkReuse(sent.value)
        for batch in slices(batches):
            ids = coder.encode(batch.column("text").to_pylist())
            columns = [
                batch.column("doc_id"),
                pa.array([len(x) // 4 for x in ids], pa.int64()),
                pa.array([hashlib.sha256(x).hexdigest() for x in ids]),
                pa.array([hashlib.sha256(coder.decode(x).encode()).hexdigest() for x in ids]),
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
    return encoded(read_table(spark, sf_dir, "documents"), read_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"))
