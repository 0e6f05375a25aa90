"""Align the tokens of two tokenizers over the same text, and count which tokens end together in a corpus.

Both tokenizers cut the bytes of a text. Where a token of each ends at the same
byte, the text divides into groups that hold the same bytes on both sides, and
the two tokens that end there are linked.
"""

from __future__ import annotations

import hashlib
import os
from array import array
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardstats.llm.chunked_bpe import byte_characters
from boardstats.llm.common import read_table, slices, stored
from boardstats.llm.tokens import KNOWN_WORDS, SpacedWords, no_collection, read_file

FREQUENT_PAIRS = 1 << 18
CHANGED = b"\xff" * 4  # stands for a word that the model doesn't give back byte for byte
_B_BITS = 32  # a pair of ids is one number: the first id above this many bits of the second


def common_ends(short: list[int], long: list[int]) -> tuple[list[int], list[int]]:
    """Positions, in each of two ascending lists, of the values that both hold.

    Every value of the shorter list is looked for from where the last search
    ended: steps that double find a stretch of the longer list that must hold
    it, and a binary search finds its place in there.
    """
    if len(short) > len(long):
        return common_ends(long, short)[::-1]
    in_short, in_long, at, size = [], [], 0, len(long)
    for i, value in enumerate(short):
        if at == size:
            break
        reached = long[at]
        if reached < value:
            low, step = at, 1
            while low + step < size and long[low + step] < value:
                low, step = low + step, 2 * step
            at = low + 1 if step == 1 else bisect_left(long, value, low + 1, min(low + step, size))
            if at == size:
                break
            reached = long[at]
        if reached == value:
            in_short.append(i)
            in_long.append(at)
            at += 1
    return in_short, in_long


class PieceWords(SpacedWords):
    """Encoder by a sentencepiece model for texts that begin with a space, which the model itself would add."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = ((i, self.model.id_to_piece(i)) for i in range(self.model.vocab_size()))
        self.spelling = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]
        self.space = self.model.piece_to_id("▁")
        self.forget()

    def learn(self, words: Iterable) -> None:
        words = list(words)
        # The model puts a space before what it is given, but not before nothing.
        texts = [w[0][1:] if isinstance(w, tuple) else w for w in words]
        ids = self.model.encode(texts, num_threads=1) if words else []
        if "" in words:
            ids[words.index("")] = [self.space]
        flat = array("I", chain.from_iterable(ids))
        data, ends = flat.tobytes(), (4 * np.cumsum([len(x) for x in ids], dtype=np.int64)).tolist()
        self.known.update(zip(words, map(data.__getitem__, map(slice, [0, *ends], ends)), strict=False))
        spelled = self.spelling.__getitem__
        if b"".join(map(spelled, flat)) != "".join(map(self.whole, words)).encode():
            self.known.update((w, CHANGED) for w, x in zip(words, ids, strict=True) if b"".join(map(spelled, x)) != self.whole(w).encode())


class Aligner:
    """Both tokenizers of one task."""

    def __init__(self, first: str, second: bytes):
        self.a, self.b = SpacedWords(first), PieceWords(second)
        to_byte = {ord(c): b for b, c in enumerate(byte_characters())}
        vocabulary = self.a.tokenizer.get_vocab(with_added_tokens=False)
        a_spelling = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            a_spelling[i] = token.translate(to_byte).encode("latin-1")
        self.spelling = a_spelling, self.b.spelling
        self.width = [np.array([len(t) for t in side]) for side in self.spelling]
        # Every id in decimal with what follows it: inside a group, at the end of its side.
        self.written = [b"%d%c" % (i, end) for side, ends in zip(self.spelling, (b",|", b",;"), strict=True) for end in ends for i in range(len(side))]

    def __call__(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """For each text both sides' ids and the positions of the tokens that end together; nothing where the bytes differ."""
        spaced = [" " + t if t else "" for t in texts]
        none = np.zeros(0, np.int64)
        if len(self.a.known) > KNOWN_WORDS:
            self.a.forget()
            self.b.forget()
        cut = [self.a.words(t) if t else [] for t in spaced]
        new = set().union(*cut) - self.a.known.keys()
        self.a.learn(new)
        self.b.learn(new)
        for words in cut:
            a, b = (np.frombuffer(b"".join(map(side.known.__getitem__, words)), "<u4").astype(np.int64) for side in (self.a, self.b))
            if not len(b) or b.max() >= len(self.spelling[1]):
                yield none, none, none, none
                continue
            # Byte-level ids always spell the text, and so do these ids of the second side.
            ends = [np.cumsum(w[x]).tolist() for w, x in zip(self.width, (a, b), strict=True)]
            yield a, b, *(np.array(x, np.int64) for x in common_ends(*ends))

    def groups(self, a: np.ndarray, b: np.ndarray, at_a: np.ndarray, at_b: np.ndarray) -> bytes:
        """The groups as text: ids of the first side, a bar, ids of the second side; groups apart by semicolons."""
        if not len(a):
            return b""
        size_a, size_b = (np.diff(x, prepend=-1) for x in (at_a, at_b))
        order = np.empty(len(a) + len(b), np.int64)
        last_a, last_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
        last_a[at_a] = last_b[at_b] = True
        n_a, n_b = map(len, self.spelling)
        order[np.arange(len(a)) + np.repeat(at_b + 1 - size_b, size_a)] = a + n_a * last_a
        order[np.arange(len(b)) + np.repeat(at_a + 1, size_b)] = b + 2 * n_a + n_b * last_b
        return b"".join(map(self.written.__getitem__, order.tolist()))[:-1]


def aligned(documents: DataFrame, first: str, second: bytes, with_groups: bool = False) -> DataFrame:
    """Align every document's tokens: counts, a digest of the groups, and the distinct linked pairs with their numbers.

    Returns row (unique for each input row), doc_id, n_a, n_b, n_groups,
    n_links, groups_sha256, pairs, times and, if asked, the groups as text.
    """
    sent = documents.sparkSession.sparkContext.broadcast((first, second))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, row = Aligner(*sent.value), TaskContext.get().partitionId() << 33
        for batch in slices(batches):
            out: list[tuple] = []
            with no_collection():
                for a, b, at_a, at_b in aligner(batch.column("text").to_pylist()):
                    text = aligner.groups(a, b, at_a, at_b)
                    pairs, times = np.unique(a[at_a] << _B_BITS | b[at_b], return_counts=True)
                    digest = hashlib.sha256(text).hexdigest() if text else ""
                    out.append((row, len(a), len(b), len(at_a), len(at_a), digest, pairs, times, text.decode() if with_groups else ""))
                    row += 1
            columns = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)]
            columns.insert(1, batch.column("doc_id"))
            yield pa.RecordBatch.from_arrays(columns[: len(names)], names)

    long, many = pa.int64(), pa.list_(pa.int64())
    types = [long, long, long, long, long, pa.string(), many, many, pa.string()]
    names = ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"] + ["groups"] * with_groups
    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"row long, doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<long>"
    return documents.select("doc_id", "text").mapInArrow(align, schema + ", groups string" * with_groups)


def pair_counts(links: DataFrame) -> DataFrame:
    """Links of every pair of ids in the corpus, and whether no other first id is linked to the second one more often."""
    counts = links.select(F.inline(F.arrays_zip("pairs", "times"))).groupBy(F.col("pairs").alias("pair")).agg(F.sum("times").alias("links"))
    counts = stored(counts.withColumn("b", F.col("pair").bitwiseAND((1 << _B_BITS) - 1)), "pairs")
    # One row for each id of the second vocabulary at most.
    highest = counts.groupBy("b").agg(F.max("links").alias("highest"))
    return counts.join(F.broadcast(highest), "b").select("pair", "links", (F.col("links") == F.col("highest")).alias("best"))


def with_link_counts(links: DataFrame, frequent: int = FREQUENT_PAIRS) -> DataFrame:
    """Add n_best and count_sum to aligned documents.

    Fewer than `frequent` pairs can hold more than that share of all links;
    every task gets those. The others are joined, and none of them is hot.
    """
    spark = links.sparkSession
    links = stored(links, "links")
    counts = stored(pair_counts(links), "pair-counts")
    total = counts.agg(F.sum("links")).first()[0] or 0
    is_frequent = F.col("links") > total / frequent
    known = counts.where(is_frequent).orderBy("pair").toArrow()
    sent = spark.sparkContext.broadcast([known.column(c).to_numpy() for c in ("pair", "links", "best")])
    kept = [c for c in links.columns if c not in ("pairs", "times")]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, number, best = sent.value
        for batch in batches:
            pairs, times = (batch.column(c).flatten().to_numpy() for c in ("pairs", "times"))
            sizes = batch.column("pairs").value_lengths().to_numpy()
            owner = np.repeat(np.arange(len(sizes)), sizes)
            at = np.minimum(np.searchsorted(pair, pairs), max(len(pair) - 1, 0))
            found = pair[at] == pairs if len(pair) else np.zeros(len(pairs), bool)
            sums = np.zeros((2, len(sizes)), np.int64)
            np.add.at(sums[0], owner[found], times[found] * best[at[found]])
            np.add.at(sums[1], owner[found], times[found] * number[at[found]])
            edges = pa.array(np.concatenate([[0], np.cumsum(np.bincount(owner[~found], minlength=len(sizes)))]), pa.int32())
            rest = [pa.ListArray.from_arrays(edges, pa.array(x[~found])) for x in (pairs, times)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *map(pa.array, sums), *rest], [*kept, "n_best", "count_sum", "pairs", "times"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in links.schema if f.name in kept)
    partly = stored(links.mapInArrow(look_up, f"{schema}, n_best long, count_sum long, pairs array<long>, times array<long>"), "counted")
    rare = partly.select("row", F.inline(F.arrays_zip("pairs", "times"))).join(counts.where(~is_frequent), F.col("pairs") == F.col("pair"))
    more = rare.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("_best"), F.sum(F.col("times") * F.col("links")).alias("_sum"))
    return partly.join(more, "row", "left").select(
        *kept, (F.col("n_best") + F.coalesce("_best", F.lit(0))).alias("n_best"), (F.col("count_sum") + F.coalesce("_sum", F.lit(0))).alias("count_sum")
    )


def align_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Align the tokens of a byte-level BPE and a sentencepiece BPE in every document.

    Returns doc_id, n_a, n_b, n_groups, n_links, n_best (links that are their
    second id's commonest in the corpus), count_sum (of the links' corpus-wide
    counts) and groups_sha256. Null and empty texts, and texts that a tokenizer
    doesn't give back byte for byte, have no tokens. Rows with a null or repeated
    id are aligned like any other; an empty table gives no rows.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/piece_bpe_32k.model", "rb") as f:
        links = aligned(documents, read_file(f"{folder}/byte_bpe_50k.json"), f.read())
    return with_link_counts(links).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_alignments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token alignments of the whole documents table."""
    return align_documents(read_table(spark, sf_dir, "documents"))
