"""Log-probabilities of documents under a smoothed bigram model, run as a weighted backoff automaton.

A state is the word just read; arcs lead from it to all words that followed it
in training and carry their smoothed probability. Any other word is reached over
the state's failure arc, which has a weight of its own, and the word's plain
probability. One pass from left to right carries the state along and adds up
log-probabilities.

Every pair of words counts. Those above a fixed share of the training text are
sent to all tasks, so their number is bounded by one over that share. All other
words and pairs are dealt out by their hash together with the places where they
occur: one task counts them, and their weights go back to the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardstats.llm.common import Texts, WordHasher, held_out, mixed, read_table, slices, stored

SHARE = 2e-6
SAMPLE = 16_000_000  # training tokens from which the pairs sent to all tasks are chosen
BUCKET_BYTES = 12 << 20  # text whose rare pairs one task counts
MOST_ROWS = 1 << 15  # documents handled at once; twice their number fits 16 bits
PRIOR = 500.0  # occurrences that a word's plain probability weighs in its context
END = 0x5851F42D4C957F2D  # stands for the end of a text, which is also what precedes its first word


def tokens(column: pa.Array, hasher: WordHasher) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts with an END after each, and every token's text number."""
    texts = Texts(column)
    starts, ends, first = texts.words()
    n = len(column)
    words = np.diff(first)
    out = np.full(len(starts) + n, END, np.int64)
    owner = np.repeat(np.arange(n), words + 1)
    out[np.arange(len(starts)) + np.repeat(np.arange(n), words)] = hasher(texts.lowered(), starts, ends).view(np.int64)
    return out, owner


class Automaton(NamedTuple):
    """States are positions in `words`; -1 is the state without context.

    `plain` holds log10-probabilities of the frequent words, `arcs` the sorted
    numbers state * len(words) + word, and `failure` each state's log10-weight
    for leaving it without an arc.
    """

    words: np.ndarray
    plain: np.ndarray
    arcs: np.ndarray
    weights: np.ndarray
    failure: np.ndarray

    def states(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The state after each token and the state before it."""
        if not len(self.words):
            return np.full((2, len(hashes)), -1)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        after = np.where(self.words[at] == hashes, at, -1)
        start = np.searchsorted(self.words, END)
        start = start if start < len(self.words) and self.words[start] == END else -1
        return after, np.concatenate([[start], after[:-1]])

    def score(self, after: np.ndarray, before: np.ndarray) -> np.ndarray:
        """The log10-weight of reading each token; a rare word lacks its plain probability."""
        return self.read(after, before)[0]

    def read(self, after: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The log10-weight of reading each token, and whether an arc was taken."""
        known, taken = after >= 0, np.zeros(len(after), bool)
        total = np.where(known, self.plain[after], 0.0) if len(self.plain) else np.zeros(len(after))
        inside = np.flatnonzero(before >= 0)
        if not len(inside):
            return total, taken
        total[inside] += self.failure[before[inside]]
        both = inside[known[inside]]
        if len(self.arcs) and len(both):
            key = before[both] * len(self.words) + after[both]
            at = np.minimum(np.searchsorted(self.arcs, key), len(self.arcs) - 1)
            hit = self.arcs[at] == key
            total[both[hit]] = self.weights[at[hit]]
            taken[both[hit]] = True
        return total, taken


def build_automaton(words: np.ndarray, counts: np.ndarray, pairs: np.ndarray, pair_counts: np.ndarray, total: int, discount: float, more_pairs: bool = False) -> Automaton:
    """Weights from the counts of frequent words and of frequent pairs, both sorted by key.

    A following word's probability mixes its share among the state's successors
    with its plain one; the failure weight spreads what the arcs leave over.
    With `more_pairs`, the pairs given are only some of the arcs. As something
    follows every word, all arcs together leave over PRIOR / (count + PRIOR).
    """
    plain = (counts - discount) / max(total, 1)
    state, word = (pairs // len(words), pairs % len(words)) if len(words) else (pairs, pairs)
    follow = (pair_counts + PRIOR * plain[word]) / (counts[state] + PRIOR)
    if more_pairs:
        failure = PRIOR / (counts + PRIOR)
    else:
        left = 1 - np.bincount(state, follow, len(words))
        others = 1 - np.bincount(state, plain[word], len(words))
        failure = np.maximum(left, 1e-9) / np.maximum(others, 1e-9)
    return Automaton(words, np.log10(plain), pairs, np.log10(follow), np.log10(failure))


def _counts(training: DataFrame, words: np.ndarray | None = None, wanted: np.ndarray | None = None) -> DataFrame:
    """(key, n): how often each word occurs or, given the sorted frequent words, each pair of them.

    Sorted `wanted` pairs leave out all others. Every task sums its own counts
    before they are shuffled.
    """
    sent = training.sparkSession.sparkContext.broadcast((words, wanted))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, held, (frequent, wanted) = WordHasher(), [], sent.value
        automaton = None if frequent is None else Automaton(frequent, *[np.zeros(0)] * 4)

        def merged() -> pa.RecordBatch:
            keys, n = (np.concatenate(x) for x in zip(*held, strict=True))
            order = np.argsort(keys)
            keys, n = keys[order], n[order]
            first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(keys[first]), pa.array(np.add.reduceat(n, first) if len(n) else n)], ["key", "n"])

        for batch in slices(batches):
            keys, _ = tokens(batch.column("text"), hasher)
            if automaton:
                after, before = automaton.states(keys)
                both = (after >= 0) & (before >= 0)
                keys = before[both] * len(frequent) + after[both]
            if wanted is not None:
                keys = keys[wanted[np.minimum(np.searchsorted(wanted, keys), len(wanted) - 1)] == keys] if len(wanted) else keys[:0]
            unique, n = np.unique(keys, return_counts=True)
            held.append((unique.astype(np.int64), n.astype(np.int64)))
            if sum(len(k) for k, _ in held) > 3_000_000:
                yield merged()
        if held:
            yield merged()

    return training.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _frequent_pairs(training: DataFrame, words: np.ndarray, total: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted pairs of frequent words that make up about SHARE of the text or more, with their exact counts.

    A sample of a large text chooses them. The choice only decides which pairs
    are sent to all tasks, not any result.
    """
    parts = -(-total // SAMPLE) or 1
    sample = training.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)) == 0) if parts > 1 else training
    pairs = _counts(sample, words).where(F.col("n") >= max(1.0, SHARE * total / parts)).toPandas().sort_values("key")
    if parts > 1:
        pairs = _counts(training, words, pairs["key"].to_numpy()).toPandas().sort_values("key")
    return pairs["key"].to_numpy(), pairs["n"].to_numpy()


def _packed(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    """The bytes of values[edges[i] : edges[i + 1]] for every i."""
    width = values.itemsize * int(np.prod(values.shape[1:]))
    buffers = [None, pa.py_buffer((edges * width).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values).tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1, buffers)


def _unpacked(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """All values of a packed column, one row after the other."""
    return np.frombuffer(b"".join(x.as_buffer() for x in column), kind)


class Lookup(NamedTuple):
    """Scores documents in three steps: `ask` in the documents' tasks, `answer` by bucket, `add` by block of documents.

    A block's request to a bucket holds document numbers (doubled, plus one when
    held out) and keys: 5 bytes for a pair of frequent words, which the automaton
    numbers, else the hashes of a word and of the one before it. All places of a
    rare word go to one bucket, so that its own count is known there too.
    """

    automaton: Automaton
    gains: np.ndarray
    total: int
    discount: float
    buckets: int

    def ask(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, block = WordHasher(), TaskContext.get().partitionId() << 33
        for batch in (b.slice(at, MOST_ROWS) for b in slices(batches) for at in range(0, b.num_rows, MOST_ROWS)):
            n = batch.num_rows
            hashes, owner = tokens(batch.column("text"), hasher)
            after, before = self.automaton.states(hashes)
            weights, taken = self.automaton.read(after, before)
            known = after >= 0
            sums = [np.bincount(owner, minlength=n), np.bincount(owner[known], minlength=n)]
            sums += [np.bincount(owner[known], self.gains[after[known]], n), np.bincount(owner, weights, n)]
            facts = pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), *map(pa.array, sums)], FACTS)
            with pa.BufferOutputStream() as out:
                with pa.ipc.new_stream(out, facts.schema) as stream:
                    stream.write_batch(facts)
                whole = out.getvalue().to_pybytes()
            yield pa.RecordBatch.from_arrays([pa.array([block % self.buckets], pa.int32()), pa.array([block]), *(pa.array([x], pa.binary()) for x in (None, None, None, whole))], REQUEST)
            marks = (owner * 2 + batch.column("held_out").to_numpy(zero_copy_only=False)[owner]).astype(np.uint16)
            previous = np.concatenate([[END], hashes[:-1]])
            numbered = known & (before >= 0)
            for pairs in (True, False):
                at = np.flatnonzero(~taken & (numbered == pairs))
                if pairs:
                    keys = before[at] * len(self.automaton.words) + after[at]
                    spread, keys = mixed(keys.view(np.uint64)), keys.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :5]
                else:
                    keys = np.stack([hashes[at], previous[at]], axis=1)
                    spread = mixed(keys[:, 0].astype(np.uint64) ^ np.where(known[at], mixed(keys[:, 1].astype(np.uint64)), np.uint64(0)))
                bucket = (spread % np.uint64(self.buckets)).astype(np.uint16 if self.buckets < 1 << 16 else np.int64)
                order = np.argsort(bucket, kind="stable")
                bucket = bucket[order]
                edges = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1], [True]])) if len(bucket) else np.zeros(1, int)
                marked, keyed, cells = _packed(marks[at[order]], edges), _packed(keys[order], edges), len(edges) - 1
                none = pa.nulls(cells, pa.binary())
                columns = [pa.array(bucket[edges[:-1]].astype(np.int32)), pa.array(np.full(cells, block)), marked]
                yield pa.RecordBatch.from_arrays([*columns, *((keyed, none) if pairs else (none, keyed)), none], REQUEST)
            block += 1

    def answer(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            whole = batch.filter(batch.column("facts").is_valid())
            none = pa.nulls(whole.num_rows, pa.binary())
            yield pa.RecordBatch.from_arrays([whole.column("block"), none, none, none, whole.column("facts")], ANSWER)
            held.append(batch.filter(batch.column("marks").is_valid()))
        for name, weigh in (("pairs", self._pairs), ("words", self._words)):
            some = [b.filter(b.column(name).is_valid()) for b in held]
            rows = pa.Table.from_batches(some) if some else None
            if not rows:
                continue
            marks = _unpacked(rows.column("marks"), np.uint16)
            score, gain = weigh(_unpacked(rows.column(name), np.uint8), marks % 2 == 0)
            keep = np.flatnonzero(score)
            ends = np.cumsum(pc.binary_length(rows.column("marks")).to_numpy() // 2)
            edges = np.searchsorted(keep, np.concatenate([[0], ends]))
            columns = [_packed(x[keep], edges) for x in (marks // 2, score.astype(np.float32), gain.astype(np.float32))]
            block = rows.column("block").combine_chunks()
            yield pa.RecordBatch.from_arrays([block, *columns, pa.nulls(len(block), pa.binary())], ANSWER)

    def _pairs(self, data: np.ndarray, training: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What each pair of frequent words gains over the failure arc."""
        wide = np.zeros((len(training), 8), np.uint8)
        wide[:, :5] = data.reshape(-1, 5)
        keys, at = np.unique(wide.view("<i8")[:, 0], return_inverse=True)
        n = np.bincount(at, training)
        plain = 10 ** self.automaton.plain[keys % len(self.automaton.words)]
        return np.log10(1 + n / (PRIOR * plain))[at], np.zeros((len(at), 0))

    def _words(self, data: np.ndarray, training: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same for pairs with a rare word; a rare second word adds its plain probability and its own failure weight."""
        hashes = data.view(np.int64).reshape(-1, 2)
        words, word = np.unique(hashes[:, 0], return_inverse=True)
        contexts, context = np.unique(hashes[:, 1], return_inverse=True)
        pairs, pair = np.unique(word * len(contexts) + context, return_inverse=True)
        state, _ = self.automaton.states(words)
        n = np.where(state < 0, np.bincount(word, training), 0)
        seen = n > 0
        plain = np.where(seen, (n - self.discount) / max(self.total, 1), 1.0)
        own = np.where(seen, np.log10(plain * PRIOR / (n + PRIOR)), 0.0)
        if len(self.automaton.words):
            plain = np.where(state < 0, plain, 10 ** self.automaton.plain[state])
        more = np.log10(1 + np.bincount(pair, training) / (PRIOR * plain[pairs // len(contexts)]))
        return own[word] + more[pair], np.log10(n + 1.0)[word]

    def add(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        facts, sums = {}, {}
        for batch in batches:
            for block, marks, score, gain, whole in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if whole is not None:
                    facts[block] = whole
                    continue
                if block not in sums:
                    sums[block] = np.zeros((3, MOST_ROWS))
                owner, gain = np.frombuffer(marks, np.uint16), np.frombuffer(gain, np.float32)
                np.add.at(sums[block][0], owner, np.frombuffer(score, np.float32).astype(float))
                if len(gain):
                    np.add.at(sums[block][1], owner, gain.astype(float))
                    np.add.at(sums[block][2], owner, (gain > 0).astype(float))
        for block, whole in facts.items():
            rows = pa.ipc.open_stream(whole).read_all().combine_chunks().to_batches()[0]
            score, gain, known = sums.pop(block, np.zeros((3, MOST_ROWS)))[:, : rows.num_rows]
            more = [rows.column("n_known").to_numpy() + known.astype(np.int64), rows.column("gain").to_numpy() + gain, rows.column("score").to_numpy() + score]
            yield pa.RecordBatch.from_arrays([*rows.columns[:3], *map(pa.array, more)], FACTS)


FACTS = ["doc_id", "held_out", "n_tokens", "n_known", "gain", "score"]
REQUEST = ["bucket", "block", "marks", "pairs", "words", "facts"]
ANSWER = ["block", "marks", "score", "gain", "facts"]


def document_log_probabilities(documents: DataFrame, modulus: int = 7, remainder: int = 2) -> DataFrame:
    """Score every document by a model of the others.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score (a
    word model with add-one smoothing) and score. The models learn from the
    documents whose crc32(doc_id) modulo `modulus` is not `remainder`. Tokens
    are words in lower case and one end per document; a null text has the end
    alone. All words that training lacks share one probability, the mass that
    discounting takes from the others. Rows with a null or repeated id are
    scored one by one. With nothing to learn from, every token is unknown.
    """
    rows = documents.select("doc_id", "text", held_out(F.col("doc_id"), modulus, remainder).alias("held_out"))
    training = rows.where("not held_out")
    words = stored(_counts(training), "words")
    total, kinds, once, twice = words.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)
    ).first()
    discount = min(max(once / max(once + 2 * twice, 1), 0.1), 0.9)
    frequent = words.where(F.col("n") >= max(1.0, SHARE * total)).toPandas().sort_values("key")
    keys, counts = frequent["key"].to_numpy(), frequent["n"].to_numpy()
    automaton = build_automaton(keys, counts, *_frequent_pairs(training, keys, total), total, discount, more_pairs=True)
    buckets = (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES + 1
    sent = documents.sparkSession.sparkContext.broadcast((*automaton, np.log10(counts + 1.0)))

    def lookup() -> Lookup:
        *arrays, gains = sent.value  # plain arrays, which tasks can read without this package
        return Lookup(Automaton(*arrays), gains, total, discount, buckets)

    kind = documents.schema["doc_id"].dataType.simpleString()
    asked = rows.mapInArrow(lambda x: lookup().ask(x), "bucket int, block long, marks binary, pairs binary, words binary, facts binary")
    answered = asked.repartitionById(buckets, F.col("bucket")).mapInArrow(
        lambda x: lookup().answer(x), "block long, marks binary, score binary, gain binary, facts binary"
    )
    scored = answered.repartition(buckets, "block").mapInArrow(
        lambda x: lookup().add(x), f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, gain double, score double"
    )
    unknown = float(np.log10(discount * kinds / total)) if total else 0.0
    return stored(scored, "scores").select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
        (F.col("gain") - F.col("n_tokens") * float(np.log10(total + kinds + 1))).alias("base_score"),
        (F.col("score") + (F.col("n_tokens") - F.col("n_known")) * unknown).alias("score"),
    )


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log-probabilities of the whole documents table."""
    return document_log_probabilities(read_table(spark, sf_dir, "documents"))
