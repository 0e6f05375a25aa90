"""Document quality scores: a kernel ridge classifier over text statistics, with calibrated output."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boardstats.llm.common import Texts, WordHasher, held_out, read_table, slices, stored, without

FOURIER_FEATURES = 384
RIDGE = 1e-3
BINS = 1000
ACCEPTED = 0.3

STATISTICS = (
    "log_bytes", "lower", "upper", "digits", "spaces", "line_breaks", "marks", "symbols", "beyond_ascii",
    "log_words", "word_length", "word_spread", "distinct_words", "log_lines", "distinct_lines", "distinct_triples",
    "commonest_symbol", "symbol_words",
)

# Classes of byte values: 0 lower case, 1 upper case, 2 digits, 3 space, 4 line breaks, 5 sentence marks, 6 other
# symbols, 7 bytes of characters beyond ASCII.
_CLASSES = np.full(256, 6, np.uint8)
_CLASSES[97:123], _CLASSES[65:91], _CLASSES[48:58], _CLASSES[128:] = 0, 1, 2, 7
_CLASSES[[32, 9]], _CLASSES[[10, 13]], _CLASSES[[ord(c) for c in ".,;:!?'\"-()"]] = 3, 4, 5


def _distinct_share(hashes: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Distinct values per owner over all its values (1 where it has none)."""
    if not len(hashes):
        return np.ones(n)
    keys = np.sort((owner.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24)))
    first = np.concatenate([[True], keys[1:] != keys[:-1]])
    kinds = np.bincount((keys[first] >> np.uint64(40)).astype(np.int64), minlength=n)
    return np.where(total := np.bincount(owner, minlength=n), kinds / np.maximum(total, 1), 1.0)


def text_statistics(column: pa.Array, hasher: WordHasher) -> np.ndarray:
    """One row of STATISTICS for each text; an empty text has zeros and full distinct shares."""
    texts, n = Texts(column), len(column)
    size = np.diff(texts.offsets)
    owner = np.repeat(np.arange(n), size)
    kinds = _CLASSES[texts.bytes]
    share = np.bincount(owner * 8 + kinds, minlength=8 * n).reshape(n, 8) / np.maximum(size, 1)[:, None]
    starts, ends, first = texts.words()
    words, length = np.diff(first), ends - starts
    of_word = np.repeat(np.arange(n), words)
    mean = np.bincount(of_word, length, n) / np.maximum(words, 1)
    spread = np.sqrt(np.maximum(np.bincount(of_word, length.astype(float) ** 2, n) / np.maximum(words, 1) - mean**2, 0))
    hashes = hasher(texts.bytes, starts, ends)
    same = of_word[2:] == of_word[:-2] if len(of_word) > 2 else np.zeros(0, bool)
    triples = (hashes[:-2] * np.uint64(3) + hashes[1:-1] * np.uint64(5) + hashes[2:] * np.uint64(7))[same] if len(same) else hashes[:0]
    breaks = np.union1d(np.flatnonzero(texts.bytes == 10) + 1, texts.offsets)
    line_at, line_to = breaks[:-1], breaks[1:]
    of_line = np.searchsorted(texts.offsets, line_at, side="right") - 1
    lines = np.bincount(of_line, minlength=n) if len(of_line) else np.zeros(n)
    line_hashes = hasher(texts.bytes, line_at, line_to) if len(line_at) else hashes[:0]
    symbol = np.flatnonzero(kinds == 6)
    counts = np.zeros((n, 128))
    np.add.at(counts, (owner[symbol], texts.bytes[symbol]), 1)
    marked = kinds[ends - 1] == 6 if len(ends) else np.zeros(0)
    return np.column_stack([
        np.log1p(size), share, np.log1p(words), mean, spread, _distinct_share(hashes, of_word, n), np.log1p(lines),
        _distinct_share(line_hashes, of_line, n), _distinct_share(triples, of_word[2:][same] if len(same) else of_word[:0], n),
        counts.max(axis=1) / np.maximum(size, 1), np.bincount(of_word, marked, n) / np.maximum(words, 1),
    ])


def with_statistics(documents: DataFrame) -> DataFrame:
    """(doc_id, stats) for every row, from its whole text; a null text counts as empty."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in slices(batches):
            stats = text_statistics(batch.column("text"), hasher)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(stats.ravel()), stats.shape[1]).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "stats"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(measure, f"doc_id {kind}, stats array<double>")


class QualityModel(NamedTuple):
    """A fitted classifier: scaling, random Fourier features, ridge weights and calibration points."""

    centre: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    def lifted(self, stats: np.ndarray) -> np.ndarray:
        """Cosine features whose inner products approximate a Gaussian kernel, and a constant."""
        z = np.clip((stats - self.centre) / self.scale, -6, 6)
        waves = np.cos(z @ self.frequencies + self.phases) * np.sqrt(2 / len(self.phases))
        return np.column_stack([waves, np.ones(len(z))])

    def margin(self, stats: np.ndarray) -> np.ndarray:
        return self.lifted(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.margin(stats), self.raw, self.calibrated)


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    column = batch.column("stats")
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def isotonic(positive: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Non-decreasing rates closest to positive / total, by pooling adjacent violators."""
    pools: list[list[float]] = []
    for p, t in zip(positive, total, strict=True):
        pools.append([p, t, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            p2, t2, n2 = pools.pop()
            pools[-1] = [pools[-1][0] + p2, pools[-1][1] + t2, pools[-1][2] + n2]
    return np.repeat([p / t for p, t, _ in pools], [int(n) for _, _, n in pools])


def fit_quality(labelled: DataFrame, calibrates: Column, features: int = FOURIER_FEATURES, seed: int = 7) -> QualityModel:
    """Fit the classifier to (doc_id, stats, quality) rows.

    Every partition sums its part of the normal equations; the driver solves a
    system whose size is `features`, whatever the number of rows. Rows where
    `calibrates` holds are left out of the fit and set the isotonic curve.
    """
    width = len(STATISTICS)
    rows = stored(labelled.withColumn("_calibrates", calibrates), "labelled")
    moments = rows.agg(
        F.count("*").alias("n"), F.avg("quality").alias("rate"),
        *[F.avg(F.col("stats")[i]).alias(f"m{i}") for i in range(width)],
        *[F.stddev_pop(F.col("stats")[i]).alias(f"s{i}") for i in range(width)],
    ).first()
    rng = np.random.default_rng(seed)
    frequencies = rng.normal(size=(width, features)) / np.sqrt(width)
    phases = rng.uniform(0, 2 * np.pi, features)
    if not moments["n"]:  # nothing to learn from: every document may pass
        return QualityModel(np.zeros(width), np.ones(width), frequencies, phases, np.zeros(features + 1), np.zeros(1), np.full(1, 0.5))
    centre = np.array([moments[f"m{i}"] for i in range(width)])
    scale = np.array([moments[f"s{i}"] for i in range(width)]) + 1e-3
    model = QualityModel(centre, scale, frequencies, phases, np.zeros(features + 1), np.zeros(1), np.zeros(1))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((features + 1, features + 2))
        for batch in batches:
            if batch.num_rows:
                x = model.lifted(_matrix(batch))
                total += x.T @ np.column_stack([x, batch.column("quality").to_numpy(zero_copy_only=False)])
        if total.any():
            yield pa.RecordBatch.from_pydict({"i": np.arange(len(total)), "row": list(total)})

    def added(part: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"i": part["i"].iloc[:1], "row": [np.sum(np.stack(part["row"]), axis=0)]})

    schema = "i long, row array<double>"
    # One group holds one row per partition of the labelled table.
    equations = rows.where("not _calibrates").mapInArrow(sums, schema).groupBy("i").applyInPandas(added, schema).toPandas()
    if len(equations):
        system = np.stack(equations.sort_values("i")["row"])
        left, right = system[:, :-1], system[:, -1]
        model = model._replace(weights=np.linalg.solve(left + RIDGE * max(left[-1, -1], 1) / features * np.eye(len(left)), right))

    def binned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.clip(model.margin(_matrix(batch)) * BINS, -BINS, 2 * BINS).round().astype(np.int64) if batch.num_rows else []
            yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), batch.column("quality").cast(pa.float64())], ["bin", "quality"])

    curve = (
        rows.where("_calibrates").mapInArrow(binned, "bin long, quality double")
        .groupBy("bin").agg(F.sum("quality").alias("good"), F.count("*").alias("n")).toPandas().sort_values("bin")
    )
    if not len(curve):
        return model._replace(raw=np.array([0.0, 1.0]), calibrated=np.array([0.0, 1.0]))
    # A quarter of a pseudo-label at the overall rate keeps sparse bins off 0 and 1.
    rates = isotonic(curve["good"].to_numpy() + 0.25 * moments["rate"], curve["n"].to_numpy() + 0.25)
    # Pools become points at their middle; scores between them are interpolated, which keeps their order.
    pools = pd.DataFrame({"at": curve["bin"].to_numpy() / BINS, "n": curve["n"].to_numpy(), "rate": rates})
    points = pools.assign(w=pools["at"] * pools["n"]).groupby("rate", as_index=False)[["w", "n"]].sum()
    at = (points["w"] / points["n"]).to_numpy()
    low, high = 2 * at[0] - 1 - at[-1], 2 * at[-1] + 1 - at[0]
    edge = points["rate"].to_numpy()
    return model._replace(raw=np.concatenate([[low], at, [high]]), calibrated=np.concatenate([[edge[0] / 2], edge, [(1 + edge[-1]) / 2]]))


def quality_scores(documents: DataFrame, labels: DataFrame, accepted: float = ACCEPTED) -> DataFrame:
    """Score every document's text between 0 and 1, higher for better text.

    Returns doc_id, held_out, score and predicted (1 from `accepted` up). Only
    the text is an input of a score. The classifier learns from documents with
    a non-null quality label outside the held-out fold (crc32 of the id modulo
    5 is 0); of those, remainder 4 sets the calibration. Null and empty texts
    are scored as empty; without any label every score is 0.5. Rows with a null
    or repeated id are scored like any other.
    """
    stats = stored(with_statistics(documents), "statistics")
    known = labels.where("quality is not null").select("doc_id", F.col("quality").cast("double").alias("quality"))
    train = stats.join(known, "doc_id").where(~held_out(F.col("doc_id"), 5, 0))
    model = fit_quality(train, held_out(F.col("doc_id"), 5, 4))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.clip(model.score(_matrix(batch)), 0, 1) if batch.num_rows else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    out = stats.mapInArrow(scored, f"doc_id {kind}, score double")
    return out.select(
        "doc_id", held_out(F.col("doc_id"), 5, 0).alias("held_out"), "score",
        (F.col("score") >= accepted).cast("int").alias("predicted"),
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality scores of the whole documents table."""
    return quality_scores(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))


def keep_good(documents: DataFrame, labels: DataFrame, accepted: float = ACCEPTED) -> DataFrame:
    """The documents that the classifier accepts, all columns unchanged.

    Every row is judged by its own text. The label of an id that several rows
    share could mean any of them, so nothing is learnt from it.
    """
    return without(documents, lambda rows: quality_scores(rows, labels, accepted).where("predicted = 0").select("doc_id"))
