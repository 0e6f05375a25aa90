"""Shared helpers of the corpus jobs: stored tables, running totals, components, word hashes.

Python that runs inside tasks works on whole Arrow batches with NumPy. The
package is pickled by value, so executors need only PySpark, PyArrow and NumPy
(plus the tokenizer library a job names).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import boardstats.llm
from boardstats.session import stored

cloudpickle.register_pickle_by_value(boardstats.llm)

# The ASCII white space that separates words: space and the controls 9 to 13.
SPACE_CLASS = r"[\x20\x09-\x0D]"
SLICE_BYTES = 2 << 20
KEY_BUCKETS = 1 << 18


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def held_out(doc_id: Column, modulus: int, remainder: int) -> Column:
    """Whether a document belongs to the held-out fold of a crc32 split of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % modulus == remainder, F.lit(False))


def components(edges: DataFrame) -> DataFrame:
    """Connected components of edges (a, b): one row (node, component) with the smallest member.

    Alternates two star contractions: every node first hands its larger
    neighbours to its smallest one, then its smaller neighbours. Minima are
    pre-aggregated, so a hub with many neighbours is never gathered; each
    step is stored. The number of steps grows with the logarithm of the size.
    """
    current = stored(
        edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links"
    )
    before = None
    while True:
        both = current.union(current.select("v", "u"))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u")
        small = small.select("u", F.col("m").alias("v")).union(small.where("v <> m").select("v", "m")).distinct()
        current = stored(small, "links")
        # The edges are a forest of stars exactly when another step changes nothing.
        now = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before or now[0] == 0:
            break
        before = now
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def possible(rows: DataFrame, key: str, wanted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those whose `key` may occur in the one-column table `wanted`, and those where it cannot.

    Compares hashes of keys modulo KEY_BUCKETS, so the broadcast table has at
    most that many rows. It spares most rows the shuffle of an exact join,
    which has to follow for the first part.
    """
    buckets = wanted.select(F.pmod(F.xxhash64(wanted.columns[0]), F.lit(KEY_BUCKETS)).alias("_bucket")).distinct()
    same = F.pmod(F.xxhash64(rows[key]), F.lit(KEY_BUCKETS)) == F.col("_bucket")
    buckets = F.broadcast(stored(buckets, "buckets"))
    return rows.join(buckets, same, "left_semi"), rows.join(buckets, same, "left_anti")


def _numbered(documents: DataFrame) -> DataFrame:
    """Add `_row`, a number that no other row has: the row's doc_id, or one above all ids where that is null or shared."""
    shared = documents.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1 or doc_id is null")
    shared = stored(shared.select(F.col("doc_id").alias("_shared")), "shared-ids")
    own = F.col("doc_id").cast("long")
    if shared.isEmpty():
        return documents.withColumn("_row", own)
    maybe, clear = possible(documents, "doc_id", shared)
    same = maybe["doc_id"].eqNullSafe(shared["_shared"])
    above = (documents.agg(F.max("doc_id")).first()[0] or 0) + 1
    renumbered = maybe.join(shared, same, "left_semi").withColumn("_row", F.monotonically_increasing_id() + above)
    rest = clear.union(maybe.join(shared, same, "left_anti")).withColumn("_row", own)
    return rest.union(stored(renumbered, "renumbered"))


def without(documents: DataFrame, judge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The documents that `judge` does not name, all columns unchanged.

    `judge` gets the documents and returns a one-column table of ids. Each row
    has a doc_id of its own there, so rows with a null or shared id are judged
    apart, and one of them can go while another stays.
    """
    rows = _numbered(documents)
    gone = stored(judge(rows.withColumn("doc_id", F.col("_row")).drop("_row")).toDF("_gone"), "gone")
    maybe, clear = possible(rows, "_row", gone)
    return clear.union(maybe.join(gone, maybe["_row"] == gone["_gone"], "left_anti")).drop("_row")


class Texts:
    """UTF-8 bytes of some texts side by side, with NumPy views of their words."""

    def __init__(self, column: pa.Array):
        column = pc.fill_null(column.cast(pa.large_string()), "")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
        raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
        self.bytes = raw[offsets[0] : offsets[-1]]
        self.offsets = offsets - offsets[0]

    def lowered(self) -> np.ndarray:
        """The bytes with A-Z in lower case and nothing else changed."""
        upper = (self.bytes - np.uint8(65)) < 26
        return self.bytes + upper.astype(np.uint8) * np.uint8(32)

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all words, and each text's first word number (one more entry than texts)."""
        data = self.bytes
        solid = ~((data == 32) | ((data - np.uint8(9)) < 5))
        edge = np.zeros(len(data) + 1, dtype=bool)
        edge[self.offsets] = True
        before = np.concatenate([[False], solid[:-1]]) if len(data) else solid
        after = np.concatenate([solid[1:], [False]]) if len(data) else solid
        starts = np.flatnonzero(solid & (~before | edge[:-1]))
        ends = np.flatnonzero(solid & (~after | edge[1:])) + 1
        return starts, ends, np.searchsorted(starts, self.offsets)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective finaliser that spreads 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_ODD = 0x9E3779B97F4A7C15
_BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base % 2**64, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


class WordHasher:
    """64-bit hashes of words, from prefix sums of a polynomial over the bytes."""

    def __init__(self) -> None:
        self.up = self.down = np.zeros(0, np.uint64)

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if len(data) >= len(self.up):
            self.up = powers(_ODD, len(data) + 1)
            self.down = powers(pow(_ODD, -1, 2**64), len(data) + 1)
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * self.up[: len(data)], dtype=np.uint64, out=total[1:])
        return mixed((total[ends] - total[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about `most` bytes of text (one row at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False).cumsum()
        at = 0
        while at < len(size):
            base = size[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(size, base + most, side="right")))
            yield batch.slice(at, end - at)
            at = end


def grouped(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Whole groups of rows with one key, from batches sorted by it; small groups come together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        last = int(np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))[-1])
        if last or (held and held[-1].column(key)[-1].as_py() != keys[0]):
            if last:
                held.append(batch.slice(0, last))
            yield pa.Table.from_batches(held)
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


class SharedFolder:
    """A folder every executor reaches, opened from its URI or path inside a task."""

    def __init__(self, uri: str):
        from pyarrow import fs

        self.files, self.root = fs.FileSystem.from_uri(uri) if ":/" in uri else (fs.LocalFileSystem(), uri)
        self.files.create_dir(self.root, recursive=True)

    def publish(self, name: str, data: bytes) -> None:
        """Write a file under a temporary name, then give it its own. A repeated task finds the same file and keeps it."""
        import uuid

        final, temporary = f"{self.root}/{name}", f"{self.root}/.{uuid.uuid4().hex}.tmp"
        with self.files.open_output_stream(temporary) as out:
            out.write(data)
        if self.files.get_file_info(final).is_file:
            self.files.delete_file(temporary)
        else:
            self.files.move(temporary, final)

    def open(self, name: str):
        return self.files.open_input_file(f"{self.root}/{name}")
