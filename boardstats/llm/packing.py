"""Pack tokenised documents into training sequences of a fixed length with little waste."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardstats.llm.common import read_table, slices, stored
from boardstats.llm.tokens import SpacedWords, kept_encoder, read_file

CAPACITY = 2048
GROUP_ROWS = 100_000
TIGHT = 32  # unused places at which a sequence counts as full
PASSES = 5


def pieces(documents: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Tokenise every document, add its end id, and cut those that are longer than a sequence.

    Returns doc_id, piece, start, length, ids_crc32 and, if asked, the ids. All
    pieces of a cut document are full except perhaps the first. A null text is
    empty and becomes its end id alone. `tokenizer` is the text of the file.
    """
    sent = documents.sparkSession.sparkContext.broadcast(tokenizer)
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept_encoder(SpacedWords, sent.value)
        for batch in slices(batches):
            rows: list[tuple] = []
            for i, ids in enumerate(encoder(batch.column("text").to_pylist())):
                data, width = ids + end, 4 * capacity
                first = (len(data) - 1) % width + 1
                edges = [0, *range(first, len(data) + 1, width)]
                for k, (a, b) in enumerate(zip(edges, edges[1:], strict=False)):
                    rows.append((i, k, a // 4, (b - a) // 4, zlib.crc32(data[a:b]), data[a:b] if with_ids else b""))
            at, piece, start, length, crc, part = zip(*rows, strict=True)
            columns = [batch.column("doc_id").take(pa.array(at)), pa.array(piece, pa.int32())]
            columns += [pa.array(x, pa.int64()) for x in (start, length, crc)]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                columns.append(pa.array([np.frombuffer(p, "<u4").astype(np.int64) for p in part], pa.list_(pa.int64())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<long>" * with_ids
    return documents.select("doc_id", "text").mapInArrow(cut, schema)


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place lengths one by one; returns each one's bin and offset, and every bin's unused places.

    `count[g]` is the number of open bins with gap g. Each length goes where
    the sum of the squared counts grows least: into an open bin of the best
    gap, or into a new one. Even counts keep a partner at hand for any length.
    """
    count = np.zeros(capacity + 1, np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    gaps: list[int] = []
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i, size in enumerate(lengths.tolist()):
        gap = capacity
        if size < capacity:
            fits = np.flatnonzero(count[size:]) + size
            if len(fits):
                # Leaving gap g lowers its square by 2c-1; entering gap g-size raises that one by 2c+1, or nothing at 0.
                change = np.where(fits == size, 0, 2 * count[fits - size] + 1) - 2 * count[fits] + 1
                best = int(np.argmin(change))
                if change[best] <= 2 * count[capacity - size] + 1:
                    gap = int(fits[best])
        if gap == capacity:
            at = len(gaps)
            gaps.append(capacity)
        else:
            at = open_bins[gap].pop()
            count[gap] -= 1
        bins[i], offsets[i] = at, capacity - gap
        gaps[at] = left = gap - size
        if left:
            count[left] += 1
            open_bins[left].append(at)
    return bins, offsets, np.array(gaps, np.int64)


def pack(lengths: DataFrame, capacity: int = CAPACITY, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Add sequence_id and offset to rows with doc_id, piece and length (1 to `capacity`).

    Rows are dealt to groups of about `group_rows`, each packed by one task.
    Sequences with more than TIGHT unused places are taken apart and their
    pieces packed again with those of other groups, until that stops helping.
    """
    schema = lengths.schema.simpleString()[7:-1] + ", sequence_id long, offset long, gap long"
    rest, done, before = stored(lengths, "pieces"), [], None
    for turn in range(PASSES):
        n = rest.count()
        groups = max(1, -(-n // group_rows))

        def place(part: pd.DataFrame) -> pd.DataFrame:
            part = part.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True])
            bins, offsets, gaps = sum_of_squares(part["length"].to_numpy(), capacity)
            number = (turn << 59) + (int(part["_group"].iloc[0]) << 28) + bins
            return part.drop(columns="_group").assign(sequence_id=number, offset=offsets, gap=gaps[bins])

        dealt = rest.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece", F.lit(turn)), F.lit(groups)))
        placed = stored(dealt.groupBy("_group").applyInPandas(place, schema), "packed")
        loose = placed.where(F.col("gap") > TIGHT)
        state = (groups, loose.select("sequence_id").distinct().count())
        if turn == PASSES - 1 or state[1] <= 1 or state == before:
            done.append(placed)
            break
        done.append(placed.where(F.col("gap") <= TIGHT))
        rest, before = loose.drop("sequence_id", "offset", "gap"), state
    out = done[0]
    for more in done[1:]:
        out = out.union(more)
    return out.drop("gap")


def pack_documents(documents: DataFrame, tokenizer_dir: str | None = None, end_id: int = 0, capacity: int = CAPACITY) -> DataFrame:
    """Place every token of every document in a sequence of at most `capacity` tokens.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32,
    sequence_id and offset. Places in a sequence have no gaps. Rows with a null
    or repeated id are packed like any other; an empty table gives no rows.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack(pieces(documents, read_file(f"{folder}/byte_bpe_50k.json"), end_id, capacity), capacity)


def sequences(cut: DataFrame, placed: DataFrame) -> DataFrame:
    """The packed token ids, one row (sequence_id, ids) each, from pieces with ids and their places."""
    parts = cut.select("doc_id", "piece", "ids").join(placed.select("doc_id", "piece", "sequence_id", "offset"), ["doc_id", "piece"])
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))  # a sequence holds `capacity` ids at most
    return parts.groupBy("sequence_id").agg(F.flatten(F.transform(ordered, lambda p: p["ids"])).alias("ids"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Places of all documents in sequences of 2048 tokens."""
    return pack_documents(read_table(spark, sf_dir, "documents"))
