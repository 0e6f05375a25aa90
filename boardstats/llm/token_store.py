"""Token files: each document's ids compressed by themselves with one shared dictionary.

A file holds one zstandard frame per document, then an index (doc_id, offset,
n_tokens) as an Arrow stream, then a footer with the index's place and the
dictionary's hash. One document is read by its index entry alone.
"""

from __future__ import annotations

import hashlib
import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardstats.llm.common import SharedFolder, read_table, slices, stored
from boardstats.llm.tokens import BareWords, kept_encoder, read_file
from boardstats.operators.running import running_total
from boardstats.session import new_work_dir

FILE_BYTES = 32 << 20
SAMPLE_ROWS = 1000
SAMPLE_STEP = 16
SAMPLE_CHARACTERS = 8192
DICTIONARY_BYTES = 64 << 10
_FOOTER = "<Q32s8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER)
_MAGIC = b"TOKENS01"


def trained_dictionary(documents: DataFrame, tokenizer: str) -> bytes:
    """A zstandard dictionary from the id arrays of the first SAMPLE_ROWS short documents that a hash of the id selects.

    Reading stops once they are found. The dictionary affects the size of the files and nothing else.
    """
    import zstandard

    short = documents.where(F.length("text").between(1, SAMPLE_CHARACTERS))
    rows = short.where(F.xxhash64("doc_id") % SAMPLE_STEP == 0).select("text").limit(SAMPLE_ROWS).collect()
    samples = BareWords(tokenizer)([r["text"] for r in rows])
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):  # too little to train on: the samples themselves serve as content
        return b"".join(samples)[:DICTIONARY_BYTES]


def _dictionary(data: bytes):
    import zstandard

    return zstandard.ZstdCompressionDict(data) if data else None


class TokenFile:
    """Reader of one token file."""

    def __init__(self, source, dictionary: bytes):
        import zstandard

        self.source = source
        size = source.size()
        source.seek(size - _FOOTER_BYTES)
        self.end, digest, magic = struct.unpack(_FOOTER, source.read(_FOOTER_BYTES))
        if magic != _MAGIC or digest != hashlib.sha256(dictionary).digest():
            raise ValueError("not a token file of this dictionary")
        source.seek(self.end)
        self.index = pa.ipc.open_stream(source.read(size - _FOOTER_BYTES - self.end)).read_all()
        self.starts = [*self.index.column("offset").to_pylist(), self.end]
        self.unpack = zstandard.ZstdDecompressor(dict_data=_dictionary(dictionary)).decompress

    def ids(self, row: int) -> bytes:
        """The ids of one document as little-endian unsigned 32-bit integers, read by its index entry."""
        self.source.seek(self.starts[row])
        return self.unpack(self.source.read(self.starts[row + 1] - self.starts[row]))


def write_tokens(documents: DataFrame, folder: str, tokenizer: str, dictionary: bytes, end_id: int = 1) -> DataFrame:
    """Encode all documents into token files in ascending doc_id order; returns the manifest (file, documents, tokens).

    Documents are range-partitioned by doc_id. File names sort in the same
    order. Only files that the manifest lists are part of the result.
    """
    sent = documents.sparkSession.sparkContext.broadcast((tokenizer, dictionary))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        tokenizer, dictionary = sent.value
        encoder, shared, end = kept_encoder(BareWords, tokenizer), SharedFolder(folder), np.array([end_id], "<u4").tobytes()
        squeeze = zstandard.ZstdCompressor(level=3, dict_data=_dictionary(dictionary)).compress
        part, number = TaskContext.get().partitionId(), 0
        ids, offsets, counts, body = [], [], [], bytearray()

        def close() -> pa.RecordBatch:
            nonlocal number
            name, sink = f"tokens-{part:06d}-{number:06d}.bin", pa.BufferOutputStream()
            index = pa.table({"doc_id": pa.concat_arrays(ids), "offset": pa.array(offsets, pa.int64()), "n_tokens": pa.array(counts, pa.int64())})
            with pa.ipc.new_stream(sink, index.schema) as out:
                out.write_table(index)
            footer = struct.pack(_FOOTER, len(body), hashlib.sha256(dictionary).digest(), _MAGIC)
            shared.publish(name, bytes(body) + sink.getvalue().to_pybytes() + footer)
            row = pa.RecordBatch.from_pydict({"file": [name], "documents": [len(counts)], "tokens": [sum(counts)]})
            number += 1
            for held in (ids, offsets, counts, body):
                held.clear()
            return row

        for batch in slices(batches):
            for i, data in enumerate(encoder(batch.column("text").to_pylist())):
                ids.append(batch.column("doc_id").slice(i, 1))
                offsets.append(len(body))
                counts.append(len(data) // 4 + 1)
                body += squeeze(data + end)
                if len(body) >= FILE_BYTES:
                    yield close()
        if counts:
            yield close()

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return stored(ordered.mapInArrow(write, "file string, documents long, tokens long"), "token-manifest")


def read_tokens(manifest: DataFrame, folder: str, dictionary: bytes, id_type: str = "bigint") -> DataFrame:
    """Read every document of the manifest's files: doc_id, start, n_tokens and ids_crc32.

    `start` counts the ids of all earlier documents.
    """
    sent = manifest.sparkSession.sparkContext.broadcast(dictionary)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = SharedFolder(folder)
        for batch in batches:
            for name, before in zip(batch.column("file").to_pylist(), batch.column("before").to_pylist(), strict=True):
                with shared.open(name) as source:
                    tokens = TokenFile(source, sent.value)
                    data = [(len(x) // 4, zlib.crc32(x)) for x in map(tokens.ids, range(len(tokens.index)))]
                counts, crcs = (np.array(x, np.int64) for x in zip(*data, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [tokens.index.column("doc_id").combine_chunks(), pa.array(before + np.cumsum(counts) - counts), pa.array(counts), pa.array(crcs)],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    placed = running_total(manifest, ["file"], F.col("tokens"), "before")
    spread = placed.select("file", "before").repartition(max(1, min(placed.count(), 100_000)), "file")
    return spread.mapInArrow(read, f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long")


def stored_tokens(documents: DataFrame, tokenizer_dir: str | None = None, end_id: int = 1, folder: str | None = None) -> DataFrame:
    """Write all documents as token files and return what they hold.

    Null and empty texts hold the end id alone. A null id sorts first; rows
    that repeat an id are stored side by side. An empty table gives no file.
    """
    spark = documents.sparkSession
    tokenizer = read_file(f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    folder = folder or new_work_dir(spark, "token-files")
    dictionary = trained_dictionary(documents, tokenizer)
    manifest = write_tokens(documents, folder, tokenizer, dictionary, end_id)
    return read_tokens(manifest, folder, dictionary, documents.schema["doc_id"].dataType.simpleString())


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token files of the whole documents table, read back."""
    return stored_tokens(read_table(spark, sf_dir, "documents"))
