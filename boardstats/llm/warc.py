"""Write web pages as WARC archives, and read them back.

Pages are sorted by id into shards of fixed id ranges. Each shard rolls its
files by compressed size. Payloads that repeat are stored once: the page with
the largest id holds the response, the others are revisits of it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardstats.llm.common import SharedFolder, read_table, stored
from boardstats.session import new_work_dir

FILE_BYTES = 64 << 20
SHARD_BYTES = 128 << 20
RANGES = 4096
CAPTURED = "2025-01-01T00:00:00Z"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page(name: str | None) -> int | None:
    number = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, is_response: bool, captured: str) -> bytes:
    """One record with its headers: a response with its payload, or a revisit without."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if is_response else http
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'response' if is_response else 'revisit'}",
        f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~') if url else 'about:blank'}",
        f"WARC-Date: {captured}",
        f"WARC-Record-ID: {_name(page_id)}",
        f"WARC-Payload-Digest: sha1:{digest(payload)}",
        f"WARC-Block-Digest: sha1:{digest(block)}",
    ]
    if not is_response:
        headers += [f"WARC-Profile: {_PROFILE}", f"WARC-Refers-To: {_name(refers_to)}"]
    headers += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _shards(pages: DataFrame) -> tuple[DataFrame, int]:
    """Add the number of the id range each page belongs to; ranges hold about SHARD_BYTES and depend on the data alone."""
    lowest, highest = pages.agg(F.min("page_id"), F.max("page_id")).first()
    width = max(1, -(-((highest or 0) - (lowest or 0) + 1) // RANGES))
    part = F.coalesce(F.floor((F.col("page_id") - F.lit(lowest or 0)) / width), F.lit(0)).cast("int")
    sizes = pages.groupBy(part.alias("part")).agg(F.sum(F.coalesce(F.octet_length("html"), F.lit(0)) + 500).alias("b")).collect()
    weight = np.zeros(RANGES + 1, np.int64)
    for row in sizes:  # at most RANGES rows
        weight[row["part"]] = row["b"]
    shard = ((np.cumsum(weight) - weight) // SHARD_BYTES).tolist()
    return pages.withColumn("shard", F.array(*map(F.lit, shard))[part]), shard[-1] + 1


def write_archives(pages: DataFrame, folder: str, captured: str = CAPTURED) -> DataFrame:
    """Write one record per page; returns the manifest (file, records, compressed bytes, SHA-256).

    Payloads are the UTF-8 html; a null one is empty. Files are complete when
    the manifest is: each appears under its own name only when written whole.
    """
    pages = pages.select("page_id", "url", "html")
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    facts = pages.select("page_id", F.unhex(F.sha1(payload)).alias("sha"))
    latest = facts.groupBy("sha").agg(F.max("page_id").alias("refers_to"))
    roles = facts.join(latest, "sha").where("page_id < refers_to or page_id is null and refers_to is not null").distinct()
    # A page's revisit notes arrive just before the page, so the pages are shuffled once.
    notes = roles.select("page_id", F.lit(0).alias("kind"), F.lit(None).cast("string").alias("url"), F.lit(None).cast("string").alias("html"), "sha", "refers_to")
    rows = pages.select("page_id", F.lit(1).alias("kind"), "url", "html", F.lit(None).cast("binary").alias("sha"), F.lit(None).cast("long").alias("refers_to"))
    sharded, count = _shards(notes.union(rows))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared, body, records, number, current = SharedFolder(folder), bytearray(), 0, 0, None
        page, revisits = None, {}

        def close() -> pa.RecordBatch:
            nonlocal records, number
            name, data = f"pages-{current:06d}-{number:06d}.warc.gz", bytes(body)
            shared.publish(name, data)
            row = {"file": [name], "records": [records], "bytes": [len(data)], "sha256": [hashlib.sha256(data).hexdigest()]}
            body.clear()
            records, number = 0, number + 1
            return pa.RecordBatch.from_pydict(row)

        for batch in batches:
            for row in batch.to_pylist():
                if row["page_id"] != page:
                    page, revisits = row["page_id"], {}
                if not row["kind"]:
                    revisits[row["sha"]] = row["refers_to"]
                    continue
                if records and (row["shard"] != current or len(body) >= FILE_BYTES):
                    yield close()
                if row["shard"] != current:
                    current, number = row["shard"], 0
                data = (row["html"] or "").encode()
                refers = revisits.get(hashlib.sha1(data).digest())
                body += gzip.compress(record(page, row["url"], data, refers, refers is None, captured), 6, mtime=0)
                records += 1
        if records:
            yield close()

    ordered = sharded.repartitionById(count, F.col("shard")).sortWithinPartitions("page_id", "kind", "url", "html")
    return stored(ordered.mapInArrow(write, "file string, records long, bytes long, sha256 string"), "warc-manifest")


class _Stream:
    """Decompressed bytes of a gzip file with many members, read in order."""

    def __init__(self, source):
        self.source, self.data, self.unzip = source, bytearray(), zlib.decompressobj(31)

    def more(self) -> bool:
        raw = self.unzip.unused_data or self.source.read(1 << 20)
        if self.unzip.eof:
            self.unzip = zlib.decompressobj(31)
        self.data += self.unzip.decompress(raw)
        return bool(raw)

    def until(self, mark: bytes) -> bytes:
        while (at := self.data.find(mark)) < 0:
            if not self.more():
                return b""
        return self.take(at + len(mark))

    def take(self, n: int) -> bytes:
        while len(self.data) < n and self.more():
            pass
        out = bytes(self.data[:n])
        del self.data[:n]
        return out


def _fields(head: bytes) -> dict[str, str]:
    return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode().split("\r\n")[1:]) if k}


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """Read every record of the manifest's files, with digests checked.

    Returns page_id, payload_bytes, payload_digest, record_type, refers_to and url.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = SharedFolder(folder)
        for name in (x for batch in batches for x in batch.column("file").to_pylist()):
            rows: list[dict] = []
            with shared.open(name) as source:
                stream = _Stream(source)
                while head := stream.until(b"\r\n\r\n"):
                    fields = _fields(head)
                    block = stream.take(int(fields["content-length"]))
                    stream.take(4)
                    http, _, payload = block.partition(b"\r\n\r\n")
                    response, expected = fields["warc-type"] == "response", fields["warc-payload-digest"].removeprefix("sha1:")
                    if fields["warc-block-digest"] != f"sha1:{digest(block)}" or response and digest(payload) != expected:
                        raise ValueError(f"{name}: record {fields['warc-record-id']} does not match its digest")
                    size = len(payload) if response else int(_fields(http)["content-length"])
                    rows.append({
                        "page_id": _page(fields["warc-record-id"]), "payload_bytes": size, "payload_digest": expected,
                        "record_type": fields["warc-type"], "refers_to": _page(fields.get("warc-refers-to")), "url": fields["warc-target-uri"],
                    })
            yield pa.RecordBatch.from_pylist(rows, pa.schema(columns))

    columns = [("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string())]
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"
    return manifest.select("file").repartition(max(1, min(manifest.count(), 100_000)), "file").mapInArrow(read, schema)


def archived(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write all pages as archives and return what the archives hold.

    Rows with a null or repeated page_id become records like any other; an
    empty table writes no file.
    """
    folder = folder or new_work_dir(pages.sparkSession, "warc")
    return read_archives(write_archives(pages, folder), folder)


def page_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """WARC archives of the whole pages table, read back."""
    return archived(read_table(spark, sf_dir, "pages"))
