"""WARC archives and vector search, against an exact round trip and brute force."""

import base64
import gzip
import hashlib

import numpy as np
from pyspark.sql import functions as F

from boardstats.llm import vector_search, warc
from boardstats.llm.common import SharedFolder
from boardstats.session import new_work_dir


def test_archives_give_back_every_page(spark, monkeypatch):
    html = ["<p>é</p>", None, "", "same", "<p>é</p>", "same", "WARC/1.1\r\n\r\n", "long " * 50_000, "same"]
    pages = spark.createDataFrame([(i * 10, f"http://x.test/ü {i}\r\nA: b" if i else None, h) for i, h in enumerate(html)], "page_id bigint, url string, html string")
    folder = new_work_dir(spark, "warc-test")
    manifest = warc.write_archives(pages.withColumn("shard", F.lit(1)), folder)
    rows = {r.page_id: r for r in warc.read_archives(manifest, folder).collect()}
    data = [(h or "").encode() for h in html]
    for i, payload in enumerate(data):
        last = 10 * max(k for k, other in enumerate(data) if other == payload)
        r = rows[10 * i]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if last == 10 * i else ("revisit", last))
    with SharedFolder(folder).open(manifest.first().file) as source:
        assert gzip.decompress(source.read()).count(b"WARC/1.1\r\nWARC-Type") == len(html)
    assert warc.archived(pages.where("false")).count() == 0


def test_search_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-40, 40, (700, 12)) / 64 + 0.001
    vectors[300:420] = vectors[5]  # many ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1001, [0.5, None]), (1002, [float("nan")] * 12), (1003, [float("inf")] * 12)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    table = table.select("vec_id", vector_search.whole_units(F.col("embedding")).alias("vector"))
    got = vector_search.top_vectors(table, F.col("vec_id") % 20 == 0, k=7, shard_rows=150)
    found = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in got.collect()}
    units = np.floor(vectors * 64).astype(int)
    expected = {}
    for q in range(0, 700, 20):
        scores = units @ units[q]
        order = [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:7]
        expected |= {(q, k + 1): (i, scores[i]) for k, i in enumerate(order)}
    assert found == expected
    assert vector_search.top_vectors(table.where("false"), F.lit(True)).count() == 0
    assert vector_search.top_vectors(table.where("vec_id < 2"), F.lit(True)).count() == 2


def test_search_with_large_values_and_repeated_rows(spark):
    """Made-up vectors: scores near the limit of 64 bits, ids that occur twice, and clashing column names."""
    rng = np.random.default_rng(2)
    units = rng.integers(-40, 40, (300, 6)) * 10 ** rng.integers(0, 8, (300, 1))
    rows = [(i, v.tolist()) for i, v in enumerate(units)]
    rows += [*rows[:50], (7, [-(10**9)] * 6), (21, [-(10**9)] * 6)]  # repeats, and smaller vectors under used ids
    table = spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>").withColumns({n: F.lit(0) for n in ("shard", "tree", "rank", "to")})
    got = vector_search.top_vectors(table, F.col("vec_id") % 20 == 0, k=5, shard_rows=60)
    found = sorted((r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in got.collect())
    exact = [[int(a) for a in v] for v in units]
    expected = []
    for q in range(0, 300, 20):
        scores = {i: sum(a * b for a, b in zip(v, exact[q], strict=True)) for i, v in enumerate(exact) if i != q}
        best = sorted(scores, key=lambda i: (-scores[i], i))[:5]
        expected += [(q, k + 1, i, scores[i]) for k, i in enumerate(best)]
    assert found == expected
    large = spark.createDataFrame([(0, [3.5e7, 1.0]), (1, [-3.5e7, 2.0])], "vec_id bigint, embedding array<double>")
    units = large.select("vec_id", vector_search.whole_units(F.col("embedding")).alias("vector"))
    assert vector_search.top_vectors(units, F.col("vec_id") == 0).first().score == -((64 * 35_000_000) ** 2) + 64 * 128
