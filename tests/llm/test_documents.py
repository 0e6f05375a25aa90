"""Corpus jobs on documents, against brute-force versions, exact round trips and SQL."""

import collections
import hashlib
import math
import os
import re
import zlib

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from boardstats.llm import byte_bpe, exact_dedup, near_dedup, ngram_lm, packing, quality, sharding, token_store
from boardstats.llm.expected_sql import EXACT_DUPLICATES

WORD = re.compile(r"[^\x20\x09-\x0D]+")
FOLDER = os.environ["TOKENIZER_DIR"]


def lowered(text):
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def library_ids(name, text):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(f"{FOLDER}/{name}")
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("block", [3, 4096])
def test_exact_duplicates_match_sql(documents, texts, block):
    import pandas as pd

    con = duckdb.connect()
    con.register("documents", pd.DataFrame({"doc_id": list(texts), "text": pd.array(list(texts.values()), dtype="string")}))
    expected = {r[0]: r for r in con.execute(EXACT_DUPLICATES).fetchall()}
    small = documents.where("length(text) < 5000 or text is null") if block == 3 else documents
    got = by_id(exact_dedup.exact_duplicates(small, block))
    assert {k: tuple(v) for k, v in got.items()} == {k: expected[k] for k in got}


def test_every_text_gets_a_name_of_its_own(documents, texts, monkeypatch):
    normal = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", "")
    monkeypatch.setattr(exact_dedup, "fingerprint", lambda block: F.char_length(block).cast("long"))  # many blocks share one
    seen = []
    monkeypatch.setattr(exact_dedup, "text_identities", lambda *a, f=exact_dedup.text_identities: seen.append(f(*a)) or seen[0])
    sizes = {r.doc_id: r.group_size for r in exact_dedup.exact_duplicates(documents, 100).collect()}
    spelled = {r.doc_id: r.normal for r in documents.select("doc_id", normal.alias("normal")).collect()}
    assert sizes == {i: list(spelled.values()).count(t) for i, t in spelled.items()}
    names = {r.doc_id: (r.level, r.name) for r in seen[0].collect()}
    assert names.keys() == texts.keys() and len(set(names.values())) == len(set(spelled.values()))


def test_near_duplicates_match_brute_force(documents, texts):
    sets = {}
    for i, text in texts.items():
        w = WORD.findall(lowered(text))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = by_id(near_dedup.near_duplicates(documents))
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_packing_places_every_token_once(documents, texts):
    cut = packing.pieces(documents, packing.read_file(f"{FOLDER}/byte_bpe_50k.json"), with_ids=True)
    placed = packing.pack_documents(documents)
    rows, full = placed.collect(), {r.sequence_id: r.ids for r in packing.sequences(cut, placed).collect()}
    assert all(len(ids) <= 2048 for ids in full.values())
    assert sum(map(len, full.values())) == sum(r.length for r in rows)
    back = collections.defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        ids = full[r.sequence_id][r.offset : r.offset + r.length]
        assert crc(ids) == r.ids_crc32 and r.start == len(back[r.doc_id])
        back[r.doc_id] += ids
    assert back == {i: [*library_ids("byte_bpe_50k.json", t), 0] for i, t in texts.items()}
    assert len(full) <= 1 + math.ceil(sum(map(len, full.values())) / 2048)


def test_token_files_hold_the_library_ids(documents, texts):
    got, start = by_id(token_store.stored_tokens(documents)), 0
    for i, text in texts.items():
        ids = [*library_ids("word_bpe_49k.json", text), 1]
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(ids), crc(ids)), i
        start += len(ids)


def test_byte_bpe_equals_tiktoken_and_decodes(documents, texts):
    import tiktoken

    file_text = packing.read_file(f"{FOLDER}/byte_bpe_50k.tiktoken")
    own = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe.parse_ranks(file_text), special_tokens={})
    for i, r in by_id(byte_bpe.encoded(documents, file_text, with_ids=True)).items():
        assert r.ids == own.encode_ordinary(texts[i] or ""), i
        assert r.decoded_sha256 == hashlib.sha256((texts[i] or "").encode()).hexdigest()


def test_shards_have_gapless_slots_and_grow_into_the_new_one(documents, texts):
    got = by_id(sharding.sharded(documents))
    slots = collections.defaultdict(list)
    for i in sorted(got):
        slots[got[i].shard].append(got[i].slot)
        assert got[i].grown_shard in (got[i].shard, 8) and got[i].size == len((texts[i] or "").encode()) + 1
    assert all(s == list(range(len(s))) for s in slots.values())


def test_shard_weights_confine_movement(spark):
    tree, ids = sharding.even_tree(), spark.range(20_000)
    heavy = {**tree, "region0": {**tree["region0"], "rack0": {0: 1.0, 1: 3.0}}}
    moved = ids.select(sharding.shard_of(F.col("id"), tree).alias("a"), sharding.shard_of(F.col("id"), heavy).alias("b")).where("a <> b")
    assert {r.b for r in moved.collect()} <= {0, 1, 2, 3}  # only the region that gained weight takes rows


def test_word_baseline_and_held_out_gain(documents, texts):
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in texts}
    counts = collections.Counter(w for i, t in texts.items() if not held[i] for w in [*WORD.findall(lowered(t)), None])
    total, got = sum(counts.values()), by_id(ngram_lm.document_log_probabilities(documents))
    for i, text in texts.items():
        tokens = [*WORD.findall(lowered(text)), None]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens)
        assert (got[i].held_out, got[i].n_tokens, got[i].train_tokens) == (held[i], len(tokens), total)
        assert got[i].n_known == sum(w in counts for w in tokens) and got[i].base_score == pytest.approx(base)
    assert sum(got[i].score for i in held if held[i]) > sum(got[i].base_score for i in held if held[i])


@pytest.mark.parametrize(("share", "sample"), [(2e-6, 16_000_000), (2e-3, 16_000_000), (2e-3, 3000), (1.0, 3000)])
def test_rare_pairs_count_whatever_is_sent_to_all_tasks(documents, texts, monkeypatch, share, sample):
    monkeypatch.setattr(ngram_lm, "SHARE", share)
    monkeypatch.setattr(ngram_lm, "SAMPLE", sample)
    monkeypatch.setattr(ngram_lm, "BUCKET_BYTES", 20_000)
    read = {i: [None, *WORD.findall(lowered(t)), None] for i, t in texts.items()}
    training = [read[i] for i in texts if zlib.crc32(str(i).encode()) % 7 != 2]
    words = collections.Counter(w for t in training for w in t[1:])
    pairs = collections.Counter(p for t in training for p in zip(t, t[1:], strict=False))
    total, kinds = sum(words.values()), collections.Counter(words.values())
    discount = min(max(kinds[1] / max(kinds[1] + 2 * kinds[2], 1), 0.1), 0.9)
    got = by_id(ngram_lm.document_log_probabilities(documents))
    for i, t in read.items():
        expected = 0
        for a, b in zip(t, t[1:], strict=False):
            plain = (words[b] - discount if b in words else discount * len(words)) / total
            expected += math.log10((pairs[a, b] + ngram_lm.PRIOR * plain) / (words[a] + ngram_lm.PRIOR))
        assert got[i].score == pytest.approx(expected, rel=1e-6), i


def test_backoff_weights_sum_to_one():
    words, counts = np.array([3, 5, 9]), np.array([50, 30, 20])
    pairs, pair_counts = np.array([1, 3, 5]), np.array([40, 20, 5])  # state * 3 + word
    model = ngram_lm.build_automaton(words, counts, pairs, pair_counts, 100, 0.5)
    for state in range(3):
        after, before = np.arange(3), np.full(3, state)
        known = (10 ** model.score(after, before)).sum()
        unknown = 10 ** model.failure[state] * (0.5 * 3 / 100)
        assert known + unknown == pytest.approx(1)


def test_quality_separates_held_out_documents(spark):
    rows = [(i, "plain words in a row. " * (5 + i % 9) + str(i)) if i % 4 else (i, "w$$$ x### y%%% " * (5 + i % 9)) for i in range(600)]
    documents = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([*[(i, int(i % 4 > 0)) for i in range(600)], (5, None)], "doc_id bigint, quality int")
    got = by_id(quality.quality_scores(documents, labels))
    assert len(got) == 602 and all(0 <= r.score <= 1 for r in got.values())
    assert all(got[i].predicted == (i % 4 > 0) for i in range(600) if got[i].held_out)


def test_empty_tables_give_empty_results(nothing, documents):
    labels = documents.select("doc_id", F.lit(1).alias("quality"))
    jobs = [
        exact_dedup.exact_duplicates, near_dedup.near_duplicates, packing.pack_documents, token_store.stored_tokens,
        sharding.sharded, ngram_lm.document_log_probabilities, lambda d: quality.quality_scores(d, labels),
        lambda d: byte_bpe.encoded(d, packing.read_file(f"{FOLDER}/byte_bpe_50k.tiktoken")),
    ]
    for job in jobs:
        assert job(nothing).count() == 0
    assert {r.score for r in quality.quality_scores(documents, labels.where("false")).collect()} == {0.5}


def test_null_and_repeated_ids_do_not_break_a_job(documents, texts):
    odd = documents.union(documents.where("doc_id < 3")).union(documents.where("doc_id = 4").withColumn("doc_id", F.lit(None).cast("bigint")))
    n = len(texts)
    assert exact_dedup.exact_duplicates(odd).count() == n + 1
    assert near_dedup.near_duplicates(odd).count() == n + 3
    for job in (token_store.stored_tokens, sharding.sharded, ngram_lm.document_log_probabilities):
        assert job(odd).count() == n + 4
    assert packing.pack_documents(odd).where("piece = 0").count() == n + 4


def test_pipeline_keeps_one_clean_copy(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, corpus_pipeline.stored(stage(spark, docs, sf0001), name)
        assert docs.columns == columns and 0 < docs.count() <= before.count()
    kept = {r.doc_id for r in docs.collect()}
    assert near_dedup.near_duplicates(docs).where("not kept").count() == 0
    assert {r.doc_id for r in corpus_pipeline.run(spark, sf0001).select("doc_id").distinct().collect()} == kept


def test_filters_judge_rows_that_share_an_id_apart(spark, sf0001):
    """Real texts under made-up ids: shared ones, null ones and rows repeated in full."""
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    some = [r.text for r in corpus_pipeline.near_copies(spark, corpus_pipeline.exact_copies(spark, corpus_pipeline.good_quality(spark, docs, sf0001), sf0001), sf0001).orderBy("doc_id").limit(6).collect()]
    a, b, c, d, e, f = some
    rows = [(1, a), (2, b), (2, a), (3, c), (3, c), (None, d), (None, e), (None, d), (4, e), (5, f), (5, f + " more")]
    mixed = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("lang", F.lit("x"))

    def left(stage):
        out = stage(spark, mixed, sf0001)
        assert out.columns == mixed.columns
        return collections.Counter(r.text for r in out.collect())

    assert left(corpus_pipeline.exact_copies) == collections.Counter([*some, f + " more"])
    near = left(corpus_pipeline.near_copies)
    assert sum(near.values()) == 6 and set(some[:5]) < set(near)
    labels = spark.read.parquet(f"{sf0001}/labels.parquet")
    junk = docs.join(labels.where("quality = 0"), "doc_id").where("length(text) > 200").orderBy("doc_id").first().text
    both = docs.unionByName(docs.limit(1).withColumns({"doc_id": F.lit(-1).cast("long"), "text": F.lit(junk)}))
    both = both.unionByName(docs.limit(1).withColumns({"doc_id": F.lit(-1).cast("long"), "text": F.lit(a)}))
    assert [r.text for r in corpus_pipeline.good_quality(spark, both, sf0001).where("doc_id = -1").collect()] == [a]
