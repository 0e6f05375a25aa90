"""Chunked encoding, token alignment and hard negatives, against the libraries and brute force."""

import collections
import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from boardstats.llm import alignment, chunked_bpe
from boardstats.llm.hard_negatives import Products, hard_negatives, whole_units
from boardstats.llm.tokens import read_file

FOLDER = os.environ["TOKENIZER_DIR"]


def spaced_texts(texts):
    """More made-up texts, with white space of all kinds, a special token's string and a passage in several places."""
    passage = texts[0] + "  " + texts[1]
    odd = ["  a  b ", "\t\n x", "a▁b", "don't   we'll\r\n\r\n", "x<|endoftext|> y", "0" * 3000, "ab" * 2000 + " c", " "]
    return {**texts, **dict(enumerate([*odd, "first " + passage, "éé second" + passage, passage[1:]], 1000))}


@pytest.fixture(scope="module")
def table(spark, texts):
    more = spaced_texts(texts)
    return more, spark.createDataFrame(list(more.items()), "doc_id bigint, text string").repartition(3).withColumn("row", F.lit("x"))


def test_chunks_encode_and_decode_as_the_library_does(table, nothing):
    from tokenizers import Tokenizer

    texts, documents = table
    tokenizer = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    got = chunked_bpe.encoded(documents, read_file(f"{FOLDER}/byte_bpe_50k.json"), with_ids=True).collect()
    assert len(got) == len(texts)
    for r in got:
        ids = tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert (r.ids, r.n_tokens) == (ids, len(ids)), r.doc_id
        assert r.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(tokenizer.decode(ids, skip_special_tokens=False).encode()).hexdigest()
    assert chunked_bpe.encoded(nothing, read_file(f"{FOLDER}/byte_bpe_50k.json")).count() == 0


def test_shared_passages_are_encoded_once(texts):
    coder = chunked_bpe.ChunkReuse(read_file(f"{FOLDER}/byte_bpe_50k.json"))
    coder.encode([texts[0] * 20])
    known = set(coder.recent)
    coder.encode(["another beginning " + texts[0] * 20])
    assert len(coder.recent.keys() - known) <= 2  # the chunks at the new beginning


def test_common_ends_of_any_two_lists():
    rng = np.random.default_rng(3)
    for size in (0, 1, 5, 40, 400):
        a, b = (np.unique(rng.integers(0, 1000, n)).tolist() for n in (size, 300))
        in_a, in_b = alignment.common_ends(a, b)
        assert [a[i] for i in in_a] == [b[i] for i in in_b] == sorted(set(a) & set(b))


@pytest.mark.parametrize("frequent", [1 << 18, 50, 1])
def test_alignment_matches_brute_force(table, nothing, frequent):
    import sentencepiece
    from tokenizers import Tokenizer

    texts, documents = table
    first, second = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json"), sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    first.encode_special_tokens = True
    to_byte = {c: b for b, c in enumerate(chunked_bpe.byte_characters())}

    def piece_bytes(i):
        return bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()

    groups, links = {}, {}
    for i, text in texts.items():
        a = [(x, bytes(to_byte[c] for c in first.id_to_token(x))) for x in first.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(x, piece_bytes(x)) for x in second.encode(text or "")]
        groups[i], links[i] = [], []
        if not text or any(b"".join(t for _, t in side) != (" " + text).encode() for side in (a, b)):
            continue
        ends = [{e: k for k, e in enumerate(np.cumsum([len(t) for _, t in side]).tolist())} for side in (a, b)]
        last = -1, -1
        for end in sorted(ends[0].keys() & ends[1].keys()):
            here = ends[0][end], ends[1][end]
            groups[i].append("|".join(",".join(str(x) for x, _ in side[p + 1 : q + 1]) for side, p, q in zip((a, b), last, here, strict=True)))
            links[i].append((a[here[0]][0], b[here[1]][0]))
            last = here
        groups[i].append((len(a), len(b)))
    counts = collections.Counter(p for x in links.values() for p in x)
    highest = collections.defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    with open(f"{FOLDER}/piece_bpe_32k.model", "rb") as f:
        model = f.read()
    aligned = alignment.aligned(documents, read_file(f"{FOLDER}/byte_bpe_50k.json"), model)
    got = {r.doc_id: r for r in alignment.with_link_counts(aligned, frequent).collect()}
    assert got.keys() == texts.keys()
    for i, r in got.items():
        *parts, sizes = groups[i] or [(0, 0)]
        assert (r.n_a, r.n_b) == sizes and r.n_groups == r.n_links == len(parts), i
        assert r.groups_sha256 == (hashlib.sha256(";".join(parts).encode()).hexdigest() if parts else ""), i
        assert r.count_sum == sum(counts[p] for p in links[i]) and r.n_best == sum(counts[p] == highest[p[1]] for p in links[i])
    assert alignment.align_documents(nothing).count() == 0


def brute_force(ids, labels, units, is_anchor):
    out = {}
    for a in np.flatnonzero(is_anchor):
        scores = [sum(x * y for x, y in zip(u, units[a], strict=True)) for u in units]
        order = sorted((i for i in range(len(ids)) if i != a), key=lambda i: (-scores[i], ids[i]))
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            fit = [i for i in order if labels[i] != labels[a] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            out |= {(ids[a], ids[p], k + 1): (ids[n], scores[p], scores[n]) for k, n in enumerate(fit[:5])}
    return out


@pytest.mark.parametrize("size", [1, 1e6, 1e12])
def test_negatives_match_brute_force(spark, monkeypatch, size):
    monkeypatch.setattr("boardstats.llm.hard_negatives.SHARD_ROWS", 150)
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(400, 6)) * 0.3 + 0.1
    vectors[100:180] = vectors[5]  # many ties
    vectors[7] *= size
    labels = rng.integers(0, 4, 400)
    rows = [(i, int(c), v.tolist()) for i, c, v in zip(range(400), labels, vectors, strict=True)]
    odd = [(20, 9, vectors[1].tolist()), (1000, None, vectors[1].tolist()), (1020, 1, None), (1040, 1, [0.5, None]), (1060, 1, [float("nan")] * 6), (None, 1, [1.0])]
    table = spark.createDataFrame([*rows, rows[3], rows[20], *odd], "vec_id bigint, label int, v array<double>")
    table = table.select("vec_id", "label", whole_units(F.col("v"), 256).alias("vector"), F.lit(1).alias("rank"))
    got = {(r.anchor_id, r.positive_id, r["rank"]): (r.negative_id, r.positive_score, r.negative_score) for r in hard_negatives(table, F.col("vec_id") % 20 == 0).collect()}
    units = [[int(x) for x in row] for row in np.floor(vectors * 256).tolist()]
    limit = 2**63 - 1
    expected = brute_force(list(range(400)), labels, units, np.arange(400) % 20 == 0)
    assert got == {k: (n, min(p, limit), min(s, limit)) for k, (n, p, s) in expected.items()} and got
    assert hard_negatives(table.where("false"), F.lit(True)).count() == 0


def test_packed_products_are_exact():
    rng = np.random.default_rng(4)
    for reach in (1, 300, 2**24, 2**40):
        rows, anchors = rng.integers(-reach, reach, (11, 5)), rng.integers(-reach, reach, (3, 5))
        numbers, scores = Products(rows, -reach, reach).scores(anchors)
        exact = rows.astype(object) @ anchors.astype(object).T
        limit = 2**63 - 1
        assert sorted(numbers) == list(range(11)) and (scores == [[max(min(x, limit), -limit) for x in exact[i]] for i in numbers]).all()
