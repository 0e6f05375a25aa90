"""Near-duplicate documents: a chosen-path similarity join on sets of word shingles.

A document's set holds its distinct runs of five words. Each set has a sketch
of minwise hashes. A tree of the join splits documents by sketch values at
positions its nodes choose; similar sets take the same branches with high
probability, so only documents of one node are compared, and independent
trees repeat the split until hardly any pair can be missed. Every link is
confirmed on the full sets.

Groups of near copies never split, however deep the tree. So each comparison
also unites what it links, and a node whose documents are already united is
closed: pairs within a group are neither compared nor written.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boardstats.llm.common import Texts, WordHasher, components, grouped, mixed, possible, read_table, slices, stored, without

WORDS = 5
PERCENT = 75
SKETCH = 64
CELL = 64  # documents of a large node that the first pass compares with each other
LEAF = 1024  # documents that are compared exhaustively
TREES = 4
BRANCHES = 2
DEPTH = 8
# Sketches of sets with the required similarity agree in fewer places than this share of it once in a million pairs.
SLACK = 2 / 3
LEAST = int(SKETCH * PERCENT / 100 * SLACK)

_FACTORS = mixed(np.arange(1, SKETCH + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(column: pa.Array, hasher: WordHasher, words: int = WORDS) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text with fewer words is one shingle."""
    texts = Texts(column)
    data = texts.lowered()
    starts, ends, first = texts.words()
    hashes = hasher(data, starts, ends)
    sums = np.zeros(max(len(hashes) - words + 1, 0), np.uint64)
    for k in range(words):
        sums += mixed(hashes[k : k + len(sums)] + np.uint64(k))
    sums, out = mixed(sums), []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= words:
            out.append(np.unique(sums[a : b - words + 1]))
        else:
            short = hashes[a:b] + np.arange(b - a, dtype=np.uint64)
            out.append(mixed(mixed(short).sum(dtype=np.uint64, keepdims=True) + np.uint64(b - a)) if b > a else hashes[:0])
    return out


def sketched(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, set_a, set_b, sketch) per row: set size, a 128-bit name of the set, its minwise hashes."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in slices(batches, most=1 << 20):
            sets = shingle_sets(batch.column("text"), hasher)
            size = np.array([len(s) for s in sets])
            low = np.zeros((len(sets), SKETCH), np.int64)
            names = np.zeros((2, len(sets)), np.uint64)
            if size.any():
                full, values = np.flatnonzero(size), np.concatenate(sets)
                at = np.concatenate([[0], np.cumsum(size[full])[:-1]])
                for k, factor in enumerate(_FACTORS):
                    low[full, k] = np.minimum.reduceat(values * factor, at) >> np.uint64(32)
                names[0, full] = np.add.reduceat(mixed(values), at)
                names[1, full] = np.bitwise_xor.reduceat(mixed(values + np.uint64(1)), at)
            lists = pa.ListArray.from_arrays(np.arange(0, low.size + 1, SKETCH, dtype=np.int32), pa.array(low.astype(np.uint32).view(np.int32).ravel()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(size.astype(np.int64)), *map(pa.array, names.view(np.int64)), lists],
                ["doc_id", "n_shingles", "set_a", "set_b", "sketch"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_shingles long, set_a long, set_b long, sketch array<int>"
    return documents.select("doc_id", "text").mapInArrow(sketch, schema)


def _candidates(cells: DataFrame) -> DataFrame:
    """(cell, doc) of documents whose sketch resembles that of another label's document in the same cell.

    `cells` has cell, doc, label and sketch, and few documents to a cell.
    """
    def resembling(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in grouped(batches, "cell"):
            part = part.combine_chunks()
            cell, label = (part.column(c).to_numpy() for c in ("cell", "label"))
            sketches = part.column("sketch").combine_chunks().flatten().to_numpy().reshape(len(cell), SKETCH)
            hit = np.zeros(len(cell), bool)
            for step in range(1, len(cell)):
                near = np.flatnonzero(cell[step:] == cell[:-step])
                if not len(near):
                    break
                near = near[label[near] != label[near + step]]
                for at in range(0, len(near), 50_000):
                    pair = near[at : at + 50_000]
                    pair = pair[(sketches[pair] == sketches[pair + step]).sum(axis=1) >= LEAST]
                    hit[pair] = hit[pair + step] = True
            yield from part.filter(pa.array(hit)).to_batches()

    schema = f"cell long, doc {cells.schema['doc'].dataType.simpleString()}, label {cells.schema['label'].dataType.simpleString()}, sketch array<int>"
    ordered = cells.select("cell", "doc", "label", "sketch").repartition("cell").sortWithinPartitions("cell", "doc")
    return ordered.mapInArrow(resembling, schema)


def _confirmed(candidates: DataFrame, documents: DataFrame) -> DataFrame:
    """Links (a, b) that unite the documents of each cell whose full sets are similar enough."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for part in grouped(batches, "cell"):
            part = part.combine_chunks()
            docs, labels = part.column("doc").to_pylist(), part.column("label").to_numpy()
            sketches = part.column("sketch").combine_chunks().flatten().to_numpy().reshape(len(docs), SKETCH)
            edges = np.flatnonzero(np.diff(part.column("cell").to_numpy())) + 1
            found: list[tuple] = []
            for a, b in zip([0, *edges.tolist()], [*edges.tolist(), len(docs)], strict=True):
                sets = shingle_sets(part.column("text").slice(a, b - a).combine_chunks(), hasher)
                size, group, sketch = np.array([len(x) for x in sets]), labels[a:b].copy(), sketches[a:b]
                for i in range(1, b - a):
                    fits = (group[:i] != group[i]) & (100 * np.minimum(size[:i], size[i]) >= PERCENT * np.maximum(size[:i], size[i]))
                    near = np.flatnonzero(fits)
                    for j in near[(sketch[near] == sketch[i]).sum(axis=1) >= LEAST].tolist():
                        if group[i] == group[j]:
                            continue
                        both = np.concatenate([sets[i], sets[j]])
                        both.sort()
                        common = int(np.count_nonzero(both[1:] == both[:-1]))
                        if 100 * common >= PERCENT * (len(both) - common):
                            group[group == group[j]] = group[i]
                            found.append((docs[a + i], docs[a + j]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, part.schema.field("doc").type) for x in zip(*found, strict=True)], ["a", "b"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    maybe, _ = possible(documents.select(F.col("doc_id").alias("doc"), "text"), "doc", candidates.select("doc"))
    texts = candidates.join(maybe, "doc")
    return texts.select("cell", "doc", "label", "sketch", "text").repartition("cell").sortWithinPartitions("cell", "doc").mapInArrow(link, f"a {kind}, b {kind}")


def _branches(parent: Column, count: int) -> Column:
    """The children of a node: it chooses `count` sketch positions, and a document follows its value at each."""
    choices = []
    for k in range(count):
        place = F.pmod(F.xxhash64(parent, F.lit(k)), F.lit(SKETCH)).cast("int")
        choices.append(F.xxhash64(parent, F.lit(k), F.col("sketch")[place]))
    return F.explode(F.array(*choices))


def _roots(trees: range) -> Column:
    """First nodes of some trees; each tree starts at positions of its own."""
    places = [(t, t * BRANCHES + k) for t in trees for k in range(BRANCHES)]
    return F.explode(F.array(*[F.xxhash64(F.lit(t), F.lit(p), F.col("sketch")[p]) for t, p in places]))


def _random_cells(sets: DataFrame) -> DataFrame:
    """Documents by the first nodes of two trees; large nodes are dealt into cells at random."""
    rows = sets.select("doc", "label", _roots(range(2)).alias("node"))
    sizes = rows.groupBy("node").agg(F.count("*").alias("m")).where("m > 1")
    dealt = F.pmod(F.xxhash64("doc", "node"), F.ceil(F.col("m") / CELL))
    return rows.join(sizes, "node").select("doc", "label", F.xxhash64("node", dealt).alias("cell"))


def _tree_cells(sets: DataFrame) -> DataFrame:
    """All cells of all trees in which documents of different labels remain to be compared.

    A node is compared as a whole when it has at most LEAF documents besides
    its commonest label: those few join every cell of that label's documents.
    Other nodes branch. Nodes still mixed at DEPTH are compared in full, block
    by block, so none is dropped.
    """
    rows, out = sets.select("doc", "label", _roots(range(TREES)).alias("node")), []
    for depth in range(DEPTH):
        counts = rows.groupBy("node", "label").agg(F.count("*").alias("c"))
        nodes = counts.groupBy("node").agg(F.sum("c").alias("m"), F.max(F.struct("c", "label")).alias("top"), F.count("*").alias("labels"))
        nodes = nodes.where("labels > 1").select("node", "m", (F.col("m") - F.col("top.c")).alias("rest"), F.col("top.label").alias("common"))
        mixed_rows = stored(rows.join(nodes, "node"), "nodes")
        ends = F.lit(True) if depth == DEPTH - 1 else F.least("m", "rest") <= LEAF
        whole = F.ceil(F.col("m") / LEAF).cast("long")
        blocks = F.ceil(F.col("rest") / LEAF).cast("long")
        row_at, block_at = F.pmod(F.xxhash64("doc", "node"), whole), F.pmod(F.xxhash64("node", "doc"), blocks)
        leaf = mixed_rows.where(ends)
        every = leaf.select("doc", "label", "node", row_at.alias("i"), F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("j"))
        few = leaf.where("m > %d and label <> common" % LEAF)
        few = few.select("doc", "label", "node", F.explode(F.sequence(F.lit(0).cast("long"), whole - 1)).alias("i"), block_at.alias("j"))
        out.append(every.union(few).select("doc", "label", F.xxhash64("node", "i", "j").alias("cell")).distinct())
        large = mixed_rows.where(~ends).select("doc", "node")
        if large.isEmpty():
            break
        rows = large.join(sets, "doc").select("doc", "label", _branches(F.col("node"), BRANCHES).alias("node"))
    cells = out[0]
    for more in out[1:]:
        cells = cells.union(more)
    return cells


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Group documents that are linked by word shingles, directly or through others.

    Returns doc_id, n_shingles, component_id (the smallest doc_id of the group)
    and kept (whether it is that one). Two documents are linked when they share
    at least 75 % of the union of their five-word shingles, with A-Z in lower
    case. Documents without words have no shingles and stay alone; one with
    fewer than five words is a single shingle. Rows with a null id are left
    out; rows that repeat an id belong to one group.
    """
    documents = documents.select("doc_id", "text").where("doc_id is not null")
    facts = stored(sketched(documents), "sketches")
    # Equal sets need no comparison: the smallest id stands for all.
    name = ["set_a", "set_b", "n_shingles"]
    sets = facts.where("n_shingles > 0").groupBy(*name).agg(F.min("doc_id").alias("doc"), F.min("sketch").alias("sketch"))
    sets = stored(sets, "sets")
    members = sets.select("doc", "sketch", F.col("doc").alias("label"))

    def links(cells: DataFrame, members: DataFrame) -> DataFrame:
        full = cells.join(members.select("doc", "sketch"), "doc")
        return stored(_confirmed(stored(_candidates(full), "candidates"), documents), "links")

    first = links(_random_cells(members), members)
    groups = components(first)
    united = groups.select(F.col("node").alias("doc"), "component")
    labelled = members.drop("label").join(united, "doc", "left")
    labelled = stored(labelled.select("doc", "sketch", F.coalesce("component", "doc").alias("label")), "labelled")
    second = links(_tree_cells(labelled), labelled)
    united = components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(second)).select(F.col("node").alias("doc"), "component")
    groups = sets.join(united, "doc", "left").select(*name, F.coalesce("component", "doc").alias("component_id"))
    out = facts.drop("sketch").join(groups, name, "left")
    out = out.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    return out.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def keep_one_of_each_group(documents: DataFrame) -> DataFrame:
    """The documents without near duplicates of a smaller id, all columns unchanged.

    Rows with a null or shared id count as having larger ids of their own, so
    different texts under one id both stay, and of repeated rows one does. All
    documents without words stay.
    """
    return without(documents, lambda rows: near_duplicates(rows).where("not kept").select("doc_id"))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole documents table."""
    return near_duplicates(read_table(spark, sf_dir, "documents"))
