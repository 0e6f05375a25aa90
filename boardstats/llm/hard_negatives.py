"""Hard negatives for contrastive training: rows of another label that score just below an anchor's positives.

Scores are exact integer inner products. Several candidates are packed into one
wide number, each component in a field of its own, so one multiplication by an
anchor's component serves all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from boardstats.llm.common import stored

SHARD_ROWS = 32_768
TILE_ROWS = 4096
ANCHORS_AT_ONCE = 512
_EXACT_BITS = 53  # whole numbers up to here are exact in floating point, where products are fastest
_LONG = np.iinfo(np.int64)


def whole_units(vector: Column, scale: int) -> Column:
    """Components as floor(scale * x); null when the vector is null, or a component is null or not finite."""
    wide = F.transform(vector, lambda x: x.cast("double"))
    fine = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(fine, F.transform(wide, lambda x: F.floor(x * scale)))


class Products:
    """Exact inner products of many rows with anchors, whose components all lie from `low` to `high`.

    Components are biased by `low`, so they and all sums are never negative and
    no field borrows from the next. A field has room for the largest sum. When
    not even one fits a floating-point number, Python's integers take over.
    """

    def __init__(self, rows: np.ndarray, low: int, high: int):
        self.low, self.count, width = low, len(rows), rows.shape[1]
        self.bits = (width * (high - low) ** 2).bit_length()
        self.fields = max(1, min(_EXACT_BITS // max(self.bits, 1), 8))
        self.kind = np.float64 if self.bits <= _EXACT_BITS else object
        size = -(-len(rows) // self.fields)
        biased = np.zeros((self.fields * size, width), self.kind)
        biased[: len(rows)] = rows.astype(self.kind) - low
        parts = biased.reshape(self.fields, size, width)
        self.packed = sum(parts[k] * 2 ** (k * self.bits) for k in range(self.fields))
        self.sums = rows.astype(self.kind).sum(axis=1)

    def scores(self, anchors: np.ndarray, first: int = 0, last: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers, and scores with one line for each of them and one column for each anchor.

        `first` and `last` choose packs. Scores beyond 64 bits are held at the limit.
        """
        anchors = anchors.astype(self.kind)
        product = self.packed[first:last] @ (anchors - self.low).T
        size = len(self.packed)
        packs = np.arange(size)[first:last]
        rows = np.concatenate([packs + k * size for k in range(self.fields)])
        if self.kind is object:
            raw = product
        else:
            product, mask = product.astype(np.int64), (1 << self.bits) - 1
            raw = np.concatenate([product >> (k * self.bits) & mask for k in range(self.fields)])
        inside = rows < self.count
        rows, raw = rows[inside], raw[inside]
        # (r - low)(a - low) summed over the components, solved for the sum of r * a.
        shift = self.low * (anchors.sum(axis=1) - self.low * anchors.shape[1])
        if self.kind is object:
            exact = raw + self.low * self.sums[rows][:, None] + shift[None, :]
            return rows, np.clip(exact, _LONG.min + 1, _LONG.max).astype(np.int64)
        return rows, raw + (self.low * self.sums[rows]).astype(np.int64)[:, None] + shift.astype(np.int64)[None, :]


class Best:
    """The `k` best (score, id) of each of some groups: higher scores first, then smaller ids."""

    def __init__(self, groups: int, k: int):
        self.k = k
        self.score = np.full((groups, k), _LONG.min)
        self.id = np.full((groups, k), _LONG.max)
        self.held = np.zeros(groups, np.int64)

    def add(self, group: np.ndarray, score: np.ndarray, ident: np.ndarray) -> None:
        if not len(group):
            return
        touched = np.unique(group)
        had = np.arange(self.k)[None, :] < self.held[touched][:, None]
        group = np.concatenate([np.repeat(touched, self.held[touched]), group])
        score = np.concatenate([self.score[touched][had], score])
        ident = np.concatenate([self.id[touched][had], ident])
        order = np.lexsort((ident, -score, group))
        group, score, ident = group[order], score[order], ident[order]
        start = np.searchsorted(group, touched)
        place = np.arange(len(group)) - np.repeat(start, np.diff([*start, len(group)]))
        kept = place < self.k
        self.score[group[kept], place[kept]], self.id[group[kept], place[kept]] = score[kept], ident[kept]
        self.held[touched] = np.minimum(np.diff([*start, len(group)]), self.k)

    def least(self) -> np.ndarray:
        """The score that a later row must reach; its id is larger, so a tie with the last place is not enough."""
        full = self.held == self.k
        return np.where(full, np.minimum(self.score[:, -1], _LONG.max - 1) + 1, _LONG.min)


class Shard:
    """Some rows of the table, held by one task while the anchors pass by."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray, low: int, high: int):
        self.reach = low, high
        self.ids, self.labels, self.rows = ids, labels, rows  # in ascending order of ids
        self.tiles = [(at, Products(rows[at : at + TILE_ROWS], low, high)) for at in range(0, len(ids), TILE_ROWS)]
        self.alike: dict[int, tuple[np.ndarray, Products]] = {}

    def positives(self, ids: np.ndarray, labels: np.ndarray, anchors: np.ndarray, k: int) -> Best:
        """The best other rows of each anchor's own label."""
        best = Best(len(ids), k)
        for label in np.unique(labels).tolist():
            if label not in self.alike:
                members = np.flatnonzero(self.labels == label)
                self.alike[label] = members, Products(self.rows[members], *self.reach)
            members, products = self.alike[label]
            who = np.flatnonzero(labels == label)
            at, step = 0, 64  # small steps first: the best so far then spare most later rows the sorting
            while at < len(products.packed):
                rows, scores = products.scores(anchors[who], at, at + step)
                at, step = at + step, min(2 * step, TILE_ROWS)
                found = self.ids[members[rows]]
                # Packs hold rows from several places, so ids are not in order here and ties count.
                row, column = np.nonzero((scores >= best.least()[who] - (best.held[who] == k)) & (found[:, None] != ids[who]))
                best.add(who[column], scores[row, column], found[row])
        return best

    def negatives(self, labels: np.ndarray, anchors: np.ndarray, marks: np.ndarray, lowest: np.ndarray, k: int) -> Best:
        """The best rows of other labels whose score is from `lowest` to `marks`, which have a column for each positive."""
        best, wide = Best(marks.size, k), marks.shape[1]
        for start, products in self.tiles:
            rows, scores = products.scores(anchors)
            least = np.maximum(lowest, best.least().reshape(marks.shape))
            useful = least <= marks
            low, high = np.where(useful, least, _LONG.max).min(axis=1), np.where(useful, marks, _LONG.min).max(axis=1)
            row, column = np.nonzero((scores >= low) & (scores <= high))
            other = self.labels[start + rows[row]] != labels[column]
            row, column = row[other], column[other]
            score, ident = scores[row, column], self.ids[start + rows[row]]
            for j in range(wide):
                fits = (score >= least[column, j]) & (score <= marks[column, j])
                best.add(column[fits] * wide + j, score[fits], ident[fits])
        return best


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of `width` numbers; shorter ones end in zeros."""
    sizes = column.value_lengths().to_numpy()
    out = np.zeros((len(column), width), np.int64)
    out[np.repeat(np.arange(len(column)), sizes), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = column.flatten().to_numpy()
    return out


def past_shards(rows: DataFrame, anchors: DataFrame, shards: int, width: int, reach: tuple[int, int], search, schema: str) -> DataFrame:
    """Let all anchors pass by every shard of rows: `search(shard, anchors)` gives Arrow batches.

    A task gets the rows of its shard first and keeps them; anchors follow in
    batches and are gone after use, however many there are.
    """
    extra = [c for c in anchors.columns if c not in rows.columns]
    dealt = rows.withColumns({"_shard": F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"), "_kind": F.lit(0)})
    dealt = dealt.withColumns({c: F.lit(None).cast(anchors.schema[c].dataType) for c in extra})
    everywhere = anchors.withColumns({"_shard": F.explode(F.sequence(F.lit(0), F.lit(shards - 1))), "_kind": F.lit(1)})
    both = dealt.unionByName(everywhere).repartition(shards, "_shard").sortWithinPartitions("_shard", "_kind", "vec_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        shard = None
        for batch in batches:
            kinds = 2 * batch.column("_shard").to_numpy() + batch.column("_kind").to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(kinds)) + 1).tolist(), len(kinds)]
            for a, b in zip(edges, edges[1:], strict=False):
                if a == b:
                    continue
                part = batch.slice(a, b - a)
                if kinds[a] % 2 == 0:
                    shard = None
                    if held and held[0].column("_shard")[0] != part.column("_shard")[0]:
                        held = []
                    held.append(part)
                    continue
                if held and held[0].column("_shard")[0] == part.column("_shard")[0]:
                    if shard is None:
                        table = pa.Table.from_batches(held).combine_chunks()
                        column = table.column("vector").combine_chunks()
                        shard = Shard(table.column("vec_id").to_numpy(), table.column("label").to_numpy(), _matrix(column, width), *reach)
                    for at in range(0, part.num_rows, ANCHORS_AT_ONCE):
                        yield from search(shard, part.slice(at, ANCHORS_AT_ONCE))

    return both.mapInArrow(run, schema)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100
) -> DataFrame:
    """For each anchor and each of its positives, rows of other labels that score `low` to `high` percent of the positive.

    `vectors` has vec_id, label and vector (array of whole numbers). Positives
    are the best `positives` other rows of the anchor's label. Returns anchor_id,
    positive_id, rank, negative_id, positive_score and negative_score; ties go to
    the smaller id. Rows with a null id, label or vector take no part. Rows that
    share an id count once, with the smallest label and vector. Shorter vectors
    end in zeros. An empty table gives no rows.
    """
    rows = vectors.where("vec_id is not null and label is not null and vector is not null")
    rows = rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(F.struct(F.col("label").cast("long").alias("label"), "vector")).alias("r"))
    rows = stored(rows.select("vec_id", "r.label", "r.vector"), "labelled-vectors")
    count, width, least, most = rows.agg(F.count("*"), F.max(F.size("vector")), F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    reach = min(least or 0, 0), max(most or 0, 0)  # zeros fill up short vectors
    shards, width = max(1, -(-count // SHARD_ROWS)), width or 0
    anchors = rows.where(F.coalesce(is_anchor, F.lit(False)))

    def find_positives(shard: Shard, part: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids = part.column("vec_id").to_numpy()
        best = shard.positives(ids, part.column("label").to_numpy(), _matrix(part.column("vector"), width), positives)
        who, place = np.nonzero(np.arange(positives) < best.held[:, None])
        columns = [ids[who], best.id[who, place], best.score[who, place]]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["anchor_id", "positive_id", "positive_score"])

    near = past_shards(rows, anchors, shards, width, reach, find_positives, "anchor_id long, positive_id long, positive_score long")
    by_score = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = near.withColumn("place", F.row_number().over(by_score)).where(F.col("place") <= positives)
    # At most `positives` entries an anchor.
    chosen = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("p"))
    asked = stored(
        anchors.join(chosen, "vec_id").select("vec_id", "label", "vector", F.col("p.positive_id").alias("positive"), F.col("p.positive_score").alias("mark")), "anchors"
    )

    def find_negatives(shard: Shard, part: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids, given = part.column("vec_id").to_numpy(), part.column("mark").value_lengths().to_numpy()
        marks, names = (_matrix(part.column(c), positives) for c in ("mark", "positive"))
        lowest = np.array([-(-low * m // 100) for m in marks.ravel().tolist()], np.int64).reshape(marks.shape)
        most = np.array([high * m // 100 for m in marks.ravel().tolist()], np.int64).reshape(marks.shape)
        lowest[np.arange(positives) >= given[:, None]] = _LONG.max  # no positive here
        best = shard.negatives(part.column("label").to_numpy(), _matrix(part.column("vector"), width), most, lowest, negatives)
        who, place = np.nonzero(np.arange(negatives) < best.held[:, None])
        columns = [np.repeat(ids, positives)[who], names.ravel()[who], marks.ravel()[who], best.id[who, place], best.score[who, place]]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    found = past_shards(rows, asked, shards, width, reach, find_negatives, schema)
    by_score = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
