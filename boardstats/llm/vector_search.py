"""Exact nearest vectors by inner product, from k-d trees over shards of the table."""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from boardstats.llm.common import read_table, stored
from boardstats.session import task_partitions

SHARD_ROWS = 8192
LEAF_ROWS = 256
NOTHING = np.iinfo(np.int64).min
_EXACT = 2**53  # whole numbers below this are exact in floating point, where products are fastest


class Tree:
    """A k-d tree: nodes split at the median of their widest dimension, each with a tight box around its rows.

    Every node is a slice of the rows, which building puts in order. `below`
    holds the numbers of a node's two halves, or -1 for a leaf.
    """

    def __init__(self, ids: np.ndarray, rows: np.ndarray, leaf: int = LEAF_ROWS):
        order, nodes, low, high = np.arange(len(ids)), [[0, len(ids), -1]], [], []
        for node in nodes:  # grows while it is read
            start, end, _ = node
            values = rows[order[start:end]]
            low.append(values.min(axis=0))
            high.append(values.max(axis=0))
            if end - start > leaf:
                widest, half = int(np.argmax(high[-1].astype(float) - low[-1])), (end - start) // 2
                order[start:end] = order[start:end][np.argpartition(values[:, widest], half)]
                node[2] = len(nodes)
                nodes += [[start, start + half, -1], [start + half, end, -1]]
        self.ids, self.rows, self.nodes = ids[order], rows[order], nodes
        self.low, self.high = np.array(low, np.float64), np.array(high, np.float64)

    @classmethod
    def loaded(cls, data: bytes) -> Tree:
        tree = cls.__new__(cls)
        vars(tree).update(pickle.loads(data))
        return tree

    def dumped(self) -> bytes:
        return pickle.dumps(vars(self))

    def _bounds(self, node: int, queries: np.ndarray) -> np.ndarray:
        """The largest inner product that any point of a node's box can reach, rounded up where it may be inexact."""
        low, high = self.low[node], self.high[node]
        bound = np.maximum(queries, 0) @ high + np.minimum(queries, 0) @ low
        reach = np.abs(queries) @ np.maximum(np.abs(low), np.abs(high))
        return np.where(reach < _EXACT, bound, bound + reach * 1e-9)

    def _scores(self, queries: np.ndarray, start: int, end: int) -> np.ndarray:
        """Exact inner products; those beyond 64 bits are held at the limit."""
        rows = self.rows[start:end]
        largest = float(np.abs(queries.astype(float)).max(initial=0)) * float(np.abs(rows.astype(float)).max(initial=0))
        if largest * rows.shape[1] < _EXACT:
            return (queries.astype(np.float64) @ rows.T.astype(np.float64)).astype(np.int64)
        exact = queries.astype(object) @ rows.T.astype(object)
        return np.clip(exact, NOTHING + 1, np.iinfo(np.int64).max).astype(np.int64)

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The best `k` (scores, ids) of each query that score `least` or more, ties to the smaller id.

        Queries go down the tree together, best node first. One enters a node
        only while the node's bound reaches its k-th score so far.
        """
        wide, least = queries.astype(np.float64), least.copy()
        scores, found = np.full((len(ids), k), NOTHING), np.full((len(ids), k), np.iinfo(np.int64).max)
        waiting = [(0.0, 0, np.arange(len(ids)), np.full(len(ids), np.inf))]
        while waiting:
            _, node, who, bound = heapq.heappop(waiting)
            who = who[bound >= least[who]]
            if not len(who):
                continue
            start, end, below = self.nodes[node]
            if below >= 0:
                for half in (below, below + 1):
                    bound = self._bounds(half, wide[who])
                    heapq.heappush(waiting, (-float(bound.max()), half, who, bound))
                continue
            new = self._scores(queries[who], start, end)
            new[self.ids[start:end][None, :] == ids[who][:, None]] = NOTHING
            better = (new >= np.maximum(least[who], NOTHING + 1)[:, None]).any(axis=1)
            who, new = who[better], new[better]
            all_scores = np.concatenate([scores[who], new], axis=1)
            all_ids = np.concatenate([found[who], np.broadcast_to(self.ids[start:end], new.shape)], axis=1)
            best = np.lexsort((all_ids, ~all_scores), axis=1)[:, :k]
            scores[who], found[who] = np.take_along_axis(all_scores, best, 1), np.take_along_axis(all_ids, best, 1)
            least[who] = np.maximum(least[who], scores[who, -1])
        return scores, found


def whole_units(vector: Column, scale: int = 64) -> Column:
    """Components as floor(scale * x); null when the vector is null, or a component is null or not finite."""
    wide = F.transform(vector, lambda x: x.cast("double"))
    fine = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(fine, F.transform(wide, lambda x: F.floor(x * scale)))


def _hits(queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
    real = scores > NOTHING
    columns = [np.repeat(queries, real.sum(axis=1)), ids[real], scores[real]]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])


def top_vectors(vectors: DataFrame, is_query: Column, k: int = 20, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The `k` rows with the highest inner product for each query row, itself excluded.

    `vectors` has vec_id and vector (array of whole numbers); returns query_id,
    rank, vec_id and score. Rows with a null id or vector take no part; shorter
    vectors count as ending in zeros. Of rows with one id, that with the largest
    vector counts. An empty table gives no rows. Other columns are ignored.

    Each shard is one tree. Its queries are searched there first; their k-th
    scores then prune the search of all other shards. There each tree is loaded
    once, and the blocks of queries pass by it one after another.
    """
    rows = vectors.where("vec_id is not null and vector is not null").withColumn("is_query", F.coalesce(is_query, F.lit(False)))
    rows = stored(rows.select("vec_id", "vector", "is_query"), "vectors")
    count, width = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    shards, width = max(1, -(-count // shard_rows)), width or 0

    def build(part: pd.DataFrame) -> pd.DataFrame:
        matrix = np.zeros((len(part), width), np.int64)
        for i, v in enumerate(part["vector"]):
            matrix[i, : len(v)] = v
        ids, asks = part["vec_id"].to_numpy(), part["is_query"].to_numpy(bool)
        if len(np.unique(ids)) < len(ids):
            order = np.lexsort((*matrix.T[::-1], ids))
            order = order[np.append(ids[order][1:] != ids[order][:-1], True)]
            matrix, ids, asks = matrix[order], ids[order], asks[order]
        if -(2**31) <= matrix.min(initial=0) and matrix.max(initial=0) < 2**31:
            matrix = matrix.astype(np.int32)
        tree = Tree(ids, matrix)
        scores, found = tree.search(ids[asks], matrix[asks], k, np.full(asks.sum(), NOTHING))
        query = (ids[asks], matrix[asks], scores[:, -1], scores, found)
        return pd.DataFrame({"shard": part["shard"].iloc[:1], "tree": [tree.dumped()], "queries": [pickle.dumps(query)]})

    dealt = rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)))
    trees = stored(dealt.groupBy("shard").applyInPandas(build, "shard long, tree binary, queries binary"), "trees")

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column("queries"):
                ids, _, _, scores, found = pickle.loads(data.as_py())
                yield _hits(ids, scores, found)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = None
        for batch in batches:
            for is_tree, data in zip(batch.column("is_tree").to_pylist(), batch.column("data"), strict=True):
                if is_tree:
                    tree = Tree.loaded(data.as_py())
                else:
                    ids, matrix, least, *_ = pickle.loads(data.as_py())
                    yield _hits(ids, *tree.search(ids, matrix, k, least))

    schema = "query_id long, vec_id long, score long"
    hits = trees.select("queries").mapInArrow(own, schema)
    if shards > 1:
        others = F.explode(F.filter(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")), lambda s: s != F.col("shard")))
        sent = trees.select(F.col("shard").alias("to"), F.lit(True).alias("is_tree"), F.col("tree").alias("data"))
        sent = sent.union(trees.select(others.alias("to"), F.lit(False), "queries"))
        met = sent.repartition(task_partitions(vectors.sparkSession), "to").sortWithinPartitions("to", F.desc("is_tree"))
        hits = hits.union(met.select("is_tree", "data").mapInArrow(search, schema))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest rows of the embeddings table for every row whose id is divisible by 20."""
    table = read_table(spark, sf_dir, "embeddings")
    return top_vectors(table.select("vec_id", whole_units(F.col("embedding")).alias("vector")), F.col("vec_id") % 20 == 0)
