"""Assign documents to storage shards by weighted draws down a tree of regions, racks and shards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boardstats.llm.common import read_table
from boardstats.operators.running import running_total

SHARDS = 8

# region -> rack -> shard -> weight
Tree = dict[str, dict[str, dict[int, float]]]


def even_tree(shards: int = SHARDS, per_rack: int = 2, racks: int = 2) -> Tree:
    """Shards of equal weight, `per_rack` to a rack and `racks` racks to a region."""
    tree: Tree = {}
    for shard in range(shards):
        rack = shard // per_rack
        tree.setdefault(f"region{rack // racks}", {}).setdefault(f"rack{rack}", {})[shard] = 1.0
    return tree


def with_new_shard(tree: Tree, weight: float = 1.0) -> Tree:
    """The tree with one more shard in a region of its own.

    No weight on the way to another shard changes, so documents move only into
    the new one. (A shard added to an existing rack also draws documents to
    that rack's and region's other shards.)
    """
    shard = 1 + max((s for racks in tree.values() for shards in racks.values() for s in shards), default=-1)
    return {**tree, f"region-of-{shard}": {f"rack-of-{shard}": {shard: weight}}}


def _weight(node: dict | float) -> float:
    return sum(map(_weight, node.values())) if isinstance(node, dict) else node


def _descend(key: Column, node: dict) -> Column:
    """The shard a key reaches below `node`.

    Each child draws ln(u) / weight, with u uniform from a hash of the key and
    the child's name; the largest draw wins. A child's draw depends on nothing
    but its own weight, so a change moves keys only to or from that child.
    """
    children = {name: child for name, child in node.items() if _weight(child) > 0}
    draws = []
    for name, child in children.items():
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(str(name))), 11) + 1) / F.lit(float(2**53))
        draws.append(F.struct((F.log(uniform) / _weight(child)).alias("draw"), F.lit(str(name)).alias("child")))
    chosen = (F.array_max(F.array(*draws)) if len(draws) > 1 else draws[0])["child"]
    if not isinstance(next(iter(children.values())), dict):
        return chosen.cast("int")
    out = None
    for name, child in children.items():
        below = _descend(key, child)
        out = F.when(chosen == name, below) if out is None else out.when(chosen == name, below)
    return out


def shard_of(key: Column, tree: Tree) -> Column:
    return _descend(key, tree)


def sharded(documents: DataFrame, tree: Tree | None = None) -> DataFrame:
    """Give every document a shard and a place in it.

    Returns doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, law,
    shard, slot (0, 1, ... by doc_id in each shard) and grown_shard, the shard
    after one more is added. Only doc_id and the tree decide, which is the law
    `key`. A null text has no bytes; rows with a null id share a shard.
    """
    tree = tree or even_tree()
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = documents.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), shard_of(F.col("doc_id"), tree).alias("shard"),
        shard_of(F.col("doc_id"), with_new_shard(tree)).alias("grown_shard"),
    )
    placed = running_total(rows, ["doc_id", "text_crc32"], F.lit(1), "slot", keys=["shard"])
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shards of the whole documents table."""
    return sharded(read_table(spark, sf_dir, "documents"))
