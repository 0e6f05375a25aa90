"""Heavy hitters of weighted keys in bounded memory (Misra-Gries summaries).

Each task folds its rows into at most `k` counters: every Arrow batch is
grouped by key (vectorised), added to the counters, and when more than `k`
remain, the (k+1)-th largest count is subtracted from all and the
non-positive ones are dropped. A summary undercounts any key by at most
W / (k + 1), W being the weight the task saw, and summaries of disjoint parts
add up to a summary of the whole (Agarwal et al., "Mergeable summaries",
2012). Only `k` rows per task are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _shrink(counters: pa.Table, k: int) -> pa.Table:
    if counters.num_rows <= k:
        return counters
    counters = counters.sort_by([("c", "descending")])
    cut = counters.column("c")[k].as_py()
    top = counters.slice(0, k)
    reduced = pc.subtract(top.column("c"), pa.scalar(cut, pa.int64()))
    top = top.set_column(top.schema.get_field_index("c"), "c", reduced)
    return top.filter(pc.greater(top.column("c"), 0))


def summarise(batches: Iterator[pa.RecordBatch], key: str, weight: str, k: int) -> Iterator[pa.RecordBatch]:
    """One Misra-Gries summary (key, c) of all rows the task receives."""
    counters = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        part = pa.Table.from_batches([batch]).select([key, weight]).rename_columns([key, "c"])
        part = part.set_column(1, "c", pc.cast(part.column("c"), pa.int64()))
        merged = part if counters is None else pa.concat_tables([counters, part])
        counters = _shrink(merged.group_by(key).aggregate([("c", "sum")]).rename_columns([key, "c"]), k)
    if counters is not None:
        yield from counters.to_batches()


def heavy_hitters(df: DataFrame, key: str, weight: str, share: float, k: int = 1000) -> DataFrame:
    """Keys whose total weight is at least `share` of all weight, with exact totals.

    Task summaries are merged by key and their `k` largest estimates are the
    candidates (a key at or above `share` of the weight always makes the cut
    when k >= 2 / share); the candidates, a table of at most `k` rows, are
    broadcast to total the candidates exactly in a second pass.
    """
    if k < 2 / share:
        raise ValueError(f"k={k} counters cannot guarantee keys above a {share} share; use k >= {2 / share:g}")
    from boardstats.session import ship_helpers

    ship_helpers()
    schema = T.StructType([df.schema[key], T.StructField("c", T.LongType())])
    summaries = df.select(key, weight).mapInArrow(lambda it: summarise(it, key, weight, k), schema)
    candidates = summaries.groupBy(key).agg(F.sum("c").alias("c")).orderBy(F.col("c").desc(), F.col(key)).limit(k)
    exact = df.join(F.broadcast(candidates.select(key)), key, "left_semi").groupBy(key).agg(
        F.sum(weight).alias("t")
    )
    grand = df.agg(F.sum(weight).alias("n"))
    return exact.crossJoin(grand).where(F.col("t") >= F.lit(share) * F.col("n")).select(key, "t")
