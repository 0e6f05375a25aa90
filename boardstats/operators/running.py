"""Running totals over tables of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boardstats.session import stored


def running_total(df: DataFrame, order: Sequence[str], value: Column, out: str, keys: Sequence[str] = ()) -> DataFrame:
    """Add the sum of `value` over all earlier rows of the same `keys`, in `order`.

    Rows are range-sorted into partitions and stored; each partition sums its
    own rows, and a table with one row per partition and key carries the totals
    of the earlier ones. No task sees more than one range of rows. `order` must
    be unique within a key for a repeatable result.
    """
    cols = [*keys, *order]
    ranged = df.repartitionByRange(*cols).sortWithinPartitions(*cols)
    placed = stored(ranged.withColumn("_row", F.monotonically_increasing_id()).withColumn("_value", value), "ranges")
    placed = placed.withColumn("_part", F.shiftright("_row", 33))
    sums = placed.groupBy(*keys, "_part").agg(F.sum("_value").alias("_sum"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*keys, "_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("_part", *keys).orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    local = placed.withColumn("_local", F.coalesce(F.sum("_value").over(inside), F.lit(0)))
    same = local["_part"] == offsets["_part"]
    for k in keys:
        same = same & local[k].eqNullSafe(offsets[k])
    # One row per partition and key: small by construction.
    joined = local.join(F.broadcast(offsets), same)
    return joined.select(*[local[c] for c in df.columns], (F.col("_local") + F.col("_offset")).cast("long").alias(out))
