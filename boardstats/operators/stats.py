"""Per-position outcome statistics: build, merge, filter and profile them.

A statistics table has one row per position with `total` (occurrences) and
`result` (mean outcome from White's side). Outcomes are integers, so
`result * total` is an integer; merges sum that integer as a long, which makes
them exact and independent of row order and of how the input was split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boardstats.functions.fen import is_valid_fen, position_key
from boardstats.operators.running import running_total


def outcome_sum(result: Column, total: Column) -> Column:
    """The integer sum of outcomes behind a (result, total) pair; null when the result is not a number."""
    return F.when(~F.isnan(result), F.round(result * total).cast("bigint"))


def position_stats(occurrences: DataFrame, keys: Sequence[str] = ("position",)) -> DataFrame:
    """Occurrences (one row per position passed) to (keys..., total, result).

    Spark runs this as a partial aggregate before the shuffle, so hot opening
    positions are combined map-side and do not skew the reducers.
    """
    return occurrences.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total"), F.avg(F.col("result").cast("double")).alias("result")
    )


def transition_stats(transitions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Moves to (keys..., position, next_position, transitions, games, score)."""
    return transitions.groupBy(*keys, "position", "next_position").agg(
        F.count(F.lit(1)).alias("transitions"),
        F.count_if("first_time").alias("games"),
        F.avg(F.col("result").cast("double")).alias("score"),
    )


def merge_stats(stats: DataFrame, keys: Sequence[str] = ("position",)) -> DataFrame:
    """Combine statistics rows into one per key with a count-weighted mean.

    Rows whose result is NaN say nothing about outcomes and are set aside, so
    that one of them cannot spoil a position; `check_batches` lists them.
    """
    merged = stats.where(~F.isnan("result") | F.col("result").isNull()).groupBy(*keys).agg(
        F.sum("total").alias("total"), F.sum(outcome_sum(F.col("result"), F.col("total"))).alias("wins")
    )
    return merged.select(
        *keys, "total", F.try_divide(F.col("wins").cast("double"), F.col("total").cast("double")).alias("result")
    )


def min_support(stats: DataFrame, threshold: int = 10) -> DataFrame:
    """Positions seen strictly more than `threshold` times."""
    return stats.where(F.col("total") > threshold)


def valid_positions(df: DataFrame, column: str = "position") -> DataFrame:
    """Rows whose position is FEN syntax (one to six fields); legality is not checked."""
    return df.where(is_valid_fen(F.col(column)))


def ranked(stats: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """The first `n` rows in `order`, numbered from 1.

    `orderBy(...).limit(n)` plans as a TakeOrderedAndProject: each task keeps
    its own top n and only those reach the final merge, so nothing unbounded
    moves through one task.
    """
    top = stats.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "position", "total", "result")


def preview(stats: DataFrame, n: int = 5) -> DataFrame:
    """The n smallest positions in binary order."""
    return ranked(stats, n, [F.col("position").asc()])


def top_positions(stats: DataFrame, k: int = 100) -> DataFrame:
    """The k most frequent positions; ties by position ascending."""
    return ranked(stats, k, [F.col("total").desc(), F.col("position").asc()])


SUPPORT_THRESHOLDS = (0, 1, 2, 5, 10, 20, 50, 100, 1000)


def support_curve(stats: DataFrame, thresholds: Sequence[int] = SUPPORT_THRESHOLDS) -> DataFrame:
    """Positions and occurrences surviving each support threshold, in one pass."""
    aggs = []
    for t in thresholds:
        aggs.append(F.count_if(F.col("total") > t).alias(f"p{t}"))
        aggs.append(F.sum(F.when(F.col("total") > t, F.col("total")).otherwise(F.lit(0))).alias(f"o{t}"))
    wide = stats.agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(t).cast("bigint").alias("threshold"), F.col(f"p{t}").cast("bigint").alias("positions"),
                     F.col(f"o{t}").cast("bigint").alias("occurrences"))
            for t in thresholds
        ]
    )
    return wide.select(F.inline(rows))


def monthly_history(batches: DataFrame) -> DataFrame:
    """Per (position, year, month): merged total and result, and whether it is new.

    first_seen compares each row with the position's earliest month, found by
    a window partitioned by position; a position's group holds at most one
    row per month.
    """
    # Hash-partitioning on position once serves both the aggregate and the window.
    monthly = merge_stats(batches.repartition("position"), keys=("position", "year", "month"))
    ym = F.col("year") * 100 + F.col("month")
    first = F.min(ym).over(Window.partitionBy("position"))
    return monthly.select(
        "position", "year", "month", "total", "result", (ym == first).alias("first_seen")
    )


def new_positions_by_month(history: DataFrame) -> DataFrame:
    return history.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("positions"),
        F.count_if("first_seen").alias("new_positions"),
        F.sum("total").cast("bigint").alias("occurrences"),
    )


def probe(labelled: DataFrame, merged: DataFrame) -> DataFrame:
    """Left join each labelled row's position key to the merged statistics."""
    keyed = labelled.select("example_id", position_key(F.col("position")).alias("position_key"))
    table = merged.select(F.col("position").alias("position_key"), "total", "result")
    return keyed.join(table, "position_key", "left").select("example_id", "position_key", "total", "result")


def check_batches(batches: DataFrame) -> DataFrame:
    """Every rule violation of statistics batches, one row per (batch, position, reason).

    Row rules are plain filters; duplicates come from a (batch, position)
    count and mixed months from a per-batch count of distinct months (one
    small row per batch, joined back), so no batch is gathered into one task.
    """
    b = batches.select("batch_id", "year", "month", "position", "total", "result")
    product = F.col("result") * F.col("total")
    row_reasons = F.array(
        F.when(~is_valid_fen(F.col("position")), F.lit("bad_position")),
        F.when(F.col("total") < 1, F.lit("bad_total")),
        F.when(
            F.isnan("result") | (F.col("result") < -1) | (F.col("result") > 1)
            | (F.abs(product - F.round(product)) > 1e-6),
            F.lit("bad_result"),
        ),
    )
    per_row = b.select("batch_id", "position", F.explode(row_reasons).alias("reason"), "total").where(
        F.col("reason").isNotNull()
    )
    duplicates = (
        b.groupBy("batch_id", "position")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("total").alias("total"))
        .where(F.col("copies") > 1)
        .select("batch_id", "position", F.lit("duplicate").alias("reason"), "total")
    )
    mixed_batches = (
        b.groupBy("batch_id").agg(F.count_distinct("year", "month").alias("months")).where(F.col("months") > 1)
    )
    mixed = b.join(mixed_batches.select("batch_id"), "batch_id", "left_semi").select(
        "batch_id", "position", F.lit("mixed_month").alias("reason"), "total"
    )
    return per_row.unionByName(duplicates).unionByName(mixed).dropDuplicates(["batch_id", "position", "reason"])


def result_summary(df: DataFrame) -> DataFrame:
    """n, mean, sample deviation, min, interpolated quartiles and max of `result`.

    Quartiles are picked by rank from running totals over the counts of
    distinct values, so no task gathers all values.
    """
    r = F.col("result")
    whole = df.agg(
        F.count(r).cast("bigint").alias("n"),
        F.avg(r).alias("mean"),
        F.stddev_samp(r).alias("stddev"),
        F.min(r).alias("min"),
        F.max(r).alias("max"),
    )
    counts = df.where(r.isNotNull()).groupBy("result").agg(F.count(F.lit(1)).alias("copies"))
    ranked = running_total(counts, ["result"], F.col("copies"), "before")
    # One row with the number of values: small by construction.
    ranked = ranked.crossJoin(F.broadcast(counts.agg(F.sum("copies").alias("n"))))

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("before") <= rank) & (rank < F.col("before") + F.col("copies")), r))

    picked = []
    for name, share in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        place = (F.col("n") - 1) * share
        low, high, part = at(F.floor(place)), at(F.ceil(place)), F.max(place - F.floor(place))
        picked.append(F.when(low == high, low).otherwise((1 - part) * low + part * high).alias(name))
    return whole.crossJoin(F.broadcast(ranked.agg(*picked))).select(
        "n", "mean", "stddev", "min", "q1", "median", "q3", "max"
    )


def result_histogram(df: DataFrame, bins: int = 20) -> DataFrame:
    """Counts of `result` in equal-width bins from its minimum to maximum.

    The bin of a value is the number of interior edges lo + i * width at or
    below it, so edges are computed exactly the way they are reported. The
    one-row range is cross-joined (a single row, so its size is bounded) and
    every bin 0..bins-1 is emitted.
    """
    r = F.col("result")
    rng = df.agg(F.min(r).alias("mn"), F.max(r).alias("mx")).select(
        F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
        F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"),
    )
    width = (F.col("hi") - F.col("lo")) / bins
    edges = F.transform(F.sequence(F.lit(1), F.lit(bins - 1)), lambda i: F.col("lo") + i * width)
    binned = (
        df.select("result").where(r.isNotNull())
        .crossJoin(F.broadcast(rng.select("lo", "hi", edges.alias("edges"))))
        .select(F.size(F.filter("edges", lambda e: e <= F.col("result"))).alias("bin"))
        .groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    )
    spine = rng.select(
        F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"), "lo", "hi"
    ).select(
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + F.col("bin") * ((F.col("hi") - F.col("lo")) / bins)).alias("lower"),
        F.when(F.col("bin") == bins - 1, F.col("hi"))
        .otherwise(F.col("lo") + (F.col("bin") + 1) * ((F.col("hi") - F.col("lo")) / bins))
        .alias("upper"),
    )
    return spine.join(binned, "bin", "left").select(
        "bin", "lower", "upper", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")
    )
