"""Statistics tables that change in one step: immutable folders behind a small file that names the current ones.

A writer first stores new rows in folders of their own, then publishes the next
numbered file. Readers follow the newest file, so they see all of a change or
nothing of it, and a writer that stops half way leaves the table as it was.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardstats.operators.stats import merge_stats, outcome_sum
from boardstats.session import newest_number, publish_text, read_text, task_partitions

MONTHLY = "year int, month int, position string, total bigint, result double"
MERGED = "position string, total bigint, result double"
RETRACTED = "retracted"  # its entry stands beside those of the months


def current(spark: SparkSession, table: str) -> dict:
    """What the newest published file of a table says; nothing for a new table."""
    number = newest_number(spark, f"{table}/current-")
    return json.loads(read_text(spark, f"{table}/current-{number}")) if number >= 0 else {}


def switch(spark: SparkSession, table: str, change: Callable[[dict], dict]) -> None:
    """Publish `change` of the current state; repeated when another writer was faster, so no change is lost."""
    while True:
        number = newest_number(spark, f"{table}/current-")
        state = json.loads(read_text(spark, f"{table}/current-{number}")) if number >= 0 else {}
        if publish_text(spark, f"{table}/current-{number + 1}", json.dumps(change(state))):
            return


# ---------------------------------------------------------------- monthly statistics


def _key(year: int, month: int) -> str:
    return f"{year:04d}-{month:02d}"


def finished_months(spark: SparkSession, table: str) -> set[tuple[int, int]]:
    """Months that have been written, those without any position included."""
    return {(int(k[:4]), int(k[5:])) for k in current(spark, table) if k != RETRACTED}


def retracted_players(spark: SparkSession, table: str) -> list[str]:
    """Players whose games have no place in the table, now or when a month is computed again."""
    return current(spark, table).get(RETRACTED, [])


def record_retracted(spark: SparkSession, table: str, players: Iterable[str]) -> None:
    switch(spark, table, lambda state: state | {RETRACTED: sorted({*state.get(RETRACTED, []), *players})})


def replace_months(stats: DataFrame, table: str, months: Iterable[tuple[int, int]]) -> None:
    """Replace the rows of `months` by those of `stats` (year, month, position, total, result), all in one step."""
    spark, folder = stats.sparkSession, f"{table}/months-{uuid.uuid4().hex[:12]}"
    stats.select("year", "month", "position", "total", "result", F.col("year").alias("y"), F.col("month").alias("m")).write.partitionBy("y", "m").parquet(folder)
    switch(spark, table, lambda state: state | {_key(y, m): f"{folder}/y={y}/m={m}" for y, m in months})


def read_months(spark: SparkSession, table: str, first: tuple[int, int] = (0, 0), last: tuple[int, int] = (9999, 12)) -> DataFrame:
    """Rows of the months in [first, last]; no folder of another month is listed or read."""
    from boardstats.session import path_exists

    months = {k: folder for k, folder in current(spark, table).items() if k != RETRACTED}
    wanted = [folder for key, folder in sorted(months.items()) if _key(*first) <= key <= _key(*last)]
    folders = [f for f in wanted if path_exists(spark, f)]  # a month without positions has none
    return spark.read.schema(MONTHLY).parquet(*folders) if folders else spark.createDataFrame([], MONTHLY)


# ----------------------------------------------------------------- merged statistics


def _bucketed(spark: SparkSession, folder: str, buckets: int) -> DataFrame:
    """A stored merged table that Spark knows to be dealt and sorted by position."""
    name = f"merged_{hashlib.sha256(folder.encode()).hexdigest()[:24]}"
    spark.sql(
        f"create table if not exists {name} ({MERGED}) using parquet clustered by (position) sorted by (position) into {buckets} buckets location '{folder}'"
    )
    return spark.table(name)


def read_merged(spark: SparkSession, table: str) -> DataFrame:
    """The merged statistics: one row per position."""
    state = current(spark, table)
    return _bucketed(spark, state["folder"], state["buckets"]) if state else spark.createDataFrame([], MERGED)


def merged_with(old: DataFrame, rows: DataFrame) -> DataFrame:
    """Merged statistics after some more rows. Only those are shuffled when `old` is stored by position."""
    new = merge_stats(rows).select(F.col("position").alias("p"), F.col("total").alias("t"), F.col("result").alias("r"))
    total = F.coalesce("total", F.lit(0)) + F.coalesce("t", F.lit(0))
    wins = F.coalesce(outcome_sum(F.col("result"), F.col("total")), F.lit(0)) + F.coalesce(outcome_sum(F.col("r"), F.col("t")), F.lit(0))
    return old.join(new, old["position"] == new["p"], "full").select(
        F.coalesce("position", "p").alias("position"), total.alias("total"), F.try_divide(wins.cast("double"), total.cast("double")).alias("result")
    )


def fold_months(spark: SparkSession, stats_path: str, table: str, months: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge months of a partitioned statistics table into a merged table; months already in there are skipped.

    The merged rows lie in buckets by position, so a fold reads them in place
    and shuffles the new months alone. Returns the months that were folded.
    """
    state = current(spark, table)
    todo = sorted({_key(*m) for m in months} - set(state.get("months", [])))
    if not todo:
        return []
    rows = spark.read.parquet(stats_path).where(F.format_string("%04d-%02d", "year", "month").isin(todo)).select("position", "total", "result")
    buckets, folder = state.get("buckets", task_partitions(spark)), f"{table}/merged-{uuid.uuid4().hex[:12]}"
    new = merged_with(read_merged(spark, table), rows) if state else merge_stats(rows).repartition(buckets, "position")
    name = f"merged_{hashlib.sha256(folder.encode()).hexdigest()[:24]}"
    new.write.bucketBy(buckets, "position").sortBy("position").option("path", folder).format("parquet").saveAsTable(name)
    after = {"folder": folder, "buckets": buckets, "months": sorted({*state.get("months", []), *todo})}

    def change(now: dict) -> dict:
        if now != state:
            raise RuntimeError("another writer folded months meanwhile; run the fold again")
        return after

    switch(spark, table, change)
    return [(int(k[:4]), int(k[5:])) for k in todo]
