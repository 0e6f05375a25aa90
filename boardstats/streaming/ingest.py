"""Structured Streaming ingest of landed archive entries.

Each job reads archive entries as a stream and joins the static fetch table.
"Seen" sets live in Structured Streaming state: a stateful `dropDuplicates`
on the job's key ((fetch_id, entry_no) for copies, uuid for games, or
(year, month, uuid) for monthly games) passes each key once, however late or
often it arrives, and its state is committed together with the batch. A batch
that runs again after a restart changes nothing twice: the games table records
the last batch it holds, and the other jobs write a batch's contribution to a
ledger folder of its own (`batch=k` is overwritten, never appended).

* `games_table`: one row per uuid (smallest copy, copies count), upserted;
* `position_table`: per-position totals, each uuid counted once;
* monthly statistics: per (year, month, position), rewritten month by month.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardstats.functions.tags import outcome
from boardstats.operators.replay import positions_of, replay
from boardstats.operators.stats import merge_stats, position_stats
from boardstats.session import is_folder, stored
from boardstats.sources import archives as A
from boardstats.sources.snapshots import current, replace_months, switch

ENTRY_SCHEMA = "fetch_id bigint, entry_no int, username string, game string"


def entries_stream(
    spark: SparkSession, root: str, source_glob: str = "archive_entries*.parquet", files_per_batch: int | None = None
) -> DataFrame:
    """The archive_entries table under `root` as a stream, whether it is a folder of part files or single files.

    A folder named archive_entries.parquet is read whole; otherwise every file
    that matches `source_glob` counts. `files_per_batch` limits a micro-batch.
    """
    reader = spark.readStream.schema(ENTRY_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    table = f"{root.rstrip('/')}/archive_entries.parquet"
    if is_folder(spark, table):
        return reader.parquet(table)
    return reader.option("pathGlobFilter", source_glob).parquet(root)


def parse_stream(entries: DataFrame, fetches: DataFrame) -> DataFrame:
    """Typed game columns for streamed entries (stream-static join on fetch_id)."""
    fetch = fetches.select("fetch_id", "username", "year", "month", "status")
    return A.with_game_fields(entries.drop("username").join(fetch, "fetch_id"))


def _write_batch(df: DataFrame, ledger: str, batch_id: int, keys: tuple[str, ...] = ()) -> None:
    df.withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy(*keys, "batch").parquet(ledger)


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    ).start()
    query.awaitTermination()


def _rated_stream(spark: SparkSession, root: str, source: str) -> DataFrame:
    return parse_stream(entries_stream(spark, source), A.fetches(spark, root)).where(A.rated_filter())


# ------------------------------------------------------------------ games table


GAMES = "uuid string, fetch_id bigint, entry_no int, year int, month int, pgn string, copies bigint"
GAME_BUCKETS = 64


def upsert_games(spark: SparkSession, copies: DataFrame, table: str, batch_id: int) -> None:
    """Merge a batch of copies into the games table: its uuids are added or updated, other buckets stay as they are.

    The table's rows lie in buckets by uuid. New versions of the touched ones and
    the batch's number are published in one step, so a batch that runs again
    after a restart finds itself done and counts nothing twice.
    """
    state = current(spark, table)
    if state.get("batch", -1) >= batch_id:
        return
    bucket = F.pmod(F.xxhash64("uuid"), F.lit(GAME_BUCKETS)).cast("int")
    new = stored(copies.select("uuid", "fetch_id", "entry_no", "year", "month", "pgn", F.lit(1).cast("bigint").alias("copies")), "copies")
    touched = {str(r[0]) for r in new.select(bucket).distinct().collect()}  # at most GAME_BUCKETS
    folders = [f for b, f in state.get("buckets", {}).items() if b in touched]
    both = new.unionByName(spark.read.schema(GAMES).parquet(*folders)) if folders else new
    first = F.min(F.struct("fetch_id", "entry_no", "year", "month", "pgn")).alias("c")
    games = both.groupBy("uuid").agg(first, F.sum("copies").alias("copies")).select("uuid", "c.*", "copies", bucket.alias("bucket"))
    folder = f"{table}/games-{batch_id}-{uuid.uuid4().hex[:12]}"
    games.write.partitionBy("bucket").parquet(folder)
    placed = {b: f"{folder}/bucket={b}" for b in touched}
    switch(spark, table, lambda now: {"batch": batch_id, "buckets": now.get("buckets", {}) | placed})


def run_collect_games(spark: SparkSession, root: str, source: str, work: str) -> None:
    """Stream each rated copy once into the games table under `work`."""
    copies = _rated_stream(spark, root, source).select("uuid", "fetch_id", "entry_no", "year", "month", "pgn")

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert_games(spark, batch, f"{work}/games", batch_id)

    _run(copies.dropDuplicates(["fetch_id", "entry_no"]), handle, f"{work}/checkpoint-games")


def games_table(spark: SparkSession, work: str) -> DataFrame:
    """One row per uuid: its smallest (fetch_id, entry_no) copy and the number of copies."""
    folders = list(current(spark, f"{work}/games").get("buckets", {}).values())
    return spark.read.schema(GAMES).parquet(*folders) if folders else spark.createDataFrame([], GAMES)


# -------------------------------------------------------------- position stats


def run_position_stats(spark: SparkSession, root: str, source: str, work: str) -> None:
    """Replay each uuid's first arriving copy once and append its position counts."""
    ledger = f"{work}/deltas"
    games = _rated_stream(spark, root, source).select("uuid", "pgn").dropDuplicates(["uuid"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        counted = batch.withColumn("result", outcome(F.col("pgn")))
        occ = positions_of(replay(counted, keep=("uuid", "result")))
        _write_batch(position_stats(occ), ledger, batch_id)

    _run(games, handle, f"{work}/checkpoint-positions")


def position_table(spark: SparkSession, work: str) -> DataFrame:
    deltas = spark.read.parquet(f"{work}/deltas")
    return merge_stats(deltas.select("position", "total", "result"))


# ------------------------------------------------------------ monthly statistics


def run_monthly_stats(
    spark: SparkSession, root: str, source: str, work: str, titles: Iterable[str] | None = ("GM",)
) -> str:
    """Stream entries into per-month deltas and rewrite each touched month's partition."""
    ledger = f"{work}/deltas"
    stats_path = f"{work}/stats"
    roster = A.roster_names(A.read_table(spark, root, "roster_pages"), titles).select("username").distinct()
    games = (
        _rated_stream(spark, root, source)
        .join(roster, "username", "left_semi")
        .select("year", "month", "uuid", "pgn")
        .dropDuplicates(["year", "month", "uuid"])
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        counted = batch.withColumn("result", outcome(F.col("pgn"))).checkpoint()
        occ = positions_of(replay(counted, keep=("year", "month", "result")))
        _write_batch(position_stats(occ, keys=("year", "month", "position")), ledger, batch_id, keys=("year", "month"))
        # A handful of (year, month) pairs: the months this batch touched.
        touched = [(int(r["year"]), int(r["month"])) for r in counted.select("year", "month").distinct().collect()]
        if not touched:
            return
        # The ledger lies in folders by month, so only those of the touched months are read.
        in_touched = F.struct("year", "month").isin([F.struct(F.lit(y), F.lit(m)) for y, m in touched])
        month_rows = spark.read.parquet(ledger).where((F.col("batch") <= batch_id) & in_touched)
        replace_months(merge_stats(month_rows, keys=("year", "month", "position")), stats_path, touched)

    _run(games, handle, f"{work}/checkpoint-monthly")
    return stats_path
