"""Landed roster pages and monthly game archives.

The crawler lands raw responses as tables: roster pages (one player list per
title and fetch), archive fetches (one row per request) and archive entries
(one raw JSON game object per row). These functions turn them into typed
DataFrames with built-in expressions only.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TITLES = ("GM", "WGM", "IM", "WIM", "FM", "WFM", "NM", "WNM", "CM", "WCM")

# An archive response body, when it was landed whole.
BODY_SCHEMA = "games variant, _corrupt_record string"
# What is read of a game object, wrapped so that text after the object shows.
GAME_SCHEMA = "game struct<uuid: variant, pgn: variant, rated: variant, end_time: variant>, whole int"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def check_titles(titles: Iterable[str] | None, default: Sequence[str] = ("GM",)) -> list[str]:
    """Validate title codes up front, before anything is read."""
    chosen = list(default if titles is None else titles)
    unknown = [t for t in chosen if t not in TITLES]
    if unknown:
        raise ValueError(f"unknown title codes {unknown}; expected some of {list(TITLES)}")
    return chosen


def titled_players(roster_pages: DataFrame, titles: Iterable[str] | None = None) -> DataFrame:
    """One row per listed name of the chosen titles, repeats kept."""
    chosen = check_titles(titles, default=TITLES)
    return (
        roster_pages.where(F.col("title").isin(chosen))
        .select("page_id", "title", F.posexplode("players").alias("ordinal", "username"))
        .where(F.col("username").isNotNull())
        .select("page_id", F.col("ordinal").cast("int").alias("ordinal"), "title", "username")
    )


def roster_names(roster_pages: DataFrame, titles: Iterable[str] | None = ("GM",)) -> DataFrame:
    """Usernames of the chosen titles as the `name,0,0` roster rows (repeats kept)."""
    chosen = check_titles(titles)
    return (
        titled_players(roster_pages, chosen)
        .where(F.col("username") != "")
        .select("username", F.lit(0).alias("zero_a"), F.lit(0).alias("zero_b"))
    )


def _json_string(field: Column) -> Column:
    """The value of a variant field when it is a JSON string, else null."""
    return F.when(F.schema_of_variant(field) == "STRING", F.variant_get(field, "$", "string"))


def with_game_fields(entries: DataFrame) -> DataFrame:
    """Replace the `game` JSON text by what the pipeline reads of it, each null unless it has the right JSON type.

    Adds is_object, uuid, pgn, lacks_pgn, rated and end_time. A game is an
    object when its whole text is one JSON object; fields nobody reads may hold
    anything. The text is parsed inside a wrapper whose second field is lost
    when something follows the object.

    Each text is parsed once: the generator around the parsed value keeps Spark
    from copying the parse into every field and into filters on them.
    """
    text = F.col("game")
    whole = F.from_json(
        F.concat(F.lit('{"game":'), text, F.lit(',"whole":1}')), GAME_SCHEMA, {"allowSingleQuotes": "false"}
    )
    braced = text.rlike(r"^[ \t\r\n]*\{")
    parts = F.struct(whole.alias("_json"), braced.alias("_braced"))
    parsed = entries.select(*[c for c in entries.columns if c != "game"], F.inline(F.array(parts)))
    known = F.coalesce((F.col("_json.whole") == 1) & F.col("_braced"), F.lit(False))
    uuid, pgn, rated, end_time = (F.col(f"_json.game.{name}") for name in ("uuid", "pgn", "rated", "end_time"))
    is_true_or_false = F.schema_of_variant(rated) == "BOOLEAN"
    return parsed.withColumns({
        "is_object": known,
        "uuid": F.when(known, _json_string(uuid)),
        "pgn": F.when(known, _json_string(pgn)),
        "lacks_pgn": known & F.coalesce(F.schema_of_variant(pgn) == "VOID", F.lit(True)),
        "rated": F.when(known & is_true_or_false, F.try_variant_get(rated, "$", "boolean")),
        "end_time": F.when(known & (F.schema_of_variant(end_time) == "BIGINT"), F.try_variant_get(end_time, "$", "bigint")),
    }).drop("_json", "_braced")


def fetches(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "archive_fetches")


def _landed_entries(spark: SparkSession, root: str, fetch_subset: DataFrame | None) -> DataFrame:
    entries = read_table(spark, root, "archive_entries").select("fetch_id", "entry_no", "game")
    chosen = fetch_subset if fetch_subset is not None else fetches(spark, root)
    fetch = chosen.select("fetch_id", "username", "year", "month", "status", "fetched_at")
    return with_game_fields(entries.join(fetch, "fetch_id"))


def parsed_entries(
    spark: SparkSession, root: str, fetch_subset: DataFrame | None = None, only_rated: bool = False
) -> DataFrame:
    """Archive entries once per (fetch_id, entry_no), with their fetch and parsed game.

    Columns: fetch_id, entry_no, username (the fetch's), year, month, status,
    fetched_at, is_object, uuid, pgn, lacks_pgn, rated, end_time.

    `fetch_subset` (rows of archive_fetches) restricts the entries before any
    JSON is parsed: the small fetch side is filtered first and the join keeps
    only its entries (Spark may also push a runtime filter into the scan).
    `only_rated` drops all other games before the rows are shuffled.
    """
    out = _landed_entries(spark, root, fetch_subset)
    if only_rated:
        out = out.where(rated_filter())
    # Rows landed twice are identical, so any copy of a key will do. Hashing on
    # the fetch first makes the dedup reuse that partitioning and keeps enough
    # tasks for the Python stages downstream.
    from boardstats.session import task_partitions

    return out.repartition(task_partitions(spark), "fetch_id").dropDuplicates(["fetch_id", "entry_no"])


def rated_filter() -> Column:
    return (
        (F.col("status") == 200)
        & F.col("is_object")
        & F.coalesce(F.col("rated"), F.lit(False))
        & F.col("uuid").isNotNull()
        & F.col("pgn").isNotNull()
    )


def rated_entries(spark: SparkSession, root: str) -> DataFrame:
    """Rated games with a JSON-string id and PGN, with their fetch's columns."""
    return parsed_entries(spark, root, only_rated=True)


def landed_rated_games(spark: SparkSession, root: str) -> DataFrame:
    """Rated games as they landed, rows that landed twice included, for steps that pick one copy of a game anyway."""
    games = _landed_entries(spark, root, None).where(rated_filter())
    return games.select("fetch_id", "entry_no", "uuid", "pgn", "end_time")


def landed_rated_ids(spark: SparkSession, root: str) -> DataFrame:
    """(year, month, uuid) of every landed rated game, repeats included; no game text is shuffled."""
    return _landed_entries(spark, root, None).where(rated_filter()).select("year", "month", "uuid")


def rated_games(spark: SparkSession, root: str) -> DataFrame:
    """(fetch_id, entry_no, uuid, pgn) of every rated game, all months and owners."""
    return rated_entries(spark, root).select("fetch_id", "entry_no", "uuid", "pgn")


def archive_games(
    spark: SparkSession, root: str, year: int, month: int, titles: Iterable[str] | None = ("GM",),
    roster: DataFrame | None = None,
) -> DataFrame:
    """One row per game object of the roster's archives for one month.

    `roster` is a one-column (username) DataFrame; by default it is read from
    roster_pages. The semi join reads a repeated name once; Spark broadcasts
    the roster only when its measured size is under the broadcast threshold.
    """
    chosen = check_titles(titles)
    if roster is None:
        roster = roster_names(read_table(spark, root, "roster_pages"), chosen).select("username")
    month_fetches = fetches(spark, root).where(
        (F.col("year") == year) & (F.col("month") == month) & (F.col("status") == 200)
    ).join(roster.select("username"), "username", "left_semi")
    return parsed_entries(spark, root, fetch_subset=month_fetches)


def archive_games_columns(df: DataFrame) -> DataFrame:
    return df.where("is_object").select("fetch_id", "entry_no", "username", "uuid", "pgn", "rated")


def archive_bodies(spark: SparkSession, root: str) -> DataFrame:
    """Fetches with their body classified: ok, not an object, or without a games array."""
    f = fetches(spark, root)
    j = F.from_json(F.col("body"), BODY_SCHEMA, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"})
    parsed = f.withColumn("b", j)
    body_object = F.col("b").isNotNull() & F.col("b._corrupt_record").isNull()
    has_games = body_object & F.coalesce(F.schema_of_variant(F.col("b.games")).startswith("ARRAY"), F.lit(False))
    return parsed.select(
        "fetch_id",
        "username",
        "year",
        "month",
        "status",
        "fetched_at",
        "body",
        F.col("body").isNotNull().alias("has_body"),
        body_object.alias("body_is_object"),
        has_games.alias("body_has_games"),
        F.coalesce(F.array_size(F.try_variant_get(F.col("b.games"), "$", "array<variant>")), F.lit(0)).alias(
            "body_games"
        ),
    )
