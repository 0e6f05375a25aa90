"""Game-level tables: outcomes, headers, deduplication and archive health."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boardstats.functions.tags import headers, outcome, tag


def game_outcome(games: DataFrame) -> DataFrame:
    """Adds result_tag (raw Result value) and result (+1, -1 or 0, White's side)."""
    return games.select("*", tag(F.col("pgn"), "Result").alias("result_tag"), outcome(F.col("pgn")).alias("result"))


def game_headers(games: DataFrame) -> DataFrame:
    """Adds white, black, result, white_elo, black_elo and floored mean rating from tags."""
    return games.where(F.col("pgn") != "").select("*", *headers(F.col("pgn")))


def dedup_games(games: DataFrame) -> DataFrame:
    """One (uuid, pgn) per uuid; which copy survives is unspecified."""
    return games.dropDuplicates(["uuid"]).select("uuid", "pgn")


def first_copy_per_uuid(entries: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Each uuid once, taken from its copy with the smallest (fetch_id, entry_no).

    A uuid has only a few copies (archives of its two players and refetches),
    so hashing on uuid cannot skew; the explicit partition count keeps the
    replay that usually follows spread over every core.
    """
    from boardstats.session import task_partitions

    pick = F.min(F.struct("fetch_id", "entry_no", "pgn", *extra)).alias("c")
    n = task_partitions(entries.sparkSession)
    return entries.repartition(n, "uuid").groupBy("uuid").agg(pick).select("uuid", "c.*")


def duplicate_games(rated: DataFrame) -> DataFrame:
    """uuids held by more than one (fetch_id, entry_no), with copy, fetch and owner counts."""
    per_uuid = rated.groupBy("uuid").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("fetch_id").alias("fetches"),
        F.count_distinct("username").alias("owners"),
        (F.min("pgn") != F.max("pgn")).alias("differing"),
    )
    return per_uuid.where(F.col("copies") > 1).select("uuid", "copies", "fetches", "owners", "differing")


def outcome_by_month(rated: DataFrame) -> DataFrame:
    """Games and outcome split per fetch month, one row per uuid within a month."""
    per_month = rated.dropDuplicates(["year", "month", "uuid"]).select("year", "month", outcome(F.col("pgn")).alias("r"))
    return per_month.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("r") == 1).alias("white_wins"),
        F.count_if(F.col("r") == -1).alias("black_wins"),
        F.count_if(F.col("r") == 0).alias("other"),
    )


def player_game_counts(rated: DataFrame) -> DataFrame:
    return rated.groupBy("username", "year", "month").agg(
        F.count_distinct("uuid").alias("games"), F.count_distinct("fetch_id").alias("fetches")
    )


def player_results(first_copies: DataFrame) -> DataFrame:
    """Wins, draws and losses per named player, each game crediting White and Black."""
    h = first_copies.select(*headers(F.col("pgn")))
    sides = h.select(
        F.explode(
            F.array(
                F.struct(F.col("white").alias("player"), F.col("result").alias("r")),
                F.struct(F.col("black").alias("player"), (-F.col("result")).alias("r")),
            )
        ).alias("s")
    ).select("s.*")
    agg = sides.groupBy("player").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("r") == 1).alias("wins"),
        F.count_if(F.col("r") == 0).alias("draws"),
        F.count_if(F.col("r") == -1).alias("losses"),
    )
    return agg.withColumn("score", (F.col("wins") + F.col("draws") / 2) / F.col("games"))


def next_month_start() -> Column:
    """The first instant (UTC) after the row's `year` and `month`."""
    first = F.make_date("year", "month", F.lit(1))
    following = F.add_months(first, 1)
    return F.make_timestamp(F.year(following), F.month(following), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))


def late_arrivals(rated: DataFrame, fetches: DataFrame) -> DataFrame:
    """Rated games only in a refetch of their player-month, or ending after the month.

    Rows learn from the small fetch table whether theirs was the first good
    fetch; a window over the few copies of a game in one player-month then
    tells whether that fetch held it. The games are read and shuffled once,
    and no player's games are gathered.
    """
    by_time = Window.partitionBy("username", "year", "month").orderBy("fetched_at", "fetch_id")
    earliest = (
        fetches.where(F.col("status") == 200).withColumn("k", F.row_number().over(by_time)).where("k = 1")
        .select("fetch_id", F.lit(True).alias("is_first"))
    )
    copies = Window.partitionBy("username", "year", "month", "uuid")
    held = F.coalesce(F.bool_or("is_first").over(copies), F.lit(False))
    reasons = F.array(
        F.when(~F.col("in_first"), F.lit("refetch_only")),
        F.when(F.col("end_time") >= F.unix_seconds(next_month_start()), F.lit("after_month")),
    )
    slim = rated.select("fetch_id", "entry_no", "uuid", "username", "year", "month", "end_time")
    marked = slim.join(earliest, "fetch_id", "left").withColumn("in_first", held)
    return marked.select("fetch_id", "entry_no", F.explode(F.array_compact(reasons)).alias("reason"), "uuid")


def roster_title_changes(listed: DataFrame) -> DataFrame:
    """Usernames listed under two or more titles, with their latest title."""
    latest = F.max_by("title", F.struct("fetched_at", "page_id"))
    agg = listed.groupBy("username").agg(
        F.array_sort(F.collect_set("title")).alias("titles"),
        F.count(F.lit(1)).alias("listings"),
        latest.alias("last_title"),
    )
    return agg.where(F.size("titles") >= 2)


def quarantine(entries: DataFrame, bodies: DataFrame) -> DataFrame:
    """One reason per landed fetch or entry that cannot yield games."""
    fetch_level = bodies.select(
        "fetch_id",
        F.lit(None).cast("int").alias("entry_no"),
        "username",
        F.when(F.col("status") != 200, F.lit("http_status"))
        .when(F.col("has_body") & ~F.col("body_is_object"), F.lit("bad_json"))
        .when(F.col("has_body") & ~F.col("body_has_games"), F.lit("no_games"))
        .alias("reason"),
    ).where(F.col("reason").isNotNull())
    entry_level = entries.where(F.col("status") == 200).select(
        "fetch_id",
        "entry_no",
        "username",
        F.when(~F.col("is_object"), F.lit("bad_json"))
        .when(F.col("uuid").isNull(), F.lit("no_uuid"))
        .when(F.col("lacks_pgn"), F.lit("no_pgn"))
        .alias("reason"),
    ).where(F.col("reason").isNotNull())
    return fetch_level.unionByName(entry_level)


def fetch_health(bodies: DataFrame, entries: DataFrame) -> DataFrame:
    """Per month: fetches that failed, came back malformed, empty or with games."""
    with_entries = entries.select("fetch_id").distinct().withColumn("has_entries", F.lit(True))
    f = bodies.join(with_entries, "fetch_id", "left").withColumn(
        "has_entries", F.coalesce(F.col("has_entries"), F.lit(False))
    )
    ok = F.col("status") == 200
    malformed = ok & F.col("has_body") & (~F.col("body_is_object") | ~F.col("body_has_games"))
    with_games = ok & ~malformed & F.col("has_entries")
    empty = ok & ~malformed & ~F.col("has_entries") & (
        (F.col("has_body") & (F.col("body_games") == 0)) | ~F.col("has_body")
    )
    per_player = f.groupBy("year", "month", "username").agg(F.count(F.lit(1)).alias("n"))
    players = per_player.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("players"), F.count_if(F.col("n") > 1).alias("refetched")
    )
    counts = f.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(~ok).alias("failed"),
        F.count_if(malformed).alias("malformed"),
        F.count_if(empty).alias("empty"),
        F.count_if(with_games).alias("with_games"),
    )
    return counts.join(players, ["year", "month"]).select(
        "year", "month", "fetches", "failed", "malformed", "empty", "with_games", "players", "refetched"
    )
