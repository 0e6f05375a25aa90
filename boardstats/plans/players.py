"""Reports on players and their games: opponent preparation, novelties and ratings from results.

Each job takes a SparkSession and the folder of landed tables, as in
`boardstats.plans.jobs`, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardstats.functions.tags import headers
from boardstats.operators import games as G
from boardstats.operators.ratings import ratings
from boardstats.operators.replay import NUMBERS, positions_of, replay, spelled
from boardstats.session import stored, task_partitions
from boardstats.sources import archives as A


def expected_score(own, other):
    """The score that a player's rating predicts against an opponent's."""
    return 1 / (1 + F.pow(F.lit(10.0), (other - own) / 400.0))


def scout_players(spark: SparkSession, root: str, threshold: int = 10) -> DataFrame:
    """Where players score better or worse than ratings predict: one row per player, side and position.

    Only positions that the player reached with that side in more than
    `threshold` games count, each game once. A side of a game whose player has
    no more games than that can't give a row, so it is set aside before the
    replay, and games without any other side are not replayed.
    """
    rated = A.landed_rated_games(spark, root).where("pgn <> ''")
    games = G.first_copy_per_uuid(rated).select("pgn", *headers(F.col("pgn"))).where("white_elo is not null and black_elo is not null")
    games = stored(games.withColumn("game", F.monotonically_increasing_id()), "games")
    points = (F.col("result") + 1) / 2
    sides = games.select("game", F.explode(F.array(
        F.struct(F.lit("white").alias("side"), F.col("white").alias("player"), points.alias("points"),
                 expected_score(F.col("white_elo"), F.col("black_elo")).alias("expected")),
        F.struct(F.lit("black").alias("side"), F.col("black").alias("player"), (1 - points).alias("points"),
                 expected_score(F.col("black_elo"), F.col("white_elo")).alias("expected")),
    )).alias("s")).select("game", "s.*").where("player <> '?'")
    often = sides.groupBy("player", "side").agg(F.count("*").alias("n")).where(F.col("n") > threshold)
    often = stored(often.select("player", "side", F.monotonically_increasing_id().alias("seat")), "often")
    sides = sides.join(often, ["player", "side"]).groupBy("game").agg(
        F.collect_list(F.struct("seat", "points", "expected")).alias("sides")  # two at most
    )
    texts = games.select("game", "pgn").repartition(task_partitions(spark), "game")  # even tasks for the replay
    reached = positions_of(replay(texts.join(sides, "game"), keep=("sides",), once=True, packed=True))
    found = reached.select("position", F.inline("sides")).groupBy("seat", "position").agg(
        F.count("*").alias("games"), F.sum("points").alias("points"), F.sum("expected").alias("expected")
    ).where(F.col("games") > threshold)
    return spelled(found).join(often, "seat").select("player", "side", "position", "games", "points", "expected")


def find_novelties(spark: SparkSession, root: str) -> DataFrame:
    """The first position of each game that no earlier game had reached, who played it, and how many later games followed.

    A position belongs to the earliest game that reached it, and all other
    games with it are followers. So one aggregate by position finds both, and a
    second one picks each game's first such position. Games are numbered in
    order of time, and positions stay packed, so that both aggregates compare
    nothing but numbers and need no sorting.
    """
    games = G.first_copy_per_uuid(A.landed_rated_games(spark, root), extra=("end_time",)).where("end_time is not null")
    games = stored(games.select("uuid", "end_time", "pgn", *headers(F.col("pgn"))[:2]), "games")
    in_time = games.select("uuid", "end_time", "white", "black").orderBy("end_time", "uuid")
    names = stored(in_time.withColumn("game", F.monotonically_increasing_id()).drop("end_time"), "order")
    texts = games.select("uuid", "pgn").repartition(task_partitions(spark), "uuid")  # even tasks for the replay
    reached = positions_of(replay(texts.join(names.select("uuid", "game"), "uuid"), keep=("game",), once=True, packed=True))
    first = reached.groupBy("position").agg(
        F.min("game").alias("game"), F.min_by("ply", "game").alias("ply"), (F.count("*") - 1).alias("followers")
    )
    position = [F.min_by(f"position.{n}", "ply").alias(n) for n in NUMBERS]
    new = first.groupBy("game").agg(F.min("ply").alias("ply"), F.min_by("followers", "ply").alias("followers"), *position)
    own = spelled(new.where("ply > 0").select("game", "ply", F.struct(*NUMBERS).alias("position"), "followers"))
    white_moved = F.split("position", " ")[1] == "b"
    player = F.when(white_moved, F.col("white")).otherwise(F.col("black")).alias("player")
    return own.join(names, "game").select("uuid", "ply", player, "position", "followers")


def rate_players(spark: SparkSession, root: str) -> DataFrame:
    """Rate all players on one scale from their collected games; site ratings play no part.

    Games that name "?" or one player on both sides are left out.
    """
    games = G.first_copy_per_uuid(A.landed_rated_games(spark, root).where("pgn <> ''")).select(*headers(F.col("pgn")))
    named = games.where("white <> '?' and black <> '?' and white <> black")
    return ratings(named.select("white", "black", ((F.col("result") + 1) / 2).alias("points")))
