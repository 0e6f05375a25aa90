"""Ratings from results alone: all players on one scale, each scoring what their rating predicts."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardstats.session import stored

SCALE = 400 / math.log(10)  # rating points per unit of log odds
CLOSE = 0.1  # rating points that the last correction may still move a player
SOLVED = 1e-3  # share of the squared residual at which a correction is good enough


def _correction(system: DataFrame, links: DataFrame) -> DataFrame:
    """Solve one linearised step by conjugate gradients: adds `move` to the players.

    `system` has player, slope and miss, `links` how strongly each pair of
    players depends on one another. Every turn sends the players' directions
    along the links once; only four sums reach the caller.
    """
    state = system.select("player", "slope", F.col("miss").alias("rest"), (F.col("miss") / F.col("slope")).alias("way"), F.lit(0.0).alias("move"))
    first = None
    while True:
        sent = links.join(state.select(F.col("player").alias("other"), F.col("way").alias("theirs")), "other")
        pull = sent.groupBy("player").agg(F.sum(F.col("weight") * F.col("theirs")).alias("pull"))
        state = stored(state.join(pull, "player").withColumn("image", F.col("slope") * F.col("way") - F.col("pull")), "rating-steps")
        left, along, cross, square = state.agg(
            F.sum(F.col("rest") * F.col("rest") / F.col("slope")), F.sum(F.col("way") * F.col("image")),
            F.sum(F.col("rest") * F.col("image") / F.col("slope")), F.sum(F.col("image") * F.col("image") / F.col("slope")),
        ).first()
        if not left or not along:
            return state.select("player", "move")
        length = left / along
        after = max(left - 2 * length * cross + length * length * square, 0.0)
        first = first or left
        rest = F.col("rest") - length * F.col("image")
        state = state.select(
            "player", "slope", rest.alias("rest"), (rest / F.col("slope") + after / left * F.col("way")).alias("way"),
            (F.col("move") + length * F.col("way")).alias("move"),
        )
        if after <= SOLVED * first:
            return state.select("player", "move")


def ratings(games: DataFrame, anchor: float = 1500.0) -> DataFrame:
    """The ratings at which every player's score equals the sum of their expected scores.

    `games` has white, black (different names) and points (White's: 1, 0.5 or
    0). Returns player, games and rating. One imaginary draw of every player
    with an opponent rated `anchor` makes the answer unique.

    Games are first summed by pair of players. Newton's method then corrects
    all ratings at once, each time over these pairs, until no player moves by
    more than CLOSE.
    """
    sides = games.select(F.inline(F.array(
        F.struct(F.col("white").alias("player"), F.col("black").alias("other"), F.col("points").cast("double").alias("points")),
        F.struct(F.col("black").alias("player"), F.col("white").alias("other"), (1.0 - F.col("points")).alias("points")),
    )))
    pairs = stored(sides.groupBy("player", "other").agg(F.count("*").alias("games"), F.sum("points").alias("points")), "pairs")
    players = stored(pairs.groupBy("player").agg(F.sum("games").alias("games"), F.sum("points").alias("points"), F.lit(0.0).alias("level")), "ratings")
    if players.isEmpty():
        return players.select("player", "games", F.lit(anchor).alias("rating"))
    imaginary = 1 / (1 + F.exp(-F.col("level")))
    while True:
        theirs = players.select(F.col("player").alias("other"), F.col("level").alias("theirs"))
        met = pairs.select("player", "other", "games").join(theirs, "other").join(players.select("player", "level"), "player")
        chance = 1 / (1 + F.exp(F.col("theirs") - F.col("level")))
        met = met.select("player", "other", (F.col("games") * chance).alias("expected"), (F.col("games") * chance * (1 - chance)).alias("weight"))
        links = stored(met, "links")
        sums = links.groupBy("player").agg(F.sum("expected").alias("expected"), F.sum("weight").alias("weight"))
        system = players.join(sums, "player").select(
            "player", (F.col("points") + 0.5 - F.col("expected") - imaginary).alias("miss"),
            (F.col("weight") + imaginary * (1 - imaginary)).alias("slope"),
        )
        moves = stored(_correction(stored(system, "system"), links), "moves")
        largest = moves.agg(F.max(F.abs("move"))).first()[0]
        shorter = min(1.0, 2.0 / largest) if largest else 1.0  # far from the answer, a full step can overshoot
        players = stored(players.join(moves, "player").select("player", "games", "points", (F.col("level") + shorter * F.col("move")).alias("level")), "ratings")
        if largest * SCALE <= CLOSE:
            return players.select("player", "games", (anchor + SCALE * F.col("level")).alias("rating"))
