"""PGN tag pairs as Spark column expressions (no Python on executors)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tag_section(pgn: Column) -> Column:
    """The lines before the movetext: tag pairs, blank lines and % lines."""
    return F.regexp_extract(pgn, r"^(?:[ \t]*+(?:[\[%][^\r\n]*+)?+(?:\r?\n|\r|$))*+", 0)


def tag(pgn: Column, name: str) -> Column:
    """Value of tag `name` (case-sensitive), or null when the tag is absent.

    The first pair [Name "value"] on a line of its own before the movetext
    counts. A backslash in the value escapes a quote or another backslash.
    """
    pattern = r'(?m)^[ \t]*\[' + name + r'[ \t]+"((?:[^"\\\r\n]|\\.)*+)"[ \t]*\][ \t]*\r?$'
    # Taken from a list of matches, an absent tag is null without a second search.
    value = F.get(F.regexp_extract_all(tag_section(pgn), F.lit(pattern), F.lit(1)), F.lit(0))
    return F.regexp_replace(value, r'\\(["\\])', "$1")


def final_result_token(pgn: Column) -> Column:
    """The result token that ends the movetext (1-0, 0-1, 1/2-1/2 or *), else null."""
    pattern = r"(?:^|\s)(1-0|0-1|1/2-1/2|\*)\s*$"
    return F.when(pgn.rlike(pattern), F.regexp_extract(pgn, pattern, 1))


def outcome(pgn: Column) -> Column:
    """+1 White won, -1 Black won, 0 otherwise, from the Result tag or the final token."""
    decided = F.coalesce(F.nullif(tag(pgn, "Result"), F.lit("*")), final_result_token(pgn))
    points = F.create_map(F.lit("1-0"), F.lit(1), F.lit("0-1"), F.lit(-1))
    return F.coalesce(points[decided], F.lit(0))


def elo(pgn: Column, name: str) -> Column:
    """An Elo tag as an integer; null when absent or not an integer."""
    return F.regexp_extract(tag(pgn, name), r"^[+-]?\d{1,9}$", 0).try_cast("int")


def headers(pgn: Column) -> list[Column]:
    """white, black, result, white_elo, black_elo, rating as columns."""
    white_elo = elo(pgn, "WhiteElo")
    black_elo = elo(pgn, "BlackElo")
    return [
        F.coalesce(tag(pgn, "White"), F.lit("?")).alias("white"),
        F.coalesce(tag(pgn, "Black"), F.lit("?")).alias("black"),
        outcome(pgn).alias("result"),
        white_elo.alias("white_elo"),
        black_elo.alias("black_elo"),
        F.floor((white_elo.cast("bigint") + black_elo.cast("bigint")) / 2).cast("int").alias("rating"),
    ]
