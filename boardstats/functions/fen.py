"""FEN text as Spark column expressions: keys, syntax checks and HalfKP features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One rank of a placement: pieces (optionally marked promoted with ~) and digits.
_RANK = r"(?:[pnbrqkPNBRQK]~?|[1-8])+"
_PLACEMENT = rf"^{_RANK}(?:/{_RANK}){{7}}$"


def position_key(fen: Column) -> Column:
    """Text before the fourth single space: drops the halfmove and fullmove clocks."""
    return F.substring_index(fen, " ", 4)


def expand_digits(placement: Column) -> Column:
    """Placement with promotion marks removed and each digit n replaced by n dots."""
    out = F.regexp_replace(placement, "~", "")
    for n in range(8, 0, -1):
        out = F.regexp_replace(out, str(n), "." * n)
    return out


def board64(position: Column) -> Column:
    """64 characters, a1 first and h8 last, '.' for an empty square."""
    placement = F.split(F.regexp_replace(position, r"^\s+", ""), r"\s+").getItem(0)
    return F.array_join(F.reverse(F.split(expand_digits(placement), "/")), "")


def is_valid_fen(position: Column) -> Column:
    """True when `position` is FEN syntax with one to six fields (legality not checked)."""
    text = F.regexp_replace(position, r"^\s+|\s+$", "")
    fields = F.split(text, r"\s+")
    n = F.size(fields)
    placement = F.get(fields, 0)
    widths_ok = F.forall(F.split(expand_digits(placement), "/"), lambda r: F.length(r) == 8)

    def optional(i: int, pattern: str) -> Column:
        return (n <= i) | F.get(fields, i).rlike(pattern)

    ok = (
        (F.length(text) > 0)
        & (n >= 1)
        & (n <= 6)
        & placement.rlike(_PLACEMENT)
        & ~placement.rlike("[1-8][1-8]")
        & widths_ok
        & optional(1, "^[wb]$")
        & optional(2, "^(?:-|[KQA-H]{0,2}[kqa-h]{0,2})$")
        & optional(3, "^(?:-|[a-h][1-8])$")
        & optional(4, r"^\d+$")
        & optional(5, r"^\d+$")
    )
    return F.coalesce(ok, F.lit(False))


def _king_square(board: Column, king: str) -> Column:
    """Highest square holding `king`, or -1 when there is none."""
    hit = F.instr(F.reverse(board), king)
    return F.when(hit > 0, F.lit(64) - hit).otherwise(F.lit(-1))


def with_halfkp(df: DataFrame, position: str = "position") -> DataFrame:
    """Adds white_indices and black_indices (array<int>) for the `position` column.

    index = king * 640 + (type * 2 + opp) * 64 + rel with type P0 N1 B2 R3 Q4,
    opp 1 for the other side's pieces, rel the square for White and
    square XOR 56 for Black; Black's king square is not mirrored.

    Each value that the features share (the board, its occupied squares) is the
    variable of a lambda, and the result leaves a generator. So Spark works it
    out once for a row and copies it neither into the lambdas nor into filters
    on the features.
    """

    def features(board: Column) -> Column:
        def piece(s: Column) -> Column:
            return F.substring(board, s + 1, 1)

        men = F.filter(
            F.transform(F.sequence(F.lit(0), F.lit(63)), lambda s: F.struct(s.alias("square"), piece(s).alias("piece"))),
            lambda m: m["piece"].isin(*"PNBRQpnbrq"),
        )

        def side(men: Column, king: Column, order: str, mirror: int) -> Column:
            def index(m: Column) -> Column:
                return king * 640 + (F.instr(F.lit(order), m["piece"]) - 1) * 64 + m["square"].bitwiseXOR(F.lit(mirror))

            return F.when(king >= 0, F.transform(men, lambda m: index(m).cast("int"))).otherwise(F.array().cast("array<int>"))

        def both(known: Column) -> Column:
            return F.struct(
                side(known["men"], known["white_king"], "PpNnBbRrQq", 0).alias("white_indices"),
                side(known["men"], known["black_king"], "pPnNbBrRqQ", 56).alias("black_indices"),
            )

        known = F.struct(men.alias("men"), _king_square(board, "K").alias("white_king"), _king_square(board, "k").alias("black_king"))
        return F.transform(F.array(known), both)[0]

    kept = [c for c in df.columns if c not in ("white_indices", "black_indices")]
    return df.select(*kept, F.inline(F.transform(F.array(board64(F.col(position))), features)))
