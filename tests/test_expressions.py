"""Column expressions: PGN tags, FEN keys, FEN syntax and HalfKP features."""

import math

from pyspark.sql import functions as F

from boardstats.functions.fen import is_valid_fen, position_key, with_halfkp
from boardstats.functions.tags import headers, outcome, tag
from boardstats.operators.evaluator import parse_result_text, trainable_rows

START = "rnbqkbnr/pppppppp/8/8/8/8/PPPPPPPP/RNBQKBNR w KQkq -"


def test_outcome_from_tag_or_final_token(spark):
    rows = [
        ('[Result "1-0"]\n\n1. e4 *', 1, "1-0"),
        ('[Result "0-1"]\n\n1. e4 0-1', -1, "0-1"),
        ('[Result "1/2-1/2"]\n\n1. e4 1/2-1/2', 0, "1/2-1/2"),
        ('[Result "*"]\n\n1. e4 1-0\n', 1, "*"),
        ("[Event \"x\"]\n\n1. e4 0-1", -1, None),
        ("", 0, None),
        ('[result "1-0"]\n\n1. e4 *', 0, None),
    ]
    df = spark.createDataFrame([(p,) for p, _, _ in rows], "pgn string")
    got = df.select(outcome(F.col("pgn")).alias("r"), tag(F.col("pgn"), "Result").alias("t")).collect()
    assert [(g.r, g.t) for g in got] == [(r, t) for _, r, t in rows]


def test_headers_floor_rating_and_defaults(spark):
    pgn = '[White "a"]\n[WhiteElo "2500"]\n[BlackElo "2501"]\n[White "b"]\n\n1. e4 *'
    df = spark.createDataFrame([(pgn,), ('[WhiteElo "?"]\n\n*',)], "pgn string")
    got = df.select(*headers(F.col("pgn"))).collect()
    assert (got[0].white, got[0].black, got[0].rating) == ("a", "?", 2500)
    assert got[1].white_elo is None and got[1].rating is None


def test_position_key_laws(spark):
    values = [START + " 0 1", START, "a b", "", None, " x y z w v"]
    df = spark.createDataFrame([(v,) for v in values], "p string")
    got = df.select(position_key(F.col("p")).alias("k"), position_key(position_key(F.col("p"))).alias("kk")).collect()
    assert [r.k for r in got] == [START, START, "a b", "", None, " x y z"]
    assert all(r.k == r.kk for r in got)


def test_fen_syntax(spark):
    good = [START, START + " 0 1", "8/8/8/8/8/8/8/8", " 8/8/8/8/8/8/8/8 w - - ", "4k3/8/8/8/8/8/8/4K2R w K - 0 1",
            "rnbqkbnr/pppppppp/8/8/8/8/PPPPPPPP/RNBQKBNR w HAha -", "8/8/8/8/8/8/8/Q~7 w - e3 3 10"]
    bad = [None, "", "position", "8/8/8/8/8/8/8", "44/8/8/8/8/8/8/8", "8/8/8/8/8/8/8/9", "8/8/8/8/8/8/8/8 x",
           "8/8/8/8/8/8/8/8 w KQkqK", "8/8/8/8/8/8/8/8 w - e9", "8/8/8/8/8/8/8/8 w - - -1", "~7/8/8/8/8/8/8/8",
           "7/8/8/8/8/8/8/8", "8/8/8/8/8/8/8/8 w - - 0 1 extra"]
    df = spark.createDataFrame([(v, True) for v in good] + [(v, False) for v in bad], "p string, ok boolean")
    got = df.select("p", "ok", is_valid_fen(F.col("p")).alias("v")).collect()
    wrong = [(r.p, r.ok) for r in got if r.v != r.ok]
    assert wrong == []


def test_halfkp_start_position(spark):
    df = spark.createDataFrame([(START,)], "position string")
    row = with_halfkp(df).first()
    assert len(row.white_indices) == 30 and len(row.black_indices) == 30
    assert row.white_indices[:3] == [2944, 2689, 2818]
    assert row.black_indices[:3] == [38904, 38649, 38778]


def test_halfkp_missing_king_and_bare_kings(spark):
    df = spark.createDataFrame([("8/8/8/8/8/8/8/4K2R w - -",), ("4k3/8/8/8/8/8/8/4K3 w - -",)], "position string")
    rows = with_halfkp(df).collect()
    assert rows[0].white_indices == [4 * 640 + 3 * 2 * 64 + 7] and rows[0].black_indices == []
    assert rows[1].white_indices == [] and rows[1].black_indices == []


def test_result_text_parsing(spark):
    texts = ["0.5", " -1 ", "NaN", "nan", "", "n/a", None, "1e-1", "abc"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(parse_result_text(F.col("t")).alias("v")).collect()]
    assert got[0] == 0.5 and got[1] == -1.0 and math.isnan(got[2]) and math.isnan(got[3])
    assert got[4] is None and got[5] is None and got[6] is None and got[7] == 0.1 and got[8] is None


def test_features_are_worked_out_once_for_a_row(spark):
    rows = spark.createDataFrame([("8/8/8/8/4k3/8/4P3/4K3 w - -",), ("8/8/8/8/8/8/8/8 w - -",), (None,)], "position string")
    found = trainable_rows(with_halfkp(rows))
    assert [(r.white_indices, r.black_indices) for r in found.collect()] == [([4 * 640 + 12], [28 * 640 + 64 + 52])]
    # The filter on the features must not work out the board again.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("array_join") == 1
