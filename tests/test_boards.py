"""Games played side by side give what the board gives for each of them."""

import random

import pyarrow as pa
from boardstats.functions.boards import move_code, move_codes
from boardstats.functions.movetext import mainline_moves
from boardstats.operators.replay import _replay_batches, replay
STARTS = (
    None, "r3k2r/p1ppqpb1/bn2pnp1/3PN3/1p2P3/2N2Q1p/PPPBBPPP/R3K2R w KQkq - 0 1",
    "8/2p5/3p4/KP5r/1R3p1k/8/4P1P1/8 b - - 3 20", "n1n5/PPPk4/8/8/8/8/4Kppp/5N1N b - - 0 1",
)


def replayed(pgns, **how):
    batch = pa.RecordBatch.from_pydict({"game": range(len(pgns)), "pgn": pa.array(pgns, pa.string())})
    return pa.Table.from_batches(_replay_batches(iter([batch]), ["game"], how.get("with_next", False), how.get("once", False))).to_pylist()


def test_next_positions_and_first_times():
    shuffle = "1. Nf3 Nf6 2. Ng1 Ng8 3. Nf3 Nf6 4. Ng1 Ng8 *"
    rows = replayed([shuffle, "1. e4 *"], with_next=True)
    assert [r["first_time"] for r in rows] == [True] * 4 + [False] * 4 + [True] * 3
    assert [r["next_fen"] for r in rows] == [*(r["fen"] for r in rows[1:9]), None, rows[10]["fen"], None]
    assert [(r["game"], r["ply"]) for r in replayed([shuffle, "1. e4 *"], once=True)] == [(0, 0), (0, 1), (0, 2), (0, 3), (1, 0), (1, 1)]


def test_codes_follow_the_mainline():
    for text in ("1.e4 e5{x}2.Nf3!? $1 Nc6 1-0 d4", "1 e4 12{x} e5", "e4}e5 Nf3", "e4 (d4 (c4)) e5", "1. e4 {[%clk 0:01]} 1... c5 0-1", "e4 ;rest 1-0\ne5"):
        assert move_codes(text) == [move_code(m) for m in mainline_moves(text)]


def test_positions_come_without_clocks_unless_asked_for(spark):
    games = spark.createDataFrame([("a", "1. e4 e5 *")], "id string, pgn string")
    whole, keys = replay(games, ["id"], with_next=True, clocks=True), replay(games, ["id"], with_next=True)
    assert keys.columns == ["id", "ply", "plies", "position", "next_position", "first_time", "reason"]
    assert [r.position for r in keys.collect()] == [" ".join(r.fen.split(" ")[:4]) for r in whole.collect()]
