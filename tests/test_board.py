"""Replay rules of the per-game board helper."""
from boardstats.functions.movetext import replay_pgn

import pytest


def moves(pgn):
    fens, reason = replay_pgn(pgn)
    return fens, reason


def test_en_passant_square_only_when_capture_is_legal():
    fens, _ = moves("1. e4 d5 2. e5 f5 *")
    assert fens[-1].split()[3] == "f6"  # exf6 is possible
    fens, _ = moves("1. e4 e5 *")
    assert fens[-1].split()[3] == "-"  # no black pawn can capture on e3


def test_en_passant_capture_removes_pawn():
    fens, _ = moves("1. e4 d5 2. e5 f5 3. exf6 *")
    assert fens[-1].startswith("rnbqkbnr/ppp1p1pp/5P2/3p4/8/8/PPPP1PPP/RNBQKBNR b KQkq - 0 3")


def test_castling_rights_and_move():
    fens, _ = moves("1. e4 e5 2. Nf3 Nc6 3. Bc4 Bc5 4. O-O Nf6 *")
    assert fens[7].split()[:3] == ["r1bqk1nr/pppp1ppp/2n5/2b1p3/2B1P3/5N2/PPPP1PPP/RNBQ1RK1", "b", "kq"]
    # A rook move drops only its side's right.
    fens, _ = moves("1. h4 a5 2. Rh3 Ra6 *")
    assert fens[-1].split()[2] == "Qk"


def test_comments_glyphs_and_variations_are_skipped():
    pgn = '[Event "x"]\n\n1. e4 {[%clk 0:01:00]} e5 $1 (1... c5 2. Nf3) 2. Nf3!? Nc6?! 1-0\n'
    fens, reason = moves(pgn)
    assert reason is None and len(fens) == 5


def test_illegal_move_keeps_prefix():
    fens, reason = moves('[Event "x"]\n\n1. e4 e5 2. Ke3 *')
    assert reason == "truncated" and len(fens) == 3


def test_rejects():
    assert moves("") == ([], "empty")
    assert moves("   \n") == ([], "empty")
    assert moves("no moves here") == ([], "no_game")
    assert moves('[Variant "Crazyhouse"]\n\n1. e4 *')[1] == "variant"
    assert moves('[FEN "8/8/8/8/8/8/8/8 w - - 0 1"]\n\n*')[1] == "bad_fen"


def test_fen_tag_start():
    fens, _ = moves('[SetUp "1"]\n[FEN "8/8/4K2P/8/8/8/8/7k w - - 0 1"]\n\n1. h7 Kg2 *')
    assert fens[0] == "8/8/4K2P/8/8/8/8/7k w - - 0 1"
    assert fens[-1] == "8/7P/4K3/8/8/8/6k1/8 w - - 1 2"
