"""Odd input of the readers, with results worked out by hand. All games and names here are made up for the tests."""

import json
import subprocess
import sys
from pathlib import Path
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from boardstats.functions import tags
from boardstats.functions.movetext import mainline_moves, replay_pgn
from boardstats.plans import training as T
from boardstats.session import new_work_dir
from boardstats.sources import archives as A
from boardstats.sources import files as io
from boardstats.streaming import ingest

GAME = {"uuid": "u", "pgn": "1. e4 1-0", "rated": True}


@pytest.mark.parametrize(
    ("text", "is_object", "pgn"),
    [
        (json.dumps(GAME), True, "1. e4 1-0"),
        (json.dumps({**GAME, "white": "alice", "black": {"rating": "1500.5"}, "rules": 3}), True, "1. e4 1-0"),
        (json.dumps({**GAME, "pgn": 7}), True, None),
        (json.dumps(GAME) + " and more", False, None),
        (json.dumps(GAME) + json.dumps(GAME), False, None),
        ("{'uuid': 'u', 'rated': true}", False, None),
        ("[1]", False, None),
        (json.dumps(GAME)[:-3], False, None),
    ],
)
def test_game_objects_are_judged_by_the_fields_that_are_read(spark, text, is_object, pgn):
    row = A.with_game_fields(spark.createDataFrame([(text,)], "game string")).first()
    assert (row.is_object, row.pgn, row.lacks_pgn) == (is_object, pgn, False)
    assert row.rated is (True if is_object else None)


def test_tags_end_where_the_moves_begin(spark):
    pgn = '[White "a \\"b\\" c"]\n[Result "0-1"]\n\n1. e4 {\n[Result "1-0"]\n[Black "x"]\n} 0-1'
    row = spark.createDataFrame([(pgn,)], "pgn string").select(*tags.headers(F.col("pgn"))).first()
    assert (row.white, row.black, row.result) == ('a "b" c', "?", -1)


@pytest.mark.parametrize(
    ("text", "moves"),
    [
        ("1 e4 e5 2 Nf3 *", ["e4", "e5", "Nf3"]),
        ("1.e4$1 e5$2 2. Nf3! 1-0", ["e4", "e5", "Nf3"]),
        ("1... e5 (1... c5 1-0) 2. O-O 1/2-1/2 1. d4 d5 *", ["e5", "O-O"]),
    ],
)
def test_moves_of_the_first_game(text, moves):
    assert mainline_moves(text) == moves


def test_undotted_numbers_replay_to_the_known_position():
    fens, reason = replay_pgn("1 e4 e5 1-0\n\n1 d4 d5 *")
    assert reason is None and len(fens) == 3
    assert fens[-1].startswith("rnbqkbnr/pppp1ppp/8/4p3/4P3/8/PPPP1PPP/RNBQKBNR w KQkq -")


def test_roster_keeps_the_empty_name(spark):
    names = ["a", "", "two\nlines"]
    path = f"{new_work_dir(spark, 'roster-test')}/roster"
    io.write_roster_csv(spark.createDataFrame([(n, 0, 0) for n in names], "username string, zero_a int, zero_b int"), path)
    assert sorted(r.username for r in io.read_roster_csv(spark, path).collect()) == sorted(names)


@pytest.mark.parametrize("workers", [1, 8])
def test_training_learns_with_few_and_many_workers(spark, workers):
    rng = np.random.default_rng(3)
    white = rng.integers(0, 50, (1200, 3))
    rows = [(i, w.tolist(), [1000 + i % 7], float((w < 10).sum() / 2 - 0.3)) for i, w in enumerate(white)]
    data = spark.createDataFrame(rows, "example_id bigint, white_indices array<int>, black_indices array<int>, target double")
    _, losses = T.train(spark, data, new_work_dir(spark, "test-workers"), hidden=8, epochs=8, lr=1e-2, workers=workers, rounds=2)
    assert losses[-1][2] < np.var([r[3] for r in rows]) / 2


def test_streams_read_a_table_of_part_files(spark, sf0001):
    root = new_work_dir(spark, "stream-folder").removeprefix("file:")
    spark.read.parquet(f"{sf0001}/archive_entries.parquet").repartition(3).write.parquet(f"{root}/archive_entries.parquet")
    shutil.copy(f"{sf0001}/archive_fetches.parquet", root)
    counts = []
    for source in (sf0001, root):
        work = new_work_dir(spark, "stream-games")
        ingest.run_collect_games(spark, source, source, work)
        counts.append({tuple(r) for r in ingest.games_table(spark, work).select("uuid", "fetch_id", "entry_no", "copies").collect()})
    assert counts[0] == counts[1] and counts[0]


def test_archive_games_are_parsed_once(spark, sf0001):
    plan = A.rated_games(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count('{"game":') == 1


def test_the_library_works_without_the_text_corpus_package():
    code = (
        "import sys, pkgutil, importlib, boardstats; sys.modules['boardstats.llm'] = None\n"
        "for m in pkgutil.walk_packages(boardstats.__path__, 'boardstats.'):\n"
        "    m.name.startswith('boardstats.llm') or importlib.import_module(m.name)"
    )
    subprocess.run([sys.executable, "-c", code], check=True, cwd=Path(__file__).resolve().parents[1])
