"""Laws of the composed jobs on the small landed tables."""

import os
import shutil
import tempfile
from collections import Counter

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from boardstats.functions.movetext import replay_pgn
from boardstats.operators import evaluator as E
from boardstats.plans import jobs
from boardstats.plans import training as T
from boardstats.session import new_work_dir
from boardstats.sources import snapshots
from boardstats.streaming import ingest


def test_expand_positions_matches_direct_replay(spark, sf0001):
    rated = jobs.rated_games(spark, sf0001).collect()
    expected = sum(len(replay_pgn(r.pgn)[0]) for r in rated)
    occ = jobs.expand_positions(spark, sf0001)
    assert occ.count() == expected
    stats = jobs.position_stats(spark, sf0001)
    assert stats.agg(F.sum("total")).first()[0] == expected
    keys = occ.select("fetch_id", "entry_no", "ply").distinct().count()
    assert keys == expected


def test_every_emitted_key_is_valid_fen(spark, sf0001):
    from boardstats.functions.fen import is_valid_fen

    occ = jobs.expand_positions(spark, sf0001)
    assert occ.where(~is_valid_fen(F.col("position"))).count() == 0


def test_games_csv_round_trip_is_exact(spark, sf001):
    written = Counter(tuple(r) for r in jobs.rated_games(spark, sf001).select("uuid", "pgn").collect())
    read = Counter((u, p if p is not None else "") for u, p in jobs.games_csv(spark, sf001).collect())
    assert read == written


def test_roster_csv_round_trip(spark, sf001):
    from boardstats.sources import archives as A

    names = A.titled_players(A.read_table(spark, sf001, "roster_pages"), A.TITLES)
    assert Counter(r.username for r in jobs.roster_csv(spark, sf001).collect()) == Counter(
        r.username for r in names.collect()
    )


def test_roster_csv_keeps_awkward_names(spark):
    # Made-up usernames with commas, quotes, spaces and a line break.
    names = ["a,b", 'say "hi"', " lead", "trail ", "two\nlines", "ünï"]
    from boardstats.sources import files as io

    df = spark.createDataFrame([(n, 0, 0) for n in names], "username string, zero_a int, zero_b int")
    path = f"{new_work_dir(spark, 'test-roster')}/roster"
    io.write_roster_csv(df, path)
    assert sorted(r.username for r in io.read_roster_csv(spark, path).collect()) == sorted(names)


def test_unknown_title_fails_before_reading(spark):
    with pytest.raises(ValueError):
        jobs.collect_titled_players(spark, "/nonexistent", titles=["GM", "XX"])


def test_fold_equals_merge_over_all_months(spark, sf001):
    folded = Counter(tuple(r) for r in jobs.fold_month_into_merged(spark, sf001).collect())
    from boardstats.operators import stats as S

    batches = spark.read.parquet(f"{sf001}/stats_batches.parquet").where(
        (F.col("year") == 2024) & (F.col("month") <= 9)
    )
    expected = Counter(tuple(r) for r in S.merge_stats(batches).select("position", "total", "result").collect())
    assert folded == expected


def test_streaming_restart_counts_each_game_once(spark, sf0001):
    """Split entries into files, stream them in two runs, compare with the batch answer."""
    entries = spark.read.parquet(f"{sf0001}/archive_entries.parquet")
    source = tempfile.mkdtemp(prefix="stream-src-")
    rows = entries.collect()
    half = len(rows) // 2
    schema = entries.schema
    spark.createDataFrame(rows[:half] + rows[:5], schema).coalesce(1).write.parquet(f"{source}/p1")
    spark.createDataFrame(rows[half:] + rows[:3], schema).coalesce(1).write.parquet(f"{source}/p2")
    stage = tempfile.mkdtemp(prefix="stream-in-")
    for i, part in enumerate(("p1", "p2")):
        f = [x for x in os.listdir(f"{source}/{part}") if x.endswith(".parquet")][0]
        shutil.copy(f"{source}/{part}/{f}", f"{stage}/archive_entries_{i}.parquet")
        if i == 0:
            work = new_work_dir(spark, "test-stream")
            ingest.run_position_stats(spark, sf0001, stage, work)
    ingest.run_position_stats(spark, sf0001, stage, work)
    streamed = Counter(tuple(r) for r in ingest.position_table(spark, work).collect())
    from boardstats.operators import games as G
    from boardstats.operators import stats as S
    from boardstats.operators.replay import positions_of, replay
    from boardstats.functions.tags import outcome
    from boardstats.sources import archives as A

    once = G.first_copy_per_uuid(A.rated_games(spark, sf0001)).withColumn("result", outcome(F.col("pgn")))
    batch = S.merge_stats(S.position_stats(positions_of(replay(once, keep=("uuid", "result")))))
    assert streamed == Counter(tuple(r) for r in batch.collect())


def _weights(df):
    return {(r.tensor, r.row): r["values"] for r in df.where("tensor like 'mlp%' or row % 512 = 5").collect()}


def test_resumed_training_equals_an_uninterrupted_run(spark, sf0001):
    examples = jobs._train_examples(spark, sf0001)
    state = new_work_dir(spark, "test-resume")
    T.train(spark, examples, state, hidden=8, epochs=1, seed=5, rounds=3)
    resumed, losses = T.train(spark, examples, state, hidden=8, epochs=2, seed=5, rounds=3)
    straight, expected = T.train(spark, examples, new_work_dir(spark, "test-straight"), hidden=8, epochs=2, seed=5, rounds=3)
    assert losses == expected and len(losses) == 2
    assert _weights(resumed) == _weights(straight)
    with pytest.raises(ValueError, match="saved run"):
        T.train(spark, examples, state, hidden=8, epochs=2, seed=6, rounds=3)


def test_training_with_defaults_learns(spark, sf001):
    examples = jobs._train_examples(spark, sf001)
    weights, losses = T.train(spark, examples, new_work_dir(spark, "test-defaults"), seed=3)
    assert len(losses) == 5 and all(n == losses[0][1] for _, n, _ in losses)
    assert all(loss >= 0 for _, _, loss in losses) and losses[-1][2] < losses[0][2]
    preds = E.score(spark, examples, E.load_weights(weights)).join(examples, "example_id")
    mse = preds.agg(F.avg((F.col("prediction") - F.col("target")) ** 2)).first()[0]
    var = examples.agg(F.var_pop("target")).first()[0]
    assert mse < var


def test_streamed_monthly_stats_equal_backfill(spark, sf0001):
    cols = ["year", "month", "position", "total", "result"]
    streamed = Counter(tuple(r) for r in jobs.stream_monthly_stats(spark, sf0001).select(cols).collect())
    batch = Counter(tuple(r) for r in jobs.backfill_monthly_stats(spark, sf0001).select(cols).collect())
    assert streamed == batch


def test_streamed_games_table_equals_batch(spark, sf0001):
    from boardstats.sources import archives as A

    streamed = {r.uuid: r for r in jobs.stream_collect_games(spark, sf0001).collect()}
    rated = A.rated_entries(spark, sf0001).collect()
    assert set(streamed) == {r.uuid for r in rated}
    for uuid, row in streamed.items():
        copies = sorted((r.fetch_id, r.entry_no, r.year, r.month, r.pgn) for r in rated if r.uuid == uuid)
        assert row.copies == len(copies)
        assert (row.fetch_id, row.entry_no, row.year, row.month, row.pgn) == copies[0]


def test_dataset_csv_reads_by_header_name(spark):
    from boardstats.sources import files as io

    path = f"{new_work_dir(spark, 'test-csv')}/set"
    df = spark.createDataFrame([(" 0.5 ", 3, "8/8/8/8/8/8/8/8 w - -")], "result string, total long, position string")
    io.write_dataset_csv(df, path)
    row = io.read_dataset_csv(spark, path, ["position", "total", "result"]).first()
    assert (row.position, row.total, row.result) == ("8/8/8/8/8/8/8/8 w - -", "3", " 0.5 ")


def test_folding_a_month_does_not_shuffle_the_merged_table(spark, sf001):
    work = new_work_dir(spark, "test-fold")
    path = jobs._stored_batches(spark, sf001)
    snapshots.fold_months(spark, path, f"{work}/merged", [(2024, 1), (2024, 2)])
    more = spark.read.parquet(path).where("year = 2024 and month = 3").select("position", "total", "result")
    folded = snapshots.merged_with(snapshots.read_merged(spark, f"{work}/merged").hint("merge"), more)
    plan = folded._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Bucketed: true" in plan


def test_stage_counts_by_hand(spark, tmp_path):
    """Two players, one of them listed twice, and four made-up games; one is there twice, one is unrated."""
    from datetime import datetime

    at, root = datetime(2025, 4, 1), str(tmp_path)
    game = '{"uuid": "%s", "pgn": "1. e4 e5 1-0", "rated": %s}'
    spark.createDataFrame([(1, "GM", at, ["ann", "bob", "ann"])], "page_id bigint, title string, fetched_at timestamp, players array<string>").write.parquet(f"{root}/roster_pages.parquet")
    spark.createDataFrame([(1, "ann", 2025, 3, at, 200, None), (2, "bob", 2025, 3, at, 200, None)], "fetch_id bigint, username string, year int, month int, fetched_at timestamp, status int, body string").write.parquet(f"{root}/archive_fetches.parquet")
    games = [(1, 0, "ann", game % ("a", "true")), (1, 1, "ann", game % ("b", "false")), (2, 0, "bob", game % ("a", "true")), (2, 1, "bob", game % ("c", "true"))]
    spark.createDataFrame(games, "fetch_id bigint, entry_no int, username string, game string").write.parquet(f"{root}/archive_entries.parquet")
    counts = {r.stage: r.rows for r in jobs.stage_counts(spark, root).collect()}
    assert counts == {"players": 3, "games": 3, "unique_games": 2, "occurrences": 6, "positions": 3, "supported": 0, "valid": 0}


def test_jobs_count_what_they_leave_out(spark, sf001, caplog):
    bad, rejects = Observation("bad"), Observation("rejects")
    jobs.archive_games(spark, sf001, counts=bad).collect()
    jobs.expand_positions(spark, sf001, counts=rejects).write.format("noop").mode("overwrite").save()
    entries = {(r.fetch_id, r.entry_no): r.game for r in spark.read.parquet(f"{sf001}/archive_entries.parquet").collect()}
    roster = {n for r in spark.read.parquet(f"{sf001}/roster_pages.parquet").where("title = 'GM' and players is not null").collect() for n in r.players}
    month = {r.fetch_id for r in spark.read.parquet(f"{sf001}/archive_fetches.parquet").where("year = 2025 and month = 3 and status = 200").collect() if r.username in roster}
    assert bad.get["bad_records"] == sum(f in month and not g.endswith("}") for (f, _), g in entries.items())
    assert {k: n for k, n in rejects.get.items() if n} == {r.reason: r.games for r in jobs.replay_rejects(spark, sf001).collect()}
    with caplog.at_level("INFO"):
        n = jobs.export_training_set(spark, sf001, single_file=True).count()
    assert f"training set: {n} rows" in caplog.text and len(caplog.records) == 1 + min(5, n)


def test_a_repeated_batch_counts_no_game_twice(spark):
    table = f"{new_work_dir(spark, 'test-upsert')}/games"
    columns = "uuid string, fetch_id bigint, entry_no int, year int, month int, pgn string"
    first = spark.createDataFrame([("a", 2, 0, 2025, 2, "x"), ("b", 2, 1, 2025, 2, "y")], columns)
    second = spark.createDataFrame([("a", 1, 5, 2025, 1, "z")], columns)
    for number, batch in ((0, first), (1, second), (1, second)):
        ingest.upsert_games(spark, batch, table, number)
    rows = ingest.games_table(spark, table.removesuffix("/games")).collect()
    assert sorted(map(tuple, rows)) == [("a", 1, 5, 2025, 1, "z", 2), ("b", 2, 1, 2025, 2, "y", 1)]
