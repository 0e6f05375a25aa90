"""Jobs without a SQL statement, checked against plain-Python brute force on small tables."""

import json
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
from boardstats.functions.movetext import replay_pgn, split_tags
from boardstats.plans import jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf001(request, data_dir):
    """The sf0.01 tables, and the small copy with nulls, repeated rows and repeated keys."""
    return str(data_dir / request.param)


@pytest.fixture(scope="module")
def rated(sf001):
    """Rated games decoded with the standard json module: (fetch_id, entry_no, owner, year, month, uuid, pgn)."""
    con = duckdb.connect()
    rows = con.execute(
        f"""select distinct e.fetch_id, e.entry_no, f.username, f.year, f.month, f.status, e.game
            from read_parquet('{sf001}/archive_entries.parquet') e
            join read_parquet('{sf001}/archive_fetches.parquet') f using (fetch_id)"""
    ).fetchall()
    out = []
    for fetch_id, entry_no, owner, year, month, status, game in rows:
        try:
            obj = json.loads(game)
        except ValueError:
            continue
        if status != 200 or not isinstance(obj, dict):
            continue
        if obj.get("rated") is True and isinstance(obj.get("uuid"), str) and isinstance(obj.get("pgn"), str):
            out.append((fetch_id, entry_no, owner, year, month, obj["uuid"], obj["pgn"]))
    return out


def _outcome(pgn):
    tags, _ = split_tags(pgn)
    tag = tags.get("Result")
    if tag is None or tag == "*":
        tail = pgn.rstrip().split()
        token = tail[-1] if tail and tail[-1] in ("1-0", "0-1", "1/2-1/2", "*") else None
        tag = token if token is not None else tag
    return 1 if tag == "1-0" else -1 if tag == "0-1" else 0


def _first_copies(rated):
    best = {}
    for r in sorted(rated, key=lambda r: (r[0], r[1])):
        best.setdefault(r[5], r)
    return best


def test_replay_rejects(spark, sf001, rated):
    expected = Counter(replay_pgn(r[6])[1] for r in rated)
    expected.pop(None, None)
    got = {r.reason: r.games for r in jobs.replay_rejects(spark, sf001).collect()}
    assert got == dict(expected)


def test_game_length_distribution(spark, sf001, rated):
    expected = Counter()
    for r in _first_copies(rated).values():
        fens, _ = replay_pgn(r[6])
        if fens:
            expected[len(fens) - 1] += 1
    got = {r.plies: r.games for r in jobs.game_length_distribution(spark, sf001).collect()}
    assert got == dict(expected)


def test_player_results(spark, sf001, rated):
    tally = defaultdict(Counter)
    for r in _first_copies([x for x in rated if x[6] != ""]).values():
        tags, _ = split_tags(r[6])
        result = _outcome(r[6])
        for name, sign in ((tags.get("White", "?"), 1), (tags.get("Black", "?"), -1)):
            tally[name]["games"] += 1
            tally[name]["wins" if result * sign == 1 else "losses" if result * sign == -1 else "draws"] += 1
    got = {r.player: r for r in jobs.player_results(spark, sf001).collect()}
    assert set(got) == set(tally)
    for name, row in got.items():
        t = tally[name]
        assert (row.games, row.wins, row.draws, row.losses) == (t["games"], t["wins"], t["draws"], t["losses"])
        assert row.score == pytest.approx((t["wins"] + t["draws"] / 2) / t["games"])


def test_late_arrivals(spark, sf001, rated):
    con = duckdb.connect()
    fetches = con.execute(
        f"select fetch_id, username, year, month, fetched_at, status from read_parquet('{sf001}/archive_fetches.parquet')"
    ).fetchall()
    first = {}
    for fid, user, year, month, at, status in sorted(fetches, key=lambda f: (f[4], f[0])):
        if status == 200:
            first.setdefault((user, year, month), fid)
    in_first = {(r[2], r[3], r[4], r[5]) for r in rated if first.get((r[2], r[3], r[4])) == r[0]}
    expected = {(r[0], r[1], "refetch_only") for r in rated if (r[2], r[3], r[4], r[5]) not in in_first}
    got = {(r.fetch_id, r.entry_no, r.reason) for r in jobs.late_arrivals(spark, sf001).collect()}
    assert {g for g in got if g[2] == "refetch_only"} == expected


def test_halfkp_against_board_walk(spark, sf001):
    rows = jobs.halfkp_features(spark, sf001).collect()
    order = "PNBRQ"
    for r in rows:
        board = {}
        for rank_no, text in enumerate(r.position.split()[0].replace("~", "").split("/")):
            f = 0
            for ch in text:
                if ch.isdigit():
                    f += int(ch)
                else:
                    board[(7 - rank_no) * 8 + f] = ch
                    f += 1
        for white, got in ((True, r.white_indices), (False, r.black_indices)):
            kings = [s for s, p in board.items() if p == ("K" if white else "k")]
            if not kings:
                assert got == []
                continue
            k = max(kings)
            expected = []
            for s in sorted(board):
                p = board[s]
                if p in "Kk":
                    continue
                opp = int(p.isupper() != white)
                rel = s if white else s ^ 56
                expected.append(k * 640 + (order.index(p.upper()) * 2 + opp) * 64 + rel)
            assert got == expected, r.position


@pytest.fixture(scope="module")
def predict(sf001):
    """The stored evaluator, written out in NumPy."""
    tensors = defaultdict(dict)
    for name, row, values in duckdb.sql(f"select tensor, row, values from read_parquet('{sf001}/evaluator_weights.parquet')").fetchall():
        tensors[name][row] = np.asarray(values, dtype=np.float64)
    mats = {k: np.stack([v[i] for i in sorted(v)]) for k, v in tensors.items()}

    def forward(f):
        x = np.concatenate([mats[f"{side}_embed.weight"][f[f"{side}_indices"]].sum(axis=0) for side in ("white", "black")])
        h1 = np.maximum(mats["mlp.0.weight"] @ x + mats["mlp.0.bias"][0], 0)
        h2 = np.maximum(mats["mlp.2.weight"] @ h1 + mats["mlp.2.bias"][0], 0)
        return float((mats["mlp.4.weight"] @ h2)[0] + mats["mlp.4.bias"][0][0])

    return forward


@pytest.fixture(scope="module")
def features(spark, sf001):
    """Feature lists by example, as the walk over the board above confirms them."""
    return {r.example_id: r for r in jobs.halfkp_features(spark, sf001).collect()}


@pytest.fixture(scope="module")
def labels(sf001):
    """(split, position, label or None) by example."""

    def number(text):
        try:
            return float(text)
        except (TypeError, ValueError):
            return None

    rows = duckdb.sql(f"select example_id, split, position, total, result from read_parquet('{sf001}/labelled_positions.parquet')").fetchall()
    return {i: (split, position, total, number(result)) for i, split, position, total, result in rows}


def test_scores_against_numpy_forward(spark, sf001, predict, features):
    for r in jobs.score_positions(spark, sf001).collect():
        assert r.prediction == pytest.approx(predict(features[r.example_id]), abs=1e-6)


def test_errors_on_the_test_split(spark, sf001, predict, features, labels):
    tested = {i: y for i, (split, _, _, y) in labels.items() if split == "test"}
    errors = np.array([predict(features[i]) - y for i, y in tested.items() if i in features and y is not None and np.isfinite(y)])
    r = jobs.evaluate_evaluator(spark, sf001).first()
    assert (r.n, r.bad_rows) == (len(errors), len(tested) - len(errors))
    assert (r.mse, r.mae) == (pytest.approx((errors**2).mean()), pytest.approx(abs(errors).mean()))


def test_trainable_rows_and_their_features(spark, sf001, features, labels):
    both = {i: r for i, r in features.items() if len(r.white_indices) and len(r.black_indices)}
    assert {r.example_id: r for r in jobs.trainable_rows(spark, sf001).collect()} == both
    usage = Counter()
    for i, r in both.items():
        if labels[i][0] == "train" and labels[i][3] is not None and np.isfinite(labels[i][3]):
            usage.update([("white", f) for f in set(r.white_indices)] + [("black", f) for f in set(r.black_indices)])
    assert {(r.side, r.feature): r.examples for r in jobs.feature_usage(spark, sf001).collect()} == usage


def test_cleaned_training_rows(spark, sf001, features, labels):
    def same(y):
        return "nan" if y is not None and np.isnan(y) else y

    expected = {i: (p, t, same(y)) for i, (split, p, t, y) in labels.items() if split == "train" and i in features}
    assert {r.example_id: (r.position, r.total, same(r.result)) for r in jobs.clean_training_set(spark, sf001).collect()} == expected


def test_evaluator_against_statistics(spark, sf001, predict):
    from boardstats.operators import evaluator as E

    rows = E.halfkp_features(jobs.min_support(spark, sf001)).collect()
    errors, weights = np.array([predict(r) - r.result for r in rows]), np.array([r.total for r in rows])
    r = jobs.evaluator_vs_statistics(spark, sf001).first()
    assert (r.positions, r.occurrences) == (len(rows), weights.sum())
    assert (r.mse, r.mae, r.weighted_mse) == tuple(pytest.approx(x) for x in ((errors**2).mean(), abs(errors).mean(), (errors**2 * weights).sum() / weights.sum()))


def test_deduplicated_games_are_copies_of_theirs(spark, sf001):
    copies = defaultdict(set)
    for r in jobs.collect_month_games(spark, sf001).collect():
        copies[r.uuid].add(r.pgn)
    games = jobs.dedup_games(spark, sf001).collect()
    assert sorted(r.uuid for r in games) == sorted(copies) and all(r.pgn in copies[r.uuid] for r in games)


def test_all_time_statistics_add_up(spark, sf001):
    rows = [(r.position, r.total, r.result) for r in jobs.backfill_monthly_stats(spark, sf001).collect()]
    rows += duckdb.sql(f"select position, total, result from read_parquet('{sf001}/stats_batches.parquet')").fetchall()
    total, wins = Counter(), Counter()
    for position, n, result in rows:
        total[position] += n
        wins[position] += round(n * result)
    got = {r.position: (r.total, r.result) for r in jobs.all_time_stats(spark, sf001).collect()}
    assert got == {p: (n, wins[p] / n) for p, n in total.items()}


def test_approximations_within_bounds(spark, sf001, rated):
    per_month = defaultdict(set)
    for r in rated:
        per_month[(r[3], r[4])].add(r[5])
    for r in jobs.approx_distinct_games(spark, sf001).collect():
        exact = len({r5 for s in per_month.values() for r5 in s}) if r.year is None else len(per_month[(r.year, r.month)])
        assert abs(r.estimate - exact) <= 0.02 * exact
    con = duckdb.connect()
    distinct = con.execute(
        f"select count(distinct position) from read_parquet('{sf001}/stats_batches.parquet')"
    ).fetchone()[0]
    est = jobs.approx_distinct_positions(spark, sf001).first().estimate
    assert abs(est - distinct) <= 0.02 * distinct


def test_quantiles_within_rank_bound(spark, sf001):
    values = sorted(r.result for r in jobs.min_support(spark, sf001).collect())
    n = len(values)
    q = jobs.approx_result_quantiles(spark, sf001).first()
    for p, v in ((0.25, q.q1), (0.5, q.median), (0.75, q.q3)):
        ranks = [i for i, x in enumerate(values) if x == v]
        assert ranks and min(abs(i - p * n) for i in ranks) <= 0.01 * n + 1


def test_top_positions_share_matches_exact(spark, sf001):
    con = duckdb.connect()
    rows = con.execute(
        f"""with m as (select position, sum(total) t from read_parquet('{sf001}/stats_batches.parquet') group by 1)
            select position, t from m where t >= 0.005 * (select sum(t) from m)"""
    ).fetchall()
    got = {(r.position, r.approx_total) for r in jobs.approx_top_positions(spark, sf001).collect()}
    assert got == {(p, float(t)) for p, t in rows}


def test_heavy_hitters_find_a_hot_key_among_many(spark):
    from boardstats.operators.heavy_hitters import heavy_hitters

    # Made-up weights: one key holds a third of the weight, a few hold 1% each,
    # and thousands of light keys fill 16 partitions.
    rows = [("hot", 5) for _ in range(6000)]
    rows += [(f"warm{i}", 1) for i in range(4) for _ in range(900)]
    rows += [(f"light{i}", 1) for i in range(20000)]
    df = spark.createDataFrame(rows, "key string, w long").repartition(16)
    got = {r.key: r.t for r in heavy_hitters(df, "key", "w", share=0.01, k=200).collect()}
    assert got == {"hot": 30000, **{f"warm{i}": 900 for i in range(4)}}
