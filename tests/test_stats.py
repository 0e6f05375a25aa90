"""Statistics operators: merge laws, profiles and error metrics."""

import pytest

from boardstats.operators import evaluator as E
from boardstats.operators import stats as S


def _batches(spark):
    rows = [
        (1, "a", 3, 1 / 3), (1, "b", 49, 1 / 49), (2, "a", 9, -1 / 9), (2, " a", 1, 1.0),
        (3, "b", 1, -1.0), (3, "c", 10, 0.0),
    ]
    return spark.createDataFrame(rows, "batch_id long, position string, total long, result double")


def test_merge_is_count_weighted_and_split_invariant(spark):
    b = _batches(spark)
    whole = {r.position: (r.total, r.result) for r in S.merge_stats(b).collect()}
    assert whole["a"] == (12, 0.0)
    assert whole["b"] == (50, 0.0)
    assert whole[" a"] == (1, 1.0)
    parts = S.merge_stats(b.where("batch_id = 1")).unionByName(S.merge_stats(b.where("batch_id > 1")))
    again = {r.position: (r.total, r.result) for r in S.merge_stats(parts).collect()}
    assert again == whole


def test_min_support_is_strict(spark):
    merged = S.merge_stats(_batches(spark))
    assert sorted(r.position for r in S.min_support(merged, 10).collect()) == ["a", "b"]


def test_summary_matches_worked_example(spark):
    df = spark.createDataFrame([(-1.0,), (-0.5,), (0.25,), (1.0,)], "result double")
    r = S.result_summary(df).first()
    assert r.n == 4 and r.mean == pytest.approx(-0.0625) and r.stddev == pytest.approx(0.875)
    assert (r.q1, r.median, r.q3) == pytest.approx((-0.625, -0.125, 0.4375))


def test_histogram_bins_edges_and_constant_column(spark):
    values = [i / 10 - 1 for i in range(21)]
    df = spark.createDataFrame([(v,) for v in values], "result double")
    h = S.result_histogram(df).orderBy("bin").collect()
    assert len(h) == 20 and sum(r["count"] for r in h) == 21
    assert h[-1]["upper"] == 1.0 and h[0]["lower"] == -1.0
    const = S.result_histogram(spark.createDataFrame([(0.3,), (0.3,)], "result double")).orderBy("bin").collect()
    assert const[0]["lower"] == pytest.approx(-0.2) and const[-1]["upper"] == pytest.approx(0.8)
    assert sum(r["count"] for r in const) == 2


def test_support_curve_monotone(spark):
    curve = S.support_curve(S.merge_stats(_batches(spark))).orderBy("threshold").collect()
    assert curve[0].positions == 4 and curve[0].occurrences == 73
    assert all(a.positions >= b.positions for a, b in zip(curve, curve[1:]))


def _constant_model(bias):
    import numpy as np

    from boardstats.operators import evaluator_kernels as K

    model = {k: np.zeros(shape[1:] if k.endswith("bias") else shape, np.float32) for k, shape in K.shapes(2).items()}
    model["mlp.4.bias"][:] = bias
    return model


def test_error_metrics_worked_example(spark):
    # A model whose output is always 0 against labels 1, -1, 0.5 and a null label,
    # plus one row whose position is not FEN.
    start = "rnbqkbnr/pppppppp/8/8/8/8/PPPPPPPP/RNBQKBNR w KQkq -"
    labelled = spark.createDataFrame(
        [(1, "t", start, 1.0), (2, "t", start, -1.0), (3, "t", start, 0.5), (4, "t", start, None),
         (5, "t", "not a board", 0.0), (6, "u", start, float("nan"))],
        "example_id long, split string, position string, result double",
    )
    rows = {r.split: r for r in E.error_metrics(spark, labelled, _constant_model(0.0)).collect()}
    r = rows["t"]
    assert (r.n, r.bad_rows) == (3, 2)
    assert r.mse == pytest.approx((1 + 1 + 0.25) / 3) and r.mae == pytest.approx(2.5 / 3)
    assert (rows["u"].n, rows["u"].bad_rows, rows["u"].mse) == (0, 1, None)


def test_check_batches_reasons(spark):
    rows = [
        (1, 2024, 1, "8/8/8/8/8/8/8/8 w - -", 2, 0.5),
        (1, 2024, 1, "8/8/8/8/8/8/8/8 w - -", 2, 0.5),
        (2, 2024, 1, "position", 0, 0.3),
        (3, 2024, 1, "8/8/8/8/8/8/8/8 b - -", 1, 1.0),
        (3, 2024, 2, "8/8/8/8/8/8/8/8 w - -", 3, float("nan")),
        (4, 2024, 1, "8/8/8/8/8/8/8/8 w - -", 3, 0.5),
    ]
    df = spark.createDataFrame(rows, "batch_id long, year int, month int, position string, total long, result double")
    got = {(r.batch_id, r.position, r.reason) for r in S.check_batches(df).collect()}
    assert (1, "8/8/8/8/8/8/8/8 w - -", "duplicate") in got
    assert {(2, "position", "bad_position"), (2, "position", "bad_total")} <= got
    assert (4, "8/8/8/8/8/8/8/8 w - -", "bad_result") in got
    assert (3, "8/8/8/8/8/8/8/8 b - -", "mixed_month") in got
    assert (3, "8/8/8/8/8/8/8/8 w - -", "bad_result") in got
    assert not any(r[0] == 1 and r[2] != "duplicate" for r in got)


def test_quartiles_of_many_values_need_no_single_task(spark):
    values = [((i * 7919) % 1003) / 1003 for i in range(3000)] + [None]
    summary = S.result_summary(spark.createDataFrame([(v,) for v in values], "result double"))
    assert "percentile" not in summary._jdf.queryExecution().toString()
    ordered, row = sorted(values[:-1]), summary.first()
    for name, place in (("q1", 749.75), ("median", 1499.5), ("q3", 2249.25)):
        low, part = int(place), place % 1
        assert abs(row[name] - (ordered[low] * (1 - part) + ordered[low + 1] * part)) < 1e-12
    empty = S.result_summary(spark.createDataFrame([], "result double")).first()
    assert (empty.n, empty.q1, empty.median, empty.q3) == (0, None, None, None)


def test_a_result_that_is_no_number_does_not_spoil_a_merge(spark):
    rows = [("a", 2, 1.0), ("a", 2, float("nan")), ("a", 2, 0.0), ("b", 1, float("nan"))]
    merged = S.merge_stats(spark.createDataFrame(rows, "position string, total bigint, result double"))
    assert [tuple(r) for r in merged.collect()] == [("a", 4, 0.5)]
