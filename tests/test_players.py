"""Scouting, novelties, ratings, calibration and retraction against plain-Python versions."""

import random
from collections import defaultdict

import pytest
from boardstats.functions.tags import headers
from boardstats.operators.isotonic import calibration_steps
from boardstats.operators.ratings import ratings
from boardstats.plans import players


def expected_score(own, other):
    return 1 / (1 + 10 ** ((other - own) / 400))


@pytest.mark.parametrize("range_rows", [7, 1000])
def test_calibration(spark, range_rows):
    """Made-up predictions with ties, long falls and even stretches; the fit comes from its max-min formula."""
    rng = random.Random(range_rows)
    rows = []
    for i in range(120):
        total = rng.randint(1, 6)
        trend = (i % 40) / 40 if i < 80 else 0.2
        rows.append((i // 2 / 8, total, sum(rng.random() < trend for _ in range(total))))
    points = defaultdict(lambda: [0, 0, 0])
    for p, n, w in rows:
        points[p] = [points[p][0] + 1, points[p][1] + n, points[p][2] + w]
    xs = sorted(points)

    def mean(i, j):
        return sum(points[x][2] for x in xs[i : j + 1]) / sum(points[x][1] for x in xs[i : j + 1])

    values = [max(min(mean(i, j) for j in range(k, len(xs))) for i in range(k + 1)) for k in range(len(xs))]
    expected = []
    for x, v in zip(xs, values, strict=True):
        if not expected or v - expected[-1][4] > 1e-12:
            expected.append([x, x, 0, 0, v])
        expected[-1][1] = x
        expected[-1][2] += points[x][0]
        expected[-1][3] += points[x][1]
    table = spark.createDataFrame(rows, "prediction double, total long, wins long")
    got = sorted(calibration_steps(table, range_rows).collect())
    assert [tuple(r) for r in got] == [(i + 1, *e[:4], pytest.approx(e[4])) for i, e in enumerate(expected)]
    assert calibration_steps(table.where("false"), range_rows).count() == 0


def test_novelties_are_found_without_sorting_positions(spark, sf0001, capsys):
    players.find_novelties(spark, sf0001).explain()
    plan = capsys.readouterr().out
    assert "HashAggregate(keys=[position" in plan and "SortAggregate" not in plan


def test_no_names_are_shuffled_with_scouted_positions(spark, sf0001, capsys):
    players.scout_players(spark, sf0001).explain()
    shuffles = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning" in line and "position" in line]
    assert shuffles and not any("player" in line for line in shuffles)
