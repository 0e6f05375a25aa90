"""Calibration: the non-decreasing step function that fits observed outcomes best."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardstats.operators.running import running_total
from boardstats.session import ship_helpers, stored

STEPS = "from_prediction double, to_prediction double, positions long, occurrences long, wins long"
RANGE_ROWS = 1 << 20


def _pooled(part: pd.DataFrame) -> pd.DataFrame:
    """Join neighbouring steps of one range until their means rise strictly; means are compared as whole fractions."""
    kept: list[list] = []
    columns = [part[c].tolist() for c in ("from_prediction", "to_prediction", "positions", "occurrences", "wins")]
    for step in sorted(zip(*columns, strict=True)):
        low, high, positions, n, wins = step
        while kept and kept[-1][4] * n >= wins * kept[-1][3]:
            before = kept.pop()
            low, positions, n, wins = before[0], before[2] + positions, before[3] + n, before[4] + wins
        kept.append([low, high, positions, n, wins])
    return pd.DataFrame(kept, columns=["from_prediction", "to_prediction", "positions", "occurrences", "wins"])


def calibration_steps(scored: DataFrame, range_rows: int = RANGE_ROWS) -> DataFrame:
    """The steps of the best non-decreasing fit of outcomes to predictions.

    `scored` has prediction, total and wins (the whole-number sum of outcomes).
    Returns step, from_prediction, to_prediction, positions, occurrences and
    value, one row per distinct value.

    Neighbours whose means don't rise have one value in the best fit, in
    whatever order they are joined. So ranges of `range_rows` steps are pooled
    by a task each; then ranges that begin half a range earlier take in the
    old borders, until neither kind finds anything to join.
    """
    ship_helpers()
    steps = scored.where("prediction is not null and total > 0 and wins is not null").groupBy("prediction").agg(
        F.count("*").alias("positions"), F.sum("total").alias("occurrences"), F.sum("wins").alias("wins")
    )
    steps = steps.select(F.col("prediction").alias("from_prediction"), F.col("prediction").alias("to_prediction"), "positions", "occurrences", "wins")
    steps, quiet, shift = stored(steps, "steps"), 0, 0
    before = steps.count()
    while quiet < 2:
        single = before + shift <= range_rows
        placed = running_total(steps, ["from_prediction"], F.lit(1), "_place")
        of_range = F.floor((F.col("_place") + shift) / range_rows).alias("_range")
        steps = stored(placed.groupBy(of_range).applyInPandas(_pooled, STEPS), "steps")
        now = steps.count()
        if single:
            break
        quiet, before, shift = (quiet + 1 if now == before else 0), now, range_rows // 2 - shift
    value = (F.col("wins") / F.col("occurrences")).alias("value")
    numbered = running_total(steps, ["from_prediction"], F.lit(1), "_place")
    return numbered.select((F.col("_place") + 1).cast("int").alias("step"), "from_prediction", "to_prediction", "positions", "occurrences", value)
