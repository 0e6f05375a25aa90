"""Book solving, game search, reviews and work lists against plain-Python versions."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from boardstats.functions.fen import with_halfkp
from boardstats.functions.movetext import replay_pgn
from boardstats.operators import evaluator as E
from boardstats.operators import evaluator_kernels as K
from boardstats.plans import jobs


def test_positions_score_like_their_features(spark):
    """Made-up small model; the last positions lack pieces besides kings, or have no king on one side."""
    rng = np.random.default_rng(3)
    model = {name: rng.standard_normal(shape).astype(np.float32) for name, shape in K.shapes(8).items()}
    model = {name: w[0] if name.endswith("bias") else w for name, w in model.items()}
    fens = replay_pgn("1. e4 d5 2. exd5 Qxd5 3. Nc3 Qa5 4. b4 Qxb4 *")[0] + ["8/8/4k3/8/8/3K4/8/8 w - - 0 1", "8/8/4k3/8/8/3P4/8/8 w - - 0 1"]
    rows = spark.createDataFrame([(i, fen) for i, fen in enumerate(fens)], "example_id int, position string").coalesce(1)
    got, want = ({r.example_id: r.prediction for r in E.score(spark, df, model).collect()} for df in (rows, with_halfkp(rows)))
    assert got == pytest.approx(want, rel=1e-12) and len(got) == len(fens)
    features = with_halfkp(rows).collect()
    x = [np.concatenate([model[t][ix].astype(float).sum(axis=0) for t, ix in zip(K.EMBEDDINGS, (r.white_indices, r.black_indices))]) for r in features]
    h = np.maximum(np.array(x) @ model["mlp.0.weight"].T + model["mlp.0.bias"], 0)
    h = np.maximum(h @ model["mlp.2.weight"].T + model["mlp.2.bias"], 0) @ model["mlp.4.weight"].T + model["mlp.4.bias"]
    assert want == pytest.approx({r.example_id: v for r, v in zip(features, h[:, 0])}, rel=1e-9)


def test_games_are_shuffled_once_before_their_moves_are_counted(spark, sf0001, capsys):
    jobs.opening_book(spark, sf0001).explain()
    assert capsys.readouterr().out.count("REPARTITION_BY_NUM") == 1
