"""Training rounds: how examples are dealt to workers, and one worker's part."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

from boardstats.operators import evaluator_kernels as K
from boardstats.plans import training as T


def test_saved_rows_are_not_made_again(monkeypatch):
    """Made-up examples; a later round starts from the saved rows alone, read a few at a time."""
    rng = np.random.default_rng(1)
    lists = [pa.array(list(rng.integers(0, 300, (40, 9)).astype(np.int32)), pa.list_(pa.int32())) for _ in range(2)]
    examples = pa.table({"example_id": range(40), "white_indices": lists[0], "black_indices": lists[1],
                         "target": pa.array(rng.random(40), pa.float32()), "worker": pa.array([0] * 40, pa.int32())})
    nothing = pa.table({f: pa.array([], t) for f, t in T._CHANGED_TYPES})
    first = T._train_share(examples, nothing, 4, 7, 0, 8, 1e-3)
    state = first.filter(pc.not_equal(first.column("tensor"), "loss"))
    monkeypatch.setattr(K, "initial_rows", None)
    whole = T._train_share(examples, state, 4, 7, 1, 8, 1e-3)
    monkeypatch.setattr(T, "ROWS_AT_ONCE", 7)
    assert T._train_share(examples, state.take(rng.permutation(len(state))), 4, 7, 1, 8, 1e-3).equals(whole)
    assert whole.column("steps").to_pylist() != first.column("steps").to_pylist()


def test_every_worker_trains_in_a_task_of_its_own(spark):
    workers = 15
    dealt = spark.range(workers).select(F.col("id").cast("int").alias("worker"))
    tasks = T.by_worker(dealt, workers).select("worker", F.spark_partition_id().alias("task")).collect()
    assert sorted(r.task for r in tasks) == list(range(workers))


def test_rows_named_twice_count_twice():
    rows, uses = K.used_rows([np.array([7, 3, 7]), np.array([], np.int64), np.array([3])])
    assert rows.tolist() == [3, 7]
    assert uses.tolist() == [[1, 0, 1], [2, 0, 0]]
