"""Evaluator training in synchronised rounds over a stored table of parameters.

One table holds the whole state of a run, keyed by tensor and row: weights,
both moments of the Adam optimizer, its step counts, and the losses so far. In
a round every worker gets its share of the examples and only the rows that they
use, runs mini-batches, and hands the changed rows back; Spark averages them by
tensor and row into the next table. Embedding rows that no example has used yet
are not stored, as their first values follow from the seed. Nothing of the data
or the state passes through the driver.
"""

from __future__ import annotations

import json
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boardstats.operators import evaluator_kernels as K
from boardstats.session import newest_number, publish_text, read_text, remove_folder, ship_helpers

STATE = "tensor string, row int, values array<float>, m array<float>, v array<float>, steps int"
CHANGED = f"{STATE}, worker int, examples int"
LEAST_WORKERS = 4
EXAMPLES_PER_WORKER = 100_000
_ARRAYS = ("values", "m", "v")
ROWS_AT_ONCE = 2048


def _table(name: str, rows: np.ndarray, arrays: list[np.ndarray], steps: np.ndarray, **extra: int) -> pa.Table:
    """Rows of one tensor in the layout of the state table."""
    count, width = arrays[0].shape
    edges = pa.array(np.arange(0, count * width + 1, width), pa.int32())
    lists = [pa.ListArray.from_arrays(edges, pa.array(np.ascontiguousarray(a, np.float32).ravel())) for a in arrays]
    more = {k: pa.array(np.full(count, v, np.int32)) for k, v in extra.items()}
    return pa.table({"tensor": [name] * count, "row": pa.array(rows, pa.int32()), **dict(zip(_ARRAYS, lists, strict=True)), "steps": pa.array(steps, pa.int32()), **more})


def _matrix(table: pa.Table, column: str) -> np.ndarray:
    return table.column(column).combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)


def _train_share(examples: pa.Table, state: pa.Table, hidden: int, seed: int, turn: int, batch_size: int, lr: float) -> pa.Table:
    """One worker's part of round `turn`: all rows that its examples use, after its mini-batches."""
    if not examples.num_rows:
        return pa.table({f: pa.array([], t) for f, t in _CHANGED_TYPES})
    examples = examples.sort_by("example_id")
    worker, count = examples.column("worker")[0].as_py(), examples.num_rows
    rows, lists = {name: np.arange(n) for name, (n, _) in K.shapes(hidden).items() if name not in K.EMBEDDINGS}, {}
    for name, column in zip(K.EMBEDDINGS, ("white_indices", "black_indices"), strict=True):
        indices = examples.column(column).combine_chunks()
        rows[name], places = np.unique(indices.flatten().to_numpy(), return_inverse=True)
        lists[name] = np.split(places, np.cumsum(indices.value_lengths().to_numpy())[:-1])
    model = {name: np.empty((len(rows[name]), width), np.float32) for name, (_, width) in K.shapes(hidden).items()}
    opt, known = K.Adam(model, lr=lr), {name: np.zeros(len(rows[name]), bool) for name in K.TENSORS}
    for block in state.to_batches(max_chunksize=ROWS_AT_ONCE):  # copies of a few rows at a time
        for name in pc.unique(block.column("tensor")).to_pylist():
            held = pa.Table.from_batches([block.filter(pc.equal(block.column("tensor"), name))])
            at, steps = np.searchsorted(rows[name], held.column("row").to_numpy()), held.column("steps").to_numpy()
            for target, column in zip((model, opt.m, opt.v), _ARRAYS, strict=True):
                target[name][at] = _matrix(held, column)
            opt.t[name][at if name in K.EMBEDDINGS else 0] = steps if name in K.EMBEDDINGS else steps[0]
            known[name][at] = True
    for name in K.TENSORS:
        new = np.flatnonzero(~known[name])
        for at in (new[i : i + ROWS_AT_ONCE] for i in range(0, len(new), ROWS_AT_ONCE)):
            model[name][at] = K.initial_rows(name, rows[name][at], hidden, seed)
    flat = {name: model[name][0] if name.endswith("bias") else model[name] for name in K.TENSORS}  # views: changes reach `model`
    for moments in (opt.m, opt.v):
        moments.update({name: moments[name][0] for name in K.TENSORS if name.endswith("bias")})
    order = np.random.default_rng([seed, turn, worker]).permutation(count)
    loss = K.train_pass(flat, opt, *lists.values(), examples.column("target").to_numpy(), order, batch_size)
    parts = []
    for name in K.TENSORS:
        arrays = [x[name].reshape(model[name].shape) for x in (model, opt.m, opt.v)]
        steps = opt.t[name] if name in K.EMBEDDINGS else np.full(len(rows[name]), opt.t[name][0])
        parts.append(_table(name, rows[name], arrays, steps, worker=worker, examples=count))
    parts.append(_table("loss", np.array([turn]), [np.array([[x]]) for x in (loss / count, 0, 0)], np.zeros(1), worker=worker, examples=count))
    return pa.concat_tables(parts)


_CHANGED_TYPES = [
    ("tensor", pa.string()), ("row", pa.int32()), *((a, pa.list_(pa.float32())) for a in _ARRAYS),
    ("steps", pa.int32()), ("worker", pa.int32()), ("examples", pa.int32()),
]


def _merge_block(state: pa.Table, changed: pa.Table) -> pa.Table:
    """Some rows of one tensor after a round: those that workers changed are averaged by their numbers of examples."""
    columns = ["tensor", "row", *_ARRAYS, "steps"]
    if not changed.num_rows:
        return state.select(columns)
    changed = changed.sort_by([("row", "ascending"), ("worker", "ascending")])
    rows, first = np.unique(changed.column("row").to_numpy(), return_index=True)
    weight = changed.column("examples").to_numpy().astype(np.float64)[:, None]
    total = np.add.reduceat(weight, first)
    means = [np.add.reduceat(_matrix(changed, a) * weight, first) / total for a in _ARRAYS]
    new = _table(changed.column("tensor")[0].as_py(), rows, means, np.maximum.reduceat(changed.column("steps").to_numpy(), first))
    if not state.num_rows:
        return new
    same = state.filter(pc.invert(pc.is_in(state.column("row"), pa.array(rows, pa.int32())))).select(columns)
    return pa.concat_tables([same.cast(new.schema), new])


def by_worker(df: DataFrame, workers: int) -> DataFrame:
    """One partition for each worker; hashing their numbers would put several into one task."""
    return df.repartitionById(workers, F.col("worker"))


def _round(examples: DataFrame, state: DataFrame, workers: int, hidden: int, seed: int, turn: int, batch_size: int, lr: float) -> DataFrame:
    """The state table after one more round over `examples`."""

    def rows_of(tensor: str, indices: str) -> Column:
        return F.transform(indices, lambda r: F.struct(F.lit(tensor).alias("tensor"), r.cast("int").alias("row")))

    pairs = map(rows_of, K.EMBEDDINGS, ("white_indices", "black_indices"))
    used = examples.select(F.col("worker").alias("worker"), F.inline(F.concat(*pairs))).distinct()
    # The layers after the embeddings have a fixed, small size and go to every worker.
    layers = state.where(F.col("tensor").startswith("mlp.")).withColumn("worker", F.explode(F.sequence(F.lit(0), F.lit(workers - 1))))
    needed = used.join(state, ["tensor", "row"]).unionByName(layers)
    shares, needed = (by_worker(df, workers).groupBy("worker") for df in (examples, needed))
    changed = shares.cogroup(needed).applyInArrow(lambda e, s: _train_share(e, s, hidden, seed, turn, batch_size, lr), CHANGED)
    block = F.floor(F.col("row") / max(1, (1 << 22) // (workers * hidden))).alias("block")  # bounds what one group can hold
    old, new = (df.select("*", block).groupBy("tensor", "block") for df in (state, changed))
    return old.cogroup(new).applyInArrow(_merge_block, STATE)


def train(
    spark: SparkSession, examples: DataFrame, state_dir: str, hidden: int = 256, epochs: int = 5, batch_size: int = 32,
    lr: float = 1e-3, seed: int = 0, workers: int | None = None, rounds: int = 4,
) -> tuple[DataFrame, list[tuple[int, int, float]]]:
    """Train up to `epochs`, from the last finished round in `state_dir` when there is one.

    `examples` has example_id, white_indices, black_indices and target. They are
    dealt once to workers and to `rounds` parts, and stored; an epoch visits the
    parts in an order of its own. The number of workers follows from the number
    of examples, not from the cluster, so the same seed and settings give the
    same weights everywhere, stopped and resumed or not. Returns the weights
    (tensor, row, values), stored under `state_dir`, and (epoch, examples, loss)
    for each epoch.
    """
    ship_helpers()
    settings = {"hidden": hidden, "batch_size": batch_size, "lr": lr, "seed": seed, "rounds": rounds}
    place = F.xxhash64("example_id", F.lit(seed))
    done = newest_number(spark, f"{state_dir}/finished-")
    if done < 0:
        dealt = examples.withColumn("part", F.pmod(place, F.lit(rounds)).cast("int"))
        dealt.write.mode("overwrite").partitionBy("part").parquet(f"{state_dir}/examples")
        total = spark.read.schema(dealt.schema).parquet(f"{state_dir}/examples").count()
        if not total:
            raise ValueError("no training examples")
        settings["workers"] = workers or max(LEAST_WORKERS, math.ceil(total / EXAMPLES_PER_WORKER))
        spark.createDataFrame([], STATE).write.mode("overwrite").parquet(f"{state_dir}/round-0")
        publish_text(spark, f"{state_dir}/finished-0", json.dumps(settings))
        done = 0
    saved = json.loads(read_text(spark, f"{state_dir}/finished-{done}"))
    if {k: saved[k] for k in settings if k != "workers"} != {k: v for k, v in settings.items() if k != "workers"} or workers not in (None, saved["workers"]):
        raise ValueError(f"the saved run used {saved}, not {settings}")
    share = F.pmod(F.shiftright(place, 32), F.lit(saved["workers"])).cast("int")
    stored = spark.read.parquet(f"{state_dir}/examples").withColumn("worker", share)
    sizes = {r["part"]: r["count"] for r in stored.groupBy("part").count().collect()}
    parts = [np.random.default_rng([seed, e]).permutation(rounds).tolist() for e in range(epochs)]
    first = done
    for turn in range(done, epochs * rounds):
        state = spark.read.schema(STATE).parquet(f"{state_dir}/round-{turn}")
        dealt = stored.where(F.col("part") == parts[turn // rounds][turn % rounds])
        _round(dealt, state, saved["workers"], hidden, seed, turn, batch_size, lr).write.mode("overwrite").parquet(f"{state_dir}/round-{turn + 1}")
        publish_text(spark, f"{state_dir}/finished-{turn + 1}", json.dumps(saved))
        if turn > first:
            remove_folder(spark, f"{state_dir}/round-{turn}")
    last = max(done, epochs * rounds)
    state = spark.read.schema(STATE).parquet(f"{state_dir}/round-{last}")
    means = {r["row"]: float(r["values"][0]) for r in state.where("tensor = 'loss'").collect()}  # one row a round
    total = sum(sizes.values())
    losses = [
        (e + 1, total, sum(means.get(e * rounds + k, 0.0) * sizes.get(p, 0) for k, p in enumerate(parts[e])) / total) for e in range(epochs)
    ]
    path = f"{state_dir}/weights-{last}"
    all_weights(spark, state, hidden, seed).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path), losses


def all_weights(spark: SparkSession, state: DataFrame, hidden: int, seed: int) -> DataFrame:
    """Every row of every tensor: as trained, or as it was before when no example has used it."""
    sizes = spark.createDataFrame([(t, n) for t, (n, _) in K.shapes(hidden).items()], "tensor string, n int")
    index = sizes.select("tensor", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("row")).repartition(16, "tensor", "row")

    def fill(batches):
        for batch in batches:
            names, rows, values = (batch.column(c) for c in ("tensor", "row", "values"))
            values, missing = values.to_pylist(), np.flatnonzero(values.is_null().to_numpy(zero_copy_only=False))
            for i in missing.tolist():
                values[i] = K.initial_rows(names[i].as_py(), [rows[i].as_py()], hidden, seed)[0]
            yield pa.RecordBatch.from_arrays([names, rows, pa.array(values, pa.list_(pa.float32()))], ["tensor", "row", "values"])

    known = state.select("tensor", "row", "values")
    return index.join(known, ["tensor", "row"], "left").mapInArrow(fill, "tensor string, row int, values array<float>")
