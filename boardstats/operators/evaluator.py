"""Position evaluator jobs: load and save weights, score and measure error.

Weights are a fixed-size model (two input_dim x H embedding tables and a
small MLP); their size does not grow with the data. They are checked against
`MAX_MODEL_BYTES` before being collected and broadcast once per job; each
task then scores whole Arrow batches with NumPy.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boardstats.functions.fen import is_valid_fen, with_halfkp
from boardstats.operators import evaluator_kernels as K

MAX_MODEL_BYTES = 1 << 30


def halfkp_features(df: DataFrame) -> DataFrame:
    """Adds white_indices and black_indices to rows whose position is valid FEN."""
    return with_halfkp(df.where(is_valid_fen(F.col("position"))))


def trainable_rows(features: DataFrame) -> DataFrame:
    return features.where((F.size("white_indices") > 0) & (F.size("black_indices") > 0))


def parse_result_text(text: Column) -> Column:
    """A label as CSV text to double: trimmed decimal, 'nan' (any case) to NaN, else null."""
    t = F.regexp_replace(text, r"^\s+|\s+$", "")
    decimal = r"^[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?$"
    return (
        F.when(F.lower(t) == "nan", F.lit(float("nan")))
        .when(t.rlike(decimal), t.cast("double"))
        .otherwise(F.lit(None).cast("double"))
    )


def load_weights(weights: DataFrame) -> dict[str, np.ndarray]:
    """Collect the stored weights into NumPy arrays, after checking their size."""
    shape = weights.groupBy("tensor").agg(
        F.count(F.lit(1)).alias("rows"), F.max("row").alias("max_row"), F.max(F.size("values")).alias("width")
    ).collect()
    total = sum(int(r["rows"]) * int(r["width"]) * 4 for r in shape)
    if total > MAX_MODEL_BYTES:
        raise ValueError(f"evaluator weights are {total} bytes, above the {MAX_MODEL_BYTES}-byte broadcast limit")
    dims = {r["tensor"]: (int(r["max_row"]) + 1, int(r["width"])) for r in shape}
    missing = [t for t in K.TENSORS if t not in dims]
    if missing:
        raise ValueError(f"weights lack tensors {missing}")
    model = {name: np.zeros(dims[name], dtype=np.float32) for name in K.TENSORS}
    # Fetch in row ranges so neither JVM nor Python holds the whole table twice.
    step = 8192
    for name in K.TENSORS:
        for lo in range(0, dims[name][0], step):
            part = weights.where(
                (F.col("tensor") == name) & (F.col("row") >= lo) & (F.col("row") < lo + step)
            ).select("row", "values").toArrow()
            rows = np.asarray(part.column("row").to_numpy(), dtype=np.int64)
            values = part.column("values").combine_chunks()
            if len(rows):
                flat = np.asarray(values.flatten().to_numpy(zero_copy_only=False), dtype=np.float32)
                model[name][rows] = flat.reshape(len(rows), dims[name][1])
    for bias in ("mlp.0.bias", "mlp.2.bias", "mlp.4.bias"):
        model[bias] = model[bias].reshape(-1)
    return model


def score(
    spark: SparkSession, features: DataFrame, model: dict[str, np.ndarray], keep: tuple[str, ...] = ("example_id",)
) -> DataFrame:
    """`keep` columns plus `prediction` for every feature row, scored with one broadcast model.

    Passing the columns a caller needs through the scoring task avoids
    joining predictions back to their rows. Rows without feature lists are
    scored by their `position`, which must be one that a replay has written.
    """
    from boardstats.session import ship_helpers

    ship_helpers()
    bc = spark.sparkContext.broadcast(K.for_scoring(model))
    keep = list(keep)
    inputs = ["white_indices", "black_indices"] if "white_indices" in features.columns else ["position"]
    source = features.select(*keep, *inputs)
    schema = T.StructType([source.schema[c] for c in keep] + [T.StructField("prediction", T.DoubleType())])
    return source.mapInArrow(lambda it: K.score_batches(it, bc, keep), schema)


def error_metrics(
    spark: SparkSession, labelled: DataFrame, model: dict[str, np.ndarray], keys: tuple[str, ...] = ("split",)
) -> DataFrame:
    """n, bad_rows, mse and mae per key; good rows have a valid position and finite result.

    Valid rows are scored with their key and label passed through; invalid
    rows are only counted. The two per-key aggregates are then joined, so no
    row-level join is needed.
    """
    valid = is_valid_fen(F.col("position"))
    scored = score(spark, with_halfkp(labelled.where(valid)), model, keep=(*keys, "result"))
    finite = F.col("result").isNotNull() & ~F.isnan("result")
    err = F.when(finite, F.col("prediction") - F.col("result"))
    scored_agg = scored.groupBy(*keys).agg(
        F.count(err).alias("n"),
        F.count_if(~finite).alias("bad_scored"),
        F.sum(err * err).alias("sse"),
        F.sum(F.abs(err)).alias("sae"),
    )
    invalid_agg = labelled.where(~valid).groupBy(*keys).agg(F.count(F.lit(1)).alias("bad_invalid"))
    if keys:
        both = scored_agg.join(invalid_agg, list(keys), "full")
    else:
        both = scored_agg.crossJoin(invalid_agg)
    n = F.coalesce(F.col("n"), F.lit(0))
    return both.select(
        *keys,
        n.alias("n"),
        (F.coalesce(F.col("bad_scored"), F.lit(0)) + F.coalesce(F.col("bad_invalid"), F.lit(0))).alias("bad_rows"),
        F.when(n > 0, F.col("sse") / n).alias("mse"),
        F.when(n > 0, F.col("sae") / n).alias("mae"),
    )


def fit_output(spark: SparkSession, examples: DataFrame, model: dict[str, np.ndarray]) -> None:
    """Scale and shift the last layer to the least squared error on `examples`.

    The error then never exceeds the targets' variance, however few steps the
    training had. One aggregate over the predictions gives both numbers.
    """
    p, t = F.col("prediction"), F.col("target").cast("double")
    m = score(spark, examples, model, keep=("target",)).agg(
        F.covar_pop(p, t).alias("cov"), F.var_pop(p).alias("var"), F.avg(p).alias("p"), F.avg(t).alias("t")
    ).first()
    slope = m["cov"] / m["var"] if m["var"] else 0.0
    model["mlp.4.weight"] *= np.float32(slope)
    model["mlp.4.bias"][:] = slope * (model["mlp.4.bias"] - m["p"]) + m["t"]


WEIGHTS_SCHEMA = T.StructType(
    [
        T.StructField("tensor", T.StringType()),
        T.StructField("row", T.IntegerType()),
        T.StructField("values", T.ArrayType(T.FloatType())),
    ]
)


def _weight_rows(batches, model_bc):
    model = model_bc.value
    for batch in batches:
        names = batch.column("tensor").to_pylist()
        rows = batch.column("row").to_numpy()
        vals = []
        for name, r in zip(names, rows):
            arr = model[name]
            vals.append(arr if arr.ndim == 1 else arr[int(r)])
        flat = np.concatenate(vals).astype(np.float32) if vals else np.zeros(0, np.float32)
        offsets = np.concatenate([[0], np.cumsum([len(v) for v in vals])]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column("tensor"), batch.column("row"), pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))],
            names=["tensor", "row", "values"],
        )


def save_weights(spark: SparkSession, model: dict[str, np.ndarray], path: str) -> None:
    """Write the model as a (tensor, row, values) Parquet table, overwriting.

    The model is broadcast and the rows are cut out of it by tasks, so the
    driver never builds the table itself.
    """
    from boardstats.session import ship_helpers

    ship_helpers()
    bc = spark.sparkContext.broadcast(model)
    counts = [(name, model[name].shape[0] if model[name].ndim == 2 else 1) for name in K.TENSORS]
    index = spark.createDataFrame(counts, "tensor string, n int").select(
        "tensor", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("row")
    )
    parts = max(1, sum(n for _, n in counts) // 8192)
    rows = index.repartition(parts).mapInArrow(lambda it: _weight_rows(it, bc), WEIGHTS_SCHEMA)
    rows.write.mode("overwrite").parquet(path)
    bc.unpersist()
