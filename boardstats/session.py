"""Session helpers: shared work folders and shipping Python helpers to executors."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_SHIPPED = False


def ship_helpers() -> None:
    """Pickle the per-row helper modules by value, so executors need no install.

    Only the modules whose functions run inside Python tasks are shipped this
    way; everything else stays on the JVM side.
    """
    global _SHIPPED
    if _SHIPPED:
        return
    from pyspark import cloudpickle

    import boardstats.functions.board as board
    import boardstats.functions.boards as boards
    import boardstats.functions.movetext as movetext
    import boardstats.operators.evaluator as evaluator
    import boardstats.operators.evaluator_kernels as kernels
    import boardstats.operators.heavy_hitters as heavy
    import boardstats.operators.isotonic as isotonic
    import boardstats.operators.replay as replay
    import boardstats.plans.training as training

    for module in (board, boards, movetext, replay, kernels, evaluator, heavy, isotonic, training):
        cloudpickle.register_pickle_by_value(module)
    _SHIPPED = True


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder this library may write scratch tables under.

    It is the session's `spark.checkpoint.dir`; when that is unset, the SQL
    warehouse folder is used instead, unless it lies on the driver's own disk
    while executors run elsewhere.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = root.get() if root.isDefined() else None
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        on_this_machine = spark.sparkContext.master.startswith("local")
        if not on_this_machine and (root.startswith("file:") or "://" not in root):
            raise ValueError(f"executors cannot share {root}; set spark.checkpoint.dir to a folder they all reach")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder path (not yet created) for one run of a job."""
    return f"{shared_root(spark)}/boardstats-{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the shared work folder and read it back, which cuts its lineage.

    The files survive the loss of any executor, and later steps read the same
    rows however often a task is repeated.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make `DataFrame.checkpoint()` usable, using the shared folder."""
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    path = f"{shared_root(spark)}/boardstats-checkpoints"
    spark.sparkContext.setCheckpointDir(path)
    return path


def task_partitions(spark: SparkSession) -> int:
    """Partition count for CPU-heavy stages: the shuffle setting, at least one per core.

    Adaptive execution coalesces shuffle partitions by bytes, which would put
    a whole month of (small) PGN rows into a few tasks before the replay; an
    explicit `repartition(n, key)` is kept at n.
    """
    try:
        configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    except ValueError:  # a non-numeric setting such as "auto"
        configured = 0
    return max(configured, spark.sparkContext.defaultParallelism)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, asked of the Hadoop file system that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def publish_text(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small text file in one step, so that readers see all of it or nothing; False when it is there already."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    temporary = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target.getParent(), f".{uuid.uuid4().hex}.tmp")
    out = files.create(temporary)
    out.write(bytearray(text.encode()))
    out.close()
    if not files.exists(target) and files.rename(temporary, target):
        return True
    files.delete(temporary, False)
    return False


def read_text(spark: SparkSession, path: str) -> str:
    source = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    stream = source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(source)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def newest_number(spark: SparkSession, prefix: str) -> int:
    """The largest N for which a file `prefix`N exists, or -1."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{prefix}*")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    start = len(prefix.rsplit("/", 1)[-1])
    return max((int(f.getPath().getName()[start:]) for f in found or []), default=-1)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller itself has made in this run."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def has_files(spark: SparkSession, pattern: str) -> bool:
    """Whether any file matches a Hadoop glob pattern."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(hpath)
    return found is not None and len(found) > 0
