"""Ready-to-run jobs over a folder of landed tables.

Each function takes a SparkSession and the folder holding the landed tables
(roster_pages, archive_fetches, archive_entries, stats_batches,
labelled_positions, evaluator_weights as Parquet) and returns a DataFrame.
Jobs that store results write them under a fresh folder beneath the
session's shared work location (`spark.checkpoint.dir`) and return what they
read back, so the returned rows are the stored rows.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from boardstats.functions.fen import is_valid_fen, position_key
from boardstats.functions.tags import outcome
from boardstats.operators import evaluator as E
from boardstats.operators import games as G
from boardstats.operators import stats as S
from boardstats.operators.heavy_hitters import heavy_hitters
from boardstats.operators.replay import positions_of, rejects_of, replay, spelled, transitions_of
from boardstats.plans import monthly as M
from boardstats.plans import training as T
from boardstats.session import ensure_checkpoint_dir, new_work_dir
from boardstats.sources import archives as A
from boardstats.sources import files as io
from boardstats.sources.snapshots import fold_months, read_merged, read_months

log = logging.getLogger(__name__)

# Months the earlier statistics batches are merged over by default.
MERGE_FIRST = (2024, 1)
MERGE_LAST = (2024, 8)
FOLD_MONTH = (2024, 9)
# The month the single-month jobs run on by default.
DEFAULT_MONTH = (2025, 3)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return A.read_table(spark, root, name)


# --------------------------------------------------------------- roster and archives


def titled_players(spark: SparkSession, root: str, titles: Iterable[str] | None = None) -> DataFrame:
    return A.titled_players(_table(spark, root, "roster_pages"), titles)


def collect_titled_players(spark: SparkSession, root: str, titles: Iterable[str] | None = ("GM",)) -> DataFrame:
    path = f"{new_work_dir(spark, 'roster')}/roster"
    M.collect_titled_players(spark, root, path, titles)
    return spark.read.schema("username string, zero_a int, zero_b int").options(
        multiLine="true", quote='"', escape='"'
    ).csv(path)


def roster_csv(spark: SparkSession, root: str) -> DataFrame:
    names = A.titled_players(_table(spark, root, "roster_pages"), A.TITLES).select(
        "username", F.lit(0).alias("zero_a"), F.lit(0).alias("zero_b")
    )
    path = f"{new_work_dir(spark, 'roster')}/roster"
    io.write_roster_csv(names, path)
    return io.read_roster_csv(spark, path)


def archive_games(
    spark: SparkSession, root: str, year: int = DEFAULT_MONTH[0], month: int = DEFAULT_MONTH[1],
    titles: Iterable[str] | None = ("GM",), counts: Observation | None = None,
) -> DataFrame:
    """Game objects of a month's archives. `counts` gets `bad_records`, known once the rows were read."""
    entries = A.archive_games(spark, root, year, month, titles)
    if counts is not None:
        entries = entries.observe(counts, F.count_if(~F.col("is_object")).alias("bad_records"))
    return A.archive_games_columns(entries)


def rated_games(spark: SparkSession, root: str) -> DataFrame:
    return A.rated_games(spark, root)


def collect_month_games(
    spark: SparkSession, root: str, year: int = DEFAULT_MONTH[0], month: int = DEFAULT_MONTH[1],
    titles: Iterable[str] | None = ("GM",),
) -> DataFrame:
    work = new_work_dir(spark, "month-games")
    M.collect_titled_players(spark, root, f"{work}/roster", titles)
    M.collect_month_games(spark, root, year, month, f"{work}/roster", f"{work}/games")
    return io.read_games_csv(spark, f"{work}/games")


def games_csv(spark: SparkSession, root: str) -> DataFrame:
    path = f"{new_work_dir(spark, 'games')}/games"
    io.write_games_csv(A.rated_games(spark, root), path)
    return io.read_games_csv(spark, path)


def quarantine_bad_archives(spark: SparkSession, root: str) -> DataFrame:
    bad = G.quarantine(A.parsed_entries(spark, root), A.archive_bodies(spark, root))
    path = f"{new_work_dir(spark, 'quarantine')}/quarantine"
    bad.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def duplicate_games(spark: SparkSession, root: str) -> DataFrame:
    return G.duplicate_games(A.rated_entries(spark, root))


def fetch_health(spark: SparkSession, root: str) -> DataFrame:
    entries = _table(spark, root, "archive_entries")
    return G.fetch_health(A.archive_bodies(spark, root), entries)


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return G.late_arrivals(A.rated_entries(spark, root), A.fetches(spark, root))


def roster_title_changes(spark: SparkSession, root: str) -> DataFrame:
    pages = _table(spark, root, "roster_pages")
    listed = A.titled_players(pages, A.TITLES).join(pages.select("page_id", "fetched_at"), "page_id")
    return G.roster_title_changes(listed)


def player_game_counts(spark: SparkSession, root: str) -> DataFrame:
    return G.player_game_counts(A.rated_entries(spark, root))


def outcome_by_month(spark: SparkSession, root: str) -> DataFrame:
    return G.outcome_by_month(A.rated_entries(spark, root))


def approx_distinct_games(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog estimates of distinct uuids per month and overall, without a uuid shuffle.

    Each month's sketch (lgConfigK 16, about 0.4% standard error) is built
    with partial aggregation; the overall estimate unions the month sketches,
    so the data is read once.
    """
    rated = A.landed_rated_ids(spark, root)
    sketches = rated.groupBy("year", "month").agg(F.hll_sketch_agg("uuid", 16).alias("s"))
    per_month = sketches.select("year", "month", F.hll_sketch_estimate("s").cast("double").alias("estimate"))
    overall = sketches.agg(F.hll_union_agg("s").alias("s")).select(
        F.lit(None).cast("int").alias("year"),
        F.lit(None).cast("int").alias("month"),
        F.hll_sketch_estimate("s").cast("double").alias("estimate"),
    )
    return per_month.unionByName(overall)


# ------------------------------------------------------------------- game tables


def game_outcome(spark: SparkSession, root: str) -> DataFrame:
    return G.game_outcome(A.rated_games(spark, root)).select("fetch_id", "entry_no", "uuid", "result_tag", "result")


def game_headers(spark: SparkSession, root: str) -> DataFrame:
    return G.game_headers(A.rated_games(spark, root)).select(
        "fetch_id", "entry_no", "uuid", "white", "black", "result", "white_elo", "black_elo", "rating"
    )


def dedup_games(
    spark: SparkSession, root: str, year: int = DEFAULT_MONTH[0], month: int = DEFAULT_MONTH[1],
    titles: Iterable[str] | None = ("GM",),
) -> DataFrame:
    return G.dedup_games(collect_month_games(spark, root, year, month, titles))


def player_results(spark: SparkSession, root: str) -> DataFrame:
    """Per-player results over one copy of each game that has a non-empty PGN."""
    with_pgn = A.rated_games(spark, root).where(F.col("pgn") != "")
    return G.player_results(G.first_copy_per_uuid(with_pgn))


# ---------------------------------------------------------------------- replay


def _replayed_rated(spark: SparkSession, root: str, clocks: bool = False) -> DataFrame:
    games = A.rated_games(spark, root).withColumn("result", outcome(F.col("pgn")))
    return replay(games, keep=("fetch_id", "entry_no", "uuid", "result"), clocks=clocks)


def expand_positions(spark: SparkSession, root: str, counts: Observation | None = None) -> DataFrame:
    """Every position of every rated game. `counts` gets the rejected games by reason, known once the rows were read."""
    replayed = _replayed_rated(spark, root, clocks=True)
    if counts is not None:
        replayed = replayed.observe(counts, *[F.count_if(F.col("reason") == reason).alias(reason) for reason in M.REASONS])
    return positions_of(replayed).select(
        "fetch_id", "entry_no", "uuid", "ply", "fen", "position", "result"
    )


def replay_rejects(spark: SparkSession, root: str) -> DataFrame:
    return rejects_of(_replayed_rated(spark, root)).groupBy("reason").agg(F.count(F.lit(1)).alias("games"))


def position_stats(spark: SparkSession, root: str) -> DataFrame:
    return S.position_stats(positions_of(_replayed_rated(spark, root)))


def _first_copies_replayed(spark: SparkSession, root: str, **how: bool) -> DataFrame:
    firsts = G.first_copy_per_uuid(A.landed_rated_games(spark, root)).withColumn("result", outcome(F.col("pgn")))
    return replay(firsts, keep=("result",), **how)


def game_length_distribution(spark: SparkSession, root: str) -> DataFrame:
    replayed = _first_copies_replayed(spark, root)
    return replayed.where(F.col("ply") == 0).groupBy(F.col("plies")).agg(F.count(F.lit(1)).alias("games"))


def position_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Counts of (position, next position) pairs over one copy of each game.

    The replay emits each ply's successor and marks a pair's first occurrence
    in its game, so one aggregate, combined before its shuffle, counts both
    transitions and games. Positions are spelled once for each pair.
    """
    return spelled(S.transition_stats(transitions_of(_first_copies_replayed(spark, root, with_next=True, packed=True))))


def opening_book(spark: SparkSession, root: str, per_position: int = 3) -> DataFrame:
    """The most played continuations of every position, as an engine's opening book.

    Ranks each position's next positions by transitions (ties by next
    position); a position's group holds at most its legal moves, so the
    window partition is small however hot the position is.
    """
    from pyspark.sql import Window

    transitions = position_transitions(spark, root)
    w = Window.partitionBy("position").orderBy(F.col("transitions").desc(), F.col("next_position"))
    ranked = transitions.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= per_position).select(
        "position", "rank", "next_position", "transitions", "games", "score"
    )


def position_stats_by_rating(spark: SparkSession, root: str, width: int = 200) -> DataFrame:
    firsts = G.game_headers(G.first_copy_per_uuid(A.landed_rated_games(spark, root)).where(F.col("pgn") != ""))
    rated = firsts.select(
        "uuid", "pgn", "result", (F.floor(F.col("rating") / width) * width).cast("int").alias("band")
    )
    occ = positions_of(replay(rated, keep=("band", "result")))
    return S.position_stats(occ, keys=("band", "position"))


# --------------------------------------------------------------- monthly statistics


def monthly_position_stats(
    spark: SparkSession, root: str, year: int = DEFAULT_MONTH[0], month: int = DEFAULT_MONTH[1],
    titles: Iterable[str] | None = ("GM",),
) -> DataFrame:
    work = new_work_dir(spark, "monthly")
    stats_path = f"{work}/stats"
    M.monthly_position_stats(spark, root, year, month, stats_path, titles, work_dir=work)
    return read_months(spark, stats_path, (year, month), (year, month))


def _backfilled(spark: SparkSession, root: str, titles: Iterable[str] | None = ("GM",)) -> str:
    work = new_work_dir(spark, "backfill")
    stats_path = f"{work}/stats"
    M.backfill_monthly_stats(spark, root, stats_path, titles=titles, work_dir=work)
    return stats_path


def backfill_monthly_stats(spark: SparkSession, root: str, titles: Iterable[str] | None = ("GM",)) -> DataFrame:
    return read_months(spark, _backfilled(spark, root, titles))


def refresh_month_stats(
    spark: SparkSession, root: str, year: int = DEFAULT_MONTH[0], month: int = DEFAULT_MONTH[1],
    titles: Iterable[str] | None = ("GM",),
) -> DataFrame:
    """Backfill every month, then recompute one month from all current landings."""
    stats_path = _backfilled(spark, root, titles)
    M.refresh_month(spark, root, year, month, stats_path, titles)
    return read_months(spark, stats_path)


def retract_players(
    spark: SparkSession, root: str, players: Iterable[str | None] = ("midnight_zugzwang",), titles: Iterable[str] | None = ("GM",)
) -> DataFrame:
    """Backfill every month, then take all games of some players out of the stored table."""
    stats_path = _backfilled(spark, root, titles)
    M.retract_players(spark, root, stats_path, players, titles)
    return read_months(spark, stats_path)


def stage_counts(
    spark: SparkSession, root: str, year: int = DEFAULT_MONTH[0], month: int = DEFAULT_MONTH[1],
    titles: Iterable[str] | None = ("GM",),
) -> DataFrame:
    """Rows at each stage of a month, as counted while the monthly job wrote them."""
    r = M.monthly_position_stats(spark, root, year, month, f"{new_work_dir(spark, 'stages')}/stats", titles)
    stages = ("players", "games", "unique_games", "occurrences", "positions", "supported", "valid")
    return spark.createDataFrame([(name, getattr(r, name)) for name in stages], "stage string, rows bigint")


# ------------------------------------------------------- earlier statistics batches


def _batches(spark: SparkSession, root: str) -> DataFrame:
    return _table(spark, root, "stats_batches")


def _stored_batches(spark: SparkSession, root: str) -> str:
    """stats_batches written as the partitioned table, then 2024-06 rewritten alone."""
    path = f"{new_work_dir(spark, 'stats-table')}/stats"
    batches = _batches(spark, root).select("batch_id", "position", "total", "result", "year", "month")
    io.write_stats(batches, path)
    io.write_stats(batches.where((F.col("year") == 2024) & (F.col("month") == 6)), path)
    return path


def write_stats(spark: SparkSession, root: str) -> DataFrame:
    path = _stored_batches(spark, root)
    return spark.read.parquet(path).select("batch_id", "year", "month", "position", "total", "result")


def read_stats(
    spark: SparkSession, root: str, first: tuple[int, int] = MERGE_FIRST, last: tuple[int, int] = MERGE_LAST
) -> DataFrame:
    path = _stored_batches(spark, root)
    return io.read_stats(spark, path, first, last).select("batch_id", "year", "month", "position", "total", "result")


def merge_stats(spark: SparkSession, root: str) -> DataFrame:
    return S.merge_stats(_batches(spark, root))


def _merged_months(spark: SparkSession, root: str, first=MERGE_FIRST, last=MERGE_LAST) -> str:
    stats_path = _stored_batches(spark, root)
    merged_path = f"{new_work_dir(spark, 'merged')}/merged"
    io.write_merged(S.merge_stats(io.read_stats(spark, stats_path, first, last)), merged_path)
    return merged_path


def merge_monthly_stats(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(_merged_months(spark, root)).select("position", "total", "result")


def fold_month_into_merged(spark: SparkSession, root: str, month: tuple[int, int] = FOLD_MONTH) -> DataFrame:
    stats_path = _stored_batches(spark, root)
    merged_root = f"{new_work_dir(spark, 'folded')}/merged"
    fold_months(spark, stats_path, merged_root, _month_range(MERGE_FIRST, MERGE_LAST))
    fold_months(spark, stats_path, merged_root, [month])
    fold_months(spark, stats_path, merged_root, [month])  # folding again changes nothing
    return read_merged(spark, merged_root)


def _month_range(first: tuple[int, int], last: tuple[int, int]) -> list[tuple[int, int]]:
    out = []
    y, m = first
    while (y, m) <= last:
        out.append((y, m))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def min_support(spark: SparkSession, root: str, threshold: int = 10) -> DataFrame:
    return S.min_support(S.merge_stats(_batches(spark, root)), threshold)


def check_stats_batches(spark: SparkSession, root: str) -> DataFrame:
    path = f"{new_work_dir(spark, 'violations')}/violations"
    S.check_batches(_batches(spark, root)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def preview(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    return S.preview(S.merge_stats(_batches(spark, root)), n)


def top_positions(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    return S.top_positions(S.merge_stats(_batches(spark, root)), k)


def support_curve(spark: SparkSession, root: str) -> DataFrame:
    return S.support_curve(S.merge_stats(_batches(spark, root)))


def position_monthly_history(spark: SparkSession, root: str) -> DataFrame:
    return S.monthly_history(_batches(spark, root))


def new_positions_by_month(spark: SparkSession, root: str) -> DataFrame:
    return S.new_positions_by_month(S.monthly_history(_batches(spark, root)))


def probe_positions(spark: SparkSession, root: str) -> DataFrame:
    return S.probe(_table(spark, root, "labelled_positions"), S.merge_stats(_batches(spark, root)))


def all_time_stats(spark: SparkSession, root: str, titles: Iterable[str] | None = ("GM",)) -> DataFrame:
    games_stats = read_months(spark, _backfilled(spark, root, titles)).select("position", "total", "result")
    both = _batches(spark, root).select("position", "total", "result").unionByName(games_stats)
    path = f"{new_work_dir(spark, 'all-time')}/merged"
    io.write_merged(S.merge_stats(both), path)
    return spark.read.parquet(path)


def approx_distinct_positions(spark: SparkSession, root: str) -> DataFrame:
    """Mergeable HLL sketch of distinct positions (sketches of parts union to the whole)."""
    sketch = _batches(spark, root).agg(F.hll_sketch_agg("position", 16).alias("s"))
    return sketch.select(F.hll_sketch_estimate("s").cast("double").alias("estimate"))


def approx_top_positions(spark: SparkSession, root: str, share: float = 0.005) -> DataFrame:
    """Positions holding at least `share` of all occurrences, found with bounded-memory summaries.

    Each task keeps 1,000 Misra-Gries counters; the merged summaries name the
    candidates and a broadcast semi-join totals them exactly.
    """
    hits = heavy_hitters(_batches(spark, root), "position", "total", share, k=1000)
    return hits.select("position", F.col("t").cast("double").alias("approx_total"))


# ----------------------------------------------------------------- training sets


def _training_set(spark: SparkSession, root: str, single_file: bool = False, counts: Observation | None = None) -> DataFrame:
    stats_path = _stored_batches(spark, root)
    supported = S.min_support(S.merge_stats(io.read_stats(spark, stats_path, MERGE_FIRST, MERGE_LAST)), 10)
    path = f"{new_work_dir(spark, 'training-set')}/train"
    io.write_dataset_csv(supported, path, single_file, counts)
    raw = io.read_dataset_csv(spark, path, ["position", "total", "result"])
    return raw.select("position", F.col("total").cast("bigint").alias("total"), F.col("result").cast("double").alias("result"))


def export_training_set(spark: SparkSession, root: str, single_file: bool = False, preview_rows: int = 5) -> DataFrame:
    """Write the supported positions as a CSV training set and return what it holds.

    Logs the number of rows and the first `preview_rows` of them.
    """
    counts = Observation("training-set")
    written = _training_set(spark, root, single_file, counts)
    log.info("training set: %d rows", counts.get["rows"])
    for row in S.preview(written, preview_rows).collect() if preview_rows else ():
        log.info("%s,%s,%s", row["position"], row["total"], row["result"])
    return written


def result_summary(spark: SparkSession, root: str) -> DataFrame:
    return S.result_summary(_training_set(spark, root))


def result_histogram(spark: SparkSession, root: str, bins: int = 20) -> DataFrame:
    return S.result_histogram(_training_set(spark, root), bins)


def approx_result_quantiles(spark: SparkSession, root: str) -> DataFrame:
    supported = S.min_support(S.merge_stats(_batches(spark, root)), 10)
    q = F.percentile_approx("result", [0.25, 0.5, 0.75], 10000)
    return supported.agg(q.alias("q")).select(
        F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3")
    )


def labelled_csv(spark: SparkSession, root: str) -> DataFrame:
    """labelled_positions through a header CSV and back, cast by column name."""
    path = f"{new_work_dir(spark, 'labelled')}/labelled"
    io.write_dataset_csv(_table(spark, root, "labelled_positions"), path)
    raw = io.read_dataset_csv(spark, path, ["example_id", "split", "position", "total", "result"])
    return raw.select(
        F.col("example_id").cast("bigint").alias("example_id"),
        "split",
        F.when(F.col("position") != "", F.col("position")).alias("position"),
        F.col("total").cast("bigint").alias("total"),
        E.parse_result_text(F.col("result")).alias("result"),
    )


def dataset_csv(spark: SparkSession, root: str) -> DataFrame:
    return labelled_csv(spark, root)


def valid_positions(spark: SparkSession, root: str) -> DataFrame:
    return S.valid_positions(_table(spark, root, "labelled_positions")).select("example_id", "position")


def clean_training_set(spark: SparkSession, root: str) -> DataFrame:
    """Drop training rows whose position is no FEN, store the others as CSV and log their number."""
    train = labelled_csv(spark, root).where(F.col("split") == "train")
    kept = S.valid_positions(train).select("example_id", "position", "total", "result")
    path, counts = f"{new_work_dir(spark, 'cleaned')}/cleaned", Observation("cleaned")
    io.write_dataset_csv(kept, path, counts=counts)
    log.info("cleaned training set: %d rows kept", counts.get["rows"])
    raw = io.read_dataset_csv(spark, path, ["example_id", "position", "total", "result"])
    return raw.select(
        F.col("example_id").cast("bigint").alias("example_id"),
        "position",
        F.col("total").cast("bigint").alias("total"),
        E.parse_result_text(F.col("result")).alias("result"),
    )


def position_key_job(spark: SparkSession, root: str) -> DataFrame:
    labelled = _table(spark, root, "labelled_positions")
    return labelled.select("example_id", position_key(F.col("position")).alias("position_key"))


def halfkp_features(spark: SparkSession, root: str) -> DataFrame:
    feats = E.halfkp_features(_table(spark, root, "labelled_positions"))
    return feats.select("example_id", "position", "white_indices", "black_indices")


def trainable_rows(spark: SparkSession, root: str) -> DataFrame:
    return E.trainable_rows(halfkp_features(spark, root))


def _train_examples(spark: SparkSession, root: str) -> DataFrame:
    labelled = _table(spark, root, "labelled_positions").where(F.col("split") == "train")
    labelled = labelled.withColumn("target", E.parse_result_text(F.col("result")))
    finite = labelled.where(F.col("target").isNotNull() & ~F.isnan("target"))
    return E.trainable_rows(E.halfkp_features(finite)).select(
        "example_id", "white_indices", "black_indices", F.col("target").cast("float").alias("target")
    )


def feature_usage(spark: SparkSession, root: str) -> DataFrame:
    ex = _train_examples(spark, root)
    sides = ex.select(
        F.explode(
            F.array(
                F.struct(F.lit("white").alias("side"), F.array_distinct("white_indices").alias("f")),
                F.struct(F.lit("black").alias("side"), F.array_distinct("black_indices").alias("f")),
            )
        ).alias("s")
    ).select("s.side", F.explode("s.f").alias("feature"))
    return sides.groupBy("side", "feature").agg(F.count(F.lit(1)).alias("examples"))


# ---------------------------------------------------------------------- evaluator


def _model(spark: SparkSession, root: str):
    return E.load_weights(_table(spark, root, "evaluator_weights"))


def score_positions(spark: SparkSession, root: str) -> DataFrame:
    feats = E.halfkp_features(_table(spark, root, "labelled_positions"))
    return E.score(spark, feats, _model(spark, root))


def error_metrics(spark: SparkSession, root: str) -> DataFrame:
    return E.error_metrics(spark, labelled_csv(spark, root), _model(spark, root)).select(
        "split", "n", "bad_rows", "mse", "mae"
    )


def evaluate_evaluator(spark: SparkSession, root: str) -> DataFrame:
    test = labelled_csv(spark, root).where(F.col("split") == "test")
    return E.error_metrics(spark, test, _model(spark, root), keys=()).select("n", "bad_rows", "mse", "mae")


def evaluator_vs_statistics(spark: SparkSession, root: str) -> DataFrame:
    supported = S.valid_positions(S.min_support(S.merge_stats(_batches(spark, root)), 10))
    scored = E.score(spark, E.halfkp_features(supported), _model(spark, root), keep=("total", "result"))
    d = F.col("prediction") - F.col("result")
    return scored.agg(
        F.count(F.lit(1)).alias("positions"),
        F.sum("total").cast("bigint").alias("occurrences"),
        F.avg(d * d).alias("mse"),
        F.avg(F.abs(d)).alias("mae"),
        (F.sum(d * d * F.col("total")) / F.sum("total")).alias("weighted_mse"),
    )


def train_evaluator(spark: SparkSession, root: str, hidden: int = 256, epochs: int = 5, seed: int = 7) -> DataFrame:
    """Train a new evaluator and store its weights; returns the loss of each epoch."""
    _, losses = T.train(spark, _train_examples(spark, root), new_work_dir(spark, "training"), hidden=hidden, epochs=epochs, seed=seed)
    return spark.createDataFrame(losses, "epoch int, examples bigint, loss double")


def train_evaluator_resume(
    spark: SparkSession, root: str, hidden: int = 256, epochs: int = 5, seed: int = 7, stop_after: int = 2
) -> DataFrame:
    """Train, stop after `stop_after` epochs, then go on from the saved weights and optimizer state."""
    state_dir = new_work_dir(spark, "training")
    examples = _train_examples(spark, root)
    T.train(spark, examples, state_dir, hidden=hidden, epochs=stop_after, seed=seed)
    _, losses = T.train(spark, examples, state_dir, hidden=hidden, epochs=epochs, seed=seed)
    return spark.createDataFrame(losses, "epoch int, examples bigint, loss double")


# ---------------------------------------------------------------------- streaming


def stream_collect_games(spark: SparkSession, root: str) -> DataFrame:
    from boardstats.streaming import ingest

    ensure_checkpoint_dir(spark)
    work = new_work_dir(spark, "stream-games")
    ingest.run_collect_games(spark, root, root, work)
    return ingest.games_table(spark, work)


def stream_position_stats(spark: SparkSession, root: str) -> DataFrame:
    from boardstats.streaming import ingest

    ensure_checkpoint_dir(spark)
    work = new_work_dir(spark, "stream-positions")
    ingest.run_position_stats(spark, root, root, work)
    return ingest.position_table(spark, work)


def stream_monthly_stats(spark: SparkSession, root: str, titles: Iterable[str] | None = ("GM",)) -> DataFrame:
    from boardstats.streaming import ingest

    ensure_checkpoint_dir(spark)
    work = new_work_dir(spark, "stream-monthly")
    stats_path = ingest.run_monthly_stats(spark, root, root, work, titles)
    return read_months(spark, stats_path)
