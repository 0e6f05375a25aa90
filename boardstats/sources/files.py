"""Text and Parquet sinks and sources with fixed schemas.

Every text reader gets an explicit schema, and the CSV writers never trim
values, so what is written is read back byte for byte.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from boardstats.session import has_files

# Writer options that keep values exactly: quote and escape are both the
# double quote (a quote inside a value is doubled) and nothing is trimmed.
_CSV_EXACT = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

GAMES_SCHEMA = "uuid string, pgn string"
ROSTER_SCHEMA = "username string"
STATS_COLUMNS = ("position", "total", "result")


def write_roster_csv(roster: DataFrame, path: str) -> None:
    """Headerless `name,0,0` lines, one per roster row."""
    roster.select("username", "zero_a", "zero_b").write.mode("overwrite").options(**_CSV_EXACT).csv(path)


def read_roster_csv(spark: SparkSession, path: str) -> DataFrame:
    """First field of each line; blank lines are skipped, a quoted empty name is kept."""
    empty = "\u0001"  # how the reader reports a quoted empty field, which it would otherwise make null
    return (
        spark.read.schema(ROSTER_SCHEMA)
        .options(multiLine="true", quote='"', escape='"', mode="PERMISSIVE", emptyValue=empty)
        .csv(path)
        .where(F.col("username").isNotNull())
        .select(F.when(F.col("username") == empty, "").otherwise(F.col("username")).alias("username"))
    )


def write_games_csv(games: DataFrame, path: str) -> None:
    """Headerless (uuid, pgn) CSV; PGNs keep embedded newlines and quotes."""
    games.select("uuid", "pgn").write.mode("overwrite").options(**_CSV_EXACT).csv(path)


def read_games_csv(spark: SparkSession, path: str) -> DataFrame:
    """Scan (uuid, pgn) CSV files with multi-line records and a fixed schema."""
    return spark.read.schema(GAMES_SCHEMA).options(multiLine="true", quote='"', escape='"').csv(path)


def read_month_games_csv(spark: SparkSession, path: str) -> DataFrame:
    """Games of many months (uuid, pgn, year, month) from CSV files in folders by year and month, if there are any."""
    schema = f"{GAMES_SCHEMA}, year int, month int"
    if not has_files(spark, f"{path}/year=*/month=*/*.csv"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).options(multiLine="true", quote='"', escape='"').csv(path)


def write_dataset_csv(df: DataFrame, path: str, single_file: bool = False, counts: Observation | None = None) -> None:
    """CSV with a header line, overwriting; one file only when asked. `counts` gets the number of `rows` written."""
    out = df.repartition(1) if single_file else df
    if counts is not None:
        out = out.observe(counts, F.count(F.lit(1)).alias("rows"))
    out.write.mode("overwrite").option("header", "true").options(**_CSV_EXACT).csv(path)


def read_dataset_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Header CSV read as strings and selected by header name, in any file column order.

    The caller casts each column by name; values are never inferred.
    """
    raw = spark.read.options(
        header="true", inferSchema="false", multiLine="true", quote='"', escape='"'
    ).csv(path)
    missing = [c for c in columns if c not in raw.columns]
    if missing:
        raise ValueError(f"CSV at {path} lacks columns {missing}; it has {raw.columns}")
    return raw.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in columns])


def write_stats(stats: DataFrame, path: str) -> None:
    """Statistics partitioned by year and month; only the months present are replaced."""
    (
        stats.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year", "month")
        .parquet(path)
    )


def read_stats(
    spark: SparkSession, path: str, first: tuple[int, int] | None = None, last: tuple[int, int] | None = None
) -> DataFrame:
    """Rows of a partitioned statistics table in [first, last]; other months are pruned.

    A table that has no month yet has no rows.
    """
    if not has_files(spark, f"{path}/year=*/month=*/*.parquet"):
        return spark.createDataFrame([], "position string, total bigint, result double, year int, month int")
    df = spark.read.parquet(path)
    if first is not None:
        df = df.where((F.col("year") > first[0]) | ((F.col("year") == first[0]) & (F.col("month") >= first[1])))
    if last is not None:
        df = df.where((F.col("year") < last[0]) | ((F.col("year") == last[0]) & (F.col("month") <= last[1])))
    return df


def write_merged(stats: DataFrame, path: str) -> None:
    """An unpartitioned merged statistics table (position, total, result), overwriting."""
    stats.select(*STATS_COLUMNS).write.mode("overwrite").parquet(path)
