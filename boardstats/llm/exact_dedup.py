"""Exact duplicates by naming blocks: equal texts get equal integer names, different ones never do."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from boardstats.llm.common import SPACE_CLASS, read_table, stored, without

BLOCK = 4096


def fingerprint(block: Column) -> Column:
    return F.xxhash64(block)


def _named(pairs: DataFrame) -> DataFrame:
    """Sort distinct pairs of integers into integer names, one range of pairs per task."""
    ranged = pairs.distinct().repartitionByRange(*pairs.columns).sortWithinPartitions(*pairs.columns)
    return stored(ranged.withColumn("name", F.monotonically_increasing_id()), "names")


def _numbered(rows: DataFrame) -> DataFrame:
    """Replace each `block` by two integers, `left` and `right`, that no other block has.

    The first is its fingerprint, the second its place among the different
    blocks with that fingerprint. All blocks are compared in full to find
    those; where a fingerprint has one block only, the place is 0 and the text
    need not be moved again.
    """
    rows = rows.withColumn("left", fingerprint(F.col("block")))
    kinds = rows.select("left", "block").distinct()
    clashes = stored(kinds.groupBy("left").agg(F.count("*").alias("n")).where("n > 1").select("left"), "clashes")
    if clashes.isEmpty():
        return rows.withColumn("right", F.lit(0).cast("long")).drop("block")
    place = F.row_number().over(Window.partitionBy("left").orderBy("block")).cast("long")
    places = kinds.join(clashes, "left", "left_semi").withColumn("right", place)
    return rows.join(places, ["left", "block"], "left").withColumn("right", F.coalesce("right", F.lit(0))).drop("block")


def text_identities(documents: DataFrame, block: int = BLOCK) -> DataFrame:
    """One (level, name) identity per (doc_id, text_sha256, normal); equal exactly when the texts are.

    Texts are cut into blocks of `block` characters. Distinct blocks become
    integer names; then adjacent pairs of names are named in turn, until
    each text has one name. Texts of one name at one level spell the same
    blocks, so no hash decides.
    """
    pieces = F.when(F.char_length("normal") <= block, F.array("normal")).otherwise(
        F.regexp_extract_all("normal", F.lit(f"(?s).{{1,{block}}}"), F.lit(0))
    )
    rows = documents.select("doc_id", "text_sha256", F.posexplode(pieces).alias("at", "block"))
    rows = stored(_numbered(rows).distinct(), "blocks")
    current = stored(rows.join(_named(rows.select("left", "right")), ["left", "right"]).drop("left", "right"), "level")
    done, level = [], 0
    while True:
        # A text is finished when only its name at place 0 is left.
        pairs = current.groupBy("doc_id", "text_sha256", F.shiftright("at", 1).alias("at")).agg(
            F.max(F.when(F.col("at") % 2 == 0, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(F.col("at") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right"),
        )
        last = current.groupBy("doc_id", "text_sha256").agg(F.max("at").alias("last"), F.max("name").alias("name"))
        done.append(last.where("last = 0").select("doc_id", "text_sha256", F.lit(level).alias("level"), "name"))
        longer = last.where("last > 0").select(F.col("doc_id").alias("d"), F.col("text_sha256").alias("s"))
        if longer.isEmpty():
            break
        mine = F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_sha256") == F.col("s"))
        pairs = stored(pairs.join(longer, mine, "left_semi"), "pairs")
        current = stored(pairs.join(_named(pairs.select("left", "right")), ["left", "right"]).drop("left", "right"), "level")
        level += 1
    out = done[0]
    for more in done[1:]:
        out = out.union(more)
    return out


def exact_duplicates(documents: DataFrame, block: int = BLOCK) -> DataFrame:
    """Group documents whose texts are equal once white space is deleted.

    Returns doc_id, keep_id, group_size, kept and text_sha256 (of the text
    without white space) for every row. The row with the most code points in
    the original text stays, then the smallest doc_id (a null id counts as
    smallest). A null text counts as empty, and all empty texts are one group.
    Rows repeated in full count as one document. Other columns are ignored.
    """
    normal = F.regexp_replace("text", SPACE_CLASS + "+", "")
    base = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", F.char_length("text").alias("points"), normal.alias("normal")
    )
    base = base.withColumn("text_sha256", F.sha2(F.col("normal").cast("binary"), 256))
    facts = stored(base.select("doc_id", "points", "text_sha256").groupBy("doc_id", "text_sha256").agg(F.max("points").alias("points")), "texts")
    names = text_identities(base, block)
    names = names.select(F.col("doc_id").alias("d"), F.col("text_sha256").alias("s"), "level", "name")
    same = F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_sha256") == F.col("s"))
    copies = stored(facts.join(names, same).drop("d", "s"), "copies")
    groups = copies.groupBy("level", "name").agg(
        F.min(F.struct(-F.col("points"), "doc_id")).alias("best"), F.count("*").alias("group_size")
    )
    keep_id = F.col("best.doc_id")
    return copies.join(groups, ["level", "name"]).select(
        "doc_id", keep_id.alias("keep_id"), "group_size", F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "text_sha256"
    )


def keep_one_copy(documents: DataFrame) -> DataFrame:
    """The documents without their exact copies, all columns unchanged.

    Of rows repeated in full one stays. Different texts that share an id, or
    have none, don't affect each other.
    """
    return without(documents, lambda rows: exact_duplicates(rows).where("not kept").select("doc_id"))


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact duplicates of the whole documents table."""
    return exact_duplicates(read_table(spark, sf_dir, "documents"))
