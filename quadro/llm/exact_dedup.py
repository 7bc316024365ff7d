"""Exact deduplication of documents by content hash.

Texts are equal when they are identical after all white space is deleted. They
are grouped by the first 128 bits of their SHA-256, and the texts inside groups
are then compared byte for byte: should two different texts ever share a hash,
the group is divided by the full digest.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadro.llm.common import ROW, SPACE, numbered, whole_text
from quadro.session import persist_run_table
from quadro.sources.tables import read_raw


def content_hash(text: Column) -> Column:
    """The first 128 bits of a text's SHA-256, as 32 hexadecimal digits."""
    return F.substring(F.sha2(text, 256), 1, 32)


def exact_groups(docs: DataFrame, hashed: Callable[[Column], Column] = content_hash, row: Column | None = None) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, keep_id, group_size,
    kept, text_sha256 (of the text without white space) and row, a number that
    tells rows apart; ``row`` supplies it if given.

    Of equal texts, the row with the most characters stays, then the smallest
    doc_id (null last); of fully repeated rows exactly one is kept. A null text
    counts as empty; empty texts equal each other. Other columns are ignored.

    Texts are shuffled once, for the comparison; all else moves ids and hashes.
    A group of any size is reduced to one row per task before it is shuffled.
    """
    bare = F.regexp_replace("text", SPACE, "")
    texts = docs.select("doc_id", whole_text().alias("text"), (F.monotonically_increasing_id() if row is None else row).alias("row"))
    rows = persist_run_table(
        texts.select("doc_id", "row", F.length("text").alias("chars"), bare.alias("bare")).select(
            "doc_id", "chars", hashed(F.col("bare")).alias("hash"), F.sha2("bare", 256).alias("text_sha256"),
            "row"), "exact-rows")
    # Each text travels once per task that holds it, however many copies there are.
    distinct = texts.select(bare.alias("bare")).select(hashed(F.col("bare")).alias("hash"), "bare").distinct()
    mixed = persist_run_table(
        distinct.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select(F.col("hash").alias("mixed")), "exact-collisions")
    part = F.lit("")
    if not mixed.isEmpty():
        # The 256-bit digest tells the texts of a mixed group apart.
        rows = rows.join(mixed, F.col("hash") == F.col("mixed"), "left")
        part = F.when(F.col("mixed").isNotNull(), F.col("text_sha256")).otherwise("")
    rows = rows.withColumn("part", part)
    best = F.min(F.struct(-F.col("chars"), F.col("doc_id").isNull(), "doc_id", "row")).alias("best")
    groups = rows.groupBy("hash", "part").agg(F.count("*").alias("group_size"), best).select(
        F.col("hash").alias("h"), F.col("part").alias("p"), "group_size", "best")
    return rows.join(groups, (F.col("hash") == F.col("h")) & (F.col("part") == F.col("p"))).select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("best.row")).alias("kept"),
        "text_sha256", "row")


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, the longest one, with
    all columns. Rows are told apart by number, so null and repeated ids do no
    harm; empty texts are copies of each other."""
    rows = numbered(docs, "exact-input")
    stay = exact_groups(rows, row=F.col(ROW)).where("kept").select(F.col("row").alias("staying row"))
    # The numbers compress so well that Spark would take them for few and collect them.
    return rows.join(stay.hint("merge"), F.col(ROW) == F.col("staying row"), "left_semi").drop(ROW)


def exact_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Group the whole documents table by content and mark the row that stays."""
    return exact_groups(read_raw(spark, root, "documents")).drop("row")
