"""Sharding of documents into parts of equal size with sampled splitters.

Documents are ordered by the hash of their text, so that equal texts lie side
by side. A sample drawn with probability in proportion to size gives splitters
at the quantiles, and records are partitioned into the ranges between them. A
range that got too many rows is subdivided at further keys; only the copies of a
single text that would fill a range alone are divided by row. Sums per range then place every document exactly on the line of all
bytes, which is cut into equal shards. Only built-in column functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadro.llm.common import uniform, whole_text, with_running_totals
from quadro.session import persist_run_table
from quadro.sources.tables import read_raw

RANGES_PER_SHARD = 8
SAMPLES_PER_RANGE = 200
# A range is subdivided beyond its fair share of rows, within these limits.
LEAST_RANGE_ROWS, MOST_RANGE_ROWS = 1_000, 100_000


def size_weighted_splitters(rows: DataFrame, ranges: int, total: int) -> list[int]:
    """Keys that divide ``rows`` (doc_id, key, size) into ``ranges`` of about
    equal size: quantiles of a sample in which a row's chance is its size."""
    chance = F.col("size") * (ranges * SAMPLES_PER_RANGE) / F.lit(max(1, total))
    drawn = rows.where(uniform("doc_id", "key", F.lit("splitters")) < chance)
    quantiles = [i / ranges for i in range(1, ranges)]
    found = drawn.agg(F.percentile_approx("key", quantiles, 10_000)).first()[0]
    return sorted(set(found or []))


def range_of(key: Column, splitters: list[int], first: int = 0) -> Column:
    """The number of splitters up to ``key``, by binary search."""
    if not splitters:
        return F.lit(first)
    middle = len(splitters) // 2
    return F.when(key < splitters[middle], range_of(key, splitters[:middle], first)).otherwise(
        range_of(key, splitters[middle + 1 :], first + middle + 1))


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, size (UTF-8 bytes
    plus one), text_crc32, shard and slot, its place in the shard from 0.

    Shards hold equal bytes up to the size of one document. A null text has
    size 1. Copies of a text share a shard unless it is full. Null ids and
    repeated rows are placed like any other. Other columns are ignored.
    """
    text = whole_text()
    rows = persist_run_table(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.xxhash64(text).alias("key"), F.monotonically_increasing_id().alias("row")), "shard-rows")
    count, total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    splitters = size_weighted_splitters(rows, shards * RANGES_PER_SHARD, total)
    ranged = rows.withColumn("range", range_of(F.col("key"), splitters))
    most = min(MOST_RANGE_ROWS, max(LEAST_RANGE_ROWS, 2 * count // (shards * RANGES_PER_SHARD)))
    filled = ranged.groupBy("range").agg(F.ceil(F.count("*") / most).alias("parts"), F.min("key").cast("double").alias("low"),
                                         F.max("key").cast("double").alias("high")).withColumnRenamed("range", "of")
    # At most one key per ``most`` rows: some hundred, or one per MOST_RANGE_ROWS rows of a large corpus.
    common = rows.groupBy("key").agg(F.ceil(F.count("*") / most).alias("rows_parts")).where("rows_parts > 1").withColumnRenamed("key", "common")
    share = F.when(F.col("high") > F.col("low"), (F.col("key").cast("double") - F.col("low")) / (F.col("high") - F.col("low"))).otherwise(0.0)
    # One row per range: a few hundred at most.
    bucketed = ranged.join(F.broadcast(filled), F.col("range") == F.col("of")).join(F.broadcast(common), F.col("key") == F.col("common"), "left").withColumn(
        "bucket", F.struct("range", F.floor(share * F.col("parts")).alias("part"), "common",
                           F.pmod(F.xxhash64("row"), F.coalesce("rows_parts", F.lit(1))).alias("row_part"))).select(*rows.columns, "bucket")
    placed = with_running_totals(bucketed, [], "bucket", [F.col("key"), F.col("row")],
                                 {"bytes_before": F.col("size"), "rows_before": F.lit(1)})
    # The middle of a document decides; it lies strictly inside the line of all bytes.
    shard = F.floor((F.col("bytes_before") + F.col("size") / 2) * shards / max(1, total)).cast("int")
    sharded = persist_run_table(placed.select("doc_id", "size", "text_crc32", shard.alias("shard"), "rows_before"), "shards")
    firsts = sharded.groupBy("shard").agg(F.min("rows_before").alias("first")).withColumnRenamed("shard", "of")
    return sharded.join(F.broadcast(firsts), F.col("shard") == F.col("of")).select(  # one row per shard
        "doc_id", "size", "text_crc32", "shard", (F.col("rows_before") - F.col("first")).alias("slot"))


def shard_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Put the whole documents table into sixteen shards of equal bytes."""
    return shard_documents(read_raw(spark, root, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
