"""Helpers shared by the corpus operators: running totals without a global
window, connected components, and removal of documents by id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadro.session import TEXT_TABLE_CODEC, persist_run_table

WORD = "[^\\x20\\x09-\\x0D]+"
SPACE = "[\\x20\\x09-\\x0D]+"
ROW = "number_of_stored_row"


def whole_text(text: Column | str = "text") -> Column:
    """The text, with null counted as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character kept."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def uniform(*keys: Column | str) -> Column:
    """A number in [0, 1) that depends on ``keys`` alone, so reruns agree."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / F.lit(float(1 << 53))


def drop_documents(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` is in ``ids`` (null matches
    null). All columns of ``docs`` are kept, whatever their names."""
    gone = ids.select(F.col("doc_id").alias("gone")).distinct()
    return docs.join(gone, docs["doc_id"].eqNullSafe(gone["gone"]), "left_anti")


def numbered(docs: DataFrame, label: str) -> DataFrame:
    """``docs`` stored with a number per row in the column ``ROW``, to tell
    rows apart whose ids are null or repeated."""
    return persist_run_table(docs.withColumn(ROW, F.monotonically_increasing_id()), label, codec=TEXT_TABLE_CODEC)


def with_running_totals(df: DataFrame, groups: list[str], bucket: str, order: list[Column],
                        values: dict[str, Column]) -> DataFrame:
    """Add exclusive running totals of ``values`` along (bucket, order) within
    each group of ``groups``.

    No window holds a whole group: rows are summed inside their bucket, and a
    small table of bucket sums supplies what lies in the buckets before. The
    caller chooses buckets of bounded size. ``df`` must give the same rows
    whenever it is read, so pass a stored table.
    """
    keys = [*groups, bucket]
    before = Window.partitionBy(*groups).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    sums = df.groupBy(*keys).agg(*(F.sum(v).alias(f"{n}_sum") for n, v in values.items()))
    starts = sums.select(*(F.col(k).alias(f"{k}_key") for k in keys),
                         *(F.coalesce(F.sum(f"{n}_sum").over(before), F.lit(0)).alias(f"{n}_before") for n in values))
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = df.select("*", *(F.coalesce(F.sum(v).over(inside), F.lit(0)).alias(f"{n}_inside") for n, v in values.items()))
    match = [rows[k].eqNullSafe(starts[f"{k}_key"]) for k in keys]
    return rows.join(starts, match).select(
        *(rows[c] for c in df.columns), *((F.col(f"{n}_before") + F.col(f"{n}_inside")).alias(n) for n in values))


def connected_components(links: DataFrame, label: str = "components") -> DataFrame:
    """The connected components of ``links`` (columns a, b of type long):
    one row per linked node with ``node`` and ``component``, the smallest node
    that it can reach.

    Every step ties the neighbours of each node to the smallest of them, once
    for larger neighbours and once for smaller ones, which halves distances,
    until only stars are left. Each step is stored in the shared run folder, so
    plans stay short and a lost executor costs one step. Nodes with very many
    links are aggregated before the shuffle and joined as a skewed key.
    """
    edges = persist_run_table(
        links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct(), label)
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        if state[0] == 0 or state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        seen = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("k"), F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, F.col("a") == F.col("k")).select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        tied = large.join(lowest.withColumnRenamed("a", "k"), F.col("a") == F.col("k")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = persist_run_table(tied.where("a <> b").union(lowest).distinct(), label)
