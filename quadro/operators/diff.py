"""Cell-by-cell comparison of two versions of a table, by digests.

Both versions are cut into hash buckets of their key, and every bucket gets an
order-free digest of its rows. Digests of groups of buckets form a level above.
Only buckets whose digests differ are joined; equal versions never meet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS, GROUPS = 4096, 64
CHANGES = "mudanca string, chave string, coluna string, antes string, depois string"


def row_bucket(keys: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(BUCKETS)).cast("int")


def bucket_digests(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """grupo, balde, and per bucket the number of rows and sums of both halves of
    their hashes. The NULLs of a row are hashed too: the hash skips them."""
    content = F.xxhash64(*columns, F.array(*[F.col(c).isNull() for c in columns]))
    rows = df.select(row_bucket(keys).alias("balde"), content.alias("h"))
    return rows.groupBy("balde").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("h").bitwiseAND(0xFFFFFFFF)).alias("low"), F.sum(F.shiftrightunsigned("h", 32)).alias("high")
    ).withColumn("grupo", F.col("balde") % GROUPS)


def differing(old: DataFrame, new: DataFrame, level: str) -> list[int]:
    """The groups or buckets (at most BUCKETS) whose digests differ."""
    sums = [F.sum(F.col(c) * F.col("side")).alias(c) for c in ("n", "low", "high")]
    both = old.withColumn("side", F.lit(1)).unionByName(new.withColumn("side", F.lit(-1)))
    return [r[0] for r in both.groupBy(level).agg(*sums).where("n <> 0 OR low <> 0 OR high <> 0").select(level).collect()]


def table_changes(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """mudanca, chave, coluna, antes, depois: 'incluida' and 'removida' for keys of
    one version, 'alterada' for every cell that differs. Keys identify rows; both
    versions have the same columns. NULL equals NULL only."""
    columns = list(old.columns)
    before, after = (bucket_digests(df, keys, columns).cache() for df in (old, new))
    groups = differing(before, after, "grupo")
    buckets = differing(before.where(F.col("grupo").isin(groups)), after.where(F.col("grupo").isin(groups)), "balde") if groups else []
    before.unpersist(), after.unpersist()
    if not buckets:
        return old.sparkSession.createDataFrame([], CHANGES)
    chosen = row_bucket(keys).isin(buckets)
    left = old.where(chosen).select(*[F.col(c).alias(f"_a_{c}") for c in columns], F.lit(True).alias("_a"))
    right = new.where(chosen).select(*[F.col(c).alias(f"_d_{c}") for c in columns], F.lit(True).alias("_d"))
    rows = left.join(right, [left[f"_a_{k}"].eqNullSafe(right[f"_d_{k}"]) for k in keys], "full_outer")

    def change(kind: str, column: str | None = None) -> Column:
        cells = [F.col(f"_{side}_{column}").cast("string") if column else F.lit(None).cast("string") for side in "ad"]
        return F.struct(F.lit(kind).alias("mudanca"), F.lit(column).cast("string").alias("coluna"), cells[0].alias("antes"), cells[1].alias("depois"))

    both = F.col("_a").isNotNull() & F.col("_d").isNotNull()
    found = [F.when(F.col("_a").isNull(), change("incluida")), F.when(F.col("_d").isNull(), change("removida"))]
    found += [F.when(both & ~F.col(f"_a_{c}").eqNullSafe(F.col(f"_d_{c}")), change("alterada", c)) for c in columns if c not in keys]
    key = F.concat_ws("|", *[F.coalesce(F.col(f"_a_{k}"), F.col(f"_d_{k}")).cast("string") for k in keys])
    return rows.select(key.alias("chave"), F.explode(F.array_compact(F.array(*found))).alias("m")).select("m.mudanca", "chave", "m.coluna", "m.antes", "m.depois")
