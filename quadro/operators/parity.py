"""Differential comparison of two keyed tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType


def table_parity(a: DataFrame, b: DataFrame, keys: Sequence[str], renames: Mapping[str, str] | None = None,
                 columns: Sequence[str] | None = None, tol: float = 1e-9) -> DataFrame:
    """Per shared column: keys on one side only, cells that differ (numbers
    by more than ``tol``), cells NULL on exactly one side, and the largest
    numeric difference. Cells NULL on one side are not counted as differing
    (they are reported apart)."""
    renames = dict(renames or {})
    b = b.select(*[F.col(c).alias(renames.get(c, c)) for c in b.columns])
    b_cols = set(b.columns)
    shared = [c for c in (columns or a.columns) if c in b_cols and c not in keys]
    numeric = {f.name for f in a.schema.fields if isinstance(f.dataType, NumericType)}
    left = a.select(*keys, *[F.col(c).alias(f"_a_{c}") for c in shared]).withColumn("_in_a", F.lit(True))
    right = b.select(*keys, *[F.col(c).alias(f"_b_{c}") for c in shared]).withColumn("_in_b", F.lit(True))
    joined = left.join(right, list(keys), "full_outer")
    both = F.col("_in_a") & F.col("_in_b")
    aggs = [
        F.count_if(F.col("_in_b").isNull()).alias("chaves_so_a"),
        F.count_if(F.col("_in_a").isNull()).alias("chaves_so_b"),
    ]
    for c in shared:
        x, y = F.col(f"_a_{c}"), F.col(f"_b_{c}")
        present = both & x.isNotNull() & y.isNotNull()
        if c in numeric:
            diff = F.abs(x.cast("double") - y.cast("double"))
            differs = present & (diff > tol)
            aggs.append(F.max(F.when(present, diff)).alias(f"{c}__max"))
        else:
            differs = present & (x != y)
            aggs.append(F.lit(None).cast("double").alias(f"{c}__max"))
        aggs.append(F.count_if(differs).alias(f"{c}__diff"))
        aggs.append(F.count_if(both & (x.isNull() != y.isNull())).alias(f"{c}__null"))
    stats = joined.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("coluna"), F.col(f"{c}__diff").cast("long").alias("celulas_diferentes"),
                 F.col(f"{c}__null").cast("long").alias("nulos_divergentes"),
                 F.col(f"{c}__max").alias("maior_diferenca"))
        for c in shared
    ]))
    return stats.select(F.col("chaves_so_a").cast("long"), F.col("chaves_so_b").cast("long"), rows.alias("_r")).select(
        "_r.coluna", "chaves_so_a", "chaves_so_b", "_r.celulas_diferentes", "_r.nulos_divergentes", "_r.maior_diferenca")
