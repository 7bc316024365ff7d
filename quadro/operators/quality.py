"""Data-quality checks as DataFrames of violations: an empty result passes.

Row-level checks over many columns run as one pass per table: each row emits
the names of the columns it violates through one ``explode`` of a filtered
array, instead of one scan per column.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NULL_TEXT = "\\N"


def key_text(keys: Sequence[str]) -> Column:
    """Key values as text joined by '|', NULL written as \\N."""
    return F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit(NULL_TEXT)) for k in keys])


def violating_columns(df: DataFrame, conditions: Mapping[str, Column], carry: Sequence[Column | str],
                      with_value: bool = False) -> DataFrame:
    """One row per input row and violated condition: ``coluna`` (the
    condition's name), the carried columns and, if asked, ``valor``."""
    items = []
    for name, cond in conditions.items():
        fields = [F.lit(name).alias("coluna")]
        if with_value:
            fields.append(F.col(name).cast("double").alias("valor"))
        items.append(F.when(cond, F.struct(*fields)))
    exploded = df.select(*carry, F.explode(F.filter(F.array(*items), lambda x: x.isNotNull())).alias("_v"))
    return exploded.select(*[c for c in exploded.columns if c != "_v"], "_v.*")


def check_not_null(df: DataFrame, table: str, columns: Iterable[str], carry: Sequence[str]) -> DataFrame:
    """Rows with a NULL in any checked column: tabela, coluna, carried columns."""
    found = violating_columns(df, {c: F.col(c).isNull() for c in columns}, carry)
    return found.select(F.lit(table).alias("tabela"), "coluna", *carry)


def check_unique(df: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """Key values held by more than one row (NULLs group together)."""
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return counted.select(F.lit(table).alias("tabela"), key_text(keys).alias("chave"), "n")


def check_accepted_values(df: DataFrame, table: str, column: str, values: Sequence[object]) -> DataFrame:
    """Values outside the accepted list, with their row counts; NULL passes."""
    counted = df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values)).groupBy(column).count()
    return counted.select(F.lit(table).alias("tabela"), F.lit(column).alias("coluna"),
                          F.col(column).cast("string").alias("valor"), F.col("count").alias("n"))


def check_values_in(df: DataFrame, table: str, column: str, reference: DataFrame, ref_column: str) -> DataFrame:
    """Values absent from a reference column, with their row counts; NULL
    passes. Values are counted first, so the anti join sees distinct values."""
    counted = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_v")).count()
    ref = reference.select(F.col(ref_column).alias("_v")).distinct()
    missing = counted.join(ref, "_v", "left_anti")
    return missing.select(F.lit(table).alias("tabela"), F.lit(column).alias("coluna"),
                          F.col("_v").cast("string").alias("valor"), F.col("count").alias("n"))


def check_ranges(df: DataFrame, table: str, bounds: Mapping[str, Column], keys: Sequence[str]) -> DataFrame:
    """Cells breaking their bound: tabela, coluna, chave, valor; NULL passes."""
    conds = {c: F.coalesce(~cond, F.lit(False)) for c, cond in bounds.items()}
    found = violating_columns(df, conds, [key_text(keys).alias("chave")], with_value=True)
    return found.select(F.lit(table).alias("tabela"), "coluna", "chave", "valor")


def check_reconciliation(detail: DataFrame, summary: DataFrame, keys: Sequence[str],
                         measures: Sequence[str], how: str = "inner") -> DataFrame:
    """Groups whose re-summed detail differs from the summary.

    ``how='inner'`` compares keys present on both sides; ``'full_outer'``
    also reports a group missing on one side.
    """
    det = detail.groupBy(*keys).agg(*[F.sum(F.coalesce(F.col(m), F.lit(0))).cast("long").alias(f"detalhe_{m}") for m in measures])
    summ = summary.groupBy(*keys).agg(*[F.sum(F.coalesce(F.col(m), F.lit(0))).cast("long").alias(f"resumo_{m}") for m in measures])
    joined = det.join(summ, list(keys), how)
    differs = None
    for m in measures:
        d = ~F.col(f"detalhe_{m}").eqNullSafe(F.col(f"resumo_{m}"))
        differs = d if differs is None else differs | d
    return joined.where(differs).select(*keys, *[c for m in measures for c in (f"detalhe_{m}", f"resumo_{m}")])
