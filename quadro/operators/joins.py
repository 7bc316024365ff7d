"""Join patterns: dense spines, zero-filled left joins, presence indicators,
semi/anti joins and carry-forward by explode."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dense_spine(entities: DataFrame, year: str, first: int, last: int) -> DataFrame:
    """Every entity x every year ``first..last``, year column first.

    The years are generated per row with ``explode(sequence(...))``: no second
    table, no cross join and no shuffle; the output keeps the entities'
    partitioning.
    """
    return entities.select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias(year), *entities.columns)


def join_zero_fill(base: DataFrame, agg: DataFrame, keys: list[str], measures: Iterable[str]) -> DataFrame:
    """Left join; missing measures become 0."""
    measures = list(measures)
    joined = base.join(agg, keys, "left")
    return joined.withColumns({m: F.coalesce(F.col(m), F.lit(0)) for m in measures})


def join_outer_indicator(left: DataFrame, right: DataFrame, keys: list[str], indicator: str = "_merge") -> DataFrame:
    """Full outer join tagging each row 'left_only', 'right_only' or 'both'."""
    lt = left.withColumn("_in_left", F.lit(True))
    rt = right.withColumn("_in_right", F.lit(True))
    joined = lt.join(rt, keys, "full_outer")
    tag = (
        F.when(F.col("_in_left") & F.col("_in_right"), "both")
        .when(F.col("_in_left"), "left_only")
        .otherwise("right_only")
    )
    return joined.withColumn(indicator, tag).drop("_in_left", "_in_right")


def join_semi_anti(df: DataFrame, ref: DataFrame, keys: list[str], keep_matches: bool = True) -> DataFrame:
    """Rows with (semi) or without (anti) a match in ``ref``."""
    return df.join(ref.select(*keys), keys, "left_semi" if keep_matches else "left_anti")


def carry_forward(df: DataFrame, year: str, span: int, max_year: int, source_year: str,
                  original_flag: str) -> DataFrame:
    """Each row holds for its year and the next ``span`` years; only the
    copies are capped at ``max_year``. Keeps the source year and an
    is-original flag."""
    y = F.col(year)
    years = F.filter(F.sequence(y, y + span), lambda t: (t == y) | (t <= max_year))
    out = df.withColumn(source_year, y).withColumn(year, F.explode(years))
    return out.withColumn(original_flag, F.when(F.col(year) == F.col(source_year), 1).otherwise(0))
