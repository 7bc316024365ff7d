"""Correlations, average ranks and exact percentiles that scale out.

Ranks and order statistics are computed from per-value counts: rows collapse
to one row per distinct value, values are cut into approximate-quantile
buckets per group, bucket offsets come from a running sum over the (few)
buckets, and positions within a bucket from a running sum over its distinct
values. No window ever sees all rows of a group in one task, a hot value
collapses to one row, and the result is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GROUP_ALL = "_group_all"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation over pairwise-complete rows, as an aggregate.

    NULL with fewer than two pairs or zero variance on either side (where
    Spark's ``corr`` would divide by zero).
    """
    xx, yy = _col(x).cast("double"), _col(y).cast("double")
    sxx, syy, sxy = F.regr_sxx(yy, xx), F.regr_syy(yy, xx), F.regr_sxy(yy, xx)
    n = F.regr_count(yy, xx)
    return F.when((n >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))


def _with_group(df: DataFrame, groups: Sequence[str]) -> tuple[DataFrame, list[str]]:
    if groups:
        return df, list(groups)
    return df.withColumn(GROUP_ALL, F.lit(0)), [GROUP_ALL]


def value_positions(df: DataFrame, value: str, groups: Sequence[str] = (), buckets: int = 128) -> DataFrame:
    """One row per group and distinct non-NULL value: ``_cnt`` rows hold it
    and ``_start`` rows of the group hold a smaller value."""
    data, keys = _with_group(df, groups)
    counts = data.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_cnt"))
    fractions = [i / buckets for i in range(1, buckets)]
    bounds = counts.groupBy(*keys).agg(F.percentile_approx(value, fractions, 10 * buckets).alias("_bounds"))
    bucketed = counts.join(bounds, keys, "left").withColumn(
        "_bucket", F.size(F.filter("_bounds", lambda b: b < F.col(value)))
    ).drop("_bounds")
    sizes = bucketed.groupBy(*keys, "_bucket").agg(F.sum("_cnt").alias("_bcnt"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_bcnt").over(before), F.lit(0))).drop("_bcnt")
    within = Window.partitionBy(*keys, "_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    pos = bucketed.join(offsets, [*keys, "_bucket"]).withColumn(
        "_start", F.col("_off") + F.coalesce(F.sum("_cnt").over(within), F.lit(0))
    )
    return pos.select(*keys, value, "_cnt", "_start")


def average_rank(df: DataFrame, value: str, out: str, groups: Sequence[str] = ()) -> DataFrame:
    """Add the 1-based rank of ``value`` within its group, ties sharing their
    mean rank; NULL values get a NULL rank."""
    data, keys = _with_group(df, groups)
    pos = value_positions(data, value, keys).select(
        *keys, value, (F.col("_start") + (F.col("_cnt") + 1) / 2.0).alias(out)
    )
    ranked = data.join(pos, [*keys, value], "left")
    return ranked.drop(GROUP_ALL) if not groups else ranked


def spearman_by_group(df: DataFrame, x: str, y: str, groups: Sequence[str]) -> DataFrame:
    """Per group: pairs, Pearson and Spearman (Pearson of average ranks taken
    after pairwise NULL removal)."""
    complete = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(*groups, x, y)
    ranked = average_rank(average_rank(complete, x, "_rx", groups), y, "_ry", groups)
    return ranked.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"),
        pearson(x, y).alias("pearson"),
        pearson("_rx", "_ry").alias("spearman"),
    )


def exact_percentiles(df: DataFrame, value: str, ps: Sequence[float], names: Sequence[str],
                      groups: Sequence[str] = ()) -> DataFrame:
    """Exact percentiles per group with linear interpolation between order
    statistics at position ``p * (n - 1)``; groups without values are absent."""
    data, keys = _with_group(df, groups)
    pos = value_positions(data, value, keys)
    n = pos.groupBy(*keys).agg(F.sum("_cnt").alias("_n"))
    joined = pos.join(n, keys)
    aggs = []
    for p, name in zip(ps, names):
        at = F.lit(float(p)) * (F.col("_n") - 1)
        lo, hi = F.floor(at), F.ceil(at)
        aggs.append(F.max(F.when(F.col("_start") <= lo, F.col(value))).alias(f"_{name}_lo"))
        aggs.append(F.max(F.when(F.col("_start") <= hi, F.col(value))).alias(f"_{name}_hi"))
        aggs.append(F.first(at - lo).alias(f"_{name}_frac"))
    got = joined.groupBy(*keys).agg(*aggs)
    outs = []
    for name in names:
        lo, hi, frac = F.col(f"_{name}_lo").cast("double"), F.col(f"_{name}_hi").cast("double"), F.col(f"_{name}_frac")
        outs.append((lo + (hi - lo) * frac).alias(name))
    result = got.select(*keys, *outs)
    return result.drop(GROUP_ALL) if not groups else result
