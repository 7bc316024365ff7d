"""Grouped aggregations: NULL-as-zero sums, conditional and distinct counts,
and before/after pivots.

Sums go straight to the group, where a group that holds a large share of all
rows (a hot municipality) is reduced to one row per task before the shuffle.
Distinct counts take two levels — one narrow row per (group, entity), then a
plain sum — instead of ``count(distinct)``, so several conditional distinct
counts share one pass without Spark's row-multiplying ``Expand``. Text labels
are reduced on their own: a text minimum beside the sums would force all of them
into a sort-based aggregation.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zsum(c: str | Column) -> Column:
    """Sum with NULL counting as 0."""
    return F.sum(F.coalesce(_col(c), F.lit(0)))


def count_when(cond: Column) -> Column:
    """Rows meeting ``cond`` (NULL counts as not met), as a long."""
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def sum_measures(df: DataFrame, keys: list[str], measures: Iterable[str],
                 labels: Iterable[str] = ()) -> DataFrame:
    """Group sums with NULL as 0; each label is carried by its ``min``."""
    aggs = [F.min(c).alias(c) for c in labels] + [zsum(c).alias(c) for c in measures]
    return df.groupBy(*keys).agg(*aggs)


def rollup_with_entities(
    df: DataFrame,
    keys: list[str],
    entity: str,
    labels: Iterable[str] = (),
    row_sums: Mapping[str, Column] | None = None,
    entity_flags: Mapping[str, Column] | None = None,
    distinct_entities: str | None = None,
) -> DataFrame:
    """Roll rows up to ``keys`` (NULL keys group together).

    ``labels`` carry the least value of each group. ``row_sums``: name ->
    per-row numeric expression, summed over all rows (repeats included).
    ``entity_flags``: name -> per-row boolean; the output counts distinct
    non-NULL entities with at least one row meeting it. ``distinct_entities``:
    output name for the distinct non-NULL entity count. ``df`` is read once for
    each of the three, so pass a stored table.
    """
    labels, row_sums, entity_flags = list(labels), dict(row_sums or {}), dict(entity_flags or {})
    parts = [df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"), *[F.sum(expr).alias(name) for name, expr in row_sums.items()])]
    if entity_flags or distinct_entities:
        entities = df.where(F.col(entity).isNotNull()).groupBy(*keys, entity).agg(
            F.count(F.lit(1)).alias("_rows"), *[F.max(F.when(cond, 1).otherwise(0)).alias(name) for name, cond in entity_flags.items()])
        parts.append(entities.groupBy(*keys).agg(
            F.count(F.lit(1)).alias(distinct_entities or "_entities"), *[F.sum(name).alias(name) for name in entity_flags]))
    if labels:
        # a group has few different labels
        parts.append(df.select(*keys, *labels).distinct().groupBy(*keys).agg(*[F.array_min(F.collect_set(c)).alias(c) for c in labels]))
    out = parts[0]
    for part in parts[1:]:
        side = part.select(*[F.col(k).alias(f"_k_{k}") for k in keys], *[c for c in part.columns if c not in keys])
        out = out.join(side, [out[k].eqNullSafe(side[f"_k_{k}"]) for k in keys], "left").drop(*[f"_k_{k}" for k in keys])
    counts = [c for c in (distinct_entities,) if c]
    return out.select(
        *keys, *labels, *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts], *row_sums,
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in entity_flags])


def before_after(df: DataFrame, entity: list[str], year: str, t0: int, t1: int,
                 measures: Mapping[str, str]) -> DataFrame:
    """Pivot two years of each measure into ``<out>_<t0>`` / ``<out>_<t1>``
    columns in one aggregation (``max`` of the year's value)."""
    aggs = []
    for out, src in measures.items():
        for t in (t0, t1):
            aggs.append(F.max(F.when(F.col(year) == t, F.col(src))).alias(f"{out}_{t}"))
    return df.groupBy(*entity).agg(*aggs)
