"""Small building blocks used across the jobs: filters, lookups, lag deltas,
grouped counts and means, distinct rows, sorting, top-k and set operations.

Each is a thin, declarative DataFrame expression, so Catalyst keeps pushing
filters and pruning columns through it.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadro.functions import safe_ratio

# ----------------------------------------------------------------- filters


def filter_slice(df: DataFrame, equals: Mapping[str, object] | None = None,
                 within: Mapping[str, Sequence[object]] | None = None, where: Column | None = None) -> DataFrame:
    """Rows meeting every equality, IN-list and extra predicate (AND)."""
    cond = F.lit(True)
    for c, v in (equals or {}).items():
        cond = cond & (F.col(c) == F.lit(v))
    for c, vs in (within or {}).items():
        cond = cond & F.col(c).isin(*vs)
    if where is not None:
        cond = cond & where
    return df.where(cond)


def filter_not_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Rows complete on the given columns."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def filter_regex(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Rows whose whole value matches ``pattern`` (anchored with \\A and \\z,
    so a trailing newline does not match)."""
    return df.where(F.coalesce(F.col(column).rlike(rf"\A(?:{pattern})\z"), F.lit(False)))


# ------------------------------------------------------------------- joins


def enrich_left(fact: DataFrame, dim: DataFrame, keys: Sequence[str], columns: Sequence[str] | None = None,
                broadcast_max_rows: int | None = None) -> DataFrame:
    """Many-to-one lookup of ``columns`` of ``dim`` onto every fact row.

    The dimension is projected to keys and columns first. It is broadcast
    only when ``broadcast_max_rows`` is given and a count proves it is within
    that bound; otherwise Spark's size-checked planner (and adaptive
    execution at run time) choose the join.
    """
    side = dim.select(*keys, *(columns or [c for c in dim.columns if c not in keys]))
    if broadcast_max_rows is not None and side.limit(broadcast_max_rows + 1).count() <= broadcast_max_rows:
        side = F.broadcast(side)
    return fact.join(side, list(keys), "left")


def join_satellites(base: DataFrame, satellites: Iterable[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Chain of one-to-one left joins on one composite key; the base is
    shuffled once and its partitioning reused by every join."""
    out = base
    for sat in satellites:
        out = out.join(sat, list(keys), "left")
    return out


def join_inner(left: DataFrame, right: DataFrame, keys: Sequence[str], residual: Column | None = None) -> DataFrame:
    """Equi-join with an optional residual predicate."""
    joined = left.join(right, list(keys), "inner")
    return joined.where(residual) if residual is not None else joined


# ----------------------------------------------------------------- windows


def lag_delta(df: DataFrame, entity: Sequence[str], order: str, measures: Mapping[str, str]) -> DataFrame:
    """``out = value - value of the entity's previous existing row``; NULL on
    the first. Each window partition holds one entity's rows only."""
    w = Window.partitionBy(*entity).orderBy(order)
    return df.withColumns({out: F.col(c) - F.lag(c).over(w) for out, c in measures.items()})


# -------------------------------------------------------------- aggregates


def conditional_counts(df: DataFrame, keys: Sequence[str], conditions: Mapping[str, Column],
                       total: str | None = "linhas") -> DataFrame:
    """Row count and rows meeting each predicate, per group."""
    aggs = [F.count(F.lit(1)).alias(total)] if total else []
    aggs += [F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in conditions.items()]
    return df.groupBy(*keys).agg(*aggs)


def distinct_counts(df: DataFrame, keys: Sequence[str], columns: Mapping[str, Sequence[str]]) -> DataFrame:
    """Exact distinct count per group of a column or a tuple of columns; a
    tuple counts rows holding NULLs too (as ``count(distinct struct)``)."""
    aggs = []
    for name, cols in columns.items():
        expr = F.col(cols[0]) if len(cols) == 1 else F.struct(*cols)
        aggs.append(F.count_distinct(expr).alias(name))
    return df.groupBy(*keys).agg(*aggs)


def ratio_of_sums(df: DataFrame, keys: Sequence[str], numerators: Mapping[str, str], denominator: str) -> DataFrame:
    """Ratio of group totals (NULL as 0), NULL unless the denominator total is positive."""
    den = F.sum(F.coalesce(F.col(denominator), F.lit(0)))
    return df.groupBy(*keys).agg(*[
        safe_ratio(F.sum(F.coalesce(F.col(n), F.lit(0))), den).alias(out) for out, n in numerators.items()
    ])


def category_sums(df: DataFrame, keys: Sequence[str], category: str, value: str,
                  categories: Mapping[str, object], total: str | None = None) -> DataFrame:
    """One sum per category value (NULL as 0), plus the total if named."""
    v = F.coalesce(F.col(value), F.lit(0))
    aggs = [F.sum(F.when(F.col(category) == F.lit(cat), v).otherwise(0)).alias(out) for out, cat in categories.items()]
    if total:
        aggs.append(F.sum(v).alias(total))
    return df.groupBy(*keys).agg(*aggs)


def group_means(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Unweighted NULL-skipping means (on a 0/1 flag: a share)."""
    return df.groupBy(*keys).agg(*[F.avg(c).alias(c) for c in columns])


def group_first(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """An attribute constant within the group, taken deterministically (min)."""
    return df.groupBy(*keys).agg(*[F.min(c).alias(c) for c in columns])


def distinct_rows(df: DataFrame, columns: Sequence[str], key: Sequence[str] | None = None,
                  order: str | None = None) -> DataFrame:
    """Distinct projection, or with ``key`` and ``order`` the first row per key
    (least ``order``) via ``min_by`` — one aggregation, no window."""
    if not key:
        return df.select(*columns).distinct()
    rest = [c for c in columns if c not in key]
    first = df.groupBy(*key).agg(F.min_by(F.struct(*rest), F.col(order)).alias("_r"))
    return first.select(*key, *[F.col(f"_r.{c}").alias(c) for c in rest])


# ------------------------------------------------------- sorts and top-k


def sort_rows(df: DataFrame, keys: Sequence[tuple[str, bool]], nulls_first: bool = False) -> DataFrame:
    """Multi-key sort in mixed directions with a stated NULL order."""
    cols = []
    for c, asc in keys:
        col = F.col(c)
        if asc:
            cols.append(col.asc_nulls_first() if nulls_first else col.asc_nulls_last())
        else:
            cols.append(col.desc_nulls_first() if nulls_first else col.desc_nulls_last())
    return df.orderBy(*cols)


def preview(df: DataFrame, n: int, columns: Sequence[str], order: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows of the requested columns that exist; ordered
    first when ``order`` is given (a top-k, not a sample)."""
    have = set(df.columns)
    cols = [c for c in columns if c in have]
    out = df.select(*cols)
    if order:
        out = out.orderBy(*[F.col(c).asc_nulls_first() for c in order if c in have])
    return out.limit(n)


def top_k(df: DataFrame, score: Column | str, k: int, tie_break: Sequence[str] = ()) -> DataFrame:
    """The ``k`` largest rows by ``score`` (Spark keeps a bounded heap per task)."""
    s = F.col(score) if isinstance(score, str) else score
    return df.orderBy(s.desc_nulls_last(), *[F.col(c).asc() for c in tie_break]).limit(k)


# --------------------------------------------------------- set operations


def intersect_values(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows present on both sides."""
    return a.intersect(b)


def except_values(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows of ``a`` absent from ``b``."""
    return a.subtract(b)
