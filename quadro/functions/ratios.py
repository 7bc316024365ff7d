"""Guarded ratios and composite scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(num: str | Column, den: str | Column, scale: float = 1.0) -> Column:
    """``num * scale / den`` as double when ``den > 0``, else NULL.

    A NULL numerator stays NULL. Shares, per-capita values and per-1,000 rates
    are all this expression.
    """
    n, d = _col(num), _col(den)
    value = n.cast("double") * F.lit(float(scale)) / d.cast("double")
    return F.when(d > 0, value)


def composite_score(*columns: str | Column) -> Column:
    """Row mean of the subject scores; NULL when any of them is NULL."""
    cols = [_col(c).cast("double") for c in columns]
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return total / F.lit(float(len(cols)))


def coalesce_fallback(*columns: str | Column, default: object = None) -> Column:
    """First non-NULL of ``columns``, else ``default`` (NULL when not given)."""
    cols = [_col(c) for c in columns]
    if default is not None:
        cols.append(F.lit(default))
    return F.coalesce(*cols)
