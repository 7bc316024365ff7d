"""0/1 indicator expressions and the reform-period buckets."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reform periods: inclusive year ranges, label and ordinal.
PERIODS = (
    (2019, 2021, "pre_nem", 1),
    (2022, 2023, "implementacao_nem", 2),
    (2024, 2025, "pos_nem", 3),
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def any_flag(flags: Iterable[str | Column] = (), counts: Iterable[str | Column] = ()) -> Column:
    """1 when any flag equals 1 or any count is above 0, else 0; never NULL."""
    conds = [F.coalesce(_col(f) == 1, F.lit(False)) for f in flags]
    conds += [F.coalesce(_col(c) > 0, F.lit(False)) for c in counts]
    if not conds:
        return F.lit(0)
    cond = conds[0]
    for extra in conds[1:]:
        cond = cond | extra
    return F.when(cond, 1).otherwise(0)


def all_flags(flags: Iterable[str | Column]) -> Column:
    """1 when every flag equals 1 (NULL counts as 0), else 0."""
    conds = [F.coalesce(_col(f), F.lit(0)) == 1 for f in flags]
    cond = conds[0]
    for extra in conds[1:]:
        cond = cond & extra
    return F.when(cond, 1).otherwise(0)


def availability_flag(condition: Column) -> Column:
    """0/1 marker that a value, a join match or a source year exists."""
    return F.when(condition, 1).otherwise(0)


def period_label(year: str | Column) -> Column:
    """Reform period label of a year, NULL outside 2019-2025."""
    y = _col(year)
    expr = None
    for lo, hi, label, _ in PERIODS:
        expr = (F.when if expr is None else expr.when)(y.between(lo, hi), F.lit(label))
    return expr


def period_order(year: str | Column) -> Column:
    """Ordinal (1, 2, 3) of the reform period of a year, NULL outside it."""
    y = _col(year)
    expr = None
    for lo, hi, _, order in PERIODS:
        expr = (F.when if expr is None else expr.when)(y.between(lo, hi), F.lit(order))
    return expr
