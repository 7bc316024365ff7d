"""Projection, schema alignment, unpivot and vintage stacking."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def typed_null(dtype: str) -> Column:
    return F.lit(None).cast(dtype)


def column_or_null(df: DataFrame, name: str, dtype: str = "string") -> Column:
    """``df[name]`` when the layout has it, else a typed NULL (absent column)."""
    return F.col(name) if name in df.columns else typed_null(dtype)


def typed_projection(df: DataFrame, spec: Iterable[tuple[str, Column]]) -> DataFrame:
    """One ``select`` of named expressions, in the order given."""
    return df.select(*[expr.alias(name) for name, expr in spec])


def align_schema(df: DataFrame, columns: Iterable[str], types: Mapping[str, str],
                 constants: Mapping[str, object] | None = None) -> DataFrame:
    """Project to ``columns``: absent ones become typed NULLs, constants literals."""
    constants = constants or {}
    have = set(df.columns)
    out = []
    for name in columns:
        if name in constants:
            out.append(F.lit(constants[name]).cast(types.get(name, "string")).alias(name))
        elif name in have:
            out.append(F.col(name))
        else:
            out.append(typed_null(types.get(name, "string")).alias(name))
    return df.select(*out)


def union_vintages(frames: Iterable[DataFrame]) -> DataFrame:
    """Stack yearly layouts by column name, keeping duplicates; missing columns
    become NULL."""
    frames = list(frames)
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


def unpivot_long(df: DataFrame, ids: list[str], columns: list[str], variable: str, value: str,
                 keep_nulls: bool = True) -> DataFrame:
    """Wide to long; NULL cells are kept unless ``keep_nulls`` is False."""
    long = df.unpivot(ids, columns, variable, value)
    if not keep_nulls:
        long = long.where(F.col(value).isNotNull())
    return long
