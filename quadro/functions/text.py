"""Text normalisation, path tagging and correlation-strength labels."""

from __future__ import annotations

import unicodedata
from collections.abc import Mapping

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Correlation strength: (upper bound of |r|, label); at or above the last bound
# the label is STRONG_LABEL.
STRENGTH_BOUNDS = ((0.10, "muito fraca"), (0.30, "fraca"), (0.50, "moderada"))
STRONG_LABEL = "forte"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _strip_marks(value: str | None) -> str | None:
    if value is None:
        return None
    decomposed = unicodedata.normalize("NFKD", value)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


def _make_strip_marks_udf():
    """Arrow-batched accent stripping. Built in a factory so the function is
    shipped by value and executors need nothing but pandas."""
    import unicodedata as ud

    def strip_marks(values: pd.Series) -> pd.Series:
        def one(v: str) -> str:
            return "".join(ch for ch in ud.normalize("NFKD", v) if not ud.combining(ch))

        return values.map(one, na_action="ignore")

    return pandas_udf(strip_marks, StringType())


_strip_marks_udf = _make_strip_marks_udf()


def normalize_name_column(c: str | Column) -> Column:
    """Normalised identifier: trim, drop U+FEFF and accents (NFKD), runs of
    non-alphanumerics to '_', strip '_' at the ends, lower-case.

    Only the accent stripping runs in Python (Arrow-batched); the rest stays
    in JVM expressions.
    """
    text = F.regexp_replace(F.regexp_replace(_col(c), "﻿", ""), r"^\s+|\s+$", "")
    text = _strip_marks_udf(text)
    text = F.regexp_replace(text, "[^0-9A-Za-z]+", "_")
    text = F.regexp_replace(text, "^_+|_+$", "")
    return F.lower(text)


def normalize_name(value: str) -> str:
    """Python twin of :func:`normalize_name_column` for schema-level names."""
    import re

    text = str(value).replace("﻿", "").strip()
    text = _strip_marks(text)
    text = re.sub(r"[^0-9A-Za-z]+", "_", text).strip("_")
    return text.lower()


def tag_path_year(path: str | Column) -> Column:
    """First ``20dd`` in the path as an int year, NULL when there is none."""
    found = F.regexp_extract(_col(path), r"(20[0-9]{2})", 1)
    return F.when(found != "", found.cast("int"))


def tag_path_family(path: str | Column, families: Mapping[str, str]) -> Column:
    """The family of the first pattern of ``families`` (pattern -> family)
    found in the path, whatever its case; NULL when there is none."""
    return F.coalesce(F.lit(None).cast("string"), *(
        F.when(_col(path).rlike(f"(?i){pattern}"), F.lit(family)) for pattern, family in families.items()))


def strength_label(r: str | Column) -> Column:
    """Verbal strength of a correlation by |r|; NULL when r is NULL or NaN."""
    mag = F.abs(_col(r))
    expr = None
    for bound, label in STRENGTH_BOUNDS:
        expr = (F.when if expr is None else expr.when)(mag < bound, F.lit(label))
    expr = expr.otherwise(F.lit(STRONG_LABEL))
    return F.when(_col(r).isNotNull() & ~F.isnan(_col(r)), expr)
