"""Parsing of text cells into numbers and codes.

Raw census files arrive as text. Spark's plain ``try_cast('2.5' as int)`` gives
NULL, which would silently drop counts written as ``12.0``; integers are
therefore parsed through a whole-number decimal, which rounds half away from
zero, and only text shaped like a decimal number is parsed at all.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, or a
# bare fraction, with an optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _sql_ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


# SQL text of the same parsers, for wide projections built with one
# ``selectExpr`` call (one round trip to the JVM instead of one per column).
_TRIM_SQL = "trim(BOTH ' \\t\\n\\u000B\\u000C\\r' FROM {c})"
_DECIMAL_SQL = DECIMAL_PATTERN.replace("\\", "\\\\")


def parse_int_sql(name: str) -> str:
    """SQL expression of :func:`parse_int` over column ``name``.

    Spark's text-to-decimal cast trims ASCII white space and control
    characters and accepts exactly the decimal forms (with optional exponent),
    so no pattern check is needed: text that is not a number gives NULL.
    """
    return f"try_cast(try_cast({_sql_ident(name)} AS decimal(38,0)) AS int)"


def parse_double_sql(name: str) -> str:
    """SQL expression of :func:`parse_double` over column ``name``."""
    t = _TRIM_SQL.format(c=_sql_ident(name))
    return f"CASE WHEN {t} RLIKE '{_DECIMAL_SQL}' THEN try_cast({t} AS double) END"


# The white-space characters of Java's \s: space, tab, newline, vertical tab,
# form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def trim_ws(c: str | Column) -> Column:
    """Strip white space (not only blanks) at both ends."""
    return F.trim(_col(c).cast("string"), F.lit(WHITE_SPACE))


def parse_int(c: str | Column) -> Column:
    """Trimmed decimal text to int; '12.0' is 12, '2.5' is 3, anything else NULL."""
    return _col(c).cast("string").try_cast("decimal(38,0)").try_cast("int")


def parse_double(c: str | Column) -> Column:
    """Trimmed decimal text ('.' separator) to double; anything else NULL."""
    text = trim_ws(c)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_decimal_comma(c: str | Column) -> Column:
    """Trim, read ',' as the decimal point, parse; '1.234,5' is not a number."""
    return parse_double(F.translate(trim_ws(c), ",", "."))


def clean_code(c: str | Column, width: int | None = None) -> Column:
    """Trimmed code, blank as NULL; codes shorter than ``width`` are left-padded
    with '0' (longer ones are kept whole, never truncated)."""
    text = trim_ws(c)
    text = F.when(text != "", text)
    if width:
        text = F.when(F.length(text) < width, F.lpad(text, width, "0")).otherwise(text)
    return text
