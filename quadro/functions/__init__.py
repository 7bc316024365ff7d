"""Column-level helpers: all built from JVM-side Spark expressions."""

from quadro.functions.flags import all_flags, any_flag, availability_flag, period_label, period_order
from quadro.functions.parsing import clean_code, parse_decimal_comma, parse_double, parse_int, trim_ws
from quadro.functions.ratios import coalesce_fallback, composite_score, safe_ratio
from quadro.functions.text import normalize_name_column, strength_label, tag_path_family, tag_path_year

__all__ = [
    "all_flags",
    "any_flag",
    "availability_flag",
    "clean_code",
    "coalesce_fallback",
    "composite_score",
    "normalize_name_column",
    "parse_decimal_comma",
    "parse_double",
    "parse_int",
    "period_label",
    "period_order",
    "safe_ratio",
    "strength_label",
    "tag_path_family",
    "tag_path_year",
    "trim_ws",
]
