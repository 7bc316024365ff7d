"""Row-level data tests of the staged tables: for each check, the columns it
looks at and when a cell breaks it.

The jobs that list violations and the counts taken while a table is landed both
use these conditions, so they cannot disagree.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from quadro.plans import specs

SCHOOL_ID_CHECKED = ["ano", "co_uf", "sg_uf", "id_municipio", "id_escola"]
SCHOOL_TABLES = ["land_school_census", "land_school_census_2025"]
COUNT_TABLES = {
    "land_enrolments_2025": specs.ENROLMENT_2025_COUNTS, "land_classes_2025": specs.CLASS_2025_COUNTS,
    "land_teachers_2025": specs.TEACHER_2025_COUNTS, "land_managers_2025": specs.MANAGER_2025_COUNTS,
}
# Measures that may not be negative. Those with other bounds are under check_ranges.
POSITIVE_AREA, SHARE = "area", "taxa_alfabetizacao"
MEASURES = {
    "land_gdp": ["pib"],
    "land_literacy": ["populacao"],
    "land_demographics": [c for c in specs.DEMOGRAPHIC_INT + specs.DEMOGRAPHIC_DOUBLE if c not in (POSITIVE_AREA, SHARE)],
    "land_technical_courses": specs.COURSE_COUNTS,
} | COUNT_TABLES


def missing(columns: Iterable[str]) -> dict[str, Column]:
    return {c: F.col(c).isNull() for c in columns}


def outside(bounds: dict[str, Column]) -> dict[str, Column]:
    """Broken bounds; NULL passes."""
    return {c: F.coalesce(~bound, F.lit(False)) for c, bound in bounds.items()}


def row_rules(table: str) -> dict[str, dict[str, Column]]:
    """The violated conditions by check and column of a staged table."""
    rules: dict[str, dict[str, Column]] = {}
    if table in SCHOOL_TABLES:
        rules["check_not_null"] = missing(SCHOOL_ID_CHECKED)
    elif table in COUNT_TABLES or table == "land_technical_courses":
        rules["check_not_null"] = missing(["ano", "id_escola"])
    if table in MEASURES:
        rules["check_staged_measures"] = outside({c: F.col(c) >= 0 for c in MEASURES[table]})
    if table == "land_school_census":
        rules["check_ranges"] = outside({c: F.col(c) >= 0 for c in specs.SCHOOL_HISTORY_COLUMNS if c.startswith("qt_")})
        early = F.coalesce(F.col("ano") < specs.HISTORY_LATE_COLUMNS_FROM, F.lit(False))
        rules["check_structural_nulls"] = {c: early & F.col(c).isNotNull() for c in specs.HISTORY_LATE_COLUMNS}
    if table == "land_demographics":
        rules["check_ranges"] = outside({POSITIVE_AREA: F.col(POSITIVE_AREA) > 0, SHARE: F.col(SHARE).between(0, 1)})
    if table == "land_exam_results":
        rules["check_ranges"] = outside({c: F.col(c).between(0, 1000) for c in specs.EXAM_MEANS})
        rules["check_band_ranges"] = outside({b: F.col(b).between(0, 100) for b in specs.BAND_COLUMNS})
        yearless = F.coalesce(F.col("ano_saeb").isin(*specs.YEARLESS_EDITIONS), F.lit(False))
        rules["check_structural_nulls"] = {
            b: yearless & F.col(b).isNotNull() for b in specs.BAND_COLUMNS if b.endswith(tuple(specs.BANDS_ABSENT_IN_YEARLESS))}
    return rules


def violation_counts(table: str) -> dict[str, Column]:
    """Per check, the number of violating cells in a row of a staged table."""
    return {check: sum((F.when(broken, 1).otherwise(0) for broken in conditions.values()), F.lit(0))
            for check, conditions in row_rules(table).items()}
