"""Municipal roll-ups that follow new school data.

The store holds the school-year rows and their roll-up, both by year. A delivery
of new or corrected rows replaces the rows of the same school and year. Only the
municipality-years that lose or gain a row are computed again, and years without
delivered rows keep their files. Rows and roll-up change in one commit, so a job
that fails in between can simply be run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadro.operators.aggregates import rollup_with_entities
from quadro.plans.municipal import MUNI_KEY
from quadro.plans.school import SCHOOL_KEY
from quadro.session import persist_run_table
from quadro.sources.versions import Store

SUMS = {"qt_mat_med": "qt_mat_med_compat", "qt_mat_med_int": "qt_mat_med_int_compat", "qt_mat_prof_tec": "qt_mat_prof_tec_compat"}
ROW_COLUMNS = [*SCHOOL_KEY, "id_municipio", "in_med_compat", *SUMS.values()]
ROLLUP_COLUMNS = [*MUNI_KEY, "qt_escolas", "qt_escolas_em", *SUMS]


def roll_up(rows: DataFrame) -> DataFrame:
    """Distinct schools, those with secondary education, and enrolments of each municipality-year."""
    return rollup_with_entities(
        rows, MUNI_KEY, "id_escola", row_sums={name: F.coalesce(F.col(c), F.lit(0)).cast("long") for name, c in SUMS.items()},
        entity_flags={"qt_escolas_em": F.col("in_med_compat") == 1}, distinct_entities="qt_escolas").select(*ROLLUP_COLUMNS)


def store_rollups(store: Store, school_year: DataFrame) -> None:
    """Fill ``store`` with the school-year rows that have a year, and their roll-up."""
    rows = persist_run_table(school_year.where(F.col("ano").isNotNull()).select(*ROW_COLUMNS), "rollup-rows")
    store.commit(store.write("schools", rows, F.col("ano")), store.write("rollup", roll_up(rows), F.col("ano")))


def same_keys(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Semi or anti join on all columns of ``keys``; NULL matches NULL."""
    other = keys.select(*[F.col(c).alias(f"_k_{c}") for c in keys.columns])
    return rows.join(other, [rows[c].eqNullSafe(other[f"_k_{c}"]) for c in keys.columns], how)


def refresh_rollups(store: Store, delivered: DataFrame) -> DataFrame:
    """Apply a delivery of school-year rows and return the whole roll-up with
    ``recalculado``: whether a replaced or delivered row belongs there.

    A school that moves touches both municipalities. A municipality-year left
    without rows disappears. Applying a delivery again changes no figure. Rows
    without a year are ignored.
    """
    new = persist_run_table(delivered.where(F.col("ano").isNotNull()).select(*ROW_COLUMNS), "delivered-rows")
    years = [r.ano for r in new.select("ano").distinct().collect()]
    keys = new.select(*SCHOOL_KEY).distinct()
    old = store.read("schools", years)
    touched = persist_run_table(same_keys(old, keys, "left_semi").select(*MUNI_KEY).union(new.select(*MUNI_KEY)).distinct(), "touched-municipalities")
    rows = persist_run_table(same_keys(old, keys, "left_anti").unionByName(new), "current-rows")
    rolled = same_keys(store.read("rollup", years), touched, "left_anti").unionByName(roll_up(same_keys(rows, touched, "left_semi")))
    if years:
        store.commit(store.write("schools", rows, F.col("ano"), years), store.write("rollup", rolled, F.col("ano"), years))
    marks = touched.select(*[F.col(c).alias(f"_k_{c}") for c in MUNI_KEY], F.lit(True).alias("recalculado"))
    rollup = store.read("rollup")
    return rollup.join(marks, [rollup[c].eqNullSafe(marks[f"_k_{c}"]) for c in MUNI_KEY], "left").select(
        *ROLLUP_COLUMNS, F.coalesce("recalculado", F.lit(False)).alias("recalculado"))
