"""The model graph: every staged, intermediate and serving table of one
data-set folder, built lazily and once per job.

Dependencies (each arrow a function call that extends the logical plan):

    staged schools 2025 -> 2025 count tables, courses
    school history + 2025 tables -> school_year -> supply, reform
    courses -> school_courses;  supply + school_courses -> technical
    exam results -> exam -> exam_cycle
    directory, GDP, demographics, literacy -> context
    context + supply + reform + technical + exam_cycle -> panel -> serving

With ``materialize=True`` the tables read by several consumers — the school-year
panel, the course and municipal roll-ups and the municipal panel — are written
once to a run folder and read back, so their plans are not recomputed by each
consumer and the lineage of the long serving plans is cut.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession

from quadro.plans import municipal, school, serving
from quadro.plans.staging import Staged
from quadro.session import persist_run_table
from quadro.sources.files import folder_signature


class Models:
    def __init__(self, spark: SparkSession, root: str, materialize: bool = False):
        self.spark = spark
        self.root = root
        self.staged = Staged(spark, root)
        self.materialize = materialize
        self._cache: dict[str, DataFrame] = {}

    def _get(self, key: str, build, persist: bool = False, partition_by=None) -> DataFrame:
        if key not in self._cache:
            df = build()
            if persist and self.materialize:
                df = persist_run_table(df, key, partition_by)
            self._cache[key] = df
        return self._cache[key]

    @property
    def census(self) -> DataFrame:
        """The staged 2019-2024 census stored by year: landed by the first job
        that needs it, so jobs of a few years read only their files."""
        return self.staged.land("land_school_census")

    # ---------------------------------------------------------- intermediate
    @property
    def school_year(self) -> DataFrame:
        s = self.staged
        return self._get("school_year", lambda: school.school_year(
            s.school_history, s.school_2025, *s.counts_2025()),
            persist=True, partition_by=["ano"])

    @property
    def school_courses(self) -> DataFrame:
        return self._get("school_courses", lambda: school.school_year_courses(self.staged.courses), persist=True)

    @property
    def context(self) -> DataFrame:
        s = self.staged
        return self._get("context", lambda: municipal.municipal_context(s.directory, s.gdp, s.demographics, s.literacy))

    @property
    def exam(self) -> DataFrame:
        return self._get("exam", lambda: municipal.municipal_exam(self.staged.exam_results))

    @property
    def exam_cycle(self) -> DataFrame:
        return self._get("exam_cycle", lambda: municipal.municipal_exam_cycle(self.exam))

    @property
    def rollup(self) -> DataFrame:
        return self._get("rollup", lambda: municipal.municipal_rollup(self.school_year), persist=True)

    @property
    def course_sums(self) -> DataFrame:
        return self._get("course_sums", lambda: municipal.course_rollup(self.school_courses))

    @property
    def supply(self) -> DataFrame:
        return self._get("supply", lambda: municipal.supply_from_rollup(self.rollup))

    @property
    def reform(self) -> DataFrame:
        return self._get("reform", lambda: municipal.reform_from_rollup(self.rollup))

    @property
    def technical(self) -> DataFrame:
        return self._get("technical", lambda: municipal.municipal_technical(self.supply, self.school_courses))

    @property
    def panel(self) -> DataFrame:
        return self._get("panel", lambda: municipal.municipal_panel(
            self.context, self.rollup, self.course_sums, self.exam_cycle), persist=True)

    # --------------------------------------------------------------- serving
    @property
    def serving_panel(self) -> DataFrame:
        return self._get("serving_panel", lambda: serving.serve_municipal_panel(self.panel))

    @property
    def serving_reform(self) -> DataFrame:
        return self._get("serving_reform", lambda: serving.serve_municipal_reform(self.panel))

    @property
    def serving_technical(self) -> DataFrame:
        return self._get("serving_technical", lambda: serving.serve_municipal_technical(self.technical))

    @property
    def serving_school_secondary(self) -> DataFrame:
        return self._get("serving_school_secondary", lambda: serving.serve_school_secondary(self.school_year, self.panel))

    @property
    def serving_school_technical(self) -> DataFrame:
        return self._get("serving_school_technical", lambda: serving.serve_school_technical(self.school_courses, self.panel))

    @property
    def serving_school_combined(self) -> DataFrame:
        return self._get("serving_school_combined", lambda: serving.serve_school_combined(
            self.serving_school_secondary, self.serving_school_technical))

    def serving_tables(self) -> dict[str, DataFrame]:
        """The six published tables under their release names."""
        return {
            "srv_municipio_ano_painel_educacional": self.serving_panel,
            "srv_municipio_ano_nem": self.serving_reform,
            "srv_municipio_ano_tecnico": self.serving_technical,
            "srv_escola_ano_em": self.serving_school_secondary,
            "srv_escola_ano_tecnico": self.serving_school_technical,
            "srv_escola_ano_em_tecnico": self.serving_school_combined,
        }


_CACHE: dict[tuple, "Models"] = {}
_CACHE_LOCK = threading.Lock()


def models_for(spark: SparkSession, root: str, materialize: bool = False) -> "Models":
    """The model graph of a data-set folder, built once per session.

    Jobs of one session share the analysed plans (and, with ``materialize``,
    the stored school-year and municipal panels) instead of rebuilding them.
    A folder whose listing changed gets a fresh graph.
    """
    key = (spark.sparkContext.applicationId, id(spark), root, materialize, folder_signature(root))
    with _CACHE_LOCK:
        m = _CACHE.get(key)
        if m is None:
            stale = [k for k in _CACHE if k[:4] == key[:4]]
            for k in stale:
                del _CACHE[k]
            m = _CACHE[key] = Models(spark, root, materialize)
        return m


# Natural keys of the six published tables.
SERVING_KEYS = {
    "srv_municipio_ano_painel_educacional": ["ano", "id_municipio"],
    "srv_municipio_ano_nem": ["ano", "id_municipio"],
    "srv_municipio_ano_tecnico": ["ano", "id_municipio"],
    "srv_escola_ano_em": ["ano", "id_municipio", "id_escola"],
    "srv_escola_ano_tecnico": ["ano", "id_municipio", "id_escola"],
    "srv_escola_ano_em_tecnico": ["ano", "id_municipio", "id_escola"],
}


# ------------------------------------------------------------ query entry points
def build_school_year(spark: SparkSession, root: str) -> DataFrame:
    """Harmonised 2019-2025 school-year panel; written partitioned by year."""
    return persist_run_table(models_for(spark, root).school_year, "build_school_year", ["ano"])


def build_school_year_courses(spark: SparkSession, root: str) -> DataFrame:
    """Technical courses rolled up per school-year; written partitioned by year."""
    return persist_run_table(models_for(spark, root).school_courses, "build_school_year_courses", ["ano"])


def build_municipal_context(spark: SparkSession, root: str) -> DataFrame:
    """Dense municipality x year context panel; written partitioned by year."""
    return persist_run_table(models_for(spark, root).context, "build_municipal_context", ["ano"])


def build_municipal_exam(spark: SparkSession, root: str) -> DataFrame:
    """Municipal exam slice per edition with composite score and deltas."""
    return persist_run_table(models_for(spark, root).exam, "build_municipal_exam")


def build_municipal_exam_cycle(spark: SparkSession, root: str) -> DataFrame:
    """Exam editions stretched over their two-year cycle."""
    return persist_run_table(models_for(spark, root).exam_cycle, "build_municipal_exam_cycle")


def build_municipal_supply(spark: SparkSession, root: str) -> DataFrame:
    """Municipality-year educational supply."""
    return persist_run_table(models_for(spark, root, materialize=True).supply, "build_municipal_supply")


def build_municipal_reform(spark: SparkSession, root: str) -> DataFrame:
    """Municipality-year reform indicators."""
    return persist_run_table(models_for(spark, root, materialize=True).reform, "build_municipal_reform")


def build_municipal_technical(spark: SparkSession, root: str) -> DataFrame:
    """Municipality-year technical-education panel."""
    return persist_run_table(models_for(spark, root, materialize=True).technical, "build_municipal_technical")


def build_municipal_panel(spark: SparkSession, root: str) -> DataFrame:
    """The dense municipal panel with availability flags."""
    return persist_run_table(models_for(spark, root, materialize=True).panel, "build_municipal_panel")


def serve_municipal_panel(spark: SparkSession, root: str) -> DataFrame:
    """Published municipal panel (174 columns)."""
    return models_for(spark, root, materialize=True).serving_panel


def serve_municipal_reform(spark: SparkSession, root: str) -> DataFrame:
    """Published reform view of the municipal panel (96 columns)."""
    return models_for(spark, root, materialize=True).serving_reform


def serve_municipal_technical(spark: SparkSession, root: str) -> DataFrame:
    """Published municipal technical panel (35 columns)."""
    return models_for(spark, root, materialize=True).serving_technical


def serve_school_secondary(spark: SparkSession, root: str) -> DataFrame:
    """Published school-year table with municipal context (93 columns)."""
    return models_for(spark, root, materialize=True).serving_school_secondary


def serve_school_technical(spark: SparkSession, root: str) -> DataFrame:
    """Published school-year technical table (44 columns)."""
    return models_for(spark, root, materialize=True).serving_school_technical


def serve_school_combined(spark: SparkSession, root: str) -> DataFrame:
    """Published school-year table with secondary and technical offer (79 columns)."""
    return models_for(spark, root, materialize=True).serving_school_combined
