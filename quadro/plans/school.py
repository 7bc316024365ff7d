"""School-grain intermediate tables: the harmonised school-year panel and the
school-year technical-course roll-up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadro.functions import any_flag, period_label, period_order
from quadro.operators.aggregates import zsum
from quadro.operators.reshape import typed_null
from quadro.plans import specs

SCHOOL_KEY = ["ano", "id_escola"]


def _satellite(df: DataFrame, counts: list[str]) -> DataFrame:
    """A typed 2025 count table reduced to one row per school-year.

    Repeated rows of a school are exact copies, so keeping one per key is exact
    and stops a copy from fanning out the school row.
    """
    return df.where(F.col("id_escola").isNotNull()).select(*SCHOOL_KEY, *counts).dropDuplicates(SCHOOL_KEY)


def school_year(history: DataFrame, schools_2025: DataFrame, enrolments: DataFrame, classes: DataFrame,
                teachers: DataFrame, managers: DataFrame) -> DataFrame:
    """One school-year panel over 2019-2025.

    The 2019-2024 census rows are stacked as they come; 2025 schools are joined
    to their four count tables on (ano, id_escola). All joins share that key,
    so the school side is shuffled once and the partitioning is reused.
    Columns a layout lacks are typed NULLs; ``*_compat`` columns give one
    definition across layouts.
    """
    types = {c: "int" for c in specs.SCHOOL_YEAR_COLUMNS}
    for c in ("co_uf", "sg_uf", "no_uf", "id_municipio", "no_municipio", "id_escola", "no_entidade",
              "fonte_censo", "periodo_nem"):
        types[c] = "string"

    hist = history.withColumns({
        "fonte_censo": F.lit(specs.SOURCE_HISTORY),
        "periodo_nem": period_label("ano"),
        "ordem_periodo_nem": period_order("ano"),
        "in_med_padronizado": F.col("in_med"),
    })

    sat = (
        schools_2025
        .join(_satellite(enrolments, specs.ENROLMENT_2025_COUNTS), SCHOOL_KEY, "left")
        .join(_satellite(classes, specs.CLASS_2025_COUNTS), SCHOOL_KEY, "left")
        .join(_satellite(teachers, specs.TEACHER_2025_COUNTS), SCHOOL_KEY, "left")
        .join(_satellite(managers, specs.MANAGER_2025_COUNTS), SCHOOL_KEY, "left")
    )
    recent = sat.withColumns({
        "fonte_censo": F.lit(specs.SOURCE_2025),
        "periodo_nem": period_label("ano"),
        "ordem_periodo_nem": period_order("ano"),
        "in_prof_tec": F.when(
            (F.coalesce("qt_mat_prof_tec", F.lit(0)) > 0)
            | (F.coalesce("qt_tur_prof_tec", F.lit(0)) > 0)
            | (F.coalesce("qt_doc_prof_tec", F.lit(0)) > 0)
            | (F.col("in_prof") == 1), 1).otherwise(0),
    })
    # the 2025 layout has no whole-school basic, infant or fundamental enrolment
    for absent in ("qt_mat_bas", "qt_mat_inf", "qt_mat_fund", "qt_mat_med_ct"):
        recent = recent.withColumn(absent, typed_null("int"))

    base_cols = [c for c in specs.SCHOOL_YEAR_COLUMNS if not c.endswith("_compat")]

    def project(df: DataFrame) -> DataFrame:
        # one selectExpr keeps plan construction to a single call per branch
        have = set(df.columns)
        return df.selectExpr(*[
            f"CAST({c if c in have else 'NULL'} AS {types[c]}) AS {c}" for c in base_cols
        ])

    unified = project(hist).unionByName(project(recent))
    compat = [
        "coalesce(in_med_padronizado, in_med, 0) AS in_med_compat",
        "CASE WHEN coalesce(in_prof_tec, 0) = 1 OR coalesce(qt_mat_prof_tec, 0) > 0 OR coalesce(qt_tur_prof_tec, 0) > 0"
        " OR coalesce(qt_doc_prof_tec, 0) > 0 THEN 1 ELSE 0 END AS in_prof_tec_compat",
        "CASE WHEN coalesce(qt_mat_med_int, 0) > 0 OR coalesce(qt_tur_med_int, 0) > 0 THEN 1 ELSE 0 END"
        " AS in_em_tempo_integral_compat",
    ] + [f"{src} AS {alias}" for alias, src in specs.SCHOOL_YEAR_COMPAT_ALIASES.items()]
    return unified.selectExpr("*", *compat)


def school_year_courses(courses: DataFrame) -> DataFrame:
    """Technical courses rolled up to one row per school-year.

    Grouped by the ten school attributes exactly (NULLs group together), so a
    school spelt two ways in one year gives two rows. Rows without a school or
    municipality id are dropped first.
    """
    kept = courses.where(F.col("id_municipio").isNotNull() & F.col("id_escola").isNotNull())
    rolled = kept.groupBy(*specs.COURSE_SCHOOL_KEYS).agg(
        F.count_distinct("co_curso_educ_profissional").alias("qt_cursos_tecnicos_distintos"),
        F.count_distinct("id_area_curso_profissional").alias("qt_areas_tecnicas_distintas"),
        *[zsum(c).cast("long").alias(c) for c in specs.COURSE_COUNTS],
    )
    return rolled.select(
        *specs.COURSE_SCHOOL_KEYS,
        period_label("ano").alias("periodo_nem"),
        "qt_cursos_tecnicos_distintos",
        "qt_areas_tecnicas_distintas",
        *specs.COURSE_COUNTS,
        any_flag([], ["qt_curso_tec", "qt_mat_curso_tec"]).alias("in_oferta_curso_tecnico"),
        any_flag([], ["qt_curso_tec_nm", "qt_curso_tec_iftp", "qt_curso_tec_iftp_ct"]).alias("in_oferta_curso_tecnico_nem"),
    )
