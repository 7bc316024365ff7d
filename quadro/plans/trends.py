"""Studies of the school panel over time: territorial figures, schools that open,
close and move, the subject areas of technical education, schools before and
after they adopt full-time education, and an adjusted change model."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quadro.functions import safe_ratio
from quadro.operators.aggregates import rollup_with_entities
from quadro.plans.models import Models, models_for
from quadro.plans.studies import fulltime_change_frame

COUNTRY = "Brasil"
ENROLMENTS = {"qt_mat_med": "qt_mat_med_compat", "qt_mat_med_int": "qt_mat_med_int_compat", "qt_mat_prof_tec": "qt_mat_prof_tec_compat"}


# ---------------------------------------------------------- territorial report
def territorial_report_frame(m: Models) -> DataFrame:
    """Schools are summed per municipality first, so the rows that are repeated
    for state, region and country are few and no task holds a whole country."""
    sums = [F.sum(F.coalesce(F.col(c), F.lit(0)).cast("long")).alias(name) for name, c in ENROLMENTS.items()]
    schools = m.school_year.where(F.col("ano").isNotNull()).groupBy("ano", "id_municipio", "id_escola").agg(
        *sums, F.max(F.when(F.col("in_med_compat") == 1, 1).otherwise(0)).alias("em"))
    placed = schools.join(m.staged.directory.select("id_municipio", "sigla_uf", "nome_regiao"), "id_municipio", "left")
    levels = F.array(*(F.struct(F.lit(level).alias("nivel"), name.alias("territorio")) for level, name in (
        ("uf", F.col("sigla_uf")), ("regiao", F.col("nome_regiao")), ("pais", F.lit(COUNTRY)))))
    rows = placed.select("*", F.inline(levels)).where(F.col("territorio").isNotNull())
    # a school may have rows in two municipalities of one territory and counts once
    totals = rollup_with_entities(rows, ["ano", "nivel", "territorio"], "id_escola",
                                  row_sums={name: F.col(name) for name in ENROLMENTS},
                                  entity_flags={"qt_escolas_em": F.col("em") == 1}, distinct_entities="qt_escolas")
    return totals.select(
        "ano", "nivel", "territorio", "qt_escolas", "qt_escolas_em", *ENROLMENTS,
        safe_ratio("qt_mat_med_int", "qt_mat_med").alias("prop_mat_em_integral"),
        safe_ratio("qt_escolas_em", "qt_escolas").alias("prop_escolas_em"),
    ).orderBy("ano", "nivel", "territorio")


def territorial_report(spark: SparkSession, root: str) -> DataFrame:
    """Schools and secondary and technical enrolment per year for every state,
    region and the country; shares are ratios of totals."""
    return territorial_report_frame(models_for(spark, root, materialize=True))


# ------------------------------------------------------------- school turnover
TURNOVER_YEARS = (2020, 2025)  # years that have a year before them


def school_turnover_frame(school_year: DataFrame) -> DataFrame:
    """Every school-year counts for its own year and as the past of the next
    one, so one grouping by school and year shows what changed, without a join.
    A school that pauses closes and opens again."""
    here = F.struct("ano", F.lit(True).alias("here"), F.lit(False).alias("past"), F.col("id_municipio").alias("now"),
                    F.lit(None).cast("string").alias("before"), F.lit(0).cast("long").alias("pupils"))
    past = F.struct((F.col("ano") + 1).alias("ano"), F.lit(False).alias("here"), F.lit(True).alias("past"), F.lit(None).cast("string").alias("now"),
                    F.col("id_municipio").alias("before"), F.coalesce(F.col("qt_mat_med_compat"), F.lit(0)).cast("long").alias("pupils"))
    schools = school_year.where(F.col("ano").isNotNull()).select("id_escola", F.inline(F.array(here, past))).where(
        F.col("ano").between(*TURNOVER_YEARS)).groupBy("ano", "id_escola").agg(
        F.max("here").alias("here"), F.max("past").alias("past"), F.min("now").alias("now"), F.min("before").alias("before"),
        F.max("pupils").alias("pupils"))
    moved = F.col("here") & F.col("past") & ~F.col("now").eqNullSafe(F.col("before"))
    closed = ~F.col("here")
    nothing = F.lit(0).cast("long")

    def side(municipality: str, **figures: Column) -> Column:
        names = ["qt_escolas", "abertas", "fechadas", "chegadas", "saidas", "qt_mat_med_fechadas"]
        return F.struct(F.col(municipality).alias("id_municipio"), *(figures.get(n, nothing).cast("long").alias(n) for n in names))

    arrival = side("now", qt_escolas=F.lit(1), abertas=~F.col("past"), chegadas=moved)
    departure = side("before", fechadas=closed, saidas=moved, qt_mat_med_fechadas=F.when(closed, F.col("pupils")).otherwise(0))
    sides = F.array_compact(F.array(F.when(F.col("here"), arrival), F.when(F.col("past"), departure)))
    rows = schools.select("ano", F.inline(sides))
    return rows.groupBy("ano", "id_municipio").agg(*(F.sum(c).alias(c) for c in rows.columns[2:])).orderBy("ano", "id_municipio")


def school_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Schools that open, close, arrive and leave per municipality and year, and
    the secondary pupils that the closed ones had."""
    return school_turnover_frame(models_for(spark, root).school_year)


# ------------------------------------------------------ technical subject areas
def technical_area_report_frame(courses: DataFrame) -> DataFrame:
    """Shares are of all technical enrolments of a year; an area is called by its
    commonest name. Everything after the two groupings has one row per area and year."""
    area = "id_area_curso_profissional"
    rows = courses.where(F.col("ano").isNotNull())
    spelt = rows.select(area, F.trim("no_area_curso_profissional").alias("no_area")).where("no_area <> ''").groupBy(area, "no_area").count()
    names = spelt.groupBy(area).agg(F.min(F.struct(-F.col("count"), "no_area"))["no_area"].alias("no_area"))
    totals = rows.groupBy("ano", area).agg(
        F.count_distinct("id_escola").alias("qt_escolas"), F.count_distinct("co_curso_educ_profissional").alias("qt_cursos"),
        F.coalesce(F.sum(F.col("qt_mat_curso_tec").cast("long")), F.lit(0)).alias("qt_mat"))
    shares = totals.withColumn("prop_mat", safe_ratio("qt_mat", F.sum("qt_mat").over(Window.partitionBy("ano"))))
    by_year = Window.partitionBy(area).orderBy("ano")
    change = F.when(F.lag("ano").over(by_year) == F.col("ano") - 1, F.col("prop_mat") - F.lag("prop_mat").over(by_year))
    changes = shares.withColumn("delta_prop_mat", change)
    return changes.join(names.withColumnRenamed(area, "named"), F.col(area).eqNullSafe(F.col("named")), "left").select(
        "ano", area, "no_area", "qt_escolas", "qt_cursos", "qt_mat", "prop_mat", "delta_prop_mat").orderBy("ano", area)


def technical_area_report(spark: SparkSession, root: str) -> DataFrame:
    """Schools, courses, enrolments and enrolment shares of technical education
    by subject area and year, with the change from the year before."""
    return technical_area_report_frame(models_for(spark, root).staged.courses)


# -------------------------------------------------------- adoption event study
def adoption_event_study_frame(m: Models) -> DataFrame:
    """Years are counted from a school's first full-time year. Schools that are
    full-time in their first known year are left out: they may have adopted
    earlier."""
    rows = m.school_year.where((F.col("in_med_compat") == 1) & F.col("ano").isNotNull()).distinct().select(
        "ano", "id_escola", "in_em_tempo_integral_compat", "qt_mat_med", "qt_mat_med_int", "qt_mat_prof_tec")
    years = rows.groupBy("id_escola").agg(
        F.min("ano").alias("primeiro"), F.min(F.when(F.col("in_em_tempo_integral_compat") == 1, F.col("ano"))).alias("adocao"))
    followed = rows.join(years.where("primeiro < adocao"), "id_escola").withColumn("anos_desde_adocao", F.col("ano") - F.col("adocao"))

    def total(name: str) -> Column:
        return F.sum(F.col(name).cast("long")).alias(name)

    # per school first: a handful of years would otherwise count all schools in as many tasks
    per_school = followed.groupBy("anos_desde_adocao", "id_escola").agg(
        total("qt_mat_med"), total("qt_mat_med_int"), total("qt_mat_prof_tec"),
        F.count("qt_mat_med").alias("n_med"), F.count("qt_mat_prof_tec").alias("n_tec"))
    return per_school.groupBy("anos_desde_adocao").agg(
        F.count("id_escola").alias("qt_escolas"),
        safe_ratio(F.sum("qt_mat_med"), F.sum("n_med")).alias("media_mat_med"),
        safe_ratio(F.sum("qt_mat_prof_tec"), F.sum("n_tec")).alias("media_mat_prof_tec"),
        safe_ratio(F.coalesce(F.sum("qt_mat_med_int"), F.lit(0)), F.sum("qt_mat_med")).alias("prop_mat_em_integral"),
    ).orderBy("anos_desde_adocao")


def adoption_event_study(spark: SparkSession, root: str) -> DataFrame:
    """Secondary schools by years since they first offered full-time education."""
    return adoption_event_study_frame(models_for(spark, root))


# -------------------------------------------------------- adjusted change model
LEAST_INDEPENDENCE = 1e-10  # smallest eigenvalue of the predictors' correlations


def least_squares(rows: DataFrame, outcome: str, predictors: dict[str, str], constant: str = "constante") -> DataFrame:
    """Ordinary least squares of ``outcome`` on a constant and ``predictors``
    (term name -> column): termo, coeficiente, erro_padrao, n and r2.

    Rows with a null or non-finite value are left out. One aggregation gives the
    means and covariances, from which the terms follow; no row reaches the
    driver. With too few rows or dependent predictors the estimates are NULL.
    """
    columns = [*predictors.values(), outcome]
    usable = rows.select(*(F.col(c).cast("double").alias(c) for c in columns))
    for c in columns:
        usable = usable.where(F.abs(c) < math.inf)  # NaN is greater than any number
    size = len(columns)
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    n, *found = usable.agg(F.count("*"), *(F.avg(c) for c in columns), *(F.covar_pop(columns[i], columns[j]) for i, j in pairs)).first()
    terms, estimates, r2 = [constant, *predictors], [(None, None)] * size, None
    if n > size:
        mean, spread = np.array(found[:size]), np.zeros((size, size))
        for (i, j), value in zip(pairs, found[size:]):
            spread[i, j] = spread[j, i] = value
        inner, with_outcome, total = spread[:-1, :-1], spread[:-1, -1], spread[-1, -1]
        scale = np.sqrt(np.diag(inner))
        if (scale > 0).all() and np.linalg.eigvalsh(inner / np.outer(scale, scale))[0] > LEAST_INDEPENDENCE:
            inverse = np.linalg.inv(inner / np.outer(scale, scale)) / np.outer(scale, scale)
            slopes = inverse @ with_outcome
            left = max(0.0, total - slopes @ with_outcome)
            variance = left * n / (n - size)
            errors = np.sqrt(variance / n * np.append(1 + mean[:-1] @ inverse @ mean[:-1], np.diag(inverse)))
            values = np.append(mean[-1] - slopes @ mean[:-1], slopes)
            estimates = list(zip(values.tolist(), errors.tolist()))
            r2 = float(1 - left / total) if total > 0 else None
    return rows.sparkSession.createDataFrame(
        [(t, *e, n, r2) for t, e in zip(terms, estimates)], "termo string, coeficiente double, erro_padrao double, n long, r2 double")


def adjusted_change_model(spark: SparkSession, root: str) -> DataFrame:
    """Change in exam score explained by the change in full-time enrolment with
    income and literacy held constant."""
    rows = fulltime_change_frame(models_for(spark, root)).where("pib_per_capita_2023 > 0").withColumn("ln_pib", F.ln("pib_per_capita_2023"))
    return least_squares(rows, "delta_saeb_2019_2023", {
        "delta_integral": "delta_prop_mat_em_integral_2019_2023", "ln_pib_per_capita": "ln_pib",
        "taxa_alfabetizacao": "taxa_alfabetizacao_2023"})
