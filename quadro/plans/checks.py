"""The data tests of the staged tables, and the suite that tests all models.

Each ``check_*`` job returns its violations (empty passes). The suite reports one
verdict per check.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadro.operators import quality as q
from quadro.operators.reshape import union_vintages
from quadro.plans import model_checks, specs
from quadro.plans.models import Models, models_for
from quadro.plans.row_rules import COUNT_TABLES, SCHOOL_TABLES, row_rules
from quadro.plans.staging import LANDINGS

def _rows_breaking(m: Models, check: str, key: dict[str, list[str]]) -> list[DataFrame]:
    """tabela, coluna, chave and valor of every cell that breaks a row-level
    check, for the tables whose ``key`` is given."""
    found = []
    for table, columns in key.items():
        rows = getattr(m.staged, LANDINGS[table][0])
        cells = q.violating_columns(rows, row_rules(table)[check], [q.key_text(columns).alias("chave")], with_value=True)
        found.append(cells.select(F.lit(table).alias("tabela"), "coluna", "chave", "valor"))
    return found


def not_null_violations(m: Models) -> DataFrame:
    carried = ["ano", "id_escola", "id_municipio"]
    return union_vintages([
        q.violating_columns(getattr(m.staged, LANDINGS[table][0]), row_rules(table)["check_not_null"], carried).select(
            F.lit(table).alias("tabela"), "coluna", *carried)
        for table in (*SCHOOL_TABLES, *COUNT_TABLES, "land_technical_courses")])


def unique_key_violations(m: Models) -> DataFrame:
    s = m.staged
    return union_vintages([
        q.check_unique(s.school_history, "land_school_census", ["ano", "id_escola"]),
        q.check_unique(s.school_2025, "land_school_census_2025", ["ano", "id_escola"]),
        q.check_unique(s.exam_results, "land_exam_results", specs.EXAM_KEY),
        q.check_unique(s.courses, "land_technical_courses",
                       ["ano", "id_escola", "id_area_curso_profissional", "co_curso_educ_profissional"]),
        q.check_unique(s.directory, "land_directory", ["id_municipio"]),
        q.check_unique(s.gdp, "land_gdp", ["id_municipio", "ano"]),
    ])


def accepted_value_violations(m: Models) -> DataFrame:
    s = m.staged
    frames = [
        q.check_accepted_values(s.exam_results, "land_exam_results", "dependencia_adm", specs.ACCEPTED_NETWORKS),
        q.check_accepted_values(s.exam_results, "land_exam_results", "localizacao", specs.ACCEPTED_LOCATIONS),
    ]
    for table, df in (("land_school_census", s.school_history), ("land_school_census_2025", s.school_2025)):
        frames += [
            q.check_accepted_values(df, table, "tp_dependencia", [1, 2, 3, 4]),
            q.check_accepted_values(df, table, "tp_localizacao", [1, 2]),
            q.check_values_in(df, table, "sg_uf", s.directory, "sigla_uf"),
        ]
    frames += [
        q.check_accepted_values(s.directory, "land_directory", "nome_regiao", specs.ACCEPTED_REGIONS),
        q.check_accepted_values(s.literacy, "land_literacy", "sexo", specs.ACCEPTED_SEX),
        q.check_accepted_values(s.literacy, "land_literacy", "cor_raca", specs.ACCEPTED_RACE),
        q.check_accepted_values(s.literacy, "land_literacy", "alfabetizacao", specs.ACCEPTED_LITERACY),
    ]
    return union_vintages(frames)


def relationship_violations(m: Models) -> DataFrame:
    s = m.staged
    children = {
        "land_school_census": s.school_history,
        "land_school_census_2025": s.school_2025,
        "land_exam_results": s.exam_results,
        "land_gdp": s.gdp,
        "land_demographics": s.demographics,
        "land_literacy": s.literacy,
    }
    frames = [q.check_values_in(df, t, "id_municipio", s.directory, "id_municipio") for t, df in children.items()]
    courses = s.courses.where(F.col("ano").isin(2023, 2024) & F.col("id_escola").isNotNull())
    orphans = courses.join(s.school_history.select("ano", "id_escola").distinct(), ["ano", "id_escola"], "left_anti")
    frames.append(orphans.groupBy("id_escola").count().select(
        F.lit("land_technical_courses").alias("tabela"), F.lit("id_escola").alias("coluna"),
        F.col("id_escola").alias("valor"), F.col("count").alias("n")))
    return union_vintages(frames)


def range_violations(m: Models) -> DataFrame:
    return union_vintages(_rows_breaking(m, "check_ranges", {
        "land_school_census": ["ano", "id_escola"], "land_demographics": ["id_municipio"], "land_exam_results": specs.EXAM_KEY}))


def band_range_violations(m: Models) -> DataFrame:
    return q.violating_columns(m.staged.exam_results, row_rules("land_exam_results")["check_band_ranges"],
                               ["ano_saeb", "id_municipio", "dependencia_adm", "localizacao"], with_value=True)


def row_count_violations(m: Models) -> DataFrame:
    s = m.staged
    lit_ = s.literacy.agg(F.count(F.lit(1)).alias("linhas"),
                          (F.count_distinct("id_municipio") * specs.LITERACY_CELLS_PER_MUNICIPALITY).alias("esperado"))
    gdp = s.gdp.agg(F.count(F.lit(1)).alias("linhas"),
                    (F.count_distinct("id_municipio") * len(specs.GDP_YEARS)).alias("esperado"))
    directory = s.directory.agg(F.count(F.lit(1)).alias("linhas"), F.count_distinct("id_municipio").alias("esperado"))
    years = specs.PANEL_LAST_YEAR - specs.PANEL_FIRST_YEAR + 1
    context = m.context.agg(F.count(F.lit(1)).alias("linhas")).withColumn("_k", F.lit(0)).join(
        s.directory.agg((F.count(F.lit(1)) * years).alias("esperado")).withColumn("_k", F.lit(0)), "_k").drop("_k")
    frames = [df.select(F.lit(t).alias("tabela"), F.col("linhas").cast("long"), F.col("esperado").cast("long"))
              for t, df in (("land_literacy", lit_), ("land_gdp", gdp), ("land_directory", directory),
                            ("build_municipal_context", context))]
    return union_vintages(frames).where(F.col("linhas") != F.col("esperado"))


def coverage_violations(m: Models) -> DataFrame:
    s = m.staged
    spark = m.spark
    years = spark.range(specs.PANEL_FIRST_YEAR, specs.PANEL_LAST_YEAR + 1).select(F.col("id").cast("int").alias("ano"))
    found = union_vintages([
        s.school_history.where(F.col("ano").between(specs.PANEL_FIRST_YEAR, specs.PANEL_LAST_YEAR - 1)).select("ano", "id_municipio"),
        s.school_2025.where(F.col("ano") == specs.PANEL_LAST_YEAR).select("ano", "id_municipio"),
    ]).groupBy("ano").agg(F.count_distinct("id_municipio").alias("encontrados"))
    directory = s.directory.select("id_municipio")
    with_demo = directory.join(s.demographics.select("id_municipio"), "id_municipio", "left_semi").agg(
        F.count(F.lit(1)).alias("_e_hist"))
    all_dir = directory.agg(F.count(F.lit(1)).alias("_e_all"))
    expected = years.withColumn("_k", F.lit(0)).join(with_demo.withColumn("_k", F.lit(0)), "_k").join(
        all_dir.withColumn("_k", F.lit(0)), "_k")
    expected = expected.select("ano", F.when(F.col("ano") == specs.PANEL_LAST_YEAR, F.col("_e_all"))
                               .otherwise(F.col("_e_hist")).cast("long").alias("esperados"))
    joined = expected.join(found, "ano", "left").select(
        "ano", F.coalesce("encontrados", F.lit(0)).cast("long").alias("encontrados"), "esperados")
    return joined.where(F.col("encontrados") != F.col("esperados")).orderBy("ano")


def structural_null_violations(m: Models) -> DataFrame:
    return union_vintages(_rows_breaking(m, "check_structural_nulls", {
        "land_exam_results": specs.EXAM_KEY, "land_school_census": ["ano", "id_escola"]})).drop("valor")


def reconciliation_violations(m: Models, how: str = "inner") -> DataFrame:
    detail = m.staged.courses.where(F.col("id_municipio").isNotNull() & F.col("id_escola").isNotNull())
    return q.check_reconciliation(detail, m.school_courses, ["ano", "id_escola", "id_municipio"],
                                  ["qt_curso_tec", "qt_mat_curso_tec"], how)


CHECKS = {
    "check_not_null": not_null_violations,
    "check_unique_keys": unique_key_violations,
    "check_accepted_values": accepted_value_violations,
    "check_relationships": relationship_violations,
    "check_ranges": range_violations,
    "check_band_ranges": band_range_violations,
    "check_row_counts": row_count_violations,
    "check_coverage": coverage_violations,
    "check_structural_nulls": structural_null_violations,
    "check_reconciliation": reconciliation_violations,
    "check_staged_measures": model_checks.staged_measure_violations,
    "check_municipal_rollups": model_checks.rollup_violations,
    "check_model_rules": lambda m: model_checks.rule_violations(model_checks.model_tables(m)),
}


JOBS_AT_ONCE = 6
# Checks of single rows, counted in full while the staged tables are landed.
COUNTED_ON_LANDING = ["check_not_null", "check_ranges", "check_band_ranges", "check_structural_nulls"]


def quality_suite(m: Models) -> DataFrame:
    """One row per check: violating rows and verdict.

    Row-level checks were counted while the staged tables were landed. The
    others compare rows or tables; each is a job of its own over the stored
    tables, and several run side by side, since most are short.
    """
    cells = m.staged.violating_cells()
    compared = {name: [check] for name, check in CHECKS.items() if name not in COUNTED_ON_LANDING}
    compared["check_staged_measures"] = [model_checks.repeated_count_keys]
    compared["check_model_rules"] = [
        lambda m, table=table, df=df: model_checks.rule_violations({table: df}) for table, df in model_checks.model_tables(m).items()]
    with ThreadPoolExecutor(JOBS_AT_ONCE) as jobs:
        counts = {name: [jobs.submit(lambda f=f: f(m).count()) for f in parts] for name, parts in compared.items()}
        violated = {name: cells.get(name, 0) + sum(job.result() for job in counts.get(name, [])) for name in CHECKS}
    return m.spark.createDataFrame([(name, n, n == 0) for name, n in violated.items()], "verificacao string, linhas_violadas long, aprovado boolean")


# ------------------------------------------------------------ query entry points
def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Staged rows missing a required identifier."""
    return not_null_violations(models_for(spark, root))


def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    """Natural keys held by more than one staged row."""
    return unique_key_violations(models_for(spark, root))


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Values outside each column's accepted domain."""
    return accepted_value_violations(models_for(spark, root))


def check_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Foreign keys without a parent."""
    return relationship_violations(models_for(spark, root))


def check_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Staged cells breaking numeric bounds."""
    return range_violations(models_for(spark, root))


def check_band_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Exam band percentages outside 0-100."""
    return band_range_violations(models_for(spark, root))


def check_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Staged row counts that differ from the count their grain implies."""
    return row_count_violations(models_for(spark, root))


def check_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Census years whose municipality coverage differs from the expected one."""
    return coverage_violations(models_for(spark, root))


def check_structural_nulls(spark: SparkSession, root: str) -> DataFrame:
    """Staged values their year's layout cannot carry."""
    return structural_null_violations(models_for(spark, root))


def check_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Course roll-up groups that do not re-sum to their detail."""
    return reconciliation_violations(models_for(spark, root))


def run_quality_suite(spark: SparkSession, root: str) -> DataFrame:
    """Run every data test over all models; one verdict per check."""
    return quality_suite(models_for(spark, root, materialize=True))
