"""Data tests beyond the staged identifiers: measures of the staged tables,
municipal roll-ups against the school panel, and keys, required columns and
accepted values of every intermediate and serving table.

Every job returns its violations; an empty result passes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadro.operators import quality as q
from quadro.operators.reshape import union_vintages
from quadro.plans import specs
from quadro.plans.models import Models, models_for
from quadro.plans.row_rules import COUNT_TABLES, row_rules
from quadro.plans.staging import LANDINGS

COUNT_TABLE_KEY = ["ano", "id_escola"]
MEASURED_KEYS = {
    "land_gdp": ["id_municipio", "ano"], "land_literacy": specs.LITERACY_KEYS, "land_demographics": ["id_municipio"],
    "land_technical_courses": ["ano", "id_escola", "id_area_curso_profissional", "co_curso_educ_profissional"],
} | dict.fromkeys(COUNT_TABLES, COUNT_TABLE_KEY)
MEASURE_COLUMNS = ["tabela", "regra", "coluna", "chave", "valor"]


# ------------------------------------------------------------- staged measures
def repeated_count_keys(m: Models) -> DataFrame:
    """School keys that the 2025 count tables repeat."""
    return union_vintages([q.check_unique(getattr(m.staged, LANDINGS[t][0]), t, COUNT_TABLE_KEY).select(
        "tabela", F.lit("chave_unica").alias("regra"), F.lit("|".join(COUNT_TABLE_KEY)).alias("coluna"), "chave",
        F.col("n").cast("double").alias("valor")) for t in COUNT_TABLES])


def staged_measure_violations(m: Models) -> DataFrame:
    negative = [
        q.violating_columns(getattr(m.staged, LANDINGS[t][0]), row_rules(t)["check_staged_measures"], [q.key_text(keys).alias("chave")], with_value=True)
        .select(F.lit(t).alias("tabela"), F.lit("nao_negativo").alias("regra"), "coluna", "chave", "valor")
        for t, keys in MEASURED_KEYS.items()]
    return union_vintages([*negative, repeated_count_keys(m)]).select(*MEASURE_COLUMNS)


# ----------------------------------------------------------- municipal roll-ups
RESUMMED = {"qt_mat_med": "qt_mat_med_compat", "qt_tur_med": "qt_tur_med_compat", "qt_doc_med": "qt_doc_med_compat",
            "qt_mat_prof_tec": "qt_mat_prof_tec_compat"}


def resum_violations(school_year: DataFrame, supply: DataFrame) -> DataFrame:
    """Municipality-years whose supply differs from the sums of their schools,
    or that only one side has. Both sides are stacked and grouped, so a NULL
    key meets itself."""
    schools = school_year.groupBy("ano", "id_municipio").agg(
        *(F.sum(F.coalesce(F.col(c), F.lit(0)).cast("long")).alias(f"{name}_e") for name, c in RESUMMED.items()))
    municipal = supply.select("ano", "id_municipio", *(F.coalesce(F.col(name), F.lit(0)).cast("long").alias(f"{name}_m") for name in RESUMMED))
    sides = schools.unionByName(municipal, allowMissingColumns=True).groupBy("ano", "id_municipio").agg(
        *(F.max(f"{name}_{side}").alias(f"{name}_{side}") for name in RESUMMED for side in "em"))
    measures = F.array(*(F.struct(F.lit(name).alias("coluna"), F.col(f"{name}_e").alias("esperado"), F.col(f"{name}_m").alias("encontrado"))
                         for name in RESUMMED))
    return sides.select("ano", "id_municipio", F.inline(measures)).where(~F.col("esperado").eqNullSafe(F.col("encontrado"))).select(
        F.lit("build_municipal_supply").alias("tabela"), F.lit("soma").alias("regra"), "ano", "id_municipio", "coluna", "esperado", "encontrado")


def panel_coverage_violations(m: Models) -> DataFrame:
    """Years in which a municipal table lacks, or has too many, municipalities.
    Tables built from the census know new municipalities from the last year on."""
    from_census = {"build_municipal_supply": m.supply, "build_municipal_reform": m.reform, "build_municipal_technical": m.technical}
    dense = {"build_municipal_context": m.context, "build_municipal_panel": m.panel}
    covered = union_vintages([
        df.select(F.lit(t).alias("tabela"), "ano", "id_municipio") for t, df in (from_census | dense).items()
    ]).distinct().groupBy("tabela", "ano").agg(F.count("id_municipio").alias("encontrado"))
    directory = m.staged.directory.select("id_municipio").distinct()
    known = m.staged.demographics.select("id_municipio", F.lit(1).alias("antigo")).distinct()
    expected = directory.join(known, "id_municipio", "left").agg(F.count("*").alias("todos"), F.count("antigo").alias("antigos"))
    years = range(specs.PANEL_FIRST_YEAR, specs.PANEL_LAST_YEAR + 1)
    cells = F.array(*(F.struct(F.lit(t).alias("tabela"), F.lit(y).alias("ano"), (
        F.col("antigos") if t in from_census and y < specs.PANEL_LAST_YEAR else F.col("todos")).alias("esperado"))
        for t in from_census | dense for y in years))
    return expected.select(F.inline(cells)).join(covered, ["tabela", "ano"], "left").select(
        "tabela", F.lit("cobertura").alias("regra"), "ano", F.lit(None).cast("string").alias("id_municipio"),
        F.lit("id_municipio").alias("coluna"), "esperado", F.coalesce("encontrado", F.lit(0)).cast("long").alias("encontrado"),
    ).where("esperado <> encontrado")


def rollup_violations(m: Models) -> DataFrame:
    return resum_violations(m.school_year, m.supply).unionByName(panel_coverage_violations(m))


# ------------------------------------------------------------------ model rules
MODEL_KEY = ["ano", "id_municipio", "id_escola"]
ACCEPTED = {
    "fonte_censo": [specs.SOURCE_HISTORY, specs.SOURCE_2025],
    "periodo_nem": ["pre_nem", "implementacao_nem", "pos_nem"],
    "ano_saeb": [2019, 2021, 2023],
    "tem_saeb_no_ano_flag": [0, 1],
    "tem_historico_tecnico_no_ano": [0, 1],
    "in_oferta_curso_tecnico": [0, 1],
    "tem_em_e_tecnico_no_mesmo_ano": [0, 1],
}


def rule_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table, rule, column and offending value, with the rows that
    hold it. Keys are counted as they are and written out only where they
    repeat; of all other rows only those that break a rule leave the scan."""
    found = []
    for table, df in tables.items():
        keys = [c for c in MODEL_KEY if c in df.columns]
        repeated = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        found.append(repeated.select(F.lit(table).alias("tabela"), F.lit("chave_unica").alias("regra"), F.lit("|".join(keys)).alias("coluna"),
                                     q.key_text(keys).alias("valor"), "n"))

        def state(rule: str, column: str, value: Column) -> Column:
            return F.struct(F.lit(rule).alias("regra"), F.lit(column).alias("coluna"), value.alias("valor"))

        broken = {c: F.col(c).isNull() for c in keys}
        odd = {c: F.coalesce(~F.col(c).isin(*values), F.lit(False)) for c, values in ACCEPTED.items() if c in df.columns}
        stated = [F.when(cond, state("nao_nulo", c, F.lit(q.NULL_TEXT))) for c, cond in broken.items()]
        stated += [F.when(cond, state("valor_aceito", c, F.col(c).cast("string"))) for c, cond in odd.items()]
        rows = df.where(reduce(Column.__or__, [*broken.values(), *odd.values()]))
        found.append(rows.select(F.explode(F.array_compact(F.array(*stated))).alias("dito")).groupBy("dito").agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(table).alias("tabela"), "dito.*", "n"))
    return union_vintages(found)


def model_tables(m: Models) -> dict[str, DataFrame]:
    """The intermediate and serving tables by the job that builds them."""
    return {
        "build_school_year": m.school_year, "build_school_year_courses": m.school_courses, "build_municipal_context": m.context,
        "build_municipal_exam": m.exam, "build_municipal_exam_cycle": m.exam_cycle, "build_municipal_supply": m.supply,
        "build_municipal_reform": m.reform, "build_municipal_technical": m.technical, "build_municipal_panel": m.panel,
        "serve_municipal_panel": m.serving_panel, "serve_municipal_reform": m.serving_reform,
        "serve_municipal_technical": m.serving_technical, "serve_school_secondary": m.serving_school_secondary,
        "serve_school_technical": m.serving_school_technical, "serve_school_combined": m.serving_school_combined,
    }


# ------------------------------------------------------------ query entry points
def check_staged_measures(spark: SparkSession, root: str) -> DataFrame:
    """Negative staged measures, and school keys that the 2025 count tables repeat."""
    return staged_measure_violations(models_for(spark, root))


def check_municipal_rollups(spark: SparkSession, root: str) -> DataFrame:
    """Municipal sums that differ from the school panel, and years in which a
    municipal table covers other municipalities than expected."""
    return rollup_violations(models_for(spark, root, materialize=True))


def check_model_rules(spark: SparkSession, root: str) -> DataFrame:
    """Keys, required columns and accepted values of all models."""
    return rule_violations(model_tables(models_for(spark, root, materialize=True)))
