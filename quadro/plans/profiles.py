"""Profiles of the raw census and exam tables, re-aimed from one-process
notebook routines to Spark jobs over whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadro.functions import clean_code, parse_decimal_comma, parse_int
from quadro.operators import profiling as prof
from quadro.operators.reshape import union_vintages
from quadro.session import new_run_dir
from quadro.sources.tables import RawTables
from quadro.sources.versions import Store

NUMERIC_COLUMNS = {
    "escola_censo": (["QT_MAT_BAS", "QT_MAT_MED", "QT_MAT_MED_INT", "QT_SALAS_UTILIZADAS", "QT_DOC_BAS"], True),
    "saeb_municipio": (["MEDIA_12_LP", "MEDIA_12_MT"], False),
}
VALUE_COUNT_COLUMNS = ["SG_UF", "CO_MUNICIPIO", "TP_DEPENDENCIA", "QT_SALAS_UTILIZADAS"]
KEY_CANDIDATES = {
    "escola_censo": ["NU_ANO_CENSO", "CO_ENTIDADE"],
    "escola_2025": ["CO_ENTIDADE"],
    "matricula_2025": ["CO_ENTIDADE"],
    "saeb_municipio": ["arquivo", "ANO_SAEB", "CO_MUNICIPIO", "DEPENDENCIA_ADM", "LOCALIZACAO"],
}
CODE_COLUMNS = {"escola_censo": ["CO_MUNICIPIO", "CO_ENTIDADE"], "saeb_municipio": ["CO_MUNICIPIO"]}
# Territorial code columns and the directory column that lists their valid values.
VALIDATED_CODES = {
    "escola_censo": {"CO_MUNICIPIO": "id_municipio", "CO_UF": "id_uf", "SG_UF": "sigla_uf"},
    "saeb_municipio": {"CO_MUNICIPIO": "id_municipio", "CO_UF": "id_uf"},
}
STATE_CODE_WIDTH = 2
PREVIEW_COLUMNS = ["NU_ANO_CENSO", "CO_ENTIDADE", "NO_ENTIDADE", "CO_MUNICIPIO", "QT_MAT_ESPECIAL"]


def null_summary(spark: SparkSession, root: str) -> DataFrame:
    """The fifteen school-census columns with most NULL cells."""
    return prof.null_summary(RawTables(spark, root)["escola_censo"], 15)


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Text profile of every school-census column (exact distinct counts)."""
    return prof.column_profile(RawTables(spark, root)["escola_censo"]).orderBy("coluna")


def approx_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Text profile with an estimated distinct count for very large tables."""
    return prof.approx_column_profile(RawTables(spark, root)["escola_censo"]).orderBy("coluna")


def store_yearly_profiles(store: Store, census: DataFrame) -> None:
    """Profile the years of ``census`` (with ``ano``) that ``store`` lacks. Years
    already there are not read."""
    known = [int(y) for y in store.parts("profiles")] if store.number else []
    new = census.where(F.col("ano").isNotNull() & ~F.col("ano").isin(known))
    sketches = prof.column_sketches(new, [c for c in census.columns if c not in ("ano", "NU_ANO_CENSO")], ["ano"])
    store.commit(store.write("profiles", sketches, F.col("ano"), []))


def cumulative_profiles(store: Store) -> DataFrame:
    """Per year and column, the profile of all rows up to that year, added up
    from the stored profiles."""
    years = F.array(*[F.lit(int(y)) for y in sorted(store.parts("profiles"))]).cast("array<int>")
    later = store.read("profiles").withColumn("ano", F.explode(F.filter(years, lambda y: y >= F.col("ano"))))
    return prof.merged_sketches(later, ["ano", "coluna"])


def cumulative_column_profile(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Follow every census column through the years: rows, blanks, distinct
    values and extremes so far. With a ``store`` of earlier calls only new years
    are profiled."""
    profiles = Store(spark, store or new_run_dir(spark, "yearly-profiles"))
    store_yearly_profiles(profiles, RawTables(spark, root)["escola_censo"].withColumn("ano", parse_int("NU_ANO_CENSO")))
    return cumulative_profiles(profiles)


def value_counts(spark: SparkSession, root: str) -> DataFrame:
    """The thirty commonest values of selected school-census columns."""
    return prof.value_counts(RawTables(spark, root)["escola_censo"], VALUE_COUNT_COLUMNS, 30)


def key_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct, repeated keys and rows in repeated keys per candidate key."""
    raw = RawTables(spark, root)
    frames = [
        prof.key_profile(raw[t], keys).select(
            F.lit(t).alias("tabela"), F.lit(", ".join(keys)).alias("colunas_chave"), "*")
        for t, keys in KEY_CANDIDATES.items()
    ]
    return union_vintages(frames)


def _numeric_long(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return union_vintages([prof.numeric_long(raw[t], t, cols, parse) for t, (cols, parse) in NUMERIC_COLUMNS.items()])


def numeric_profile(spark: SparkSession, root: str) -> DataFrame:
    """Exact numeric profile of selected count and score columns."""
    return prof.numeric_profile(_numeric_long(spark, root)).orderBy("tabela", "coluna")


def approx_numeric_profile(spark: SparkSession, root: str) -> DataFrame:
    """Numeric profile with percentiles within 0.1% of n in rank."""
    return prof.numeric_profile(_numeric_long(spark, root), approx=True).orderBy("tabela", "coluna")


def histogram(spark: SparkSession, root: str) -> DataFrame:
    """Forty equal-width bins of secondary enrolment, by census year."""
    raw = RawTables(spark, root)["escola_censo"]
    values = raw.select(F.col("NU_ANO_CENSO").cast("string").alias("grupo"),
                        parse_decimal_comma(F.col("QT_MAT_MED")).alias("x"))
    return prof.histogram(values, "x", "grupo", 40)


def code_shape_summary(spark: SparkSession, root: str) -> DataFrame:
    """Shape of identifier codes: counts, lengths and extremes."""
    raw = RawTables(spark, root)
    return union_vintages([prof.code_shape_summary(raw[t], t, cols) for t, cols in CODE_COLUMNS.items()])


def validate_codes(spark: SparkSession, root: str) -> DataFrame:
    """Share of distinct territorial codes found in the directory, a status
    and the ten least missing codes."""
    raw = RawTables(spark, root)
    directory = raw["municipio_diretorio"]
    frames = []
    for table, mapping in VALIDATED_CODES.items():
        df = raw[table]
        rows = df.agg(F.count(F.lit(1)).alias("n_linhas_lidas"))
        for column, ref_col in mapping.items():
            width = STATE_CODE_WIDTH if column == "CO_UF" else None
            observed = df.select(clean_code(F.col(column).cast("string"), width).alias("v")).where(
                F.col("v").isNotNull()).distinct()
            ref = directory.select(clean_code(F.col(ref_col), None).alias("v")).where(F.col("v").isNotNull()).distinct()
            flagged = observed.join(ref.withColumn("_ok", F.lit(True)), "v", "left")
            # a bounded top-k (per-task heaps), never a global window
            missing = flagged.where(F.col("_ok").isNull()).select("v").orderBy("v").limit(10)
            first_missing = missing.agg(F.array_sort(F.collect_list("v")).alias("primeiros_ausentes"))
            stats = flagged.agg(
                F.count(F.lit(1)).alias("n_valores_observados"), F.count("_ok").alias("n_valores_validos"))
            one = (rows.withColumn("_k", F.lit(0)).join(stats.withColumn("_k", F.lit(0)), "_k")
                   .join(first_missing.withColumn("_k", F.lit(0)), "_k"))
            ratio = F.when(F.col("n_valores_observados") > 0, F.col("n_valores_validos") / F.col("n_valores_observados"))
            frames.append(one.select(
                F.lit(table).alias("tabela"), F.lit(column).alias("coluna"),
                F.col("n_linhas_lidas").cast("long"), F.col("n_valores_observados").cast("long"),
                F.col("n_valores_validos").cast("long"), ratio.alias("compatibilidade"),
                F.when(ratio == 1, "codigo_real_validado").otherwise("codigo_parcialmente_compativel").alias("status"),
                F.coalesce("primeiros_ausentes", F.array().cast("array<string>")).alias("primeiros_ausentes"),
            ))
    return union_vintages(frames)


def preview_rows(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """First rows of the requested school-census columns that exist, in a
    stated order; absent columns are skipped."""
    df = RawTables(spark, root)["escola_censo"]
    have = set(df.columns)
    cols = [c for c in PREVIEW_COLUMNS if c in have]
    return df.select(*cols).orderBy(*[F.col(c).asc_nulls_first() for c in cols]).limit(n)
