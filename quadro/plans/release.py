"""Versioned Parquet release of the six serving tables, its data dictionary,
quality and join-cardinality reports, and its checksum manifest."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import quadro
from quadro.operators.reshape import union_vintages
from quadro.plans.descriptions import UndescribedColumnError, describe, unused_parts
from quadro.plans.models import SERVING_KEYS, Models, models_for
from quadro.session import new_run_dir, persist_run_table
from quadro.sources import files
from quadro.sources.sinks import write_csv, write_parquet_release

SCHOOL = [t for t, keys in SERVING_KEYS.items() if "id_escola" in keys]
GRAIN = {t: ("escola/ano" if t in SCHOOL else "municipio/ano") for t in SERVING_KEYS}


def relationships() -> list[tuple[str, str, str, list[str]]]:
    """The joins that the published tables' keys allow: (source, target,
    expected cardinality, keys). The finer table is the source; it has many rows
    per row of a coarser one and at most one per row of an equally fine one."""
    finest_first = sorted(SERVING_KEYS, key=lambda t: -len(SERVING_KEYS[t]))
    return [
        (source, target, "1:0..1" if len(SERVING_KEYS[source]) == len(SERVING_KEYS[target]) else "N:0..1", list(SERVING_KEYS[target]))
        for source, target in combinations(finest_first, 2)
    ]


def quality_report(source: dict[str, DataFrame], released: dict[str, DataFrame]) -> DataFrame:
    """Per released table: source and file rows, columns, surplus duplicate
    keys, NULL-key rows, entities, year span and two verdicts."""
    frames = []
    for table, df in source.items():
        keys = SERVING_KEYS[table]
        entity = "id_municipio" if GRAIN[table] == "municipio/ano" else "id_escola"
        null_key = F.lit(False)
        for k in keys:
            null_key = null_key | F.col(k).isNull()
        per_key = df.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("_n"), F.max(null_key.cast("int")).alias("_null"))
        stats = per_key.agg(
            F.sum("_n").alias("linhas_fonte"),
            (F.sum("_n") - F.count(F.lit(1))).alias("chaves_duplicadas"),
            F.sum(F.when(F.col("_null") == 1, F.col("_n")).otherwise(0)).alias("chaves_nulas"),
        )
        ent = df.agg(F.count_distinct(entity).alias("entidades_distintas"), F.min("ano").alias("ano_minimo"),
                     F.max("ano").alias("ano_maximo"))
        files_rows = released[table].agg(F.count(F.lit(1)).alias("linhas_parquet"))
        one = (stats.withColumn("_k", F.lit(0)).join(ent.withColumn("_k", F.lit(0)), "_k")
               .join(files_rows.withColumn("_k", F.lit(0)), "_k"))
        frames.append(one.select(
            F.lit(table).alias("tabela"), F.lit(GRAIN[table]).alias("grao"),
            F.lit(" + ".join(keys)).alias("chave_natural"), F.col("linhas_fonte").cast("long"),
            F.col("linhas_parquet").cast("long"), F.lit(len(df.columns)).alias("colunas"),
            F.col("chaves_duplicadas").cast("long"), F.col("chaves_nulas").cast("long"),
            F.col("entidades_distintas").cast("long"), "ano_minimo", "ano_maximo",
            (F.col("linhas_fonte") == F.col("linhas_parquet")).alias("parquet_confere"),
            ((F.col("chaves_duplicadas") == 0) & (F.col("chaves_nulas") == 0)).alias("qualidade_chave_aprovada"),
        ))
    return union_vintages(frames)


def cardinality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Measure each declared join: most rows per key on each side, source
    keys and how many find a partner, and whether the declaration holds."""
    frames = []
    per_key_cache: dict[tuple[str, tuple[str, ...]], DataFrame] = {}

    def per_key(table: str, keys: list[str]) -> DataFrame:
        k = (table, tuple(keys))
        if k not in per_key_cache:
            per_key_cache[k] = tables[table].groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
        return per_key_cache[k]

    for source, target, expected, keys in relationships():
        a = per_key(source, keys)
        b = per_key(target, keys).withColumnRenamed("_n", "_m")
        joined = a.join(b, keys, "left")
        stats = joined.agg(
            F.max("_n").alias("max_linhas_por_chave_origem"),
            F.coalesce(F.max("_m"), F.lit(0)).alias("max_linhas_por_chave_destino"),
            F.count(F.lit(1)).alias("chaves_origem"),
            F.count("_m").alias("chaves_origem_com_par"),
        )
        left_one = F.col("max_linhas_por_chave_origem") <= 1
        right_one = F.col("max_linhas_por_chave_destino") <= 1
        observed = F.concat(F.when(left_one, F.lit("1")).otherwise(F.lit("N")), F.lit(":"),
                            F.when(right_one, F.lit("0..1")).otherwise(F.lit("N")))
        holds = right_one & (left_one if expected.startswith("1") else F.lit(True))
        frames.append(stats.select(
            F.lit(source).alias("tabela_origem"), F.lit(target).alias("tabela_destino"),
            F.lit(expected).alias("cardinalidade_esperada"), F.lit(" + ".join(keys)).alias("colunas"),
            F.col("max_linhas_por_chave_origem").cast("long"), F.col("max_linhas_por_chave_destino").cast("long"),
            F.col("chaves_origem").cast("long"), F.col("chaves_origem_com_par").cast("long"),
            observed.alias("cardinalidade_observada"), holds.alias("confere"),
        ))
    return union_vintages(frames)


def dictionary(tables: dict[str, DataFrame]) -> DataFrame:
    """Column dictionary of all published tables: table, grain, position,
    column, type, nullability, key role, whether it links tables, NULL cells and
    description. Fails if a column lacks a description, or a described part of
    names occurs in no column. Each table is read once, to count its NULL cells."""
    columns = {c for df in tables.values() for c in df.columns}
    texts = describe(columns)
    if unused := unused_parts(columns):
        raise UndescribedColumnError(f"no column for {sorted(unused)}")
    keys = ["ano", "id_municipio", "id_escola"]
    frames = []
    for table, df in tables.items():
        grain = "escola/ano" if "id_escola" in df.columns else "municipio/ano"
        cells = [F.struct(
            F.lit(table).alias("tabela"), F.lit(grain).alias("grao"), F.lit(i).alias("posicao"), F.lit(f.name).alias("coluna"),
            F.lit(f.dataType.simpleString()).alias("tipo"), F.lit(f.name not in keys).alias("aceita_nulo"),
            F.lit(f"chave_natural_{keys.index(f.name) + 1}" if f.name in keys else "atributo").alias("papel_na_chave"),
            F.lit(f.name in keys).alias("usada_para_ligacao"), (F.col("linhas") - F.col(f.name)).alias("nulos"),
            F.lit(texts[f.name]).alias("descricao")) for i, f in enumerate(df.schema.fields, 1)]
        filled = df.agg(F.count("*").alias("linhas"), *(F.count(c).alias(c) for c in df.columns))
        frames.append(filled.select(F.inline(F.array(*cells))))
    return union_vintages(frames)


def write_release(spark: SparkSession, root: str, target: str | None = None, version: str | None = None,
                  codec: str = "zstd", overwrite: bool = False) -> DataFrame:
    """Write the six serving tables as release ``v<version>`` under
    ``target`` (a fresh run folder when not given), with its dictionary,
    quality and cardinality reports and a SHA-256 manifest.

    An existing version is refused unless ``overwrite`` is set, which writes
    a new revision beside it (nothing is deleted). Returns the quality report
    of the written release.
    """
    m = models_for(spark, root, materialize=True)
    target = target or new_run_dir(spark, "release")
    version = version or quadro.__version__
    source = m.serving_tables()
    base = write_parquet_release(source, target, version, codec,
                                 {t: ["ano"] for t in SCHOOL}, overwrite=overwrite)
    released = {t: spark.read.parquet(f"{base}/data/{t}").select(*source[t].columns) for t in source}
    report = quality_report(source, released)
    write_csv(report.coalesce(1), f"{base}/reports/quality", sep=",", compression=None)
    write_csv(cardinality_report(released).coalesce(1), f"{base}/reports/relationships", sep=",", compression=None)
    write_csv(dictionary(released).coalesce(1), f"{base}/reports/dictionary", sep=",", compression=None)
    files.write_manifest(spark, base, files.checksum_manifest(spark, base))
    return spark.read.option("header", True).option("inferSchema", True).csv(f"{base}/reports/quality")


def _released(spark: SparkSession, root: str) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    m = models_for(spark, root, materialize=True)
    source = m.serving_tables()
    base = write_parquet_release(source, new_run_dir(spark, "release"), quadro.__version__, "zstd",
                                 {t: ["ano"] for t in SCHOOL})
    released = {t: spark.read.parquet(f"{base}/data/{t}").select(*source[t].columns) for t in source}
    return source, released


def release_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per released table: rows in source and files, columns, duplicate and
    NULL keys, entities, year span and two verdicts."""
    source, released = _released(spark, root)
    return quality_report(source, released)


def release_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Dictionary of the six published tables under the names of their jobs,
    also written as a table of its own."""
    m = models_for(spark, root, materialize=True)
    return persist_run_table(dictionary({
        "serve_municipal_panel": m.serving_panel, "serve_municipal_reform": m.serving_reform,
        "serve_municipal_technical": m.serving_technical, "serve_school_secondary": m.serving_school_secondary,
        "serve_school_technical": m.serving_school_technical, "serve_school_combined": m.serving_school_combined,
    }), "release_dictionary")


def join_cardinality_report(spark: SparkSession, root: str) -> DataFrame:
    """Measured cardinality of the fifteen declared joins of the release."""
    _, released = _released(spark, root)
    return cardinality_report(released)


def checksum_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Seal a folder of delivered files: SHA-256 and size of every file,
    ordered by path, also written as SHA256SUMS at its root."""
    manifest = files.checksum_manifest(spark, root)
    files.write_manifest(spark, root, manifest)
    return manifest
