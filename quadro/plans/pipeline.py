"""Entry point that rebuilds every model in dependency order and then runs
the quality suite."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadro.operators.reshape import union_vintages
from quadro.plans.checks import quality_suite
from quadro.plans.models import Models
from quadro.plans.staging import LANDINGS
from quadro.session import new_run_dir, persist_run_table, write_table


def rebuild(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Write every staged, intermediate and serving table below ``target``
    (each read back, so later models start from stored tables), then run
    the quality suite. Returns one row per table and per check."""
    m = Models(spark, root)
    s = m.staged
    rows = [(name, s.land(name, f"{target}/staging/{name}")) for name in LANDINGS]
    intermediate = [
        ("build_school_year", "school_year", ["ano"]), ("build_school_year_courses", "school_courses", ["ano"]),
        ("build_municipal_context", "context", ["ano"]), ("build_municipal_exam", "exam", None),
        ("build_municipal_exam_cycle", "exam_cycle", None), ("build_municipal_supply", "supply", None),
        ("build_municipal_reform", "reform", None), ("build_municipal_technical", "technical", None),
        ("build_municipal_panel", "panel", None),
    ]
    for name, attr, parts in intermediate:
        if attr == "supply":  # the municipal tables share one roll-up
            m._cache["rollup"] = persist_run_table(m.rollup, "rollup")
        stored = write_table(getattr(m, attr), f"{target}/intermediate/{name}", parts)
        m._cache[attr] = stored
        rows.append((name, stored))
    for name, df in m.serving_tables().items():
        parts = ["ano"] if name.startswith("srv_escola") else None
        rows.append((name, write_table(df, f"{target}/serving/{name}", parts)))
    built = union_vintages([
        df.agg(F.count(F.lit(1)).alias("linhas")).select(
            F.lit("modelo").alias("etapa"), F.lit(name).alias("nome"), F.col("linhas").cast("long"),
            F.lit(len(df.columns)).cast("long").alias("colunas"), F.lit(None).cast("boolean").alias("aprovado"))
        for name, df in rows
    ])
    suite = quality_suite(m).select(
        F.lit("teste").alias("etapa"), F.col("verificacao").alias("nome"), F.col("linhas_violadas").alias("linhas"),
        F.lit(None).cast("long").alias("colunas"), "aprovado")
    return built.unionByName(suite)


def rebuild_all_models(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild all models from the raw tables into a fresh run folder, then
    run the quality suite."""
    return rebuild(spark, root, new_run_dir(spark, "rebuild"))
