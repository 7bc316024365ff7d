"""Table and column profiles computed as Spark aggregations.

Column-wise profiles reshape the table once to long (column, value) pairs and
aggregate per column, so a wide table costs one scan and one shuffle rather
than one job per column. Exact distinct counts collapse values first; top-k
lists keep only k rows per column through a ranked window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadro.functions import parse_decimal_comma, trim_ws
from quadro.operators.stats import exact_percentiles


def long_values(df: DataFrame, columns: Sequence[str], blank_nulls: bool = True, trim: bool = True) -> DataFrame:
    """(coluna, valor) pairs: one per row and column, values as text."""
    def prep(c: str):
        v = F.col(c).cast("string")
        v = trim_ws(v) if trim else v
        return F.coalesce(v, F.lit("")) if blank_nulls else v

    pairs = F.array(*[F.struct(F.lit(c).alias("coluna"), prep(c).alias("valor")) for c in columns])
    return df.select(F.explode(pairs).alias("_p")).select("_p.coluna", "_p.valor")


def null_summary(df: DataFrame, k: int = 15) -> DataFrame:
    """NULL cells per column and their percentage (2 decimals, half to even);
    the k columns with most NULLs, ties by name."""
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    long = counts.unpivot(["_rows"], df.columns, "coluna", "nulos")
    return long.select(
        "coluna", F.col("nulos").cast("long").alias("nulos"),
        F.bround(F.col("nulos") * 100.0 / F.col("_rows"), 2).alias("percentual"),
    ).orderBy(F.desc("nulos"), "coluna").limit(k)


def column_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column, on trimmed text (NULL as blank): rows, blanks, blank
    fraction, exact distinct non-blank values, least and greatest non-blank
    value by code point."""
    columns = list(columns or df.columns)
    per_value = long_values(df, columns).groupBy("coluna", "valor").agg(F.count(F.lit(1)).alias("_n"))
    filled = F.col("valor") != ""
    out = per_value.groupBy("coluna").agg(
        F.sum("_n").alias("linhas"),
        F.coalesce(F.sum(F.when(~filled, F.col("_n"))), F.lit(0)).alias("vazios"),
        F.count_if(filled).alias("distintos"),
        F.min(F.when(filled, F.col("valor"))).alias("minimo"),
        F.max(F.when(filled, F.col("valor"))).alias("maximo"),
    )
    return out.select(
        "coluna", F.col("linhas").cast("long"), F.col("vazios").cast("long"),
        (F.col("vazios") / F.col("linhas")).alias("fracao_vazios"), F.col("distintos").cast("long"),
        "minimo", "maximo",
    )


# Distinct values are exact up to 2 ** SKETCH_BITS and within about one per cent beyond.
SKETCH_BITS = 13


def column_sketches(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """One row per column (and key value) that adds up: coluna, linhas, vazios,
    esboco (a sketch of the distinct non-blank trimmed values), minimo, maximo.
    The table is read once, and each task sends one row per key."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        value = F.nullif(trim_ws(F.col(c).cast("string")), F.lit(""))
        aggs += [F.count(value).alias(f"_f{i}"), F.theta_sketch_agg(value, SKETCH_BITS).alias(f"_s{i}"), F.min(value).alias(f"_lo{i}"),
                 F.max(value).alias(f"_hi{i}")]
    cells = F.array(*[F.struct(
        F.lit(c).alias("coluna"), F.col("_rows").alias("linhas"), (F.col("_rows") - F.col(f"_f{i}")).alias("vazios"),
        F.col(f"_s{i}").alias("esboco"), F.col(f"_lo{i}").alias("minimo"), F.col(f"_hi{i}").alias("maximo")) for i, c in enumerate(columns)])
    return df.groupBy(*keys).agg(*aggs).select(*keys, F.inline(cells))


def merged_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add up rows of :func:`column_sketches` per ``keys``; distintos is the
    number of distinct values of all of them together."""
    return sketches.groupBy(*keys).agg(
        F.sum("linhas").alias("linhas"), F.sum("vazios").alias("vazios"),
        F.theta_sketch_estimate(F.theta_union_agg("esboco", SKETCH_BITS)).cast("long").alias("distintos"),
        F.min("minimo").alias("minimo"), F.max("maximo").alias("maximo"))


def approx_column_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Like :func:`column_profile` with the distinct count from a sketch, in one
    pass without shuffling values."""
    merged = merged_sketches(column_sketches(df, list(columns or df.columns)), ["coluna"]).where("linhas > 0")
    return merged.select("coluna", "linhas", "vazios", (F.col("vazios") / F.col("linhas")).alias("fracao_vazios"), "distintos", "minimo", "maximo")


def value_counts(df: DataFrame, columns: Sequence[str], k: int = 30) -> DataFrame:
    """The k commonest trimmed values per column (blank included), ties by
    value ascending."""
    counted = long_values(df, columns).groupBy("coluna", "valor").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("coluna").orderBy(F.desc("n"), "valor")
    return counted.withColumn("_rk", F.row_number().over(w)).where(F.col("_rk") <= k).select(
        "coluna", "valor", "n").orderBy("coluna", F.desc("n"), "valor")


def key_profile(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows, distinct key tuples, repeated tuples and rows inside them; key
    values trimmed with NULL as blank."""
    tuples = df.select(*[F.coalesce(trim_ws(F.col(k).cast("string")), F.lit("")).alias(k) for k in keys])
    per_key = tuples.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.sum("_n").cast("long").alias("linhas"),
        F.count(F.lit(1)).cast("long").alias("chaves_distintas"),
        F.count_if(F.col("_n") > 1).cast("long").alias("chaves_duplicadas"),
        F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).cast("long").alias("linhas_em_chaves_duplicadas"),
    )


PROFILE_PERCENTILES = {"p01": 0.01, "p05": 0.05, "p25": 0.25, "p50": 0.50, "p75": 0.75, "p95": 0.95, "p99": 0.99}


def numeric_long(df: DataFrame, table: str, columns: Sequence[str], parse: bool) -> DataFrame:
    """(tabela, coluna, x) with x parsed from decimal-comma text when asked."""
    def value(c: str):
        return parse_decimal_comma(F.col(c)) if parse else F.col(c).cast("double")

    pairs = F.array(*[F.struct(F.lit(c).alias("coluna"), value(c).alias("x")) for c in columns])
    return df.select(F.lit(table).alias("tabela"), F.explode(pairs).alias("_p")).select("tabela", "_p.coluna", "_p.x")


def numeric_profile(long: DataFrame, approx: bool = False, accuracy: int = 10000) -> DataFrame:
    """Count, mean, sample deviation, extremes, seven percentiles and missing
    share per (tabela, coluna) of a long numeric table.

    Exact percentiles interpolate at ``p * (n - 1)``; with ``approx`` they are
    observed values within ``n / accuracy`` ranks of the target.
    """
    keys = ["tabela", "coluna"]
    moments = long.groupBy(*keys).agg(
        F.count("x").alias("n"),
        F.avg("x").alias("media"),
        F.stddev_samp("x").alias("desvio"),
        F.min("x").alias("minimo"),
        F.max("x").alias("maximo"),
        (F.count_if(F.col("x").isNull()) / F.count(F.lit(1))).alias("fracao_ausente"),
        *([F.percentile_approx("x", list(PROFILE_PERCENTILES.values()), accuracy).alias("_pa")] if approx else []),
    )
    if approx:
        pct = moments.select(*keys, *[F.col("_pa")[i].alias(n) for i, n in enumerate(PROFILE_PERCENTILES)])
    else:
        pct = exact_percentiles(long, "x", list(PROFILE_PERCENTILES.values()), list(PROFILE_PERCENTILES), keys)
    out = moments.drop("_pa").join(pct, keys, "left")
    return out.select(
        *keys, F.col("n").cast("long"), "media",
        F.when(F.col("n") >= 2, F.col("desvio")).alias("desvio"), "minimo",
        *list(PROFILE_PERCENTILES), "maximo", "fracao_ausente",
    )


def histogram(values: DataFrame, value: str, group: str, bins: int = 40) -> DataFrame:
    """Equal-width bins spanning the global least to greatest value; the
    maximum falls in the last bin; one row per group and non-empty bin."""
    kept = values.where(F.col(value).isNotNull())
    span = kept.agg(F.min(value).alias("_lo"), F.max(value).alias("_hi")).withColumn("_k", F.lit(0))
    width = (F.col("_hi") - F.col("_lo")) / bins
    binned = kept.withColumn("_k", F.lit(0)).join(span, "_k").withColumn(
        "bin",
        F.when(F.col("_hi") == F.col("_lo"), 1).otherwise(
            F.least(F.floor((F.col(value) - F.col("_lo")) / width) + 1, F.lit(bins))).cast("int"),
    )
    counted = binned.groupBy(group, "bin").agg(
        F.count(F.lit(1)).alias("n"), F.first("_lo").alias("_lo"), F.first("_hi").alias("_hi"))
    w = (F.col("_hi") - F.col("_lo")) / bins
    return counted.select(
        F.col(group).alias("grupo"), "bin",
        (F.col("_lo") + (F.col("bin") - 1) * w).alias("limite_inferior"),
        (F.col("_lo") + F.col("bin") * w).alias("limite_superior"),
        F.col("n").cast("long"),
    ).orderBy("grupo", "bin")


def code_shape_summary(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """Per code column: non-blank rows, distinct codes, least and greatest
    length and code (code point order)."""
    long = long_values(df, columns, blank_nulls=True).where(F.col("valor") != "")
    per_code = long.groupBy("coluna", "valor").agg(F.count(F.lit(1)).alias("_n"))
    return per_code.groupBy("coluna").agg(
        F.sum("_n").cast("long").alias("n_linhas"),
        F.count(F.lit(1)).cast("long").alias("n_codigos"),
        F.min(F.length("valor")).alias("menor_tamanho"),
        F.max(F.length("valor")).alias("maior_tamanho"),
        F.min("valor").alias("menor_codigo"),
        F.max("valor").alias("maior_codigo"),
    ).select(F.lit(table).alias("tabela"), "*")
