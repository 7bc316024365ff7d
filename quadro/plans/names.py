"""Municipality names of the school census resolved to the official directory.

Names that differ by at most two single-character edits share a text that is left
after deleting at most two characters of each. The index of these texts finds the
candidates by an ordinary join; only they are compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadro.functions import normalize_name_column
from quadro.plans.models import models_for
from quadro.session import persist_run_table

MOST_EDITS = 2


def shortened(texts: Column) -> Column:
    """All texts that lack one character of one of ``texts``, and these themselves."""
    def without_one(text: Column) -> Column:
        places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.concat(F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1)))

    return F.array_distinct(F.concat(texts, F.flatten(F.transform(texts, without_one))))


def resolve_names(names: DataFrame, official: DataFrame, edits: int = MOST_EDITS) -> DataFrame:
    """For each row of ``names`` (sg_uf, no_municipio, linhas) the nearest names of
    ``official`` (id_municipio, nome_municipio, sigla_uf) in the same state, with
    at most ``edits`` edits: distancia, candidatos (how many are that near), and the
    municipality if there is just one."""
    asked = persist_run_table(names.withColumn("nome", normalize_name_column("no_municipio")), "asked-names")
    known = persist_run_table(official.select("id_municipio", F.col("nome_municipio").alias("nome_oficial"), F.col("sigla_uf").alias("uf"),
                                              normalize_name_column("nome_municipio").alias("certo")), "official-names")

    def index(df: DataFrame, name: str) -> DataFrame:
        variants = F.array(name)
        for _ in range(edits):
            df = df.withColumn("_v", shortened(variants))
            variants = F.col("_v")
        return df.withColumn("_v", F.explode("_v"))

    near = index(asked.select("sg_uf", "nome").where("sg_uf IS NOT NULL").distinct(), "nome").join(
        index(known.select("uf", "certo").distinct(), "certo").withColumnRenamed("_v", "_w"),
        (F.col("sg_uf") == F.col("uf")) & (F.col("_v") == F.col("_w"))).select("sg_uf", "nome", "certo").distinct()
    measured = near.withColumn("distancia", F.levenshtein("nome", "certo")).where(F.col("distancia") <= edits)
    places = measured.join(known, (F.col("sg_uf") == F.col("uf")) & (measured["certo"] == known["certo"])).select(
        "sg_uf", "nome", F.struct("distancia", F.struct("id_municipio", "nome_oficial").alias("qual")).alias("c"))
    # A name has few neighbours within two edits.
    best = places.groupBy(F.col("sg_uf").alias("_uf"), F.col("nome").alias("_nome")).agg(
        F.min("c.distancia").alias("distancia"), F.collect_list("c").alias("todos")).withColumn(
        "todos", F.filter("todos", lambda c: c["distancia"] == F.col("distancia")))
    one = F.when(F.size("todos") == 1, F.col("todos")[0]["qual"])
    found = asked.join(best, (asked["sg_uf"] == best["_uf"]) & (asked["nome"] == best["_nome"]), "left")
    return found.select(
        "sg_uf", "no_municipio", "linhas", "distancia", F.coalesce(F.size("todos"), F.lit(0)).cast("long").alias("candidatos"),
        one["id_municipio"].alias("id_municipio"), one["nome_oficial"].alias("nome_oficial"),
        F.when(F.col("distancia").isNull(), "sem_correspondencia").when(F.size("todos") > 1, "ambiguo").when(F.col("distancia") == 0, "exato")
        .otherwise("aproximado").alias("situacao"))


def resolve_municipality_names(spark: SparkSession, root: str) -> DataFrame:
    """Resolve every municipality name of the school census by its spelling alone."""
    m = models_for(spark, root)
    names = m.census.where("no_municipio IS NOT NULL").groupBy("sg_uf", "no_municipio").agg(F.count(F.lit(1)).alias("linhas"))
    return resolve_names(names, m.staged.directory)


# Compatibility letters that occur in badly decoded names are replaced by what they stand for.
_NORMALISED = ("lower(trim(regexp_replace(strip_accents(replace(translate(trim(nome), 'ªº¹²³', 'ao123'), '¼', '1 4')), "
               "'[^0-9A-Za-z]+', '_', 'g'), '_'))")
RESOLVE_MUNICIPALITY_NAMES_SQL = f"""
WITH t AS (SELECT SG_UF AS uf, NO_MUNICIPIO AS nome, count(*) AS linhas FROM escola_censo WHERE NO_MUNICIPIO IS NOT NULL GROUP BY 1, 2),
a AS (SELECT *, {_NORMALISED} AS n FROM t),
d AS (SELECT *, {_NORMALISED} AS n
      FROM municipio_diretorio),
p AS (SELECT a.uf, a.nome, d.id_municipio, d.nome AS oficial, levenshtein(a.n, d.n) AS k FROM a JOIN d ON a.uf = d.sigla_uf WHERE levenshtein(a.n, d.n) <= 2),
b AS (SELECT uf, nome, min(k) AS k FROM p GROUP BY 1, 2),
c AS (SELECT p.uf, p.nome, b.k, count(*) AS n, min(id_municipio) AS id, min(oficial) AS oficial FROM p JOIN b ON p.uf = b.uf AND p.nome = b.nome AND p.k = b.k
      GROUP BY 1, 2, 3)
SELECT a.uf, a.nome, a.linhas, c.k, coalesce(c.n, 0), CASE WHEN c.n = 1 THEN c.id END, CASE WHEN c.n = 1 THEN c.oficial END,
  CASE WHEN c.k IS NULL THEN 'sem_correspondencia' WHEN c.n > 1 THEN 'ambiguo' WHEN c.k = 0 THEN 'exato' ELSE 'aproximado' END
FROM a LEFT JOIN c ON a.uf = c.uf AND a.nome = c.nome"""
