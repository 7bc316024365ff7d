"""Catalogues of the input tables: columns, layouts, inventories and the
identifier and dictionary checks built on them.

Schema-level catalogues read only table footers (metadata bounded by the
number of columns); the inventory scans whole tables, one aggregation per
table, all tables in one job.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadro.functions import normalize_name_column
from quadro.functions.text import normalize_name
from quadro.operators.reshape import union_vintages
from quadro.plans import specs
from quadro.sources.tables import RawTables, try_read_raw

# Source family of each raw table.
FAMILIES = {
    "escola_censo": "censo_escolar", "escola_2025": "censo_escolar", "matricula_2025": "censo_escolar",
    "turma_2025": "censo_escolar", "docente_2025": "censo_escolar", "gestor_2025": "censo_escolar",
    "curso_tecnico": "censo_escolar", "saeb_municipio": "saeb", "pib_municipio": "ibge",
    "censo_municipio": "ibge", "alfabetizacao_detalhada": "ibge", "municipio_diretorio": "outros",
}
# Natural key of each raw table (values compared exactly, NULL as a value).
RAW_NATURAL_KEYS = {
    "municipio_diretorio": ["id_municipio"],
    "censo_municipio": ["id_municipio"],
    "pib_municipio": ["id_municipio"],
    "alfabetizacao_detalhada": ["id_municipio", "cor_raca", "sexo", "grupo_idade", "alfabetizacao"],
    "escola_censo": ["NU_ANO_CENSO", "CO_ENTIDADE"],
    "escola_2025": ["CO_ENTIDADE"],
    "matricula_2025": ["CO_ENTIDADE"],
    "turma_2025": ["CO_ENTIDADE"],
    "docente_2025": ["CO_ENTIDADE"],
    "gestor_2025": ["CO_ENTIDADE"],
    "curso_tecnico": ["NU_ANO_CENSO", "CO_ENTIDADE", "ID_AREA_CURSO_PROFISSIONAL", "CO_CURSO_EDUC_PROFISSIONAL"],
    "saeb_municipio": ["arquivo", "ANO_SAEB", "CO_MUNICIPIO", "DEPENDENCIA_ADM", "LOCALIZACAO"],
}


def schema_catalog(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table and column: arquivo, posicao (1-based), coluna and
    coluna_normalizada."""
    rows = [(name, i + 1, col) for name, df in tables.items() for i, col in enumerate(df.columns)]
    cat = spark.createDataFrame(rows, "arquivo string, posicao int, coluna string")
    return cat.withColumn("coluna_normalizada", normalize_name_column(F.col("coluna")))


def _raw_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    raw = RawTables(spark, root)
    return {t: raw[t] for t in specs.RAW_TABLES}


def column_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every column of every input table with position and normalised name."""
    return schema_catalog(spark, _raw_tables(spark, root)).orderBy("arquivo", "posicao")


def schema_presence(spark: SparkSession, root: str) -> DataFrame:
    """Normalised column x table 0/1 matrix, rarest columns first."""
    cat = schema_catalog(spark, _raw_tables(spark, root))
    matrix = cat.groupBy("coluna_normalizada").pivot("arquivo", specs.RAW_TABLES).agg(F.lit(1))
    matrix = matrix.fillna(0, subset=specs.RAW_TABLES)
    n = sum((F.col(t) for t in specs.RAW_TABLES[1:]), F.col(specs.RAW_TABLES[0]))
    return matrix.select(
        "coluna_normalizada", *[F.col(t).cast("int").alias(t) for t in specs.RAW_TABLES], n.cast("int").alias("n_arquivos"),
    ).orderBy("n_arquivos", "coluna_normalizada")


def position_drift(spark: SparkSession, root: str) -> DataFrame:
    """Distinct normalised names per family and column position."""
    cat = schema_catalog(spark, _raw_tables(spark, root))
    fam = F.create_map(*[x for t, f in FAMILIES.items() for x in (F.lit(t), F.lit(f))])
    return cat.withColumn("familia", fam[F.col("arquivo")]).groupBy("familia", "posicao").agg(
        F.count_distinct("coluna_normalizada").cast("int").alias("nomes_distintos"),
        F.count_distinct("arquivo").cast("int").alias("n_arquivos"),
    ).orderBy("familia", "posicao")


def table_inventory_frame(spark: SparkSession, root: str,
                          keys: Mapping[str, Sequence[str]] = RAW_NATURAL_KEYS) -> DataFrame:
    frames = []
    for table, key in keys.items():
        df = try_read_raw(spark, root, table)
        if df is None:
            frames.append(spark.createDataFrame(
                [(table, False, None, None, None, None, None, None)],
                "tabela string, presente boolean, linhas long, colunas int, chaves_distintas long, "
                "chaves_repetidas long, linhas_duplicadas long, celulas_nulas long"))
            continue
        cols = df.columns
        nulls = sum((F.when(F.col(c).isNull(), 1).otherwise(0) for c in cols[1:]),
                    F.when(F.col(cols[0]).isNull(), 1).otherwise(0))
        base = df.agg(F.count(F.lit(1)).alias("linhas"), F.sum(nulls).cast("long").alias("celulas_nulas"))
        distinct_keys = df.groupBy(*key).agg(F.lit(1).alias("_x")).agg(F.count(F.lit(1)).alias("chaves_distintas"))
        distinct_rows = df.groupBy(*cols).agg(F.lit(1).alias("_x")).agg(F.count(F.lit(1)).alias("_linhas_distintas"))
        one = (base.withColumn("_k", F.lit(0)).join(distinct_keys.withColumn("_k", F.lit(0)), "_k")
               .join(distinct_rows.withColumn("_k", F.lit(0)), "_k"))
        frames.append(one.select(
            F.lit(table).alias("tabela"), F.lit(True).alias("presente"), F.col("linhas").cast("long"),
            F.lit(len(cols)).cast("int").alias("colunas"), F.col("chaves_distintas").cast("long"),
            (F.col("linhas") - F.col("chaves_distintas")).cast("long").alias("chaves_repetidas"),
            (F.col("linhas") - F.col("_linhas_distintas")).cast("long").alias("linhas_duplicadas"),
            F.coalesce("celulas_nulas", F.lit(0)).cast("long").alias("celulas_nulas"),
        ))
    return union_vintages(frames)


def table_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Presence, rows, columns, distinct and repeated keys, duplicate rows and
    NULL cells of every input table."""
    return table_inventory_frame(spark, root)


# ------------------------------------------------------- identifier classes
CODE_PREFIXES = ("co_", "id_", "cod_")


def classify_identifiers_frame(columns: DataFrame, dictionary: DataFrame, masking_terms: Sequence[str],
                               sensitive_families: Sequence[str] = ()) -> DataFrame:
    """Say for every column whether tables can be joined on it, and why.

    ``columns``: arquivo, familia, coluna. ``dictionary``: column, description,
    dictionary_file. ``masking_terms`` are the words by which the dictionary
    marks codes as masked; in ``sensitive_families`` a code that is no known key
    may identify people. A column is a known key if a raw table's natural key
    contains it.
    """
    known_keys = sorted({normalize_name(c) for keys in RAW_NATURAL_KEYS.values() for c in keys})
    described = dictionary.groupBy(normalize_name_column(F.col("column")).alias("name")).agg(
        F.min(F.struct("dictionary_file", "description")).alias("entry"))
    named = columns.withColumn("name", normalize_name_column(F.col("coluna"))).join(described, "name", "left")
    text = normalize_name_column(F.coalesce("entry.description", F.lit("")))
    masked = reduce(or_, (text.contains(normalize_name(t)) for t in masking_terms), F.lit(False))
    code = reduce(or_, (F.col("name").startswith(p) for p in CODE_PREFIXES))

    def verdict(status: str, reason: str) -> Column:
        return F.struct(F.lit(status).alias("codigo_status"), F.lit(reason).alias("evidencia"))

    found = (
        F.when(masked, verdict("mascarado", "a descrição no dicionário indica código mascarado"))
        .when(F.col("name").isin(known_keys), verdict("chave_conhecida", "faz parte da chave natural de uma tabela"))
        .when(code & F.col("familia").isin(*sensitive_families), verdict("sensivel", "código sem chave conhecida em família sensível"))
        .when(code, verdict("indeterminado", "prefixo de código, sem chave conhecida"))
        .otherwise(verdict("nao_codigo", "nem chave conhecida nem prefixo de código"))
    )
    return named.select("arquivo", "familia", "coluna", F.col("entry.description").alias("description"),
                        F.col("entry.dictionary_file").alias("dictionary_file"), F.inline(F.array(found))).orderBy(
        "familia", "arquivo", "codigo_status", "coluna")


LINK_COLUMNS = ["ano", "id_municipio", "id_escola"]


def reconcile_dictionary_frame(published: DataFrame, dictionary: DataFrame,
                               natural_keys: Mapping[str, Sequence[str]]) -> DataFrame:
    """Reconcile published columns with their data dictionary.

    ``published``: tabela, posicao, coluna. ``dictionary``: tabela, coluna,
    descricao. One row per (tabela, coluna) on either side: situacao is
    'documentada', 'nao_documentada' (published, no entry), 'obsoleta' (entry,
    not published) or 'duplicada' (more than one entry); papel_na_chave tags
    the n-th natural-key column, the link keys and the other attributes.
    """
    entries = dictionary.groupBy("tabela", "coluna").agg(
        F.count(F.lit(1)).alias("_entradas"), F.min("descricao").alias("descricao"))
    joined = published.withColumn("_pub", F.lit(True)).join(entries, ["tabela", "coluna"], "full_outer")
    keys_map = F.create_map(*[x for t, ks in natural_keys.items()
                              for x in (F.lit(t), F.array(*[F.lit(k) for k in ks]))])
    pos_in_key = F.array_position(F.coalesce(keys_map[F.col("tabela")], F.array().cast("array<string>")), F.col("coluna"))
    role = (
        F.when(pos_in_key > 0, F.concat(F.lit("chave_natural_"), pos_in_key.cast("string")))
        .when(F.col("coluna").isin(*LINK_COLUMNS), "chave_de_ligacao")
        .otherwise("atributo")
    )
    situation = (
        F.when(F.col("_pub").isNull(), "obsoleta")
        .when(F.col("_entradas").isNull(), "nao_documentada")
        .when(F.col("_entradas") > 1, "duplicada")
        .otherwise("documentada")
    )
    return joined.select(
        "tabela", "posicao", "coluna", situation.alias("situacao"), role.alias("papel_na_chave"),
        F.col("coluna").isin(*LINK_COLUMNS).alias("usada_para_ligacao"),
        F.coalesce(F.col("_entradas"), F.lit(0)).cast("long").alias("entradas_no_dicionario"), "descricao",
    ).orderBy("tabela", F.col("posicao").asc_nulls_last(), "coluna")


def exam_bands_long(spark: SparkSession, root: str) -> DataFrame:
    """One row per staged exam row and non-NULL band cell: subject, grade,
    band and percentage read from the column name."""
    from quadro.plans.staging import Staged

    exam = Staged(spark, root).exam_results
    ids = ["ano_saeb", "id_municipio", "dependencia_adm", "localizacao"]
    long = exam.unpivot(ids, specs.BAND_COLUMNS, "_coluna", "percentual").where(F.col("percentual").isNotNull())
    pattern = r"^nivel_([0-9]+)_([a-z]+)([0-9]+)$"
    return long.select(
        *ids,
        F.regexp_extract("_coluna", pattern, 2).alias("disciplina"),
        F.regexp_extract("_coluna", pattern, 3).cast("int").alias("serie"),
        F.regexp_extract("_coluna", pattern, 1).cast("int").alias("nivel"),
        F.col("percentual").cast("double"),
    )
