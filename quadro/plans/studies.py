"""Before/after and correlation studies of the secondary-school reform.

Each study reads the staged tables (or the models built from them) and
returns one row per municipality or per summary group. Municipality-level
inputs are reduced to one row per municipality before they meet, so every
join below is on a municipality key with at most a few rows per key; the
school-level input is aggregated map-side first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadro.functions import safe_ratio, strength_label
from quadro.operators.aggregates import count_when, zsum
from quadro.operators.stats import exact_percentiles, pearson, spearman_by_group
from quadro.plans.models import Models, models_for
from quadro.plans.municipal import REFORM_SUMS, TECHNICAL_TRACKS
from quadro.session import persist_run_table

BEFORE, AFTER, CONTEXT_YEAR, PRIOR_EDITION = 2019, 2023, 2023, 2021
NAMES = ["id_municipio", "nome_municipio", "sigla_uf", "nome_regiao"]


def _directory_names(m: Models) -> DataFrame:
    return m.staged.directory.select(*NAMES)


def _scores(m: Models, years: tuple[int, ...]) -> DataFrame:
    """Composite score per municipality and edition year; identical repeated
    exam rows count once."""
    return (
        m.exam.where(F.col("ano").isin(*years))
        .groupBy("id_municipio", "ano").agg(F.max("media_12_lp_mt").alias("score"))
    )


def _gdp_per_capita(m: Models, year: int) -> DataFrame:
    """GDP per capita of ``year`` per municipality (the largest GDP if the
    year repeats), using the 2022 population."""
    gdp = m.staged.gdp.where(F.col("ano") == year).groupBy("id_municipio").agg(F.max("pib").alias("pib"))
    demo = m.staged.demographics.select("id_municipio", "populacao", "taxa_alfabetizacao")
    return demo.join(gdp, "id_municipio", "full_outer").select(
        "id_municipio", "pib", "populacao", "taxa_alfabetizacao",
        F.when(F.col("pib").isNotNull(), safe_ratio("pib", "populacao")).alias("pib_per_capita"),
    )


# ------------------------------------------------------------ fulltime_change
def fulltime_change_frame(m: Models) -> DataFrame:
    schools = m.census.where(F.col("ano").isin(BEFORE, AFTER))
    shares = schools.groupBy("id_municipio").agg(*[
        agg for y in (BEFORE, AFTER) for agg in (
            zsum(F.when(F.col("ano") == y, F.col("qt_mat_med_int"))).alias(f"_int_{y}"),
            zsum(F.when(F.col("ano") == y, F.col("qt_mat_med"))).alias(f"_med_{y}"),
        )
    ])
    scores = _scores(m, (BEFORE, AFTER)).groupBy("id_municipio").agg(*[
        F.max(F.when(F.col("ano") == y, F.col("score"))).alias(f"media_saeb_{y}") for y in (BEFORE, AFTER)
    ])
    ctx = _gdp_per_capita(m, CONTEXT_YEAR)
    joined = _directory_names(m).join(scores, "id_municipio").join(shares, "id_municipio").join(ctx, "id_municipio", "left")
    kept = joined.where(
        F.col(f"media_saeb_{BEFORE}").isNotNull() & F.col(f"media_saeb_{AFTER}").isNotNull()
        & (F.col(f"_med_{BEFORE}") > 0) & (F.col(f"_med_{AFTER}") > 0)
    )
    return kept.select(
        *NAMES,
        f"media_saeb_{BEFORE}", f"media_saeb_{AFTER}",
        (F.col(f"media_saeb_{AFTER}") - F.col(f"media_saeb_{BEFORE}")).alias("delta_saeb_2019_2023"),
        safe_ratio(f"_int_{BEFORE}", f"_med_{BEFORE}").alias(f"prop_mat_em_integral_{BEFORE}"),
        safe_ratio(f"_int_{AFTER}", f"_med_{AFTER}").alias(f"prop_mat_em_integral_{AFTER}"),
        (safe_ratio(f"_int_{AFTER}", f"_med_{AFTER}") - safe_ratio(f"_int_{BEFORE}", f"_med_{BEFORE}"))
        .alias("delta_prop_mat_em_integral_2019_2023"),
        F.col("pib_per_capita").alias("pib_per_capita_2023"),
        F.col("taxa_alfabetizacao").alias("taxa_alfabetizacao_2023"),
    ).orderBy("id_municipio")


def fulltime_change(spark: SparkSession, root: str) -> DataFrame:
    """Per municipality: score and full-time secondary enrolment share in 2019
    and 2023, their changes, and 2023 GDP per capita and literacy."""
    return fulltime_change_frame(models_for(spark, root))


# ----------------------------------------------------------- structure_change
STRUCTURE_FEATURES = {
    "integral": "qt_mat_med > 0 AND qt_mat_med_int > 0",
    "prof_tec": "in_prof_tec = 1",
    "internet_aprendizagem": "in_internet_aprendizagem = 1",
    "biblioteca": "in_biblioteca = 1",
    "lab_ciencias": "in_laboratorio_ciencias = 1",
}
STRUCTURE_OUTPUT = {
    "integral": "delta_prop_escolas_integral",
    "prof_tec": "delta_prop_escolas_prof_tec",
    "internet_aprendizagem": "delta_prop_internet_aprendizagem",
    "biblioteca": "delta_prop_biblioteca",
    "lab_ciencias": "delta_prop_lab_ciencias",
}


def _scored_secondary_rows(m: Models, years: tuple[int, ...]) -> DataFrame:
    """Staged secondary school rows of ``years`` whose directory municipality
    has a non-NULL score in that year."""
    scored = (
        _scores(m, years).where(F.col("score").isNotNull())
        .join(m.staged.directory.select("id_municipio"), "id_municipio", "left_semi")
        .select("id_municipio", "ano")
    )
    schools = m.census.where(F.col("ano").isin(*years) & (F.col("in_med") == 1))
    return schools.join(scored, ["id_municipio", "ano"], "left_semi")


def structure_change_frame(m: Models) -> DataFrame:
    rows = _scored_secondary_rows(m, (BEFORE, AFTER))
    aggs = []
    for y in (BEFORE, AFTER):
        in_year = F.col("ano") == y
        aggs.append(count_when(in_year).alias(f"_n_{y}"))
        aggs += [count_when(in_year & F.expr(cond)).alias(f"_{k}_{y}") for k, cond in STRUCTURE_FEATURES.items()]
    per_muni = rows.groupBy("id_municipio").agg(*aggs).where((F.col(f"_n_{BEFORE}") > 0) & (F.col(f"_n_{AFTER}") > 0))
    scores = _scores(m, (BEFORE, AFTER)).groupBy("id_municipio").agg(*[
        F.max(F.when(F.col("ano") == y, F.col("score"))).alias(f"_s_{y}") for y in (BEFORE, AFTER)
    ])
    joined = _directory_names(m).join(per_muni, "id_municipio").join(scores, "id_municipio")
    deltas = [
        (safe_ratio(f"_{k}_{AFTER}", f"_n_{AFTER}") - safe_ratio(f"_{k}_{BEFORE}", f"_n_{BEFORE}")).alias(out)
        for k, out in STRUCTURE_OUTPUT.items()
    ]
    return joined.select(
        *NAMES, (F.col(f"_s_{AFTER}") - F.col(f"_s_{BEFORE}")).alias("delta_saeb_2019_2023"), *deltas,
    ).orderBy("id_municipio")


def structure_change(spark: SparkSession, root: str) -> DataFrame:
    """Per municipality: change 2019-2023 of five secondary-school feature
    shares and of the score."""
    return structure_change_frame(models_for(spark, root))


# ---------------------------------------------------------------- coexistence
def _course_matches(m: Models) -> DataFrame:
    """Per (ano, id_escola, id_municipio): matching course roll-up rows and
    how many of them offer technical and reform-technical courses."""
    return m.school_courses.groupBy("ano", "id_escola", "id_municipio").agg(
        F.count(F.lit(1)).alias("_r"),
        F.sum("in_oferta_curso_tecnico").alias("_t"),
        F.sum("in_oferta_curso_tecnico_nem").alias("_tn"),
    )


def coexistence_frame(m: Models) -> DataFrame:
    schools = m.census.where((F.col("ano") == CONTEXT_YEAR) & (F.col("in_med") == 1))
    matched = schools.select("ano", "id_escola", "id_municipio").join(
        _course_matches(m), ["ano", "id_escola", "id_municipio"], "left")
    per_muni = matched.groupBy("id_municipio").agg(
        F.sum(F.greatest(F.coalesce("_r", F.lit(0)), F.lit(1))).alias("_n"),
        F.sum(F.coalesce("_t", F.lit(0))).alias("_t"),
        F.sum(F.coalesce("_tn", F.lit(0))).alias("_tn"),
    )
    # a repeated exam or GDP row of the year repeats every school row
    exam = m.exam.where((F.col("ano") == CONTEXT_YEAR) & F.col("media_12_lp_mt").isNotNull()).groupBy("id_municipio").agg(
        F.count(F.lit(1)).alias("_ke"), F.max("media_12_lp_mt").alias("media_saeb_2023"))
    gdp = m.staged.gdp.where(F.col("ano") == CONTEXT_YEAR).groupBy("id_municipio").agg(
        F.count(F.lit(1)).alias("_kg"), F.max("pib").alias("pib"))
    demo = m.staged.demographics.select("id_municipio", "taxa_alfabetizacao")
    joined = (
        _directory_names(m).join(exam, "id_municipio").join(per_muni, "id_municipio")
        .join(gdp, "id_municipio", "left").join(demo, "id_municipio", "left")
    )
    mult = F.col("_ke") * F.coalesce(F.col("_kg"), F.lit(1))
    return joined.select(
        *NAMES,
        (F.col("_n") * mult).cast("long").alias("escolas_em"),
        (F.col("_t") * mult).cast("long").alias("escolas_em_com_tecnico"),
        (F.col("_tn") * mult).cast("long").alias("escolas_em_com_tecnico_nem"),
        safe_ratio("_t", "_n").alias("prop_escolas_em_com_tecnico"),
        safe_ratio("_tn", "_n").alias("prop_escolas_em_com_tecnico_nem"),
        "media_saeb_2023", "pib", "taxa_alfabetizacao",
    ).orderBy("id_municipio")


def coexistence(spark: SparkSession, root: str) -> DataFrame:
    """2023 cross-section: secondary schools per municipality, how many also
    offer technical or reform-technical courses, shares, score, GDP, literacy."""
    return coexistence_frame(models_for(spark, root))


# ----------------------------------------------------------- context_snapshot
CONTEXT_SNAPSHOT_COLUMNS = NAMES + [
    "qt_escolas_em", "qt_mat_med", "prop_mat_em_integral", "qt_mat_prof_tec", "media_saeb_2023",
    "delta_saeb_2021_2023", "pib_per_capita", "taxa_alfabetizacao",
]


def context_snapshot_frame(m: Models) -> DataFrame:
    exam_rows = m.exam.where((F.col("ano") == CONTEXT_YEAR) & F.col("media_12_lp_mt").isNotNull()).select(
        "id_municipio", F.col("media_12_lp_mt").alias("media_saeb_2023"),
        F.col("delta_media_12_lp_mt").alias("delta_saeb_2021_2023"))
    gdp_rows = m.staged.gdp.where(F.col("ano") == CONTEXT_YEAR).select("id_municipio", "pib")
    demo = m.staged.demographics.select("id_municipio", "populacao", "taxa_alfabetizacao")
    schools = m.census.where(F.col("ano") == CONTEXT_YEAR).groupBy("id_municipio").agg(
        count_when(F.col("in_med") == 1).alias("qt_escolas_em"),
        zsum("qt_mat_med").cast("long").alias("qt_mat_med"),
        zsum("qt_mat_med_int").cast("long").alias("_int"),
        zsum("qt_mat_prof_tec").cast("long").alias("qt_mat_prof_tec"),
    )
    joined = (
        _directory_names(m).join(exam_rows, "id_municipio").join(demo, "id_municipio")
        .join(gdp_rows, "id_municipio")
        .withColumn("pib_per_capita", F.when(F.col("pib").isNotNull(), safe_ratio("pib", "populacao")))
        .where(F.col("pib_per_capita").isNotNull() & F.col("taxa_alfabetizacao").isNotNull())
        .join(schools, "id_municipio", "left")
    )
    return joined.withColumn("prop_mat_em_integral", safe_ratio("_int", "qt_mat_med")).select(
        *CONTEXT_SNAPSHOT_COLUMNS).orderBy("id_municipio")


def context_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """2023 municipal snapshot with score, its change since 2021, GDP per
    capita, literacy and secondary supply, where all are known."""
    return context_snapshot_frame(models_for(spark, root))


# --------------------------------------------------------------- panel studies
def panel_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Rows, municipalities, years and exam-matched rows of the municipal panel.

    Supply, reform and technical rows are unique per municipality-year, so the
    panel's rows are those of context x exam cycle; only those are joined.
    """
    m = models_for(spark, root)
    cycle = m.exam_cycle.groupBy("ano", "id_municipio").agg(F.count(F.lit(1)).alias("_k"))
    rows = m.context.select("ano", "id_municipio").join(cycle, ["ano", "id_municipio"], "left")
    weight = F.greatest(F.coalesce("_k", F.lit(0)), F.lit(1))
    return rows.agg(
        F.sum(weight).cast("long").alias("linhas"),
        F.count_distinct("id_municipio").alias("municipios"),
        F.count_distinct("ano").alias("anos"),
        F.sum(F.coalesce("_k", F.lit(0))).cast("long").alias("linhas_com_saeb"),
    )


def period_trend(spark: SparkSession, root: str) -> DataFrame:
    """Mean score and three mean technical-offer shares of the published
    municipal panel by year and reform period."""
    panel = models_for(spark, root, materialize=True).serving_panel
    return panel.groupBy("ano", "periodo_nem").agg(
        F.avg("media_12_lp_mt").alias("media_saeb_em"),
        F.avg("prop_escolas_em_com_curso_tecnico").alias("prop_escolas_em_com_tecnico"),
        F.avg("prop_escolas_com_curso_tecnico").alias("prop_escolas_com_tecnico"),
        F.avg("prop_mat_em_tecnico_profissional").alias("prop_mat_em_tecnico_profissional"),
    ).orderBy("ano", "periodo_nem")


def panel_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Pearson of the panel's composite score with the technical enrolment
    share, literacy and GDP per capita, carried years included."""
    m = models_for(spark, root)
    cycle = m.exam_cycle.where(F.col("media_12_lp_mt").isNotNull()).select("ano", "id_municipio", "media_12_lp_mt")
    spine = m.context.select("ano", "id_municipio", "pib", "populacao", "taxa_alfabetizacao")
    tracks = m.school_year.groupBy("ano", "id_municipio").agg(safe_ratio(
        sum((zsum(REFORM_SUMS[c]) for c in TECHNICAL_TRACKS[1:]), zsum(REFORM_SUMS[TECHNICAL_TRACKS[0]])),
        zsum(REFORM_SUMS["qt_mat_med"])).alias("share"))
    rows = spine.join(cycle, ["ano", "id_municipio"]).join(tracks, ["ano", "id_municipio"], "left").withColumn(
        "pib_per_capita", F.when(F.col("pib").isNotNull(), safe_ratio("pib", "populacao")))
    return rows.agg(
        pearson("share", "media_12_lp_mt").alias("corr_tecnico_saeb"),
        pearson("taxa_alfabetizacao", "media_12_lp_mt").alias("corr_alfabetizacao_saeb"),
        pearson("pib_per_capita", "media_12_lp_mt").alias("corr_pib_saeb"),
    )


def coexistence_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per year: school-year rows of the combined school table and the mean of
    both secondary-plus-technical coexistence flags."""
    combined = models_for(spark, root, materialize=True).serving_school_combined
    return combined.groupBy("ano").agg(
        F.count(F.lit(1)).alias("escolas_em_tecnico"),
        F.avg("tem_em_e_tecnico_no_mesmo_ano").alias("share_em_e_tecnico_no_mesmo_ano"),
        F.avg("tem_em_e_tecnico_no_nem").alias("share_em_e_tecnico_no_nem"),
    ).orderBy("ano")


# ------------------------------------------------------------ correlation table
CONTEXT_INDICATORS = ["pib_per_capita", "taxa_alfabetizacao", "prop_mat_em_integral", "qt_mat_prof_tec"]
# Study and outcome -> the indicators correlated with it.
CORRELATED = {
    ("fulltime_change", "delta_saeb_2019_2023"): ["delta_prop_mat_em_integral_2019_2023"],
    ("structure_change", "delta_saeb_2019_2023"): list(STRUCTURE_OUTPUT.values()),
    ("context_level", "media_saeb_2023"): CONTEXT_INDICATORS,
    ("context_delta", "delta_saeb_2021_2023"): CONTEXT_INDICATORS,
}


def correlation_table_frame(m: Models, ft: DataFrame | None = None, sc: DataFrame | None = None,
                            cs: DataFrame | None = None) -> DataFrame:
    """Long (analise, desfecho, indicador, x, y) rows of every study, then one
    grouped pass computes n, Pearson and Spearman per analysis and indicator.

    The stacked pairs are written once to the run folder: the ranking reads
    them several times and must not recompute the studies each time.
    """
    ft = ft if ft is not None else fulltime_change_frame(m)
    sc = sc if sc is not None else structure_change_frame(m)
    cs = cs if cs is not None else context_snapshot_frame(m)

    def long(df: DataFrame, analysis: str, outcome: str) -> DataFrame:
        pairs = F.array(*(F.struct(F.lit(i).alias("indicador"), F.col(i).cast("double").alias("x"))
                          for i in CORRELATED[analysis, outcome]))
        return df.select(F.lit(analysis).alias("analise"), F.lit(outcome).alias("desfecho"), F.inline(pairs),
                         F.col(outcome).cast("double").alias("y"))

    stacked = (
        long(ft, "fulltime_change", "delta_saeb_2019_2023")
        .unionByName(long(sc, "structure_change", "delta_saeb_2019_2023"))
        .unionByName(long(cs, "context_level", "media_saeb_2023"))
        .unionByName(long(cs.where(F.col("delta_saeb_2021_2023").isNotNull()), "context_delta", "delta_saeb_2021_2023"))
    )
    stacked = persist_run_table(stacked, "correlation_pairs")
    stats = spearman_by_group(stacked, "x", "y", ["analise", "desfecho", "indicador"])
    # every analysis and indicator gets a row, even with no complete pair
    frame = m.spark.createDataFrame([(*study, i) for study, indicators in CORRELATED.items() for i in indicators],
                                    "analise string, desfecho string, indicador string")
    return frame.join(stats, ["analise", "desfecho", "indicador"], "left").select(
        "analise", "desfecho", "indicador", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "pearson", "spearman",
    ).orderBy("analise", "indicador")


def correlation_table(spark: SparkSession, root: str) -> DataFrame:
    """Per study and indicator: pairs used, Pearson and Spearman with the
    study's outcome."""
    return correlation_table_frame(models_for(spark, root))


# ------------------------------------------------------------ group comparison
WITH_TECHNICAL, WITHOUT_TECHNICAL = "Com EM + tecnico", "Sem EM + tecnico"


def group_comparison_frame(m: Models, cx: DataFrame | None = None) -> DataFrame:
    cx = (cx if cx is not None else coexistence_frame(m)).withColumn(
        "grupo_tecnico",
        F.when(F.col("escolas_em_com_tecnico") > 0, WITH_TECHNICAL).otherwise(WITHOUT_TECHNICAL))
    means = cx.groupBy("grupo_tecnico").agg(
        F.count_distinct("id_municipio").alias("municipios"),
        F.avg("media_saeb_2023").alias("media_saeb_2023"),
        F.avg("prop_escolas_em_com_tecnico").alias("media_prop_escolas"),
    )
    quartiles = exact_percentiles(cx, "media_saeb_2023", [0.5, 0.25, 0.75],
                                  ["mediana_saeb_2023", "q1_saeb_2023", "q3_saeb_2023"], ["grupo_tecnico"])
    return means.join(quartiles, "grupo_tecnico", "left").select(
        "grupo_tecnico", "municipios", "media_saeb_2023", "mediana_saeb_2023", "q1_saeb_2023", "q3_saeb_2023",
        "media_prop_escolas",
    ).orderBy("grupo_tecnico")


def group_comparison(spark: SparkSession, root: str) -> DataFrame:
    """2023 scores of municipalities with and without a school offering both
    secondary and technical education."""
    return group_comparison_frame(models_for(spark, root))


# ----------------------------------------------------------------- summary
# tie order for the strongest structural predictor
STRUCTURE_ORDER = list(STRUCTURE_OUTPUT.values())


def study_summary(spark: SparkSession, root: str) -> DataFrame:
    """One headline row of the study."""
    m = models_for(spark, root)
    # each study is computed once and stored; the summary reads them several times
    ft_rows = persist_run_table(fulltime_change_frame(m), "fulltime_change")
    sc_rows = persist_run_table(structure_change_frame(m), "structure_change")
    cs_rows = persist_run_table(context_snapshot_frame(m), "context_snapshot")
    cx_rows = persist_run_table(coexistence_frame(m), "coexistence")
    ft = ft_rows.agg(
        F.avg("prop_mat_em_integral_2019").alias("media_integral_2019"),
        F.avg("prop_mat_em_integral_2023").alias("media_integral_2023"),
        F.avg("media_saeb_2019").alias("media_saeb_2019"),
        F.avg("media_saeb_2023").alias("media_saeb_2023"),
        F.lit(0).alias("_k"),
    )
    ct = persist_run_table(correlation_table_frame(m, ft_rows, sc_rows, cs_rows), "correlation_table")
    order = F.array_position(F.array(*[F.lit(c) for c in STRUCTURE_ORDER]), F.col("indicador"))
    structural = ct.where((F.col("analise") == "structure_change") & F.col("spearman").isNotNull())
    best = structural.agg(
        F.max_by(F.struct("indicador", "spearman"), F.struct(F.abs("spearman"), -order)).alias("_best"),
    )
    corr = ct.agg(
        F.max(F.when(F.col("analise") == "fulltime_change", F.col("spearman"))).alias("spearman_integral"),
        F.max(F.when((F.col("analise") == "context_level") & (F.col("indicador") == "pib_per_capita"),
                     F.col("spearman"))).alias("spearman_pib"),
        F.max(F.when((F.col("analise") == "context_level") & (F.col("indicador") == "taxa_alfabetizacao"),
                     F.col("spearman"))).alias("spearman_alfabetizacao"),
    )
    gc = group_comparison_frame(m, cx_rows).agg(
        (F.max(F.when(F.col("grupo_tecnico") == WITH_TECHNICAL, F.col("media_saeb_2023")))
         - F.max(F.when(F.col("grupo_tecnico") == WITHOUT_TECHNICAL, F.col("media_saeb_2023")))).alias("diferenca_saeb_tecnico"),
    )
    one = ft.join(corr.withColumn("_k", F.lit(0)), "_k").join(best.withColumn("_k", F.lit(0)), "_k").join(
        gc.withColumn("_k", F.lit(0)), "_k")
    return one.select(
        "media_integral_2019", "media_integral_2023", "media_saeb_2019", "media_saeb_2023", "spearman_integral",
        strength_label("spearman_integral").alias("forca_integral"),
        F.col("_best.indicador").alias("melhor_indicador_estrutural"),
        F.col("_best.spearman").alias("spearman_melhor_estrutural"),
        "diferenca_saeb_tecnico", "spearman_pib", "spearman_alfabetizacao",
    )
