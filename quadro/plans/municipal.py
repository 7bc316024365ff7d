"""Municipality-year intermediate tables and the dense municipal panel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadro.functions import composite_score, period_label, safe_ratio
from quadro.operators.aggregates import rollup_with_entities
from quadro.operators.basics import lag_delta
from quadro.operators.joins import dense_spine
from quadro.plans import specs

MUNI_KEY = ["ano", "id_municipio"]
LABELS = ["sg_uf", "no_uf", "no_municipio", "periodo_nem"]


# ------------------------------------------------------------------ context
def literacy_totals(literacy: DataFrame) -> DataFrame:
    """Literate, illiterate and total population per municipality (NULL as 0)."""
    pop = F.coalesce("populacao", F.lit(0))
    return literacy.groupBy("id_municipio").agg(
        F.sum(F.when(F.col("alfabetizacao") == specs.LITERATE, pop).otherwise(0)).cast("long").alias("populacao_alfabetizada_ibge"),
        F.sum(F.when(F.col("alfabetizacao") == specs.ILLITERATE, pop).otherwise(0)).cast("long").alias("populacao_nao_alfabetizada_ibge"),
        F.sum(pop).cast("long").alias("populacao_total_alfabetizacao_ibge"),
    )


def municipal_context(directory: DataFrame, gdp: DataFrame, demographics: DataFrame, literacy: DataFrame,
                      first_year: int = specs.PANEL_FIRST_YEAR, last_year: int = specs.PANEL_LAST_YEAR) -> DataFrame:
    """Directory x every year, with that year's GDP, the 2022 demographics and
    a literacy rate computed from the detailed counts, repeated each year."""
    spine = dense_spine(directory.select(*specs.DIRECTORY_COLUMNS), "ano", first_year, last_year)
    demo = demographics.select("id_municipio", *[c for c in specs.DEMOGRAPHIC_COLUMNS if c not in ("id_municipio", "sigla_uf")])
    joined = (
        spine.join(gdp.select("id_municipio", "ano", "pib"), ["id_municipio", "ano"], "left")
        .join(demo, "id_municipio", "left")
        .join(literacy_totals(literacy), "id_municipio", "left")
    )
    return joined.withColumns({
        "ano_base_ibge_contexto": F.lit(specs.CONTEXT_BASE_YEAR),
        "tem_pib_no_ano": F.when(F.col("pib").isNotNull(), 1).otherwise(0),
        "taxa_alfabetizacao_detalhada_calculada": safe_ratio("populacao_alfabetizada_ibge", "populacao_total_alfabetizacao_ibge"),
        "periodo_nem": period_label("ano"),
    }).select(*specs.CONTEXT_COLUMNS)


# --------------------------------------------------------------------- exams
def municipal_exam(exam_results: DataFrame) -> DataFrame:
    """The all-public-networks, all-locations exam slice per municipality and
    edition, with the composite score and its change since the municipality's
    previous edition.

    The slice filter runs before the window, so the window sees one short
    partition per municipality (its few editions).
    """
    sliced = exam_results.where(
        (F.col("dependencia_adm") == specs.EXAM_NETWORK) & (F.col("localizacao") == specs.EXAM_LOCATION)
    )
    bands = [b for b in specs.BAND_COLUMNS if b.endswith(("12", "13", "14"))]
    base = sliced.select(
        F.col("ano_saeb").alias("ano"), "id_municipio", "co_uf", "no_uf", "no_municipio",
        "dependencia_adm", "localizacao", *specs.EXAM_MEANS, *bands,
    )
    score = composite_score("media_12_lp", "media_12_mt")
    scored = base.withColumns({"periodo_nem": period_label("ano"), "media_12_lp_mt": score})
    deltas = lag_delta(scored, ["id_municipio"], "ano", {
        "delta_media_12_lp": "media_12_lp",
        "delta_media_12_mt": "media_12_mt",
        "delta_media_12_lp_mt": "media_12_lp_mt",
    })
    return deltas.withColumn("tem_saeb_no_ano", F.lit(1))


EXAM_CYCLE_COLUMNS = (
    ["ano", "ano_saeb", "id_municipio", "co_uf", "no_uf", "no_municipio", "dependencia_adm", "localizacao"]
    + specs.EXAM_MEANS + ["media_12_lp_mt"] + specs.EXAM_DELTAS + specs.CYCLE_BANDS
    + ["ano_edicao_saeb", "ano_vigencia_ciclo", "tem_saeb_no_ciclo", "periodo_nem"]
)


def municipal_exam_cycle(exam: DataFrame, cap_year: int = specs.CYCLE_CAP_YEAR) -> DataFrame:
    """Each edition row holds for its year and, as a flagged copy, the next
    year (the copy capped at ``cap_year``). One ``explode``; no self-union."""
    years = F.when(F.col("ano") + 1 <= cap_year, F.array(F.col("ano"), F.col("ano") + 1)).otherwise(F.array(F.col("ano")))
    have = set(exam.columns)
    stretched = exam.select(
        F.explode(years).alias("_ano"),
        F.col("ano").alias("ano_saeb"),
        *[c for c in EXAM_CYCLE_COLUMNS[2:] if c in have],
    )
    return stretched.withColumns({
        "ano": F.col("_ano"),
        "ano_edicao_saeb": F.when(F.col("_ano") == F.col("ano_saeb"), 1).otherwise(0),
        "ano_vigencia_ciclo": F.lit(1),
        "tem_saeb_no_ciclo": F.lit(1),
        "periodo_nem": period_label("_ano"),
    }).select(*EXAM_CYCLE_COLUMNS)


# -------------------------------------------------------------------- supply
SUPPLY_COUNTS = {
    "qt_escolas_urbanas": "tp_localizacao = 1",
    "qt_escolas_rurais": "tp_localizacao = 2",
    "qt_escolas_federais": "tp_dependencia = 1",
    "qt_escolas_estaduais": "tp_dependencia = 2",
    "qt_escolas_municipais": "tp_dependencia = 3",
    "qt_escolas_privadas": "tp_dependencia = 4",
    "qt_escolas_eb": "in_bas = 1",
    "qt_escolas_em": "in_med_compat = 1",
    "qt_escolas_prof_tec": "in_prof_tec_compat = 1",
    "qt_escolas_eja": "in_eja = 1",
    "qt_escolas_em_tempo_integral": "in_em_tempo_integral_compat = 1",
    "qt_escolas_biblioteca": "in_biblioteca = 1",
    "qt_escolas_internet": "in_internet = 1",
    "qt_escolas_internet_aprendizagem": "in_internet_aprendizagem = 1",
    "qt_escolas_lab_ciencias": "in_laboratorio_ciencias = 1",
    "qt_escolas_lab_info": "in_laboratorio_informatica = 1",
    "qt_escolas_lab_educ_prof": "in_laboratorio_educ_prof = 1",
    "qt_escolas_quadra": "in_quadra_esportes = 1",
}
# output sum name -> school-year column
SUPPLY_SUMS = {
    "qt_salas_utilizadas": "qt_salas_utilizadas", "qt_mat_bas": "qt_mat_bas", "qt_mat_inf": "qt_mat_inf",
    "qt_mat_fund": "qt_mat_fund", "qt_mat_med": "qt_mat_med_compat", "qt_mat_med_int": "qt_mat_med_int_compat",
    "qt_mat_prof": "qt_mat_prof", "qt_mat_prof_tec": "qt_mat_prof_tec_compat", "qt_doc_bas": "qt_doc_bas",
    "qt_doc_fund": "qt_doc_fund", "qt_doc_med": "qt_doc_med_compat", "qt_doc_prof_tec": "qt_doc_prof_tec_compat",
    "qt_tur_bas": "qt_tur_bas", "qt_tur_fund": "qt_tur_fund", "qt_tur_med": "qt_tur_med_compat",
    "qt_tur_med_int": "qt_tur_med_int_compat", "qt_tur_prof_tec": "qt_tur_prof_tec_compat", "qt_gest_bas": "qt_gest_bas",
}
# share name -> count it divides by the number of schools
SUPPLY_SHARES = {
    "prop_escolas_em": "qt_escolas_em", "prop_escolas_prof_tec": "qt_escolas_prof_tec",
    "prop_escolas_internet": "qt_escolas_internet",
    "prop_escolas_internet_aprendizagem": "qt_escolas_internet_aprendizagem",
    "prop_escolas_biblioteca": "qt_escolas_biblioteca", "prop_escolas_lab_info": "qt_escolas_lab_info",
    "prop_escolas_lab_ciencias": "qt_escolas_lab_ciencias", "prop_escolas_quadra": "qt_escolas_quadra",
}
SUPPLY_PUPIL_RATIOS = {
    "media_matriculas_por_turma_em": ("qt_mat_med", "qt_tur_med"),
    "media_matriculas_por_docente_em": ("qt_mat_med", "qt_doc_med"),
    "media_matriculas_por_turma_prof_tec": ("qt_mat_prof_tec", "qt_tur_prof_tec"),
}
SUPPLY_COLUMNS = (
    MUNI_KEY + LABELS + ["qt_escolas"] + list(SUPPLY_COUNTS) + list(SUPPLY_SUMS)
    + list(SUPPLY_SHARES) + list(SUPPLY_PUPIL_RATIOS)
)


def municipal_supply(school_year: DataFrame) -> DataFrame:
    """School-years rolled up to municipality-years: distinct schools,
    conditional row counts, NULL-as-0 sums, shares and pupil ratios."""
    return supply_from_rollup(municipal_rollup(school_year))


def supply_from_rollup(rollup: DataFrame) -> DataFrame:
    out = rollup.withColumns(
        {name: safe_ratio(num, "qt_escolas") for name, num in SUPPLY_SHARES.items()}
        | {name: safe_ratio(num, den) for name, (num, den) in SUPPLY_PUPIL_RATIOS.items()}
    )
    return out.select(*SUPPLY_COLUMNS)


# -------------------------------------------------------------------- reform
REFORM_ENTITY_FLAGS = {
    "qt_escolas_em": "coalesce(in_med_compat, 0) = 1",
    "qt_escolas_em_tempo_integral": "coalesce(in_em_tempo_integral_compat, 0) = 1",
    "qt_escolas_itinerario_aprofundamento": "coalesce(in_itinerario_aprofundamento, 0) = 1",
    "qt_escolas_itinerario_tecn_prof": "coalesce(in_itinerario_tecn_prof, 0) = 1",
}
REFORM_SUMS = {
    "qt_mat_med": "qt_mat_med_compat", "qt_mat_med_prop": "qt_mat_med_prop", "qt_mat_med_nm": "qt_mat_med_nm",
    "qt_mat_med_int": "qt_mat_med_int_compat", "qt_mat_med_ifa": "qt_mat_med_ifa",
    "qt_mat_med_ifa_ling": "qt_mat_med_ifa_ling", "qt_mat_med_ifa_mate": "qt_mat_med_ifa_mate",
    "qt_mat_med_ifa_cienc": "qt_mat_med_ifa_cienc", "qt_mat_med_ifa_huma": "qt_mat_med_ifa_huma",
    "qt_mat_med_iftp_ct": "qt_mat_med_iftp_ct", "qt_mat_med_iftp_qp": "qt_mat_med_iftp_qp",
    "qt_mat_med_arti_iftp_ct": "qt_mat_med_arti_iftp_ct", "qt_mat_med_arti_iftp_qp": "qt_mat_med_arti_iftp_qp",
    "qt_tur_med": "qt_tur_med_compat", "qt_tur_med_prop": "qt_tur_med_prop", "qt_tur_med_nm": "qt_tur_med_nm",
    "qt_tur_med_int": "qt_tur_med_int_compat", "qt_tur_med_ead": "qt_tur_med_ead", "qt_tur_med_ifa": "qt_tur_med_ifa",
    "qt_tur_med_iftp_ct": "qt_tur_med_iftp_ct", "qt_tur_med_iftp_qp": "qt_tur_med_iftp_qp",
    "qt_doc_med": "qt_doc_med_compat", "qt_doc_med_prop": "qt_doc_med_prop", "qt_doc_med_nm": "qt_doc_med_nm",
    "qt_doc_med_iftp_ct": "qt_doc_med_iftp_ct", "qt_doc_med_iftp_qp": "qt_doc_med_iftp_qp",
    "qt_doc_projeto_vida": "qt_doc_bas_disc_projeto_de_vida",
    "qt_doc_componente_profissionalizante": "qt_doc_bas_disc_profissiona",
    "qt_doc_info_computacao": "qt_doc_bas_disc_info_computacao",
    "qt_gest_espec_ens_medio": "qt_gest_bas_espec_ens_medio",
}
# enrolment in the technical tracks of the reformed secondary school
TECHNICAL_TRACKS = ["qt_mat_med_iftp_ct", "qt_mat_med_iftp_qp", "qt_mat_med_arti_iftp_ct", "qt_mat_med_arti_iftp_qp"]
REFORM_COLUMNS = (
    MUNI_KEY + LABELS + list(REFORM_ENTITY_FLAGS) + list(REFORM_SUMS)
    + ["prop_mat_em_integral", "prop_mat_em_tecnico_profissional", "prop_escolas_em_integral",
       "prop_escolas_itinerario_tecn_prof"]
)


def municipal_reform(school_year: DataFrame) -> DataFrame:
    """School-years rolled up to municipality-year reform indicators."""
    return reform_from_rollup(municipal_rollup(school_year))


def reform_from_rollup(rollup: DataFrame) -> DataFrame:
    renamed = rollup.withColumns({name: F.col(f"_d_{name}") for name in REFORM_ENTITY_FLAGS})
    tracks = sum((F.col(c) for c in TECHNICAL_TRACKS[1:]), F.col(TECHNICAL_TRACKS[0]))
    out = renamed.withColumns({
        "prop_mat_em_integral": safe_ratio("qt_mat_med_int", "qt_mat_med"),
        "prop_mat_em_tecnico_profissional": safe_ratio(tracks, "qt_mat_med"),
        "prop_escolas_em_integral": safe_ratio("qt_escolas_em_tempo_integral", "qt_escolas_em"),
        "prop_escolas_itinerario_tecn_prof": safe_ratio("qt_escolas_itinerario_tecn_prof", "qt_escolas_em"),
    })
    return out.select(*REFORM_COLUMNS)


def municipal_rollup(school_year: DataFrame) -> DataFrame:
    """Every supply and reform measure of a municipality-year in one
    two-level aggregation, so the school-year panel is read and shuffled
    once. Reform's distinct-school counts are kept as ``_d_<name>`` because
    supply uses the same names for row counts."""
    row_sums = {name: F.when(F.expr(cond), 1).otherwise(0) for name, cond in SUPPLY_COUNTS.items()}
    sums = {**SUPPLY_SUMS, **REFORM_SUMS}
    row_sums |= {name: F.coalesce(F.col(src), F.lit(0)).cast("long") for name, src in sums.items()}
    flags = {f"_d_{name}": F.expr(cond) for name, cond in REFORM_ENTITY_FLAGS.items()}
    rolled = rollup_with_entities(school_year, MUNI_KEY, "id_escola", LABELS, row_sums=row_sums,
                                  entity_flags=flags, distinct_entities="qt_escolas")
    return rolled.withColumns({c: F.col(c).cast("long") for c in SUPPLY_COUNTS})


# ----------------------------------------------------------------- technical
TECHNICAL_COLUMNS = (
    MUNI_KEY + LABELS + ["qt_escolas", "qt_escolas_em", "tem_historico_tecnico_no_ano", "qt_escolas_com_curso_tecnico",
                         "qt_cursos_tecnicos_distintos", "qt_areas_tecnicas_distintas"]
    + specs.COURSE_COUNTS + ["prop_escolas_com_curso_tecnico", "prop_escolas_em_com_curso_tecnico"]
)
TECHNICAL_HISTORY_FROM = 2023


def course_rollup(school_courses: DataFrame) -> DataFrame:
    """Course roll-ups summed per municipality-year (columns prefixed ``_t_``)."""
    row_sums = {c: F.col(c).cast("long") for c in ["qt_cursos_tecnicos_distintos", "qt_areas_tecnicas_distintas"]}
    row_sums |= {c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in specs.COURSE_COUNTS}
    tech = rollup_with_entities(school_courses, MUNI_KEY, "id_escola", LABELS, row_sums=row_sums,
                                distinct_entities="qt_escolas_com_curso_tecnico")
    return tech.select(*MUNI_KEY, *[F.col(c).alias(f"_t_{c}") for c in tech.columns if c not in MUNI_KEY])


TECHNICAL_FILLED = ["qt_escolas_com_curso_tecnico", "qt_cursos_tecnicos_distintos", "qt_areas_tecnicas_distintas",
                    *specs.COURSE_COUNTS]


def _technical_columns(has_base) -> dict:
    """Technical measures over a row carrying the supply base and the joined
    ``_t_`` course sums; zero-filled where the base exists."""
    out = {c: F.when(has_base, F.coalesce(F.col(f"_t_{c}"), F.lit(0)).cast("long")) for c in TECHNICAL_FILLED}
    out["tem_historico_tecnico_no_ano"] = F.when(has_base, F.when(F.col("ano") >= TECHNICAL_HISTORY_FROM, 1).otherwise(0))
    return out


def municipal_technical(supply: DataFrame, school_courses: DataFrame) -> DataFrame:
    """Course roll-ups summed per municipality-year and zero-filled onto the
    supply rows. Municipal "distinct" courses and areas are sums of the
    per-school distinct counts."""
    base = supply.select(*MUNI_KEY, *LABELS, "qt_escolas", "qt_escolas_em")
    joined = base.join(course_rollup(school_courses), MUNI_KEY, "left")
    out = joined.withColumns(
        {c: F.coalesce(F.col(f"_t_{c}"), F.col(c)) for c in ("sg_uf", "no_uf", "no_municipio")}
        | _technical_columns(F.lit(True))
    ).withColumns({
        "prop_escolas_com_curso_tecnico": safe_ratio("qt_escolas_com_curso_tecnico", "qt_escolas"),
        "prop_escolas_em_com_curso_tecnico": safe_ratio("qt_escolas_com_curso_tecnico", "qt_escolas_em"),
    })
    return out.select(*TECHNICAL_COLUMNS)


# --------------------------------------------------------------------- panel
PANEL_SUPPLY = [c for c in SUPPLY_COLUMNS if c not in MUNI_KEY + LABELS]
PANEL_REFORM = [
    "qt_escolas_itinerario_aprofundamento", "qt_escolas_itinerario_tecn_prof", "qt_mat_med_prop", "qt_mat_med_nm",
    "qt_mat_med_ifa", "qt_mat_med_ifa_ling", "qt_mat_med_ifa_mate", "qt_mat_med_ifa_cienc", "qt_mat_med_ifa_huma",
    "qt_mat_med_iftp_ct", "qt_mat_med_iftp_qp", "qt_mat_med_arti_iftp_ct", "qt_mat_med_arti_iftp_qp",
    "qt_tur_med_prop", "qt_tur_med_nm", "qt_tur_med_ead", "qt_tur_med_ifa", "qt_tur_med_iftp_ct",
    "qt_tur_med_iftp_qp", "qt_doc_med_prop", "qt_doc_med_nm", "qt_doc_med_iftp_ct", "qt_doc_med_iftp_qp",
    "qt_doc_projeto_vida", "qt_doc_componente_profissionalizante", "qt_doc_info_computacao",
    "qt_gest_espec_ens_medio", "prop_mat_em_integral", "prop_mat_em_tecnico_profissional",
    "prop_escolas_em_integral", "prop_escolas_itinerario_tecn_prof",
]
PANEL_TECHNICAL = [c for c in TECHNICAL_COLUMNS if c not in MUNI_KEY + LABELS + ["qt_escolas", "qt_escolas_em"]]
PANEL_CONTEXT = [
    "ano", "id_municipio", "nome_municipio", "id_uf", "sigla_uf", "nome_uf", "nome_regiao", "capital_uf",
    "amazonia_legal", "centroide", "periodo_nem", "ano_base_ibge_contexto", "pib", "tem_pib_no_ano",
    "domicilios", "populacao", "area", "taxa_alfabetizacao", "idade_mediana", "razao_sexo",
    "indice_envelhecimento", "populacao_indigena", "populacao_indigena_terra_indigena", "populacao_quilombola",
    "populacao_quilombola_territorio_quilombola", "populacao_alfabetizada_ibge",
    "populacao_nao_alfabetizada_ibge", "populacao_total_alfabetizacao_ibge",
    "taxa_alfabetizacao_detalhada_calculada",
]
PANEL_COLUMNS = PANEL_CONTEXT + PANEL_SUPPLY + PANEL_REFORM + PANEL_TECHNICAL + specs.PANEL_EXAM_COLUMNS + ["tem_saeb_no_ano_flag"]


def panel_measures(rollup: DataFrame) -> DataFrame:
    """Supply and reform columns of the panel from one roll-up row, without
    joining two projections of it (which would aggregate twice)."""
    tracks = sum((F.col(c) for c in TECHNICAL_TRACKS[1:]), F.col(TECHNICAL_TRACKS[0]))
    out = rollup.withColumns(
        {name: safe_ratio(num, "qt_escolas") for name, num in SUPPLY_SHARES.items()}
        | {name: safe_ratio(num, den) for name, (num, den) in SUPPLY_PUPIL_RATIOS.items()}
        | {
            "qt_escolas_itinerario_aprofundamento": F.col("_d_qt_escolas_itinerario_aprofundamento"),
            "qt_escolas_itinerario_tecn_prof": F.col("_d_qt_escolas_itinerario_tecn_prof"),
            "prop_mat_em_integral": safe_ratio("qt_mat_med_int", "qt_mat_med"),
            "prop_mat_em_tecnico_profissional": safe_ratio(tracks, "qt_mat_med"),
            "prop_escolas_em_integral": safe_ratio("_d_qt_escolas_em_tempo_integral", "_d_qt_escolas_em"),
            "prop_escolas_itinerario_tecn_prof": safe_ratio("_d_qt_escolas_itinerario_tecn_prof", "_d_qt_escolas_em"),
        }
    )
    return out.select(*MUNI_KEY, *PANEL_SUPPLY, *PANEL_REFORM)


def municipal_panel(context: DataFrame, rollup: DataFrame, course_sums: DataFrame, cycle: DataFrame) -> DataFrame:
    """The dense municipal panel: context left-joined to the supply, reform
    and technical measures of each municipality-year and to its exam-cycle
    rows, on (ano, id_municipio); no zero-fill here (technical measures are
    zero-filled only where the municipality-year has schools).

    Supply and reform come from one roll-up of the school-year panel and the
    technical measures from one roll-up of the course table, so each input
    is read and shuffled once; all joins share one key.
    ``tem_saeb_no_ano`` is 1 or NULL, its ``_flag`` twin 0/1.
    """
    exam = cycle.select(
        *MUNI_KEY,
        F.col("ano_saeb").alias("ano_saeb_referencia"),
        F.col("ano_edicao_saeb").alias("in_ano_edicao_saeb"),
        F.col("ano_vigencia_ciclo").alias("in_ano_vigencia_ciclo"),
        F.col("dependencia_adm").alias("saeb_dependencia_adm_canonica"),
        F.col("localizacao").alias("saeb_localizacao_canonica"),
        F.col("tem_saeb_no_ciclo").alias("tem_saeb_no_ano"),
        *specs.EXAM_MEANS, "media_12_lp_mt", *specs.EXAM_DELTAS, *specs.CYCLE_BANDS,
    )
    measures = panel_measures(rollup).withColumn("_base", F.lit(True))
    sums = course_sums.select(*MUNI_KEY, *[f"_t_{c}" for c in TECHNICAL_FILLED])
    joined = (
        context.select(*PANEL_CONTEXT)
        .join(measures, MUNI_KEY, "left")
        .join(sums, MUNI_KEY, "left")
        .join(exam, MUNI_KEY, "left")
    )
    has_base = F.col("_base").isNotNull()
    out = joined.withColumns(_technical_columns(has_base)).withColumns({
        "prop_escolas_com_curso_tecnico": safe_ratio("qt_escolas_com_curso_tecnico", "qt_escolas"),
        "prop_escolas_em_com_curso_tecnico": safe_ratio("qt_escolas_com_curso_tecnico", "qt_escolas_em"),
        "tem_saeb_no_ano_flag": F.when(F.col("tem_saeb_no_ano").isNotNull(), 1).otherwise(0),
    })
    return out.select(*PANEL_COLUMNS)
