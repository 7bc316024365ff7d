"""Serving tables: the published municipal and school views of the panels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadro.functions import all_flags, safe_ratio
from quadro.plans import municipal, specs

def _per_capita():
    return safe_ratio("pib", F.coalesce("populacao", F.lit(0)))
PER_1000 = {
    "qt_mat_med_por_mil_hab": "qt_mat_med",
    "qt_mat_prof_tec_por_mil_hab": "qt_mat_prof_tec",
    "qt_mat_med_nm_por_mil_hab": "qt_mat_med_nm",
    "qt_mat_med_iftp_ct_por_mil_hab": "qt_mat_med_iftp_ct",
    "qt_mat_med_iftp_qp_por_mil_hab": "qt_mat_med_iftp_qp",
}


def _per_1000(name: str):
    return safe_ratio(PER_1000[name], F.coalesce("populacao", F.lit(0)), 1000.0).alias(name)


def _flag01(c: str):
    return F.when(F.col(c) == 1, 1).otherwise(0).alias(c)


def _panel_cols(names: list[str]):
    return list(names)


def serve_municipal_panel(panel: DataFrame) -> DataFrame:
    """The full municipal panel with GDP per capita and two per-1,000 rates;
    the two technical shares are recomputed from the published counts."""
    ctx = municipal.PANEL_CONTEXT
    before_pib = ctx[: ctx.index("pib") + 1]
    after_pib = ctx[ctx.index("pib") + 1:]
    supply = municipal.PANEL_SUPPLY
    cut = supply.index("qt_mat_prof_tec") + 1
    tech = [c for c in municipal.PANEL_TECHNICAL if not c.startswith("prop_")]
    cols = (
        _panel_cols(before_pib) + [_per_capita().alias("pib_per_capita")] + _panel_cols(after_pib)
        + _panel_cols(supply[:cut]) + [_per_1000("qt_mat_med_por_mil_hab"), _per_1000("qt_mat_prof_tec_por_mil_hab")]
        + _panel_cols(supply[cut:]) + _panel_cols(municipal.PANEL_REFORM) + _panel_cols(tech)
        + [safe_ratio("qt_escolas_com_curso_tecnico", F.coalesce("qt_escolas", F.lit(0))).alias("prop_escolas_com_curso_tecnico"),
           safe_ratio("qt_escolas_com_curso_tecnico", F.coalesce("qt_escolas_em", F.lit(0))).alias("prop_escolas_em_com_curso_tecnico")]
        + _panel_cols(specs.PANEL_EXAM_COLUMNS) + [_flag01("tem_saeb_no_ano_flag")]
    )
    return panel.select(*cols)


REFORM_VIEW = [
    "ano", "id_municipio", "nome_municipio", "id_uf", "sigla_uf", "nome_uf", "nome_regiao", "capital_uf",
    "amazonia_legal", "periodo_nem", "ano_base_ibge_contexto", "pib", "pib_per_capita", "tem_pib_no_ano",
    "populacao", "taxa_alfabetizacao", "taxa_alfabetizacao_detalhada_calculada", "qt_escolas", "qt_escolas_em",
    "qt_escolas_em_tempo_integral", "qt_escolas_itinerario_aprofundamento", "qt_escolas_itinerario_tecn_prof",
    "qt_mat_med", "qt_mat_med_int", "qt_mat_med_prop", "qt_mat_med_nm", "qt_mat_med_ifa", "qt_mat_med_ifa_ling",
    "qt_mat_med_ifa_mate", "qt_mat_med_ifa_cienc", "qt_mat_med_ifa_huma", "qt_mat_med_iftp_ct",
    "qt_mat_med_iftp_qp", "qt_mat_med_arti_iftp_ct", "qt_mat_med_arti_iftp_qp", "qt_tur_med", "qt_tur_med_int",
    "qt_tur_med_prop", "qt_tur_med_nm", "qt_tur_med_ifa", "qt_tur_med_iftp_ct", "qt_tur_med_iftp_qp",
    "qt_doc_med", "qt_doc_med_prop", "qt_doc_med_nm", "qt_doc_med_iftp_ct", "qt_doc_med_iftp_qp",
    "qt_doc_projeto_vida", "qt_doc_componente_profissionalizante", "qt_doc_info_computacao",
    "qt_gest_espec_ens_medio", "prop_mat_em_integral", "prop_mat_em_tecnico_profissional",
    "prop_escolas_em_integral", "prop_escolas_itinerario_tecn_prof", "qt_mat_med_por_mil_hab",
    "qt_mat_med_nm_por_mil_hab", "qt_mat_med_iftp_ct_por_mil_hab", "qt_mat_med_iftp_qp_por_mil_hab",
    "ano_saeb_referencia", "in_ano_edicao_saeb", "in_ano_vigencia_ciclo", "saeb_dependencia_adm_canonica",
    "saeb_localizacao_canonica", "tem_saeb_no_ano", "media_12_lp", "media_12_mt", "media_12_lp_mt",
    *specs.EXAM_DELTAS, *specs.CYCLE_BANDS, "tem_saeb_no_ano_flag",
]


def serve_municipal_reform(panel: DataFrame) -> DataFrame:
    """Secondary-school reform view of the panel: GDP per capita and four
    per-1,000 rates (96 columns)."""
    computed = {"pib_per_capita": _per_capita().alias("pib_per_capita"), "tem_saeb_no_ano_flag": _flag01("tem_saeb_no_ano_flag")}
    computed |= {n: _per_1000(n) for n in PER_1000 if n != "qt_mat_prof_tec_por_mil_hab"}
    return panel.select(*[computed.get(c, F.col(c)) for c in REFORM_VIEW])


TECHNICAL_INTENSITY = {
    "escolas_com_tecnico_por_total_escolas": ("qt_escolas_com_curso_tecnico", "qt_escolas"),
    "escolas_com_tecnico_por_escolas_em": ("qt_escolas_com_curso_tecnico", "qt_escolas_em"),
    "matriculas_tecnicas_por_escola_com_tecnico": ("qt_mat_curso_tec", "qt_escolas_com_curso_tecnico"),
    "matriculas_tecnicas_por_escola_total": ("qt_mat_curso_tec", "qt_escolas"),
    "cursos_tecnicos_distintos_por_escola_com_tecnico": ("qt_cursos_tecnicos_distintos", "qt_escolas_com_curso_tecnico"),
}


def serve_municipal_technical(technical: DataFrame) -> DataFrame:
    """The municipal technical panel plus five intensity ratios (35 columns)."""
    return technical.select(
        *technical.columns,
        *[safe_ratio(num, F.coalesce(den, F.lit(0))).alias(name) for name, (num, den) in TECHNICAL_INTENSITY.items()],
    )


# municipal columns a school row takes from the panel
SCHOOL_CONTEXT = ["nome_municipio", "id_uf", "sigla_uf", "nome_uf", "nome_regiao", "capital_uf", "amazonia_legal"]
SCHOOL_MUNICIPAL_TAIL = ["ano_saeb_referencia", "tem_saeb_no_ano_flag", "pib", "tem_pib_no_ano", "populacao",
                         "taxa_alfabetizacao", "taxa_alfabetizacao_detalhada_calculada",
                         "media_12_lp", "media_12_mt", "media_12_lp_mt"]
SECONDARY_SCHOOL_COLUMNS = [
    "no_entidade", "id_escola", "tp_dependencia", "tp_localizacao", "fonte_censo", "periodo_nem",
    "ordem_periodo_nem", "in_bas", "in_inf", "in_fund", "in_med", "in_med_padronizado", "in_prof",
    "in_prof_tec", "in_eja", "in_regular", "in_profissionalizante", "tp_itinerario_formativo",
    "in_itinerario_aprofundamento", "in_itinerario_tecn_prof", "in_mediacao_presencial",
    "in_mediacao_semipresencial", "in_mediacao_ead", "in_biblioteca", "in_biblioteca_sala_leitura",
    "in_internet", "in_internet_aprendizagem", "in_laboratorio_ciencias", "in_laboratorio_informatica",
    "in_laboratorio_educ_prof", "in_sala_oficinas_educ_prof", "in_quadra_esportes", "qt_salas_utilizadas",
    "qt_mat_med_compat", "qt_mat_med_int_compat", "qt_mat_med_prop", "qt_mat_med_nm", "qt_mat_med_ifa",
    "qt_mat_med_ifa_ling", "qt_mat_med_ifa_mate", "qt_mat_med_ifa_cienc", "qt_mat_med_ifa_huma",
    "qt_mat_med_iftp_ct", "qt_mat_med_iftp_qp", "qt_mat_med_arti_iftp_ct", "qt_mat_med_arti_iftp_qp",
    "qt_mat_prof_tec_compat", "qt_mat_prof_tec", "qt_mat_prof", "qt_mat_prof_int", "qt_mat_prof_tec_int",
    "qt_tur_med_compat", "qt_tur_med_int_compat", "qt_tur_med_prop", "qt_tur_med_nm", "qt_tur_med_ifa",
    "qt_tur_med_iftp_ct", "qt_tur_med_iftp_qp", "qt_tur_prof_tec", "qt_doc_med_compat", "qt_doc_med",
    "qt_doc_prof_tec", "qt_doc_bas_disc_projeto_de_vida", "qt_doc_bas_disc_profissiona",
    "qt_doc_bas_disc_info_computacao", "qt_gest_bas", "qt_gest_bas_espec_ens_medio",
]
SCHOOL_RATIOS = {
    "prop_mat_em_integral_escola": ("qt_mat_med_int_compat", "qt_mat_med_compat"),
    "prop_mat_em_tecnico_profissional_escola": ("qt_mat_prof_tec_compat", "qt_mat_med_compat"),
    "prop_tur_em_integral_escola": ("qt_tur_med_int_compat", "qt_tur_med_compat"),
    "prop_doc_em_prof_tec_escola": ("qt_doc_prof_tec", "qt_doc_med_compat"),
}


def _municipal_side(panel: DataFrame, extra: list[str]) -> DataFrame:
    """The narrow municipal slice a school row needs, projected before the
    join so that it is small enough for a broadcast where size allows."""
    return panel.select("ano", "id_municipio", *SCHOOL_CONTEXT, *SCHOOL_MUNICIPAL_TAIL, *extra)


def serve_school_secondary(school_year: DataFrame, panel: DataFrame) -> DataFrame:
    """Every school-year (no secondary filter) with four school ratios, plus
    municipal context and exam scores (93 columns)."""
    muni = _municipal_side(panel, list(specs.EXAM_DELTAS))
    joined = school_year.join(muni, ["ano", "id_municipio"], "left")
    ratios = [safe_ratio(num, F.coalesce(den, F.lit(0))).alias(name) for name, (num, den) in SCHOOL_RATIOS.items()]
    return joined.select(
        "ano", "id_municipio", *SCHOOL_CONTEXT, *SECONDARY_SCHOOL_COLUMNS, *ratios,
        "ano_saeb_referencia", "tem_saeb_no_ano_flag", "pib", "tem_pib_no_ano", "populacao",
        "taxa_alfabetizacao", "taxa_alfabetizacao_detalhada_calculada", "media_12_lp", "media_12_mt",
        "media_12_lp_mt", *specs.EXAM_DELTAS,
    )


def serve_school_technical(school_courses: DataFrame, panel: DataFrame) -> DataFrame:
    """School-year course roll-ups with municipal context and scores (44 columns)."""
    muni = _municipal_side(panel, [])
    joined = school_courses.join(muni, ["ano", "id_municipio"], "left")
    return joined.select(
        "ano", "id_municipio", *SCHOOL_CONTEXT, "tp_dependencia", "tp_localizacao", "no_entidade", "id_escola",
        "periodo_nem", "qt_cursos_tecnicos_distintos", "qt_areas_tecnicas_distintas", *specs.COURSE_COUNTS,
        "in_oferta_curso_tecnico", "in_oferta_curso_tecnico_nem", *SCHOOL_MUNICIPAL_TAIL,
    )


COMBINED_SCHOOL = [
    "no_entidade", "id_escola", "tp_dependencia", "tp_localizacao", "fonte_censo", "periodo_nem",
    "ordem_periodo_nem", "in_med", "in_med_padronizado", "in_prof_tec", "in_itinerario_aprofundamento",
    "in_itinerario_tecn_prof", "in_profissionalizante", "in_biblioteca", "in_internet",
    "in_internet_aprendizagem", "in_laboratorio_ciencias", "in_laboratorio_informatica",
    "in_laboratorio_educ_prof", "in_sala_oficinas_educ_prof", "in_quadra_esportes", "qt_mat_med_compat",
    "qt_mat_med_int_compat", "qt_mat_med_prop", "qt_mat_med_nm", "qt_mat_med_ifa", "qt_mat_med_iftp_ct",
    "qt_mat_med_iftp_qp", "qt_mat_med_arti_iftp_ct", "qt_mat_med_arti_iftp_qp", "qt_mat_prof_tec_compat",
    "qt_mat_prof_tec", "qt_tur_med_compat", "qt_tur_med_int_compat", "qt_tur_med_prop", "qt_tur_med_nm",
    "qt_tur_med_ifa", "qt_tur_med_iftp_ct", "qt_tur_med_iftp_qp", "qt_doc_med_compat", "qt_doc_med",
    "qt_doc_prof_tec", "qt_gest_bas", "qt_gest_bas_espec_ens_medio", *SCHOOL_RATIOS,
]
COMBINED_TECHNICAL = [
    "qt_cursos_tecnicos_distintos", "qt_areas_tecnicas_distintas", "qt_curso_tec", "qt_mat_curso_tec",
    "qt_curso_tec_nm", "qt_mat_curso_tec_nm", "qt_curso_tec_iftp", "qt_mat_curso_tec_iftp",
    "in_oferta_curso_tecnico", "in_oferta_curso_tecnico_nem",
]
COMBINED_KEY = ["ano", "id_escola", "id_municipio"]


def serve_school_combined(secondary: DataFrame, technical: DataFrame) -> DataFrame:
    """Secondary and technical offer side by side per school-year, with two
    coexistence flags; unmatched technical measures stay NULL (79 columns)."""
    tech = technical.select(*COMBINED_KEY, *COMBINED_TECHNICAL)
    joined = secondary.join(tech, COMBINED_KEY, "left")
    return joined.select(
        "ano", "id_municipio", *SCHOOL_CONTEXT, *COMBINED_SCHOOL, *COMBINED_TECHNICAL,
        *SCHOOL_MUNICIPAL_TAIL,
        all_flags(["in_med_padronizado", "in_oferta_curso_tecnico"]).alias("tem_em_e_tecnico_no_mesmo_ano"),
        all_flags(["in_med_padronizado", "in_oferta_curso_tecnico_nem"]).alias("tem_em_e_tecnico_no_nem"),
    )
