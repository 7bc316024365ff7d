"""Column specifications of the staged, intermediate and serving tables.

Output column names and their order are the published interface of each table, so
they are stated here once, as plain lists, and every job projects through them.
Names stay in Portuguese because downstream users know the tables by them.
"""

from __future__ import annotations


def names(text: str) -> list[str]:
    """Split a whitespace-separated block of column names."""
    return text.split()


# ---------------------------------------------------------------- raw tables
RAW_TABLES = names(
    """
    municipio_diretorio pib_municipio censo_municipio alfabetizacao_detalhada
    escola_censo escola_2025 matricula_2025 turma_2025 docente_2025 gestor_2025
    curso_tecnico saeb_municipio
    """
)

# ---------------------------------------------------------- school census
# Columns whose raw text is copied unchanged.
SCHOOL_TEXT = names("co_uf sg_uf no_uf no_municipio no_entidade")

# Staged 2019-2024 school table (one row per raw row).
SCHOOL_HISTORY_COLUMNS = names(
    """
    ano co_uf sg_uf no_uf id_municipio no_municipio id_escola no_entidade
    tp_dependencia tp_localizacao
    in_mediacao_presencial in_mediacao_semipresencial in_mediacao_ead
    in_regular in_inf in_fund in_bas in_med in_prof in_prof_tec in_eja
    in_biblioteca in_biblioteca_sala_leitura in_internet in_internet_aprendizagem
    in_laboratorio_ciencias in_laboratorio_informatica in_quadra_esportes
    qt_salas_utilizadas qt_mat_bas qt_mat_inf qt_mat_fund qt_mat_med
    qt_mat_med_prop qt_mat_med_ct qt_mat_med_nm qt_tur_med_int qt_mat_med_int
    qt_mat_prof qt_mat_prof_tec qt_doc_bas qt_doc_fund qt_doc_med qt_doc_prof_tec
    qt_tur_bas qt_tur_fund qt_tur_med qt_tur_prof_tec
    """
)
# Stage flags whose any-of gives in_bas in the 2019-2024 layout.
HISTORY_BASIC_STAGES = names("in_inf in_fund in_med in_prof in_eja")
# Columns the layouts before this year do not carry; forced NULL before it.
HISTORY_LATE_COLUMNS_FROM = 2023
HISTORY_LATE_COLUMNS = names("qt_mat_med_prop qt_mat_med_ct qt_mat_med_nm qt_tur_med_int")

# Staged 2025 school table.
SCHOOL_2025_COLUMNS = names(
    """
    ano co_uf sg_uf no_uf id_municipio no_municipio id_escola no_entidade
    tp_dependencia tp_localizacao in_regular in_profissionalizante
    tp_itinerario_formativo in_itinerario_aprofundamento in_itinerario_tecn_prof
    in_biblioteca in_biblioteca_sala_leitura in_internet in_internet_aprendizagem
    in_laboratorio_ciencias in_laboratorio_informatica in_laboratorio_educ_prof
    in_sala_oficinas_educ_prof in_quadra_esportes qt_salas_utilizadas
    in_comum_creche in_comum_pre in_comum_fund_ai in_comum_fund_af
    in_comum_medio_medio in_comum_medio_integrado in_comum_medio_fic in_comum_medio_normal
    in_esp_exclusiva_creche in_esp_exclusiva_pre in_esp_exclusiva_fund_ai in_esp_exclusiva_fund_af
    in_esp_exclusiva_medio_medio in_esp_exclusiva_medio_integr in_esp_exclusiva_medio_fic
    in_esp_exclusiva_medio_normal
    in_comum_eja_fund in_comum_eja_medio in_comum_eja_prof
    in_esp_exclusiva_eja_fund in_esp_exclusiva_eja_medio in_esp_exclusiva_eja_prof
    in_comum_prof in_esp_exclusiva_prof
    in_inf in_fund in_med in_eja in_prof in_bas in_med_padronizado
    """
)
# Stage flags of the 2025 layout that rebuild the older stage flags.
STAGE_2025_INF = names("in_comum_creche in_comum_pre in_esp_exclusiva_creche in_esp_exclusiva_pre")
STAGE_2025_FUND = names("in_comum_fund_ai in_comum_fund_af in_esp_exclusiva_fund_ai in_esp_exclusiva_fund_af")
STAGE_2025_MED = names(
    """
    in_comum_medio_medio in_comum_medio_integrado in_comum_medio_fic in_comum_medio_normal
    in_esp_exclusiva_medio_medio in_esp_exclusiva_medio_integr in_esp_exclusiva_medio_fic
    in_esp_exclusiva_medio_normal
    """
)
STAGE_2025_EJA = names(
    """
    in_comum_eja_fund in_comum_eja_medio in_comum_eja_prof
    in_esp_exclusiva_eja_fund in_esp_exclusiva_eja_medio in_esp_exclusiva_eja_prof
    """
)
STAGE_2025_PROF = names("in_profissionalizante in_comum_prof in_esp_exclusiva_prof")
STAGE_2025_BASIC = STAGE_2025_INF + STAGE_2025_FUND + STAGE_2025_MED + STAGE_2025_EJA + names(
    "in_comum_prof in_esp_exclusiva_prof"
)

# Territory a 2025 satellite row takes from its school.
TERRITORY_2025 = names("co_uf sg_uf id_municipio id_escola tp_dependencia tp_localizacao")

ENROLMENT_2025_COUNTS = names(
    """
    qt_mat_med qt_mat_med_prop qt_mat_med_iftp_ct qt_mat_med_iftp_qp qt_mat_med_nm
    qt_mat_med_ifa qt_mat_med_ifa_ling qt_mat_med_ifa_mate qt_mat_med_ifa_cienc
    qt_mat_med_ifa_huma qt_mat_med_arti_iftp_ct qt_mat_med_arti_iftp_qp qt_mat_prof
    qt_mat_prof_tec qt_mat_prof_tec_iftp_ct qt_mat_prof_iftp_qp qt_mat_med_int
    qt_mat_prof_int qt_mat_prof_tec_int
    """
)
CLASS_2025_COUNTS = names(
    """
    qt_tur_bas qt_tur_fund qt_tur_med qt_tur_med_prop qt_tur_med_iftp_ct
    qt_tur_med_iftp_qp qt_tur_med_nm qt_tur_med_ifa qt_tur_med_ifa_ling
    qt_tur_med_ifa_mate qt_tur_med_ifa_cienc qt_tur_med_ifa_huma qt_tur_med_int
    qt_tur_med_ead qt_tur_prof qt_tur_prof_tec qt_tur_prof_tec_iftp_ct
    qt_tur_prof_iftp_qp qt_tur_prof_tec_int qt_tur_eja_med qt_tur_eja_med_tec
    """
)
TEACHER_2025_COUNTS = names(
    """
    qt_doc_bas qt_doc_fund qt_doc_med qt_doc_med_prop qt_doc_med_iftp_ct
    qt_doc_med_iftp_qp qt_doc_med_nm qt_doc_prof qt_doc_prof_tec
    qt_doc_prof_tec_iftp_ct qt_doc_prof_iftp_qp qt_doc_eja_med qt_doc_eja_med_tec
    qt_doc_bas_esco_em qt_doc_bas_esco_sup_grad_licen qt_doc_bas_esco_sup_pos_espec
    qt_doc_bas_esco_sup_pos_mestra qt_doc_bas_esco_sup_pos_douto
    qt_doc_bas_vinculo_concur qt_doc_bas_vinculo_contra qt_doc_bas_vinculo_clt
    qt_doc_bas_disc_projeto_de_vida qt_doc_bas_disc_profissiona
    qt_doc_bas_disc_info_computacao
    """
)
MANAGER_2025_COUNTS = names(
    """
    qt_gest_bas qt_gest_bas_fem qt_gest_bas_masc qt_gest_bas_branca qt_gest_bas_preta
    qt_gest_bas_parda qt_gest_bas_30_39 qt_gest_bas_40_49 qt_gest_bas_50_54
    qt_gest_bas_55_59 qt_gest_bas_60_mais qt_gest_bas_pcd qt_gest_bas_esco_em
    qt_gest_bas_esco_sup_grad_licen qt_gest_bas_esco_sup_pos_espec
    qt_gest_bas_esco_sup_pos_mestra qt_gest_bas_esco_sup_pos_douto
    qt_gest_bas_vinculo_concur qt_gest_bas_vinculo_contra qt_gest_bas_vinculo_clt
    qt_gest_bas_diretor qt_gest_bas_outro qt_gest_bas_acesso_cargo_indic
    qt_gest_bas_acesso_cargo_sel qt_gest_bas_acesso_cargo_conc
    qt_gest_bas_acesso_cargo_eleic qt_gest_bas_espec_ens_medio qt_gest_bas_espec_gestao
    """
)

# ------------------------------------------------------- technical courses
COURSE_COLUMNS = names(
    """
    ano co_uf sg_uf no_uf id_municipio no_municipio tp_dependencia tp_localizacao
    id_escola no_entidade id_area_curso_profissional no_area_curso_profissional
    co_curso_educ_profissional no_curso_educ_profissional
    qt_curso_tec qt_mat_curso_tec qt_curso_tec_ct qt_mat_curso_tec_ct
    qt_curso_tec_nm qt_mat_curso_tec_nm qt_curso_tec_conc qt_mat_curso_tec_conc
    qt_curso_tec_subs qt_mat_curso_tec_subs qt_curso_tec_eja qt_mat_curso_tec_eja
    qt_curso_tec_iftp qt_mat_curso_tec_iftp qt_curso_tec_iftp_ct qt_mat_curso_tec_iftp_ct
    """
)
COURSE_COUNTS = [c for c in COURSE_COLUMNS if c.startswith("qt_")]
COURSE_TEXT = names(
    "id_area_curso_profissional no_area_curso_profissional co_curso_educ_profissional no_curso_educ_profissional"
)
# Raw source of staged course counts that are not the upper-cased staged name.
COURSE_RENAMED_COUNTS_OLD_LAYOUT = {"qt_mat_curso_tec_subs": "QT_MAT_TEC_SUBS", "qt_mat_curso_tec_eja": "QT_MAT_TEC_EJA"}
# Counts each course layout does not carry.
COURSE_ABSENT_OLD_LAYOUT = names("qt_curso_tec_iftp qt_mat_curso_tec_iftp qt_curso_tec_iftp_ct qt_mat_curso_tec_iftp_ct")
COURSE_ABSENT_2025_LAYOUT = names("qt_curso_tec_ct qt_mat_curso_tec_ct")
# Years whose course rows use the territory-less layout.
COURSE_2025_LAYOUT_YEARS = (2025,)
# School attributes a course roll-up row is grouped by.
COURSE_SCHOOL_KEYS = names(
    "ano co_uf sg_uf no_uf id_municipio no_municipio tp_dependencia tp_localizacao id_escola no_entidade"
)

# ------------------------------------------------------------------- exams
# Proficiency bands: column suffix (subject + grade) and the highest band.
BAND_LEVELS = {
    "lp5": 9, "mt5": 10, "lp9": 8, "mt9": 9,
    "lp12": 8, "mt12": 10, "lp13": 8, "mt13": 10, "lp14": 8, "mt14": 10,
}
BAND_COLUMNS = [f"nivel_{n}_{s}" for s, top in BAND_LEVELS.items() for n in range(top + 1)]
# Grade suffixes absent from the editions whose file has no year column.
BANDS_ABSENT_IN_YEARLESS = ("lp13", "mt13", "lp14", "mt14")
YEARLESS_EDITIONS = (2019,)
EXAM_MEANS = names("media_5_lp media_5_mt media_9_lp media_9_mt media_12_lp media_12_mt")
EXAM_IDENTITY = names("co_uf no_uf id_municipio no_municipio dependencia_adm localizacao")
EXAM_STAGED_COLUMNS = ["ano_saeb", "ano_fonte"] + EXAM_IDENTITY + EXAM_MEANS + BAND_COLUMNS
EXAM_KEY = names("ano_saeb id_municipio dependencia_adm localizacao")
# The network and location slice the municipal panel uses.
EXAM_NETWORK = "Total - Federal, Estadual e Municipal"
EXAM_LOCATION = "Total"
ACCEPTED_NETWORKS = [
    "Estadual",
    "Federal",
    "Municipal",
    "Total - Estadual e Municipal",
    "Total - Federal, Estadual e Municipal",
    "Total - Federal, Estadual, Municipal e Privada",
]
ACCEPTED_LOCATIONS = ["Total", "Urbana", "Rural"]
# Bands the exam cycle keeps: all of grade 12, band 0 of suffixes 13 and 14.
CYCLE_BANDS = (
    [f"nivel_{n}_lp12" for n in range(9)]
    + [f"nivel_{n}_mt12" for n in range(11)]
    + names("nivel_0_lp13 nivel_0_mt13 nivel_0_lp14 nivel_0_mt14")
)
EXAM_DELTAS = names("delta_media_12_lp delta_media_12_mt delta_media_12_lp_mt")
# Last year an edition's copy may be carried into.
CYCLE_CAP_YEAR = 2024

# ------------------------------------------------------- municipal context
PANEL_FIRST_YEAR = 2019
PANEL_LAST_YEAR = 2025
CONTEXT_BASE_YEAR = 2022
GDP_YEARS = (2019, 2020, 2021, 2022, 2023)
DIRECTORY_COLUMNS = names(
    "id_municipio nome_municipio id_uf sigla_uf nome_uf nome_regiao capital_uf amazonia_legal centroide"
)
DEMOGRAPHIC_INT = names(
    """
    domicilios populacao populacao_indigena populacao_indigena_terra_indigena
    populacao_quilombola populacao_quilombola_territorio_quilombola
    """
)
DEMOGRAPHIC_DOUBLE = names("area taxa_alfabetizacao idade_mediana razao_sexo indice_envelhecimento")
DEMOGRAPHIC_COLUMNS = names(
    """
    id_municipio sigla_uf domicilios populacao area taxa_alfabetizacao idade_mediana
    razao_sexo indice_envelhecimento populacao_indigena populacao_indigena_terra_indigena
    populacao_quilombola populacao_quilombola_territorio_quilombola
    """
)
LITERACY_KEYS = names("id_municipio cor_raca sexo grupo_idade alfabetizacao")
LITERATE = "Alfabetizadas"
ILLITERATE = "Não alfabetizadas"
ACCEPTED_REGIONS = ["Norte", "Nordeste", "Sudeste", "Sul", "Centro-Oeste"]
ACCEPTED_SEX = ["Homens", "Mulheres"]
ACCEPTED_RACE = ["Amarela", "Branca", "Indígena", "Parda", "Preta"]
ACCEPTED_LITERACY = [LITERATE, ILLITERATE]
# Literacy cells per municipality: 5 races x 2 sexes x 7 age bands x 2 states.
LITERACY_CELLS_PER_MUNICIPALITY = 140

CONTEXT_COLUMNS = names(
    """
    ano id_municipio nome_municipio id_uf sigla_uf nome_uf nome_regiao capital_uf
    amazonia_legal centroide ano_base_ibge_contexto pib tem_pib_no_ano domicilios
    populacao area taxa_alfabetizacao idade_mediana razao_sexo indice_envelhecimento
    populacao_indigena populacao_indigena_terra_indigena populacao_quilombola
    populacao_quilombola_territorio_quilombola populacao_alfabetizada_ibge
    populacao_nao_alfabetizada_ibge populacao_total_alfabetizacao_ibge
    taxa_alfabetizacao_detalhada_calculada periodo_nem
    """
)

# ------------------------------------------------------------- school-year
SCHOOL_YEAR_COLUMNS = names(
    """
    ano co_uf sg_uf no_uf id_municipio no_municipio id_escola no_entidade
    tp_dependencia tp_localizacao fonte_censo periodo_nem ordem_periodo_nem
    in_bas in_inf in_fund in_med in_med_padronizado in_prof in_prof_tec in_eja
    in_regular in_profissionalizante tp_itinerario_formativo
    in_itinerario_aprofundamento in_itinerario_tecn_prof
    in_mediacao_presencial in_mediacao_semipresencial in_mediacao_ead
    in_biblioteca in_biblioteca_sala_leitura in_internet in_internet_aprendizagem
    in_laboratorio_ciencias in_laboratorio_informatica in_laboratorio_educ_prof
    in_sala_oficinas_educ_prof in_quadra_esportes qt_salas_utilizadas
    qt_mat_bas qt_mat_inf qt_mat_fund qt_mat_med qt_mat_med_prop qt_mat_med_ct
    qt_mat_med_nm qt_mat_med_int qt_mat_med_iftp_ct qt_mat_med_iftp_qp
    qt_mat_med_ifa qt_mat_med_ifa_ling qt_mat_med_ifa_mate qt_mat_med_ifa_cienc
    qt_mat_med_ifa_huma qt_mat_med_arti_iftp_ct qt_mat_med_arti_iftp_qp
    qt_mat_prof qt_mat_prof_tec qt_mat_prof_tec_iftp_ct qt_mat_prof_iftp_qp
    qt_mat_prof_int qt_mat_prof_tec_int
    qt_doc_bas qt_doc_fund qt_doc_med qt_doc_med_prop qt_doc_med_iftp_ct
    qt_doc_med_iftp_qp qt_doc_med_nm qt_doc_prof qt_doc_prof_tec
    qt_doc_prof_tec_iftp_ct qt_doc_prof_iftp_qp qt_doc_eja_med qt_doc_eja_med_tec
    qt_doc_bas_esco_em qt_doc_bas_esco_sup_grad_licen qt_doc_bas_esco_sup_pos_espec
    qt_doc_bas_esco_sup_pos_mestra qt_doc_bas_esco_sup_pos_douto
    qt_doc_bas_vinculo_concur qt_doc_bas_vinculo_contra qt_doc_bas_vinculo_clt
    qt_doc_bas_disc_projeto_de_vida qt_doc_bas_disc_profissiona
    qt_doc_bas_disc_info_computacao
    qt_tur_bas qt_tur_fund qt_tur_med qt_tur_med_prop qt_tur_med_int
    qt_tur_med_iftp_ct qt_tur_med_iftp_qp qt_tur_med_nm qt_tur_med_ifa
    qt_tur_med_ifa_ling qt_tur_med_ifa_mate qt_tur_med_ifa_cienc qt_tur_med_ifa_huma
    qt_tur_med_ead qt_tur_prof qt_tur_prof_tec qt_tur_prof_tec_iftp_ct
    qt_tur_prof_iftp_qp qt_tur_prof_tec_int qt_tur_eja_med qt_tur_eja_med_tec
    qt_gest_bas qt_gest_bas_fem qt_gest_bas_masc qt_gest_bas_branca qt_gest_bas_preta
    qt_gest_bas_parda qt_gest_bas_30_39 qt_gest_bas_40_49 qt_gest_bas_50_54
    qt_gest_bas_55_59 qt_gest_bas_60_mais qt_gest_bas_pcd qt_gest_bas_esco_em
    qt_gest_bas_esco_sup_grad_licen qt_gest_bas_esco_sup_pos_espec
    qt_gest_bas_esco_sup_pos_mestra qt_gest_bas_esco_sup_pos_douto
    qt_gest_bas_vinculo_concur qt_gest_bas_vinculo_contra qt_gest_bas_vinculo_clt
    qt_gest_bas_diretor qt_gest_bas_outro qt_gest_bas_acesso_cargo_indic
    qt_gest_bas_acesso_cargo_sel qt_gest_bas_acesso_cargo_conc
    qt_gest_bas_acesso_cargo_eleic qt_gest_bas_espec_ens_medio qt_gest_bas_espec_gestao
    in_med_compat in_prof_tec_compat in_em_tempo_integral_compat
    qt_mat_med_compat qt_mat_med_int_compat qt_mat_prof_tec_compat
    qt_tur_med_compat qt_tur_med_int_compat qt_tur_prof_tec_compat
    qt_doc_med_compat qt_doc_prof_tec_compat
    """
)
# Plain aliases kept under a harmonised name for cross-layout analysis.
SCHOOL_YEAR_COMPAT_ALIASES = {
    "qt_mat_med_compat": "qt_mat_med",
    "qt_mat_med_int_compat": "qt_mat_med_int",
    "qt_mat_prof_tec_compat": "qt_mat_prof_tec",
    "qt_tur_med_compat": "qt_tur_med",
    "qt_tur_med_int_compat": "qt_tur_med_int",
    "qt_tur_prof_tec_compat": "qt_tur_prof_tec",
    "qt_doc_med_compat": "qt_doc_med",
    "qt_doc_prof_tec_compat": "qt_doc_prof_tec",
}
SOURCE_HISTORY = "microdados_ed_basica_2019_2024"
SOURCE_2025 = "tabelas_tematicas_2025"

# ------------------------------------------------------ municipal panel
PANEL_EXAM_COLUMNS = (
    names(
        """
        ano_saeb_referencia in_ano_edicao_saeb in_ano_vigencia_ciclo
        saeb_dependencia_adm_canonica saeb_localizacao_canonica tem_saeb_no_ano
        """
    )
    + EXAM_MEANS
    + ["media_12_lp_mt"]
    + EXAM_DELTAS
    + CYCLE_BANDS
)
