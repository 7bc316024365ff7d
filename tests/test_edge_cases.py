"""Hand-computed expectations on a miniature data set (all values invented
for the test): layouts, repeats, orphans, footers, missing editions, moves."""

import pytest

from quadro.plans import specs
from quadro.plans.models import Models
from tests.minidata import (
    COURSE_COLUMNS, DIRECTORY, HISTORY_COLUMNS, SCHOOL_2025_COLUMNS, _text_table, exam_row, exam_table, gdp_table,
    school_row, write_dataset,
)

M1, M2, M3 = "1100001", "1100002", "2200003"


@pytest.fixture(scope="module")
def mini(spark):
    directory = _text_table(spark, DIRECTORY, [
        {"id_municipio": m, "nome": n, "id_uf": m[:2], "sigla_uf": "AA", "nome_uf": "Estado", "nome_regiao": "Norte",
         "centroide": "POINT(0 0)", "capital_uf": "0", "amazonia_legal": "1"}
        for m, n in ((M1, "São Um"), (M2, "Dois"), (M3, "Três"))])
    demo_cols = specs.DEMOGRAPHIC_COLUMNS
    demographics = _text_table(spark, demo_cols, [
        {"id_municipio": M1, "sigla_uf": "AA", "populacao": "1000", "taxa_alfabetizacao": "0.9", "area": "10.5"},
        {"id_municipio": M2, "sigla_uf": "AA", "populacao": "500", "taxa_alfabetizacao": "0.8", "area": "3"}])
    literacy = _text_table(spark, specs.LITERACY_KEYS + ["populacao"], [
        {"id_municipio": M1, "cor_raca": "Parda", "sexo": "Homens", "grupo_idade": "15 a 19 anos",
         "alfabetizacao": "Alfabetizadas", "populacao": "80"},
        {"id_municipio": M1, "cor_raca": "Parda", "sexo": "Homens", "grupo_idade": "15 a 19 anos",
         "alfabetizacao": "Não alfabetizadas", "populacao": "20"},
        {"id_municipio": M1, "cor_raca": "Preta", "sexo": "Homens", "grupo_idade": "15 a 19 anos",
         "alfabetizacao": "Alfabetizadas", "populacao": None}])
    gdp = gdp_table(spark, [
        (M1, "São Um", 100.0, None, 120.0, 130.0, 140.0),
        ("Fonte: nota de rodapé", None, None, None, None, None, None),
        ("Fonte: nota de rodapé", None, None, None, None, None, None),
        (None, None, None, None, None, None, None),
        (M2 + "\n", "quebrada", 1.0, 1.0, 1.0, 1.0, 1.0)])
    history = _text_table(spark, HISTORY_COLUMNS, [
        school_row(2019, M1, "S1", IN_MED=1, QT_MAT_MED=100, QT_MAT_MED_INT=25, QT_MAT_MED_PROP=5, IN_INF=None),
        school_row(2019, M1, "S2", IN_MED=1, QT_MAT_MED=100, QT_MAT_MED_INT=None),
        school_row(2019, M1, "S3", IN_MED=1, QT_MAT_MED=0, QT_MAT_MED_INT=0),
        school_row(2019, M1, "S4", IN_MED=0, QT_MAT_MED=0, IN_FUND=1),
        school_row(2023, M1, "S1", IN_MED=1, QT_MAT_MED="12.0", QT_MAT_MED_INT="2.5", QT_MAT_MED_PROP=4),
        school_row(2023, M1, "S6", IN_MED=0, QT_MAT_MED=0),
        school_row(2023, M3, "S4", IN_MED=0, QT_MAT_MED=0),
    ])
    schools_2025 = _text_table(spark, SCHOOL_2025_COLUMNS, [
        school_row(2025, M1, "S1", IN_COMUM_MEDIO_MEDIO=1),
        school_row(2025, M1, "S5", IN_PROFISSIONALIZANTE=1)])
    counts = {
        "matricula_2025": ["QT_MAT_MED", "QT_MAT_PROF_TEC"],
        "turma_2025": ["QT_TUR_MED"],
        "docente_2025": ["QT_DOC_MED"],
        "gestor_2025": ["QT_GEST_BAS"],
    }
    sats = {}
    for name, cols in counts.items():
        rows = [{"NU_ANO_CENSO": "2025", "CO_ENTIDADE": "S1", **{c: "7" for c in cols}}]
        if name == "matricula_2025":
            rows.append({"NU_ANO_CENSO": "2025", "CO_ENTIDADE": "S9", **{c: "3" for c in cols}})
        sats[name] = _text_table(spark, ["NU_ANO_CENSO", "CO_ENTIDADE", *cols], rows)
    def course(year, school, muni, code, **c):
        ident = school_row(year, muni, school) if year < 2025 else {"NU_ANO_CENSO": str(year), "CO_ENTIDADE": school}
        return {**ident, "ID_AREA_CURSO_PROFISSIONAL": "A1", "NO_AREA_CURSO_PROFISSIONAL": "Area",
                "CO_CURSO_EDUC_PROFISSIONAL": code, "NO_CURSO_EDUC_PROFISSIONAL": "Curso",
                **{k: str(v) for k, v in c.items()}}

    courses = _text_table(spark, COURSE_COLUMNS, [
        course(2023, "S1", M1, "00001", QT_CURSO_TEC=1, QT_MAT_CURSO_TEC=10, QT_MAT_TEC_SUBS=4),
        course(2023, "S6", M1, "00001", QT_CURSO_TEC=1, QT_MAT_CURSO_TEC=5),
        course(2025, "S1", M1, "00002", QT_CURSO_TEC=1, QT_MAT_CURSO_TEC=8, QT_CURSO_TEC_IFTP=1,
               QT_MAT_CURSO_TEC_SUBS=2)])
    exam = exam_table(spark, [
        exam_row(2019, None, M1, 250.0, 250.0, nivel_0_LP13=5.0, nivel_0_LP12=150.0),
        exam_row(2023, 2023, M1, 262.0, 262.0),
        exam_row(2023, 2021, M1, 999.0, 999.0),
        exam_row(2023, 2023, M3, 260.0, None),
        exam_row(2023, 2023, M2, 300.0, 300.0, location="total"),
    ])
    root = write_dataset(spark, {
        "municipio_diretorio": directory, "censo_municipio": demographics, "alfabetizacao_detalhada": literacy,
        "pib_municipio": gdp, "escola_censo": history, "escola_2025": schools_2025, "curso_tecnico": courses,
        "saeb_municipio": exam, **sats})
    return Models(spark, root)


def test_history_staging_parses_and_forces_layout_nulls(mini):
    rows = {(r.ano, r.id_escola): r for r in mini.staged.school_history.collect()}
    assert rows[(2019, "S1")].qt_mat_med_prop is None and rows[(2023, "S1")].qt_mat_med_prop == 4
    assert rows[(2023, "S1")].qt_mat_med == 12 and rows[(2023, "S1")].qt_mat_med_int == 3
    assert rows[(2019, "S1")].in_bas == 1 and rows[(2019, "S4")].in_bas == 1 and rows[(2023, "S6")].in_bas == 0


def test_2025_flags_and_orphan_satellite(mini):
    s = {r.id_escola: r for r in mini.staged.school_2025.collect()}
    assert (s["S1"].in_med, s["S1"].in_med_padronizado, s["S1"].in_bas) == (1, 1, 1)
    assert (s["S5"].in_prof, s["S5"].in_bas, s["S5"].in_med) == (1, 0, 0)
    enrol = mini.staged.enrolments_2025.collect()
    orphan = [r for r in enrol if r.qt_mat_med == 3][0]
    assert orphan.id_escola is None and orphan.id_municipio is None
    sy = {r.id_escola: r for r in mini.school_year.where("ano = 2025").collect()}
    assert set(sy) == {"S1", "S5"}
    assert sy["S1"].in_prof_tec == 1 and sy["S5"].in_prof_tec == 1


def test_gdp_drops_footers_and_malformed_ids(mini):
    rows = sorted((r.ano, r.pib) for r in mini.staged.gdp.collect())
    assert rows == [(2019, 100.0), (2020, None), (2021, 120.0), (2022, 130.0), (2023, 140.0)]


def test_exam_staging_year_from_file_and_late_rows_dropped(mini):
    rows = mini.staged.exam_results.collect()
    assert sorted(r.ano_saeb for r in rows) == [2019, 2023, 2023, 2023]
    first = [r for r in rows if r.ano_saeb == 2019][0]
    assert first.nivel_0_lp13 is None and first.nivel_0_lp12 == 150.0


def test_exam_delta_over_missing_edition_and_cycle(mini):
    exam = {(r.id_municipio, r.ano): r for r in mini.exam.collect()}
    assert exam[(M1, 2019)].delta_media_12_lp_mt is None
    assert exam[(M1, 2023)].delta_media_12_lp_mt == pytest.approx(12.0)
    assert exam[(M3, 2023)].media_12_lp_mt is None
    assert (M2, 2023) not in exam  # its location label is not the exact slice
    cycle = sorted((r.ano, r.ano_edicao_saeb, r.delta_media_12_lp_mt) for r in mini.exam_cycle.where(f"id_municipio = '{M1}'").collect())
    assert cycle == [(2019, 1, None), (2020, 0, None), (2023, 1, 12.0), (2024, 0, 12.0)]
    panel = {r.ano: r for r in mini.panel.where(f"id_municipio = '{M3}'").collect()}
    assert panel[2023].tem_saeb_no_ano_flag == 1 and panel[2023].media_12_lp_mt is None
    assert panel[2022].tem_saeb_no_ano is None and panel[2022].tem_saeb_no_ano_flag == 0


def test_school_and_municipal_full_time_shares(mini):
    ratios = {r.id_escola: r.prop_mat_em_integral_escola
              for r in mini.serving_school_secondary.where("ano = 2019").collect()}
    assert ratios["S1"] == 0.25 and ratios["S2"] is None and ratios["S3"] is None
    reform = mini.reform.where(f"ano = 2019 AND id_municipio = '{M1}'").first()
    assert reform.prop_mat_em_integral == 0.125


def test_dense_panel_and_technical_zero_fill(mini):
    m2 = mini.panel.where(f"id_municipio = '{M2}'").collect()
    assert len(m2) == 7 and all(r.qt_escolas is None for r in m2)
    assert mini.panel.count() == 3 * 7
    assert mini.technical.where(f"id_municipio = '{M2}'").count() == 0
    ctx = mini.context.where(f"id_municipio = '{M1}' AND ano = 2019").first()
    assert ctx.populacao_total_alfabetizacao_ibge == 100 and ctx.taxa_alfabetizacao_detalhada_calculada == 0.8


def test_distinct_courses_are_school_sums_and_shares_may_exceed_one(mini):
    t = mini.technical.where(f"ano = 2023 AND id_municipio = '{M1}'").first()
    assert t.qt_cursos_tecnicos_distintos == 2 and t.qt_escolas_com_curso_tecnico == 2
    assert t.qt_escolas_em == 1 and t.prop_escolas_em_com_curso_tecnico == 2.0
    staged = {(r.ano, r.id_escola): r for r in mini.staged.courses.collect()}
    assert staged[(2023, "S1")].qt_mat_curso_tec_subs == 4 and staged[(2023, "S1")].qt_curso_tec_iftp is None
    new = staged[(2025, "S1")]
    assert (new.id_municipio, new.qt_curso_tec_iftp, new.qt_mat_curso_tec_subs, new.no_uf) == (M1, 1, 2, None)


def test_quality_checks_flag_planted_problems(mini):
    from quadro.plans import checks

    accepted = {(r.tabela, r.coluna, r.valor) for r in checks.accepted_value_violations(mini).collect()}
    assert ("land_exam_results", "localizacao", "total") in accepted
    nn = checks.not_null_violations(mini).where("tabela = 'land_enrolments_2025'").count()
    assert nn == 1
    assert checks.structural_null_violations(mini).count() == 0
    assert checks.reconciliation_violations(mini).count() == 0
