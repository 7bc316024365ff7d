"""Planted faults in models, and the adjusted change model against a solver.
All rows are made up for the tests."""

import numpy as np
import pytest

from quadro.plans import model_checks, trends


def test_rules_report_keys_values_and_nulls(spark):
    schools = spark.createDataFrame(
        [(2023, "1", "a", "pos_nem", 1), (2023, "1", "a", "pos_nem", 2), (2024, None, "b", "pos_nem ", None)],
        "ano int, id_municipio string, id_escola string, periodo_nem string, in_oferta_curso_tecnico int")
    towns = spark.createDataFrame([(None, "1", 2020), (None, "1", 2021)], "ano int, id_municipio string, ano_saeb int")
    got = {tuple(r) for r in model_checks.rule_violations({"escolas": schools, "municipios": towns}).collect()}
    assert got == {
        ("escolas", "chave_unica", "ano|id_municipio|id_escola", "2023|1|a", 2),
        ("escolas", "nao_nulo", "id_municipio", "\\N", 1),
        ("escolas", "valor_aceito", "periodo_nem", "pos_nem ", 1),
        ("escolas", "valor_aceito", "in_oferta_curso_tecnico", "2", 1),
        ("municipios", "chave_unica", "ano|id_municipio", "\\N|1", 2),
        ("municipios", "nao_nulo", "ano", "\\N", 2),
        ("municipios", "valor_aceito", "ano_saeb", "2020", 1),
    }


def test_sums_that_differ_and_keys_of_one_side_are_reported(spark):
    counts = "qt_mat_med{0} long, qt_tur_med{0} long, qt_doc_med{0} long, qt_mat_prof_tec{0} long"
    schools = spark.createDataFrame(
        [(2023, "1", 5, 1, 1, None), (2023, "1", 6, 1, 1, 0), (2023, None, 1, 1, 1, 1), (2024, "1", 1, 0, 0, 0)],
        "ano int, id_municipio string, " + counts.format("_compat"))
    supply = spark.createDataFrame([(2023, "1", 12, 2, 2, None), (2023, None, 1, 1, 1, 1)], "ano int, id_municipio string, " + counts.format(""))
    got = {(r.ano, r.id_municipio, r.coluna, r.esperado, r.encontrado) for r in model_checks.resum_violations(schools, supply).collect()}
    assert got == {(2023, "1", "qt_mat_med", 11, 12), *((2024, "1", c, v, None) for c, v in zip(model_checks.RESUMMED, (1, 0, 0, 0)))}


def test_least_squares_equals_a_direct_solution(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(60, 2)) * [1, 1000] + [3, 50_000]
    y = 2 + 0.5 * x[:, 0] - 0.001 * x[:, 1] + rng.normal(size=60)
    rows = [(*map(float, a), float(b)) for a, b in zip(x, y)] + [(None, 1.0, 1.0), (float("nan"), 1.0, 1.0), (1.0, float("inf"), 1.0)]
    df = spark.createDataFrame(rows, "a double, b double, y double").repartition(5)
    got = trends.least_squares(df, "y", {"a": "a", "b": "b"}).collect()
    design = np.column_stack([np.ones(60), x])
    want, residual = np.linalg.lstsq(design, y)[:2]
    errors = np.sqrt(np.diag(np.linalg.inv(design.T @ design)) * residual[0] / 57)
    assert [r.termo for r in got] == ["constante", "a", "b"] and {r.n for r in got} == {60}
    assert [r.coeficiente for r in got] == pytest.approx(want) and [r.erro_padrao for r in got] == pytest.approx(errors)
    assert got[0].r2 == pytest.approx(1 - residual[0] / ((y - y.mean()) ** 2).sum())


@pytest.mark.parametrize("rows", [[], [(1.0, 2.0, 3.0)] * 3, [(float(i), 2.0 * i, 1.0 * i * i) for i in range(9)], [(float(i), 4.0, 1.0) for i in range(9)]])
def test_least_squares_without_a_unique_solution(spark, rows):
    got = trends.least_squares(spark.createDataFrame(rows, "a double, b double, y double"), "y", {"a": "a", "b": "b"}).collect()
    assert [(r.coeficiente, r.erro_padrao, r.n, r.r2) for r in got] == [(None, None, len(rows), None)] * 3
