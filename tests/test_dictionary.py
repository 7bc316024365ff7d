"""The dictionary of the published tables."""

import pytest
from pyspark.sql import functions as F

from quadro.plans import descriptions, release
from quadro.plans.models import models_for


def test_dictionary_covers_every_column_and_counts_nulls(spark, sf0001):
    rows = [r for r in release.release_dictionary(spark, sf0001).collect() if r.tabela == "serve_municipal_technical"]
    table = models_for(spark, sf0001).serving_technical
    nulls = table.agg(*(F.sum(F.col(c).isNull().cast("int")).alias(c) for c in table.columns)).first().asDict()
    assert [r.coluna for r in sorted(rows, key=lambda r: r.posicao)] == table.columns
    assert {r.coluna: r.nulos for r in rows} == nulls and all(r.descricao.strip() for r in rows)
    assert {r.coluna for r in rows if r.usada_para_ligacao and not r.aceita_nulo} == {"ano", "id_municipio"}


def test_columns_and_descriptions_must_match():
    assert descriptions.describe(["qt_mat_med_prop"]) == {"qt_mat_med_prop": "Quantidade de matrículas ensino médio propedêutico"}
    with pytest.raises(descriptions.UndescribedColumnError):
        descriptions.describe(["qt_xyz"])
    assert "escolas" in descriptions.unused_parts(["qt_mat"])
