"""Invariants of the model graph on the sf0.01 tables."""

import pytest
from pyspark.sql import functions as F

from quadro.plans import specs, studies
from quadro.plans.models import Models
from quadro.sources.tables import read_raw


@pytest.fixture(scope="module")
def models(spark, sf001):
    return Models(spark, sf001, materialize=True)


def test_serving_widths(models):
    widths = {name: len(df.columns) for name, df in models.serving_tables().items()}
    assert widths == {
        "srv_municipio_ano_painel_educacional": 174, "srv_municipio_ano_nem": 96, "srv_municipio_ano_tecnico": 35,
        "srv_escola_ano_em": 93, "srv_escola_ano_tecnico": 44, "srv_escola_ano_em_tecnico": 79,
    }


def test_left_joins_keep_rows(spark, sf001, models):
    assert models.staged.school_history.count() == read_raw(spark, sf001, "escola_censo").count()
    assert models.serving_school_secondary.count() == models.school_year.count()
    assert models.serving_school_technical.count() == models.school_courses.count()
    assert models.serving_school_combined.count() >= models.serving_school_secondary.count()
    assert models.serving_panel.count() == models.panel.count()


def test_panel_rows_follow_gdp_and_exam_multiplicity(spark, sf001, models):
    cov = studies.panel_coverage(spark, sf001).first()
    assert cov.linhas == models.panel.count()
    assert cov.anos == specs.PANEL_LAST_YEAR - specs.PANEL_FIRST_YEAR + 1
    assert cov.municipios == models.staged.directory.select("id_municipio").distinct().count()


def test_exam_cycle_size(models):
    exam = models.exam
    expected = exam.count() + exam.where(F.col("ano") + 1 <= specs.CYCLE_CAP_YEAR).count()
    assert models.exam_cycle.count() == expected
