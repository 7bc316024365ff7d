"""Raw delimited files are judged as a whole, whatever their name and size."""

import gzip
import os

import pytest
from pyspark.sql import functions as F

from quadro.plans import catalog, studies


def test_correlations_have_a_row_for_every_indicator_of_empty_studies(spark, sf0001):
    from quadro.plans.models import Models

    m = Models(spark, sf0001)
    empty = [f(m).where(F.lit(False)) for f in (studies.fulltime_change_frame, studies.structure_change_frame, studies.context_snapshot_frame)]
    rows = studies.correlation_table_frame(m, *empty).collect()
    assert len(rows) == 14 and all(r.n == 0 and r.pearson is None and r.spearman is None for r in rows)


def test_a_file_added_to_a_partition_changes_the_signature(tmp_path):
    from quadro.plans.models import folder_signature

    os.makedirs(tmp_path / "t.parquet" / "ano=2023" / "inner")
    before = folder_signature(str(tmp_path))
    (tmp_path / "t.parquet" / "ano=2023" / "inner" / "part-1").write_bytes(b"x")
    assert folder_signature(str(tmp_path)) != before


def test_identifier_classes(spark):
    columns = spark.createDataFrame([("f", "saeb", c) for c in ("CO_MUNICIPIO", "ID_ALUNO", "CO_X", "MEDIA")] + [("g", "censo", "ID_OUTRO")],
                                    "arquivo string, familia string, coluna string")
    dictionary = spark.createDataFrame([("CO_X", "Código Mascarado", "d")], "column string, description string, dictionary_file string")
    rows = catalog.classify_identifiers_frame(columns, dictionary, ["mascarado"], ["saeb"]).collect()
    assert {r.coluna: r.codigo_status for r in rows} == {
        "CO_MUNICIPIO": "chave_conhecida", "ID_ALUNO": "sensivel", "CO_X": "mascarado", "MEDIA": "nao_codigo", "ID_OUTRO": "indeterminado"}
