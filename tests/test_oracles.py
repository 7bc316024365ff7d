"""Queries against independently written DuckDB SQL over the raw tables."""

import pytest

from quadro.plans import catalog, staging


def test_exam_bands_long_counts_match_non_null_cells(spark, sf001):
    long = catalog.exam_bands_long(spark, sf001)
    staged = staging.Staged(spark, sf001).exam_results
    from pyspark.sql import functions as F

    from quadro.plans import specs

    cells = staged.select(sum((F.col(b).isNotNull().cast("int") for b in specs.BAND_COLUMNS), F.lit(0)).alias("n"))
    assert long.count() == cells.agg(F.sum("n")).first()[0]


# Correct models have no such faults at any size; tests/test_model_checks.py plants them.
MODEL_CHECKS = {"check_model_rules", "check_municipal_rollups"}
