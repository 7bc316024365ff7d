"""Ranks, correlations and percentiles against brute-force Python versions,
on small rows with ties, NULLs and a value holding a third of the rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quadro.operators.stats import average_rank, exact_percentiles, pearson, spearman_by_group


def _brute_avg_rank(values):
    order = sorted(values)
    return [order.index(v) + (order.count(v) + 1) / 2 for v in values]


def test_average_rank_ties_share_mean(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 2.0), (4, 4.0), (5, None)], "id int, x double")
    got = {r.id: r.rk for r in average_rank(df, "x", "rk").collect()}
    assert got == {1: 1.0, 2: 2.5, 3: 2.5, 4: 4.0, 5: None}


def test_spearman_known_value(spark):
    rows = [("g", 1.0, 1.0), ("g", 2.0, 2.0), ("g", 2.0, 3.0), ("g", 4.0, 4.0)]
    out = spearman_by_group(spark.createDataFrame(rows, "g string, x double, y double"), "x", "y", ["g"]).collect()[0]
    assert out.n == 4
    assert out.spearman == pytest.approx(0.948683, abs=1e-6)


def test_constant_side_gives_null_not_error(spark):
    df = spark.createDataFrame([("g", 1.0, 5.0), ("g", 2.0, 5.0), ("g", 3.0, 5.0)], "g string, x double, y double")
    out = spearman_by_group(df, "x", "y", ["g"]).collect()[0]
    assert out.pearson is None and out.spearman is None
    one = spark.createDataFrame([(1.0, 2.0)], "x double, y double").agg(pearson("x", "y").alias("r")).collect()[0]
    assert one.r is None


def test_ranks_and_spearman_match_brute_force_with_hot_value(spark):
    rnd = random.Random(7)
    rows = []
    for g in ("a", "b"):
        for i in range(600):
            x = 5.0 if i % 3 == 0 else float(rnd.randint(0, 200))  # a third of rows share one value
            y = None if i % 17 == 0 else x * 0.5 + rnd.gauss(0, 20)
            rows.append((g, x, y))
    df = spark.createDataFrame(rows, "g string, x double, y double")
    got = {r.g: r for r in spearman_by_group(df, "x", "y", ["g"]).collect()}
    for g in ("a", "b"):
        pairs = [(x, y) for gg, x, y in rows if gg == g and y is not None]
        xs, ys = zip(*pairs)
        rx, ry = _brute_avg_rank(list(xs)), _brute_avg_rank(list(ys))
        assert got[g].n == len(pairs)
        assert got[g].spearman == pytest.approx(np.corrcoef(rx, ry)[0, 1], abs=1e-9)
        assert got[g].pearson == pytest.approx(np.corrcoef(xs, ys)[0, 1], abs=1e-9)


def test_exact_percentiles_match_numpy_linear(spark):
    rnd = random.Random(3)
    rows = [("a", float(rnd.randint(0, 50))) for _ in range(301)] + [("a", 7.0)] * 150 + [("b", 1.0), ("c", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    ps = [0.01, 0.25, 0.5, 0.75, 0.99]
    names = ["p01", "p25", "p50", "p75", "p99"]
    got = {r.g: r for r in exact_percentiles(df, "x", ps, names, ["g"]).collect()}
    assert set(got) == {"a", "b"}
    xs = [x for g, x in rows if g == "a"]
    for p, n in zip(ps, names):
        assert got["a"][n] == pytest.approx(float(np.percentile(xs, p * 100, method="linear")), abs=1e-9)
        assert got["b"][n] == 1.0


def test_global_percentile_without_groups(spark):
    df = spark.range(0, 1001).select(F.col("id").cast("double").alias("x"))
    got = exact_percentiles(df, "x", [0.5, 0.95], ["m", "p"]).collect()[0]
    assert (got.m, got.p) == (500.0, 950.0)
