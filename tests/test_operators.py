"""Generic operators: upserts, quality checks, joins, profiles and parity,
each on small rows with planted violations as well as clean ones."""

import pytest
from pyspark.sql import functions as F

from quadro.operators import profiling as prof
from quadro.operators import quality as q
from quadro.operators.joins import carry_forward, dense_spine, join_outer_indicator, join_zero_fill
from quadro.operators.parity import table_parity


def test_quality_checks_find_planted_violations(spark):
    df = spark.createDataFrame(
        [(2019, "1", -1, "X"), (2019, "1", 3, "Total"), (2020, None, None, "total"), (2021, "2", 5, None)],
        "ano int, id string, qt int, loc string")
    assert q.check_not_null(df, "t", ["id", "qt"], ["ano"]).count() == 2
    dup = q.check_unique(df, "t", ["ano", "id"]).collect()
    assert [(r.chave, r.n) for r in dup] == [("2019|1", 2)]
    nulls = spark.createDataFrame([(None, 1), (None, 2)], "a string, b int")
    assert [(r.chave, r.n) for r in q.check_unique(nulls, "t", ["a"]).collect()] == [("\\N", 2)]
    bad = {(r.valor, r.n) for r in q.check_accepted_values(df, "t", "loc", ["Total", "Urbana"]).collect()}
    assert bad == {("X", 1), ("total", 1)}
    rng = q.check_ranges(df, "t", {"qt": F.col("qt") >= 0}, ["ano", "id"]).collect()
    assert [(r.coluna, r.chave, r.valor) for r in rng] == [("qt", "2019|1", -1.0)]
    clean = spark.createDataFrame([(1, "a", 0, "Total")], "ano int, id string, qt int, loc string")
    assert q.check_ranges(clean, "t", {"qt": F.col("qt") >= 0}, ["ano"]).count() == 0


def test_reconciliation_inner_and_outer(spark):
    detail = spark.createDataFrame([(1, "a", 2), (1, "a", None), (1, "b", 1), (2, "c", 1)], "y int, k string, v int")
    summary = spark.createDataFrame([(1, "a", 2), (1, "b", 5), (3, "d", 1)], "y int, k string, v int")
    inner = q.check_reconciliation(detail, summary, ["y", "k"], ["v"]).collect()
    assert [(r.k, r.detalhe_v, r.resumo_v) for r in inner] == [("b", 1, 5)]
    outer = q.check_reconciliation(detail, summary, ["y", "k"], ["v"], "full_outer").count()
    assert outer == 3


def test_dense_spine_carry_forward_and_zero_fill(spark):
    ents = spark.createDataFrame([("m1",), ("m2",)], "id string")
    spine = dense_spine(ents, "ano", 2019, 2025)
    assert spine.count() == 14
    obs = spark.createDataFrame([("m1", 2019, 250.0), ("m1", 2023, 262.0), ("m1", 2024, 270.0)], "id string, ano int, s double")
    carried = carry_forward(obs, "ano", 1, 2024, "ano_origem", "original")
    got = sorted((r.ano, r.ano_origem, r.original) for r in carried.collect())
    assert got == [(2019, 2019, 1), (2020, 2019, 0), (2023, 2023, 1), (2024, 2023, 0), (2024, 2024, 1)]
    agg = spark.createDataFrame([("m1", 2019, 3)], "id string, ano int, n int")
    filled = join_zero_fill(spine, agg, ["id", "ano"], ["n"])
    assert filled.agg(F.sum("n")).first()[0] == 3 and filled.where("n is null").count() == 0
    tagged = join_outer_indicator(ents, spark.createDataFrame([("m2",), ("m3",)], "id string"), ["id"])
    assert {(r.id, r._merge) for r in tagged.collect()} == {("m1", "left_only"), ("m2", "both"), ("m3", "right_only")}


def test_column_profile_and_value_counts(spark):
    df = spark.createDataFrame([(" 10 ", "a"), ("9", None), ("", "a"), (None, "b")], "c1 string, c2 string")
    prof_rows = {r.coluna: r for r in prof.column_profile(df).collect()}
    assert (prof_rows["c1"].linhas, prof_rows["c1"].vazios, prof_rows["c1"].distintos) == (4, 2, 2)
    assert (prof_rows["c1"].minimo, prof_rows["c1"].maximo) == ("10", "9")
    approx = {r.coluna: r.distintos for r in prof.approx_column_profile(df).collect()}
    assert approx == {"c1": 2, "c2": 2}
    vc = [(r.coluna, r.valor, r.n) for r in prof.value_counts(df, ["c2"], 2).collect()]
    assert vc == [("c2", "a", 2), ("c2", "", 1)]


def test_key_profile(spark):
    df = spark.createDataFrame([("1", "a"), ("1", "a "), ("1", "b"), (None, "c"), ("", "c")], "k1 string, k2 string")
    r = prof.key_profile(df, ["k1", "k2"]).collect()[0]
    assert (r.linhas, r.chaves_distintas, r.chaves_duplicadas, r.linhas_em_chaves_duplicadas) == (5, 3, 2, 4)


def test_table_parity_counts_differences(spark):
    a = spark.createDataFrame([("1", 1.0, "x"), ("2", 2.0, "y"), ("3", None, "z")], "id string, v double, s string")
    b = spark.createDataFrame([("1", 1.0, "x"), ("2", 2.5, "w"), ("3", 3.0, "z"), ("4", 1.0, "q")], "id string, w double, s string")
    got = {r.coluna: r for r in table_parity(a, b, ["id"], {"w": "v"}).collect()}
    assert (got["v"].chaves_so_a, got["v"].chaves_so_b) == (0, 1)
    assert (got["v"].celulas_diferentes, got["v"].nulos_divergentes, got["v"].maior_diferenca) == (1, 1, 0.5)
    assert got["s"].celulas_diferentes == 1
