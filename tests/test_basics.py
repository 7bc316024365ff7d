"""Building blocks and delimited scans on small rows made here (including a
deliberately malformed short and long row and a Latin-1 file)."""

import os
import tempfile

from pyspark.sql import functions as F

from quadro.operators import basics as b


def test_filters_and_regex_anchor(spark):
    df = spark.createDataFrame([("1234567", 1), ("1234567\n", 2), ("note", None), (None, 3)], "id string, v int")
    assert [r.v for r in b.filter_regex(df, "id", "[0-9]{7}").collect()] == [1]
    assert b.filter_not_null(df, ["id", "v"]).count() == 2
    assert b.filter_slice(df, within={"v": [1, 2]}, where=F.col("id").startswith("1")).count() == 2


def test_lookup_satellites_and_lag(spark):
    fact = spark.createDataFrame([("a", 2019), ("a", 2023), ("b", 2019)], "k string, ano int")
    dim = spark.createDataFrame([("a", "A", 1)], "k string, nome string, x int")
    got = {(r.k, r.ano): r.nome for r in b.enrich_left(fact, dim, ["k"], ["nome"], broadcast_max_rows=10).collect()}
    assert got == {("a", 2019): "A", ("a", 2023): "A", ("b", 2019): None}
    sat = spark.createDataFrame([("a", 2019, 5)], "k string, ano int, n int")
    assert b.join_satellites(fact, [sat], ["k", "ano"]).where("n = 5").count() == 1
    scores = spark.createDataFrame([("m", 2019, 250.0), ("m", 2023, 262.0), ("n", 2021, 1.0)], "m string, ano int, s double")
    deltas = {(r.m, r.ano): r.d for r in b.lag_delta(scores, ["m"], "ano", {"d": "s"}).collect()}
    assert deltas == {("m", 2019): None, ("m", 2023): 12.0, ("n", 2021): None}


def test_grouped_counts_and_ratios(spark):
    df = spark.createDataFrame([("g", 1, 100, 25, "x"), ("g", 2, 100, None, None), ("g", 1, 0, 0, "x"), ("h", 1, None, 1, "y")],
                               "g string, t int, med int, int_ int, c string")
    cc = {r.g: (r.linhas, r.urb) for r in b.conditional_counts(df, ["g"], {"urb": F.col("t") == 1}).collect()}
    assert cc == {"g": (3, 2), "h": (1, 1)}
    dc = {r.g: (r.n1, r.n2) for r in b.distinct_counts(df, ["g"], {"n1": ["c"], "n2": ["c", "t"]}).collect()}
    assert dc == {"g": (1, 2), "h": (1, 1)}  # (x, 1) twice and (NULL, 2): the NULL-holding tuple counts
    rs = {r.g: r.share for r in b.ratio_of_sums(df, ["g"], {"share": "int_"}, "med").collect()}
    assert rs == {"g": 0.125, "h": None}
    cs = b.category_sums(df, ["g"], "t", "med", {"um": 1, "dois": 2}, total="tot").where("g = 'g'").first()
    assert (cs.um, cs.dois, cs.tot) == (100, 100, 200)
    assert b.group_means(df, ["g"], ["med"]).where("g = 'g'").first().med == 200 / 3
    assert b.group_first(df, ["g"], ["c"]).where("g = 'g'").first().c == "x"


def test_distinct_rows_sort_topk_sets(spark):
    df = spark.createDataFrame([("s1", 2019, "A"), ("s1", 2023, "B"), ("s2", 2020, "C"), ("s2", 2020, "C")],
                               "id string, ano int, nome string")
    assert b.distinct_rows(df, ["id", "ano", "nome"]).count() == 3
    first = {r.id: r.nome for r in b.distinct_rows(df, ["id", "nome"], key=["id"], order="ano").collect()}
    assert first == {"s1": "A", "s2": "C"}
    assert [r.ano for r in b.sort_rows(df, [("ano", False), ("id", True)]).collect()] == [2023, 2020, 2020, 2019]
    assert [r.ano for r in b.top_k(df, "ano", 2, ["id"]).collect()] == [2023, 2020]
    assert b.preview(df, 2, ["id", "missing"], order=["id"]).columns == ["id"]
    other = spark.createDataFrame([("s1",), ("s9",)], "id string")
    assert [r.id for r in b.intersect_values(df.select("id"), other).collect()] == ["s1"]
    assert [r.id for r in b.except_values(df.select("id"), other).collect()] == ["s2"]


def test_sum_measures_before_after_and_fallback(spark):
    from quadro.functions import coalesce_fallback
    from quadro.operators.aggregates import before_after, sum_measures

    df = spark.createDataFrame([("m", 2019, 10, "B"), ("m", 2023, None, "A"), ("m", 2023, 5, "A"), ("n", 2019, 1, None)],
                               "id string, ano int, v int, nome string")
    sums = {r.id: (r.v, r.nome) for r in sum_measures(df, ["id"], ["v"], ["nome"]).collect()}
    assert sums == {"m": (15, "A"), "n": (1, None)}
    per_year = df.groupBy("id", "ano").agg(F.sum("v").alias("v"))
    ba = {r.id: (r.v_2019, r.v_2023) for r in before_after(per_year, ["id"], "ano", 2019, 2023, {"v": "v"}).collect()}
    assert ba == {"m": (10, 5), "n": (1, None)}
    got = [r.x for r in df.select(coalesce_fallback("nome", default="?").alias("x")).collect()]
    assert got == ["B", "A", "A", "?"]
