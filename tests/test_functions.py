"""Column helpers on small rows built here, odd values included."""

from pyspark.sql import functions as F

from quadro.functions import (
    any_flag, all_flags, clean_code, normalize_name_column, parse_decimal_comma, parse_double, parse_int,
    period_label, period_order, safe_ratio, strength_label, tag_path_family, tag_path_year,
)
from quadro.functions.parsing import parse_double_sql, parse_int_sql
from quadro.functions.text import normalize_name


def test_parse_int_rounds_half_away_and_rejects_text(spark):
    values = ["7", "1.0", "2.5", "-2.5", " 12.0 ", "\t3\n", "x", "", None, "1.234,5", "NaN", "1e2", "99999999999"]
    expected = [7, 1, 3, -3, 12, 3, None, None, None, None, None, 100, None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(parse_int("v").alias("a"), F.expr(parse_int_sql("v")).alias("b")).collect()
    assert [r.a for r in got] == expected
    assert [r.b for r in got] == expected


def test_parse_double_and_decimal_comma(spark):
    df = spark.createDataFrame([(v,) for v in ["2.5", " 3 ", "1,5", "1.234,5", "abc", None]], "v string")
    got = df.select(parse_double("v").alias("d"), F.expr(parse_double_sql("v")).alias("e"),
                    parse_decimal_comma("v").alias("c")).collect()
    assert [r.d for r in got] == [2.5, 3.0, None, None, None, None]
    assert [r.e for r in got] == [r.d for r in got]
    assert [r.c for r in got] == [2.5, 3.0, 1.5, None, None, None]


def test_safe_ratio_guards_denominator(spark):
    df = spark.createDataFrame([(1, 4), (1, 0), (None, 2), (3, None), (2, -1)], "n int, d int")
    got = [r.r for r in df.select(safe_ratio("n", "d", 1000.0).alias("r")).collect()]
    assert got == [250.0, None, None, None, None]


def test_flags_never_null(spark):
    df = spark.createDataFrame([(1, None, None), (None, None, 5), (0, 0, 0), (None, None, None)], "a int, b int, c int")
    got = df.select(any_flag(["a", "b"], ["c"]).alias("any"), all_flags(["a", "b"]).alias("all")).collect()
    assert [r["any"] for r in got] == [1, 1, 0, 0]
    assert [r["all"] for r in got] == [0, 0, 0, 0]


def test_period_buckets(spark):
    df = spark.range(2018, 2027).select(F.col("id").cast("int").alias("y"))
    got = df.select(period_label("y").alias("l"), period_order("y").alias("o")).collect()
    assert [r.l for r in got] == [None, "pre_nem", "pre_nem", "pre_nem", "implementacao_nem", "implementacao_nem",
                                  "pos_nem", "pos_nem", None]
    assert [r.o for r in got] == [None, 1, 1, 1, 2, 2, 3, 3, None]


def test_strength_label_null_for_undefined(spark):
    df = spark.createDataFrame([(0.05,), (-0.2,), (0.3,), (0.49,), (-0.9,), (None,), (float("nan"),)], "r double")
    got = [r.s for r in df.select(strength_label("r").alias("s")).collect()]
    assert got == ["muito fraca", "fraca", "moderada", "moderada", "forte", None, None]


def test_normalize_name_strips_accents_bom_and_separators(spark):
    names = ["﻿NU_ANO_CENSO", "  Código do Município ", "Não alfabetizadas", "__a--b__", "Ç"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r.x for r in df.select(normalize_name_column("n").alias("x")).collect()]
    assert got == ["nu_ano_censo", "codigo_do_municipio", "nao_alfabetizadas", "a_b", "c"]
    assert [normalize_name(n) for n in names] == got


def test_clean_code_pads_short_and_keeps_blank_missing(spark):
    df = spark.createDataFrame([("1",), (" 35 ",), ("",), ("   ",), (None,), ("123",)], "v string")
    got = [r.c for r in df.select(clean_code("v", 2).alias("c")).collect()]
    assert got == ["01", "35", None, None, None, "123"]


def test_tag_path_year_and_family(spark):
    paths = ["saeb_2021/saeb_resultados.csv", "censo_escolar_2025/Tabela_Escola.csv.gz", "x/tabela_turma.csv",
             "seeds/ibge_pib.csv", "br_ibge_censo_2022_alfabetizacao/p.csv", "misc/file.csv"]
    families = {"saeb": "saeb", "censo_escolar|/tabela_": "censo_escolar", "pib": "pib", "ibge": "ibge"}
    df = spark.createDataFrame([(p,) for p in paths], "p string")
    got = df.select(tag_path_year("p").alias("y"), tag_path_family("p", families).alias("f")).collect()
    assert [r.y for r in got] == [2021, 2025, None, None, 2022, None]
    assert [r.f for r in got] == ["saeb", "censo_escolar", "censo_escolar", "pib", "ibge", None]
