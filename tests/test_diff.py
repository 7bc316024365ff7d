"""Versions of a table compared by digests, and misspelt names (made up for the test)."""

from quadro.operators import diff
from quadro.plans.names import resolve_names

SCHEMA = "k string, y int, v double, name string"


def test_planted_changes_are_found_and_equal_tables_are_not_joined(spark):
    rows = [(f"k{i}", i % 3, i / 7, None if i % 5 else "n") for i in range(300)]
    old = spark.createDataFrame(rows, SCHEMA)
    changed = rows[:9] + [("k9", 0, None, "new"), (None, 1, 1.0, "x")] + rows[11:]
    got = {tuple(r) for r in diff.table_changes(old, spark.createDataFrame(changed[::-1], SCHEMA), ["k", "y"]).collect()}
    assert got == {("alterada", "k9|0", "v", str(9 / 7), None), ("alterada", "k9|0", "name", None, "new"),
                   ("removida", "k10|1", None, None, None), ("incluida", "1", None, None, None)}
    equal = diff.table_changes(old, old.repartition(5), ["k", "y"])
    assert equal.count() == 0 and "Join" not in equal._jdf.queryExecution().executedPlan().toString()
    # the same values in other columns are a change
    swapped = spark.createDataFrame([("a", None, "x")], "k string, p string, q string")
    assert diff.table_changes(swapped, swapped.selectExpr("k", "q AS p", "p AS q"), ["k"]).count() == 2


def test_misspelt_names_resolve_and_ties_are_reported(spark):
    official = spark.createDataFrame([("1", "São Bento", "SP"), ("2", "Santo Antônio", "SP"), ("3", "Alto", "SP"), ("4", "Alvo", "SP"), ("5", "Alto", "MG")],
                                     "id_municipio string, nome_municipio string, sigla_uf string")
    names = ["sao  bento", "Sao Bneto", "SANTO ANTONI", "Santo Xntxnix", "Alco", "Alto", "", "Unknown"]
    asked = spark.createDataFrame([("SP", n, 1) for n in names] + [(None, "Alto", 2)], "sg_uf string, no_municipio string, linhas long")
    got = {(r.sg_uf, r.no_municipio): (r.distancia, r.candidatos, r.id_municipio, r.situacao) for r in resolve_names(asked, official).collect()}
    nothing = (None, 0, None, "sem_correspondencia")
    assert got == {
        ("SP", "sao  bento"): (0, 1, "1", "exato"), ("SP", "Sao Bneto"): (2, 1, "1", "aproximado"), ("SP", "SANTO ANTONI"): (1, 1, "2", "aproximado"),
        ("SP", "Santo Xntxnix"): nothing, ("SP", "Alco"): (1, 2, None, "ambiguo"), ("SP", "Alto"): (0, 1, "3", "exato"), ("SP", ""): nothing,
        ("SP", "Unknown"): nothing, (None, "Alto"): nothing}
