"""Renamed columns found by their values, and types inferred over several files.
All rows are made up for the test."""

import random
import tempfile
from collections import Counter
from fractions import Fraction

from quadro.plans.layouts import match_columns


def plain(value):
    text = (value or "").strip(" ")
    return text[:-2] if text.endswith(".0") and text[:-2].lstrip("-").isdigit() else text


def similarity(pairs):
    """Agreement beyond chance, from its definition."""
    pairs = [(a, b) for a, b in pairs if a and b]
    if not pairs:
        return None
    n = len(pairs)
    left, right = Counter(a for a, _ in pairs), Counter(b for _, b in pairs)
    chance = sum(Fraction(left[v] * right[v], n * n) for v in left)
    return None if chance == 1 else round(float((Fraction(sum(a == b for a, b in pairs), n) - chance) / (1 - chance)), 9)


def test_renamed_columns_are_found_and_unrelated_ones_stay_apart(spark):
    rng = random.Random(5)
    old, new = [], []
    for i in range(400):
        rooms, flag, name = str(rng.randint(1, 30)), rng.choice("01"), f"School {i}"
        old.append((f"s{i}", "2024", rooms, flag, name, rng.choice("01"), None if i % 3 else "x"))
        new.append((f"s{i + 40}" if i >= 360 else f"s{i}", name + " ", rng.choice("01"), rooms + ".0" if i % 2 else rooms,
                    flag if i % 10 else rng.choice(["0", "1", None, " "]), flag if i % 4 else "0", None))
    old += old[:5]
    names = "k string, year string, rooms string, lab string, name string, other string, rare string"
    renamed = "k string, title string, noise string, spaces string, science string, copy string, empty string"
    got = {r.coluna_2025: (r.coluna_2024, r.semelhanca)
           for r in match_columns(spark.createDataFrame(old, names), spark.createDataFrame(new, renamed).repartition(3), "k").collect()}

    after = {r[0]: r for r in new}
    joined = [(a, after[a[0]]) for a in old if a[0] in after]

    def expected(i, j):
        return similarity([(plain(a[i]), plain(b[j])) for a, b in joined])

    assert got == {"title": ("name", expected(4, 1)), "spaces": ("rooms", expected(2, 3)), "science": ("lab", expected(3, 4)),
                   "noise": (None, None), "copy": (None, None), "empty": (None, None)}
    assert got["title"][1] == 1.0 and 0.8 < got["science"][1] < 1 and expected(3, 5) > 0.5  # the better of two copies wins


def test_tables_without_common_rows_match_nothing(spark):
    rows = spark.createDataFrame([("a", "1")], "k string, v string")
    assert [tuple(r) for r in match_columns(rows, rows.where("k = 'b'"), "k").collect()] == [("v", None, None)]
