"""Columns that go on under another name when the layout of a table changes.

Names and positions say nothing here: two columns belong together if they agree
on the same schools more often than their values would by chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadro.session import persist_run_table
from quadro.sources.tables import read_raw

LEAST_SIMILARITY = 0.5
COUNTS = "kind string, place int, value string, partners array<long>"


def comparable(name: str) -> Column:
    """A cell as trimmed text, whole numbers without '.0', blank ones as NULL."""
    text = F.nullif(F.btrim(F.col(f"`{name}`").cast("string")), F.lit(""))
    return F.regexp_replace(text, r"^(-?[0-9]+)\.0\z", "$1")


def value_counts(codes: np.ndarray, partner_filled: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each value code of a column: in how many of its rows each partner
    column is filled."""
    order = np.argsort(codes, kind="stable")
    found, starts = np.unique(codes[order], return_index=True)
    for code, counts in zip(found, np.add.reduceat(partner_filled[order], starts, axis=0)):
        if code >= 0:
            yield code, counts


def count_agreement(old_columns: int):
    """Counts of paired rows, whose first ``old_columns`` columns are the old ones.

    Per old column: the rows where each new column is filled too ('filled') and
    equal ('equal'). Per value of an old or new column: the rows that hold it
    while each column of the other side is filled.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            codes, values = pd.factorize(batch.to_numpy(dtype=object).ravel())  # missing cells are -1
            codes = codes.reshape(batch.shape)
            old, new = codes[:, :old_columns], codes[:, old_columns:]
            filled = {"old": (new >= 0).astype(np.int64), "new": (old >= 0).astype(np.int64)}
            rows = []
            for i in range(old.shape[1]):
                here = old[:, i] >= 0
                rows.append(("filled", i, None, filled["old"][here].sum(axis=0)))
                rows.append(("equal", i, None, (new[here] == old[here, i, None]).sum(axis=0)))
            for kind, side in (("old", old), ("new", new)):
                for i in range(side.shape[1]):
                    rows += [(kind, i, values[code], counts) for code, counts in value_counts(side[:, i], filled[kind])]
            yield pd.DataFrame(rows, columns=["kind", "place", "value", "partners"])

    return run


def assign_columns(found: list[tuple[float, str, str]]) -> dict[str, tuple[str, float]]:
    """One-to-one pairs of (similarity, new, old), most similar first; ties go to
    the smaller names."""
    taken, pairs = set(), {}
    for similarity, new, old in sorted(found, key=lambda f: (-f[0], f[1], f[2])):
        if new not in pairs and old not in taken:
            pairs[new] = old, similarity
            taken.add(old)
    return pairs


def match_columns(old: DataFrame, new: DataFrame, key: str, skipped: tuple[str, ...] = ()) -> DataFrame:
    """For each column of ``new`` but ``key`` and ``skipped``, the column of
    ``old`` that it continues, with their similarity, or NULLs.

    Rows are paired by ``key``. Similarity is the share of equal values beyond
    chance, as part of the most that chance leaves; rows where a value is missing
    don't count. Rows are read once. What reaches the driver is a few numbers per
    pair of columns.
    """
    spark = old.sparkSession
    olds = [c for c in old.columns if c != key]
    news = [c for c in new.columns if c != key and c not in skipped]
    left = old.select(F.col(key).alias("k"), *(comparable(c).alias(f"o{i}") for i, c in enumerate(olds)))
    right = new.select(F.col(key).alias("k"), *(comparable(c).alias(f"n{i}") for i, c in enumerate(news)))
    counts = left.join(right, "k").drop("k").mapInPandas(count_agreement(len(olds)), COUNTS)
    # sums of single positions add up before the shuffle; a value has one row per column in the end
    sums = [F.sum(F.get("partners", F.lit(i))) for i in range(max(len(olds), len(news)))]
    totals = persist_run_table(counts.groupBy("kind", "place", "value").agg(F.array(*sums).alias("partners")), "column-values")

    def side(kind: str) -> DataFrame:
        return totals.where(F.col("kind") == kind).select("value", F.col("place").alias(kind), F.col("partners").alias(f"{kind}_rows"))

    product = F.get("old_rows", F.col("new")).cast("decimal(19,0)") * F.get("new_rows", F.col("old")).cast("decimal(19,0)")
    chance = {(r.old, r.new): int(r.n) for r in side("old").join(side("new"), "value").groupBy("old", "new").agg(F.sum(product).alias("n")).collect()}
    per_column = {(r.kind, r.place): r.partners for r in totals.where(F.col("kind").isin("filled", "equal")).collect()}
    found = []
    for i, before in enumerate(olds):
        for j, after in enumerate(news):
            n, equal = (per_column[kind, i][j] if (kind, i) in per_column else 0 for kind in ("filled", "equal"))
            expected = chance.get((i, j), 0)
            if n * n > expected:  # else all values are one and the same, or there are none
                similarity = round((equal * n - expected) / (n * n - expected), 9)
                if similarity >= LEAST_SIMILARITY:
                    found.append((similarity, after, before))
    pairs = assign_columns(found)
    return spark.createDataFrame([(c, *pairs.get(c, (None, None))) for c in sorted(news)],
                                 "coluna_2025 string, coluna_2024 string, semelhanca double")


def match_layout_columns(spark: SparkSession, root: str) -> DataFrame:
    """The 2024 census column that each column of the 2025 school layout continues."""
    before = read_raw(spark, root, "escola_censo").where(F.col("NU_ANO_CENSO") == "2024")
    return match_columns(before, read_raw(spark, root, "escola_2025"), "CO_ENTIDADE", skipped=("NU_ANO_CENSO",))
