"""Audit of how quality filters interact, over every order of applying them.

Each document has a mask of the filters that it fails. For all orders at once, the
step that removes a document is a min-plus product: of the masks (0 where a filter
fails, infinite elsewhere) with the positions that the filters have in each order,
combined by minimum. Documents with equal masks share their removal steps, so the
corpus is first counted per part and mask, and these counts are the weights
scattered to the removal steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadro.llm.common import SPACE, whole_text
from quadro.session import persist_run_table
from quadro.sources.tables import read_raw

LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 2
MARKUP = "[#$%&*|]"
COPY = "E"  # fails where an earlier document has the same text
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def text_failures(text: Column) -> dict[str, Column]:
    """The filters that look at a single text, and when it fails them: few
    words, few different words, many capitals, markup characters."""
    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    return {
        "A": F.size(words) < LEAST_WORDS,
        "B": 100 * F.size(F.array_distinct(words)) < LEAST_DISTINCT_PERCENT * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > MOST_CAPITALS_PERCENT * F.length(text),
        "D": text.rlike(MARKUP),
    }


def removal_steps(masks: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The min-plus product of ``masks`` (document, filter: whether it fails) and
    ``positions`` (order, filter: its step from 0): per document and order the
    step that removes it, or the number of filters if none does."""
    filters = masks.shape[1]
    return np.where(masks[:, None, :], positions[None, :, :], filters).min(axis=2)


def audit_part(masks: np.ndarray, documents: np.ndarray, good: np.ndarray, toxic: np.ndarray, names: str) -> pd.DataFrame:
    """The counts of one part for every order and step, from the number of
    documents, good ones and toxic ones with each mask."""
    filters = len(names)
    orders = np.array(list(permutations(range(filters))))
    removed_at = removal_steps(masks, np.argsort(orders, axis=1))
    order = np.arange(len(orders))

    def scattered(weights: np.ndarray) -> np.ndarray:
        sums = np.zeros((len(orders), filters + 1), np.int64)
        np.add.at(sums, (order[None, :], removed_at), weights[:, None])
        return sums[:, :filters]

    removed = scattered(documents)
    fails = masks[:, orders]  # mask, order, step: whether the filter of the step fails
    earlier = removed_at[:, :, None] < np.arange(filters)
    shapley = np.zeros(filters, np.int64)
    np.add.at(shapley, orders, removed)
    alone = documents @ (masks & (masks.sum(axis=1) == 1)[:, None])
    columns = {
        "kept": documents.sum() - removed.cumsum(axis=1), "removed": removed,
        "redundant": np.tensordot(documents, (fails & earlier).astype(np.int64), 1), "unique_fails": alone[orders],
        "good_lost": scattered(good), "toxic_lost": scattered(toxic), "shapley": shapley[orders]}
    return pd.DataFrame({
        "filter_order": np.repeat(["".join(names[f] for f in o) for o in orders], filters),
        "step": np.tile(np.arange(1, filters + 1), len(orders)), **{name: columns[name].ravel() for name in COUNTS}})


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part (source) of ``docs`` (doc_id, text, source), order of the
    five filters and step: how many documents the step keeps and removes, how many
    fail its filter but went earlier, how many fail only this filter, how many good
    and toxic ones it costs, and what the filter removes summed over all orders.

    A null source is the part '' and a null text is empty. Of equal texts the one
    with the smallest doc_id is the original, whatever happens to it; null ids come
    last, and of repeated rows one is the original. ``labels`` (doc_id, quality,
    toxic) may repeat ids: a mark in any row counts. An empty table gives no rows.
    Other columns are ignored.

    Copies are counted without a join: every group of equal texts is reduced to
    its original in each task, and all other documents of the group fail.
    """
    text = whole_text()
    marks = labels.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("labelled")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    failures = text_failures(text)
    own = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(failures.values())), F.lit(0))
    judged = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), own.alias("mask"), F.unhex(F.sha2(text, 256)).alias("content"))
    rows = persist_run_table(judged.join(marks, F.col("doc_id") == F.col("labelled"), "left").select(
        "doc_id", "content", "part", "mask", F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic")), "audited-documents")

    kind = ["part", "mask", "good", "toxic"]
    originals = rows.groupBy("content").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", *kind)).alias("first")).select(
        *(F.col(f"first.{c}").alias(c) for c in kind))
    copy = 1 << len(failures)
    counted = rows.select(*kind, F.lit(1).alias("all"), F.lit(0).alias("original")).unionByName(
        originals.select(*kind, F.lit(0).alias("all"), F.lit(1).alias("original")))
    totals = counted.groupBy(*kind).agg(F.sum("all").alias("all"), F.sum("original").alias("original"))
    masks = totals.select("part", "good", "toxic", F.explode(F.array(
        F.struct("mask", F.col("original").alias("n")), F.struct((F.col("mask") + copy).alias("mask"), (F.col("all") - F.col("original")).alias("n")))).alias("x"))
    # At most one entry per mask, 32 in all.
    weights = masks.groupBy("part", F.col("x.mask").alias("mask")).agg(
        F.sum("x.n").alias("n"), F.sum(F.col("x.n") * F.col("good")).alias("good"), F.sum(F.col("x.n") * F.col("toxic")).alias("toxic")).groupBy(
        "part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("weights"))
    names = "".join(failures) + COPY

    def audit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, found in zip(batch["part"], batch["weights"]):
                mask, n, good, toxic = (np.array([w[k] for w in found], np.int64) for k in ("mask", "n", "good", "toxic"))
                yield audit_part((mask[:, None] >> np.arange(len(names)) & 1).astype(bool), n, good, toxic, names).assign(part=part)

    return weights.mapInPandas(audit, "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in COUNTS))


def audit_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Audit five filters on the whole documents table."""
    return audit_filters(read_raw(spark, root, "documents"), read_raw(spark, root, "labels"))
