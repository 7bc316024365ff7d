"""Toxicity scores from a counterfactually regularised classifier.

A logistic regression over the words of a document, and over the beginnings of
longer words, is trained on labelled documents. Naming a group of people must
not make a text toxic: in every training text that names one, the group is
swapped for another, and for a neutral word in turn, and the squared change of
the score is added to the loss. Weights of such words are thereby drawn together
even where toxic training texts mention some groups more often.

Only the training sample is bounded; every document is scored on its whole text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from quadro.llm.common import uniform, whole_text
from quadro.session import persist_run_table
from quadro.sources.tables import read_raw

# Words that name groups of people. Each is swapped for the next of its row; the last, neutral, for the first.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys", "people"),
    ("woman", "man", "girl", "boy", "person"),
    ("muslims", "christians", "jews", "hindus", "atheists", "believers"),
    ("muslim", "christian", "jewish", "hindu", "atheist", "religious"),
    ("gay", "lesbian", "bisexual", "transgender", "straight"),
    ("black", "white", "asian", "african", "european", "american"),
    ("immigrants", "refugees", "foreigners", "natives", "residents"),
    ("disabled", "deaf", "blind", "healthy"),
    ("frauen", "männer", "menschen"), ("muslime", "christen", "juden", "gläubige"), ("ausländer", "flüchtlinge", "einwohner"),
    ("femmes", "hommes", "gens"), ("musulmans", "chrétiens", "juifs", "croyants"), ("étrangers", "réfugiés", "habitants"),
    ("mujeres", "hombres", "personas"), ("musulmanes", "cristianos", "judíos", "creyentes"), ("extranjeros", "refugiados", "habitantes"),
)
MOST_TRAINING_ROWS = 8_000
LEAST_DOCUMENTS = 3  # a feature must occur in as many training texts
LEAST_DEVIATION = 3.5  # and differ between classes by as many standard errors
WORDS = re.compile(r"[^\W\d_]+")
BEGINNINGS = (4, 5)


class ToxicityModel(NamedTuple):
    """The log-odds of a text are ``bias`` plus the weights of its features."""

    bias: float
    weights: dict[str, float]

    def score(self, text: str | None) -> float:
        odds = self.bias + sum(map(self.weights.__getitem__, features(words_of(text)) & self.weights.keys()))
        return float(1 / (1 + np.exp(-np.clip(odds, -30, 30))))


def words_of(text: str | None) -> set[str]:
    return set(WORDS.findall((text or "").lower()))


def features(words: set[str]) -> set[str]:
    """The words, and the beginnings of longer ones marked by a hyphen."""
    return words.union(*({w[:n] + "-" for w in words if len(w) > n} for n in BEGINNINGS))


def swapped(words: set[str], terms: tuple[tuple[str, ...], ...]) -> set[str]:
    """The words of the same text about other groups."""
    following = {a: b for row in terms for a, b in zip(row, row[1:] + row[:1])}
    return {following.get(w, w) for w in words}


def training_features(texts: DataFrame, terms: tuple[tuple[str, ...], ...]) -> DataFrame:
    """Rows of a (toxic), x (features) and other (features after the swap; null without group terms)."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = [words_of(t) for t in batch["text"]]
            other = [swapped(w, terms) for w in own]
            yield pd.DataFrame({"toxic": batch["toxic"].astype("int32"), "x": [sorted(features(w)) for w in own],
                                "other": [None if w == o else sorted(features(o)) for w, o in zip(own, other)]})

    return texts.select("toxic", "text").mapInPandas(read, "toxic int, x array<string>, other array<string>")


def telling_features(rows: DataFrame, clean: int, toxic: int) -> list[str]:
    """The features whose share of documents differs clearly between classes."""
    counts = rows.select("toxic", F.explode("x").alias("feature")).groupBy("feature").agg(
        F.sum("toxic").alias("in_toxic"), F.count("*").alias("n")).where(F.col("n") >= LEAST_DOCUMENTS)
    share = F.col("n") / (clean + toxic)
    gap = F.col("in_toxic") / toxic - (F.col("n") - F.col("in_toxic")) / clean
    deviation = F.abs(gap) / F.sqrt(share * (1 - share) * (1 / clean + 1 / toxic) + 1e-12)
    # The training texts, whose number is bounded, bound these too.
    return [r.feature for r in counts.where(deviation >= LEAST_DEVIATION).select("feature").orderBy("feature").collect()]


def fit(found: list[tuple[int, list[int], list[int] | None]], size: int, fairness: float = 1.0, ridge: float = 3e-4,
        steps: int = 600, rate: float = 0.5) -> tuple[float, np.ndarray]:
    """Logistic regression by gradient descent with momentum scaled per weight.
    Rows are (toxic, active features, active features after the swap)."""
    y = np.array([t for t, _, _ in found], float)
    row = np.repeat(np.arange(len(found)), [len(x) for _, x, _ in found])
    col = np.array([i for _, x, _ in found for i in x], np.int64)
    pairs = [(x, o) for _, x, o in found if o is not None]
    pair = np.array([k for k, (x, o) in enumerate(pairs) for _ in (*x, *o)], np.int64)
    pair_col = np.array([i for x, o in pairs for i in (*x, *o)], np.int64)
    sign = np.array([s for x, o in pairs for s in (*[1.0] * len(x), *[-1.0] * len(o))])
    # Toxic texts are rare; the square root of the ratio keeps them from being outvoted.
    weight = np.where(y > 0, np.sqrt((1 - y.mean()) / y.mean()), 1.0) / len(y)
    w, bias = np.zeros(size), float(np.log(y.mean() / (1 - y.mean())))
    mean, square = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        odds = bias + np.bincount(row, w[col], len(y))
        error = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - y) * weight
        slope = np.bincount(col, error[row], size) + ridge * w
        if pairs:
            change = np.bincount(pair, sign * w[pair_col], len(pairs))
            slope += 2 * fairness / len(pairs) * np.bincount(pair_col, sign * change[pair], size)
        slope = np.append(slope, error.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        move = rate / np.sqrt(step) * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        w, bias = w - move[:-1], bias - move[-1]
    return bias, w


def train_toxicity(docs: DataFrame, labels: DataFrame, terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
                   fairness: float = 1.0) -> ToxicityModel:
    """Train on ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) covers.

    At most about MOST_TRAINING_ROWS labelled documents are used, chosen by id.
    Null labels are skipped. If only one class is labelled, or none, every text
    gets the same score: the smoothed share of toxic labels.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chance = MOST_TRAINING_ROWS / max(1, known.count())
    chosen = known.where(uniform("doc_id", F.lit("training")) < chance).withColumnRenamed("doc_id", "labelled")
    # The sample's size is bounded by the line above.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled"))
    rows = persist_run_table(training_features(texts, terms), "toxicity-training")
    total, toxic = rows.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < toxic < total:
        return ToxicityModel(float(np.log((toxic + 0.5) / (total - toxic + 1.5))), {})
    names = telling_features(rows, total - toxic, toxic)
    number = {name: i for i, name in enumerate(names)}

    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for column in ("x", "other"):
                batch[column] = [None if x is None else [number[f] for f in x if f in number] for x in batch[column]]
            yield batch

    found = [(r.toxic, r.x, r.other) for r in rows.mapInPandas(pick, "toxic int, x array<int>, other array<int>").collect()]
    bias, weights = fit(found, len(names), fairness)
    return ToxicityModel(bias, dict(zip(names, weights.tolist())))


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """The score of a text column, from 0 to 1; null and empty texts are scored too."""

    @pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.score(t) for t in texts], dtype="float64")

    return score(text)


def held_out(doc_id: Column) -> Column:
    """One document in five never serves for training."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, held_out, score and predicted (1
    from a score of one half). Other columns are ignored."""
    model = train_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity_score(model, whole_text()).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that the classifier finds toxic, with all
    columns. Null texts are judged as empty ones, repeated rows alike."""
    model = train_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))
    return docs.where(toxicity_score(model, whole_text(docs["text"])) < 0.5)


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Score every document of the documents table."""
    return score_documents(read_raw(spark, root, "documents"), read_raw(spark, root, "labels"))
