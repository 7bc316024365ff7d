"""Prepares a text corpus for training a language model, stage by stage.

Toxic documents go first, then exact and near copies; the sources are mixed to
their target weights and the result is packed into training sequences. Every
stage works on what its predecessor kept, stored as Parquet in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quadro.llm.exact_dedup import drop_exact_copies
from quadro.llm.mixing import repeat_documents
from quadro.llm.packing import piece_index
from quadro.llm.simhash import drop_near_copies
from quadro.llm.toxicity import drop_toxic
from quadro.session import TEXT_TABLE_CODEC, persist_run_table
from quadro.sources.tables import read_raw


def remove_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return drop_toxic(docs, read_raw(spark, root, "labels"))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return drop_exact_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return drop_near_copies(docs, words=3, max_bits=3)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return repeat_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return piece_index(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact copies", remove_exact_copies),
    ("near copies", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table of the data-set folder ``root``."""
    docs = read_raw(spark, root, "documents")
    for name, stage in STAGES:
        docs = persist_run_table(stage(spark, docs, root), f"corpus-{name.replace(' ', '-')}", codec=TEXT_TABLE_CODEC)
    return docs
