"""Access to the raw input tables of a data-set folder.

A data-set folder holds one Parquet dataset per raw table, named
``<table>.parquet``. Census and IBGE tables arrive as text columns; exam and GDP
numbers arrive typed. Reads are lazy, so Catalyst prunes columns and pushes
filters into the Parquet scan of every job built on them.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The raw table ``name`` of the data-set folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def scan_parquet(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """A stored table or released file, optionally projected to ``columns``
    (the projection reaches the Parquet reader)."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def try_read_raw(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """Like :func:`read_raw`, but None when the table is absent."""
    try:
        return read_raw(spark, root, name)
    except AnalysisException:
        return None


class RawTables:
    """Lazy, memoised access to the raw tables of one data-set folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_raw(self.spark, self.root, name)
        return self._cache[name]
