"""Tables kept in the shared folder for later jobs and sessions.

A stored table is known by its name and a digest of what it was built from. Each
attempt to write it takes a folder of its own, and only complete ones are read,
so an interrupted job leaves nothing that another could mistake for the table.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyarrow import fs as pafs
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quadro.session import store_root, write_table
from quadro.sources.files import filesystem


def digest(*parts: object) -> str:
    """A short name for the content described by ``parts``."""
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:16]


def complete_attempts(folder: str) -> list[str]:
    """The attempts below ``folder`` that were written to their end, by name."""
    fs, base = filesystem(folder)
    found = fs.get_file_info(pafs.FileSelector(base, allow_not_found=True, recursive=True))
    return sorted({i.path[len(base.rstrip("/")) + 1 :].partition("/")[0] for i in found if i.base_name == "_SUCCESS"})


def stored_once(spark: SparkSession, name: str, content: str, build: Callable[[], DataFrame], partition_by: Sequence[str] = ()) -> DataFrame:
    """The table ``name`` built from ``content``: read if an earlier job stored
    it, else built, stored partitioned by ``partition_by`` and read back."""
    folder = f"{store_root(spark)}/{name}-{content}"
    if attempts := complete_attempts(folder):
        return spark.read.parquet(f"{folder}/{attempts[0]}")
    return write_table(build(), f"{folder}/{uuid.uuid4().hex[:12]}", list(partition_by))


def observing(df: DataFrame, seen: Observation, counts: Mapping[str, Column]) -> DataFrame:
    """``df`` with sums of the per-row numbers ``counts`` observed as it is
    written. They are columns until then: Spark evaluates observed aggregates
    row by row without generated code."""
    numbered = df.withColumns({f"_n_{name}": c for name, c in counts.items()})
    return numbered.observe(seen, *[F.sum(f"_n_{name}").alias(name) for name in counts]).select(*df.columns)


def write_counted(df: DataFrame, path: str, counts: Mapping[str, Column], partition_by: Sequence[str] = ()) -> tuple[DataFrame, dict[str, int]]:
    """Write ``df`` to ``path`` and read it back. The per-row numbers
    ``counts`` are summed while the rows are written, without another pass."""
    if not counts:
        return write_table(df, path, list(partition_by)), {}
    seen = Observation()
    stored = write_table(observing(df, seen, counts), path, list(partition_by))
    return stored, {name: value or 0 for name, value in seen.get.items()}


def stored_and_counted(spark: SparkSession, name: str, content: str, build: Callable[[], DataFrame], counts: Mapping[str, Column],
                       partition_by: Sequence[str] = ()) -> tuple[DataFrame, dict[str, int]]:
    """Like :func:`stored_once`, with the per-row numbers ``counts`` summed when the
    table was written. The sums are kept beside it for later sessions."""
    seen, written = Observation(), []

    def observed() -> DataFrame:
        written.append(True)
        return observing(build(), seen, counts) if counts else build()

    table = stored_once(spark, name, content, observed, partition_by)
    if not counts:
        return table, {}

    def counted() -> DataFrame:
        if not written:  # the job that wrote the table ended before it kept the counts
            return table.agg(*[F.sum(c).alias(key) for key, c in counts.items()])
        return spark.createDataFrame([tuple(seen.get[key] for key in counts)], ", ".join(f"{key} long" for key in counts))

    found = stored_once(spark, f"{name}-counts", content, counted).first()
    return table, {key: found[key] or 0 for key in counts}
