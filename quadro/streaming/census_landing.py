"""Incremental landing of school-census rows with Structured Streaming.

New Parquet files appended to the source folder are read as a stream, typed
with the same projection as the batch landing, and appended to the staged
table partitioned by year. The file sink and its checkpoint make every
micro-batch exactly-once: a stop and restart at any point resumes from the
last committed batch, neither losing nor repeating rows, and readers of the
staged table only see committed files.
"""

from __future__ import annotations

import hashlib

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from quadro.plans import specs
from quadro.plans.staging import stage_school_history
from quadro.session import store_root
from quadro.sources.files import filesystem

# File names of school-census deliveries in a data-set folder.
CENSUS_FILES = "escola_censo*.parquet"
CENSUS_TABLE = "escola_censo.parquet"


def land_census_stream(spark: SparkSession, source_dir: str, pattern: str, target: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, timeout_s: float | None = None) -> DataFrame:
    """Process every file of ``source_dir`` whose name matches the glob
    ``pattern`` and that is not yet landed, then stop.

    Call again whenever files arrive (or after a failure); the checkpoint
    records progress, so each file is landed exactly once.
    """
    schema = spark.read.option("pathGlobFilter", pattern).parquet(source_dir).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    staged = stage_school_history(reader.parquet(source_dir))
    query = (
        staged.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("ano")
        .outputMode("append")
        .trigger(availableNow=True)
        .start(target)
    )
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
    return read_landed(spark, target)


def read_landed(spark: SparkSession, target: str) -> DataFrame:
    """The staged table as committed by the stream, columns in staged order."""
    return spark.read.parquet(target).select(*specs.SCHOOL_HISTORY_COLUMNS)


def incremental_census_landing(spark: SparkSession, root: str, workspace: str | None = None) -> DataFrame:
    """Land the census rows of a data-set folder that are not landed yet, and
    return the staged table; it equals the batch landing of all rows.

    The census may be one file or a folder of part files. Table and progress
    stay in ``workspace``, by default one folder per data set in the shared
    folder, so every call resumes where the last one stopped, also in a new session.
    """
    if workspace is None:
        workspace = f"{store_root(spark)}/census-landing-{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:16]}"
    store, base = filesystem(root)
    parts = [f for f in store.get_file_info(fs.FileSelector(base.rstrip("/"))) if f.base_name == CENSUS_TABLE and f.type == fs.FileType.Directory]
    source, pattern = (f"{root.rstrip('/')}/{CENSUS_TABLE}", "*.parquet") if parts else (root, CENSUS_FILES)
    return land_census_stream(spark, source, pattern, f"{workspace}/table", f"{workspace}/progress")
