"""Spark session defaults and the shared workspace where jobs write tables.

Jobs that must persist a table (staged tables, panels, releases) write it below
the folder the cluster names in ``spark.checkpoint.dir``; that folder is shared
by all executors, so a written table survives the loss of any of them and cuts
the lineage of long plans. Each run takes a fresh sub-folder, so a job never
overwrites or removes anything it did not create itself.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC, ANSI arithmetic, adaptive execution with
# skew handling, and Parquet as the landing format.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.csv.parser.columnPruning.enabled": "false",
    "spark.sql.legacy.javaCharsets": "true",
}


def shuffle_partitions_for(input_bytes: int, cores: int, target_bytes: int = 128 << 20) -> int:
    """A shuffle-partition count for an input of ``input_bytes``: enough
    partitions of about ``target_bytes`` to fit executor memory, and at least
    three per core. Adaptive execution coalesces the small ones at run time,
    so erring high is cheap (100 TB gives about 800,000)."""
    return max(3 * cores, -(-input_bytes // target_bytes))


def build_session(master: str | None = None, app_name: str = "quadro", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false")
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL defaults to an existing session."""
    for key, value in DEFAULT_CONF.items():
        try:
            spark.conf.set(key, value)
        except Exception:  # a static setting fixed at start-up keeps its value
            pass
    return spark


def broadcast_by_measured_size(spark: SparkSession) -> None:
    """Let joins of this session broadcast a side only if its rows, as measured
    in a shuffle, are within the session's limit for broadcasts.

    Before a query runs, Spark judges a table by the size of its files. Columns
    of small repeated numbers take a hundred times as much in memory, and a side
    taken for small then exceeds the driver's. Adaptive execution decides again
    once it knows the true size. Broadcasts asked for by name stay.
    """
    planned, measured = "spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"
    if (limit := spark.conf.get(planned)) != "-1":
        if spark.conf.get(measured, None) is None:
            spark.conf.set(measured, limit)
        spark.conf.set(planned, "-1")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the session names none and runs in local mode (one machine, as in
    tests), a fresh scratch folder is made and registered. On a cluster the
    job refuses to run instead: a machine-local folder is not visible to
    other executors and would not survive their loss.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: name a shared folder for written tables "
                "(SparkContext.setCheckpointDir or --conf spark.checkpoint.dir=...)"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def store_root(spark: SparkSession) -> str:
    """The shared folder for tables that later sessions continue.

    Spark opens a new sub-folder of the checkpoint folder for every
    application; this is the folder around it, as the caller or the cluster
    named it.
    """
    return f"{checkpoint_root(spark).rpartition('/')[0]}/quadro-store"


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder below the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/quadro/{label}-{uuid.uuid4().hex[:12]}"


# Codec of run-folder tables: transient intermediates favour fast encoding;
# releases choose their own (zstd by default).
RUN_TABLE_CODEC = "snappy"
# Whole texts and their tokens dwarf all other columns and several steps of a
# job store them, so there a smaller table is worth some encoding time.
TEXT_TABLE_CODEC = "zstd"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                codec: str = RUN_TABLE_CODEC) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and return the table read back.

    Re-reading the written files cuts the lineage: later stages start from
    the stored table instead of recomputing the plan.
    """
    writer = df.write.mode("errorifexists").option("compression", codec)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    out = df.sparkSession.read.parquet(path)
    # partition columns come back last; restore the declared column order
    return out.select(*df.columns)


def persist_run_table(df: DataFrame, label: str, partition_by: list[str] | None = None,
                      codec: str = RUN_TABLE_CODEC) -> DataFrame:
    """Write ``df`` into a fresh run folder and return the stored table."""
    return write_table(df, new_run_dir(df.sparkSession, label), partition_by, codec)
