"""Incremental landing: files arrive in several drops, the stream is stopped
and restarted between them, and the result equals the batch landing."""

import os
import tempfile

import pyarrow.parquet as pq

from quadro.plans.staging import stage_school_history
from quadro.streaming.census_landing import CENSUS_FILES, incremental_census_landing, land_census_stream


def test_stream_equals_batch_across_restarts(spark, sf0001):
    table = pq.read_table(os.path.join(sf0001, "escola_censo.parquet"))
    # older years arrive last, and the last drop repeats rows already delivered
    table = table.sort_by([("NU_ANO_CENSO", "descending")])
    n = table.num_rows
    drops = [table.slice(0, n // 3), table.slice(n // 3, n // 3), table.slice(2 * (n // 3)), table.slice(0, 5)]
    base = tempfile.mkdtemp(prefix="run-stream-")
    source, target, ckpt = f"{base}/in", f"{base}/out", f"{base}/ckpt"
    os.makedirs(source)
    for i, drop in enumerate(drops):
        pq.write_table(drop, f"{source}/escola_censo_{i:03d}.parquet")
        landed = land_census_stream(spark, source, CENSUS_FILES, target, ckpt, max_files_per_trigger=1)
    again = land_census_stream(spark, source, CENSUS_FILES, target, ckpt)
    batch = stage_school_history(spark.read.parquet(*[f"{source}/escola_censo_{i:03d}.parquet" for i in range(4)]))
    assert landed.count() == n + 5 == again.count()
    assert landed.exceptAll(batch).count() == 0 and batch.exceptAll(landed).count() == 0


def test_a_folder_of_part_files_is_landed_and_later_parts_resume(spark, sf0001):
    table = pq.read_table(os.path.join(sf0001, "escola_censo.parquet"))
    root = tempfile.mkdtemp(prefix="run-parts-")
    parts = f"{root}/escola_censo.parquet"
    os.makedirs(parts)
    for i, part in enumerate((table.slice(0, 300), table.slice(300))):
        pq.write_table(part, f"{parts}/part-{i}.parquet")
        landed = incremental_census_landing(spark, root)
    batch = stage_school_history(spark.read.parquet(parts))
    assert landed.count() == table.num_rows == incremental_census_landing(spark, root).count()
    assert landed.exceptAll(batch).count() == 0
