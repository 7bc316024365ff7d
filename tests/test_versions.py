"""Stores that rewrite only what changes, and jobs that continue in a later session."""

import tempfile

import pytest
from pyspark.sql import functions as F

from quadro.plans import refresh, studies
from quadro.plans.models import Models
from quadro.session import store_root
from quadro.sources.stored import stored_and_counted, stored_once, write_counted
from quadro.sources.versions import Store


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


SCHOOL = "ano int, id_escola string, id_municipio string, in_med_compat int, qt_mat_med_compat int, qt_mat_med_int_compat int, qt_mat_prof_tec_compat int"


def test_refreshed_rollups_equal_a_rebuild_and_leave_other_years_alone(spark):
    rows = [(y, str(e), f"m{e % 5}", e % 2, e, None, 1) for y in (2022, 2023, 2024) for e in range(40)] + [(2023, "7", "m2", 1, 7, 0, 0), (None, "1", "m1", 1, 1, 1, 1)]
    rows.append((2024, "99", "alone", 1, 5, 5, 5))
    delivered = [(2024, "3", "m0", 1, 100, 1, 1), (2024, "99", "m1", 1, 6, 5, 5), (2024, "200", "new", 1, 1, 1, 1), (2024, "3", "m0", 1, 100, 1, 1)]
    store = Store(spark, tempfile.mkdtemp(prefix="run-store-"))
    refresh.store_rollups(store, spark.createDataFrame(rows, SCHOOL))
    before = dict(store.parts("rollup"))
    got = refresh.refresh_rollups(store, spark.createDataFrame(delivered, SCHOOL)).collect()
    after = [r for r in rows if r[0] and not (r[0] == 2024 and r[1] in ("3", "99"))] + delivered
    want = refresh.roll_up(spark.createDataFrame(after, SCHOOL))
    assert sorted(tuple(r)[:-1] for r in got) == sorted(map(tuple, want.collect()))
    assert {(r.ano, r.id_municipio) for r in got if r.recalculado} == {(2024, m) for m in ("m3", "m0", "m1", "new")}
    assert [store.parts("rollup")[y] == before[y] for y in ("2022", "2023", "2024")] == [True, True, False]
    again = refresh.refresh_rollups(store, spark.createDataFrame(delivered, SCHOOL)).drop("recalculado")
    assert rows_of(again) == rows_of(want)


@pytest.mark.parametrize("study", ["fulltime_change_frame", "structure_change_frame", "coexistence_frame", "context_snapshot_frame"])
def test_studies_read_only_their_years(spark, sf0001, study):
    plan = getattr(studies, study)(Models(spark, sf0001))._jdf.queryExecution().executedPlan().toString()
    census = [line for line in plan.splitlines() if "FileScan" in line and "/land_school_census-" in line]
    assert census and all("ano#" in line.partition("PartitionFilters: [")[2].partition("]")[0] for line in census)


def test_a_later_session_finds_stored_tables(spark):
    shared = tempfile.mkdtemp(prefix="run-shared-")
    earlier = spark.sparkContext.getCheckpointDir()
    built = []

    def build():
        built.append(1)
        return spark.createDataFrame([(2019, "a"), (2020, "b")], "ano int, x string")

    try:
        for _ in range(2):  # Spark opens another sub-folder each time, as for another application
            spark.sparkContext.setCheckpointDir(shared)
            assert store_root(spark).removeprefix("file:") == f"{shared}/quadro-store"
            assert rows_of(stored_once(spark, "t", "content", build, ["ano"]).select("ano", "x")) == [(2019, "a"), (2020, "b")]
    finally:
        spark.sparkContext.setCheckpointDir(earlier)
    assert built == [1]


def test_row_checks_are_counted_while_a_table_is_written(spark):
    rows = spark.createDataFrame([(1, -5), (2, None), (3, 7), (None, -1)], "id int, qt int")
    counts = {"missing": F.when(F.col("id").isNull(), 1).otherwise(0), "negative": F.when(F.col("qt") < 0, 1).otherwise(0)}
    read = spark.sparkContext.accumulator(0)
    counted = rows.rdd.map(lambda r: (read.add(1), r)[1]).toDF(rows.schema)
    content = f"counted-{id(rows)}"
    for _ in range(2):
        table, found = stored_and_counted(spark, "counted", content, lambda: counted, counts)
        assert found == {"missing": 1, "negative": 2} and rows_of(table) == rows_of(rows)
    assert read.value == 4
    empty, found = write_counted(rows.limit(0), tempfile.mkdtemp(prefix="run-empty-") + "/t", counts)
    assert found == {"missing": 0, "negative": 0} and empty.count() == 0
