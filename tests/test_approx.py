"""The approximate profiles against exact figures computed from the raw
tables with DuckDB: percentile rank error and distinct-count error bounds."""

import tempfile

from pyspark.sql import functions as F

from quadro.functions import parse_int
from quadro.operators import profiling as prof
from quadro.sources.versions import Store
import bisect

from quadro.plans import profiles
from tests.conftest import duck

PCTS = {"p01": 0.01, "p05": 0.05, "p25": 0.25, "p50": 0.50, "p75": 0.75, "p95": 0.95, "p99": 0.99}


def test_approx_percentiles_within_rank_error(spark, sf001):
    got = profiles.approx_numeric_profile(spark, sf001).collect()
    con = duck(sf001)
    for row in got:
        if row.tabela == "escola_censo":
            sql = f"SELECT TRY_CAST(replace(trim({row.coluna}), ',', '.') AS DOUBLE) FROM escola_censo"
        else:
            sql = f"SELECT {row.coluna} FROM saeb_municipio"
        values = sorted(v for (v,) in con.execute(sql).fetchall() if v is not None)
        n = len(values)
        assert row.n == n
        for name, p in PCTS.items():
            v = row[name]
            lo = bisect.bisect_left(values, v) + 1   # least 1-based rank of v
            hi = bisect.bisect_right(values, v)      # greatest 1-based rank of v
            assert hi >= lo, f"{row.coluna} {name}: {v} is not an observed value"
            target, err = p * n, 0.001 * n
            # some rank of v (any position among equal values) lies within err of the target rank
            assert lo - err <= target <= hi + err, f"{row.coluna} {name}: ranks {lo}-{hi}, target {target}"


def test_approx_distinct_within_five_percent(spark, sf001):
    approx = {r.coluna: r for r in profiles.approx_column_profile(spark, sf001).collect()}
    exact = {r.coluna: r for r in profiles.column_profile(spark, sf001).collect()}
    assert set(approx) == set(exact)
    for c, e in exact.items():
        a = approx[c]
        assert (a.linhas, a.vazios, a.minimo, a.maximo) == (e.linhas, e.vazios, e.minimo, e.maximo)
        if e.distintos <= 100:
            assert a.distintos == e.distintos
        else:
            assert abs(a.distintos - e.distintos) <= 0.05 * e.distintos


def test_yearly_profiles_add_up_and_known_years_are_not_read_again(spark, sf0001):
    census = spark.read.parquet(f"{sf0001}/escola_censo.parquet").withColumn("ano", parse_int("NU_ANO_CENSO"))
    columns = ["CO_ENTIDADE", "NO_MUNICIPIO", "QT_MAT_MED_CT"]
    rows = census.select("ano", *columns)
    store = Store(spark, tempfile.mkdtemp(prefix="run-profiles-"))
    profiles.store_yearly_profiles(store, rows.where("ano <> 2021"))
    # a year that is already stored would fail if it were read
    later = rows.where("ano = 2021").union(spark.range(1).select(
        F.lit(2020), *[F.raise_error(F.lit("read again")).cast("string") for _ in columns]))
    profiles.store_yearly_profiles(store, later)
    got = {(r.ano, r.coluna): r for r in profiles.cumulative_profiles(store).collect()}
    assert len(got) == 6 * len(columns)
    for (year, column), r in got.items():
        exact = prof.column_profile(rows.where(F.col("ano") <= year), [column]).first()
        assert (r.linhas, r.vazios, r.minimo, r.maximo) == (exact.linhas, exact.vazios, exact.minimo, exact.maximo)
        assert abs(r.distintos - exact.distintos) <= (0.05 * exact.distintos if exact.distintos > 100 else 0)
