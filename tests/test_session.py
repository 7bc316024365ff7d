"""Session settings against tables whose files say little about their size."""

from pyspark.sql import functions as F

from quadro.plans.staging import Staged


def joined_plan(session, path, rows):
    """The plan that ran when a stored table of ``rows`` long, equal texts was joined to itself."""
    session.range(rows).withColumn("text", F.repeat(F.lit("x"), F.lit(200))).write.parquet(path)
    left, right = session.read.parquet(path), session.read.parquet(path).toDF("id", "other")
    out = left.join(right, "id").agg(F.max("text"), F.max("other"))
    assert out.collect() == [("x" * 200, "x" * 200)]
    return out._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]


def test_joins_of_models_broadcast_only_what_is_small_in_memory(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "500k")
    Staged(session, str(tmp_path))
    assert "BroadcastHashJoin" not in joined_plan(session, f"{tmp_path}/large", 20_000)
    assert "BroadcastHashJoin" in joined_plan(session, f"{tmp_path}/small", 200)
