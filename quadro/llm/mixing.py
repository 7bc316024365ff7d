"""Mixing of sources to target weights by entropy balancing.

Each source is to supply a given number of words. Among all document rates that
meet these token constraints, entropy balancing takes those closest to the base
rates: the base rate tilted exponentially by one multiplier per source, up to a
greatest rate. The multipliers solve a convex dual; Newton iterations find them
from sums over the data. Rates are then rounded into whole copies so that each
source's total stays within one document of its target. Only built-in column
functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quadro.llm.common import ROW, WORD, numbered, uniform, whole_text, with_running_totals
from quadro.session import persist_run_table
from quadro.sources.tables import read_raw

MOST_RATE = 3.0
WEIGHTS = (1, 2, 3)
BUCKET_ROWS = 50_000
LEAST_BUCKETS = 64
TOLERANCE = 1e-9
MOST_STEPS = 60
# Share of the promised further copies that may be lacking before corrections.
CLOSE = 0.01


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_rate: float = MOST_RATE) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size``.

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    the sum of all sizes. No target exceeds ``most_rate`` times its source; the
    excess goes to the others by weight. The common level is found at the first
    source, in order of what a unit of weight can take, that stays below its cap.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1)).withColumn(
        "cap", F.col("source_size") * F.lit(float(most_rate)))
    by_room = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - (F.sum("cap").over(by_room) - F.col("cap"))) / (
        F.sum("weight").over(everything) - (F.sum("weight").over(by_room) - F.col("weight")))
    levelled = weighted.withColumn("level", level).withColumn(
        "level", F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level")))
    return levelled.select("source", "source_size", F.least(
        F.coalesce(F.max("level").over(everything) * F.col("weight"), F.col("cap")), F.col("cap")).alias("target"))


def tilted(base: Column, multiplier: Column, most_rate: float) -> Column:
    return F.least(base * F.exp(multiplier), F.lit(float(most_rate)))


def balance(rows: DataFrame, targets: DataFrame, most_rate: float = MOST_RATE) -> DataFrame:
    """The multiplier of each source with a target above zero, by Newton's
    method on the dual. ``rows`` has source, size and base (rate above zero).

    Rows with the same source and base rate act alike, so iterations run over
    their sums. They start at the base rates, each stores its small table, and
    the last one finds every source at its target or wholly at the greatest rate.
    Targets that can't be met are an error."""
    cells = persist_run_table(rows.where("size > 0").groupBy("source", "base").agg(F.sum("size").alias("mass")), "mixing-cells")
    state = persist_run_table(targets.where("target > 0").select(
        F.col("source").alias("of"), "target", F.lit(0.0).alias("multiplier")), "mixing-multipliers")
    for _ in range(MOST_STEPS):
        rate = tilted(F.col("base"), F.col("multiplier"), most_rate)
        sums = cells.join(state, F.col("source").eqNullSafe(F.col("of"))).groupBy("of", "target", "multiplier").agg(
            F.sum(F.col("mass") * rate).alias("supplied"),
            F.sum(F.when(rate < most_rate, F.col("mass") * rate).otherwise(0.0)).alias("slope"))
        lack = F.col("target") - F.col("supplied")
        step = F.when(F.col("slope") > 0, F.greatest(F.lit(-2.0), F.least(F.lit(2.0), lack / F.col("slope")))).otherwise(
            F.when(lack < 0, -0.5).otherwise(0.0))
        met = F.abs(lack) <= F.col("target") * TOLERANCE
        state = persist_run_table(sums.select("of", "target", (F.col("multiplier") + F.when(met, 0.0).otherwise(step)).alias("multiplier"),
                                              (met | (step == 0)).alias("met")), "mixing-multipliers")
        if state.where("not met").isEmpty():
            return state.select("of", "multiplier")
    raise ArithmeticError(f"the mix does not meet its targets after {MOST_STEPS} steps")


def even_scale(draw: Column) -> Column:
    """``draw`` on a scale that keeps the order and gives each doubling beyond
    1 the length 1, so that large draws spread over few units."""
    doublings = F.greatest(F.lit(0.0), F.floor(F.log2(F.greatest(draw, F.lit(1.0)))).cast("double"))
    return doublings + draw / F.pow(F.lit(2.0), doublings)


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_rate: float = MOST_RATE,
                  base: Column | None = None, row: Column | None = None) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, source): doc_id, size (its
    words), source_size, target, copies, taken (size times copies) and row, a
    number that tells rows apart; ``row`` supplies it if given.

    ``base`` is an optional base rate per row, for instance from a quality
    score; documents are otherwise alike. Null is a source of its own, a null
    text has size 0, and a source without words has target 0 and one copy of
    each document. The choice depends on ids and texts, so reruns agree; rows
    without an id are chosen by their place. Repeated rows are mixed like
    different documents. Other columns are ignored.
    """
    rows = persist_run_table(docs.select(
        "doc_id", "source", F.regexp_count(whole_text(), F.lit(WORD)).cast("long").alias("size"),
        (F.lit(1.0) if base is None else base.cast("double")).alias("base"), F.xxhash64("text").alias("content"),
        (F.monotonically_increasing_id() if row is None else row).alias("row")), "mixing-rows")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = persist_run_table(source_targets(sizes, weights, most_rate), "mixing-targets")
    multipliers = balance(rows, targets, most_rate)
    known = targets.join(multipliers, F.col("source").eqNullSafe(F.col("of")), "left").select(
        F.col("source").alias("origin"), "source_size", "target", "multiplier")
    rate = F.when(F.col("source_size") == 0, 1.0).otherwise(F.coalesce(tilted(F.col("base"), F.col("multiplier"), most_rate), F.lit(0.0)))
    buckets = max(LEAST_BUCKETS, -(-rows.count() // BUCKET_ROWS))
    rated = rows.join(known, rows["source"].eqNullSafe(known["origin"])).withColumn("rate", rate).withColumn(
        "whole", F.floor(F.col("rate") + 1e-9)).withColumn("part", F.greatest(F.lit(0.0), F.col("rate") - F.col("whole")))
    # A further copy goes to the rows with the least draw per chance until the
    # words that the fractions promise are reached.
    eligible = F.col("part") > 0
    draw = F.when(eligible, uniform("doc_id", "content", F.when(F.col("doc_id").isNull(), F.col("row")), F.lit("mix")) / F.col("part")).otherwise(uniform("row"))
    drawn = rated.withColumn("draw", draw).withColumn("bucket", F.floor(even_scale(F.col("draw")) * buckets)).withColumn(
        "further", F.lit(False)).drop("base", "content", "multiplier", "origin", "rate")
    promised = persist_run_table(drawn.groupBy("source").agg(F.sum(F.col("size") * F.col("part")).alias("promised")).withColumnRenamed(
        "source", "origin"), "mixing-promises")
    chosen = persist_run_table(drawn.join(promised, drawn["source"].eqNullSafe(promised["origin"])).drop("origin"), "mixing-draws")
    lacks = promised.select("origin", F.col("promised").alias("lack"))
    while True:
        # Documents longer than what is lacking stand apart: they take no room
        # in the running total. So each pass at least halves what is lacking.
        fits = eligible & ~F.col("further") & (F.col("size") <= F.col("lack"))
        offered = chosen.join(lacks, chosen["source"].eqNullSafe(lacks["origin"])).drop("origin").withColumn("fits", fits)
        placed = with_running_totals(offered, ["source"], "bucket", [F.col("draw"), F.col("doc_id"), F.col("row")],
                                     {"before": F.when(F.col("fits"), F.col("size")).otherwise(0)})
        further = F.col("further") | F.col("fits") & (F.col("before") + F.col("size") / 2 < F.col("lack"))
        chosen = persist_run_table(placed.withColumn("further", further).drop("fits", "lack", "before"), "mixing-choice")
        lacks = persist_run_table(chosen.groupBy("source").agg(
            (F.max("promised") - F.sum(F.when(F.col("further"), F.col("size")).otherwise(0))).alias("lack"), F.max("promised").alias("of"),
            F.min(F.when(eligible & ~F.col("further") & (F.col("size") > 0), F.col("size"))).alias("least")).withColumnRenamed(
            "source", "origin"), "mixing-lacks")
        # A single document more or less is left to the corrections.
        if lacks.where((F.col("lack") > F.col("of") * CLOSE) & (2 * F.col("least") <= F.col("lack"))).isEmpty():
            break
        lacks = lacks.select("origin", "lack")
    return chosen.join(corrections(chosen), F.col("row") == F.col("corrected"), "left").withColumn(
        "copies", F.col("whole") + (F.col("further") != F.col("corrected").isNotNull()).cast("long")).select(
        "doc_id", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"), "row")


def corrections(chosen: DataFrame) -> DataFrame:
    """At most one row per source whose further copy is to be given or taken
    back: the one whose size comes closest to what the source still lacks or
    has too much, if that brings it closer to its target."""
    gaps = chosen.groupBy("source").agg((F.max("promised") - F.sum(F.col("size") * F.col("further").cast("long"))).alias("gap")
                                        ).withColumnRenamed("source", "origin")
    miss = F.abs(F.abs("gap") - F.col("size"))
    return chosen.join(gaps, chosen["source"].eqNullSafe(gaps["origin"])).where(
        (F.col("part") > 0) & (F.col("further") == (F.col("gap") < 0)) & (miss < F.abs("gap"))).groupBy("source").agg(
        F.min(F.struct(miss.alias("miss"), "doc_id", "row"))["row"].alias("corrected")).select("corrected")


def repeat_documents(docs: DataFrame) -> DataFrame:
    """``docs`` as mixed: each row as often as the mix takes it, with all its
    columns, also where ids are null or repeated."""
    rows = numbered(docs, "mixing-input")
    copies = persist_run_table(mix_documents(rows, row=F.col(ROW)).where("copies > 0").select(
        F.col("row").alias("taken row"), F.sequence(F.lit(1), F.col("copies").cast("int")).alias("taken copies")), "mixing-copies")
    # The copies compress so well that Spark would take them for few and collect them.
    return rows.join(copies.hint("merge"), F.col(ROW) == F.col("taken row")).select(
        *(rows[c] for c in docs.columns), F.explode("taken copies").alias("taken copy")).drop("taken copy")


def mix_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Mix all sources of the documents table to their target weights."""
    return mix_documents(read_raw(spark, root, "documents")).select("doc_id", "size", "source_size", "target", "taken")
