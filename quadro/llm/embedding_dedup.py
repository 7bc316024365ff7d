"""Near-duplicate embeddings by an exact metric range join.

On unit vectors a cosine of at least c is a distance of at most sqrt(2 - 2c).
Pivots drawn from the data divide each label's vectors into cells of the nearest
pivot. A vector near a border is replicated to the neighbouring cells in which a
vector within that distance could lie: by the triangle inequality its distance
to the other pivot is then at most two radii greater, and the plane halfway
between both pivots at most one radius away. Every cell is then compared on its
own. Large cells are compared in blocks, so no task holds a whole cell.

Equal vectors are one point with a weight. Tasks return link counts and a
spanning set of links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadro.llm.common import connected_components, uniform
from quadro.session import persist_run_table
from quadro.sources.tables import read_raw

CELL_POINTS = 2_000
# Pivots travel to every task, so their number is bounded; larger cells only mean more blocks.
MOST_PIVOTS = 4_096
BLOCK_POINTS = 2_000
ROUNDING = 1e-9


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """Vectors as rows of length one, in double precision."""
    rows = np.array(vectors.tolist(), dtype=np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def place_in_cells(points: DataFrame, pivots: dict[tuple[int, int], np.ndarray], radius: float) -> DataFrame:
    """Each point once with its own cell and once with every cell it must visit."""

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (label, size), part in batch.groupby(["label", "size"]):
                centres = pivots.get((label, size))
                if centres is None:
                    yield part.assign(cell=0, home=True)
                    continue
                squares = np.maximum(0, 2 - 2 * unit_rows(part["embedding"]) @ centres.T)
                own = squares.argmin(axis=1)
                nearest = squares[np.arange(len(own)), own][:, None]
                apart = np.sqrt(np.maximum(0, 2 - 2 * centres @ centres.T))[own]
                reached = (np.sqrt(squares) <= np.sqrt(nearest) + 2 * radius + ROUNDING) & (
                    squares - nearest <= 2 * apart * radius + ROUNDING)
                row, cell = np.nonzero(reached)
                yield part.iloc[row].assign(cell=cell, home=cell == own[row])

    return points.mapInPandas(place, "point long, label int, size int, weight long, embedding array<double>, cell int, home boolean")


def linked(matches: np.ndarray) -> np.ndarray:
    """For a matrix of matches between homes and visitors, the component of
    each: first of the homes, then of the visitors; -1 without any match."""
    homes, visitors = matches.shape
    found = np.full(homes + visitors, -1)
    for start in np.nonzero(matches.any(axis=1))[0]:
        if found[start] >= 0:
            continue
        rows = np.array([start])
        found[start] = start
        while len(rows):
            columns = np.nonzero(matches[rows].any(axis=0) & (found[homes:] < 0))[0]
            found[homes + columns] = start
            rows = np.nonzero(matches[:, columns].any(axis=1) & (found[:homes] < 0))[0]
            found[rows] = start
    return found


def near_points(points: DataFrame, least_cosine: float) -> DataFrame:
    """For a stored table of distinct points (point, label, size, weight,
    embedding): rows of point, links and tied. Links add up to the weight of
    all other points with at least ``least_cosine``; (point, tied) connect the
    same groups as all links do."""
    radius = float(np.sqrt(2 - 2 * least_cosine))
    total = points.count()
    chance = min(1 / CELL_POINTS, MOST_PIVOTS / 2 / max(1, total))
    drawn = points.where(uniform("point", F.lit("pivots")) < chance).limit(MOST_PIVOTS).toPandas()
    pivots = {key: unit_rows(part["embedding"]) for key, part in drawn.groupby(["label", "size"])}
    placed = persist_run_table(place_in_cells(points, pivots, radius), "vector-cells")

    key = ["label", "size", "cell"]
    blocks = placed.groupBy(*key).agg(
        F.ceil(F.sum(F.col("home").cast("int")) / BLOCK_POINTS).alias("home_blocks"), F.ceil(F.count("*") / BLOCK_POINTS).alias("all_blocks"))
    cells = placed.join(blocks, key).withColumn("spread", F.xxhash64("point"))
    homes = cells.where("home").select(
        *key, F.lit(True).alias("asks"), "point", "weight", "embedding", F.pmod("spread", "home_blocks").alias("home_block"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("all_blocks") - 1)).alias("block"))
    others = cells.where("home_blocks > 0").select(
        *key, F.lit(False).alias("asks"), "point", "weight", "embedding",
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("home_blocks") - 1)).alias("home_block"), F.pmod("spread", "all_blocks").alias("block"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        asking, asked = group[group["asks"]], group[~group["asks"]]
        if asking.empty or asked.empty:
            return pd.DataFrame({"point": [], "links": [], "tied": []}, dtype="int64")
        matches = unit_rows(asking["embedding"]) @ unit_rows(asked["embedding"]).T >= least_cosine
        a, b = asking["point"].to_numpy(), asked["point"].to_numpy()
        matches &= a[:, None] != b[None, :]
        links = np.concatenate([matches @ asked["weight"].to_numpy(), np.zeros(len(b), np.int64)])
        component, both = linked(matches), np.concatenate([a, b])
        met = component >= 0
        return pd.DataFrame({"point": both[met], "links": links[met], "tied": both[component[met]]})

    return homes.unionByName(others).groupBy(*key, "home_block", "block").applyInPandas(compare, "point long, links long, tied long")


def group_vectors(vectors: DataFrame, least_cosine: float = 0.98) -> DataFrame:
    """One row per row of ``vectors`` (vec_id, embedding, label): vec_id,
    n_links, component_id (the smallest vec_id reachable) and kept.

    Vectors are compared when their labels are equal and not null and they have
    equally many components. Null, empty and zero vectors, and those with null
    or non-finite components, link with nothing. Repeated rows link with each
    other. Other columns are ignored.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = persist_run_table(vectors.select(
        "vec_id", F.col("label").cast("int").alias("label"), F.col("embedding").cast("array<double>").alias("embedding")).select(
        "vec_id", F.when(usable, F.col("label")).alias("label"), F.when(usable, F.col("embedding")).alias("embedding"),
        F.monotonically_increasing_id().alias("row")), "vectors")
    points = persist_run_table(
        rows.where("label IS NOT NULL").groupBy("label", "embedding").agg(F.count("*").alias("weight"), F.min("vec_id").alias("least_id"), F.min("row").alias("point")),
        "vector-points")
    found = persist_run_table(near_points(points.select("point", "label", F.size("embedding").alias("size"), "weight", "embedding"), least_cosine), "vector-links")
    components = connected_components(found.select(F.col("point").alias("a"), F.col("tied").alias("b")), "vector-components")
    counts = found.groupBy("point").agg(F.sum("links").alias("links")).withColumnRenamed("point", "counted")
    rooted = points.join(counts, F.col("point") == F.col("counted"), "left").join(components, F.col("point") == F.col("node"), "left").select(
        "label", "embedding", "least_id", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "point").alias("root"))
    names = rooted.groupBy("root").agg(F.min("least_id").alias("component_id")).withColumnRenamed("root", "named")
    named = rooted.join(names, F.col("root") == F.col("named")).drop("root", "named", "least_id")
    return rows.join(named, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Link the near-duplicates of the whole embeddings table."""
    return group_vectors(read_raw(spark, root, "embeddings"))
