"""Clustering of vectors around centroids with the threshold algorithm.

For every dimension the centroids are sorted by their value there. A vector
starts at its own value in each list and walks outward, one centroid per list and
step, and computes the exact distance of each centroid it meets. The squared
steps of all lists add up to the least distance that a centroid not met yet can
have. Once that sum exceeds the best exact distance, the search is over.

Vectors are whole numbers, so sums, distances and ties are exact and do not
depend on how the rows are spread over tasks. Each task sums its vectors per
cluster; only one row per cluster reaches the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadro.session import persist_run_table
from quadro.sources.tables import read_raw

# Components are rounded down to this part of one.
SCALE = 256
# Greater components would overflow squared distances.
MOST_COMPONENT = float(1 << 19)
SLICE = 512  # vectors searched at a time
NOT_MET = np.iinfo(np.int64).max


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, of equally near ones the first, and
    its squared distance."""
    count, dims = centroids.shape
    order = np.argsort(centroids, axis=0, kind="stable")
    far = 4 * int(MOST_COMPONENT) * SCALE
    values = np.pad(np.take_along_axis(centroids, order, axis=0), ((1, 1), (0, 0)), constant_values=((-far, far), (0, 0)))
    order, dim = np.pad(order, ((1, 1), (0, 0))), np.arange(dims)
    above = np.stack([np.searchsorted(values[:, d], vectors[:, d]) for d in dim], axis=1)
    below = above - 1
    distances = np.full((len(vectors), count), NOT_MET)
    searching = np.arange(len(vectors))
    for _ in range(count):
        own = vectors[searching]
        down, up = own - values[below, dim], values[above, dim] - own
        falls = down <= up
        met = np.zeros((len(searching), count), bool)
        met[np.arange(len(searching))[:, None], order[np.where(falls, below, above), dim]] = True
        row, centroid = np.nonzero(met & (distances[searching] == NOT_MET))
        distances[searching[row], centroid] = ((own[row] - centroids[centroid]) ** 2).sum(axis=1)
        least_unmet = (np.minimum(down, up) ** 2).sum(axis=1)
        on = least_unmet <= distances[searching].min(axis=1)  # an equal one may still be met
        searching, below, above = searching[on], (below - falls)[on], (above + ~falls)[on]
        if not len(searching):
            break
    best = distances.argmin(axis=1)
    return best, distances[np.arange(len(best)), best]


def slices(batches: Iterator[pd.DataFrame], centroids: np.ndarray) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray, np.ndarray]]:
    """Few rows at a time, with their vectors, nearest centroids and distances."""
    for batch in batches:
        for start in range(0, len(batch), SLICE):
            part = batch.iloc[start : start + SLICE]
            vectors = np.array(part["vector"].tolist(), np.int64)
            yield part, vectors, *nearest_centroids(vectors, centroids)


def moved_centroids(rows: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The rounded-down mean of each centroid's vectors; centroids without vectors stay."""
    count, dims = centroids.shape

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, members = np.zeros((count, dims), np.int64), np.zeros(count, np.int64)
        for _, vectors, best, _ in slices(batches, centroids):
            np.add.at(sums, best, vectors)
            members += np.bincount(best, minlength=count)
        held = np.nonzero(members)[0]
        yield pd.DataFrame({"cluster": held, "members": members[held], "sums": pd.Series(list(sums[held]), dtype=object)})

    parts = rows.select("vector").mapInPandas(add_up, "cluster int, members long, sums array<long>")
    totals = parts.groupBy("cluster").agg(F.sum("members").alias("members"), *(F.sum(F.col("sums")[d]).alias(f"sum_{d}") for d in range(dims)))
    moved = centroids.copy()
    for cluster, members, *sums in totals.collect():  # one row per centroid
        moved[cluster] = np.array(sums, np.int64) // members
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, dims: int = 64, seed: int = 2) -> DataFrame:
    """One row per usable row of ``vectors`` (vec_id, embedding): vec_id, cluster,
    distance (squared), cluster_inertia, inertia and centroid_sha256.

    Usable are vectors of exactly ``dims`` components, none of them null, not
    finite or beyond MOST_COMPONENT; all others are left out. The first centroids
    are the vectors with the least hashes of ``seed`` and vec_id, null ids last.
    Repeated rows are clustered like different ones; with fewer vectors than
    ``clusters`` each is a centroid. An empty table gives an empty result. Other
    columns are ignored.
    """
    fits = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < MOST_COMPONENT))
    rows = persist_run_table(vectors.where((F.size("embedding") == dims) & fits).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("vector")), "cluster-vectors")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = rows.orderBy(drawn.asc_nulls_last(), "vector").select("vector").limit(clusters).collect()
    centroids = np.array([r.vector for r in first], np.int64).reshape(-1, dims)
    for _ in range(rounds):
        before, centroids = centroids, moved_centroids(rows, centroids)
        if (before == centroids).all():
            break  # further rounds would change nothing

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part, _, best, distances in slices(batches, centroids):
            yield pd.DataFrame({"vec_id": part["vec_id"], "cluster": best, "distance": distances})

    id_type = rows.schema["vec_id"].dataType.simpleString()
    assigned = persist_run_table(rows.mapInPandas(assign, f"vec_id {id_type}, cluster int, distance long"), "clusters")
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())  # one row per centroid
    known = [(c, i, sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()) for c, i in inertia.items()]
    found = vectors.sparkSession.createDataFrame(known, "of int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(found), F.col("cluster") == F.col("of")).drop("of")


def cluster_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Cluster the whole embeddings table around forty centroids."""
    return cluster_vectors(read_raw(spark, root, "embeddings"))
