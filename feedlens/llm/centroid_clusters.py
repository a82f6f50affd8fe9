"""k-means over integer vectors, with distances bounded in a rotated space.

All vectors are turned onto the principal axes of the whole table.  Of each the
first few coordinates are stored, in which most of its length lies, and the
length of the rest.  For a vector and a centroid, the squared distance of these
coordinates plus the squared difference of the two rests is never more than
their true distance.  So only centroids whose bound is within the best distance
found are compared in full, in whole numbers: results are exact and the same
however the table is partitioned.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.session import store
from feedlens.sources.tables import read_table

WIDTH = 64
CLUSTERS = 8
ROUNDS = 10
# Whole numbers that a component of 1 is divided into.
STEPS = 1024
# Principal axes whose coordinates are stored.
LEADING = 32
SEED = 3
# Components beyond this have distances that no 64-bit number can hold.
LARGEST = 2 ** 27

_RESULT = "vec_id long, cluster int, distance long"


def _whole(vectors: DataFrame, width: int) -> DataFrame:
    """vec_id and v, the components as whole numbers, of the vectors that take part."""
    whole = F.transform("embedding", lambda x: F.floor(F.lit(STEPS) * x.cast("double")))
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < LARGEST / STEPS, F.lit(False)))
    return (vectors.where(F.when(F.size("embedding") == width, usable).otherwise(False))
            .select(F.col("vec_id").cast("long").alias("vec_id"), whole.cast("array<int>").alias("v")))


def _matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long arrays, one row each."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def principal_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """Axes of the table (width, width), those along which it spreads most first.

    Every task sums up its products of components; what reaches the Spark
    driver is one number per pair of components.
    """
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1))
        for batch in batches:
            v = np.hstack([_matrix(batch.column(0)).astype(float), np.ones((batch.num_rows, 1))])
            total += v.T @ v
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["at", "product"])

    rows = vectors.select("v").mapInArrow(products, "at long, product double").groupBy("at").agg(F.sum("product")).collect()
    total = np.zeros((width + 1) ** 2)
    for at, product in rows:
        total[at] = product
    total = total.reshape(width + 1, width + 1) / max(1.0, total[-1])
    return np.linalg.eigh(total[:-1, :-1] - np.outer(total[-1, :-1], total[-1, :-1]))[1][:, ::-1]


def _turned(v: np.ndarray, axes: np.ndarray, leading: int) -> tuple[np.ndarray, np.ndarray]:
    """The leading coordinates on ``axes``, and the length of the rest."""
    turned = v.astype(float) @ axes
    return turned[:, :leading], np.sqrt((turned[:, leading:] ** 2).sum(axis=1))


def nearest_centroids(v: np.ndarray, lead: np.ndarray, rest: np.ndarray, centroids: np.ndarray,
                      axes: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Number and squared distance of each row's nearest centroid, the smaller
    number on a tie, and how many full distances that took."""
    c_lead, c_rest = _turned(centroids, axes, lead.shape[1])
    bound = (rest[:, None] - c_rest) ** 2
    for axis in range(lead.shape[1]):
        bound += (lead[:, axis, None] - c_lead[:, axis]) ** 2
    # Room for rounding in the turned coordinates.
    bound = bound * (1 - 1e-9) - 1e-6 * (1 + rest[:, None])
    v, centroids = v.astype(np.int64), centroids.astype(np.int64)
    cluster = bound.argmin(axis=1)
    distance = ((v - centroids[cluster]) ** 2).sum(axis=1)
    compared, first = len(v), cluster.copy()
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero((bound[:, number] <= distance) & (first != number))
        found = ((v[rows] - centroid) ** 2).sum(axis=1)
        compared += len(rows)
        better = (found < distance[rows]) | (found == distance[rows]) & (number < cluster[rows])
        cluster[rows[better]], distance[rows[better]] = number, found[better]
    return cluster, distance, compared


def centroid_clusters(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, width: int = WIDTH,
                      leading: int = LEADING) -> tuple[DataFrame, np.ndarray]:
    """Clusters ``vectors`` (vec_id, embedding) and returns (vec_id, cluster,
    squared distance) of every one, and the centroids.

    Components count in steps of 1/1024, rounded down.  The first centroids are
    the vectors whose vec_ids have the smallest hashes; each round moves
    those that have vectors to their mean, rounded down.  Vectors of another
    length, or with a NULL, non-finite or very large component (131,072 or more),
    take no part.  Repeated rows count each; fewer vectors than ``clusters``
    give fewer clusters, none an empty result.  Other columns are ignored.
    """
    whole = _whole(vectors, width)
    axes = principal_axes(whole, width)

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lead, rest = _turned(_matrix(batch.column(1)), axes, leading)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(lead), pa.list_(pa.float64())), pa.array(rest)],
                                             names=["vec_id", "v", "lead", "rest"])

    turned = store(whole.mapInArrow(turn, "vec_id long, v array<int>, lead array<double>, rest double"), "turned-vectors")
    lot = F.sha2(F.concat(F.lit(f"{SEED}:"), F.col("vec_id").cast("string")), 256)
    first = turned.select("v", lot.alias("lot")).orderBy(F.col("lot").asc_nulls_last(), "v").limit(clusters).collect()
    centroids = np.array([r["v"] for r in first], np.int64).reshape(-1, width)
    if not len(centroids):
        return turned.sparkSession.createDataFrame([], _RESULT), centroids

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centroids), width + 1), np.int64)
        for batch in batches:
            v = _matrix(batch.column(0))
            cluster, _, _ = nearest_centroids(v, _matrix(batch.column(1)), batch.column(2).to_numpy(), centroids, axes)
            for number in range(len(centroids)):
                own = v[cluster == number]
                total[number] += np.append(own.sum(axis=0, dtype=np.int64), len(own))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["at", "total"])

    for _ in range(rounds):
        # One number per centroid and component reaches the Spark driver.
        rows = (turned.select("v", "lead", "rest").mapInArrow(sums, "at long, total long")
                .groupBy("at").agg(F.sum(F.col("total").cast("decimal(38,0)"))).collect())
        total = {at: int(number) for at, number in rows}
        for number in range(len(centroids)):
            at = number * (width + 1)
            if total[at + width]:
                centroids[number] = [total[at + i] // total[at + width] for i in range(width)]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance, _ = nearest_centroids(_matrix(batch.column(1)), _matrix(batch.column(2)),
                                                     batch.column(3).to_numpy(), centroids, axes)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                             names=["vec_id", "cluster", "distance"])

    return store(turned.mapInArrow(assign, _RESULT), "clusters"), centroids


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding, with the spread of each cluster and of all."""
    found, centroids = centroid_clusters(read_table(spark, data_dir, "embeddings"))
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    spread = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()  # a row per cluster
    everything = sum(r["cluster_inertia"] for r in spread)
    facts = spark.createDataFrame([(r["cluster"], r["cluster_inertia"], everything, digests[r["cluster"]]) for r in spread],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                                                            "centroid_sha256")
