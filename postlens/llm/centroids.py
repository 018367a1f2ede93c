"""Clusters of vectors around centroids, in whole numbers, with a pivot table.

The distances of every vector to a few fixed pivots are stored once.  They bound
its distance to any centroid from below: a vector and a centroid are at least as
far apart as their distances to a pivot differ.  In each round a vector gets the
exact distance to the centroid with the smallest bound, then to those whose
bound does not exceed it; the others cannot be nearest.

Components are turned into whole numbers first, and distances and means are
computed in those, so that a result does not depend on the order of the rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.tables import stored
from postlens.workers import ensure_importable

DIMENSIONS = 64
SCALE = 1024
CLUSTERS = 8
ROUNDS = 10
SEED = 3
PIVOTS = 6
# Vectors that pivots are chosen from.
PIVOT_CHOICE = 64
# Larger components count as this, so that squared distances fit 64 bits.
LARGEST = 1 << 27
# Added to bounds, which are rounded; wider than any rounding error.
SLACK = 1e-3


def scaled(vector: Column, dimensions: int = DIMENSIONS) -> Column:
    """The components as whole numbers; null unless there are ``dimensions`` of
    them, all finite."""
    sound = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    limit = lambda x: F.least(F.greatest(SCALE * x.cast("double"), F.lit(float(-LARGEST))), F.lit(float(LARGEST)))
    return F.when((F.size(vector) == dimensions) & sound, F.transform(vector, lambda x: F.floor(limit(x)).cast("int")))


def squared(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Exact squared distances of the rows to ``point``."""
    apart = vectors - point
    return np.einsum("ij,ij->i", apart, apart)


def spread_out(vectors: np.ndarray, n: int) -> np.ndarray:
    """``n`` rows far from one another: each is the farthest from those before."""
    chosen = [0]
    least = squared(vectors, vectors[0])
    while len(chosen) < min(n, len(vectors)):
        chosen.append(int(least.argmax()))
        least = np.minimum(least, squared(vectors, vectors[chosen[-1]]))
    return vectors[chosen]


@dataclass
class Assigner:
    """Finds nearest centroids with the help of pivot distances."""

    centroids: np.ndarray
    pivots: np.ndarray

    def __post_init__(self):
        self.apart = np.sqrt([squared(self.pivots, c) for c in self.centroids])

    def nearest(self, vectors: np.ndarray, to_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(number, squared distance) of each row's nearest centroid; of equally
        near ones the first."""
        bounds = np.stack([np.abs(to_pivots - a).max(axis=1) for a in self.apart], axis=1) - SLACK
        first = bounds.argmin(axis=1)
        best = squared(vectors, self.centroids[first])
        reach = np.sqrt(best)
        cluster = first.copy()
        for number, centroid in enumerate(self.centroids):
            open_ = np.flatnonzero((bounds[:, number] <= reach) & (first != number))
            distance = squared(vectors[open_], centroid)
            better = (distance < best[open_]) | ((distance == best[open_]) & (number < cluster[open_]))
            best[open_[better]], cluster[open_[better]] = distance[better], number
        return cluster, best


def _unpacked(batch: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The batch's vectors and their distances to the pivots."""
    vectors = [np.frombuffer(v, "i4") for v in batch["vector"]]
    return np.array(vectors, "i8"), np.array([np.frombuffer(d) for d in batch["to_pivots"]])


def pivot_table(rows: DataFrame, pivots: np.ndarray) -> DataFrame:
    """The stored table of (vec_id, vector, to_pivots), the last two packed."""
    ensure_importable(rows.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in filter(len, batches):
            vectors = np.array(batch["v"].tolist(), "i8")
            distances = np.sqrt(np.stack([squared(vectors, p) for p in pivots], axis=1))
            yield pd.DataFrame({"vec_id": batch["vec_id"], "vector": [v.tobytes() for v in vectors.astype("i4")],
                                "to_pivots": [d.tobytes() for d in distances]})

    key = rows.schema["vec_id"].dataType.simpleString()
    return stored(rows.mapInPandas(run, f"vec_id {key}, vector binary, to_pivots binary"), "pivot-table")


def _sums(table: DataFrame, assigner: Assigner) -> dict[int, tuple[int, list[int]]]:
    """Number of vectors and sum of each component by cluster."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shape = assigner.centroids.shape
        counts, sums = np.zeros(shape[0], "i8"), np.zeros(shape, "i8")
        for batch in filter(len, batches):
            vectors, to_pivots = _unpacked(batch)
            cluster, _ = assigner.nearest(vectors, to_pivots)
            counts += np.bincount(cluster, minlength=shape[0])
            for number in np.unique(cluster):
                sums[number] += vectors[cluster == number].sum(axis=0)
        for number in np.flatnonzero(counts):
            yield pd.DataFrame({"cluster": [number], "sums": [np.append(counts[number], sums[number])]})

    # A task gives a row for each cluster; Spark adds them up.
    parts = table.select("vector", "to_pivots").mapInPandas(run, "cluster int, sums array<long>")
    wide = F.sum(F.col("part").cast("decimal(38,0)")).alias("total")
    totals = parts.select("cluster", F.posexplode("sums").alias("place", "part")).groupBy("cluster", "place").agg(wide)
    found: dict[int, dict[int, int]] = {}
    for row in totals.collect():
        found.setdefault(row.cluster, {})[row.place] = int(row.total)
    return {c: (t.pop(0), [t[i] for i in sorted(t)]) for c, t in found.items()}


def cluster(vectors: DataFrame, k: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS) -> DataFrame:
    """One row per vector of ``dimensions`` finite components: vec_id, cluster
    (a number from 0), distance (squared, in whole steps of 1 / ``SCALE``),
    cluster_inertia and inertia (its sums over the cluster and over all), and
    centroid_sha256, the hash of the final centroid.

    The first centroids are the ``k`` vectors whose ids have the smallest hashes
    (of vectors that share an id, the smaller one first; those without an id come
    last).  A cluster without vectors keeps its centroid.  Fewer than ``k``
    vectors make fewer clusters; repeated rows count each time; components beyond
    ``LARGEST`` / ``SCALE`` count as that.  Sums that exceed 64 bits are given as
    the largest 64-bit number.  An empty table gives no rows.
    """
    spark = vectors.sparkSession
    kept = vectors.select("vec_id", scaled(F.col("embedding"), dimensions).alias("v")).where("v is not null")
    order = F.sha2(F.concat(F.lit(f"{SEED}:"), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(order.asc_nulls_last(), "v").limit(max(k, PIVOT_CHOICE)).select("v").collect()
    if not first:
        return spark.createDataFrame([], _result_schema(vectors))
    starts = np.array([r.v for r in first], "i8").reshape(len(first), dimensions)
    pivots = spread_out(starts, PIVOTS)
    table = pivot_table(kept, pivots)

    now = Assigner(starts[:k], pivots)
    for _ in range(rounds):
        moved = now.centroids.copy()
        for number, (count, sums) in _sums(table, now).items():
            moved[number] = [total // count for total in sums]
        if (moved == now.centroids).all():
            break
        now = Assigner(moved, pivots)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in filter(len, batches):
            number, distance = now.nearest(*_unpacked(batch))
            yield pd.DataFrame({"vec_id": batch["vec_id"], "cluster": number, "distance": distance})

    key = vectors.schema["vec_id"].dataType.simpleString()
    placed = stored(table.mapInPandas(assign, f"vec_id {key}, cluster int, distance long"), "clusters")
    by_cluster = placed.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("s")).collect()
    most = (1 << 63) - 1
    total = min(int(sum(r.s for r in by_cluster)), most)
    names = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in now.centroids]
    facts = spark.createDataFrame(
        [(r.cluster, min(int(r.s), most), total, names[r.cluster]) for r in by_cluster],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    # ``facts`` has a row for each of the k clusters.
    return placed.join(F.broadcast(facts), "cluster").select(_COLUMNS)


_COLUMNS = ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]


def _result_schema(vectors: DataFrame) -> str:
    key = vectors.schema["vec_id"].dataType.simpleString()
    return f"vec_id {key}, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
