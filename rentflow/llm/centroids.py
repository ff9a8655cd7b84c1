"""Centroid clustering, each vector assigned by the threshold algorithm.

For every dimension the centroids are kept in a list sorted by their value.
From a vector's own value each list is walked outward, nearest centroid first.
A centroid met for the first time gets its exact distance.  No centroid that
is still unmet can be nearer than the sum of the lists' frontier distances, so
a vector is done as soon as that sum is greater than its best exact distance.

All arithmetic is on integers, so the result doesn't depend on how the rows
are spread.  A round sends one sum for each cluster and dimension to the
driver, never a vector.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentflow.llm.texts import map_batches
from rentflow.session import materialize

#: Scaled components beyond this count as this, so that squared distances fit a long.
LARGEST = 1 << 25
#: So many vectors are walked at once.
TOGETHER = 2048


class SortedLists:
    """The centroids' values in each dimension, in ascending order."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.order = np.argsort(centroids, axis=0, kind="stable").T
        self.values = np.take_along_axis(centroids.T, self.order, 1)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each vector the nearest centroid, ties to the smaller number, and its squared distance."""
        k, width = self.centroids.shape
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        owner = np.full(len(vectors), k)
        met = np.zeros((len(vectors), k), bool)
        right = np.stack([np.searchsorted(v, x) for v, x in zip(self.values, vectors.T)], 1)
        left = right - 1
        live = np.arange(len(vectors))
        dims = np.arange(width)
        for _ in range(k):
            here, low, high = vectors[live], left[live], right[live]
            below = np.where(low >= 0, here - self.values[dims, np.maximum(low, 0)], 4 * LARGEST)
            above = np.where(high < k, self.values[dims, np.minimum(high, k - 1)] - here, 4 * LARGEST)
            down = below <= above
            found = self.order[dims, np.where(down, np.maximum(low, 0), np.minimum(high, k - 1))]
            left[live], right[live] = low - down, high + ~down
            fresh = np.zeros((len(live), k), bool)
            fresh[np.arange(len(live))[:, None], found] = True
            fresh &= ~met[live]
            met[live] |= fresh
            for c in np.flatnonzero(fresh.any(0)):
                rows = live[fresh[:, c]]
                distance = ((vectors[rows] - self.centroids[c]) ** 2).sum(1)
                better = (distance < best[rows]) | ((distance == best[rows]) & (c < owner[rows]))
                best[rows[better]], owner[rows[better]] = distance[better], c
            frontier = (np.minimum(below, above) ** 2).sum(1)
            live = live[frontier <= best[live]]
            if not len(live):
                break
        return owner, best


def _assign(lists: SortedLists, codes: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    vectors = np.frombuffer(b"".join(codes), np.int32).astype(np.int64).reshape(len(codes), -1)
    parts = [lists.nearest(vectors[k:k + TOGETHER]) for k in range(0, len(vectors), TOGETHER)]
    return vectors, np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])


def scaled_vectors(vectors: DataFrame, scale: int, width: int) -> DataFrame:
    """``(vec_id, codes)``: the vectors of ``width`` finite components, each as ``floor(scale * x)`` in 32 bits."""
    def start():
        def work(ids, values):
            kept, codes = [], []
            for i, v in zip(ids, values):
                if v is None or len(v) != width or None in v or not np.isfinite(v).all():
                    continue
                kept.append(i)
                with np.errstate(over="ignore"):
                    codes.append(np.clip(np.floor(np.array(v, np.float64) * scale), -LARGEST, LARGEST).astype(np.int32).tobytes())
            return kept, codes
        return work

    rows = vectors.where("vec_id is not null").select(F.col("vec_id").cast("long"), "embedding")
    return map_batches(rows, start, "vec_id long, codes binary")


def _moved(codes: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: the floor of each cluster's mean; empty clusters stay where they are."""
    def start():
        lists = SortedLists(centroids)

        def work(values):
            if not values:
                return [[] for _ in range(3)]
            vectors, owner, _ = _assign(lists, values)
            used = np.unique(owner)
            return used, [int((owner == c).sum()) for c in used], [vectors[owner == c].sum(0).tolist() for c in used]
        return work

    parts = map_batches(codes.select("codes"), start, "cluster int, n long, sums array<long>")
    sums = parts.select("cluster", "n", F.posexplode("sums").alias("dim", "part")).groupBy("cluster", "dim").agg(
        F.sum("n").alias("n"), F.sum(F.col("part").cast("decimal(38,0)")).alias("total"))
    moved = centroids.copy()
    for r in sums.collect():  # one row for each cluster and dimension
        moved[r["cluster"], r["dim"]] = int(r["total"]) // r["n"]
    return moved


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, scale: int = 64, width: int = 64, seed: int = 1) -> DataFrame:
    """``(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256)`` for every usable vector.

    ``vectors`` has the columns ``vec_id`` and ``embedding``; others are
    ignored.  Vectors that are null, have another length than ``width`` or hold
    null or non-finite components are left out, as are rows without a vec_id.
    The first centroids are the ``k`` vectors whose seeded id digest is
    smallest; with fewer vectors there are fewer clusters.  Repeated rows count
    each.  Ties go to the smaller cluster number.  An empty table gives an
    empty result.
    """
    codes = materialize(scaled_vectors(vectors, scale, width))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = codes.orderBy(digest, "codes").limit(k).collect()
    centroids = np.array([np.frombuffer(r["codes"], np.int32) for r in first], np.int64).reshape(-1, width)
    for _ in range(rounds if first else 0):
        centroids = _moved(codes, centroids)

    def start():
        lists = SortedLists(centroids)
        return lambda ids, values: (ids, *_assign(lists, values)[1:]) if ids else [[] for _ in range(3)]

    found = materialize(map_batches(codes, start, "vec_id long, cluster int, distance long"))
    spread = dict(found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect())  # one row for each cluster
    most = 2**63 - 1
    rows = [(c, min(int(spread[c]), most), min(int(sum(spread.values())), most), sha256(",".join(map(str, v)).encode()).hexdigest())
            for c, v in enumerate(centroids.tolist()) if c in spread]
    clusters = found.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
