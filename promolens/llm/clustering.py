"""Centroid clustering of whole-number vectors, with a vantage-point tree over the centroids.

Every round builds the tree anew and broadcasts it; it holds `clusters` centroids and nothing
that grows with the data.  A vector looks up its nearest centroid best first: the tree node
with the smallest possible distance is opened next, until no node can hold a nearer or an
equally near centroid.  Distances are whole numbers, so ties are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.llm.frames import column, materialize
from promolens.llm.vectors import Block, read_blocks, usable, vector_blocks, whole_components

_FAR = np.iinfo(np.int64).max
_SLACK = 1e-9  # relative rounding error of distances taken from square roots, and more


class CentroidTree:
    """A vantage-point tree: every node is one centroid, its children hold those near to it and far from it."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids.astype(np.int64)
        self.centroid, self.children, self.ranges = [], [], []
        self._grow(np.arange(len(centroids)))
        self.centroid = np.array(self.centroid)
        self.children = np.array(self.children)
        self.ranges = np.array(self.ranges)

    def _grow(self, members: np.ndarray) -> int:
        """Add a node for `members` and return its number, or -1 if there are none."""
        if not len(members):
            return -1
        node, rest = len(self.centroid), members[1:]
        self.centroid.append(members[0])
        self.children.append([-1, -1])
        self.ranges.append([[0.0, 0.0], [0.0, 0.0]])
        apart = np.sqrt(((self.centroids[rest] - self.centroids[members[0]]) ** 2).sum(1).astype(float))
        order = np.argsort(apart, kind="stable")
        for side, part in enumerate(np.split(order, [len(order) // 2])):
            if len(part):
                self.ranges[node][side] = [apart[part[0]], apart[part[-1]]]
                self.children[node][side] = self._grow(rest[part])
        return node

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each vector (the smaller number of equally near ones) and its squared distance."""
        vectors = vectors.astype(np.int64)
        # The least distance that each waiting node allows for; infinite for those opened or not reached.
        waiting = np.full((len(vectors), len(self.centroid)), np.inf)
        waiting[:, 0] = 0
        best, cluster = np.full(len(vectors), _FAR), np.full(len(vectors), len(self.centroid))
        busy = np.arange(len(vectors))
        while len(busy):
            node = waiting[busy].argmin(1)
            least = waiting[busy, node]
            # A node at exactly the best distance stays: it may hold a smaller number.
            can_win = np.isfinite(least) & (least**2 * (1 - _SLACK) <= best[busy])
            busy, node, least = busy[can_win], node[can_win], least[can_win]
            waiting[busy, node] = np.inf
            centroid = self.centroid[node]
            distance = ((vectors[busy] - self.centroids[centroid]) ** 2).sum(1)
            wins = (distance < best[busy]) | ((distance == best[busy]) & (centroid < cluster[busy]))
            best[busy[wins]], cluster[busy[wins]] = distance[wins], centroid[wins]
            root = np.sqrt(distance.astype(float))
            for side in (0, 1):
                child, (low, high) = self.children[node, side], self.ranges[node, side].T
                there = np.flatnonzero(child >= 0)
                bound = np.maximum(np.maximum(low - root, root - high), least)
                waiting[busy[there], child[there]] = bound[there]
        return cluster, best


def cluster_vectors(
    rows: DataFrame, clusters: int = 16, rounds: int = 3, components: int = 64, scale: int = 64, seed: int = 1,
    key: str = "vec_id", vector: str = "embedding",
) -> DataFrame:
    """Each vector's `cluster` and squared `distance`: `key`, `cluster`, `distance`, `cluster_inertia`, `inertia`, `centroid`.

    Components count as floor(scale * x), held within +-2^23.  The first centroids are the `clusters`
    vectors with the smallest SHA-256 of "<seed>:<key>".  A round assigns every vector to its nearest
    centroid and moves each centroid that has vectors to the floor of their mean; vectors are assigned
    once more at the end.  Inertia is the distance summed over the cluster and over all rows.

    Rows without a key, and vectors that are null, hold null or infinite components or NaN, or don't
    have exactly `components` components are left out.  Repeated rows count each time.  With fewer
    vectors than `clusters` there are fewer clusters; an empty table gives an empty result.
    """
    named = rows.select(column(rows, key).alias("key"), column(rows, vector).alias("vector"))
    kept = named.where(F.col("key").isNotNull() & usable(F.col("vector"), components))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256)
    first = kept.orderBy(digest, "key", "vector").limit(clusters).select("vector").toArrow()
    blocks = materialize(vector_blocks(kept, scale))
    centroids = whole_components(first.column(0).combine_chunks(), scale).reshape(-1, components).astype(np.int64)
    for _ in range(rounds):
        centroids = _moved(blocks, centroids)
    return _described(blocks, centroids)


def _moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round.  Only sums by cluster and component reach the driver."""
    if not len(centroids):
        return centroids
    tree = blocks.sparkSession.sparkContext.broadcast(CentroidTree(centroids))
    sums = blocks.mapInArrow(lambda batches: _sums(batches, tree.value), "cluster int, n long, total array<long>")
    cells = sums.select("cluster", "n", F.posexplode("total").alias("component", "total"))
    moved = centroids.copy()
    for row in cells.groupBy("cluster", "component").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect():
        moved[row.cluster, row.component] = row.total // row.n
    tree.destroy()
    return moved


def _sums(batches: Iterator[pa.RecordBatch], tree: CentroidTree) -> Iterator[pa.RecordBatch]:
    n = np.zeros(len(tree.centroids), np.int64)
    total = np.zeros(tree.centroids.shape, np.int64)
    for block in _blocks(batches):
        cluster, _ = tree.nearest(block.values)
        order = np.argsort(cluster, kind="stable")
        found, starts = np.unique(cluster[order], return_index=True)
        total[found] += np.add.reduceat(block.values[order].astype(np.int64), starts)
        n += np.bincount(cluster, minlength=len(n))
    used = np.flatnonzero(n)
    yield pa.RecordBatch.from_arrays(
        [pa.array(used, pa.int32()), pa.array(n[used]), pa.array(list(total[used]), pa.list_(pa.int64()))], ["cluster", "n", "total"]
    )


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        yield from read_blocks(batch)


def _described(blocks: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Assign all vectors and add what is known of their clusters: a small table with a row for each."""
    tree = CentroidTree(centroids) if len(centroids) else None

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            cluster, distance = tree.nearest(block.values)
            yield pa.RecordBatch.from_arrays(
                [pa.array(block.keys), pa.array(cluster, pa.int32()), pa.array(distance)], ["key", "cluster", "distance"]
            )

    assigned = materialize(blocks.mapInArrow(assign, "key long, cluster int, distance long"))
    sums = {row.cluster: row.sum for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("sum")).collect()}
    known = [(i, sums[i], sum(sums.values()), centroids[i].tolist()) for i in sorted(sums)]
    of_cluster = blocks.sparkSession.createDataFrame(known, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(of_cluster), "cluster").select(
        "key", "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )
