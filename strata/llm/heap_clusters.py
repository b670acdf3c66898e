"""Centroid clustering that only looks again at vectors whose cluster may have changed.

A vector stays in its cluster as long as the centroids have moved less than
the gap between its nearest and its second-nearest one.  Each cluster keeps
its vectors in a heap by that gap.  Movements are added up once per cluster
instead of being taken off every gap: a vector enters with its gap plus the
cluster's drift so far, and expires when the drift has reached that sum.
Expired vectors are popped and compared with all centroids exactly.

The vectors lie in blocks, each with its own heaps.  A round reads all blocks
and stores them with their new state; only sums per cluster leave the tasks,
and only of vectors that changed clusters.
"""

from __future__ import annotations

import hashlib
import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.staging import discard, staged

SCALE = 256
SLACK = 1e-3  # far above the rounding errors of the gaps, so that no tie is overlooked


@dataclass
class Centroids:
    """Centres in whole numbers, and how far they have moved."""

    at: np.ndarray  # one row per cluster
    drift: np.ndarray  # per cluster, its own movements plus the largest ones among the others
    sums: np.ndarray  # of each cluster's vectors, and their number in the last column

    @classmethod
    def start(cls, at: np.ndarray) -> Centroids:
        return cls(at, np.zeros(len(at)), np.zeros((len(at), at.shape[1] + 1), np.int64))

    def moved(self, change: np.ndarray) -> Centroids:
        """The centroids after vectors changed clusters; an empty cluster stays where it was."""
        sums = self.sums + change
        at = np.where(sums[:, -1:] > 0, sums[:, :-1] // np.maximum(sums[:, -1:], 1), self.at)
        steps = np.sqrt(((at - self.at).astype(np.float64) ** 2).sum(1))
        others = np.array([np.delete(steps, i).max(initial=0.0) for i in range(len(steps))])
        return Centroids(at, self.drift + steps + others, sums)

    def squares(self, vectors: np.ndarray) -> np.ndarray:
        """Exact squared distances of vectors (rows) to all centres."""
        return (vectors ** 2).sum(1)[:, None] - 2 * (vectors @ self.at.T) + (self.at ** 2).sum(1)


class Block:
    """Some vectors, their clusters and the heaps of (sum at which it expires, vector)."""

    def __init__(self, vectors: np.ndarray, cluster: np.ndarray, heaps: list[list[tuple[float, int]]]):
        self.vectors, self.cluster, self.heaps = vectors, cluster, heaps

    @classmethod
    def load(cls, row: dict, dim: int) -> Block:
        cluster = np.frombuffer(row["cluster"], np.int32).copy()
        width = len(row["vectors"]) // (len(cluster) * dim)
        ends, keys, members = np.frombuffer(row["ends"], np.int32), np.frombuffer(row["keys"], np.float64), np.frombuffer(row["members"], np.int32)
        entries = list(zip(keys.tolist(), members.tolist()))
        return cls(np.frombuffer(row["vectors"], f"i{width}").reshape(-1, dim), cluster,
                   [entries[a:b] for a, b in zip([0, *ends[:-1]], ends)])

    def store(self) -> list[bytes]:
        """The columns vectors, cluster, ends, keys and members, the numbers no wider than they have to be."""
        most = int(np.abs(self.vectors).max(initial=0))
        width = next(w for w in (2, 4, 8) if most < 1 << (8 * w - 1))
        entries = [entry for heap in self.heaps for entry in heap]
        return [self.vectors.astype(f"i{width}").tobytes(), self.cluster.tobytes(), np.cumsum([len(h) for h in self.heaps], dtype=np.int32).tobytes(),
                np.array([k for k, _ in entries], np.float64).tobytes(), np.array([i for _, i in entries], np.int32).tobytes()]

    def expired(self, drift: np.ndarray) -> np.ndarray:
        found = []
        for heap, moved in zip(self.heaps, drift.tolist()):
            while heap and heap[0][0] <= moved + SLACK:
                found.append(heapq.heappop(heap)[1])
        return np.array(found, np.int64)

    def assign(self, rows: np.ndarray, centroids: Centroids) -> np.ndarray:
        """Move vectors to their nearest centres; what that changes in the clusters' sums."""
        change = np.zeros_like(centroids.sums)
        if not len(rows):
            return change
        vectors = self.vectors[rows].astype(np.int64)
        squares = centroids.squares(vectors)
        nearest, before = squares.argmin(1).astype(np.int32), self.cluster[rows]
        roots = np.sqrt(np.partition(squares, 1, 1)[:, :2]) if squares.shape[1] > 1 else np.array([[0.0, math.inf]] * len(rows))
        keys = roots[:, 1] - roots[:, 0] + centroids.drift[nearest]
        for key, row, cluster in zip(keys.tolist(), rows.tolist(), nearest.tolist()):
            heapq.heappush(self.heaps[cluster], (key, row))
        counted = np.column_stack([vectors, np.ones(len(rows), np.int64)])
        for cluster in range(len(change)):
            change[cluster] = counted[(nearest == cluster) & (before != cluster)].sum(0) - counted[(before == cluster) & (nearest != cluster)].sum(0)
        self.cluster[rows] = nearest
        return change


def whole_vectors(table: DataFrame, dim: int) -> DataFrame:
    """(vec_id, vector) of the rows with ``dim`` finite components, scaled and rounded down to whole numbers."""
    finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))
    return table.where((F.size("embedding") == dim) & finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("vector"))


def first_centres(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors with the smallest digests of seed and id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    return np.array([r["vector"] for r in vectors.orderBy(F.asc_nulls_last(digest), "vector").limit(clusters).collect()], np.int64)


def _columns(vectors: DataFrame) -> str:
    kind = vectors.schema["vec_id"].dataType.simpleString()
    return f"vec_id array<{kind}>, vectors binary, cluster binary, ends binary, keys binary, members binary, change array<long>"


def _round(source: DataFrame, columns: str, centroids: Centroids, first: bool) -> tuple[DataFrame, Centroids]:
    """Assign vectors, store the blocks, and move the centroids."""
    shared = source.sparkSession.sparkContext.broadcast(centroids)  # as large as the number of clusters
    dim = centroids.at.shape[1]

    def blocks(batch: pa.RecordBatch) -> Iterator[tuple[pa.ListArray, Block]]:
        if first and len(batch):
            ids = pa.ListArray.from_arrays(pa.array([0, len(batch)], pa.int32()), batch["vec_id"])
            yield ids, Block(batch["vector"].flatten().to_numpy().reshape(-1, dim), np.full(len(batch), -1, np.int32), [[] for _ in centroids.at])
        elif not first:
            for i in range(len(batch)):
                part = batch.slice(i, 1)
                yield part["vec_id"], Block.load(part.drop_columns(["vec_id"]).to_pylist()[0], dim)

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = shared.value
        change, ids = np.zeros_like(now.sums), None
        names = ["vec_id", "vectors", "cluster", "ends", "keys", "members", "change"]
        for batch in batches:
            for ids, block in blocks(batch):
                change += block.assign(np.arange(len(block.cluster)) if first else block.expired(now.drift), now)
                yield pa.RecordBatch.from_arrays([ids, *(pa.array([x], pa.binary()) for x in block.store()), pa.nulls(1, pa.list_(pa.int64()))], names)
        if ids is not None:
            yield pa.RecordBatch.from_arrays([pa.nulls(1, ids.type), *[pa.nulls(1, pa.binary())] * 5, pa.array([change.ravel()], pa.list_(pa.int64()))], names)

    table = staged(source.mapInArrow(update, columns), "vector-blocks")
    change = np.zeros(centroids.sums.size, np.int64)
    for row in table.where("change is not null").select(F.posexplode("change").alias("at", "n")).groupBy("at").agg(F.sum("n").alias("n")).collect():
        change[row["at"]] = row["n"]
    return table, centroids.moved(change.reshape(centroids.sums.shape))


def _members(blocks: DataFrame, kind: str, centroids: Centroids) -> DataFrame:
    """(vec_id, cluster, distance) of every vector under the final centroids."""
    shared = blocks.sparkSession.sparkContext.broadcast(centroids)
    dim = centroids.at.shape[1]

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = shared.value
        for batch in batches:
            for i in range(len(batch)):
                part = batch.slice(i, 1)
                block = Block.load(part.drop_columns(["vec_id"]).to_pylist()[0], dim)
                block.assign(block.expired(now.drift), now)
                apart = ((block.vectors.astype(np.int64) - now.at[block.cluster]) ** 2).sum(1)
                yield pa.RecordBatch.from_arrays([part["vec_id"].flatten(), pa.array(block.cluster), pa.array(apart)], ["vec_id", "cluster", "distance"])

    stored = blocks.where("vectors is not null").select("vec_id", "vectors", "cluster", "ends", "keys", "members")
    return stored.mapInArrow(finish, f"vec_id {kind}, cluster int, distance long")


def cluster_vectors(table: DataFrame, clusters: int, rounds: int, dim: int, seed: int = 0) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256) of every usable vector.

    Components are counted in whole 256ths, so all distances, sums and ties
    are exact and the result does not depend on how the rows are laid out.
    Equally near centroids: the smaller number wins.  ``distance`` is squared
    and has to fit 64 bits, which it does for components up to a million.

    Vectors that are null, have another length, or a null or non-finite
    component are left out.  Repeated rows and null ids are vectors of their
    own.  With fewer vectors than ``clusters`` each starts a cluster; an empty
    table gives an empty result.
    """
    spark = table.sparkSession
    vectors = whole_vectors(table, dim)
    kind = vectors.schema["vec_id"].dataType.simpleString()
    centres = first_centres(vectors, clusters, seed)
    if not len(centres):
        return spark.createDataFrame([], f"vec_id {kind}, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    blocks, centroids = _round(vectors, _columns(vectors), Centroids.start(centres), True)
    for _ in range(rounds - 1):
        before = blocks
        blocks, centroids = _round(before.where("vectors is not null"), _columns(vectors), centroids, False)
        discard(before)
    members = staged(_members(blocks, kind, centroids), "cluster-members")
    discard(blocks)
    inertia = {r["cluster"]: r["n"] for r in members.groupBy("cluster").agg(F.sum("distance").alias("n")).collect()}
    rows = [(c, n, sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids.at[c].tolist())).encode()).hexdigest()) for c, n in inertia.items()]
    of_clusters = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return members.join(F.broadcast(of_clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
