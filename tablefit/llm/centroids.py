"""Exact k-means on whole numbers, with vectors stored as dictionaries of their parts.

Vectors are cut into blocks of neighbouring components. A chunk of vectors keeps
each distinct subvector of a block once, and a code per vector. In every round
the distances of the distinct subvectors to the centroids are computed once, and
a vector's distance is the sum over its codes. All numbers are integers, so the
result doesn't depend on how the table is split.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefit.session import cut_lineage

SCALE = 256
# Components are held to this size after scaling, which keeps squared distances within 64 bits.
LARGEST = 1 << 27
CHUNK, BLOCK = 16_384, 2

_CHUNKS = "ids array<bigint>, subvectors array<array<int>>, codes array<array<int>>"
_SUMS = "cluster int, n bigint, place int, total bigint"
_ASSIGNED = "id bigint, cluster int, distance bigint"


def _encoded(size: int):
    """Turn batches of (id, vector) into chunks of ids, distinct subvectors per block, and codes per block."""

    def chunk(ids: list[pa.Array], vectors: list[np.ndarray]) -> pa.RecordBatch:
        rows = np.concatenate(vectors)
        subvectors, codes = [], []
        for at in range(0, size, BLOCK):
            part = np.ascontiguousarray(rows[:, at : at + BLOCK])
            keys = part.view([("", part.dtype)] * part.shape[1]).ravel()
            _, first, code = np.unique(keys, return_index=True, return_inverse=True)
            subvectors.append(part[first].ravel())
            codes.append(code.ravel().astype(np.int32))
        lists = pa.list_(pa.list_(pa.int32()))
        columns = [pa.array([pa.concat_arrays(ids).to_pylist()], pa.list_(pa.int64())), pa.array([subvectors], lists), pa.array([codes], lists)]
        return pa.RecordBatch.from_arrays(columns, ["ids", "subvectors", "codes"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors, held = [], [], 0
        for batch in batches:
            scaled = np.floor(SCALE * batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(float))
            ids.append(batch.column(0))
            vectors.append(np.clip(scaled, -LARGEST, LARGEST).astype(np.int32).reshape(-1, size))
            held += batch.num_rows
            if held >= CHUNK:
                yield chunk(ids, vectors)
                ids, vectors, held = [], [], 0
        if held:
            yield chunk(ids, vectors)

    return encode


def _nearest(subvectors: list[np.ndarray], codes: list[np.ndarray], centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of every vector of a chunk (the first of equally near ones) and its squared distance."""
    total = np.zeros((len(codes[0]), len(centroids)), np.int64)
    for block, (parts, code) in enumerate(zip(subvectors, codes)):
        target = centroids[:, block * BLOCK : (block + 1) * BLOCK]
        apart = np.zeros((len(parts), len(centroids)), np.int64)
        for k in range(target.shape[1]):
            apart += (parts[:, k, None] - target[None, :, k]) ** 2
        total += apart[code]
    cluster = total.argmin(axis=1)
    return cluster, total[np.arange(len(total)), cluster]


def _chunks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.Array, list[np.ndarray], list[np.ndarray]]]:
    widths = [min(BLOCK, size - at) for at in range(0, size, BLOCK)]
    for batch in batches:
        for row in range(batch.num_rows):
            ids, subvectors, codes = (batch.column(i)[row].values for i in range(3))
            parts = [subvectors[b].values.to_numpy().astype(np.int64).reshape(-1, width) for b, width in enumerate(widths)]
            yield ids, parts, [codes[b].values.to_numpy() for b in range(len(widths))]


def _cluster_sums(centroids: np.ndarray):
    """Each chunk's vectors per cluster: how many, and the sum of every component."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = centroids.shape[1]
        for _, parts, codes in _chunks(batches, size):
            cluster, _ = _nearest(parts, codes, centroids)
            order = np.argsort(cluster, kind="stable")
            found, first = np.unique(cluster[order], return_index=True)
            totals = np.concatenate([np.add.reduceat(p[c[order]], first, axis=0) for p, c in zip(parts, codes)], axis=1)
            counts = np.diff(np.append(first, len(cluster)))
            columns = [np.repeat(found, size).astype(np.int32), np.repeat(counts, size), np.tile(np.arange(size, dtype=np.int32), len(found)), totals.ravel()]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["cluster", "n", "place", "total"])

    return sums


def _assignments(centroids: np.ndarray):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, parts, codes in _chunks(batches, centroids.shape[1]):
            cluster, distance = _nearest(parts, codes, centroids)
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"])

    return assign


@dataclass
class Clustering:
    """``assigned`` has a row (id, cluster, distance) per vector; ``centroids`` a row of whole numbers per cluster."""

    assigned: DataFrame
    centroids: np.ndarray

    def digests(self) -> list[str]:
        """The SHA-256 of each centroid's components, written in decimal and joined by commas."""
        return [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in self.centroids.tolist()]


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, size: int = 64, seed: str = "2") -> Clustering:
    """Cluster ``vectors`` (id, vector; more columns are ignored) around ``clusters`` centroids.

    Only vectors of exactly ``size`` finite components count. A component x
    becomes floor(256 * x), held to 2**27 on either side. The first centroids
    are the vectors with the smallest SHA-256 of ``seed``, a colon and the id
    (without an id: last); every round assigns all vectors to the nearest
    centroid, the first of equally near ones, and moves each centroid to the
    rounded-down mean. Repeated rows count each. Fewer vectors than
    ``clusters`` give as many centroids; an empty table gives no rows.
    """
    number = F.transform("vector", lambda x: x.cast("double"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.select("id", number.alias("vector")).where((F.size("vector") == size) & finite)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = kept.orderBy(order.asc_nulls_last(), "vector").limit(clusters).collect()
    scaled = np.floor(SCALE * np.array([r["vector"] for r in first], float).reshape(-1, size))
    centroids = np.clip(scaled, -LARGEST, LARGEST).astype(np.int64)
    if not first:
        return Clustering(kept.selectExpr("id", "0 AS cluster", "0L AS distance"), centroids)
    chunks = cut_lineage(kept.mapInArrow(_encoded(size), _CHUNKS))
    for _ in range(rounds):
        sums = chunks.mapInArrow(_cluster_sums(centroids), _SUMS).groupBy("cluster", "place")
        for row in sums.agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():  # a number per centroid and component
            centroids[row["cluster"], row["place"]] = int(row["total"]) // row["n"]
    return Clustering(cut_lineage(chunks.mapInArrow(_assignments(centroids), _ASSIGNED)), centroids)
