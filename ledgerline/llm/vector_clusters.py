"""Cluster vectors around centroids, with exact integer arithmetic.

Vectors are sorted along a Hilbert curve, so that neighbours on the curve are
neighbours in space, and stored in blocks with the box that each block fills.  Bounds on
the distances within a box rule out far centroids for the whole block; its vectors are
compared with the others exactly.  The narrower the clusters, the fewer are left.

Every round reads the blocks once and sends the driver one sum per centroid and axis.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.scratch import Scratch

AXES = 64
#: Components are rounded down to this part of one.
STEPS = 256
CENTROIDS = 40
ROUNDS = 5
SEED = 2

#: Vectors in a block, and the bits of each axis that order them.
BLOCK = 64
BITS = 4
#: Components up to this size have squared distances that fit in 64 bits.
LARGEST = 1 << 26


def kept_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and the integer components of vectors with ``AXES`` finite components."""
    x = F.col("embedding")
    finite = F.forall(x, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    return vectors.where((F.size(x) == AXES) & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform(x, lambda c: F.floor(F.lit(float(STEPS)) * c.cast("double"))).alias("vector"),
    )


def first_centroids(vectors: DataFrame, number: int, seed: int) -> np.ndarray:
    """The ``number`` vectors whose ids have the smallest digests, a choice that
    neither order nor partitioning changes."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(digest.asc_nulls_last(), "vector").limit(number).select("vector").collect()
    return np.array([r.vector for r in rows], np.int64).reshape(len(rows), AXES)


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place on a Hilbert curve of each row of ``cells`` (coordinates below
    ``2**bits``), as bytes that sort in its order."""
    x = cells.T.astype(np.uint8)
    axes = len(x)
    for bit in range(bits - 1, 0, -1):
        low = np.uint8((1 << bit) - 1)
        for i in range(axes):
            inside = (x[i] >> bit) & 1 == 1
            swap = np.where(inside, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(inside, low, swap)
            x[i] ^= swap
    for i in range(1, axes):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> bit) & 1 == 1, np.uint8((1 << bit) - 1), np.uint8(0))
    x ^= flip
    planes = [(x >> bit) & 1 for bit in range(bits - 1, -1, -1)]
    return np.packbits(np.concatenate(planes).T.astype(bool), axis=1)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), AXES)


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number, sums and sums of squares by axis, one row per axis."""
    sums = np.zeros((3, AXES))
    for batch in batches:
        x = _matrix(batch.column("vector")).astype(float)
        sums += [np.full(AXES, len(x)), x.sum(axis=0), (x * x).sum(axis=0)]
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(AXES)), *map(pa.array, sums)], ["axis", "n", "total", "squares"])


def _place(mean: np.ndarray, spread: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each vector as bytes, with its place on the curve."""
        for batch in batches:
            x = _matrix(batch.column("vector"))
            if len(x) and np.abs(x).max() > LARGEST:
                raise ValueError(f"a component is beyond {LARGEST // STEPS} and has no exact distance")
            cells = np.clip((x - mean) / spread * (1 << BITS - 2) + (1 << BITS - 1), 0, (1 << BITS) - 1)
            keys = hilbert_keys(cells, BITS)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id"),
                    pa.array([k.tobytes() for k in keys], pa.binary()),
                    pa.array([v.tobytes() for v in x.astype(np.int32)], pa.binary()),
                ],
                ["vec_id", "place", "vector"],
            )

    return place


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbours together, with the lowest and highest value of each axis."""
    for batch in batches:
        ids = batch.column("vec_id").to_pylist()
        x = np.frombuffer(b"".join(batch.column("vector").to_pylist()), np.int32).reshape(-1, AXES)
        parts = [slice(at, at + BLOCK) for at in range(0, len(x), BLOCK)]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([ids[p] for p in parts], pa.list_(pa.int64())),
                pa.array([x[p].tobytes() for p in parts], pa.binary()),
                pa.array([x[p].min(axis=0).tobytes() for p in parts], pa.binary()),
                pa.array([x[p].max(axis=0).tobytes() for p in parts], pa.binary()),
            ],
            ["ids", "vectors", "low", "high"],
        )


def distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer vectors."""
    return np.stack([((x - c) ** 2).sum(axis=1) for c in centroids], axis=1)


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that can be nearest to a vector in the box.

    How much farther a centroid is than the one at the middle of the box changes evenly
    along every axis, so it is least in a corner; if it is farther even there, it is
    nearest to none.
    """
    middle = centroids[np.argmin(((2 * centroids - low - high) ** 2).sum(axis=1))]
    apart = centroids - middle
    farther = (centroids**2).sum(axis=1) - (middle**2).sum() - 2 * np.maximum(low * apart, high * apart).sum(axis=1)
    return np.flatnonzero(farther <= 0)


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple[list, np.ndarray, np.ndarray, np.ndarray]]:
    """Per block: ids, vectors, nearest centroids (the smaller number in a tie) and distances."""
    for batch in batches:
        columns = (batch.column(c).to_pylist() for c in ("ids", "vectors", "low", "high"))
        for ids, *arrays in zip(*columns, strict=True):
            vectors, low, high = (np.frombuffer(a, np.int32).astype(np.int64).reshape(-1, AXES) for a in arrays)
            near = candidates(low[0], high[0], centroids)
            d = distances(vectors, centroids[near])
            best = d.argmin(axis=1)
            yield ids, vectors, near[best], d[np.arange(len(d)), best]


def next_centroids(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid moved to the mean of its vectors, rounded down; one without
    vectors stays."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(centroids), AXES + 1), np.int64)
        for _, vectors, nearest, _ in _assigned(batches, centroids):
            np.add.at(totals[:, :AXES], nearest, vectors)
            totals[:, AXES] += np.bincount(nearest, minlength=len(centroids))
        cluster, axis = np.divmod(np.arange(totals.size), AXES + 1)
        yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(axis), pa.array(totals.ravel())], ["cluster", "axis", "total"])

    found = np.zeros((len(centroids), AXES + 1), np.int64)
    rows = blocks.mapInArrow(sums, "cluster long, axis long, total long").groupBy("cluster", "axis").agg(F.sum("total").alias("total"))
    for r in rows.collect():
        found[r.cluster, r.axis] = r.total
    number = found[:, AXES:]
    return np.where(number > 0, found[:, :AXES] // np.maximum(number, 1), centroids)


def cluster_vectors(
    vectors: DataFrame, number: int = CENTROIDS, rounds: int = ROUNDS, seed: int = SEED
) -> tuple[DataFrame, np.ndarray]:
    """Lloyd's clustering: ``vec_id, cluster, distance`` of every kept vector, and the
    centroids that they were assigned to.

    Reads ``vec_id`` and ``embedding``; other columns are ignored.  Vectors with another
    number of components than ``AXES``, or with a null or non-finite one, are left out.
    Rows that repeat an id or a vector count each.  ``distance`` is squared; of equally
    near centroids the smaller number wins.  With fewer vectors than ``number`` each
    is a centroid, and without any the result is empty.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "clusters")
    kept = scratch.store(kept_vectors(vectors), "kept")
    centroids = first_centroids(kept, number, seed)
    moments = kept.mapInArrow(_moments, "axis long, n double, total double, squares double")
    by_axis = moments.groupBy("axis").agg(F.sum("n"), F.sum("total"), F.sum("squares")).orderBy("axis").collect()
    n, total, squares = np.array([r[1:] for r in by_axis]).reshape(-1, 3).T
    mean = total / np.maximum(n, 1)
    spread = np.sqrt(np.maximum(squares / np.maximum(n, 1) - mean**2, 1))

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = kept.mapInArrow(_place(mean, spread), "vec_id long, place binary, vector binary")
    # the id splits a place that very many equal vectors share
    ordered = placed.repartitionByRange(tasks, "place", "vec_id").sortWithinPartitions("place", "vec_id")
    blocks = scratch.store(ordered.mapInArrow(_blocks, "ids array<long>, vectors binary, low binary, high binary"), "blocks")
    scratch.drop("kept")

    for _ in range(rounds if len(centroids) else 0):
        centroids = next_centroids(blocks, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, nearest, distance in _assigned(batches, centroids):
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(nearest.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"]
            )

    assigned = scratch.store(blocks.mapInArrow(assign, "vec_id long, cluster int, distance long"), "assigned")
    scratch.drop("blocks")
    return assigned, centroids


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The embeddings of a folder with their clusters, each cluster's and the total
    inertia, and a digest of the centroid."""
    assigned, centroids = cluster_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    inertia = {r.cluster: r.total for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    of_cluster = [
        (i, inertia.get(i, 0), sum(inertia.values()), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
        for i, c in enumerate(centroids.tolist())
    ]
    about = spark.createDataFrame(of_cluster, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
