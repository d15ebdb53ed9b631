"""Exact k-means on integer vectors, with blocks along a space-filling curve.

Vectors are put in the order of a Hilbert curve through the dimensions that vary most and cut
into blocks of neighbours.  Each block keeps the smallest and largest value of every dimension.
The distance from a centroid to that box bounds the distance to each vector inside, from below and
from above, so most centroids are ruled out for a whole block at once.  The rest are
compared with every vector of the block, exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.staging import read_table, stage

BLOCK = 1024  # vectors in a block
CURVE_DIMENSIONS = 8
CURVE_BITS = 7  # per dimension; together they fit in a 64-bit position
LARGEST = 1 << 24  # distances between smaller components are exact in 64-bit integers


def hilbert_positions(points: np.ndarray, bits: int) -> np.ndarray:
    """Places on a Hilbert curve of points with unsigned coordinates of ``bits`` bits.

    The coordinates are turned into those of the curve's own frame, from the highest bit to
    the lowest, and their bits are then interleaved (J. Skilling's transform).
    """
    x = points.astype(np.int64).T.copy()
    q = 1 << (bits - 1)
    while q > 1:
        low = q - 1
        for i in range(len(x)):
            turned = (x[i] & q) > 0
            swap = np.where(turned, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(turned, low, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip, q = np.zeros(x.shape[1], np.int64), 1 << (bits - 1)
    while q > 1:
        flip ^= np.where((x[-1] & q) > 0, q - 1, 0)
        q >>= 1
    x ^= flip
    place = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for row in x:
            place = (place << 1) | ((row >> bit) & 1)
    return place


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Centroids that can be the nearest one, or tie with it, for some vector in the box."""
    outside = np.maximum(0, np.maximum(low - centroids, centroids - high))
    farthest = np.maximum(np.abs(low - centroids), np.abs(high - centroids))
    least, most = (outside**2).sum(axis=1), (farthest**2).sum(axis=1)
    return np.flatnonzero(least <= most.min())


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every vector its nearest centroid (the first of equals) and the squared distance."""
    if max(np.abs(vectors).max(), np.abs(centroids).max()) < 1 << 20 and vectors.shape[1] <= 1 << 10:
        a, b = vectors.astype(float), centroids.astype(float)  # all sums stay below 2**53, so they are exact
        squares = (a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)
        distances = squares.astype(np.int64)
    else:
        distances = np.stack([((vectors - c) ** 2).sum(axis=1) for c in centroids], axis=1)
    best = distances.argmin(axis=1)
    return best, distances[np.arange(len(best)), best]


def _matrix(data: bytes, size: int) -> np.ndarray:
    return np.frombuffer(data, "<i4").reshape(-1, size).astype(np.int64)


def _blocks(vectors: DataFrame, size: int) -> DataFrame:
    """Vectors in curve order, ``BLOCK`` to a row: ``ids``, ``vectors``, ``low`` and ``high`` as packed numbers."""
    part = [F.element_at("v", i + 1) for i in range(size)]
    stats = vectors.agg(*[f(c.cast("double")).alias(f"{n}{i}") for i, c in enumerate(part) for n, f in (("v", F.var_pop), ("a", F.min), ("b", F.max))]).first()
    widest = sorted(range(size), key=lambda i: (-(stats[f"v{i}"] or 0), i))[:CURVE_DIMENSIONS]
    least = np.array([stats[f"a{i}"] or 0 for i in widest])
    span = max([(stats[f"b{i}"] or 0) - (stats[f"a{i}"] or 0) for i in widest] + [1])
    cells = (1 << CURVE_BITS) - 1

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
                grid = ((x[:, widest] - least) * cells / span).astype(np.int64)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(hilbert_positions(grid, CURVE_BITS))], names=["id", "v", "place"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, rows = [], []

        def block() -> pa.RecordBatch:
            joined = np.concatenate(rows)
            out = [np.concatenate(ids).astype("<i8"), joined, joined.min(axis=0), joined.max(axis=0)]
            ids.clear()
            rows.clear()
            return pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in out], names=["ids", "vectors", "low", "high"])

        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            x = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype("<i4").reshape(-1, size)
            at = 0
            while at < len(x):
                end = at + BLOCK - sum(map(len, rows))
                ids.append(keys[at:end])
                rows.append(x[at:end])
                at = end
                if sum(map(len, rows)) == BLOCK:
                    yield block()
        if rows:
            yield block()

    placed = stage(vectors.mapInArrow(place, "id long, v array<int>, place long"), "curve-places")
    order = ["place", F.xxhash64("id"), "id"]  # equal vectors spread over all tasks
    return stage(placed.repartitionByRange(*order).sortWithinPartitions(*order).select("id", "v").mapInArrow(
        pack, "ids binary, vectors binary, low binary, high binary"), "curve-blocks")


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per block: ids, vectors, the number of each vector's centroid and the squared distance to it."""
    size = centroids.shape[1]
    for batch in batches:
        for ids, data, low, high in zip(*[c.to_pylist() for c in batch.columns]):
            x = _matrix(data, size)
            near = candidates(_matrix(low, size), _matrix(high, size), centroids)
            best, distance = nearest(x, centroids[near])
            yield np.frombuffer(ids, "<i8"), x, near[best], distance


def _moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: the floor of the mean of their vectors; those without any stay."""
    size = centroids.shape[1]

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
        for _, x, best, _ in _assigned(batches, centroids):
            counts += np.bincount(best, minlength=len(centroids))
            for c in np.unique(best):
                sums[c] += x[best == c].sum(axis=0)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used]), pa.array(sums[used].tolist(), pa.list_(pa.int64()))], names=["cluster", "n", "sums"])

    parts = blocks.mapInArrow(total, "cluster long, n long, sums array<long>")
    exact = lambda c: F.sum(c.cast("decimal(20,0)"))
    found = parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*[exact(F.element_at("sums", i + 1)) for i in range(size)]).alias("sums")).collect()
    after = centroids.copy()
    for row in found:  # one row per centroid
        after[row["cluster"]] = [int(s) // row["n"] for s in row["sums"]]
    return after


def cluster_vectors(vectors: DataFrame, clusters: int, rounds: int, seed: int = 0) -> DataFrame:
    """K-means on ``vectors`` (``id``, ``v`` array of int, all of one length): one row per vector.

    The centroids start as the vectors whose ``<seed>:<id>`` has the smallest SHA-256, in that order.  Each round
    assigns every vector to its nearest centroid, ties to the smaller number, and moves each
    centroid to the floor of its vectors' mean.  Then vectors are assigned once more.  With fewer
    vectors than ``clusters``, each is a centroid.  Repeated rows count each time; no rows give no rows.

    Columns: ``id``, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and ``inertia`` (distances
    summed over the cluster and over all vectors), ``centroid_sha256``, a digest of the final centroid.
    """
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = vectors.orderBy(draw, "id", "v").limit(clusters).collect()
    spark = vectors.sparkSession
    columns = "id long, cluster int, distance long"
    if not first:
        empty = spark.createDataFrame([], columns + ", cluster_inertia long, inertia long, centroid_sha256 string")
        return empty
    centroids = np.array([row["v"] for row in first], np.int64)
    blocks = _blocks(vectors.select(F.col("id").cast("long").alias("id"), "v"), centroids.shape[1])
    for _ in range(rounds):
        centroids = _moved(blocks, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, best, distance in _assigned(batches, centroids):
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(best.astype(np.int32)), pa.array(distance)], names=["id", "cluster", "distance"])

    found = stage(blocks.mapInArrow(assign, columns), "clusters")
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    names = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    named = sums.join(spark.createDataFrame(names, "cluster int, centroid_sha256 string"), "cluster").collect()
    total = sum(row["cluster_inertia"] for row in named)
    about = spark.createDataFrame([(r["cluster"], r["cluster_inertia"], total, r["centroid_sha256"]) for r in named],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select("id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def whole_vectors(rows: DataFrame, key: Column, vector: Column, size: int, scale: int) -> DataFrame:
    """``id`` and ``v``, each component ``x`` as the integer ``floor(scale * x)``, for vectors of ``size`` finite components.

    Null vectors, vectors of another length and those with a null, non-finite or very large component
    (``LARGEST`` after scaling, where squared distances leave 64 bits) are left out.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < LARGEST)
    usable = F.coalesce((F.size(vector) == size) & F.forall(vector, finite), F.lit(False))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int"))
    return rows.where(usable).select(key.alias("id"), whole.alias("v"))


def embedding_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forty clusters of all embeddings with 64 finite components, in steps of 1/256."""
    rows = read_table(spark, source_dir, "embeddings")
    vectors = stage(whole_vectors(rows, F.col("vec_id"), F.col("embedding"), 64, 256), "whole-vectors")
    return cluster_vectors(vectors, clusters=40, rounds=5, seed=2).withColumnRenamed("id", "vec_id")
