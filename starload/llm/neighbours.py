"""Nearest-neighbour search by largest inner product, with a permutation index.

A vector is described by the order of its nearest pivots.  Vectors near each other see the pivots
in nearly the same order.  Every vector is posted in the inverted lists of its ``NEAREST`` first pivots;
a query reads the lists of its own.  Found candidates are ranked by the footrule distance
between both orders, those within the fitted distance are compared exactly, and the best stay.

Pivots and the footrule limit are fitted on a bounded sample; every vector is indexed.  The limit is the
footrule distance within which ``REACH`` of the sample's true neighbours lie, so clustered data leave few
candidates and shapeless data many.  Lists are kept apart by vector length and by norm, in steps of
the square root of two, since an inner product also grows with the norm.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.llm.staging import read_table, stage

SAMPLE = 8_000  # vectors that pivots and the footrule limit are fitted on
PIVOTS = 64
NEAREST = 10  # pivots in a vector's order
REACH = 0.99  # of the sample's true neighbours that the footrule limit keeps
TILE = 8192  # candidates or queries of a list that meet in one task, on average
ROUNDING = 1e-9  # relative; candidates that close to the last place are compared again, summed in one order


def orders(unit: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The numbers of each vector's nearest pivots, nearest first."""
    return np.argsort(-(unit @ pivots.T), axis=1, kind="stable")[:, :NEAREST].astype(np.int64)


def footrule(queries: np.ndarray, others: np.ndarray, n_pivots: int) -> np.ndarray:
    """Footrule distances between orders: how far each pivot moves, a missing one standing last."""
    length = queries.shape[1]
    places = np.full((n_pivots, len(others)), length, np.int16)
    places[others, np.arange(len(others))[:, None]] = np.arange(length, dtype=np.int16)
    # A pivot that only the other order has counts length - place: start from all of them, then
    # take back those that the query has as well and add how far they moved.
    moved = [np.abs(places - i) - (length - places) for i in range(length)]
    out = np.full((len(queries), len(others)), length * (length + 1) // 2, np.int16)
    for row, order in zip(out, queries):
        for i, pivot in enumerate(order):
            row += moved[i][pivot]
    return out


def best_of(queries: np.ndarray, query_ids: np.ndarray, others: np.ndarray, other_ids: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every query its ``k`` largest inner products among the allowed others: row numbers of both, and scores.

    Scores are summed in one fixed order, so equal vectors tie and the smaller id comes first.
    """
    rough = np.where(allowed & (query_ids[:, None] != other_ids), queries @ others.T, -np.inf)
    least = np.partition(rough, -k, axis=1)[:, -k] if k < len(others) else np.full(len(queries), -np.inf)
    slack = ROUNDING * np.linalg.norm(queries, axis=1) * np.linalg.norm(others, axis=1).max()
    at, found, scores = [], [], []
    for i in range(len(queries)):
        near = np.flatnonzero((rough[i] >= least[i] - slack[i]) & (rough[i] > -np.inf))
        exact = np.einsum("ij,j->i", others[near], queries[i])
        top = np.lexsort((other_ids[near], -exact))[:k]
        at.append(np.full(len(top), i))
        found.append(near[top])
        scores.append(exact[top])
    return np.concatenate(at), np.concatenate(found), np.concatenate(scores)


def _matrix(column: pa.Array | pa.ChunkedArray, rows: int) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def fit_index(vectors: DataFrame, k: int) -> dict[int, tuple[np.ndarray, int]]:
    """Per vector length: the pivots, and the footrule limit for the ``k`` nearest."""
    sample = vectors.orderBy(F.xxhash64("v"), "key").limit(SAMPLE).select("v").toPandas()["v"]
    out = {}
    for size in sorted({len(v) for v in sample}):
        x = np.unique(_unit(np.array([v for v in sample if len(v) == size], float)), axis=0)
        x = x[np.random.default_rng(0).permutation(len(x))]
        if len(x) < 2 * PIVOTS:
            continue  # few vectors: all of them are compared
        pivots = x[:PIVOTS]
        asked, order = x[PIVOTS : PIVOTS + 200], orders(x, pivots)
        near = np.argsort(-(asked @ x.T), axis=1)[:, 1 : k + 1]
        apart = footrule(order[PIVOTS : PIVOTS + 200], order, PIVOTS)
        out[size] = pivots, int(np.quantile(np.take_along_axis(apart, near, axis=1), REACH))
    return out


def _search(posted: DataFrame, asked: DataFrame, index: dict[int, tuple[np.ndarray, int]], k: int) -> DataFrame:
    """``query``, ``found`` and ``score``: the best of every list that a query reads.

    Both tables have ``key``, ``v``, ``pivots`` (the order) and ``lists``.  A list with many rows is cut into tiles, and
    every tile of queries meets every tile of vectors.
    """
    by_list = lambda df: stage(df.select("key", "v", "pivots", F.explode("lists").alias("list")), "posted-vectors")
    posted, asked = by_list(posted), by_list(asked)
    tiles = lambda df, name: df.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / TILE).cast("int").alias(name))
    sizes = stage(tiles(posted, "n0").join(tiles(asked, "n1"), "list"), "list-sizes")
    upto = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    own = lambda n: F.pmod(F.xxhash64("key", "v"), F.col(n)).cast("int")
    left = posted.join(sizes, "list").select("list", own("n0").alias("a"), upto("n1").alias("b"), F.lit(0).alias("side"), "key", "v", "pivots")
    right = asked.join(sizes, "list").select("list", upto("n0").alias("a"), own("n1").alias("b"), F.lit(1).alias("side"), "key", "v", "pivots")

    def compare(group: pa.Table) -> pa.Table:
        side = group["side"].to_numpy()
        sides = [group.filter(pa.array(side == s)) for s in (0, 1)]
        out = []
        if all(s.num_rows for s in sides):
            others, queries = [_matrix(s["v"], s.num_rows) for s in sides]
            other_ids, query_ids = [s["key"].to_numpy() for s in sides]
            fitted = index.get(others.shape[1]) if group["list"][0].as_py() % (PIVOTS + 1) else None
            if fitted:
                other_order, query_order = [_matrix(s["pivots"], s.num_rows) for s in sides]
            for i in range(0, len(queries), 256):
                some = slice(i, i + 256)
                near = footrule(query_order[some], other_order, PIVOTS) <= fitted[1] if fitted else np.ones((1, 1), bool)
                a, b, score = best_of(queries[some], query_ids[some], others, other_ids, near, k)
                out.append(pa.table({"query": query_ids[some][a], "found": other_ids[b], "score": score}))
        return pa.concat_tables(out) if out else pa.table({"query": pa.array([], pa.int64()), "found": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})

    hits = left.unionByName(right).groupBy("list", "a", "b").applyInArrow(compare, "query long, found long, score double")
    return stage(hits, "list-neighbours")


def nearest_by_product(rows: DataFrame, is_query: Callable, k: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` rows with the largest inner product for each row whose key column passes ``is_query``.

    Columns: ``query_id``, ``rank`` from 1, ``key`` and ``score``; ties go to the smaller key.  Rows with the query's own
    key are not searched.  Null, empty and zero vectors, vectors with a null or non-finite component
    and rows without a key take no part; only vectors of one length are compared.  A query for which the
    lists hold fewer than ``k`` rows is compared with all rows.
    """
    v = F.col(vector)
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    usable = F.coalesce((F.size(v) > 0) & F.forall(v, finite) & F.exists(v, lambda x: x != 0), F.lit(False))
    good = rows.where(usable & F.col(key).isNotNull()).select(F.col(key).cast("long").alias("key"), v.cast("array<double>").alias("v"))
    good = stage(good, "search-vectors")
    index = fit_index(good, k)

    def describe(batches):
        for batch in batches:
            vectors = batch.column(1).to_pylist()
            order, places = [], []
            for x in vectors:
                size, x = len(x), np.array([x])
                top = np.abs(x).max()
                band = int(np.floor(2 * (np.log2(top) + np.log2(np.linalg.norm(x / top))) + 0.5))
                order.append(orders(_unit(x), index[size][0])[0] if size in index else np.zeros(0, np.int64))
                places.append((size << 16) + band + (1 << 15))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(order, pa.list_(pa.int64())), pa.array(places)], names=["key", "v", "pivots", "band"])

    # A list's number is its band's number times PIVOTS + 1, plus 1 + the pivot; plus 0 is the list of the whole band.
    described = stage(good.mapInArrow(describe, "key long, v array<double>, pivots array<long>, band long"), "vector-orders")
    bands = described.select(F.shiftright("band", 16).alias("size"), "band").distinct().groupBy("size").agg(F.collect_list("band").alias("bands"))
    bands = stage(bands, "norm-bands")  # a row per vector length, an entry per power of two at most twice
    of_band = lambda band: F.when(F.size("pivots") > 0, F.transform("pivots", lambda p: band * (PIVOTS + 1) + p + 1)).otherwise(F.array(band * (PIVOTS + 1)))
    posted = described.withColumn("lists", of_band(F.col("band")))
    queries = described.where(is_query(F.col("key"))).withColumn("size", F.shiftright("band", 16)).join(F.broadcast(bands), "size")
    found = _search(posted, queries.withColumn("lists", F.flatten(F.transform("bands", of_band))), index, k)

    def best(hits: DataFrame) -> DataFrame:
        once = hits.groupBy("query", "found").agg(F.max("score").alias("score"))
        order = Window.partitionBy("query").orderBy(F.desc("score"), "found")  # k rows per list tile at most
        return once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    done = stage(best(found), "neighbours")
    full = done.groupBy("query").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= k).select(F.col("query").alias("key"))
    short = stage(queries.join(full, "key", "left_anti"), "short-queries")
    if not short.isEmpty():
        whole = F.transform("bands", lambda b: b * (PIVOTS + 1))
        rest = _search(described.withColumn("lists", F.array(F.col("band") * (PIVOTS + 1))), short.withColumn("lists", whole), index, k)
        done = done.join(short.select(F.col("key").alias("query")).distinct(), "query", "left_anti").unionByName(best(rest))
    return done.select(F.col("query").alias("query_id"), F.col("rank").cast("int").alias("rank"), F.col("found").alias(key), "score")


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by id."""
    return nearest_by_product(read_table(spark, source_dir, "embeddings"), lambda key: key % 20 == 0)
