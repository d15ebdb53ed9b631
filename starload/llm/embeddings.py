"""Near-duplicate embeddings by exact cosine, compared in tiles along the main directions.

Only vectors of one label are compared.  Equal vectors are compared once.  Principal axes,
fitted on a bounded sample, order the dimensions: two unit vectors above the threshold lie close on
the first axis, so only neighbouring cells of that axis meet, in tiles of bounded size.
Within a tile pair, products of the leading axes are summed first; what the other axes can
add is bounded by the norms of the rest, and pairs that cannot reach the threshold
are dropped before the next axes.  Survivors are checked in double precision on the original vectors.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.components import connected_components
from starload.llm.staging import read_table, stage

TILE = 1024  # vectors in a tile, on average
PCA_SAMPLE = 20_000  # vectors that the axes are fitted on; they steer the work, not the result
LEADING = 8  # axes in the first step; each further step takes twice as many


def _axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Principal axes as columns, strongest first, for every number of dimensions."""
    sample = vectors.orderBy(F.xxhash64("v"), "v").limit(PCA_SAMPLE).select("v").toPandas()["v"]
    out = {}
    for size in {len(x) for x in sample}:
        x = np.array([v for v in sample if len(v) == size], float)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        out[size] = np.linalg.eigh(x.T @ x)[1][:, ::-1]
    return out


def _unit(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    x = np.array(column.to_pylist(), float)
    x /= np.abs(x).max(axis=1, keepdims=True)  # keeps very small and very large vectors exact
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def close_pairs(a: np.ndarray, b: np.ndarray, axes: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs of unit vectors with a cosine of at least ``least``."""
    left, right = a @ axes, b @ axes
    total = left[:, :LEADING] @ right[:, :LEADING].T
    rest = [np.linalg.norm(x[:, LEADING:], axis=1) for x in (left, right)]
    i, j = np.nonzero(total + np.outer(*rest) >= least - 1e-9)
    total, done = total[i, j], LEADING
    while done < a.shape[1] and len(i):
        end = min(2 * done, a.shape[1])
        total = total + np.einsum("ij,ij->i", left[i, done:end], right[j, done:end])
        bound = np.linalg.norm(left[:, end:], axis=1)[i] * np.linalg.norm(right[:, end:], axis=1)[j]
        good = total + bound >= least - 1e-9
        i, j, total, done = i[good], j[good], total[good], end
    exact = np.einsum("ij,ij->i", a[i], b[j]) >= least
    return i[exact], j[exact]


def _smallest_linked(nodes: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For every node the smallest one that it is linked to over any number of links."""
    found = nodes.copy()
    while True:
        before = found.copy()
        low = np.minimum(found[i], found[j])
        np.minimum.at(found, i, low)
        np.minimum.at(found, j, low)
        if (found == before).all():
            return found


def near_duplicate_vectors(rows: DataFrame, least: float = 0.98, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """One row per vector: ``key``, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other vectors of the same label with a cosine of at least ``least``;
    ``component_id`` is the smallest key reachable over links, its own included, and ``kept`` says
    that it is its own.  Vectors that are null, empty or zero, that hold null or non-finite
    numbers, or that have no label link with nothing, nor do vectors of different lengths.
    Repeated rows are vectors of their own.
    """
    v = F.col(vector)
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    usable = F.coalesce(F.col(label).isNotNull() & (F.size(v) > 0) & F.forall(v, finite) & F.exists(v, lambda x: x != 0), F.lit(False))
    ids = [F.when(usable, F.xxhash64(F.lit(i), F.col(label), v)).alias(f"id{i}") for i in (1, 2)]
    all_rows = rows.select(F.col(key).alias("key"), *ids, F.col(label).alias("label"), v.alias("v"))
    good = all_rows.where("id1 is not null")
    single = good.groupBy("id1", "id2").agg(F.first("label").alias("label"), F.first("v").alias("v"), F.count(F.lit(1)).alias("n"), F.min("key").alias("first"))
    single = stage(single.withColumn("node", F.monotonically_increasing_id()), "vectors")
    shared = rows.sparkSession.sparkContext.broadcast(_axes(single))  # dimensions squared, whatever the rows
    width = math.sqrt(2 - 2 * least) + 1e-9

    def place(batches):
        for batch in batches:
            vectors = batch.column(1).to_pylist()
            cells = [math.floor(float(_unit(pa.array([x]))[0] @ axes[:, 0]) / width) if (axes := shared.value.get(len(x))) is not None else 0 for x in vectors]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.int64())], names=["node", "v", "n", "space", "cell"])

    space = F.xxhash64("label", F.size("v")).alias("space")
    doubles = single.select("node", F.col("v").cast("array<double>").alias("v"), "n", space)
    placed = stage(doubles.mapInArrow(place, "node long, v array<double>, n long, space long, cell long"), "placed-vectors")
    tiles = stage(placed.groupBy("space", "cell").agg(F.ceil(F.count(F.lit(1)) / TILE).cast("long").alias("tiles")), "tiles")
    after = tiles.select("space", (F.col("cell") - 1).alias("cell"), F.col("tiles").alias("next"))
    before = tiles.select("space", (F.col("cell") + 1).alias("cell"), F.col("tiles").alias("previous"))
    around = stage(tiles.join(after, ["space", "cell"], "left").join(before, ["space", "cell"], "left").na.fill(0), "tiles-around")
    tile = F.pmod(F.xxhash64("node"), F.col("tiles"))
    own = placed.join(around, ["space", "cell"]).withColumn("tile", tile)
    upto = lambda n: F.when(F.col(n) > 0, F.sequence(F.lit(0).cast("long"), F.col(n) - 1)).otherwise(F.array().cast("array<long>"))
    pair = lambda cell, cross, a, b, side: F.struct(cell.alias("low"), F.lit(cross).alias("cross"), a.alias("a"), b.alias("b"), side.alias("side"))
    same = F.transform(upto("tiles"), lambda t: pair(F.col("cell"), False, F.least(t, "tile"), F.greatest(t, "tile"), F.when(F.col("tile") <= t, 0).otherwise(1)))
    up = F.transform(upto("next"), lambda t: pair(F.col("cell"), True, F.col("tile"), t, F.lit(0)))
    down = F.transform(upto("previous"), lambda t: pair(F.col("cell") - 1, True, t, F.col("tile"), F.lit(1)))
    meeting = own.select("space", "node", "v", "n", F.explode(F.concat(same, up, down)).alias("pair")).select("space", "node", "v", "n", "pair.*")

    def compare(group: pa.Table) -> pa.Table:
        side = group["side"].to_numpy()
        one, other = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
        within = not group["cross"][0].as_py() and group["a"][0] == group["b"][0]
        if within:
            other = one
        nodes, weights = group["node"].to_numpy(), group["n"].to_numpy()
        if not len(one) or not len(other):
            return pa.table({"node": pa.array([], pa.int64()), "links": pa.array([], pa.int64()), "root": pa.array([], pa.int64())})
        unit = _unit(group["v"])
        i, j = close_pairs(unit[one], unit[other], shared.value.get(unit.shape[1], np.eye(unit.shape[1])), least)
        i, j = one[i], other[j]
        if within:
            i, j = i[i < j], j[i < j]
        links = np.bincount(i, weights[j], len(nodes)) + np.bincount(j, weights[i], len(nodes))
        root = _smallest_linked(nodes, i, j)
        hit = links > 0
        return pa.table({"node": nodes[hit], "links": links[hit].astype(np.int64), "root": root[hit]})

    found = stage(meeting.groupBy("space", "low", "cross", "a", "b").applyInArrow(compare, "node long, links long, root long"), "vector-links")
    linked = stage(connected_components(found.select("node", "root")), "vector-components")
    first = single.select("node", "first").join(linked, "node")
    lowest = first.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = linked.join(lowest, "component").select("node", "component_id")
    totals = found.groupBy("node").agg(F.sum("links").alias("links"))
    per_vector = single.select("id1", "id2", "node", "n", "first").join(totals, "node", "left").join(groups, "node", "left")
    result = stage(per_vector.select("id1", "id2", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component_id", "first").alias("component_id")), "vector-groups")
    out = all_rows.select("key", "id1", "id2").join(result, ["id1", "id2"], "left")
    component = F.coalesce("component_id", "key")
    return out.select(F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(F.col("key") == component, F.lit(False)).alias("kept"))


def embedding_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings within their labels, at a cosine of 0.98."""
    return near_duplicate_vectors(read_table(spark, source_dir, "embeddings"))
