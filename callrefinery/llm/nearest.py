"""Exact top-k search by inner product over a pivot-distance index.

Inner products become distances by one more coordinate that gives every indexed vector
the same length.  Each vector is keyed by its nearest pivot and its distance from it,
and sorted neighbours are stored together as rings.  A block of queries first searches
the rings around its own place.  The k-th score found there bounds the distance of any
better vector, and the triangle inequality excludes every ring further away than that;
only the others are searched.  All arithmetic on scores is exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .tables import stored

#: Pivots: the vectors with the smallest hash of their id.
PIVOTS = 64
#: Vectors stored together, and queries searched together.
RING = 1024

_KINDS = "block long, pivot int, near double, far double, ids binary, vectors binary"


def usable(vector: Column) -> Column:
    """True unless the vector is null or holds a null or non-finite component."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(odd, F.lit(True))


def _matrix(column, width: int) -> np.ndarray:
    """Arrow lists of integers as rows, short ones filled with zeros."""
    out = np.zeros((len(column), width), np.int64)
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(column)), sizes)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of integer rows; doubles are exact up to 2**53."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(1, a.shape[1])
    if most < 2**53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def _rings(rows: DataFrame, pivots: np.ndarray, longest: float, width: int, query: bool) -> DataFrame:
    """Blocks of at most RING vectors that are neighbours by nearest pivot and distance from it."""
    heights = np.sqrt(np.maximum(longest - (pivots.astype(np.float64) ** 2).sum(1), 0))

    def place(batches):
        for batch in batches:
            x = _matrix(batch.column("vector"), width)
            square = (x.astype(np.float64) ** 2).sum(1)
            height = np.zeros(len(x)) if query else np.sqrt(np.maximum(longest - square, 0))
            apart = np.maximum((square + height**2)[:, None] + longest - 2 * (_products(x, pivots) + height[:, None] * heights), 0)
            nearest = apart.argmin(1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("vector"), pa.array(nearest.astype(np.int32)), pa.array(np.sqrt(apart[np.arange(len(x)), nearest]))],
                ["id", "vector", "pivot", "distance"],
            )

    def gather(batches):
        for batch in batches:
            x = _matrix(batch.column("vector"), width)
            ids, pivot, distance = (batch.column(c).to_numpy() for c in ("id", "pivot", "distance"))
            cuts = np.flatnonzero(np.diff(pivot)) + 1 if not query else np.zeros(0, np.int64)
            for part in np.split(np.arange(len(x)), cuts):
                for k in range(0, len(part), RING):
                    i = part[k : k + RING]
                    yield pa.RecordBatch.from_pylist(
                        [{"pivot": int(pivot[i[0]]), "near": float(distance[i].min()), "far": float(distance[i].max()),
                          "ids": ids[i].astype(np.int64).tobytes(), "vectors": x[i].tobytes()}],
                        schema=pa.schema([("pivot", pa.int32()), ("near", pa.float64()), ("far", pa.float64()), ("ids", pa.binary()), ("vectors", pa.binary())]),
                    )

    placed = rows.mapInArrow(place, "id long, vector array<long>, pivot int, distance double")
    ordered = placed.repartitionByRange("pivot", "distance", "id").sortWithinPartitions("pivot", "distance", "id")
    return ordered.mapInArrow(gather, _KINDS.removeprefix("block long, ")).withColumn("block", F.monotonically_increasing_id())


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k vectors of largest inner product with each query, leaving out the query's own id.

    Both tables hold (id long, vector array<long>) without null vectors; a shorter vector counts
    as filled up with zeros, and rows without an id take no part.  Returns query_id, rank (from 1), vec_id and score; equal scores go
    to the smaller vec_id, and a query with fewer than k others has them all.
    """
    spark = vectors.sparkSession
    vectors, queries = vectors.where("id is not null"), queries.where("id is not null")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    longest, width = vectors.agg(F.max(square), F.max(F.size("vector"))).first()
    width = max(width or 0, queries.agg(F.max(F.size("vector"))).first()[0] or 0)
    names = "query_id long, vec_id long, score long"
    if longest is None or not width:
        if longest is None:
            return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
        width = 1
    chosen = vectors.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).toArrow()
    pivots = _matrix(chosen["vector"].combine_chunks(), width)
    heights = np.sqrt(np.maximum(longest - (pivots.astype(np.float64) ** 2).sum(1), 0))
    slack = 1e-6 * (1 + np.sqrt(longest))

    index = stored(_rings(vectors, pivots, longest, width, query=False), "rings")
    asked = stored(_rings(queries, pivots, longest, width, query=True), "queries")

    def distances(q: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum((q.astype(np.float64) ** 2).sum(1)[:, None] + longest - 2.0 * _products(q, pivots), 0))

    def ranges(batches):
        """For each block of queries and pivot: the range of their distances, and the largest reach of a query."""
        for batch in batches:
            for row in batch.to_pylist():
                apart = distances(np.frombuffer(row["vectors"], np.int64).reshape(-1, width))
                reach = np.frombuffer(row["reach"]).max() if row.get("reach") else np.inf
                n = len(pivots)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["block"]] * n), pa.array(np.arange(n, dtype=np.int32)), pa.array(apart.min(0)), pa.array(apart.max(0)),
                     pa.array([float(reach)] * n), pa.array(np.bincount(apart.argmin(1), minlength=n) > 0)],
                    ["asked", "pivot", "least", "most", "reach", "home"],
                )

    def search(batches):
        for batch in batches:
            for row in batch.to_pylist():
                q, x = (np.frombuffer(row[c], np.int64).reshape(-1, width) for c in ("q_vectors", "vectors"))
                q_ids, ids = np.frombuffer(row["q_ids"], np.int64), np.frombuffer(row["ids"], np.int64)
                if row["q_reach"]:
                    apart = distances(q)[:, row["pivot"]]
                    open_ = np.maximum(apart - row["far"], row["near"] - apart) <= np.frombuffer(row["q_reach"]) + slack
                    q, q_ids = q[open_], q_ids[open_]
                order = np.argsort(ids, kind="stable")
                x, ids = x[order], ids[order]
                for at in range(0, len(q), 256):
                    score = _products(q[at : at + 256], x)
                    least = np.iinfo(np.int64).min + 1
                    score[q_ids[at : at + 256, None] == ids] = least
                    best = np.argsort(-score, axis=1, kind="stable")[:, :k]
                    found = np.take_along_axis(score, best, 1)
                    there = found > least
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat(q_ids[at : at + 256], best.shape[1])[there.ravel()]), pa.array(ids[best][there]), pa.array(found[there])],
                        ["query_id", "vec_id", "score"],
                    )

    def best_of(found: DataFrame) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        return found.withColumn("rank", rank).where(F.col("rank") <= k)

    def searched(blocks: DataFrame, near: DataFrame) -> DataFrame:
        q = blocks.select(F.col("block").alias("asked"), F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors"), F.col("reach").alias("q_reach"))
        return near.select("asked", "block").join(q, "asked").join(index, "block").drop("block", "asked").mapInArrow(search, names)

    span = "asked long, pivot int, least double, most double, reach double, home boolean"
    places = index.select("block", "pivot", "near", "far")
    at_home = F.col("home") & (F.col("near") <= F.col("most")) & (F.col("far") >= F.col("least"))
    asked = asked.withColumn("reach", F.lit(None).cast("binary"))
    first = stored(best_of(searched(asked, asked.mapInArrow(ranges, span).join(places, "pivot").where(at_home))).drop("rank"), "first-found")

    # Distance of the k-th vector found so far; a query with fewer has no bound yet.
    reached = first.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("score")).where(F.col("n") >= k)

    def spread(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["ids"], np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([row["block"]] * len(ids)), pa.array(ids)], ["block", "query_id"])

    known = (
        asked.select("block", "ids").mapInArrow(spread, "block long, query_id long").join(reached, "query_id")
        .groupBy("block").agg(F.map_from_entries(F.collect_list(F.struct("query_id", "score"))).alias("known"))
    )

    def bound(batches):
        for batch in batches:
            for row in batch.to_pylist():
                q = np.frombuffer(row["vectors"], np.int64).reshape(-1, width).astype(np.float64)
                known = dict(row.pop("known") or {})
                score = np.array([known.get(i, -np.inf) for i in np.frombuffer(row["ids"], np.int64).tolist()], np.float64)
                row["reach"] = np.sqrt(np.maximum((q**2).sum(1) + longest - 2 * score, 0)).tobytes()
                yield pa.RecordBatch.from_pylist([row], schema=pa.schema([f for f in batch.schema if f.name != "known"]))

    asked = stored(asked.join(known, "block", "left").select("pivot", "near", "far", "ids", "vectors", "block", "reach", "known").mapInArrow(bound, asked.schema), "bounded")
    gap = F.greatest(F.col("least") - F.col("far"), F.col("near") - F.col("most"))
    rest = asked.mapInArrow(ranges, span).join(places, "pivot").where(~at_home & (gap <= F.col("reach") + slack))
    return best_of(first.union(searched(asked, rest))).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest integer inner products of every fiftieth embedding with all others."""
    table = read_table(spark, folder, "embeddings").where(usable(F.col("embedding")))
    whole = table.select(F.col("vec_id").alias("id"), F.transform("embedding", lambda x: F.floor(256 * x.cast("double")).cast("long")).alias("vector"))
    return top_products(whole, whole.where("id % 50 = 0"))
