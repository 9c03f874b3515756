"""Hard negatives for contrastive training, found by a vertical scan of the vectors.

Each anchor has positives, its nearest vectors of the same label, and hard negatives,
vectors of other labels that score almost as high as a positive: within a window given in
hundredths of the positive's score.

The vectors lie in tiles, one column per dimension.  An anchor reads the columns in
descending order of its own components' size.  After each few columns, the smallest and
largest contribution that the remaining columns can make bound every candidate's score,
and candidates drop out that can no longer fall in a window or among its best.  What
remains at the end has its exact score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .nearest import _matrix, usable
from .tables import stored

#: Components in a tile's vectors and in the anchors that meet it: 32 MB and 2 MB.
TILE_CELLS, ANCHOR_CELLS = 1 << 22, 1 << 18
#: No tile is made smaller than this many vectors for the sake of more tasks.
LEAST_TILE = 4096
#: Columns read between two looks at the bounds.
STEP = 8


def scan(anchor: np.ndarray, columns: np.ndarray, least: np.ndarray, most: np.ndarray, candidates: np.ndarray,
         ids: np.ndarray, windows: list[tuple[float, float]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each window (lowest, highest score), the k best candidates in it and their scores.

    ``columns`` holds a row per dimension, ``least`` and ``most`` its extremes, ``candidates``
    the places to search.  Equal scores go to the smaller id.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = np.stack([anchor * least, anchor * most])[:, order]
    # What the columns from each place on can still add.
    floor = np.append(np.cumsum(ends.min(0)[::-1])[::-1], 0)
    ceiling = np.append(np.cumsum(ends.max(0)[::-1])[::-1], 0)
    score = np.zeros(len(candidates), columns.dtype)
    for at in range(0, len(order), STEP):
        read = order[at : at + STEP]
        for d in read:
            score += anchor[d] * (columns[d] if len(candidates) == columns.shape[1] else columns[d][candidates])
        done = at + len(read)
        lower, upper = score + floor[done], score + ceiling[done]
        open_ = np.zeros(len(candidates), bool)
        for low, high in windows:
            inside = (upper >= low) & (lower <= high)
            sure = lower[(lower >= low) & (upper <= high)]
            if len(sure) > k:
                inside &= upper >= np.partition(sure, len(sure) - k)[len(sure) - k]
            open_ |= inside
        if not open_.all():
            candidates, score = candidates[open_], score[open_]
        if not len(candidates):
            break
    found = []
    for low, high in windows:
        inside = np.flatnonzero((score >= low) & (score <= high))
        best = inside[np.lexsort((ids[candidates[inside]], -score[inside]))[:k]]
        found.append((candidates[best], score[best].astype(np.int64)))
    return found


def _tiles(vectors: DataFrame, anchors: DataFrame, rows: int, n_anchors: int, width: int, search, schema: str) -> DataFrame:
    """``search`` over every pairing of a tile of vectors with a group of anchors, as Arrow tables."""
    slots = vectors.sparkSession.sparkContext.defaultParallelism
    tiles = max(-(-rows * width // TILE_CELLS), min(slots, -(-rows // LEAST_TILE)), 1)
    groups = max(-(-n_anchors * width // ANCHOR_CELLS), 1)

    def part(of: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(of)).cast("int")

    def every(of: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(of - 1)))

    left = anchors.withColumn("group", part(groups)).select("*", every(tiles).alias("tile"))
    # New names, as anchors stem from the same table.
    right = vectors.withColumn("tile", part(tiles)).select(*[F.col(c).alias(c) for c in ("id", "label", "vector", "tile")], every(groups).alias("group"))
    return left.groupBy("tile", "group").cogroup(right.groupBy("tile", "group")).applyInArrow(search, schema)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   lowest: int = 30, highest: int = 90) -> DataFrame:
    """For each anchor and each of its positives, the best vectors of other labels whose score lies
    between ``lowest`` and ``highest`` hundredths of the positive's.

    ``vectors`` holds (id long, label, vector array<long>); ``is_anchor`` is a condition on id.
    Rows with a null in any of the three, or inside the vector, take no part.  Of rows that share an id, the
    one with the smallest label and vector does.  Shorter vectors count as filled up with zeros.
    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score;
    an anchor without positives, or a positive without negatives in its window, has no rows.
    """
    whole = F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
    single = vectors.where(F.coalesce(whole, F.lit(False))).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
    table = stored(single.select("id", F.col("row.label").alias("label"), F.col("row.vector").alias("vector")), "labelled-vectors")
    rows, n_anchors, width = table.agg(F.count("*"), F.count(F.when(is_anchor, 1)), F.max(F.size("vector"))).first()
    width = max(width or 0, 1)
    anchors = table.where(is_anchor)

    def opened(right: pa.Table):
        x = _matrix(right.column("vector").combine_chunks(), width)
        # Doubles are exact up to 2**53 and faster than integers.
        exact = float(np.abs(x).max(initial=0)) ** 2 * width < 2**50
        columns = np.ascontiguousarray(x.T, np.float64 if exact else np.int64)
        return columns, columns.min(1, initial=0), columns.max(1, initial=0), right.column("id").to_numpy(), right.column("label").to_numpy()

    def nearest_alike(left: pa.Table, right: pa.Table) -> pa.Table:
        columns, least, most, ids, labels = opened(right)
        asked = _matrix(left.column("vector").combine_chunks(), width).astype(columns.dtype)
        found = {"anchor_id": [], "positive_id": [], "positive_score": []}
        for anchor, one, label in zip(left.column("id").to_pylist(), asked, left.column("label").to_numpy()):
            alike = np.flatnonzero((labels == label) & (ids != anchor))
            at, score = scan(one, columns, least, most, alike, ids, [(-np.inf, np.inf)], positives)[0]
            found["anchor_id"] += [anchor] * len(at)
            found["positive_id"] += ids[at].tolist()
            found["positive_score"] += score.tolist()
        return pa.table(found, schema=pa.schema([(name, pa.int64()) for name in found]))

    def best(found: DataFrame, score: str, other: str, k: int, *of: str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*of).orderBy(F.desc(score), other))
        return found.withColumn("rank", rank).where(F.col("rank") <= k)

    pairs = "anchor_id long, positive_id long, positive_score long"
    alike = best(_tiles(table, anchors, rows, n_anchors, width, nearest_alike, pairs), "positive_score", "positive_id", positives, "anchor_id")
    known = stored(alike.groupBy("anchor_id").agg(
        F.collect_list("positive_id").alias("positive_ids"), F.collect_list("positive_score").alias("positive_scores")), "positives")

    def nearly_as_high(left: pa.Table, right: pa.Table) -> pa.Table:
        columns, least, most, ids, labels = opened(right)
        asked = _matrix(left.column("vector").combine_chunks(), width).astype(columns.dtype)
        found = {name: [] for name in ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")}
        for row, one, label in zip(left.select(["id", "positive_ids", "positive_scores"]).to_pylist(), asked, left.column("label").to_numpy()):
            # Whole scores between lowest and highest hundredths; a negative positive has none.
            windows = [(-(-lowest * s // 100), highest * s // 100) for s in row["positive_scores"]]
            others = np.flatnonzero(labels != label)
            for positive, score, (at, scores) in zip(row["positive_ids"], row["positive_scores"], scan(one, columns, least, most, others, ids, windows, negatives)):
                found["anchor_id"] += [row["id"]] * len(at)
                found["positive_id"] += [positive] * len(at)
                found["positive_score"] += [score] * len(at)
                found["negative_id"] += ids[at].tolist()
                found["negative_score"] += scores.tolist()
        return pa.table(found, schema=pa.schema([(name, pa.int64()) for name in found]))

    paired = anchors.join(known.withColumnRenamed("anchor_id", "id"), "id")
    found = _tiles(table, paired, rows, n_anchors, width, nearly_as_high, pairs + ", negative_id long, negative_score long")
    return best(found, "negative_score", "negative_id", negatives, "anchor_id", "positive_id").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth embedding.

    The labels of every seventh row are moved to the next class first, which puts some near
    vectors on the other side of a label's border.
    """
    table = read_table(spark, folder, "embeddings").where(usable(F.col("embedding")))
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    whole = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")).cast("long"))
    return hard_negatives(table.select(F.col("vec_id").alias("id"), moved.alias("label"), whole.alias("vector")), F.col("id") % 100 == 0)
