"""Positions in a global order, without moving all rows into one task.

A window ordered over a whole table runs in a single task.  Instead the table is sorted
into ranges, one per task, and written once with each row's range and place inside it.
Counting the ranges gives how many rows lie before each of them, so a row's position is
that offset plus its own place.  Small and large tables take the same path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import stored

#: monotonically_increasing_id keeps the row's place in its task in the lower 33 bits.
_PLACE_BITS = 33


def in_ranges(frame: DataFrame, *keys) -> DataFrame:
    """``frame`` sorted by ``keys`` and stored, with ``_range`` (ranges ascend with the keys)
    and ``_place`` (from 0 inside the range)."""
    spot = F.monotonically_increasing_id()
    placed = frame.orderBy(*keys).withColumn("_spot", spot).select(
        "*",
        F.shiftright("_spot", _PLACE_BITS).cast("int").alias("_range"),
        F.col("_spot").bitwiseAND(F.lit((1 << _PLACE_BITS) - 1)).alias("_place"),
    )
    return stored(placed.drop("_spot"), "ordered")


def before_ranges(ranges: DataFrame, amount: str, *within: str) -> DataFrame:
    """``ranges`` (one row per range) with ``_before``: the ``amount`` of all earlier ranges
    that share the columns ``within``.  There are as many rows as sort tasks."""
    window = Window.partitionBy(*within).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    return ranges.withColumn("_before", F.coalesce(F.sum(amount).over(window), F.lit(0)))


def ranked(frame: DataFrame, *keys, out: str = "rank") -> DataFrame:
    """``frame`` with ``out``, the 1-based position (long) in the order of ``keys``.

    Rows with equal keys take neighbouring positions, in either order.
    """
    placed = in_ranges(frame, *keys)
    sizes = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = F.broadcast(before_ranges(sizes, "_rows").select("_range", "_before"))
    return placed.join(offsets, "_range").withColumn(out, F.col("_before") + F.col("_place") + 1).drop(
        "_range", "_place", "_before"
    )
