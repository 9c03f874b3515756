"""What changes when one silver table takes the place of another."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..contract import SILVER_COLUMNS


def compare_silver(old: DataFrame, new: DataFrame, columns=SILVER_COLUMNS[1:]) -> DataFrame:
    """Records that only one side has, or whose values differ: record_hash, change, changed_columns.

    ``change`` is removed (only in ``old``), added (only in ``new``) or changed, with the names of the
    differing columns in table order.  Values are compared exactly: null equals only null, NaN
    equals NaN, and 0.0 equals -0.0.  A fingerprint is expected once on each side.
    """

    def side(frame: DataFrame, name: str) -> DataFrame:
        return frame.select("record_hash", F.struct(*columns).alias(name))

    both = side(old, "old").join(side(new, "new"), "record_hash", "full")
    differing = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in columns]))
    change = F.when(F.col("new").isNull(), "removed").when(F.col("old").isNull(), "added").otherwise("changed")
    none = F.array().cast("array<string>")
    return both.select(
        "record_hash", change.alias("change"), F.when(change == "changed", differing).otherwise(none).alias("changed_columns")
    ).where((F.col("change") != "changed") | (F.size("changed_columns") > 0))
