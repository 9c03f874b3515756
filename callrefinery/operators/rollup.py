"""Per-customer totals over silver calls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ordering import ranked
from .silver import known_customer_filter


def customer_rollup(silver: DataFrame) -> DataFrame:
    """Calls, minutes and cost per customer, each sum rounded half-up to 2 places after summing.

    Customers are compared exactly (case kept).  The hot wholesale account is
    combined map-side by the partial aggregate, so it never reaches one reducer
    as raw rows.
    """
    return (
        known_customer_filter(silver)
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("total_calls"),
            F.round(F.sum("call_duration_minutes"), 2).alias("total_duration_minutes"),
            F.round(F.sum("cost_usd"), 2).alias("total_cost"),
        )
    )


def rollup_sorted(rollup: DataFrame) -> DataFrame:
    """The rollup with ``customer_rank``: 1-based position by customer_id in UTF-8 byte order."""
    return ranked(rollup, "customer_id", out="customer_rank").select(
        "customer_id", "total_calls", "total_duration_minutes", "total_cost",
        F.col("customer_rank").cast("int").alias("customer_rank"),
    )
