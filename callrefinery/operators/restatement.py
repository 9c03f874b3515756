"""How figures change when calls are sent again or land late."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..contract import CALLS, Contract
from ..functions import record_hash, utc_date
from .silver import duration_minutes, known_customer_filter, valid_duration_filter


def resent_call_overcount(silver: DataFrame, contract: Contract = CALLS) -> DataFrame:
    """Per customer: calls, minutes and cost that the rollup counts again because a call came
    once more under another ingestion date.

    Silver rows that agree in everything but that date are one call, and all but one are extra.
    Customers without an extra row are left out.
    """
    same = [c for c in contract.columns if c != "ingestion_date"]
    extra = F.col("rows") - 1
    calls = known_customer_filter(silver).groupBy(*same).agg(F.count(F.lit(1)).alias("rows")).where(extra > 0)
    return calls.groupBy("customer_id").agg(
        F.sum(extra).alias("extra_calls"),
        F.round(F.sum(extra * duration_minutes()), 2).alias("extra_minutes"),
        F.round(F.sum(extra * F.col("cost_usd")), 2).alias("extra_cost"),
    )


def restated_daily_figures(normalized: DataFrame, contract: Contract = CALLS) -> DataFrame:
    """Calls, minutes and cost of each ingestion date as known at the end of each day (UTC) on
    which one of its records first landed.

    ``normalized`` carries ``landed_at``.  Later copies of a record change nothing.  The running
    sums go over one row per date and day, never over calls.
    """
    rows = valid_duration_filter(normalized).select(
        record_hash(contract).alias("record_hash"), "ingestion_date", "cost_usd", duration_minutes().alias("minutes"), "landed_at"
    )
    # All copies of a record agree in these values.
    records = rows.groupBy("record_hash", "ingestion_date", "minutes", "cost_usd").agg(utc_date(F.min("landed_at")).alias("known_on"))
    days = records.groupBy("ingestion_date", "known_on").agg(
        F.count(F.lit(1)).alias("calls"), F.sum("minutes").alias("minutes"), F.sum("cost_usd").alias("cost")
    )
    so_far = Window.partitionBy("ingestion_date").orderBy("known_on").rowsBetween(Window.unboundedPreceding, 0)
    return days.select("ingestion_date", "known_on", *(F.sum(c).over(so_far).alias(c) for c in ("calls", "minutes", "cost")))
