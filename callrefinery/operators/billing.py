"""Billing: one complete record per call, and what each customer owes for a month.

A switch sends a call again when a value was missing or wrong.  Every version has a
fingerprint of its own, so the silver table keeps them all; a bill must count the call once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..contract import CALLS, Contract
from ..functions import record_hash, utc_date
from .silver import duration_minutes, international_flag, valid_duration_filter

#: Rows that agree in these columns, all known, are versions of one call.
CALL_KEY = ("call_id", "customer_id", "call_start")


def merged_calls(normalized: DataFrame, contract: Contract = CALLS, key=CALL_KEY) -> DataFrame:
    """One row per call, each column filled from the version that landed last with a value there.

    ``normalized`` carries ``landed_at``.  Rows with a negative duration are left out.  At equal
    landing times the smallest file name decides, then the smallest value, so the order of the
    rows never matters.  Rows without a full ``key`` are only merged with exact copies.
    ``versions`` counts the different records merged into a row.

    All choices are minima, which Spark combines before the shuffle: a call with very many
    copies reaches its task as one row per map task.
    """
    full = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key])
    rows = valid_duration_filter(normalized).withColumn("record_hash", record_hash(contract))
    groups = [F.when(full, F.col(c)).alias(f"_{c}") for c in key] + [F.when(~full, F.col("record_hash")).alias("_alone")]
    later = -F.unix_micros("landed_at")
    latest = [
        F.min(F.when(F.col(c).isNotNull(), F.struct(later.alias("later"), contract.lineage_column, c))).alias(c)
        for c in contract.columns
    ]
    merged = rows.groupBy(*groups).agg(*latest, F.count_distinct("record_hash").alias("versions"))
    return merged.select(*[F.col(f"{c}.{c}").alias(c) for c in contract.columns], "versions")


def monthly_statements(calls: DataFrame) -> DataFrame:
    """Calls, minutes and cost per customer and calendar month (UTC): one line per call type and
    domestic or international calls, and a total.

    ``calls`` holds each call once (``merged_calls``).  Calls without a customer are not billed;
    undated calls form a statement of their own.  Sums skip unknown values and are rounded half up
    at the end, the total from its own sum.  Only the sums of the lines are added up for the total,
    so even the largest account never reaches one task as single calls.
    """
    lines = (
        calls.where(F.col("customer_id").isNotNull())
        .groupBy(
            "customer_id", F.trunc(utc_date("call_start"), "month").alias("month"),
            "call_type", international_flag().alias("is_international_call"),
        )
        .agg(F.count(F.lit(1)).alias("calls"), F.sum(duration_minutes()).alias("minutes"), F.sum("cost_usd").alias("cost"))
    )
    statement = [F.col("customer_id"), F.col("month")]
    line = [*statement, F.col("call_type"), F.col("is_international_call")]
    sums = [F.sum("calls").alias("calls"), *(F.round(F.sum(c), 2).alias(c) for c in ("minutes", "cost"))]
    return lines.groupingSets([statement, line], *line).agg((F.grouping("call_type") == 1).alias("is_total"), *sums).select(
        "customer_id", "month", "is_total", "call_type", "is_international_call", "calls", "minutes", "cost"
    )
