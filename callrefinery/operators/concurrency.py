"""How many calls of one customer are open at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def peak_concurrent_calls(silver: DataFrame) -> DataFrame:
    """Per customer: the largest number of calls open at one moment, and the earliest such moment.

    A call is open from its start up to, but not at, its end; calls with an unknown customer,
    start or end, or no length, are left out.  A call sent again with another date or cost
    (same id, start and end) counts once; a call without an id is a call of its own.

    Starts and ends become steps up and down, summed per second before any ordering.  Each
    customer's time line is cut into hours, so even one customer with a large share of all
    calls is spread over many tasks and no task orders more than an hour's seconds.
    """
    known = F.col("customer_id").isNotNull() & (F.col("call_end") > F.col("call_start"))
    own = F.when(F.col("call_id").isNull(), F.col("record_hash")).alias("own")
    calls = silver.where(known).groupBy("customer_id", "call_id", own, "call_start", "call_end").agg(F.lit(1).alias("one"))
    steps = (
        calls.select("customer_id", F.inline(F.array(
            F.struct(F.col("call_start").alias("moment"), F.lit(1).alias("step")),
            F.struct(F.col("call_end").alias("moment"), F.lit(-1).alias("step")),
        )))
        .groupBy("customer_id", "moment").agg(F.sum("step").alias("step"))
        .withColumn("hour", F.floor(F.unix_micros("moment") / F.lit(3_600_000_000)))
    )
    earlier = Window.partitionBy("customer_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = steps.groupBy("customer_id", "hour").agg(F.sum("step").alias("step")).select(
        "customer_id", "hour", F.coalesce(F.sum("step").over(earlier), F.lit(0)).alias("open_before")
    )
    inside = Window.partitionBy("customer_id", "hour").orderBy("moment").rowsBetween(Window.unboundedPreceding, 0)
    open_calls = steps.withColumn("inside", F.sum("step").over(inside)).join(hours, ["customer_id", "hour"]).select(
        "customer_id", "moment", (F.col("open_before") + F.col("inside")).alias("open")
    )
    peak = F.max(F.struct("open", (-F.unix_micros("moment")).alias("sooner"))).alias("peak")
    return open_calls.groupBy("customer_id").agg(peak).select(
        "customer_id", F.col("peak.open").cast("bigint").alias("peak_calls"), F.timestamp_micros(-F.col("peak.sooner")).alias("peak_start")
    )
