"""Exact and approximate quintiles of silver measures, and tail counts.

Exact quintiles use nearest rank: p(20k) is the smallest value v with at least
ceil(k*n/5) values <= v, i.e. the first value whose running count c has
5*c >= k*n.  The values are first reduced to a histogram (one row per measure
and distinct value, combined map-side, so a value held by a third of all rows
is one row).  The histogram is sorted into ranges; their counts tell which range
holds each wanted rank, and only the rows of those ranges, four per measure at most,
are counted through.  NaN takes no part in the bounds; the upper tail counts it, as
NaN sorts above every number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..contract import MEASURES
from ..sources.tables import stored
from .ordering import before_ranges, in_ranges


def histograms(silver: DataFrame, measures=MEASURES) -> DataFrame:
    """(measure, v, cnt) for every measure in one pass: non-null values and their
    multiplicity, NaN being one value.  Stored, as bounds and tails read it."""
    pairs = F.array(
        *[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("v")) for m in measures]
    )
    counts = silver.select(F.inline(pairs)).where(F.col("v").isNotNull()).groupBy("measure", "v").agg(F.count(F.lit(1)).alias("cnt"))
    return stored(counts, "histograms")


def _measure_names(hist: DataFrame, measures) -> DataFrame:
    # One row per measure: a fixed list of names, so every measure gets a row.
    return hist.sparkSession.createDataFrame([(m,) for m in measures], "measure string")


def bounds(hist: DataFrame, measures=MEASURES) -> DataFrame:
    """One row per measure: n and the unrounded nearest-rank p20..p80 as b1..b4
    (null when the measure has no values)."""
    placed = in_ranges(hist.where(~F.isnan("v")), "measure", "v")
    counts = placed.groupBy("measure", "_range").agg(F.sum("cnt").alias("_count"))
    whole = Window.partitionBy("measure")
    ranges = before_ranges(counts, "_count", "measure").withColumn("n", F.sum("_count").over(whole))

    def reached(count: F.Column, k: int) -> F.Column:
        return count * 5 >= F.col("n") * k

    def holds(k: int) -> F.Column:
        return ~reached(F.col("_before"), k) & reached(F.col("_before") + F.col("_count"), k)

    wanted = F.broadcast(ranges.where(holds(1) | holds(2) | holds(3) | holds(4)).drop("_count"))
    upto = Window.partitionBy("measure", "_range").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    counted = placed.join(wanted, ["measure", "_range"]).withColumn("_upto", F.col("_before") + F.sum("cnt").over(upto))
    picks = [F.min(F.when(reached(F.col("_upto"), k), F.col("v"))).alias(f"b{k}") for k in range(1, 5)]
    found = counted.groupBy("measure").agg(F.first("n").alias("n"), *picks)
    return F.broadcast(_measure_names(hist, measures)).join(found, "measure", "left").select(
        "measure",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        *[F.col(f"b{k}").cast("double").alias(f"b{k}") for k in range(1, 5)],
    )


def rounded(bound_rows: DataFrame) -> DataFrame:
    """The quintiles table: n and p20..p80 rounded to 6 places."""
    return bound_rows.select(
        "measure", "n", *[F.round(F.col(f"b{k}"), 6).alias(f"p{20 * k}") for k in range(1, 5)]
    )


def quintiles(silver: DataFrame, measures=MEASURES) -> DataFrame:
    """One row per measure: n and the exact p20, p40, p60, p80 rounded to 6 places."""
    return rounded(bounds(histograms(silver, measures), measures))


def tail_counts(hist: DataFrame, bound_rows: DataFrame) -> DataFrame:
    """Per measure: values strictly below p20, strictly above p80 (NaN counts above),
    and their sum; all 0 when a measure has no bounds.

    The histogram is streamed against the broadcast bounds (one row per measure)
    and summed map-side; only the per-measure sums meet the measure list.
    """
    b = F.broadcast(bound_rows.select("measure", "b1", "b4"))
    v = F.col("v")
    lower = F.sum(F.when(~F.isnan(v) & (v < F.col("b1")), F.col("cnt")))
    # NaN sorts above every number in Spark, so "> p80" counts NaN rows too.
    upper = F.sum(F.when(F.col("b4").isNotNull() & (v > F.col("b4")), F.col("cnt")))
    sums = hist.join(b, "measure").groupBy("measure").agg(lower.alias("lo"), upper.alias("up"))
    lo, up = F.coalesce("lo", F.lit(0)), F.coalesce("up", F.lit(0))
    return bound_rows.select("measure").join(sums, "measure", "left").select(
        "measure",
        lo.cast("bigint").alias("lower_tail_count"),
        up.cast("bigint").alias("upper_tail_count"),
        (lo + up).cast("bigint").alias("outlier_candidate_count"),
    )


def tail_outliers(silver: DataFrame, measures=MEASURES) -> DataFrame:
    """Rows strictly below p20 and strictly above p80 (NaN counts as above), per measure.

    With no non-NaN values there are no bounds and all three counts are 0.
    """
    hist = histograms(silver, measures)
    return tail_counts(hist, bounds(hist, measures))


def approx_quintiles(silver: DataFrame, measures=MEASURES, accuracy: int = 10000) -> DataFrame:
    """p20..p80 from Spark's mergeable quantile summary; rank error at most n / accuracy.

    Values as in ``quintiles`` (no nulls, no NaN, rounded to 6 places); n is exact.
    One pass over (measure, value) pairs: each task keeps a summary per measure
    whose size depends on ``accuracy``, not on the data, and the summaries merge.
    """
    pairs = F.array(
        *[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("v")) for m in measures]
    )
    values = silver.select(F.inline(pairs)).where(F.col("v").isNotNull() & ~F.isnan("v"))
    found = values.groupBy("measure").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", [0.2, 0.4, 0.6, 0.8], accuracy).alias("q"),
    )
    names = silver.sparkSession.createDataFrame([(m,) for m in measures], "measure string")
    return names.join(found, "measure", "left").select(
        "measure",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        *[F.round(F.col("q")[k], 6).alias(f"p{20 * (k + 1)}") for k in range(4)],
    )
