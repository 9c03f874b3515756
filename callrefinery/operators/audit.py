"""Audits over fingerprinted calls: copies, collisions, key variants, lateness, estimates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..contract import CALLS, Contract
from ..functions import canonical_key, record_hash
from ..sources.tables import stored
from .silver import enrich, valid_duration_filter


def _fingerprinted_valid(normalized: DataFrame, contract: Contract = CALLS) -> DataFrame:
    return enrich(valid_duration_filter(normalized), contract)


def copies_per_file(normalized: DataFrame, contract: Contract = CALLS) -> DataFrame:
    """(record_hash, source_file, n): valid rows per fingerprint and file, combined map-side.

    Later steps group these small rows by fingerprint, so a fingerprint with a
    huge number of copies arrives as at most one row per file.
    """
    return (
        _fingerprinted_valid(normalized, contract)
        .groupBy("record_hash", "source_file")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def dedup_first_source(normalized: DataFrame, contract: Contract = CALLS) -> DataFrame:
    """Per fingerprint: the smallest source file, the number of copies and of distinct files."""
    return (
        copies_per_file(normalized, contract)
        .groupBy("record_hash")
        .agg(
            F.min("source_file").alias("source_file"),
            F.sum("n").cast("bigint").alias("copies"),
            F.count(F.lit(1)).cast("bigint").alias("files"),
        )
    )


def duplicate_audit(normalized: DataFrame, contract: Contract = CALLS) -> DataFrame:
    """Fingerprints delivered more than once: copies, the winning file and the dropped copies' files.

    dropped_files lists every other copy's file in UTF-8 byte order with repeats;
    a second copy inside the winner's own file lists the winner's name.
    """
    per_file = copies_per_file(normalized, contract)
    grouped = per_file.groupBy("record_hash").agg(
        F.sum("n").cast("bigint").alias("copies"),
        F.min("source_file").alias("winner_file"),
        F.array_sort(F.collect_list(F.struct("source_file", "n"))).alias("_files"),
    )
    dropped = F.flatten(
        F.transform(
            F.col("_files"),
            lambda e: F.array_repeat(
                e["source_file"],
                (e["n"] - F.when(e["source_file"] == F.col("winner_file"), 1).otherwise(0)).cast("int"),
            ),
        )
    )
    return grouped.where(F.col("copies") >= 2).select(
        "record_hash", "copies", "winner_file", dropped.alias("dropped_files")
    )


# Candidate fingerprints are broadcast to the row scan only up to this many.
COLLISION_BROADCAST_LIMIT = 250_000


def fingerprint_collisions(normalized: DataFrame, contract: Contract = CALLS) -> DataFrame:
    """Fingerprints shared by more than one distinct tuple of typed values.

    Grouping treats nulls as equal and NaN as equal to NaN.  Every typed value
    renders to its own text except that null and the literal null token render
    alike, and only text columns can hold the token.  So a fingerprint can only
    be shared by different tuples if one of its rows holds the token: those
    fingerprints are found with a scan, and only their rows are grouped.
    """
    tuples = normalized.select(record_hash(contract).alias("record_hash"), *contract.columns)
    text_columns = [f.name for f in contract.fields if f.kind in ("string", "code")]
    holds_token = reduce(lambda a, b: a | b, [F.col(c) == F.lit(contract.null_token) for c in text_columns])
    candidates = stored(tuples.where(holds_token).select("record_hash").distinct(), "collision-candidates")
    n = candidates.count()
    chosen = F.broadcast(candidates) if n <= COLLISION_BROADCAST_LIMIT else candidates
    return (
        tuples.join(chosen, "record_hash", "left_semi")
        .distinct()
        .groupBy("record_hash")
        .agg(F.count(F.lit(1)).cast("bigint").alias("variants"))
        .where(F.col("variants") > 1)
    )


def customer_key_variants(silver: DataFrame) -> DataFrame:
    """Customer ids that split into several rollup keys only by case or white space."""
    per_id = (
        silver.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("canonical_key", canonical_key("customer_id"))
    )
    return (
        per_id.groupBy("canonical_key")
        .agg(
            F.array_sort(F.collect_list("customer_id")).alias("variants"),
            F.sum("n").cast("bigint").alias("silver_rows"),
        )
        .where(F.size("variants") >= 2)
    )


def late_file_lag(normalized: DataFrame) -> DataFrame:
    """Per source file: when it landed, its smallest parsed ingestion date and the lag in hours.

    ``normalized`` carries source_file, landed_at and the parsed ingestion_date.
    """
    per_file = normalized.groupBy("source_file").agg(
        F.min("landed_at").alias("landed_at"), F.min("ingestion_date").alias("ingestion_date")
    )
    midnight_micros = F.unix_date("ingestion_date").cast("double") * F.lit(86400.0e6)
    lag = (F.unix_micros("landed_at").cast("double") - midnight_micros) / F.lit(3600.0e6)
    return per_file.select("source_file", "landed_at", "ingestion_date", lag.alias("lag_hours"))


def call_ingestion_lag(silver: DataFrame) -> DataFrame:
    """Distribution of whole days between a call's UTC start date and its ingestion date."""
    start_day = F.floor(F.unix_micros("call_start") / F.lit(86400 * 1000000)).cast("int")
    lag = (F.unix_date("ingestion_date") - start_day).cast("int")
    return (
        silver.where(F.col("call_start").isNotNull() & F.col("ingestion_date").isNotNull())
        .groupBy(lag.alias("lag_days"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("calls"))
    )


def approx_distinct_customers(silver: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null customers, and the exact silver row count."""
    return silver.agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("distinct_customers"),
        F.count(F.lit(1)).cast("bigint").alias("silver_rows"),
    )


def approx_daily_customers(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per ingestion date (null is one group): exact silver rows, estimated distinct customers."""
    return silver.groupBy("ingestion_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("silver_rows"),
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("distinct_customers"),
    )


def approx_duplicate_count(normalized: DataFrame, contract: Contract = CALLS, rsd: float = 0.005) -> DataFrame:
    """Valid rows (exact) and an estimate of their distinct fingerprints, with no dedup shuffle."""
    return _fingerprinted_valid(normalized, contract).agg(
        F.count(F.lit(1)).cast("bigint").alias("valid_rows"),
        F.approx_count_distinct("record_hash", rsd).cast("double").alias("distinct_records"),
    )
