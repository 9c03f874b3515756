"""Typed rows to the silver call table: reject, derive, fingerprint, keep one copy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..contract import CALLS, SILVER_COLUMNS, Contract
from ..functions import parse_long, record_hash
from .normalize import normalize


def valid_duration_filter(normalized: DataFrame) -> DataFrame:
    """Keep rows whose duration is unknown or not negative (repeats kept)."""
    # The column appears once here: Catalyst inlines its parse into the filter.
    return normalized.where(F.coalesce(F.col("duration_seconds") >= 0, F.lit(True)))


def rejected_rows(normalized: DataFrame) -> DataFrame:
    """The complement of ``valid_duration_filter``: rows with a negative duration."""
    return normalized.where(F.col("duration_seconds") < 0)


def null_customer_flag() -> F.Column:
    return F.col("customer_id").isNull()


def duration_minutes() -> F.Column:
    """Seconds to minutes as a double, unrounded."""
    return F.col("duration_seconds").cast("double") / F.lit(60.0)


def international_flag() -> F.Column:
    """Countries differ; null when either is unknown (SQL three-valued logic)."""
    return F.col("origin_country") != F.col("destination_country")


def with_fingerprint(frame: DataFrame, contract: Contract = CALLS) -> DataFrame:
    return frame.withColumn("record_hash", record_hash(contract))


def enrich(valid: DataFrame, contract: Contract = CALLS) -> DataFrame:
    """Add the three derived call columns and the record fingerprint."""
    return valid.select(
        "*",
        null_customer_flag().alias("customer_id_is_null"),
        duration_minutes().alias("call_duration_minutes"),
        international_flag().alias("is_international_call"),
        record_hash(contract).alias("record_hash"),
    )


def keep_first_source(frame: DataFrame, key: str = "record_hash", order: str = "source_file") -> DataFrame:
    """One row per key: the row whose ``order`` value is smallest (UTF-8 byte order).

    Written as a ``min`` over a struct led by the order column, so Spark combines
    copies map-side before the shuffle on the key; a key with very many copies
    reaches the reducer as one partial row per map task.
    """
    others = [c for c in frame.columns if c not in (key, order)]
    best = F.min(F.struct(order, *others)).alias("_best")
    return frame.groupBy(key).agg(best).select(key, "_best.*")


def silver_from_normalized(normalized: DataFrame, contract: Contract = CALLS, columns=None) -> DataFrame:
    """Silver rows from normalized rows.  With ``columns``, only record_hash,
    source_file and those columns are carried through the dedup shuffle: Spark
    cannot prune fields inside the aggregated struct, so callers that need a few
    columns (a rollup, a histogram) say so and shuffle a fraction of the bytes."""
    wanted = SILVER_COLUMNS if columns is None else (
        ["record_hash", "source_file"] + [c for c in SILVER_COLUMNS[2:] if c in columns]
    )
    enriched = enrich(valid_duration_filter(normalized), contract)
    return keep_first_source(enriched.select(*wanted)).select(*wanted)


def silver_detail(raw: DataFrame, contract: Contract = CALLS, columns=None) -> DataFrame:
    """Bronze rows to silver: normalize, drop negative durations, derive, dedup by fingerprint."""
    return silver_from_normalized(normalize(raw, contract), contract, columns)


def known_customer_filter(silver: DataFrame) -> DataFrame:
    """Silver rows that have a customer: the input of the customer rollup."""
    return silver.where(F.col("customer_id").isNotNull())


def quarantine(raw: DataFrame, contract: Contract = CALLS) -> DataFrame:
    """Raw rows rejected for a negative duration, with the parsed duration."""
    parsed = parse_long("duration_seconds")
    return raw.select(*contract.columns, contract.lineage_column, parsed.alias("parsed_duration")).where(
        F.col("parsed_duration") < 0
    )
