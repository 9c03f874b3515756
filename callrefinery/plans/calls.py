"""Jobs over the bronze ``call_records`` table of a data folder.

Each function takes a SparkSession and the folder that holds the tables, and
returns a lazy DataFrame (a few, such as the quintiles, first compute a handful
of numbers they need as literals).  They are thin compositions of the
operators; the operators hold the logic.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session as rsession
from ..contract import CONTRACT_COLUMNS, CRITICAL_COLUMNS, MEASURES
from ..functions import parse_date, parse_double, parse_long, parse_timestamp, upper_code
from ..operators import audit, billing, concurrency, profile, pseudonyms, quantiles, restatement, rollup
from ..operators.normalize import blank_to_null, normalize
from ..operators.silver import (
    enrich,
    known_customer_filter,
    quarantine,
    silver_from_normalized,
    valid_duration_filter,
)
from ..sources.tables import call_records


def _raw(spark: SparkSession, tables: str, keep=()) -> DataFrame:
    rsession.prepare(spark)
    return call_records(spark, tables, keep)


def _normalized(spark: SparkSession, tables: str, keep=()) -> DataFrame:
    return normalize(_raw(spark, tables, keep), keep=keep)


def _silver(spark: SparkSession, tables: str, columns=None) -> DataFrame:
    return silver_from_normalized(_normalized(spark, tables), columns=columns)


# Silver columns the customer rollup reads.
ROLLUP_INPUT = ("customer_id", "call_duration_minutes", "cost_usd")


# -- typed columns ----------------------------------------------------------------


def blank_to_null_calls(spark: SparkSession, tables: str) -> DataFrame:
    """Every contract value of call_records trimmed of ASCII spaces, blanks as null."""
    return blank_to_null(_raw(spark, tables))


def normalize_calls(spark: SparkSession, tables: str) -> DataFrame:
    """call_records typed: timestamps, long duration, double cost, date, upper-case codes."""
    return _normalized(spark, tables)


def upper_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Raw and upper-cased call type and country codes."""
    cols = []
    for c in ("call_type", "origin_country", "destination_country"):
        cols += [F.col(c).alias(f"raw_{c}"), upper_code(c).alias(c)]
    return _raw(spark, tables).select(*cols)


def parse_timestamps(spark: SparkSession, tables: str) -> DataFrame:
    """Raw and strictly parsed call start and end."""
    return _raw(spark, tables).select(
        F.col("call_start").alias("raw_call_start"),
        parse_timestamp("call_start").alias("call_start"),
        F.col("call_end").alias("raw_call_end"),
        parse_timestamp("call_end").alias("call_end"),
    )


def parse_dates(spark: SparkSession, tables: str) -> DataFrame:
    """Raw and strictly parsed ingestion date."""
    return _raw(spark, tables).select(
        F.col("ingestion_date").alias("raw_ingestion_date"), parse_date("ingestion_date").alias("ingestion_date")
    )


def parse_longs(spark: SparkSession, tables: str) -> DataFrame:
    """Raw and parsed duration (fraction cut toward zero, junk and overflow null)."""
    return _raw(spark, tables).select(
        F.col("duration_seconds").alias("raw_duration"), parse_long("duration_seconds").alias("duration_seconds")
    )


def parse_doubles(spark: SparkSession, tables: str) -> DataFrame:
    """Raw and parsed cost (numbers, NaN and infinities; other text null)."""
    return _raw(spark, tables).select(F.col("cost_usd").alias("raw_cost"), parse_double("cost_usd").alias("cost_usd"))


def null_customer_flags(spark: SparkSession, tables: str) -> DataFrame:
    """Normalized customer id and whether it is missing."""
    return _normalized(spark, tables).select("customer_id", F.col("customer_id").isNull().alias("customer_id_is_null"))


def duration_minutes(spark: SparkSession, tables: str) -> DataFrame:
    """Normalized duration and its unrounded minutes."""
    return enrich(_normalized(spark, tables)).select("duration_seconds", "call_duration_minutes")


def international_flags(spark: SparkSession, tables: str) -> DataFrame:
    """Normalized countries and whether the call crosses a border."""
    return enrich(_normalized(spark, tables)).select("origin_country", "destination_country", "is_international_call")


def record_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """The ten typed values and their content fingerprint."""
    return enrich(_normalized(spark, tables)).select(*CONTRACT_COLUMNS, "record_hash")


# -- silver and rollup --------------------------------------------------------------


def valid_durations(spark: SparkSession, tables: str) -> DataFrame:
    """Normalized rows whose duration is unknown or not negative."""
    return valid_duration_filter(_normalized(spark, tables))


def silver_detail(spark: SparkSession, tables: str) -> DataFrame:
    """The silver call table: one row per fingerprint, smallest source file kept."""
    return _silver(spark, tables)


def pseudonymous_silver(spark: SparkSession, tables: str, secret: bytes | None = None) -> DataFrame:
    """The silver calls with keyed pseudonyms for customer and call ids.

    Without a ``secret`` a fresh random one is used and forgotten: the keys then match within
    this copy only.
    """
    return pseudonyms.pseudonymous_silver(_silver(spark, tables), secret or secrets.token_bytes(32))


def known_customers(spark: SparkSession, tables: str) -> DataFrame:
    """Silver rows that have a customer."""
    return known_customer_filter(_silver(spark, tables))


def customer_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Calls, minutes and cost per customer over silver."""
    return rollup.customer_rollup(_silver(spark, tables, ROLLUP_INPUT))


def rollup_sorted(spark: SparkSession, tables: str) -> DataFrame:
    """The customer rollup with its rank by customer id."""
    return rollup.rollup_sorted(rollup.customer_rollup(_silver(spark, tables, ROLLUP_INPUT)))


def peak_concurrent_calls(spark: SparkSession, tables: str) -> DataFrame:
    """Each customer's largest number of simultaneous calls, to size lines and spot cloned subscribers."""
    return concurrency.peak_concurrent_calls(_silver(spark, tables, ("customer_id", "call_id", "call_start", "call_end")))


def merged_calls(spark: SparkSession, tables: str) -> DataFrame:
    """The versions of each call merged into one complete record."""
    return billing.merged_calls(_normalized(spark, tables, keep=("landed_at",)))


def monthly_statements(spark: SparkSession, tables: str) -> DataFrame:
    """What each customer owes per month, by call type and reach, each call billed once."""
    return billing.monthly_statements(merged_calls(spark, tables))


def resent_call_overcount(spark: SparkSession, tables: str) -> DataFrame:
    """What the customer rollup counts more than once, as calls came again under another ingestion date."""
    return restatement.resent_call_overcount(_silver(spark, tables, CONTRACT_COLUMNS))


def restated_daily_figures(spark: SparkSession, tables: str) -> DataFrame:
    """How each ingestion date's figures grew as late files landed."""
    return restatement.restated_daily_figures(_normalized(spark, tables, keep=("landed_at",)))


def dedup_first_source(spark: SparkSession, tables: str) -> DataFrame:
    """Per fingerprint: winning file, copies and distinct files."""
    return audit.dedup_first_source(_normalized(spark, tables))


def duplicate_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints delivered more than once, with the files of dropped copies."""
    return audit.duplicate_audit(_normalized(spark, tables))


def fingerprint_collision_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints shared by different typed tuples."""
    return audit.fingerprint_collisions(_normalized(spark, tables))


def rejected_rows_quarantine(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Write the rows rejected for a negative duration to their own Parquet table and
    return that table read back.  Without ``output`` a fresh folder below the
    session's checkpoint folder is used."""
    rejected = quarantine(_raw(spark, tables))
    target = output or rsession.scratch_path(spark, "quarantine")
    rejected.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


# -- profiles -----------------------------------------------------------------------


def rows_per_file(spark: SparkSession, tables: str) -> DataFrame:
    """Bronze rows per source file."""
    return profile.rows_per_file(_raw(spark, tables))


def null_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Missing raw values in the critical columns."""
    return profile.null_profile(_raw(spark, tables))


def null_profile_by_file(spark: SparkSession, tables: str) -> DataFrame:
    """Missing raw values in the critical columns, per source file."""
    return profile.null_profile_by_file(_raw(spark, tables))


def parse_failure_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Present values of typed columns that fail to parse."""
    return profile.parse_failure_profile(_raw(spark, tables))


def row_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Row counts from raw through rejects, duplicates and silver to the rollup."""
    return profile.row_reconciliation(_raw(spark, tables))


def per_file_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Rows received, rejected, kept, lost as duplicates and without customer, per file."""
    return profile.per_file_quality(_raw(spark, tables))


def daily_quality_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Raw, rejected, silver and null-customer silver rows per ingestion date."""
    raw = _raw(spark, tables)
    return profile.daily_quality_trend(raw, silver_from_normalized(normalize(raw), columns=("customer_id", "ingestion_date")))


def late_file_lag(spark: SparkSession, tables: str) -> DataFrame:
    """How many hours after its ingestion date each batch file landed."""
    return audit.late_file_lag(_normalized(spark, tables, keep=("landed_at",)))


def call_ingestion_lag(spark: SparkSession, tables: str) -> DataFrame:
    """Distribution of days between call start and ingestion date."""
    return audit.call_ingestion_lag(_silver(spark, tables, ("call_start", "ingestion_date")))


def customer_key_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Customer ids that differ only by case or white space."""
    return audit.customer_key_variants(_silver(spark, tables, ("customer_id",)))


# -- distributions and estimates ------------------------------------------------------


def quintiles(spark: SparkSession, tables: str) -> DataFrame:
    """Exact quintiles of silver duration and cost."""
    return quantiles.quintiles(_silver(spark, tables, MEASURES))


def tail_outliers(spark: SparkSession, tables: str) -> DataFrame:
    """Silver rows below p20 or above p80 of duration and cost."""
    return quantiles.tail_outliers(_silver(spark, tables, MEASURES))


def approx_quintiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate quintiles of silver duration and cost."""
    return quantiles.approx_quintiles(_silver(spark, tables, MEASURES))


def approx_distinct_customers(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct customers in silver."""
    return audit.approx_distinct_customers(_silver(spark, tables, ("customer_id",)))


def approx_daily_customers(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct customers per ingestion date."""
    return audit.approx_daily_customers(_silver(spark, tables, ("customer_id", "ingestion_date")))


def approx_duplicate_count(spark: SparkSession, tables: str) -> DataFrame:
    """Valid rows and an estimate of their distinct fingerprints."""
    return audit.approx_duplicate_count(_normalized(spark, tables))



# -- the same results stated in SQL (DuckDB dialect), over a view named call_records --------

def _blank(c: str) -> str:
    return f"({c} IS NULL OR trim({c}, ' ') = '')"


def _sql_long(c: str) -> str:
    v = f"nullif(trim({c}, ' '), '')"
    return (f"CASE WHEN regexp_full_match({v}, '[+-]?[0-9]+(\\.[0-9]+)?') "
            f"THEN TRY_CAST(regexp_extract({v}, '^([+-]?[0-9]+)', 1) AS BIGINT) END")


ROWS_PER_FILE_SQL = "SELECT source_file, count(*) AS rows FROM call_records GROUP BY source_file"

NULL_PROFILE_SQL = (
    "WITH t AS (SELECT count(*) AS total FROM call_records), c AS ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_blank(c)}) AS null_count FROM call_records"
        for c in CRITICAL_COLUMNS
    )
    + ") SELECT column_name, null_count, CASE WHEN total > 0 "
    "THEN round_even(CAST(100.0 * null_count AS DOUBLE) / total, 2) ELSE 0.0 END AS null_percentage FROM c, t"
)

NULL_PROFILE_BY_FILE_SQL = (
    "WITH c AS ("
    + " UNION ALL ".join(
        f"SELECT source_file, '{c}' AS column_name, count(*) FILTER (WHERE {_blank(c)}) AS null_count, "
        f"count(*) AS total FROM call_records GROUP BY source_file"
        for c in CRITICAL_COLUMNS
    )
    + ") SELECT source_file, column_name, null_count, "
    "round_even(CAST(100.0 * null_count AS DOUBLE) / total, 2) AS null_percentage FROM c"
)

BLANK_TO_NULL_SQL = (
    "SELECT " + ", ".join(f"nullif(trim({c}, ' '), '') AS {c}" for c in CONTRACT_COLUMNS)
    + ", source_file FROM call_records"
)

PARSE_LONG_SQL = (
    f"SELECT duration_seconds AS raw_duration, {_sql_long('duration_seconds')} AS duration_seconds FROM call_records"
)

PARSE_DATE_SQL = (
    "SELECT ingestion_date AS raw_ingestion_date, CASE WHEN regexp_full_match(nullif(trim(ingestion_date, ' '), ''), "
    "'[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(ingestion_date, ' ') AS DATE) END AS ingestion_date "
    "FROM call_records"
)

REJECTED_ROWS_SQL = (
    "SELECT " + ", ".join(CONTRACT_COLUMNS) + ", source_file, parsed_duration FROM ("
    f"SELECT *, {_sql_long('duration_seconds')} AS parsed_duration FROM call_records) WHERE parsed_duration < 0"
)

DURATION_MINUTES_SQL = (
    f"SELECT d AS duration_seconds, CAST(d AS DOUBLE) / 60 AS call_duration_minutes "
    f"FROM (SELECT {_sql_long('duration_seconds')} AS d FROM call_records)"
)

NULL_CUSTOMER_FLAG_SQL = (
    "SELECT c AS customer_id, c IS NULL AS customer_id_is_null "
    "FROM (SELECT nullif(trim(customer_id, ' '), '') AS c FROM call_records)"
)
