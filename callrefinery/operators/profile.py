"""Row counts and missing-value profiles of bronze and silver call rows.

Every profile is one aggregation pass (or one per side of a join) that
returns a small DataFrame; nothing is counted on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..contract import CALLS, Contract
from ..functions import clean, is_blank, parse_field
from .normalize import normalize
from .silver import enrich


def rows_per_file(raw: DataFrame, lineage: str = "source_file") -> DataFrame:
    """Raw rows per source file; a file without rows has no entry."""
    return raw.groupBy(lineage).agg(F.count(F.lit(1)).alias("rows")).withColumnRenamed(lineage, "source_file")


def _percentage(count, total):
    """100 * count / total rounded to 2 places, halves to even; 0.0 for an empty table."""
    share = F.lit(100.0) * count.cast("double") / total.cast("double")
    return F.when(total > 0, F.bround(share, 2)).otherwise(F.lit(0.0))


def _long_form(frame: DataFrame, names: list[str], keys: list[str]) -> DataFrame:
    """Unpivot per-column counts ``n_<col>`` into rows (column_name, null_count)."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").alias("null_count")) for c in names])
    return frame.select(*keys, "rows", F.inline(pairs))


def null_profile(raw: DataFrame, contract: Contract = CALLS) -> DataFrame:
    """Null or blank raw values in each critical column, with their share of all rows."""
    crit = contract.critical_columns
    counts = raw.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(is_blank(c)).alias(f"n_{c}") for c in crit],
    )
    return _long_form(counts, crit, []).select(
        "column_name", "null_count", _percentage(F.col("null_count"), F.col("rows")).alias("null_percentage")
    )


def null_profile_by_file(raw: DataFrame, contract: Contract = CALLS) -> DataFrame:
    """``null_profile`` per source file, to find the switch or batch that breaks."""
    crit = contract.critical_columns
    counts = raw.groupBy(contract.lineage_column).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(is_blank(c)).alias(f"n_{c}") for c in crit],
    )
    return _long_form(counts, crit, [contract.lineage_column]).select(
        F.col(contract.lineage_column).alias("source_file"),
        "column_name",
        "null_count",
        _percentage(F.col("null_count"), F.col("rows")).alias("null_percentage"),
    )


TYPED_KINDS = ("timestamp", "date", "long", "double")


def parse_failure_profile(raw: DataFrame, contract: Contract = CALLS) -> DataFrame:
    """Per typed column: present values that fail to parse, and how many distinct texts fail."""
    typed = [f for f in contract.fields if f.kind in TYPED_KINDS]
    failures = F.array(
        *[
            F.when(
                clean(f.name).isNotNull() & parse_field(f.name, f.kind, contract).isNull(),
                F.struct(F.lit(f.name).alias("column_name"), clean(f.name).alias("text")),
            )
            for f in typed
        ]
    )
    per_text = (
        raw.select(F.explode(F.filter(failures, lambda s: s.isNotNull())).alias("f"))
        .groupBy("f.column_name", "f.text")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    found = per_text.groupBy("column_name").agg(
        F.sum("n").alias("failed_rows"), F.count(F.lit(1)).alias("distinct_values")
    )
    # Every typed column gets a row: a fixed five-row list of names, broadcast.
    names = raw.sparkSession.createDataFrame([(f.name, i) for i, f in enumerate(typed)], "column_name string, ord int")
    return (
        F.broadcast(names)
        .join(found, "column_name", "left")
        .select(
            "column_name",
            F.coalesce("failed_rows", F.lit(0)).cast("bigint").alias("failed_rows"),
            F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
        )
    )


def hash_groups(normalized: DataFrame, contract: Contract = CALLS) -> DataFrame:
    """One row per record fingerprint over *all* normalized rows, rejected ones included.

    A fingerprint covers the duration, so a group is either wholly rejected or
    wholly valid.  Columns: record_hash, copies, rejected, winner_file and
    winner_customer (the customer of the silver row, for valid groups).
    """
    d = F.col("duration_seconds")
    base = enrich(normalized, contract).select(
        "record_hash", "source_file", "customer_id", F.coalesce(d < 0, F.lit(False)).alias("rejected")
    )
    return base.groupBy("record_hash").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max("rejected").alias("rejected"),
        F.min(F.struct("source_file", "customer_id")).alias("_w"),
    ).select("record_hash", "copies", "rejected", F.col("_w.source_file").alias("winner_file"),
             F.col("_w.customer_id").alias("winner_customer"))


def row_reconciliation(raw: DataFrame, contract: Contract = CALLS) -> DataFrame:
    """Raw, valid, rejected, silver, duplicate, null-customer and rollup row counts in one row.

    One pass groups all normalized rows by fingerprint; a second, tiny global
    aggregate turns the groups into counts.  raw = rejected + duplicates + silver
    and silver = null-customer + rollup-input hold by construction.
    """
    groups = hash_groups(normalize(raw, contract), contract)
    valid = ~F.col("rejected")
    counts = groups.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).alias("raw_rows"),
        F.coalesce(F.sum(F.when(valid, F.col("copies"))), F.lit(0)).alias("valid_rows"),
        F.coalesce(F.sum(F.when(~valid, F.col("copies"))), F.lit(0)).alias("rejected_rows"),
        F.count_if(valid).alias("silver_rows"),
        F.count_if(valid & F.col("winner_customer").isNull()).alias("null_customer_silver_rows"),
        F.count_if(valid & F.col("winner_customer").isNotNull()).alias("rollup_input_rows"),
        F.count_distinct(F.when(valid, F.col("winner_customer"))).alias("rollup_rows"),
    )
    return counts.select(
        *[F.col(c).cast("bigint").alias(c) for c in ("raw_rows", "valid_rows", "rejected_rows", "silver_rows")],
        (F.col("valid_rows") - F.col("silver_rows")).cast("bigint").alias("duplicates_removed"),
        *[F.col(c).cast("bigint").alias(c) for c in ("null_customer_silver_rows", "rollup_input_rows", "rollup_rows")],
    )


def per_file_quality(raw: DataFrame, contract: Contract = CALLS) -> DataFrame:
    """Per batch file: rows received, rejected, kept in silver, lost as duplicates, missing customers."""
    lineage = contract.lineage_column
    marked = raw.withColumn("_blank_customer", is_blank("customer_id"))
    norm = normalize(marked, contract, keep=("_blank_customer",))
    received = norm.groupBy(lineage).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("duration_seconds") < 0).alias("rejected_rows"),
        F.count_if("_blank_customer").alias("null_customer_rows"),
    )
    groups = hash_groups(norm.drop("_blank_customer"), contract)
    kept = groups.where(~F.col("rejected")).groupBy(F.col("winner_file").alias(lineage)).agg(
        F.count(F.lit(1)).alias("silver_rows")
    )
    joined = received.join(kept, lineage, "left")
    silver_rows = F.coalesce(F.col("silver_rows"), F.lit(0))
    return joined.select(
        F.col(lineage).alias("source_file"),
        F.col("raw_rows").cast("bigint"),
        F.col("rejected_rows").cast("bigint"),
        silver_rows.cast("bigint").alias("silver_rows"),
        (F.col("raw_rows") - F.col("rejected_rows") - silver_rows).cast("bigint").alias("duplicate_rows"),
        F.col("null_customer_rows").cast("bigint"),
    )


def daily_quality_trend(raw: DataFrame, silver: DataFrame, contract: Contract = CALLS) -> DataFrame:
    """Per normalized ingestion date (null is one group): raw, rejected, silver and
    null-customer silver rows."""
    norm = normalize(raw, contract)
    received = norm.groupBy("ingestion_date").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("duration_seconds") < 0).alias("rejected_rows"),
    )
    kept = silver.groupBy(F.col("ingestion_date").alias("_d")).agg(
        F.count(F.lit(1)).alias("silver_rows"),
        F.count_if(F.col("customer_id").isNull()).alias("null_customer_silver_rows"),
    )
    joined = received.join(kept, received["ingestion_date"].eqNullSafe(kept["_d"]), "left")
    return joined.select(
        "ingestion_date",
        F.col("raw_rows").cast("bigint"),
        F.col("rejected_rows").cast("bigint"),
        F.coalesce("silver_rows", F.lit(0)).cast("bigint").alias("silver_rows"),
        F.coalesce("null_customer_silver_rows", F.lit(0)).cast("bigint").alias("null_customer_silver_rows"),
    )


def reconciliation_from(raw: DataFrame, silver: DataFrame, rollup: DataFrame | None = None,
                        contract: Contract = CALLS) -> DataFrame:
    """``row_reconciliation`` from an already built silver table (and rollup), so the
    fingerprint shuffle is not repeated: one pass over raw, one over silver, joined
    as one-row frames on a constant key.  Without a rollup its row count is the
    number of distinct non-null customers in silver."""
    norm = normalize(raw, contract)
    raw_side = norm.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("duration_seconds") < 0).alias("rejected_rows"),
    ).withColumn("_k", F.lit(1))
    rollup_rows = (
        F.count_distinct("customer_id") if rollup is None else F.lit(None).cast("long")
    ).alias("rollup_rows")
    silver_side = silver.agg(
        F.count(F.lit(1)).alias("silver_rows"),
        F.count_if(F.col("customer_id").isNull()).alias("null_customer_silver_rows"),
        rollup_rows,
    ).withColumn("_k", F.lit(1))
    joined = raw_side.join(silver_side, "_k")
    if rollup is not None:
        rollup_side = rollup.agg(F.count(F.lit(1)).alias("_rollup_rows")).withColumn("_k", F.lit(1))
        joined = joined.join(rollup_side, "_k").withColumn("rollup_rows", F.col("_rollup_rows"))
    valid = F.col("raw_rows") - F.col("rejected_rows")
    return joined.select(
        F.col("raw_rows").cast("bigint"),
        valid.cast("bigint").alias("valid_rows"),
        F.col("rejected_rows").cast("bigint"),
        F.col("silver_rows").cast("bigint"),
        (valid - F.col("silver_rows")).cast("bigint").alias("duplicates_removed"),
        F.col("null_customer_silver_rows").cast("bigint"),
        (F.col("silver_rows") - F.col("null_customer_silver_rows")).cast("bigint").alias("rollup_input_rows"),
        F.col("rollup_rows").cast("bigint"),
    )


def file_profile(raw: DataFrame, contract: Contract = CALLS) -> DataFrame:
    """One pass over bronze rows: per source file its rows, its rejected rows and the
    null-or-blank count of each critical column (``n_<column>``).  Rows per file,
    the null profile and the raw side of the reconciliation all sum this small
    table instead of reading the bronze rows again."""
    lineage = contract.lineage_column
    marked = raw.select(
        lineage,
        *[is_blank(c).alias(f"b_{c}") for c in contract.critical_columns],
        (parse_field("duration_seconds", "long", contract) < 0).alias("_rejected"),
    )
    return marked.groupBy(lineage).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("_rejected").alias("rejected_rows"),
        *[F.count_if(f"b_{c}").alias(f"n_{c}") for c in contract.critical_columns],
    )
