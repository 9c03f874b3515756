"""The data-quality report: figures as rows, and the nested JSON document built from them.

``quality_figures`` returns one row per figure (section, metric, subject,
value) as a lazy union of small aggregates.  ``report_document`` turns those
rows plus the header audit into the nested report; it only ever handles a
few rows per batch file, never call rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..contract import (
    CALLS,
    CUSTOMER_AGGREGATE_CSV_PATH,
    CUSTOMER_AGGREGATE_PATH,
    IDEMPOTENCY,
    MEASURES,
    OUTLIER_METHOD,
    SILVER_DETAIL_CSV_PATH,
    SILVER_DETAIL_PATH,
    Contract,
)
from ..sources.tables import stored
from . import profile, quantiles


def _figure(section: str, metric: str, subject, value) -> F.Column:
    return F.struct(
        F.lit(section).alias("section"),
        F.lit(metric).alias("metric"),
        (F.lit(subject) if isinstance(subject, str) else subject).cast("string").alias("subject"),
        value.cast("double").alias("value"),
    )


def _rows(frame: DataFrame, figures: list[F.Column]) -> DataFrame:
    return frame.select(F.inline(F.array(*figures)))


def quality_figures(raw: DataFrame, silver: DataFrame, reconciliation: DataFrame | None = None,
                    measures=MEASURES, contract: Contract = CALLS) -> DataFrame:
    """Every numeric figure of the report over raw (bronze) rows and their silver rows.

    The raw side is one pass (``profile.file_profile``, a row per file); the
    silver side is one aggregate plus the measure histograms.  A given
    ``reconciliation`` row replaces the one derived here.
    """
    c = F.col
    per_file = stored(profile.file_profile(raw, contract), "file-profile")
    crit = contract.critical_columns
    totals = per_file.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("raw_rows"),
        F.coalesce(F.sum("rejected_rows"), F.lit(0)).alias("rejected_rows"),
        *[F.coalesce(F.sum(f"n_{k}"), F.lit(0)).alias(f"n_{k}") for k in crit],
    )
    if reconciliation is None:
        silver_side = silver.agg(
            F.count(F.lit(1)).alias("silver_rows"),
            F.count_if(c("customer_id").isNull()).alias("null_customer_silver_rows"),
            F.count_distinct("customer_id").alias("rollup_rows"),
        )
        rec = totals.withColumn("_k", F.lit(1)).join(silver_side.withColumn("_k", F.lit(1)), "_k").select(
            "raw_rows", "rejected_rows", "null_customer_silver_rows", "rollup_rows", "silver_rows",
            (c("raw_rows") - c("rejected_rows") - c("silver_rows")).alias("duplicates_removed"),
            (c("silver_rows") - c("null_customer_silver_rows")).alias("rollup_input_rows"),
        )
    else:
        rec = reconciliation
    nulls = totals.select(
        "raw_rows",
        F.inline(F.array(*[F.struct(F.lit(k).alias("column_name"), c(f"n_{k}").alias("null_count")) for k in crit])),
    )
    share = F.when(c("raw_rows") > 0, F.bround(F.lit(100.0) * c("null_count") / c("raw_rows"), 2)).otherwise(F.lit(0.0))
    parts = [
        _rows(per_file, [_figure("input", "records_by_file", c(contract.lineage_column), c("rows"))]),
        _rows(
            rec,
            [
                _figure("quality_checks", "raw_record_count", "", c("raw_rows")),
                _figure("quality_checks", "negative_duration", "", c("rejected_rows")),
                _figure("quality_checks", "discarded_total", "", c("rejected_rows")),
                _figure("quality_checks", "duplicates_removed", "", c("duplicates_removed")),
                _figure("quality_checks", "customer_id_nulls_in_silver", "", c("null_customer_silver_rows")),
                _figure("outputs", "silver_detail_rows", "", c("silver_rows")),
                _figure("outputs", "customer_aggregate_rows", "", c("rollup_rows")),
                _figure("outputs", "customer_aggregate_input_rows", "", c("rollup_input_rows")),
            ],
        ),
        _rows(
            nulls,
            [
                _figure("quality_checks", "null_count", c("column_name"), c("null_count")),
                _figure("quality_checks", "null_percentage", c("column_name"), share),
            ],
        ),
    ]
    hist = quantiles.histograms(silver, measures)
    bound_rows = stored(quantiles.bounds(hist, measures), "quintile-bounds")
    parts.append(
        _rows(
            quantiles.rounded(bound_rows),
            [_figure("quality_checks", f"p{20 * k}", c("measure"), c(f"p{20 * k}")) for k in range(1, 5)],
        )
    )
    parts.append(
        _rows(
            quantiles.tail_counts(hist, bound_rows),
            [
                _figure("quality_checks", "lower_tail_count", c("measure"), c("lower_tail_count")),
                _figure("quality_checks", "upper_tail_count", c("measure"), c("upper_tail_count")),
                _figure("quality_checks", "outlier_candidate_count", c("measure"), c("outlier_candidate_count")),
            ],
        )
    )
    return reduce(DataFrame.unionByName, parts)


def header_figures(audit: DataFrame) -> DataFrame:
    """Per audited file, how many header names are unexpected and how many contract columns are missing."""
    subject = F.concat_ws("/", *[c for c in ("folder", "file_name") if c in audit.columns])
    return _rows(audit, [_figure("input", name, subject, F.size(name)) for name in ("unexpected_columns", "missing_columns")])


def report_document(figures: list, audit: list, input_path: str, measures=MEASURES) -> dict:
    """The nested report from collected figure rows and header-audit rows.

    ``figures`` are rows of ``quality_figures``; ``audit`` rows carry file_name,
    header_columns, unexpected_columns and missing_columns.
    """
    get = {(r["section"], r["metric"], r["subject"]): r["value"] for r in figures}

    def count(section, metric, subject=""):
        v = get.get((section, metric, subject))
        return None if v is None else int(v)

    critical = sorted({r["subject"] for r in figures if r["metric"] == "null_count"})
    quintile_report = {}
    for m in measures:
        q = {f"p{20 * k}": get.get(("quality_checks", f"p{20 * k}", m)) for k in range(1, 5)}
        quintile_report[m] = {
            "quintiles": q,
            "lower_tail_count": count("quality_checks", "lower_tail_count", m),
            "upper_tail_count": count("quality_checks", "upper_tail_count", m),
            "outlier_candidate_count": count("quality_checks", "outlier_candidate_count", m),
            "method": OUTLIER_METHOD,
        }
    negative = count("quality_checks", "negative_duration")
    return {
        "input": {
            "path": str(input_path),
            "files": {
                a["file_name"]: {
                    "columns": list(a["header_columns"]),
                    "unexpected_columns": list(a["unexpected_columns"]),
                    "missing_columns": list(a["missing_columns"]),
                }
                for a in audit
            },
            "records_by_file": {
                r["subject"]: int(r["value"]) for r in figures if r["metric"] == "records_by_file"
            },
        },
        "quality_checks": {
            "raw_record_count": count("quality_checks", "raw_record_count"),
            "critical_nulls": {
                col: {
                    "null_count": count("quality_checks", "null_count", col),
                    "null_percentage": get.get(("quality_checks", "null_percentage", col)),
                }
                for col in critical
            },
            "discarded_records": {"negative_duration": negative, "total": negative},
            "duplicates_removed": count("quality_checks", "duplicates_removed"),
            "customer_id_nulls_in_silver": count("quality_checks", "customer_id_nulls_in_silver"),
            "quintile_outlier_candidates": quintile_report,
        },
        "outputs": {
            "silver_detail_rows": count("outputs", "silver_detail_rows"),
            "customer_aggregate_rows": count("outputs", "customer_aggregate_rows"),
            "customer_aggregate_input_rows": count("outputs", "customer_aggregate_input_rows"),
            "silver_detail_path": SILVER_DETAIL_PATH,
            "customer_aggregate_path": CUSTOMER_AGGREGATE_PATH,
            "silver_detail_csv_path": SILVER_DETAIL_CSV_PATH,
            "customer_aggregate_csv_path": CUSTOMER_AGGREGATE_CSV_PATH,
        },
        "idempotency": dict(IDEMPOTENCY),
    }
