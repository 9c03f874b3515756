"""Sink jobs over ``call_records``: Parquet tables, CSV copies and the JSON report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import session as rsession
from ..contract import CUSTOMER_AGGREGATE_CSV_PATH, MEASURES, ROLLUP_SCHEMA
from ..operators import report
from ..operators.rollup import customer_rollup
from ..operators.silver import silver_detail
from ..sources.tables import call_records, stored
from . import publish


def _out(spark: SparkSession, output: str | None, label: str) -> str:
    return output or rsession.scratch_path(spark, label)


def parquet_sink(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Write silver/cdr_calls and silver/customer_aggregates; return the silver table read back."""
    rsession.prepare(spark)
    output = _out(spark, output, "parquet-sink")
    silver = publish.write_silver(silver_detail(call_records(spark, tables)), output)
    publish.write_rollup(customer_rollup(silver), output)
    return silver


def csv_sink(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Write csv/cdr_calls and csv/customer_aggregates as one headed file each; return the
    rollup CSV read back with the rollup's column types."""
    rsession.prepare(spark)
    output = _out(spark, output, "csv-sink")
    rsession.checkpoint_dir(spark)
    # Both copies read silver; a reliable checkpoint keeps the dedup from running twice.
    silver = silver_detail(call_records(spark, tables)).checkpoint()
    publish.write_csv_copies(silver, customer_rollup(silver), output)
    return publish.read_csv(spark, publish.location(output, CUSTOMER_AGGREGATE_CSV_PATH), ROLLUP_SCHEMA)


def report_sink(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Write the quality report over call_records as JSON; return the document read back."""
    output = _out(spark, output, "report-sink")
    quality_report(spark, tables, output)
    return publish.read_report(spark, output)


def quality_report(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Every figure of the quality report over call_records, one row each.

    The same figures, the output paths and the idempotency entry are written as a JSON
    document below ``output`` (a fresh folder of the checkpoint location when not given).
    """
    rsession.prepare(spark)
    raw = call_records(spark, tables)
    # One fingerprint shuffle: the reconciliation and the histograms read these columns.
    silver = stored(silver_detail(raw, columns=("customer_id",) + tuple(MEASURES)), "report-silver")
    figures = stored(report.quality_figures(raw, silver), "report-figures")
    document = report.report_document(figures.collect(), [], tables)
    publish.write_report(spark, document, _out(spark, output, "quality-report"))
    return figures
