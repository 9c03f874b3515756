"""Writing the job's outputs: Parquet tables, single-file CSV copies and the JSON report.

Every write replaces earlier output at its fixed relative location below the caller's
output folder.  New data is written in full before it takes the old data's place (see
``replace``), so a stop leaves one of the two.  A whole run is written to a folder of its
own and published by one exchange of folders, so its outputs change together.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from .. import session as rsession
from ..contract import (
    CUSTOMER_AGGREGATE_CSV_PATH,
    CUSTOMER_AGGREGATE_PATH,
    REPORT_PATH,
    ROLLUP_SCHEMA,
    SILVER_DETAIL_CSV_PATH,
    SILVER_DETAIL_PATH,
    SILVER_SCHEMA,
)
from ..sources import csv_files
from . import replace

#: The report as a table: file and column names are keys of maps, so any names can be read.
REPORT_SCHEMA = """
input struct<path: string,
  files: map<string, struct<columns: array<string>, unexpected_columns: array<string>, missing_columns: array<string>>>,
  records_by_file: map<string, bigint>>,
quality_checks struct<raw_record_count: bigint,
  critical_nulls: map<string, struct<null_count: bigint, null_percentage: double>>,
  discarded_records: struct<negative_duration: bigint, total: bigint>,
  duplicates_removed: bigint, customer_id_nulls_in_silver: bigint,
  quintile_outlier_candidates: map<string, struct<quintiles: map<string, double>, lower_tail_count: bigint,
    upper_tail_count: bigint, outlier_candidate_count: bigint, method: string>>>,
outputs struct<silver_detail_rows: bigint, customer_aggregate_rows: bigint, customer_aggregate_input_rows: bigint,
  silver_detail_path: string, customer_aggregate_path: string, silver_detail_csv_path: string,
  customer_aggregate_csv_path: string>,
idempotency map<string, string>
"""

# CSV options used both to write and to read back, so special doubles and padded
# text survive the round trip.
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
    "nanValue": "NaN",
}


def location(output: str, relative: str) -> str:
    return f"{output.rstrip('/')}/{relative}"


def _write_parquet(frame: DataFrame, path: str) -> None:
    staged = rsession.beside(path, "staged")
    frame.write.parquet(staged)
    replace.replace_folder(frame.sparkSession, path, staged)


def write_silver(silver: DataFrame, output: str) -> DataFrame:
    """Replace silver/cdr_calls (unpartitioned Parquet) and return it read back."""
    _write_parquet(silver, location(output, SILVER_DETAIL_PATH))
    return read_silver(silver.sparkSession, output)


def read_silver(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(SILVER_SCHEMA).parquet(location(output, SILVER_DETAIL_PATH))


def write_rollup(rollup: DataFrame, output: str, sort: bool = True) -> DataFrame:
    """Replace silver/customer_aggregates, range-sorted by customer_id, and read it back."""
    _write_parquet(rollup.orderBy("customer_id") if sort else rollup, location(output, CUSTOMER_AGGREGATE_PATH))
    return read_rollup(rollup.sparkSession, output)


def read_rollup(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(ROLLUP_SCHEMA).parquet(location(output, CUSTOMER_AGGREGATE_PATH))


def write_csv(frame: DataFrame, path: str) -> None:
    """Replace the folder ``path`` with one headed CSV file."""
    staged = rsession.beside(path, "staged")
    csv_files.write_csv_file(frame, f"{staged}/part-00000.csv", CSV_OPTIONS)
    replace.replace_folder(frame.sparkSession, path, staged)


def write_csv_copies(silver: DataFrame, rollup: DataFrame, output: str) -> None:
    write_csv(silver, location(output, SILVER_DETAIL_CSV_PATH))
    write_csv(rollup.orderBy("customer_id"), location(output, CUSTOMER_AGGREGATE_CSV_PATH))


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)


def write_report(spark: SparkSession, document: dict, output: str) -> str:
    """Store the report at reports/data_quality_report.json, keys sorted, nulls kept."""
    path = location(output, REPORT_PATH)
    text = json.dumps(document, indent=2, sort_keys=True, allow_nan=True) + "\n"
    parent = path.rsplit("/", 1)[0]
    if not rsession.path_exists(spark, parent):
        rsession.mkdirs(spark, parent)
    rsession.write_text(spark, path, text)
    return path


def read_report(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(REPORT_SCHEMA).option("multiLine", "true").json(location(output, REPORT_PATH))


#: What a run writes at the top of its output folder; anything else there is left alone.
RUN_ENTRIES = {"silver", "csv", "reports", "_run.json"}


def publish_run(spark: SparkSession, staged: str, output: str, complete: bool) -> None:
    """Put the outputs written to ``staged`` in the place of the last run's at ``output``, all at once.

    ``_run.json`` beside them says "complete", or "partial" for a run that was asked for some
    outputs only.
    """
    state = "complete" if complete else "partial"
    rsession.write_text(spark, location(staged, "_run.json"), json.dumps({"state": state}) + "\n")
    replace.replace_folder(spark, output, staged, owned=RUN_ENTRIES)
