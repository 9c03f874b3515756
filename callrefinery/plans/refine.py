"""The whole batch job: landed batches to silver calls, customer rollup, CSV copies and report.

The silver table is built once (one fingerprint shuffle) and written; the
rollup, the CSV copies and the report all read the written table back, so a
lost executor re-reads Parquet instead of repeating the dedup, and the report
agrees with what was published.  A run writes to a folder of its own and takes the
previous run's place only when it is finished, all outputs at once: a stop at any moment
leaves one whole run.  The same input gives the same output (content fingerprints as
keys, full replacement), so a rerun ends in the state of one clean run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session as rsession
from ..contract import CALLS, SILVER_COLUMNS, Contract
from ..operators import report
from ..operators.rollup import customer_rollup
from ..operators.normalize import normalize
from ..operators.silver import enrich, silver_detail, valid_duration_filter
from ..sources import csv_files, landing
from ..sources.tables import read_table, spread, stored
from . import publish

ALL_OUTPUTS = ("silver", "rollup", "csv", "report")


@dataclass(frozen=True)
class RefineResult:
    """Tables and report of one run; written tables are read back from their place."""

    output: str | None
    silver: DataFrame
    rollup: DataFrame
    report: dict | None
    #: The report's figures as rows, with those of the header audit.
    figures: DataFrame | None


def refine(spark: SparkSession, raw: DataFrame, audit: DataFrame, output: str | None, input_path: str,
           outputs=ALL_OUTPUTS, contract: Contract = CALLS) -> RefineResult:
    """Run the job over ingested raw rows and their header audit.

    ``outputs`` names the outputs to write, in job order; writing a prefix of
    ALL_OUTPUTS is how a run stops early, and a later full run replaces it.  Without
    an ``output`` folder nothing is published; the tables and the report are returned.
    """
    rsession.prepare(spark)
    written = outputs if output else ()
    staged = rsession.beside(output, "run") if output else None
    silver = silver_detail(raw, contract)
    silver = publish.write_silver(silver, staged) if "silver" in written else stored(silver, "silver")
    rollup = customer_rollup(silver)
    if "rollup" in written:
        rollup = publish.write_rollup(rollup, staged)
    if "csv" in written:
        publish.write_csv_copies(silver, rollup, staged)
    document = figures = None
    if "report" in outputs:
        figures = stored(report.quality_figures(raw, silver, contract=contract).unionByName(report.header_figures(audit)), "report-figures")
        files = audit.select("file_name", "header_columns", "unexpected_columns", "missing_columns").collect()
        document = report.report_document(figures.collect(), files, input_path)
    if "report" in written:
        publish.write_report(spark, document, staged)
    if output:
        publish.publish_run(spark, staged, output, complete=set(ALL_OUTPUTS) <= set(outputs))
        silver = publish.read_silver(spark, output) if "silver" in written else silver
        rollup = publish.read_rollup(spark, output) if "rollup" in written else customer_rollup(silver)
    return RefineResult(output, silver, rollup, document, figures)


def refine_folder(spark: SparkSession, input_folder, output: str | None = None, outputs=ALL_OUTPUTS) -> RefineResult:
    """The job over a CSV batch file, a folder of them, or a list of either."""
    raw, audit = csv_files.ingest_folder(spark, input_folder)
    label = input_folder if isinstance(input_folder, str) else ",".join(input_folder)
    return refine(spark, raw, audit, output, label, outputs)


def refine_landing(spark: SparkSession, files: DataFrame, lines: DataFrame, output: str | None, input_path: str,
                   outputs=ALL_OUTPUTS) -> RefineResult:
    """The job over landed batches held as a file listing and a line table."""
    landing.check_every_folder_has_batches(files)
    raw = landing.ingest(files, lines)
    audit = landing.header_drift(files, lines)
    return refine(spark, raw, audit, output, input_path, outputs)


def _landing_tables(spark: SparkSession, tables: str):
    rsession.prepare(spark)
    return read_table(spark, tables, "batch_files"), spread(read_table(spark, tables, "batch_lines"))


def refine_batches(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Run the whole job on the landed batches of ``tables``; return the written silver table.

    Without ``output`` the job writes below a fresh folder of the session's
    checkpoint location.
    """
    files, lines = _landing_tables(spark, tables)
    output = output or rsession.scratch_path(spark, "refine")
    return refine_landing(spark, files, lines, output, tables).silver


def refine_rerun(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """A run that stops after its first writes, then a full run into the same location;
    returns the silver table as read back after the second run."""
    files, lines = _landing_tables(spark, tables)
    output = output or rsession.scratch_path(spark, "refine-rerun")
    refine_landing(spark, files, lines, output, tables, outputs=("silver", "rollup"))
    refine_landing(spark, files, lines, output, tables)
    return publish.read_silver(spark, output)


def refine_dry_run(spark: SparkSession, tables: str) -> DataFrame:
    """The figures that a run on the landed batches would report, without publishing anything."""
    files, lines = _landing_tables(spark, tables)
    return refine_landing(spark, files, lines, None, tables).figures


def silver_by_file(files: DataFrame, lines: DataFrame, contract: Contract = CALLS) -> DataFrame:
    """The silver table of every file taken as the job's only input, all in one run: path and the silver columns.

    Files of any folder and extension are read; a record that several files hold appears once for each.
    """
    raw = landing.ingest(files, lines, contract, keep=("path",), choose=landing.readable_files)
    rows = enrich(valid_duration_filter(normalize(raw, contract, keep=("path",))), contract)
    values = [c for c in SILVER_COLUMNS if c != "record_hash"]
    return rows.groupBy("path", "record_hash").agg(F.min(F.struct(*values)).alias("row")).select("path", "record_hash", "row.*")


def refine_single_file(spark: SparkSession, tables: str) -> DataFrame:
    """What an upload trigger's run yields for each landed file."""
    return silver_by_file(*_landing_tables(spark, tables))
