"""Taking back batch files that turn out faulty after their calls were merged.

A record that several files deliver has one row in the silver table, from the smallest file
name.  Taking that file back must bring the record back under the next name, so a call
store also keeps the rows that lost.  Its folder holds

* ``cdr_calls``: the silver table,
* ``other_copies``: the other files' rows of records that the silver table has,
* ``customer_aggregates``: the customer rollup.

Both row tables are partitioned by ingestion date, which the fingerprint covers, so all
copies of a record lie under one date and a recall rewrites only the dates of its files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import session as rsession
from ..contract import CALLS, SILVER_COLUMNS, SILVER_SCHEMA
from ..operators.normalize import normalize
from ..operators.rollup import customer_rollup
from ..operators.silver import enrich, valid_duration_filter
from ..sources.tables import call_records, stored
from . import replace

CALL_TABLE, COPY_TABLE, ROLLUP_TABLE = "cdr_calls", "other_copies", "customer_aggregates"
DATE = "ingestion_date"
#: How Spark names the partition of a null date.
NO_DATE = "__HIVE_DEFAULT_PARTITION__"


def _copies(raw: DataFrame) -> DataFrame:
    """One silver-shaped row per record and file, combined map-side.

    Until the rows are written the fingerprint is kept as bytes, half as long as its text.
    """
    rows = enrich(valid_duration_filter(normalize(raw, CALLS)), CALLS).withColumn("record_hash", F.unhex("record_hash"))
    others = [c for c in SILVER_COLUMNS if c not in ("record_hash", "source_file")]
    kept = rows.groupBy("record_hash", "source_file").agg(F.min(F.struct(*others)).alias("row"))
    return kept.select("record_hash", "source_file", "row.*")


def _first(copies: DataFrame) -> DataFrame:
    """``copies`` with ``first``: whether the row comes from its record's smallest file name."""
    by_file = Window.partitionBy("record_hash").orderBy("source_file")
    return copies.select(*SILVER_COLUMNS, (F.row_number().over(by_file) == 1).alias("first"))


def _write(copies: DataFrame, store: str) -> None:
    """Write the first rows to the silver table of a new store and the others to its other copies, in one pass."""
    spark = copies.sparkSession
    dealt = copies.withColumn("table", F.when(F.col("first"), F.lit(CALL_TABLE)).otherwise(F.lit(COPY_TABLE))).drop("first")
    text = F.lower(F.hex("record_hash"))
    dealt.hint("rebalance", "table", DATE).withColumn("record_hash", text).write.partitionBy("table", DATE).parquet(store)
    for table in (CALL_TABLE, COPY_TABLE):
        written = f"{store}/table={table}"
        if not rsession.path_exists(spark, written):
            rsession.mkdirs(spark, f"{store}/{table}")
        elif not rsession.rename(spark, written, f"{store}/{table}"):
            raise OSError(f"could not rename {written}")


def _read(spark: SparkSession, store: str, table: str) -> DataFrame:
    return spark.read.schema(SILVER_SCHEMA).parquet(f"{store}/{table}").select(*SILVER_COLUMNS)


def read_calls(spark: SparkSession, store: str) -> DataFrame:
    """The silver table of a call store."""
    replace.settle(spark, store)
    return _read(spark, store, CALL_TABLE)


def read_rollup(spark: SparkSession, store: str) -> DataFrame:
    """The customer rollup of a call store."""
    replace.settle(spark, store)
    return spark.read.parquet(f"{store}/{ROLLUP_TABLE}")


def store_calls(spark: SparkSession, raw: DataFrame, store: str) -> None:
    """Build a call store from bronze rows, in the place of whatever is at ``store``."""
    rsession.prepare(spark)
    staged = rsession.beside(store, "staged")
    _write(_first(_copies(raw)), staged)
    customer_rollup(_read(spark, staged, CALL_TABLE)).write.parquet(f"{staged}/{ROLLUP_TABLE}")
    replace.replace_folder(spark, store, staged)


def recall_files(spark: SparkSession, store: str, files: DataFrame) -> int:
    """Leave the call store as if the batch files named in ``files`` (source_file) had never landed.

    Records that other files hold stay, under the smallest remaining file name; the rollup
    follows.  Names are compared exactly, and unknown ones change nothing, so a recall can
    be repeated.  All tables change in one commit.  Returns how many dates were rewritten.
    """
    rsession.prepare(spark)
    replace.settle(spark, store)
    files = files.select("source_file").where(F.col("source_file").isNotNull()).distinct()
    calls, copies = _read(spark, store, CALL_TABLE), _read(spark, store, COPY_TABLE)
    # One row per date that the files touch.
    dates = [r[0] for r in calls.unionByName(copies).join(files, "source_file", "left_semi").select(DATE).distinct().collect()]
    if not dates:
        return 0
    touched = F.coalesce(F.col(DATE).isin([d for d in dates if d]), F.lit(None in dates))
    staged = rsession.beside(store, "staged")
    # Only a record that loses its row needs another: the first of the copies that are left.
    as_bytes = F.unhex("record_hash").alias("record_hash")
    lost = calls.where(touched).join(files, "source_file", "left_semi").select(as_bytes, F.lit(True).alias("lost"))
    left = _first(copies.where(touched).join(files, "source_file", "left_anti").withColumn("record_hash", as_bytes))
    _write(left.join(lost, "record_hash", "left").select(*SILVER_COLUMNS, (F.col("first") & F.col("lost").isNotNull()).alias("first")), staged)
    # All other rows stay under their date, so they are copied without being dealt out anew.
    calls.where(touched).join(files, "source_file", "left_anti").write.mode("append").partitionBy(DATE).parquet(f"{staged}/{CALL_TABLE}")
    corrected = _read(spark, store, CALL_TABLE).where(~touched).unionByName(_read(spark, staged, CALL_TABLE))
    customer_rollup(corrected).write.parquet(f"{staged}/{ROLLUP_TABLE}")

    aside = rsession.beside(store, "replaced")
    moves = []
    for table in (CALL_TABLE, COPY_TABLE):
        old, new = ({name for name, _, is_dir in rsession.list_dir(spark, f"{at}/{table}") if is_dir} for at in (store, staged))
        for name in sorted(f"{DATE}={d.isoformat() if d else NO_DATE}" for d in dates):
            moves += [(f"{store}/{table}/{name}", f"{aside}/{table}/{name}")] if name in old else []
            moves += [(f"{staged}/{table}/{name}", f"{store}/{table}/{name}")] if name in new else []
    moves += [(f"{store}/{ROLLUP_TABLE}", f"{aside}/{ROLLUP_TABLE}"), (f"{staged}/{ROLLUP_TABLE}", f"{store}/{ROLLUP_TABLE}")]
    replace.commit(spark, store, moves)
    return len(dates)


def mostly_rejected_files(raw: DataFrame) -> DataFrame:
    """The files (source_file) whose share of rows with a negative duration is above that share in all rows."""
    rejected = F.count_if(F.col("duration_seconds") < 0).alias("rejected")
    per_file = stored(normalize(raw).groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"), rejected), "file-shares")
    rows, bad = per_file.agg(F.sum("rows"), F.sum("rejected")).first()
    # Cross-multiplied in decimals: exact, however many rows there are.
    share = F.col("rejected").cast("decimal(19,0)") * F.lit(rows or 0).cast("decimal(19,0)")
    whole = F.col("rows").cast("decimal(19,0)") * F.lit(bad or 0).cast("decimal(19,0)")
    return per_file.where(share > whole).select("source_file")


def batch_recall(spark: SparkSession, tables: str, store: str | None = None) -> DataFrame:
    """Store the calls of call_records, take back the files with unusually many rejected rows,
    and return the silver table as it then lies in the store."""
    rsession.prepare(spark)
    store = store or rsession.scratch_path(spark, "recall") + "/calls"
    raw = call_records(spark, tables)
    store_calls(spark, raw, store)
    recall_files(spark, store, mostly_rejected_files(raw))
    return read_calls(spark, store)
