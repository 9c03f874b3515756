"""Keeping a stored silver table current: merge by fingerprint, partition overwrite, backfill.

Merge rule: one row per record_hash; an incoming row replaces the stored one
only when its source_file is smaller in UTF-8 byte order, otherwise the
stored row stays unchanged.  The result is independent of the order in which
batches arrive, so replays and restarts are harmless.

A merge only ever appends.  It adds the rows that are new or win over the
stored ones, and ``read_silver`` returns the winner of each fingerprint.  No
stored file is deleted or rewritten, so a stop at any moment leaves either the
old table or the new one, and a merge that runs again adds what is missing.
``compact_silver`` writes the winners alone to a new table when superseded rows
or small files have piled up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from .. import session as rsession
from ..contract import SILVER_COLUMNS, SILVER_SCHEMA
from ..functions import utc_date
from ..operators import silver_table
from ..operators.normalize import normalize
from ..operators.silver import silver_detail
from . import replace

#: Tables that this module creates are partitioned by the ingestion date.  The fingerprint
#: covers that date, so a merge reads the stored keys of its own dates only.
DATE = "ingestion_date"
#: How Spark names the partition of a null date.
NO_DATE = "__HIVE_DEFAULT_PARTITION__"


def _stored(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(SILVER_SCHEMA).parquet(table).select(*SILVER_COLUMNS)


def read_silver(spark: SparkSession, table: str) -> DataFrame:
    """The current rows of a merged table: the smallest source_file of each fingerprint."""
    values = [c for c in SILVER_COLUMNS if c not in ("record_hash", "source_file")]
    row = F.struct("source_file", *values)
    return _stored(spark, table).groupBy("record_hash").agg(F.min(row).alias("row")).select(
        *(F.col(c) if c == "record_hash" else F.col(f"row.{c}").alias(c) for c in SILVER_COLUMNS)
    )


def _stored_dates(spark: SparkSession, table: str, parts: list[str], dates: list | None) -> DataFrame | None:
    """The stored rows of some ingestion dates, without listing the other dates' files; None if there are none."""
    wanted = {f"{DATE}={d.isoformat() if d else NO_DATE}" for d in dates or []}
    paths = [f"{table.rstrip('/')}/{name}" for name in parts if name in wanted]
    return spark.read.schema(SILVER_SCHEMA).option("basePath", table).parquet(*paths).select(*SILVER_COLUMNS) if paths else None


def _append(rows: DataFrame, table: str, by_date: bool) -> None:
    write = rows.write.mode("append")
    (write.partitionBy(DATE) if by_date else write).parquet(table)


def _is_dated(spark: SparkSession, table: str) -> bool:
    return any(is_dir and name.startswith(f"{DATE}=") for name, _, is_dir in rsession.list_dir(spark, table))


def merge_silver(spark: SparkSession, table: str, updates: DataFrame, dates: list | None = None) -> dict:
    """Upsert silver rows (one per record_hash) into the Parquet table at ``table``.

    A missing or empty table is begun, partitioned by ingestion date; a given table
    keeps its layout.  ``dates`` names the ingestion dates of ``updates`` (null is a date of
    its own) where the caller knows them; otherwise they are looked up first.  Returns counts
    of inserted and replaced rows.
    """
    rsession.prepare(spark)
    updates = updates.select(*SILVER_COLUMNS)
    parts = [n for n, _, _ in rsession.list_dir(spark, table) if not n.startswith(("_", "."))]
    dated = not parts or _is_dated(spark, table)
    held = []
    try:
        if dated and parts and dates is None:
            updates = updates.persist()
            held.append(updates)
            dates = [r[0] for r in updates.select(DATE).distinct().collect()]
        stored = _stored_dates(spark, table, parts, dates) if dated else _stored(spark, table)
        if stored is None:
            fresh = updates.withColumn("_stored_file", F.lit(None).cast("string"))
        else:
            known = stored.groupBy("record_hash").agg(F.min("source_file").alias("_stored_file"))
            joined = updates.join(known, "record_hash", "left")
            fresh = joined.where(F.col("_stored_file").isNull() | (F.col("source_file") < F.col("_stored_file")))
        if dated:
            # Spark splits a large date over several tasks and joins small ones.
            fresh = fresh.hint("rebalance", DATE)
        else:
            # An empty write would leave an empty file here.
            fresh = fresh.persist()
            held.append(fresh)
            if fresh.isEmpty():
                return {"inserted": 0, "replaced": 0}
        # Counted while they are written, so that the rows are worked out once.
        seen = Observation()
        fresh = fresh.observe(seen, F.count("*").alias("n"), F.count("_stored_file").alias("replaced"))
        _append(fresh.select(*SILVER_COLUMNS), table, dated)
        return {"inserted": seen.get["n"] - seen.get["replaced"], "replaced": seen.get["replaced"]}
    finally:
        for frame in held:
            frame.unpersist()


def compact_silver(spark: SparkSession, table: str, target: str) -> DataFrame:
    """Write the current rows of ``table`` to the new table ``target``, one row per fingerprint.

    ``target`` must not exist.  Readers change over to it once it is complete, and
    the old table can then be removed by its owner.
    """
    read_silver(spark, table).hint("rebalance", DATE).write.partitionBy(DATE).parquet(target)
    return _stored(spark, target)


def rewrite_in_files(spark: SparkSession, table: str, files: int) -> DataFrame:
    """Rewrite the table at its own location as ``files`` data files; no row or value changes.

    For tables that many merges and appends left in small files.  The new files are written in
    full before they take the old ones' place, so a stop midway loses and doubles no row.
    ``table`` is an unpartitioned Parquet folder, or one partition of a larger table.
    Returns the table read back, with ``data_file``, the file that holds each row.
    """
    replace.settle(spark, table)
    staged = rsession.beside(table, "staged")
    spark.read.parquet(table).repartition(files).write.parquet(staged)
    replace.replace_folder(spark, table, staged)
    return spark.read.parquet(table).select("*", F.col("_metadata.file_name").alias("data_file"))


def repair_silver(spark: SparkSession, table: str) -> DataFrame:
    """Bring the silver table at ``table`` in line with the silver rules, in place, without its batches.

    For tables that older versions of the job wrote.  The repaired table is written in full before
    it takes the old one's place, so a stop midway loses and doubles no row.  A table partitioned
    by ingestion date stays so.  Returns the table read back.
    """
    rsession.prepare(spark)
    replace.settle(spark, table)
    staged = rsession.beside(table, "staged")
    rows = silver_table.repaired(_stored(spark, table))
    if _is_dated(spark, table):
        rows.hint("rebalance", DATE).write.partitionBy(DATE).parquet(staged)
    else:
        rows.write.parquet(staged)
    replace.replace_folder(spark, table, staged)
    return _stored(spark, table)


def overwrite_partitions(spark: SparkSession, table: str, rows: DataFrame, column: str = DATE) -> DataFrame:
    """Write ``rows`` into the table partitioned by ``column``, replacing only the
    partitions the rows contain (a null value is a partition of its own)."""
    rsession.prepare(spark)
    (
        rows.select(*SILVER_COLUMNS)
        .hint("rebalance", column)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(table)
    )
    return _stored(spark, table)


def backfill_by_day(spark: SparkSession, raw: DataFrame, table: str) -> DataFrame:
    """Rebuild silver day by day: the bronze rows of each landing day, oldest first, become
    silver rows that are merged into the table built so far.

    The rows are first laid out by landing day, so each day reads its own rows only.  A marker
    per finished day is written after its merge; a restart skips marked days and resumes at the
    first unfinished one.  Rerunning a day changes nothing, as the merge is idempotent.
    """
    rsession.prepare(spark)
    progress = f"{table.rstrip('/')}_progress"
    done = {name.removesuffix(".done") for name, _, _ in rsession.list_dir(spark, progress)}
    tagged = raw.withColumn("_day", utc_date("landed_at").cast("string")).drop("landed_at")
    if done:
        tagged = tagged.where(~F.col("_day").isin(*done))
    by_day = rsession.scratch_path(spark, "landing-days")
    try:
        tagged.hint("rebalance", "_day").write.partitionBy("_day").parquet(by_day)
        rows = spark.read.schema(tagged.schema).parquet(by_day)
        dates: dict[str, list] = {}
        for day, date in normalize(rows, keep=("_day",)).select("_day", DATE).distinct().collect():
            dates.setdefault(day, []).append(date)
        for day in sorted(dates):
            bronze = spark.read.schema(raw.drop("landed_at").schema).parquet(f"{by_day}/_day={day}")
            merge_silver(spark, table, silver_detail(bronze), dates[day])
            rsession.write_text(spark, f"{progress}/{day}.done", day)
    finally:
        rsession.delete_own(spark, by_day)
    return read_silver(spark, table)
