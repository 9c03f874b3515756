"""Parquet tables of a data folder, read by name (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session as rsession
from ..contract import RAW_COLUMNS

#: Only a scan of fewer splits than this is spread: about 2 GB at Spark's default split size.
FEW_SPLITS = 16


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def spread(frame: DataFrame) -> DataFrame:
    """Spread a scan that arrives in fewer splits than the cluster has task slots.

    Parsing and fingerprinting are per-row CPU work done before the first
    shuffle; a table stored as a few row groups would otherwise run it in a
    handful of tasks.  A table of FEW_SPLITS splits or more is left alone,
    however many task slots there are, so no large table is ever shuffled here.
    """
    slots = frame.sparkSession.sparkContext.defaultParallelism
    if frame.rdd.getNumPartitions() >= min(slots, FEW_SPLITS):
        return frame
    # Hash on the scan's row id: balanced even when one row repeats a million times,
    # and, unlike round-robin, needs no sort to give the same split on a retry.
    return frame.repartition(slots, F.monotonically_increasing_id())


def stored(frame: DataFrame, label: str) -> DataFrame:
    """``frame`` written once below the checkpoint folder and read back.

    For small results that several later steps read.  Unlike a cached table it
    occupies no executor memory afterwards and survives lost executors.
    """
    path = rsession.scratch_path(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def call_records(spark: SparkSession, folder: str, keep=()) -> DataFrame:
    """Bronze call rows: the ten contract strings and source_file (plus ``keep``)."""
    return spread(read_table(spark, folder, "call_records").select(*RAW_COLUMNS, *keep))


def silver_calls(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "silver_calls")
