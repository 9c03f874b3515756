"""Tables that an operator reads more than once, written to the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import scratch_path


def stored(frame: DataFrame, label: str) -> DataFrame:
    """``frame`` written once as Parquet below ``spark.checkpoint.dir`` and read back.

    Its rows survive lost executors and are not computed again.  The folder has a
    fresh name and stays until the checkpoint folder is cleared after the job.
    """
    spark = frame.sparkSession
    path = scratch_path(spark, label)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
