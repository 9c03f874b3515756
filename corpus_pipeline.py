"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and returns what it keeps of ``docs``; its
result is stored as Parquet and read again as the next stage's input, so ``docs`` is always
read from files.  The last stage returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callrefinery.llm.near_copies import near_copies
from callrefinery.llm.neighbours import fit_votes, score_texts, training_rows
from callrefinery.llm.outliers import text_outliers
from callrefinery.llm.packing import pack_texts
from callrefinery.llm.secrets import labelled_findings, redact, train_forest
from callrefinery.llm.tables import stored
from callrefinery.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the labelled neighbours vote down."""
    return score_texts(docs, fit_votes(training_rows(spark, folder))).where("score >= 0.5").select(docs.columns)


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a key for each row of its files, as doc_id may be null or repeated."""
    return docs.select("*", F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("row_key"))


def drop_outliers(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the base rules or are outliers in their language and source."""
    keyed = _keyed(docs)
    kept = text_outliers(keyed, "row_key").where("kept").select(F.col("doc_id").alias("row_key"))
    return keyed.join(kept, "row_key", "left_semi").drop("row_key")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    keyed = _keyed(docs)
    kept = near_copies(keyed, "row_key").where("doc_id = class_id").select(F.col("doc_id").alias("row_key"))
    return keyed.join(kept, "row_key", "left_semi").drop("row_key")


def remove_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    clean = redact(docs, train_forest(labelled_findings(spark)))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize and pack the documents into sequences of 2048 tokens."""
    return pack_texts(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("quality rules", drop_outliers),
    ("near copies", drop_near_copies),
    ("secrets", remove_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
