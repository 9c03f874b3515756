"""Quality classifier: labelled neighbours vote in a latent-semantic space.

A text is the vector of its hashed byte-pair counts, damped, weighted by inverse
document frequency and projected on the leading singular directions of the labelled
texts (latent semantic analysis), with the share of words that repeat the word
before them as one more coordinate, which byte pairs cannot show.  The labelled vectors are broadcast; every document
is compared with all of them in blocks, and its nearest ones vote with their cosine
similarity as weight.

The labelled set is bounded: at most ``most_labelled`` rows, those with the smallest
hash of their text, train the model, so the broadcast has a fixed size at any scale.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ..sources.tables import read_table
from .textblocks import blocks

#: Labelled rows that vote, at most.
MOST_LABELLED = 4000
#: Hashed byte-pair features, and dimensions of the latent space.
FEATURES = 4096
DIMENSIONS = 48
#: Weight of repetition beside the latent vector of length one.
REPETITION = 2.0
#: Neighbours that vote on a text.
VOTERS = 15
#: Texts compared at once: their dense feature rows take 16 KB each.
_TEXTS = 256


@dataclass
class VotingModel:
    """Labelled vectors (unit length, one per row), their labels, and the projection."""

    idf: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    prior: float


def _counts(block) -> np.ndarray:
    """A dense row per text: hashed counts of neighbouring byte pairs, then the per mille of repeated words."""
    n, data = len(block), block.data
    rows = np.zeros((n, FEATURES + 1), np.float32)
    if len(data) < 2:
        return rows
    pair = (data[:-1].astype(np.int64) * 311 + data[1:].astype(np.int64) * 17) % FEATURES
    text = np.repeat(np.arange(n), np.diff(block.offsets))
    inside = text[:-1] == text[1:]
    rows[:, :-1] = np.bincount((text[:-1] * FEATURES + pair)[inside], minlength=n * FEATURES).reshape(n, FEATURES)
    text, start, end = block.words()
    words = block.hashes(start, end)
    again = text[1:][(text[1:] == text[:-1]) & (words[1:] == words[:-1])]
    rows[:, -1] = 1000 * np.bincount(again, minlength=n) / np.maximum(np.bincount(text, minlength=n), 1)
    return rows


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _vectors(terms: np.ndarray, repeats: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Unit vectors from weighted terms and the per mille of repeated words."""
    return _unit(np.concatenate([_unit(terms @ directions), repeats[:, None] * np.float32(REPETITION / 1000)], axis=1))


def _fit(counts: np.ndarray, labels: np.ndarray) -> VotingModel:
    """The model of texts given by their rows of _counts."""
    idf = (np.log((1 + len(counts)) / (1 + (counts[:, :-1] > 0).sum(0))) + 1).astype(np.float32)
    # One array of single floats, changed in place: the only large one beside the counts.
    terms = counts[:, :-1].astype(np.float32)
    np.log1p(terms, out=terms)
    terms *= idf
    terms /= np.maximum(np.sqrt(np.einsum("ij,ij->i", terms, terms))[:, None], 1e-12)
    # Leading right singular vectors by subspace iteration.
    basis = np.random.default_rng(7).standard_normal((FEATURES, DIMENSIONS)).astype(np.float32)
    for _ in range(12):
        basis = np.linalg.qr(terms.T @ (terms @ basis))[0]
    return VotingModel(idf, basis, _vectors(terms, counts[:, -1], basis), labels, float(labels.mean()))


def fit_votes(labelled: DataFrame, most_labelled: int = MOST_LABELLED) -> VotingModel:
    """Fit on columns ``text`` and ``label`` (0 or 1); rows with another label are left out.

    The chosen rows, ``most_labelled`` at most, are fitted in one task, and only the
    finished model reaches the Spark driver.  Without labelled rows every text scores 0.5.
    """

    def fit(batches):
        counts, labels = [], []
        for batch in batches:
            labels += batch.column("label").to_pylist()
            counts += [np.minimum(_counts(b), 60000).astype(np.uint16) for b in blocks(batch.column("text"), most_texts=_TEXTS)]
        if labels:
            model = _fit(np.concatenate(counts), np.array(labels, np.float32))
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], ["model"])

    usable = labelled.where(F.col("label").isin(0, 1)).select("text", F.col("label").cast("int").alias("label"))
    # A share of the hash range first, so that the final sort only sees about as many rows as it keeps.
    share = min(1.0, 1.2 * most_labelled / max(1, usable.count()))
    ordered = F.col("order")
    chosen = (
        usable.withColumn("order", F.xxhash64("text"))
        .where(ordered <= int(-(2**63) + share * (2**64 - 2**12)))
        .orderBy(ordered, "label")
        .limit(most_labelled)
    )
    fitted = chosen.select("text", "label").coalesce(1).mapInArrow(fit, "model binary").first()
    if fitted:
        return pickle.loads(fitted["model"])
    empty = np.zeros((0, DIMENSIONS + 1), np.float32)
    return VotingModel(np.ones(FEATURES, np.float32), np.zeros((FEATURES, DIMENSIONS), np.float32), empty, np.zeros(0, np.float32), 0.5)


def _scores(model: VotingModel, counts: np.ndarray, voters: int) -> np.ndarray:
    vectors = _vectors(np.log1p(counts[:, :-1]) * model.idf, counts[:, -1], model.directions)
    if not len(model.labels):
        return np.full(len(vectors), model.prior)
    alike = vectors @ model.vectors.T
    k = min(voters, alike.shape[1])
    nearest = np.argpartition(-alike, k - 1, axis=1)[:, :k] if k < alike.shape[1] else np.tile(np.arange(k), (len(alike), 1))
    weight = np.maximum(np.take_along_axis(alike, nearest, 1), 0).astype(np.float64)
    total = weight.sum(1)
    votes = (weight * model.labels[nearest]).sum(1)
    return np.where(total > 1e-9, votes / np.maximum(total, 1e-9), model.prior).clip(0, 1)


def score_texts(frame: DataFrame, model: VotingModel, voters: int = VOTERS) -> DataFrame:
    """``frame`` with a column ``score`` (an existing one is replaced): the weighted share of label 1
    among the nearest labelled texts.

    Null, empty and one-byte texts resemble nothing and score the share of label 1
    in the training rows.  Equal texts have equal scores.
    """
    spark = frame.sparkSession
    shared = spark.sparkContext.broadcast(model)
    kept = frame.drop("score")
    names = kept.columns

    def score(batches):
        for batch in batches:
            scores = [_scores(shared.value, _counts(b), voters) for b in blocks(batch.column(names.index("text")), most_texts=_TEXTS)]
            scores = np.concatenate(scores) if scores else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*names, "score"])

    return kept.mapInArrow(score, StructType([*kept.schema.fields, StructField("score", DoubleType())]))


def training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled texts open to training: a third of the ids, by checksum, is held out."""
    labels = read_table(spark, folder, "labels").where(~held_out()).select("doc_id", F.col("quality").alias("label"))
    return read_table(spark, folder, "documents").select("doc_id", "text").join(labels, "doc_id")


def held_out():
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, with the flag of those never used in training."""
    scored = score_texts(read_table(spark, folder, "documents").select("doc_id", "text"), fit_votes(training_rows(spark, folder)))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
