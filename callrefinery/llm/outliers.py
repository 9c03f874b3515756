"""Quality rules: robust multivariate outliers among the text statistics of each language and source.

Every text gets a vector of four transformed statistics: the logarithm of its mean
word length, symbols per word, repeated lines, and the share of words in repeated
three-word windows.  A minimum-covariance-determinant estimate per language and
source gives the centre and spread of the ordinary texts, unmoved by a minority of
junk; texts whose Mahalanobis distance exceeds a chi-squared quantile are rejected.

The estimate uses every row.  Groups are dealt into random blocks of about
``BLOCK_ROWS`` rows, each block is fitted in one task, and the block estimates are
averaged, so a source that holds a third of all rows is no single task's work.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .tables import stored
from .textblocks import SPACE, blocks, mix, repeated, windows

#: Rows fitted together; the determinant search needs no more to be stable.
BLOCK_ROWS = 1000
#: Sources with fewer texts in a language are fitted together.
LEAST_GROUP = 30
#: Smallest standard deviation taken for each statistic: differences below it are never odd by themselves.
FLOORS = (0.08, 0.5, 0.6, 0.12)
#: Chi-squared value with four degrees of freedom that one ordinary text in about a million exceeds.
MOST_DISTANCE = 33.4

_SYMBOL = np.zeros(256, bool)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SIZE = len(FLOORS)
_MEANS = [f"m{i}" for i in range(_SIZE)]
_COVARIANCES = [f"c{i}{j}" for i in range(_SIZE) for j in range(i, _SIZE)]


def _count(block) -> np.ndarray:
    """One row per text: the five counts named in _COUNTS."""
    n = len(block)
    text, start, end = block.words()
    words = block.hashes(start, end)
    of_byte = np.repeat(np.arange(n), np.diff(block.offsets))
    letter = ~SPACE[block.data] & ((block.data & 0xC0) != 0x80)

    at, keys = windows(text, words, 3)
    again = at[repeated(mix(keys ^ mix(text[at].astype(np.uint64))))]
    covered = np.zeros(len(words) + 3, bool)
    for k in range(3):
        covered[again + k] = True

    line, first, last = block.spans(block.data != 10)
    filled = np.searchsorted(start, last) > np.searchsorted(start, first)
    line = line[filled]
    keys = mix(block.hashes(first[filled], last[filled]) ^ mix(line.astype(np.uint64)))
    later = np.ones(len(keys), bool)
    later[np.unique(keys, return_index=True)[1]] = False
    return np.stack(
        [
            np.bincount(text, minlength=n),
            np.bincount(of_byte[letter], minlength=n),
            np.bincount(of_byte[_SYMBOL[block.data]], minlength=n),
            np.bincount(line[later], minlength=n),
            np.bincount(text[covered[: len(words)]], minlength=n),
        ],
        axis=1,
    )


def text_counts(documents: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """doc_id, lang, source and the counts of each whole text.

    Words are runs of anything but ASCII white space; word_chars are their code
    points; a repeated line holds a word and equals an earlier line; repeated words
    lie in three-word windows that the text holds at least twice, the first included.
    """
    kept = documents.select(F.col(id_column).alias("doc_id"), "lang", "source", "text")

    def count(batches):
        for batch in batches:
            counts = [_count(b) for b in blocks(batch.column("text"))]
            counts = np.concatenate(counts) if counts else np.zeros((0, len(_COUNTS)), np.int64)
            yield pa.RecordBatch.from_arrays(
                [*batch.select(["doc_id", "lang", "source"]).columns, *(pa.array(c, pa.int64()) for c in counts.T)],
                ["doc_id", "lang", "source", *_COUNTS],
            )

    kind = kept.schema["doc_id"].dataType.simpleString()
    return kept.mapInArrow(count, f"doc_id {kind}, lang string, source string, " + ", ".join(f"{c} long" for c in _COUNTS))


def base_failed() -> Column:
    """Texts of under 50 words, or with over half of their words in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _vector() -> list[Column]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    return [
        F.log(F.greatest(F.col("word_chars"), F.lit(1)) / words),
        F.log1p(100 * F.col("n_symbols") / words),
        F.log1p(F.col("n_dup_lines").cast("double")),
        F.sqrt(F.col("n_repeat_words") / words),
    ]


def least_determinant(x: np.ndarray, floors: np.ndarray, starts: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Mean and covariance of the half of the rows that are closest together.

    From the coordinate-wise median and from small random subsets, the nearest half
    is taken again and again until it stays the same; the half with the smallest
    determinant wins, and rows within its 97.5 % ellipsoid give the final estimate.
    """
    n, p = x.shape
    half = min(n, (n + p + 1) // 2)
    least = np.diag(floors**2)
    middle, ordinary = p * (1 - 2 / (9 * p)) ** 3, p * (1 - 2 / (9 * p) + 1.96 * np.sqrt(2 / (9 * p))) ** 3

    def distances(mean, cov):
        d = x - mean
        return np.einsum("ij,ij->i", d @ np.linalg.inv(cov), d)

    def moments(rows):
        d = rows - rows.mean(0)
        return rows.mean(0), d.T @ d / len(rows) + least

    random = np.random.default_rng(n)
    best = None
    for k in range(starts):
        if k == 0:
            mean = np.median(x, 0)
            cov = np.diag(np.maximum(1.4826 * np.median(np.abs(x - mean), 0), floors) ** 2)
        else:
            mean, cov = moments(x[random.choice(n, min(n, p + 1), replace=False)])
        chosen = None
        for _ in range(30):
            nearest = np.sort(np.argsort(distances(mean, cov), kind="stable")[:half])
            if chosen is not None and np.array_equal(nearest, chosen):
                break
            chosen = nearest
            mean, cov = moments(x[chosen])
        size = np.linalg.slogdet(cov)[1]
        if best is None or size < best[0]:
            best = size, mean, cov
    _, mean, cov = best
    d = distances(mean, cov)
    cov = cov * max(1.0, np.median(d) / middle)
    inside = distances(mean, cov) <= ordinary
    return moments(x[inside]) if inside.sum() > p else (mean, cov)


def _fit(rows: pd.DataFrame) -> pd.DataFrame:
    mean, cov = least_determinant(np.stack(rows["x"].to_numpy()), np.array(FLOORS))
    values = [*mean, *cov[np.triu_indices(_SIZE)]]
    return pd.DataFrame([[rows["lang"].iloc[0], rows["group"].iloc[0], float(len(rows)), *values]])


def text_outliers(documents: DataFrame, id_column: str = "doc_id", most_distance: float = MOST_DISTANCE) -> DataFrame:
    """One row per document: its counts, ``base_failed``, ``distance`` (squared) and ``kept``.

    Null languages or sources form groups of their own.  Null and empty texts have no
    words and fail the base rule.  Repeated rows are judged alike, each on its own row.
    """
    counts = stored(text_counts(documents, id_column), "text-counts")
    counts = counts.withColumns({"base_failed": base_failed(), "lang_key": F.coalesce("lang", F.lit("\0")), "source_key": F.coalesce("source", F.lit("\0"))})
    usual = counts.where(~F.col("base_failed"))
    sizes = usual.groupBy("lang_key", "source_key").agg(F.count("*").alias("n"))
    groups = sizes.select(
        "lang_key", "source_key", F.when(F.col("n") >= LEAST_GROUP, F.col("source_key")).otherwise("\0few").alias("group"),
    )
    totals = (
        sizes.withColumn("group", F.when(F.col("n") >= LEAST_GROUP, F.col("source_key")).otherwise("\0few"))
        .groupBy("lang_key", "group").agg(F.ceil(F.sum("n") / BLOCK_ROWS).alias("blocks"))
    )
    dealt = (
        usual.select("lang_key", "source_key", F.array(*_vector()).alias("x"), F.xxhash64("doc_id", *_COUNTS).alias("deal"))
        .join(groups.join(totals, ["lang_key", "group"]), ["lang_key", "source_key"])
        .select(F.col("lang_key").alias("lang"), "group", F.pmod("deal", "blocks").alias("block"), "x")
    )
    numbers = [*_MEANS, *_COVARIANCES]
    fits = dealt.groupBy("lang", "group", "block").applyInPandas(
        _fit, "lang string, group string, rows double, " + ", ".join(f"{c} double" for c in numbers)
    )
    pooled = fits.groupBy("lang", "group").agg(*((F.sum(F.col(c) * F.col("rows")) / F.sum("rows")).alias(c) for c in numbers))

    def invert(frames):
        for frame in frames:
            cov = np.zeros((len(frame), _SIZE, _SIZE))
            i, j = np.triu_indices(_SIZE)
            cov[:, i, j] = cov[:, j, i] = frame[_COVARIANCES].to_numpy()
            inverse = np.linalg.inv(cov) if len(frame) else cov
            yield frame[["lang", "group"]].assign(mean=list(frame[_MEANS].to_numpy()), inverse=list(inverse.reshape(len(frame), -1)))

    shapes = pooled.mapInPandas(invert, "lang string, group string, mean array<double>, inverse array<double>")
    limits = groups.join(shapes.withColumnRenamed("lang", "lang_key"), ["lang_key", "group"]).drop("group")
    off = [x - F.col("mean")[i] for i, x in enumerate(_vector())]
    distance = sum(off[i] * off[j] * F.col("inverse")[i * _SIZE + j] for i in range(_SIZE) for j in range(_SIZE))
    judged = counts.join(limits, ["lang_key", "source_key"], "left").withColumn("distance", distance)
    return judged.select(
        "doc_id", "lang", "source", *_COUNTS, "base_failed", "distance",
        (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= most_distance)).alias("kept"),
    )


def document_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts and the verdict of the quality rules for every document."""
    return text_outliers(read_table(spark, folder, "documents")).select("doc_id", *_COUNTS, "base_failed", "kept", "distance")
