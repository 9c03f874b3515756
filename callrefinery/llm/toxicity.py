"""Toxicity classifier: a convolutional network over hashed word embeddings.

A word's vector is the sum of the hashed embeddings of the whole word and of its
beginnings, so that an inflected insult resembles its stem.  Filters one, two and three
words wide slide over the whole text, and each keeps its largest answer (max pooling):
one toxic passage counts the same in a short text and in a very long one.  The network
is trained with numpy in one task on a bounded set of labelled texts, and the finished
model is broadcast.  Thresholds are calibrated per language on texts left out of the
gradient steps.

Words are runs of letters, digits and other non-ASCII characters after lower-casing.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ..sources.tables import read_table
from .textblocks import TextBlock, blocks

#: Labelled texts that train the network, at most, for each of the two labels.
MOST_LABELLED = 4000
#: Hashed embeddings (the last one stays zero), their length, and the filters of each width.
SLOTS, LENGTH, FILTERS, WIDTHS = 1 << 16, 8, 8, (1, 2, 3)
#: Lengths in bytes of the beginnings that share in a word's vector.
BEGINNINGS = (3, 4, 5, 6, 7, 8, 10)
#: Languages with fewer toxic texts to calibrate on use the threshold of all languages.
LEAST_TOXIC = 10

_INSIDE = np.ones(256, bool)
_INSIDE[:128] = [chr(i).isalnum() for i in range(128)]
_PADS = max(WIDTHS) - 1


@dataclass
class ToxicityModel:
    """Embeddings, filters (width, place, length, filter), the output layer, and the thresholds."""

    embeddings: np.ndarray
    filters: list[np.ndarray]
    biases: np.ndarray
    weights: np.ndarray
    constant: float
    threshold: float = 0.5
    thresholds: dict[str, float] = field(default_factory=dict)


def _words(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text index of each word, its place among the distinct words, slots of each distinct word)."""
    text, start, end = block.spans(_INSIDE[block.data])
    whole, first, at = np.unique(block.hashes(start, end), return_index=True, return_inverse=True)
    slots = np.full((len(whole), 1 + len(BEGINNINGS)), SLOTS - 1, np.int32)
    slots[:, 0] = whole % np.uint64(SLOTS - 1)
    start, end = start[first], end[first]
    for k, size in enumerate(BEGINNINGS, 1):
        longer = end - start >= size
        slots[longer, k] = (block.hashes(start[longer], start[longer] + size) ^ np.uint64(0x5BD1E995)) % np.uint64(SLOTS - 1)
    return text, at, slots


def _padded(text: np.ndarray, word: np.ndarray, texts: int, pad: int) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts in one row, each text followed by pads; and where each text starts."""
    counts = np.bincount(text, minlength=texts)
    starts = np.concatenate(([0], np.cumsum(counts + _PADS)[:-1])).astype(np.int64)
    row = np.full(int(counts.sum()) + texts * _PADS, pad, np.int64)
    row[np.arange(len(text)) + text * _PADS] = word
    return row, starts


def _answers(model: ToxicityModel, vectors: np.ndarray, row: np.ndarray) -> np.ndarray:
    """The answer of every filter at every place of the row; zero at the pads, so that no text reaches into the next."""
    total = []
    for width, filters in zip(WIDTHS, model.filters):
        answer = (vectors @ filters[0])[row]
        for k in range(1, width):
            answer[:-k] += (vectors @ filters[k])[row[k:]]
        total.append(answer)
    total = np.concatenate(total, axis=1)
    total[row == len(vectors) - 1] = 0
    return total


def _scores(model: ToxicityModel, block: TextBlock) -> np.ndarray:
    text, word, slots = _words(block)
    vectors = np.concatenate([model.embeddings[slots].sum(1), np.zeros((1, LENGTH), np.float32)])
    row, starts = _padded(text, word, len(block), len(slots))
    most = np.maximum.reduceat(_answers(model, vectors, row), starts, axis=0)
    logit = np.maximum(most + model.biases, 0) @ model.weights + model.constant
    return 1 / (1 + np.exp(-np.clip(logit.astype(np.float64), -30, 30)))


def _log_odds(texts: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """How much more often a slot occurs in toxic texts, held near zero for rare slots."""
    seen, toxic = np.zeros(SLOTS), np.zeros(SLOTS)
    for slots, label in zip(texts, labels):
        slots = np.unique(slots)
        seen[slots] += 1
        toxic[slots] += label
    prior = labels.mean().clip(1e-3, 1 - 1e-3)
    share = (toxic + 8 * prior) / (seen + 8)
    return np.log(share / (1 - share)) - np.log(prior / (1 - prior))


def _train(texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, rounds: int = 10, size: int = 64, seed: int = 11,
           dropped: float = 0.3) -> ToxicityModel:
    """Fit on texts given as (words, slots of the distinct words), with AdaGrad steps on the logistic loss.

    Embeddings start from the slots' log-odds in their first coordinate and small noise in the others.
    In each step a share of the distinct words is left out, so that no text rests on one word alone.
    """
    rng = np.random.default_rng(seed)
    n_filters = FILTERS * len(WIDTHS)
    embeddings = rng.normal(0, 0.05, (SLOTS, LENGTH)).astype(np.float32)
    embeddings[:, 0] = _log_odds([slots for _, slots in texts], labels) / 4
    embeddings[-1] = 0
    filters = [rng.normal(0, 0.3, (w, LENGTH, FILTERS)).astype(np.float32) for w in WIDTHS]
    for f in filters:
        f[0, 0] = np.abs(f[0, 0]) + 0.3
    prior = labels.mean().clip(1e-3, 1 - 1e-3)
    model = ToxicityModel(embeddings, filters, np.zeros(n_filters, np.float32), np.full(n_filters, 0.1, np.float32), float(np.log(prior / (1 - prior))))
    memory = {}

    def step(name, value, slope, rate, rows=slice(None)):
        past = memory.setdefault(name, np.full(value.shape, 1e-4, np.float32))
        past[rows] += slope**2
        value[rows] -= rate * slope / np.sqrt(past[rows])

    constant = np.array([model.constant], np.float32)
    for turn in range(rounds):
        rate = 0.05 * (1 - turn / rounds)
        order = rng.permutation(len(texts))
        for at in range(0, len(order), size):
            chosen = order[at : at + size]
            # Distinct words of all chosen texts one below the other.
            shift = np.concatenate(([0], np.cumsum([len(texts[i][1]) for i in chosen])))
            slots = np.concatenate([texts[i][1] for i in chosen])
            word = np.concatenate([texts[i][0] + s for i, s in zip(chosen, shift)])
            text = np.repeat(np.arange(len(chosen)), [len(texts[i][0]) for i in chosen])
            row, starts = _padded(text, word, len(chosen), len(slots))
            vectors = np.concatenate([embeddings[slots].sum(1), np.zeros((1, LENGTH), np.float32)])
            kept = rng.random(len(vectors)) >= dropped
            vectors *= kept[:, None]
            answers = _answers(model, vectors, row)
            ends = np.append(starts[1:], len(row))
            place = np.stack([answers[a:b].argmax(0) + a for a, b in zip(starts, ends)])
            most = np.take_along_axis(answers, place, 0) + model.biases
            pooled = np.maximum(most, 0)
            score = 1 / (1 + np.exp(-np.clip(pooled @ model.weights + constant[0], -30, 30)))
            error = ((score - labels[chosen]) / len(chosen)).astype(np.float32)
            back = error[:, None] * model.weights * (most > 0)
            step("weights", model.weights, error @ pooled + 1e-4 * model.weights, rate)
            step("constant", constant, error.sum(keepdims=True), rate)
            step("biases", model.biases, back.sum(0), rate)
            back *= row[place] < len(slots)
            moved = np.zeros_like(vectors)
            for i, width in enumerate(WIDTHS):
                mine = slice(i * FILTERS, (i + 1) * FILTERS)
                slope = np.zeros_like(filters[i])
                for k in range(width):
                    read = row[np.minimum(place[:, mine] + k, len(row) - 1)]
                    slope[k] = np.einsum("bfd,bf->df", vectors[read], back[:, mine])
                    np.add.at(moved, read, back[:, mine, None] * filters[i][k].T)
                step(f"filters{i}", filters[i], slope, rate)
            touched = np.flatnonzero(np.abs(moved[:-1]).sum(1) * kept[:-1])
            rows, place_of = np.unique(slots[touched], return_inverse=True)
            slope = np.zeros((len(rows), LENGTH), np.float32)
            np.add.at(slope, place_of.reshape(slots[touched].shape), moved[touched][:, None, :])
            step("embeddings", embeddings, slope, rate, rows)
            embeddings[-1] = 0
    model.constant = float(constant[0])
    return model


def _best_threshold(scores: np.ndarray, labels: np.ndarray) -> float:
    """The cut with the best F1 of the toxic label, halfway between the scores on its two sides."""
    order = np.argsort(-scores, kind="stable")
    scores, hits = scores[order], np.cumsum(labels[order])
    f1 = 2 * hits / (np.arange(1, len(hits) + 1) + hits[-1])
    f1[:-1][scores[:-1] == scores[1:]] = -1  # equal scores fall on the same side
    best = int(f1.argmax())
    return float((scores[best] + (scores[best + 1] if best + 1 < len(scores) else 0)) / 2)


def _calibrated(model: ToxicityModel, scores: np.ndarray, labels: np.ndarray, languages: np.ndarray) -> ToxicityModel:
    if labels.sum():
        model.threshold = _best_threshold(scores, labels)
    for language in set(languages) - {None}:
        mine = languages == language
        if labels[mine].sum() >= LEAST_TOXIC:
            model.thresholds[language] = _best_threshold(scores[mine], labels[mine])
    return model


def fit_toxicity(documents: DataFrame, labels: DataFrame, most_labelled: int = MOST_LABELLED) -> ToxicityModel:
    """Fit on ``documents`` (doc_id, text, lang) whose ``labels`` (doc_id, label) are 0 or 1.

    Of each label, the ``most_labelled`` rows with the smallest hash of their id take part, so
    the texts that are gathered have a fixed bound; copies of a text count once.  A fifth of
    them only calibrates the thresholds.  One task fits the network, and only the finished
    model reaches the Spark driver.  Without texts of both labels the network is not trained
    and every text scores the share of label 1 (0 without any label).
    """
    usable = labels.where(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", F.col("label").cast("int").alias("label"))
    sizes = {r["label"]: r["n"] for r in usable.groupBy("label").agg(F.count("*").alias("n")).collect()}
    share_toxic = sizes.get(1, 0) / max(1, sum(sizes.values()))

    def sample(label: int) -> DataFrame:
        # A share of the hash range first, so that few rows are sorted.
        share = min(1.0, 1.5 * most_labelled / max(1, sizes.get(label, 0)))
        spot = F.xxhash64("doc_id")
        mine = usable.where((F.col("label") == label) & (spot <= int(-(2**63) + share * (2**64 - 2**12))))
        return mine.orderBy(spot, "doc_id").limit(most_labelled)

    chosen = F.broadcast(sample(0).unionByName(sample(1)))
    texts = documents.where(F.col("text").isNotNull()).select("doc_id", "text", F.col("lang").cast("string").alias("lang")).join(chosen, "doc_id")
    labelled = texts.groupBy(F.xxhash64("text").alias("order")).agg(*[F.first(c).alias(c) for c in ("text", "lang", "label")])

    def fit(batches):
        texts, labels, languages, order = [], [], [], []
        for batch in batches:
            labels += batch.column("label").to_pylist()
            languages += batch.column("lang").to_pylist()
            order += batch.column("order").to_pylist()
            for block in blocks(pc.utf8_lower(batch.column("text")), most_texts=1):
                _, word, slots = _words(block)
                texts.append((word.astype(np.int32), slots))
        if len(set(labels)) < 2:
            return
        labels, languages, order = np.array(labels, np.float32), np.array(languages, object), np.array(order)
        apart = order % 5 == 0
        if len(set(labels[~apart])) < 2:
            apart[:] = False
        model = _train([t for t, a in zip(texts, apart) if not a], labels[~apart])
        # The sample may hold label 1 more often than all labelled texts do.
        drawn = labels.mean()
        model.constant += float(np.log(share_toxic / (1 - share_toxic)) - np.log(drawn / (1 - drawn)))
        if apart.any():
            scores = np.array([_score_one(model, *t) for t, a in zip(texts, apart) if a])
            _calibrated(model, scores, labels[apart], languages[apart])
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], ["model"])

    fitted = labelled.repartition(1).sortWithinPartitions("order").mapInArrow(fit, "model binary").first()
    if fitted:
        return pickle.loads(fitted["model"])
    n_filters = FILTERS * len(WIDTHS)
    constant = float(np.log(max(share_toxic, 1e-12)) - np.log(max(1 - share_toxic, 1e-12)))
    none = [np.zeros((w, LENGTH, FILTERS), np.float32) for w in WIDTHS]
    return ToxicityModel(np.zeros((SLOTS, LENGTH), np.float32), none, np.zeros(n_filters, np.float32), np.zeros(n_filters, np.float32), constant)


def _score_one(model: ToxicityModel, word: np.ndarray, slots: np.ndarray) -> float:
    vectors = np.concatenate([model.embeddings[slots].sum(1), np.zeros((1, LENGTH), np.float32)])
    row = np.concatenate([word, np.full(_PADS, len(slots))]).astype(np.int64)
    pooled = np.maximum(_answers(model, vectors, row).max(0) + model.biases, 0)
    return float(1 / (1 + np.exp(-np.clip(pooled @ model.weights + model.constant, -30, 30))))


def score_toxicity(frame: DataFrame, model: ToxicityModel) -> DataFrame:
    """``frame`` with a column ``toxicity`` from 0 to 1 (an existing one is replaced).

    Null texts read as empty; an empty text, or one without words, scores what the network
    answers to nothing.  Equal texts have equal scores.
    """
    shared = frame.sparkSession.sparkContext.broadcast(model)
    kept = frame.drop("toxicity")
    names = kept.columns

    def score(batches):
        for batch in batches:
            texts = pc.utf8_lower(batch.column(names.index("text")))
            scores = [_scores(shared.value, block) for block in blocks(texts)]
            scores = np.concatenate(scores) if scores else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*names, "toxicity"])

    return kept.mapInArrow(score, StructType([*kept.schema.fields, StructField("toxicity", DoubleType())]))


def language_threshold(model: ToxicityModel, language: str = "lang") -> Column:
    """The calibrated threshold of a row's language; that of all languages for other or null ones."""
    found = F.lit(model.threshold)
    for name, threshold in sorted(model.thresholds.items()):
        found = F.when(F.col(language) == name, threshold).otherwise(found)
    return found


def held_out() -> Column:
    """A quarter of the ids, by checksum, never trains the network."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, whether its label was held out, and two verdicts: ``predicted`` at
    the fixed cut 0.3, and ``toxic_in_language`` at the threshold of the document's language."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    labels = read_table(spark, folder, "labels").where(~held_out()).select("doc_id", F.col("toxic").alias("label"))
    model = fit_toxicity(documents, labels)
    return score_toxicity(documents, model).select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.3).cast("int").alias("predicted"),
        (F.col("toxicity") >= language_threshold(model)).alias("toxic_in_language"),
    )
