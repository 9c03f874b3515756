"""Language-model scores: the masked pseudo-likelihood of every word given both sides.

A small network reads the two words before and the two after a masked place and predicts
the class of the word there; corpus counts give the word's share within its class.  A
document's score is the sum of these conditional log-probabilities over all its words.

Frequent words have classes of their own, others share a class by their last two bytes.
Word counts and training cover every document.  In each training round each task starts
from the same weights, runs stochastic gradient steps over its own documents, and the
results are averaged by the number of words seen, so only weights and counts ever leave a
task.  Over all rounds every word is masked and predicted exactly once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .tables import stored
from .textblocks import blocks

#: Classes: own ones of frequent words, then those by word ending; the last stands for a text's edge.
FREQUENT, ENDINGS = 127, 128
EDGE = FREQUENT + ENDINGS
#: Hashed words told apart within each ending.
WORDS = 1 << 12
HIDDEN = 32
#: Places before and after the masked one.
AROUND = (-2, -1, 1, 2)
ROUNDS = 2
_BATCH = 2048
#: The last row of the outputs belongs to a hidden value that is always 1.
_SHAPES = {"inputs": (len(AROUND), EDGE + 1, HIDDEN), "bias": (HIDDEN,), "outputs": (HIDDEN + 1, EDGE)}
_SIZES = [int(np.prod(s)) for s in _SHAPES.values()]


def _word_ids(block) -> tuple[np.ndarray, np.ndarray]:
    """(number of words of each text, hashed id of each word); the high part of an id is its ending."""
    text, start, end = block.words()
    data = block.data.astype(np.int64)
    ending = (data[end - 1] * 257 + np.where(end - start > 1, data[end - 2], 0) * 31) % ENDINGS
    return np.bincount(text, minlength=len(block)), (ending * WORDS + (block.hashes(start, end) % np.uint64(WORDS)).astype(np.int64)).astype(np.int32)


def word_ids(documents: DataFrame) -> DataFrame:
    """(doc_id, words): the hashed words of each whole text as little-endian 32-bit numbers."""
    kept = documents.select("doc_id", "text")

    def read(batches):
        for batch in batches:
            rows = []
            for block in blocks(batch.column("text")):
                sizes, ids = _word_ids(block)
                ends = np.cumsum(sizes)
                rows += [ids[a:b].tobytes() for a, b in zip((ends - sizes).tolist(), ends.tolist())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.binary())], ["doc_id", "words"])

    return kept.mapInArrow(read, f"doc_id {kept.schema['doc_id'].dataType.simpleString()}, words binary")


def _sequences(column, most: int = 200_000):
    """Rows of word ids joined with edges between them: (first row, sizes, ids with edges as -1, places of words)."""
    rows, first, held = [], 0, 0
    for k, value in enumerate(column):
        rows.append(np.frombuffer(value.as_py(), np.int32))
        held += len(rows[-1])
        if held >= most or k == len(column) - 1:
            gap = np.full(2, -1, np.int32)
            sizes = np.array([len(r) for r in rows])
            ids = np.concatenate([gap, *(x for r in rows for x in (r, gap))])
            yield first, sizes, ids, np.flatnonzero(ids >= 0)
            rows, first, held = [], k + 1, 0


class Classes:
    """Word classes and log shares within them, from corpus counts by hashed word."""

    def __init__(self, counts: np.ndarray):
        self.of = (FREQUENT + np.arange(len(counts)) // WORDS).astype(np.int64)
        frequent = np.argsort(-counts, kind="stable")[:FREQUENT]
        self.of[frequent] = np.arange(len(frequent))
        smooth = counts + 1.0
        totals = np.bincount(self.of, smooth, minlength=EDGE)
        self.share = np.log(smooth / totals[self.of])
        self.base = np.log(totals / totals.sum())

    def classes(self, ids: np.ndarray) -> np.ndarray:
        return np.where(ids >= 0, self.of[ids], EDGE)


def _unpack(weights: np.ndarray) -> list[np.ndarray]:
    parts = np.split(weights, np.cumsum(_SIZES)[:-1])
    return [p.reshape(s) for p, s in zip(parts, _SHAPES.values())]


def _start(classes: Classes) -> np.ndarray:
    random = np.random.default_rng(3)
    weights = random.normal(0, 0.1, sum(_SIZES)).astype(np.float32)
    _unpack(weights)[2][-1] = classes.base
    return weights


def _hidden(seen: np.ndarray, places: np.ndarray, inputs: np.ndarray, bias: np.ndarray) -> np.ndarray:
    hidden = np.ones((len(places), HIDDEN + 1), np.float32)
    hidden[:, :-1] = np.tanh(sum(inputs[i].take(seen[places + k], 0) for i, k in enumerate(AROUND)) + bias)
    return hidden


def _exp_scores(scores: np.ndarray) -> np.ndarray:
    """Turn class scores, less each row's highest, into their exponentials in place; returns the rows' sums."""
    np.exp(scores, out=scores)
    return scores @ np.ones(EDGE, np.float32)


def _train(seen: np.ndarray, places: np.ndarray, weights: np.ndarray, speed: np.ndarray, rate: float) -> None:
    """Adaptive gradient steps on masked places, changing ``weights`` and ``speed``.

    The scores of all classes are by far the largest array, so they are changed in place.
    """
    inputs, bias, outputs = _unpack(weights)
    change = np.empty_like(weights)
    d_inputs, d_bias, d_outputs = _unpack(change)
    cells = np.arange(d_inputs[0].size).reshape(d_inputs[0].shape)
    for a in range(0, len(places), _BATCH):
        at = places[a : a + _BATCH]
        hidden = _hidden(seen, at, inputs, bias)
        error = hidden @ outputs
        error -= error.max(1, keepdims=True)
        error /= (_exp_scores(error) * len(at))[:, None]
        error[np.arange(len(at)), seen[at]] -= 1 / len(at)
        back = (error @ outputs[:-1].T) * (1 - hidden[:, :-1] ** 2)
        d_bias[:], d_outputs[:] = back.sum(0), (error.T @ hidden).T
        flat = back.ravel().astype(np.float64)
        for i, k in enumerate(AROUND):
            d_inputs[i] = np.bincount(cells.take(seen[at + k], 0).ravel(), flat, cells.size).reshape(cells.shape)
        speed += change**2
        weights -= rate * change / (np.sqrt(speed) + 1e-6)


def train(words: DataFrame, rounds: int = ROUNDS, rate: float = 0.05) -> tuple[Classes, np.ndarray]:
    """Word classes and network weights from all documents of ``word_ids``."""

    def count(batches):
        total = np.zeros(ENDINGS * WORDS, np.int64)
        for batch in batches:
            for value in batch.column(0):
                ids = np.frombuffer(value.as_py(), np.int32)
                np.add.at(total, ids, 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["word", "n"])

    counted = words.select("words").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(ENDINGS * WORDS)
    counts[counted["word"].to_numpy()] = counted["n"].to_numpy()
    classes = Classes(counts)
    weights = _start(classes)
    context = words.sparkSession.sparkContext
    for turn in range(rounds):
        shared = context.broadcast((classes, weights))

        def learn(batches, turn=turn, shared=shared):
            known, start = shared.value
            own, speed, seen_words = start.copy(), np.full(len(start), 1e-4, np.float32), 0
            for batch in batches:
                for _, _, ids, places in _sequences(batch.column(0)):
                    masked = places[turn::rounds]
                    _train(known.classes(ids), masked, own, speed, rate)
                    seen_words += len(masked)
            if seen_words:
                change = (own.astype(np.float64) - start) * seen_words
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(len(own))), pa.array(change), pa.array(np.full(len(own), seen_words))], ["place", "change", "n"]
                )

        learned = words.select("words").mapInArrow(learn, "place long, change double, n long").groupBy("place").agg((F.sum("change") / F.sum("n")).alias("change")).toArrow()
        weights = weights.copy()
        weights[learned["place"].to_numpy()] += learned["change"].to_numpy().astype(np.float32)
    return classes, weights


def score_words(words: DataFrame, classes: Classes, weights: np.ndarray) -> DataFrame:
    """(doc_id, n_words, log_likelihood, per_word): sums over all words of each document."""
    shared = words.sparkSession.sparkContext.broadcast((classes, weights))

    def score(batches):
        known, (inputs, bias, outputs) = shared.value[0], _unpack(shared.value[1])
        for batch in batches:
            sizes, sums = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows)
            for first, size, ids, places in _sequences(batch.column("words")):
                seen = known.classes(ids)
                found = known.share[ids[places]]
                for a in range(0, len(places), _BATCH):
                    at = places[a : a + _BATCH]
                    scores = _hidden(seen, at, inputs, bias) @ outputs
                    scores -= scores.max(1, keepdims=True)
                    right = scores[np.arange(len(at)), seen[at]]
                    found[a : a + _BATCH] += right - np.log(_exp_scores(scores))
                rows = slice(first, first + len(size))
                sizes[rows] = size
                sums[rows] = np.bincount(np.repeat(np.arange(len(size)), size), found, minlength=len(size))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes), pa.array(sums), pa.array(sums / np.maximum(sizes, 1))], ["doc_id", "n_words", "log_likelihood", "per_word"]
            )

    return words.mapInArrow(score, f"doc_id {words.schema['doc_id'].dataType.simpleString()}, n_words long, log_likelihood double, per_word double")


def pseudo_likelihood(documents: DataFrame) -> DataFrame:
    """Train on all documents and score each of them.

    Null and empty texts have no words and score 0.  Repeated rows are scored alike.
    """
    words = stored(word_ids(documents), "word-ids")
    return score_words(words, *train(words))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudo-log-likelihood of every document."""
    return pseudo_likelihood(read_table(spark, folder, "documents"))
