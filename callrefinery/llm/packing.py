"""Packing of examples into training sequences by vector bin packing.

A sequence has three limits at once: tokens, segments and loss-bearing tokens.  Of the
waiting examples that fit, the next one is that with the largest dot product between
its own sizes and what the sequence has left, each in shares of its limit, so that no
limit runs out long before the others.

Each input partition is packed by its own task, from a pool of bounded size, without a
shuffle; a retried task packs the same rows in the same order and gives the same
sequences.  At most the last few sequences of a partition are shorter than the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .tokens import encode, tokenizer_folder

#: Waiting examples of one task, unless they are so short that more are needed: the choice among them is good, and their ids take a few MB.
POOL = 512
#: Id that ends every document.
END_ID = 1


@dataclass(frozen=True)
class Limits:
    tokens: int = 2048
    segments: int = 1024
    loss_tokens: int = 2048


class Packer:
    """Packs examples given one by one; yields (example, start, length, sequence, offset).

    The last ``loss`` tokens of an example bear loss.  With ``cut``, examples may be cut
    anywhere to fill a sequence, and what remains at the end goes to sequences whose
    lengths are powers of two.  Without it only examples that exceed a limit by
    themselves are cut, into as few pieces as the limits allow.
    """

    def __init__(self, limits: Limits, cut: bool):
        if min(limits.tokens, limits.segments, limits.loss_tokens) < 1:
            raise ValueError("limits must be positive")
        self.limits, self.cut = limits, cut
        self.size, self.loss, self.start = (np.zeros(2 * POOL, np.int64) for _ in range(3))
        self.examples: list = []
        self.sequence = 0

    def add(self, example, tokens: int, loss: int) -> Iterator[tuple]:
        """``example`` is any value; zero tokens need no place."""
        start = 0
        while tokens > 0:
            piece = self._most(tokens, loss, self.limits.tokens, self.limits.loss_tokens)
            if piece < tokens and piece == self.limits.tokens:
                yield example, start, piece, self.sequence, 0
                self.sequence += 1
            else:
                self._wait(example, start, piece, self._loss(tokens, loss, piece))
            start, tokens = start + piece, tokens - piece
            loss = min(loss, tokens)
        while self._enough():
            yield from self._fill(self.limits.tokens)

    def _enough(self) -> bool:
        """Whether the pool offers a choice: many examples that could fill two sequences."""
        n = len(self.examples)
        return n >= POOL and (n >= 2 * self.limits.segments or self.size[:n].sum() >= 2 * self.limits.tokens)

    def finish(self) -> Iterator[tuple]:
        while self.examples:
            left = int(self.size[: len(self.examples)].sum())
            yield from self._fill(self.limits.tokens if left >= self.limits.tokens or not self.cut else 1 << (left.bit_length() - 1))

    @staticmethod
    def _loss(tokens: int, loss: int, piece: int) -> int:
        """Loss-bearing tokens among the first ``piece`` ones."""
        return max(0, piece - (tokens - loss))

    @staticmethod
    def _most(tokens: int, loss: int, room: int, loss_room: int) -> int:
        """Longest beginning of an example within both limits."""
        return min(tokens, room, tokens - loss + loss_room)

    def _wait(self, example, start: int, size: int, loss: int) -> None:
        k = len(self.examples)
        if k == len(self.size):
            self.size, self.loss, self.start = (np.concatenate([x, np.zeros_like(x)]) for x in (self.size, self.loss, self.start))
        self.size[k], self.loss[k], self.start[k] = size, loss, start
        self.examples.append(example)

    def _leave(self, k: int) -> None:
        last = len(self.examples) - 1
        for x in (self.size, self.loss, self.start):
            x[k] = x[last]
        self.examples[k] = self.examples[last]
        self.examples.pop()

    def _fill(self, room: int) -> Iterator[tuple]:
        """One sequence of at most ``room`` tokens."""
        most, offset = self.limits, 0
        segments, losses = most.segments, most.loss_tokens
        while segments and room and self.examples:
            n = len(self.examples)
            size, loss = self.size[:n], self.loss[:n]
            gain = size * (room / most.tokens**2) + loss * (losses / most.loss_tokens**2)
            gain[(size > room) | (loss > losses)] = -1
            k = int(gain.argmax())
            piece = int(size[k])
            if gain[k] < 0:
                k = int(size.argmax())
                piece = self._most(int(size[k]), int(loss[k]), room, losses) if self.cut else 0
                if not piece:
                    break
            yield self.examples[k], int(self.start[k]), piece, self.sequence, offset
            used = self._loss(int(size[k]), int(loss[k]), piece)
            room, offset, losses, segments = room - piece, offset + piece, losses - used, segments - 1
            if piece == size[k]:
                self._leave(k)
            else:
                self.start[k] += piece
                self.size[k] -= piece
                self.loss[k] -= used
        self.sequence += 1


def _sequence_base() -> int:
    """Sequences are numbered within their partition; the partition takes the high bits."""
    return TaskContext.get().partitionId() << 36


def pack_examples(examples: DataFrame, limits: Limits = Limits(), cut: bool = False) -> DataFrame:
    """Place examples of known size: columns id, tokens and loss_tokens (null: 0; loss at the end).

    One row per piece: id, start, length, sequence_id, offset.  Examples without tokens
    have no row.  Repeated ids are separate examples.
    """
    kept = examples.select("id", F.coalesce("tokens", F.lit(0)).cast("long").alias("tokens"), F.coalesce("loss_tokens", F.lit(0)).cast("long").alias("loss_tokens"))
    kind = kept.schema["id"].dataType

    def pack(batches):
        packer, base = Packer(limits, cut), _sequence_base()

        def rows(placed):
            placed = list(placed)
            columns = list(zip(*placed)) or [()] * 5
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[0], ids), *(pa.array(c, pa.int64()) for c in columns[1:3]), pa.array([base + s for s in columns[3]], pa.int64()), pa.array(columns[4], pa.int64())],
                ["id", "start", "length", "sequence_id", "offset"],
            )

        ids = None
        for batch in batches:
            ids = batch.column("id").type
            values = zip(*(c.to_pylist() for c in batch.columns))
            yield rows(piece for example, tokens, loss in values for piece in packer.add(example, tokens, min(max(loss, 0), max(tokens, 0))))
        if ids is not None:
            yield rows(packer.finish())

    return kept.mapInArrow(pack, f"id {kind.simpleString()}, start long, length long, sequence_id long, offset long")


def pack_texts(documents: DataFrame, limits: Limits = Limits(), folder: str | None = None) -> DataFrame:
    """Tokenize whole texts, end each with END_ID and pack them, cutting freely.

    One row per piece: doc_id, start, length, ids (binary, little-endian unsigned 32-bit),
    doc_tokens, sequence_id, offset.  A null or empty text is its end id alone.  Repeated
    rows are packed each.
    """
    kept = documents.select("doc_id", "text")
    kind = kept.schema["doc_id"].dataType.simpleString()
    folder = tokenizer_folder(folder)
    end = np.array([END_ID], "<u4")

    def pack(batches):
        packer, base = Packer(limits, cut=True), _sequence_base()
        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        key = None
        rows: list[tuple] = []

        def place(pieces):
            for (doc, ids), start, length, sequence, offset in pieces:
                rows.append((doc, start, length, ids[start : start + length].tobytes(), len(ids), base + sequence, offset))

        def out():
            columns = zip(*rows)
            kinds = [key, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names)
            rows.clear()
            return batch

        for batch in batches:
            key = batch.column("doc_id").type
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.concatenate([encode(text.as_py() or "", folder), end])
                place(packer.add((doc, ids), len(ids), len(ids)))
                if len(rows) >= 1000:
                    yield out()
        place(packer.finish())
        if rows:
            yield out()

    return kept.mapInArrow(
        pack, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document stands in sequences of 2048 tokens, with a checksum of its ids."""
    pieces = pack_texts(read_table(spark, folder, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
