"""N-best segmentation of whole texts into SentencePiece pieces, and decoding.

The pieces come from a public model file.  It ranks its pieces by frequency but holds no
probabilities, so a piece of rank r is given the logarithm of a Zipf share, 1 / (r + 10).
A segmentation is a path through the lattice of pieces over the text, and its score is
the sum over its pieces.  Characters without a piece fall back to their UTF-8 bytes.

No piece continues across a word start, so the lattice of a text is a chain of small
lattices, one per word.  Equal words of a task are solved once: a forward Viterbi pass
over all of them at the same time gives every node's best score and the distance to the
second-best path.  The n best paths of a text can differ from the best one only in the
n - 1 words where a change costs least; those words are searched backwards by A*, with
the forward scores as exact heuristics, and their paths are combined.
"""

from __future__ import annotations

import bisect
import heapq
import itertools
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ..sources.tables import read_table
from .textblocks import mix
from .tokens import tokenizer_folder

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
_LONGEST = 16
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
#: Characters solved together.
_CHARS = 1 << 20
_FILTER = 1 << 20


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 to base**n modulo 2**64."""
    steps = np.full(n + 1, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


class Pieces:
    """The model's pieces with hashes for lookup, scores and text."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.text = [model.id_to_piece(i) for i in range(size)]
        self.bytes = {int(self.text[i][3:5], 16): i for i in range(size) if model.is_byte(i)}
        self.byte_of = {i: b for b, i in self.bytes.items()}
        real = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        rank = np.full(size, size + 20_000.0)
        rank[real] = np.arange(len(real))
        self.score = -np.log(rank + 10)
        keys = np.array([self._hash(self.text[i]) for i in real], np.uint64)
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], np.array(real, np.int32)[order]
        self.maybe = np.zeros(_FILTER, bool)
        self.maybe[(self.keys % np.uint64(_FILTER)).astype(np.int64)] = True
        #: Which hashes may begin a longer piece.
        self.begins = np.zeros(_FILTER, bool)
        beginnings = {self.text[i][:k] for i in real for k in range(1, len(self.text[i]))}
        self.begins[[self._hash(b) % _FILTER for b in beginnings]] = True

    @staticmethod
    def _hash(piece: str) -> int:
        codes = np.array([ord(c) for c in piece], np.uint64)
        return int(mix((mix(codes) * _powers(_BASE, len(codes) - 1)).sum(keepdims=True, dtype=np.uint64))[0])

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Piece ids of hashes, -1 where there is none."""
        found = np.full(keys.shape, -1, np.int32)
        at = np.flatnonzero(self.maybe[(keys % np.uint64(_FILTER)).astype(np.int64)])
        place = np.minimum(np.searchsorted(self.keys, keys[at]), len(self.keys) - 1)
        same = self.keys[place] == keys[at]
        found[at[same]] = self.ids[place[same]]
        return found

    def fallback(self, code: int) -> list[int]:
        return [self.bytes[b] for b in chr(code).encode("utf-8", "replace")]


@lru_cache(maxsize=1)
def load(path: str) -> Pieces:
    return Pieces(path)


def decode(ids, pieces: Pieces) -> str:
    """The text of a segmentation."""
    out = bytearray()
    for i in ids:
        if i in pieces.byte_of:
            out.append(pieces.byte_of[i])
        else:
            out += pieces.text[i].encode()
    return out.decode("utf-8", "replace").replace(SPACE, " ")[1:]


def best_paths(edges, forward: list[float], n: int) -> list[tuple[float, list]]:
    """The n best paths from node 0 to the last node: (score, edge labels).

    ``edges[e]`` lists (start, score, label) of the edges that end at node e.  The search
    runs backwards; the forward score of a node is exactly what remains to its left, so a
    partial path is ranked by what it loses against the best path.  Following the best edges
    loses exactly nothing, and of equal losses the one nearest to the start goes on, so each
    path is completed without looking at the others.  Every partial path waiting leads to a
    path of its own with that loss, so no more than the n best have to wait.
    """
    waiting = [(0.0, len(forward) - 1, 0, ())]
    count = itertools.count(1)
    found = []
    while waiting and len(found) < n:
        loss, node, _, path = waiting.pop(0)
        if not node:
            labels = []
            while path:
                label, path = path
                labels.append(label)
            found.append((forward[-1] - loss, labels))
            continue
        for start, score, label in edges[node]:
            total = loss + (forward[node] - (forward[start] + score))
            if len(waiting) < n - len(found) or total < waiting[-1][0]:
                bisect.insort(waiting, (total, start, next(count), (label, path)))
                del waiting[n - len(found) :]
    return found


class _Incoming:
    """The edges into each node of one word, made when they are asked for."""

    def __init__(self, bounds: list[int], begin: list[int], score: list[float], ids: list[int], first: int, words: _Words):
        self.bounds, self.begin, self.score, self.ids, self.first, self.bytes = bounds, begin, score, ids, first, words.bytes

    def __getitem__(self, node: int) -> list[tuple[int, float, list[int]]]:
        at = node + self.first
        return [
            (self.begin[k] - self.first, self.score[k], [self.ids[k]] if self.ids[k] >= 0 else self.bytes[at])
            for k in range(self.bounds[at], self.bounds[at + 1])
        ]


class _Words:
    """Lattices of several words side by side: their edges, forward scores and second-best gaps.

    Word i has the nodes first[i] to last[i], one before and one after each character.
    """

    def __init__(self, codes: np.ndarray, start: np.ndarray, size: np.ndarray, pieces: Pieces):
        self.pieces = pieces
        self.last = np.cumsum(size + 1) - 1
        self.first = self.last - size
        within = np.arange(int(size.sum())) - np.repeat(np.cumsum(size) - size, size)
        codes = codes[np.repeat(start, size) + within]
        node = np.repeat(self.first, size) + within
        left = np.repeat(size, size) - within
        power, down = _powers(_BASE, len(codes)), _powers(_INVERSE, len(codes))
        total = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(mix(codes.astype(np.uint64)) * power[:-1], out=total[1:])

        # All edges: pieces of one character, then longer ones where a piece may still begin.
        at, found = np.arange(len(codes)), []
        for width in range(1, _LONGEST + 1):
            at = at[left[at] >= width]
            if not len(at):
                break
            keys = mix((total[at + width] - total[at]) * down[at])
            ids = pieces.find(keys)
            there = np.flatnonzero(ids >= 0) if width > 1 else np.arange(len(at))
            found.append((at[there], np.full(len(there), width), ids[there]))
            at = at[pieces.begins[(keys % np.uint64(_FILTER)).astype(np.int64)]]
        at, width, ids = (np.concatenate(x) for x in zip(*found))
        score = pieces.score[ids]
        self.bytes = {}
        for i in np.flatnonzero(ids < 0).tolist():
            self.bytes[int(node[at[i]]) + 1] = tokens = pieces.fallback(int(codes[at[i]]))
            score[i] = sum(pieces.score[b] for b in tokens)

        turn = within[at] * (_LONGEST + 1) + width
        order = np.argsort(turn.astype(np.uint16) if turn.max() < 65536 else turn, kind="stable")
        turn, score, ids, width, begin = turn[order], score[order], ids[order], width[order], node[at[order]]
        nodes = int(self.last[-1]) + 1
        self.best, second = np.full(nodes, -np.inf), np.full(nodes, -np.inf)
        self.width, self.id = np.zeros(nodes, np.int64), np.full(nodes, -1, np.int32)
        self.best[self.first] = 0
        # Edges of one turn start equally far into their words and are equally long: no two end at one node.
        cuts = [0, *(np.flatnonzero(np.diff(turn)) + 1).tolist(), len(turn)]
        if len(turn) < 8 * len(cuts):
            # Few words side by side, as with a very long one: plain steps are faster than short arrays.
            self._follow(second, begin.tolist(), width.tolist(), score.tolist(), ids.tolist())
            cuts = []
        for a, b in zip(cuts, cuts[1:]):
            i, end = begin[a:b], begin[a:b] + width[a]
            one, two, top, next_ = self.best[i] + score[a:b], second[i] + score[a:b], self.best[end], second[end]
            second[end] = np.maximum(np.maximum(np.minimum(top, one), next_), two)
            better = one > top
            end = end[better]
            self.best[end], self.width[end], self.id[end] = one[better], width[a], ids[a:b][better]
        self.score = self.best[self.last]
        self.gap = self.score - second[self.last]
        self.edges = begin, width, ids, score

    def _follow(self, second: np.ndarray, *edges: list) -> None:
        """Forward scores, one edge after the other."""
        best, other, widths, pieces = (x.tolist() for x in (self.best, second, self.width, self.id))
        for i, width, score, piece in zip(*edges):
            end, one = i + width, best[i] + score
            top = best[end]
            other[end] = max(min(top, one), other[end], other[i] + score)
            if one > top:
                best[end], widths[end], pieces[end] = one, width, piece
        self.best[:], second[:], self.width[:], self.id[:] = best, other, widths, pieces

    def paths(self) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the best paths, one word after the other, and how many each word has."""
        passed = np.zeros(len(self.best), bool)
        at, start = self.last, self.first
        while len(at):
            passed[at] = True
            at = at - self.width[at]
            inside = at > start
            at, start = at[inside], start[inside]
        ends = np.flatnonzero(passed)
        ids = self.id[ends]
        sizes = np.ones(len(ends), np.int64)
        odd = np.flatnonzero(ids < 0)
        if len(odd):
            tokens = [self.bytes[int(ends[i])] for i in odd]
            sizes[odd] = [len(t) for t in tokens]
            ids = np.repeat(ids, sizes)
            ids[ids < 0] = list(itertools.chain.from_iterable(tokens))
        word = np.searchsorted(self.first, ends, side="right") - 1
        return ids, np.bincount(word, sizes, minlength=len(self.first)).astype(np.int64)

    def several(self, n: int) -> list[list[tuple[float, list[int]]]]:
        """The n best paths of every word: (score, ids)."""
        begin, width, ids, score = self.edges
        order = np.argsort(begin + width, kind="stable")
        bounds = np.searchsorted((begin + width)[order], np.arange(len(self.best) + 1)).tolist()
        begin, ids, score = (x[order].tolist() for x in (begin, ids, score))
        out = []
        for a, b in zip(self.first.tolist(), self.last.tolist()):
            found = best_paths(_Incoming(bounds, begin, score, ids, a, self), self.best[a : b + 1].tolist(), n)
            out.append([(score, [p for part in parts for p in part]) for score, parts in found])
        return out


def _solve(codes: np.ndarray, start: np.ndarray, size: np.ndarray, pieces: Pieces):
    """_Words of the given ranges, in parts of bounded size (one word at least)."""
    part = np.cumsum(size) // 300_000
    for cut in np.split(np.arange(len(size)), np.flatnonzero(np.diff(part)) + 1):
        if len(cut):
            yield cut, _Words(codes, start[cut], size[cut], pieces)


class Solved:
    """Best paths of the words met so far in a task; started afresh when it holds ``most`` words."""

    def __init__(self, most: int = 500_000):
        self.most = most
        self._clear()

    def _clear(self) -> None:
        self.place: dict[int, int] = {}
        self.score, self.gap, self.length = np.zeros(0), np.zeros(0), np.zeros(0, np.int64)
        self.ids, self.origin = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def places(self, keys: np.ndarray, codes: np.ndarray, start: np.ndarray, size: np.ndarray, pieces: Pieces) -> np.ndarray:
        """Where each distinct word stands in the arrays of this object."""
        if len(self.place) > self.most:
            self._clear()
        names = keys.tolist()
        new = np.array([i for i, k in enumerate(names) if k not in self.place], np.int64)
        if len(new):
            order, scores, gaps, lengths, ids = [], [], [], [], []
            for part, words in _solve(codes, start[new], size[new], pieces):
                tokens, length = words.paths()
                order.append(new[part])
                scores.append(words.score)
                gaps.append(words.gap)
                lengths.append(length)
                ids.append(tokens)
            known = len(self.place)
            self.place.update((names[i], known + k) for k, i in enumerate(np.concatenate(order).tolist()))
            self.score, self.gap = np.concatenate([self.score, *scores]), np.concatenate([self.gap, *gaps])
            self.length, self.ids = np.concatenate([self.length, *lengths]), np.concatenate([self.ids, *ids])
            self.origin = np.cumsum(self.length) - self.length
        return np.fromiter((self.place[k] for k in names), np.int64, len(names))


def segment(texts: list[str], pieces: Pieces, n: int, solved: Solved | None = None) -> list[list[tuple[float, np.ndarray]]]:
    """For each text its n best segmentations (fewer if it has fewer): (score, ids), best first."""
    solved = solved or Solved()
    whole = [SPACE + t.replace(" ", SPACE) if t else "" for t in texts]
    codes = np.frombuffer("".join(whole).encode("utf-32-le", "surrogatepass"), np.uint32)
    sizes = np.array([len(t) for t in whole], np.int64)
    limits = np.concatenate([[0], np.cumsum(sizes)])
    if not len(codes):
        return [[(0.0, np.zeros(0, np.int32))] for _ in texts]
    gap = codes == ord(SPACE)
    begins = gap.copy()
    begins[1:] &= ~gap[:-1]
    begins[limits[:-1][sizes > 0]] = True
    start = np.flatnonzero(begins)
    size = np.diff(np.append(start, len(codes)))
    total = np.zeros(len(codes) + 1, np.uint64)
    power, down = _powers(_BASE, len(codes)), _powers(_INVERSE, len(codes))
    np.cumsum(mix(codes.astype(np.uint64)) * power[:-1], out=total[1:])
    keys, one, word = np.unique(mix((total[start + size] - total[start]) * down[start]) + size.astype(np.uint64), return_index=True, return_inverse=True)
    place = solved.places(keys, codes, start[one], size[one], pieces)
    score, cost, length, origin, flat = solved.score[place], solved.gap[place], solved.length[place], solved.origin[place], solved.ids

    first_word = np.searchsorted(start, limits)
    bounds = list(zip(first_word[:-1].tolist(), first_word[1:].tolist()))
    cheapest = []
    for a, b in bounds:
        costs = cost[word[a:b]]
        cheapest.append(np.argpartition(costs, n - 2)[: n - 1] if 1 < n <= b - a else np.arange(b - a if n > 1 else 0))
    changing = np.unique(np.concatenate([word[a + c] for (a, _), c in zip(bounds, cheapest)]))
    several = {}
    for part, words in _solve(codes, start[one[changing]], size[one[changing]], pieces) if len(changing) else ():
        several |= dict(zip(changing[part].tolist(), words.several(n)))
    out = []
    for t in range(len(texts)):
        mine = word[first_word[t] : first_word[t + 1]]
        if not len(mine):
            out.append([(0.0, np.zeros(0, np.int32))])
            continue
        long = length[mine]
        ends = np.cumsum(long)
        ids = flat[np.repeat(origin[mine] - (ends - long), long) + np.arange(ends[-1])]
        ways = [(float(score[mine].sum()), ())]
        for k in sorted(cheapest[t].tolist()):
            paths = several[int(mine[k])]
            ways = heapq.nlargest(
                n, ((s + path[0] - paths[0][0], changed + ((k, path[1]),) if j else changed) for s, changed in ways for j, path in enumerate(paths)),
                key=lambda way: way[0],
            )
        found = []
        for total_score, changed in ways:
            parts, at = [], 0
            for k, new in changed:
                parts += [ids[at : ends[k] - long[k]], np.array(new, np.int32)]
                at = ends[k]
            found.append((total_score, np.concatenate([*parts, ids[at:]]) if changed else ids))
        out.append(found)
    return out


def segment_texts(documents: DataFrame, n: int = 3, folder: str | None = None) -> DataFrame:
    """The n best segmentations of each whole text, and whether the best one decodes to the text.

    Returns doc_id, segmentations (array of score and ids, best first) and restored.  Null
    and empty texts have one segmentation without pieces.  A text that itself holds the
    character U+2581 decodes to a space there, as in every SentencePiece model.
    """
    kept = documents.select("doc_id", "text")
    path = os.path.join(tokenizer_folder(folder), MODEL)

    def encode(batches):
        pieces, solved = load(path), Solved()
        for batch in batches:
            ids, waiting = batch.column("doc_id"), []
            first = chars = 0
            for k, text in enumerate(batch.column("text")):
                waiting.append(text.as_py() or "")
                chars += len(waiting[-1])
                if chars >= _CHARS or k == batch.num_rows - 1:
                    found = segment(waiting, pieces, n, solved)
                    ways = [way for ways in found for way in ways]
                    tokens = pa.ListArray.from_arrays(
                        pa.array(np.cumsum([0, *(len(w[1]) for w in ways)]), pa.int32()), pa.array(np.concatenate([w[1] for w in ways]), pa.int32())
                    )
                    pairs = pa.StructArray.from_arrays([pa.array([w[0] for w in ways], pa.float64()), tokens], ["score", "ids"])
                    restored = [decode(ways[0][1].tolist(), pieces) == text for ways, text in zip(found, waiting)]
                    yield pa.RecordBatch.from_arrays(
                        [ids.slice(first, len(waiting)), pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, found)]), pa.int32()), pairs), pa.array(restored)],
                        ["doc_id", "segmentations", "restored"],
                    )
                    first, chars, waiting = k + 1, 0, []

    kind = kept.schema["doc_id"].dataType.simpleString()
    return kept.mapInArrow(encode, f"doc_id {kind}, segmentations array<struct<score: double, ids: array<int>>>, restored boolean")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The three best segmentations of every document."""
    return segment_texts(read_table(spark, folder, "documents")).select("doc_id", F.col("segmentations"), "restored")
