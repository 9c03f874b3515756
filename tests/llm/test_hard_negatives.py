"""Hard negatives against a search through every pair."""

import random

import numpy as np
from callrefinery.llm import hard_negatives as mined
from pyspark.sql import functions as F

SCHEMA = "id long, label int, vector array<long>, extra string"


def expected(rows, positives=5, negatives=10, lowest=30, highest=90):
    whole = {}
    for i, label, vector, _ in rows:
        if None in (i, label, vector) or None in vector:
            continue
        whole[i] = min(whole.get(i, (label, vector)), (label, vector))
    found = set()
    for a, (label, x) in whole.items():
        if a % 10:
            continue
        score = {i: sum(p * q for p, q in zip(x, y)) for i, (_, y) in whole.items()}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if whole[i][0] == label and i != a][:positives]:
            near = [i for i in order if whole[i][0] != label and lowest * score[p] <= 100 * score[i] <= highest * score[p]]
            found |= {(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(near[:negatives], 1)}
    return found


def test_equals_every_pair(spark, monkeypatch):
    rng = random.Random(4)
    vector = lambda: [rng.randint(-40, 60) for _ in range(12)]
    rows = [(i, rng.randrange(3), vector(), "x") for i in range(300)]
    rows += [(i, i % 2, [9] * 12, "copy") for i in range(300, 420)]  # ties
    rows += [(500, None, vector(), ""), (501, 1, None, ""), (502, 1, [None, 2], ""), (None, 1, vector(), ""), (510, 2, [50, 3], ""), (520, 2, [], "")]
    rows += [rows[10], rows[10], (20, 0, vector(), "another row of the same id"), (530, 99, vector(), "alone in its label")]
    frame = spark.createDataFrame(rows, SCHEMA)
    want = expected(rows)
    # Many tiles and groups of anchors, then one.
    for cells, anchors, least in ((12 * 50, 12 * 9, 1), (mined.TILE_CELLS, mined.ANCHOR_CELLS, mined.LEAST_TILE)):
        monkeypatch.setattr(mined, "TILE_CELLS", cells)
        monkeypatch.setattr(mined, "ANCHOR_CELLS", anchors)
        monkeypatch.setattr(mined, "LEAST_TILE", least)
        got = [tuple(r) for r in mined.hard_negatives(frame, F.col("id") % 10 == 0).collect()]
        assert len(got) == len(set(got)) and set(got) == want


def test_empty_table(spark):
    assert mined.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("id") % 10 == 0).count() == 0


def test_scan_keeps_exact_scores_beyond_doubles():
    columns = np.array([[2**31, 2**31 - 1, 5], [3, 1, 2**31]], np.int64)
    anchor = np.array([2**31, 1], np.int64)
    (at, score), = mined.scan(anchor, columns, columns.min(1), columns.max(1), np.arange(3), np.arange(3), [(-np.inf, np.inf)], 2)
    assert at.tolist() == [0, 1] and score.tolist() == [2**62 + 3, 2**62 - 2**31 + 1]
