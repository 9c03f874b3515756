"""Importance resampling against a plain-Python count of every text's features."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest
from callrefinery.llm.importance import resample

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def features(text, longest, buckets):
    lowered = (text or "").translate({i: i + 32 for i in range(65, 91)})
    words = WORD.findall(lowered)
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % buckets for run in runs]


def expected(documents, target, percent, least_words, buckets, longest, seed):
    cut = [(i, *features(text, longest, buckets)) for i, text in documents]
    held, wanted = Counter(), Counter()
    for _, _, found in cut:
        held.update(found)
    for text in target:
        wanted.update(features(text, longest, buckets)[1])
    s, t = sum(held.values()), sum(wanted.values())
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s + buckets) / ((held[b] + 1) * (t + buckets)))) for b in range(buckets)]
    rows = []
    for i, words, found in cut:
        h = int(hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        rows.append([i, words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    fit = sorted((r for r in rows if r[1] >= least_words), key=lambda r: (-r[4], r[0] is not None, r[0] or 0))
    for rank, row in enumerate(fit[: percent * len(fit) // 100], 1):
        row[5] = rank
    return rows


@pytest.mark.parametrize("longest", [1, 3])
def test_equals_counting_every_text(spark, longest):
    footer = "All of the text below is made up."
    documents = [(i, f"{footer}\nRow {i} says x{i % 7}, y{i % 3}!\n\n{footer}\nÉté d'Or {i}") for i in range(60)]
    documents += [(100, None), (101, ""), (102, "\n\n ,.;\n"), (103, "a\nb\nc\nd"), (104, "word " * 3000), (None, "no id\nhere"), (7, "an id twice")]
    documents += [(200, "the same row\ntwice")] * 3
    target = ["Row x1 says", "all of the made\nup text", None, ""]
    frame = spark.createDataFrame([(i, text, -1.0, "x") for i, text in documents], "doc_id long, text string, weight double, bucket string")
    got = resample(frame, spark.createDataFrame([(t,) for t in target], "text string"), percent=40, least_words=3, buckets=97, longest=longest, seed=5)
    key = lambda row: tuple((v is not None, v or 0) for v in row)
    assert sorted(map(tuple, got.collect()), key=key) == sorted(map(tuple, expected(documents, target, 40, 3, 97, longest, 5)), key=key)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resample(none, none).count() == 0
    alone = resample(spark.createDataFrame([(1, "some words " * 20)], "doc_id long, text string"), none, percent=100).collect()
    assert [(r["doc_id"], r["rank"]) for r in alone] == [(1, 1)]


def test_target_like_texts_are_drawn(spark):
    documents = [(i, ("engine piston valve " if i % 10 == 0 else "flower garden rose ") * 10) for i in range(300)]
    target = spark.createDataFrame([("a piston in the engine has a valve",)], "text string")
    got = resample(spark.createDataFrame(documents, "doc_id long, text string"), target)
    assert {r["doc_id"] for r in got.where("rank is not null").collect()} == set(range(0, 300, 10))
