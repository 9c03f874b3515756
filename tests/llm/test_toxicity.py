"""The toxicity network: pooled answers against a word-by-word count, and held-out accuracy."""

import random

import numpy as np
import pyarrow as pa
import pytest
from callrefinery.llm import toxicity
from callrefinery.llm.textblocks import blocks

# Made-up words stand in for insults.
BAD = {"en": ["grobnik", "blarfed", "snorvel"], "de": ["krumpfig", "krumpfige"]}


def made_up_texts(n, seed):
    rng = random.Random(seed)
    for i in range(n):
        lang = rng.choice(["en", "de"])
        words = ["".join(rng.choice(["ba", "lo", "ti", "ne", "su", "ra"]) for _ in range(rng.randint(1, 4))) for _ in range(rng.randint(5, 120))]
        label = int(rng.random() < 0.3)
        if label:
            for _ in range(rng.randint(1, 3)):
                words.insert(rng.randrange(len(words)), rng.choice(BAD[lang]).upper() + rng.choice(["", "!", ","]))
        yield i, " ".join(words), lang, label


def fitted(rows):
    return toxicity.fit_toxicity(rows.drop("label"), rows.select("doc_id", "label"))


@pytest.fixture(scope="module")
def model(spark):
    return fitted(spark.createDataFrame(list(made_up_texts(900, 1)), "doc_id long, text string, lang string, label int"))


def test_held_out_accuracy_and_thresholds(spark, model):
    rows = spark.createDataFrame(list(made_up_texts(400, 2)), "doc_id long, text string, lang string, label int")
    scored = toxicity.score_toxicity(rows, model)
    got = scored.withColumn("toxic", scored.toxicity >= toxicity.language_threshold(model)).collect()
    assert sum(r["toxic"] == bool(r["label"]) for r in got) / len(got) >= 0.95
    assert sum((r["toxicity"] >= 0.3) == bool(r["label"]) for r in got) / len(got) >= 0.95
    assert set(model.thresholds) == {"en", "de"}


def test_one_insult_counts_in_a_long_text(spark, model):
    rows = [(1, "balo tine " * 100_000), (2, "balo tine " * 50_000 + "grobnik grobnik snorvel blarfed " + "balo tine " * 50_000)]
    clean, toxic = toxicity.score_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), model).orderBy("doc_id").collect()
    assert clean["toxicity"] < 0.3 <= toxic["toxicity"]


def test_odd_rows(spark, model):
    rows = [(1, None, "a"), (1, None, "a"), (2, "", "b"), (None, "...  \n", "c"), (4, "x" * 1_000_000, "d"), (5, "short", "e")]
    got = toxicity.score_toxicity(spark.createDataFrame(rows, "doc_id long, text string, toxicity string"), model).collect()
    assert len(got) == len(rows)
    empty = {r["toxicity"] for r in got if not (r["text"] or "").strip(". \n")}
    assert len(empty) == 1 and all(0 <= r["toxicity"] <= 1 for r in got)


def test_without_labels_of_both_kinds(spark):
    schema = "doc_id long, text string, lang string, label int"
    for rows, score in (([], 0.0), ([(1, "a", "en", 0), (2, None, "en", 1), (3, "b", None, 7)], 0.5), ([(1, "a", "en", 1)], 1.0)):
        model = fitted(spark.createDataFrame(rows, schema))
        got = toxicity.score_toxicity(spark.createDataFrame([(9, "a b")], "doc_id long, text string"), model).first()
        assert got["toxicity"] == pytest.approx(score, abs=1e-6)


def test_pooled_answers_equal_a_word_by_word_count(model):
    texts = ["one two grobnik three", "", "solo", "Ünder weit, nähe nähe"]
    lowered = [t.lower() for t in texts]
    block = next(blocks(pa.array(lowered)))
    got = toxicity._scores(model, block)
    for i, text in enumerate(lowered):
        own = next(blocks(pa.array([text])))
        _, word, slots = toxicity._words(own)
        vectors = [model.embeddings[slots[w]].sum(0) for w in word] + [np.zeros(toxicity.LENGTH)] * 2
        pooled = []
        for width, filters in zip(toxicity.WIDTHS, model.filters):
            for f in range(toxicity.FILTERS):
                places = range(len(word))
                answers = [sum(vectors[p + k] @ filters[k][:, f] for k in range(width)) for p in places] + [0.0]
                pooled.append(max(answers))
        logit = np.maximum(np.array(pooled) + model.biases, 0) @ model.weights + model.constant
        assert got[i] == pytest.approx(1 / (1 + np.exp(-logit)), abs=1e-4)
