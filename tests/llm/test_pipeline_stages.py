"""The pipeline's filtering stages on stored rows with null and repeated ids."""

import os
import random

import pytest

pipeline = pytest.importorskip("corpus_pipeline")

WORDS = "river stone lamp cloud paper green north quiet seven bridge market winter candle garden silver island".split()


def prose(seed, n=90):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(60)) for _ in range(n))


def test_rows_without_an_id_stay_and_copies_go(spark, scratch):
    texts = [prose(i) for i in range(40)]
    near = texts[0].replace(" ", "  ", 1) + " end"
    rows = [(None if i % 4 == 0 else 5 if i % 4 == 1 else i, t) for i, t in enumerate(texts)]
    rows += [(None, texts[0]), (5, texts[1]), rows[2], (99, near), (None, None), (100, "too short")]
    path = os.path.join(scratch, "docs")
    schema = "doc_id long, text string, lang string, source string, n_chars int"
    spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], schema).repartition(3).write.parquet(path)
    docs = spark.read.parquet(path)
    ruled = pipeline.drop_outliers(spark, docs, scratch)
    assert ruled.columns == docs.columns
    assert sorted(r.text for r in ruled.collect()) == sorted([*texts, *texts[:3], near])
    ruled.write.parquet(path + "-ruled")
    single = pipeline.drop_near_copies(spark, spark.read.parquet(path + "-ruled"), scratch)
    kept = [r.text for r in single.collect()]
    assert single.columns == docs.columns and len(kept) == 40
    assert set(texts[1:]) <= set(kept) and (texts[0] in kept) != (near in kept)
