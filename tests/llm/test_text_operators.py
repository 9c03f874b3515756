"""Text operators on small made-up rows: nulls, empty and long texts, repeats, empty tables, extra columns."""

import os
import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from callrefinery.llm import near_copies, neighbours, outliers, packing, pieces, pseudo_likelihood

WORDS = "the cat sat on a mat while rain fell and old dogs slept near warm stones by our river".split()


def prose(seed: int, n: int) -> str:
    random = np.random.default_rng(seed)
    return " ".join(f"{random.choice(WORDS)}{random.integers(50)}" for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    base = prose(1, 200)
    rows = [
        (1, base), (2, base), (3, base.replace(" ", "  ", 3) + " tail"), (4, prose(2, 200)), (5, None), (6, ""),
        (7, " \n\t "), (8, "one"), (9, "né 日本 " * 30), (10, prose(3, 30_000)), (11, "Line.\nLine.\n" + prose(4, 60)), (12, "x " * 500),
    ]
    return spark.createDataFrame([(i, t, "en" if i % 2 else None, "s1", -1, i) for i, t in rows], "doc_id long, text string, lang string, source string, score int, n long").repartition(3)


def empty(docs):
    return docs.where("doc_id < 0")


def test_packing_places_every_token_once(docs):
    found = packing.pack_texts(docs).toPandas().sort_values(["doc_id", "start"])
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for row in docs.collect():
        ids = np.array([*tokenizer.encode(row.text or "", add_special_tokens=False).ids, packing.END_ID], "<u4")
        mine = found[found.doc_id == row.doc_id]
        assert b"".join(mine.ids) == ids.tobytes() and set(mine.doc_tokens) == {len(ids)}
        assert mine.start.tolist() == [0, *mine.length.cumsum().tolist()[:-1]]
    for _, sequence in found.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum().tolist()[:-1]] and sequence.length.sum() <= 2048
    assert packing.pack_texts(empty(docs)).count() == 0


def test_short_texts_leave_little_padding(spark):
    texts = [" ".join(["a"] * (2 + i % 18)) for i in range(20_000)]
    found = packing.pack_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)).toPandas()
    used = found.groupby("sequence_id").length.sum()
    assert used.max() <= 2048 and found.length.sum() >= 0.95 * 2048 * len(used)


def test_packing_takes_a_million_spaces(spark):
    text = " " * 2_000_000 + "x"
    found = packing.pack_texts(spark.createDataFrame([(1, text)], "doc_id long, text string")).toPandas().sort_values("start")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert b"".join(found.ids) == np.array([*tokenizer.encode(text, add_special_tokens=False).ids, packing.END_ID], "<u4").tobytes()


def test_packing_keeps_all_three_limits_and_whole_examples(spark):
    random = np.random.default_rng(5)
    rows = [(i, int(n), int(random.integers(0, n + 1))) for i, n in enumerate(random.integers(1, 90, 400))] + [(400, 350, 300), (401, None, None), (400, 10, None)]
    limits = packing.Limits(tokens=100, segments=4, loss_tokens=60)
    found = packing.pack_examples(spark.createDataFrame(rows, "id long, tokens long, loss_tokens long").coalesce(1), limits).toPandas()
    sizes = {}
    for i, n, loss in rows:
        sizes.setdefault(i, []).append((n or 0, loss or 0))
    assert found.length.sum() == sum(n or 0 for _, n, _ in rows)
    for _, sequence in found.groupby("sequence_id"):
        assert sequence.length.sum() <= 100 and len(sequence) <= 4
        known = [r for r in sequence.itertuples() if r.id < 400]
        assert sum(max(0, r.start + r.length - (sizes[r.id][0][0] - sizes[r.id][0][1])) - max(0, r.start - (sizes[r.id][0][0] - sizes[r.id][0][1])) for r in known) <= 60
    assert (found[found.id < 400].groupby("id").size() <= 2).all()


def test_near_copies_tie_copies_and_leave_others(docs):
    found = {r.doc_id: r.class_id for r in near_copies.near_copies(docs).collect()}
    assert found == {1: 1, 2: 1, 3: 1} | {i: i for i in range(4, 13)}
    assert near_copies.near_copies(empty(docs)).count() == 0


def test_near_copies_match_brute_force(spark):
    random = np.random.default_rng(8)
    rows, texts = [], [prose(100 + k, 120).split() for k in range(12)]
    for i in range(120):
        words = list(texts[i % 12])
        for _ in range(random.integers(0, 6)):
            words[random.integers(len(words))] = f"new{random.integers(10**6)}"
        rows.append((i, " ".join(words)))
    sets = [{tuple(t.split()[k : k + 5]) for k in range(116)} for _, t in rows]
    found = {r.doc_id: r.class_id for r in near_copies.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    alike = lambda i, j: len(sets[i] & sets[j]) / len(sets[i] | sets[j])
    pairs = [(i, j, alike(i, j)) for i in range(120) for j in range(i)]
    # Damped document frequencies move the threshold by less than 0.02.
    assert all(found[i] == found[j] for i, j, s in pairs if s >= 0.82)
    assert all(found[i] != found[j] for i, j, s in pairs if s < 0.1)


def test_near_copies_are_found_inside_a_family_of_similar_texts(spark):
    # All texts share a template and nothing else; only the last two have own parts short enough to be copies.
    template = prose(60, 200)
    rows = [(i, f"{template} {' '.join(f'own{i}x{k}' for k in range(60 if i < 300 else 16))}") for i in range(302)]
    found = {r.doc_id: r.class_id for r in near_copies.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {i: i for i in range(301)} | {301: 300}


def test_outliers_count_and_judge(spark, docs):
    junk = [(1000 + i, prose(i, 100).replace(" ", "### "), "en", "s1") for i in range(4)]
    clean = [(2000 + i, prose(50 + i, 100), "en", "s1") for i in range(80)]
    rows = outliers.text_outliers(docs.select("doc_id", "text", "lang", "source").union(spark.createDataFrame(junk + clean, "doc_id long, text string, lang string, source string"))).collect()
    found = {r.doc_id: r for r in rows}
    assert len(rows) == 96 and all(found[i].kept for i in range(2000, 2080)) and not any(found[i].kept for i in range(1000, 1004))
    assert [found[i].n_words for i in (5, 6, 7, 8)] == [0, 0, 0, 1] and all(found[i].base_failed for i in (5, 6, 7, 8, 12))
    assert (found[11].n_dup_lines, found[12].n_repeat_words, found[9].word_chars) == (1, 500, 120)
    assert outliers.text_outliers(empty(docs)).count() == 0


def test_votes_follow_labels_on_held_out_texts(spark, docs):
    rows = [(prose(i, 60) if i % 2 else prose(i, 60).upper().replace(" ", "!! "), i % 2) for i in range(120)]
    model = neighbours.fit_votes(spark.createDataFrame([*rows, ("odd", None), (None, 1), ("", 0)], "text string, label int"))
    fresh = spark.createDataFrame([(i, prose(900 + i, 60) if i % 2 else prose(900 + i, 60).upper().replace(" ", "!! ")) for i in range(40)], "doc_id long, text string")
    assert all((r.score >= 0.5) == bool(r.doc_id % 2) for r in neighbours.score_texts(fresh, model).collect())
    scored = neighbours.score_texts(docs, model)
    assert scored.columns == ["doc_id", "text", "lang", "source", "n", "score"] and scored.where("score between 0 and 1").count() == 12
    unlabelled = neighbours.fit_votes(spark.createDataFrame([], "text string, label int"))
    assert {r.score for r in neighbours.score_texts(docs, unlabelled).collect()} == {0.5}


def _every_path(text, model):
    text, ids = pieces.SPACE + text.replace(" ", pieces.SPACE), {p: i for i, p in enumerate(model.text) if i > 258}

    def go(at):
        if at == len(text):
            yield 0.0
        for end in range(at + 1, min(len(text), at + 16) + 1):
            part = text[at:end]
            found = [ids[part]] if part in ids else model.fallback(ord(part)) if end == at + 1 else []
            if found:
                yield from (rest + sum(model.score[i] for i in found) for rest in go(end))

    return sorted(go(0), reverse=True)


def test_segmentations_equal_exhaustive_search():
    model = pieces.load(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL))
    for text in ("the cat sat", "a  b", "日x!\n", "né ab"):
        for n in (1, 2, 5):
            found = pieces.segment(["other words", text], model, n)[1]
            assert np.allclose([score for score, _ in found], _every_path(text, model)[:n])
            assert len({tuple(ids) for _, ids in found}) == len(found) and all(pieces.decode(ids.tolist(), model) == text for _, ids in found)


def test_segmentation_restores_all_texts(docs):
    found = pieces.segment_texts(docs).collect()
    assert len(found) == 12 and all(r.restored for r in found)
    assert {len(r.segmentations) for r in found if r.doc_id in (5, 6)} == {1}
    assert pieces.segment_texts(empty(docs)).count() == 0


def test_pseudo_likelihood_learns_from_both_sides(spark, docs):
    ordered = spark.createDataFrame([(i, "red blue green gold " * 400) for i in range(20)], "doc_id long, text string").coalesce(2)
    words = pseudo_likelihood.word_ids(ordered).cache()
    before, after = (pseudo_likelihood.score_words(words, *pseudo_likelihood.train(words, n)).agg(F.avg("per_word")).first()[0] for n in (0, 2))
    assert after > before + 0.3
    scored = {r.doc_id: r for r in pseudo_likelihood.pseudo_likelihood(docs).collect()}
    assert len(scored) == 12 and (scored[5].n_words, scored[5].log_likelihood) == (0, 0.0) and scored[10].n_words == 30_000
    assert scored[1].log_likelihood == pytest.approx(scored[2].log_likelihood)
    assert pseudo_likelihood.pseudo_likelihood(empty(docs)).count() == 0


def test_a_training_step_follows_the_plain_gradient_and_holds_class_scores_once():
    classes, hidden_size, n = pseudo_likelihood.EDGE, pseudo_likelihood.HIDDEN, 2048
    random = np.random.default_rng(6)
    seen = np.concatenate([[classes] * 2, random.integers(0, classes, n), [classes] * 2])
    places, rows = np.arange(2, n + 2), np.arange(n)
    sizes = [4 * (classes + 1) * hidden_size, hidden_size, hidden_size * classes, classes]
    weights = random.normal(0, 0.3, sum(sizes)).astype(np.float32)
    inputs, bias, outputs, base = np.split(weights.astype(np.float64), np.cumsum(sizes)[:-1])
    inputs, outputs = inputs.reshape(4, classes + 1, hidden_size), outputs.reshape(hidden_size, classes)
    near = [seen[places + k] for k in (-2, -1, 1, 2)]
    hidden = np.tanh(sum(inputs[i][x] for i, x in enumerate(near)) + bias)
    error = np.exp(hidden @ outputs + base)
    error /= error.sum(1, keepdims=True)
    error[rows, seen[places]] -= 1
    error /= n
    back = error @ outputs.T * (1 - hidden**2)
    d_inputs = np.zeros_like(inputs)
    for i, x in enumerate(near):
        np.add.at(d_inputs[i], x, back)
    expected = np.concatenate([d_inputs.ravel(), back.sum(0), (hidden.T @ error).ravel(), error.sum(0)])

    before, speed = weights.copy(), np.zeros_like(weights)
    tracemalloc.start()
    pseudo_likelihood._train(seen, places, weights, speed, 0.05)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.copysign(np.sqrt(speed), before - weights) == pytest.approx(expected, rel=1e-3, abs=1e-6)
    assert peak < 2.5 * n * classes * weights.itemsize


def test_one_very_long_word_is_segmented():
    model = pieces.load(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL))
    rng = random.Random(4)
    text = "".join(rng.choice("abcdefghijklmnopqrstuvwxyz0123456789") for _ in range(100_000))
    ways = pieces.segment([text], model, 3)[0]
    assert len({tuple(ids) for _, ids in ways}) == 3 and [s for s, _ in ways] == sorted((s for s, _ in ways), reverse=True)
    for score, ids in ways:
        assert pieces.decode(ids.tolist(), model) == text and score == pytest.approx(model.score[ids].sum())
