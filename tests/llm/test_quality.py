"""The compression classifier on held-out texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from changelake.llm.quality import fit_line, learn_quality, score_quality

WORDS = "time year people way day man thing woman life child world school state family student group country".split()


@pytest.fixture(scope="module")
def texts():
    """Made up for the test: plain sentences, and the same words with marks of bad extraction."""
    rng = random.Random(7)
    out = []
    for i in range(1200):
        said = [rng.choice(WORDS) for _ in range(rng.randrange(20, 200))]
        good = i % 4 != 0
        out.append((i, " ".join(said) + "." if good else " ".join(f"{w}%%%" for w in said).upper(), int(good)))
    return out


def test_scores_on_held_out_texts(spark, texts):
    rows = [(i, text, 9.0, "x") for i, text, _ in texts] + [(5000, None, None, None), (5001, "", None, None), (5001, "", None, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, score double, id string")
    labels = spark.createDataFrame([(i, good) for i, _, good in texts if i < 900] + [(1, None), (None, 1)], "doc_id int, quality int")
    found = [(r["doc_id"], r["score"], r["predicted"]) for r in score_quality(docs, learn_quality(docs, labels)).collect()]
    assert len(found) == len(rows)
    right = {i: good for i, _, good in texts}
    held_out = [predicted == right[i] for i, _, predicted in found if 900 <= i < 1200]
    assert np.mean(held_out) > 0.98
    assert all(0 <= score <= 1 and predicted == (score >= 0.7) for _, score, predicted in found)
    assert len({score for i, score, _ in found if i >= 5000}) == 1


def test_whole_texts_count(spark, texts):
    docs = spark.createDataFrame([(i, text) for i, text, _ in texts], "doc_id int, text string")
    labels = spark.createDataFrame([(i, good) for i, _, good in texts], "doc_id int, quality int")
    model = learn_quality(docs, labels)
    good = " ".join(text for _, text, label in texts if label) * 3
    bad = " ".join(text for _, text, label in texts if not label) * 12
    alone, with_bad_end = model.differences(pa.array([good, good + bad]))
    assert len(good) > 300_000 and with_bad_end < alone


def test_without_both_classes_nothing_is_learned(spark, texts):
    docs = spark.createDataFrame([(i, text) for i, text, _ in texts[:20]], "doc_id int, text string")
    only_good = spark.createDataFrame([(1, 1), (2, 1)], "doc_id int, quality int")
    assert learn_quality(docs, only_good) is None
    assert {(r["score"], r["predicted"]) for r in score_quality(docs, None).collect()} == {(0.5, 0)}
    few = spark.createDataFrame([(i, i % 2) for i in range(8)], "doc_id int, quality int")
    assert score_quality(docs.limit(0), learn_quality(docs, few)).count() == 0


def test_line_recovers_known_odds():
    rng = np.random.default_rng(0)
    x = rng.normal(size=20_000)
    good = (rng.random(20_000) < 1 / (1 + np.exp(-(2 * x - 1)))).astype(int)
    slope, offset = fit_line(x, good)
    assert abs(slope - 2) < 0.1 and abs(offset + 1) < 0.1
