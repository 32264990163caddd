"""Language, quality and toxicity models on held-out rows, and on odd ones."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import jobs, language_id, quality, toxicity
from shoplens.llm.toxicity import RecurrentNet

#: Made-up odd rows: null, empty, no letters, very long, repeated, with a clashing column.
ODD = [(1, None, 0.5), (2, "", 0.5), (3, "123 ... 456", 0.5), (4, "the cat sat on the mat " * 20_000, 0.5),
       (5, "the cat sat", 0.5), (5, "the cat sat", 0.5), (None, "the dog", 0.5)]
ODD_SCHEMA = "doc_id long, text string, score double"


@pytest.fixture(scope="module")
def truth(spark, sf_small):
    labels = jobs.read_table(spark, sf_small, "labels")
    return jobs.read_table(spark, sf_small, "documents").select("doc_id", "lang").join(labels, "doc_id", "left")


def test_held_out_languages(spark, sf_small, truth):
    rows = jobs.detected_languages(spark, sf_small).join(truth, "doc_id").where("held_out and lang is not null").collect()
    assert np.mean([r.lang_pred == r.lang for r in rows]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


@pytest.mark.parametrize(("job", "label"), [("quality_scores", "quality"), ("toxicity_scores", "toxic")])
def test_held_out_labels(spark, sf_small, truth, job, label):
    found = getattr(jobs, job)(spark, sf_small)
    assert found.count() == jobs.read_table(spark, sf_small, "documents").count()
    rows = found.join(truth, "doc_id").where(F.col("held_out") & F.col(label).isNotNull()).collect()
    assert np.mean([r.predicted == r[label] for r in rows]) > 0.95


@pytest.mark.parametrize("score", [language_id.detect_language, quality.score_quality, toxicity.score_toxicity])
def test_odd_rows_and_missing_labels(spark, score):
    docs = spark.createDataFrame(ODD, ODD_SCHEMA)
    nothing = spark.createDataFrame([], "doc_id long, label int")
    assert score(docs, nothing).count() == len(ODD)
    assert score(docs.limit(0), nothing).count() == 0
    labelled = spark.createDataFrame([(4, 0), (5, 1), (2, 1), (1, None)], "doc_id long, label int")
    if score is language_id.detect_language:
        labelled = labelled.withColumn("label", F.col("label").cast("string"))
    rows = score(docs, labelled).collect()
    assert len(rows) == len(ODD) and all(0 <= r.score <= 1 for r in rows)
    if score is language_id.detect_language:
        assert {r.lang_pred for r in rows if r.doc_id in (1, 2, 3)} == {"und"}


def test_toxic_stems_anywhere_in_unseen_words():
    # Made-up texts: neutral words, and insults in half of them.
    rng = np.random.default_rng(2)
    plain = ["".join(rng.choice(list("abcdefghijklmnoprstuvwz"), 6)) for _ in range(300)]
    texts = [" ".join([*rng.choice(plain, 20), "idiot" * (i % 2), *rng.choice(plain, 9), "moron" * (i % 2), *rng.choice(plain, 9)]) for i in range(400)]
    model = toxicity.fit_toxicity(texts, [i % 2 for i in range(400)])
    clean = " ".join(plain[:30])
    assert model.score([clean, f"{clean} vollkommen"]).max() < 0.5
    assert model.score([f"{clean} {word} {clean}" for word in ("vollidiot", "xxidiotenhaft", "qqqqqqqqqqmoron")]).min() > 0.5


def test_toxic_words_in_texts_without_spaces():
    # Made-up texts of random signs, with an insult in half of them.
    rng = np.random.default_rng(3)
    signs = [chr(0x4E00 + i) for i in range(600)]
    texts = ["".join([*rng.choice(signs, 40), "笨蛋" if i % 2 else "", *rng.choice(signs, 20)]) for i in range(600)]
    labels = np.arange(600) % 2
    model = toxicity.fit_toxicity(texts[:400], labels[:400])
    assert np.mean((model.score(texts[400:]) >= 0.5) == labels[400:]) > 0.95


def test_network_slopes_match_differences():
    rng = np.random.default_rng(0)
    net = RecurrentNet()
    net.weights = [w.astype(float) for w in net.weights]
    x, real, y = rng.normal(size=(5, 3, 4)), np.ones((3, 5), bool), np.array([0, 1, 1.0])
    real[1, 3:] = False

    def loss():
        p = net.forward(x, real)[0]
        return -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))

    for w, slope in zip(net.weights, net.slopes(x, real, y), strict=True):
        at = np.unravel_index(rng.integers(w.size), w.shape)
        was = w[at]
        w[at] = was + 1e-3
        above = loss()
        w[at] = was - 1e-3
        assert (above - loss()) / 2e-3 == pytest.approx(slope[at], rel=1e-2, abs=1e-6)
        w[at] = was


def test_number_signs_are_no_letters(spark):
    texts = ["½ ²", "①", "42 _", "a plain line of words", "ب"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labelled = spark.createDataFrame([(3, "en")], "doc_id long, label string")
    found = {r.doc_id: r.lang_pred for r in language_id.detect_language(docs, labelled).collect()}
    assert found == {0: "und", 1: "und", 2: "und", 3: "en", 4: "en"}
