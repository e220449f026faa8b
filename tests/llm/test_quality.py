"""The quality model against plain loops and direct solutions, and without any negative label."""

import random

import numpy as np
import pytest

from loanlake.llm import quality

#: Made up for the test: prose, and lines of symbols.
WORDS = ["the", "River", "ran", "over", "stones,", "and", "we", "followed.", "Später"]


def text(rng, good):
    return " ".join(rng.choice(WORDS) + ("" if good else rng.choice(["###", "$$", "%%"])) for _ in range(40))


def test_inputs_and_sums_match_plain_loops(spark):
    texts = ["Ab, c\n9", None, "", "é é", "x" * 50]
    plain = np.zeros((len(texts), quality._INPUTS))
    for row, value in zip(plain, texts):
        data = b"\n" + (value or "").encode()
        for a, b in zip(data, data[1:]):
            row[quality._CLASS[a] * quality._CLASSES + quality._CLASS[b]] += 1 / (len(data) - 1)
    plain = np.sqrt(plain)
    plain[:, -1] = 1
    assert np.allclose(quality.text_features([t and t.encode() for t in texts]), plain, atol=1e-6)
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    assert np.allclose(quality.summed_products(frame.repartition(3)), plain.T @ plain, atol=1e-5)
    assert not quality.summed_products(frame.limit(0)).any()


def test_weights_minimise_the_risk():
    rng = np.random.default_rng(3)
    prior, good = 0.4, np.c_[rng.normal(1, 1, (500, 3)), np.ones(500)]
    mixed = np.c_[np.concatenate([rng.normal(1, 1, (1200, 3)), rng.normal(-1, 1, (1800, 3))]), np.ones(3000)]
    weights = prior * quality.likeness(good.T @ good, mixed.T @ mixed, prior)

    def risk(w):  # the squared loss of score 2 * w @ x - 1, and a ridge of one document's weight
        good_score, score = 2 * good @ w - 1, 2 * mixed @ w - 1
        loss = prior * np.mean((1 - good_score) ** 2) / 4 + np.mean((1 + score) ** 2) / 4 - prior * np.mean((1 + good_score) ** 2) / 4
        return loss + w @ w / len(mixed)

    assert all(risk(weights) < risk(weights + step) for step in rng.normal(0, 0.01, (50, 4)))


@pytest.mark.parametrize("kinds", [(0, 1), (1,)])
def test_bad_texts_are_found_without_bad_labels(spark, kinds):
    rng = random.Random(1)
    docs = [(i, text(rng, i % 4 > 0), "x") for i in range(1200)]
    labels = [(i, int(i % 4 > 0)) for i in range(0, 1200, 3) if int(i % 4 > 0) in kinds]
    frame = spark.createDataFrame(docs, "doc_id long, text string, score string").repartition(4)
    got = quality.quality_scores(frame, spark.createDataFrame(labels, "doc_id long, quality int")).where("held_out").collect()
    assert np.mean([r.predicted == (r.doc_id % 4 > 0) for r in got]) > 0.98


def test_prior_is_read_off_the_scores():
    rng = np.random.default_rng(2)
    good, bad = rng.normal(3, 1, 50_000), rng.normal(-3, 1, 50_000)
    mixed = np.concatenate([good[:35_000], bad[:15_000]])
    cuts = np.append(-np.inf, np.quantile(good, np.linspace(0, 0.9, 91)))
    counts = np.array([(mixed >= c).sum() for c in cuts])
    assert quality.estimated_prior(rng.normal(3, 1, 20_000), counts, cuts) == pytest.approx(0.7, abs=0.03)
