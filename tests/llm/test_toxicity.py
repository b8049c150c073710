"""The toxicity model: exact gradients, held-out accuracy and odd texts."""

import math
import zlib

import numpy as np

from cellpulse.llm.recurrent import GatedRecurrent
from cellpulse.llm.toxicity import ToxicityModel, score_toxicity
from cellpulse.llm.words import alphanumeric_words


def test_gradients_match_small_changes_of_the_weights():
    draw = np.random.default_rng(1)
    network = GatedRecurrent(3, hidden=4)
    network.weights = {name: w.astype(float) for name, w in network.weights.items()}
    inputs, labels = draw.standard_normal((5, 6, 3)), np.array([0, 1, 0, 1, 1, 0.0])
    mask = np.arange(5)[:, None] < np.array([5, 1, 3, 2, 5, 4])
    loss = lambda: -np.mean(np.log(np.where(labels == 1, network.scores(inputs, mask), 1 - network.scores(inputs, mask))))
    for name, gradient in network.gradients(inputs, mask, labels).items():
        weights = network.weights[name].reshape(-1)
        for at in range(0, len(weights), 5):
            before = weights[at]
            weights[at] = before + 1e-2
            above = loss()
            weights[at] = before - 1e-2
            below = loss()
            weights[at] = before
            assert abs((above - below) / 2e-2 - gradient.reshape(-1)[at]) < 2e-3, name


def plain_score(model, text):
    """One window after the other, one number after the other."""
    w, n, words = model.network.weights, model.network.hidden, alphanumeric_words(text)
    squash = lambda x: 1 / (1 + math.exp(-x))
    inputs = [model.evidence.vector(word) for word in words]
    windows = [inputs[at : at + model.size] for at in range(0, len(inputs), model.step) if at == 0 or at + model.size - model.step < len(inputs)]
    best = 0
    for window in windows or [[[0.0] * len(w["in_ahead"])]]:
        both = []
        for way in ("ahead", "back"):
            state, states = [0.0] * n, []
            for x in window if way == "ahead" else reversed(window):
                given = [w[f"bias_{way}"][j] + sum(x[i] * w[f"in_{way}"][i][j] for i in range(len(x))) for j in range(3 * n)]
                own = [sum(state[i] * w[f"state_{way}"][i][j] for i in range(n)) for j in range(3 * n)]
                reset, stay = ([squash(given[k + j] + own[k + j]) for j in range(n)] for k in (0, n))
                fresh = [math.tanh(given[2 * n + j] + reset[j] * own[2 * n + j]) for j in range(n)]
                state = [stay[j] * state[j] + (1 - stay[j]) * fresh[j] for j in range(n)]
                states.append(state)
            both.append(states if way == "ahead" else states[::-1])
        joined = [ahead + back for ahead, back in zip(*both, strict=True)]
        weights = [math.exp(sum(a * b for a, b in zip(step, w["attend"], strict=True))) for step in joined]
        pooled = [sum(weight * step[j] for weight, step in zip(weights, joined, strict=True)) / sum(weights) for j in range(2 * n)]
        best = max(best, squash(w["bias"][0] + sum(a * b for a, b in zip(pooled, w["out"], strict=True))))
    return best


def test_scores_equal_a_plain_network():
    """Made-up texts, of which one kind holds a word of its own."""
    rows = [(f"one two {'walnut' if i % 2 else 'three'} four {i % 7}", i % 2) for i in range(100)]
    model = ToxicityModel.unpacked(ToxicityModel(rows).packed())
    samples = ["one walnut", "three", "", "unknown words only", " ".join(text for text, _ in rows[:40])]
    assert np.allclose(model.scorer()(samples), [plain_score(model, text) for text in samples], atol=1e-4)


def area_under_curve(scores, labels):
    ranks = np.argsort(np.argsort(scores)) + 1
    positive = labels == 1
    return (ranks[positive].sum() - positive.sum() * (positive.sum() + 1) / 2) / (positive.sum() * (~positive).sum())


def test_held_out_accuracy(spark, data_root):
    read = lambda name: spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet")
    scored = score_toxicity(read("documents"), read("labels"))
    rows = scored.join(read("labels"), "doc_id").where("held_out and toxic is not null").select("doc_id", "score", "predicted", "toxic").toPandas()
    assert all(zlib.crc32(str(i).encode()) % 4 == 2 for i in rows.doc_id)
    assert area_under_curve(rows.score.to_numpy(), rows.toxic.to_numpy()) > 0.95
    caught, right = rows[rows.toxic == 1].predicted.mean(), rows[rows.predicted == 1].toxic.mean()
    assert caught > 0.9 and right > 0.9, (caught, right)


def test_odd_rows_have_a_score(spark, data_root):
    texts = [None, "", "...", "word", "x" * 50_000, "several words " * 5_000]
    docs = spark.createDataFrame([(i, text, 0.5) for i, text in enumerate(texts)] + [(None, "word", None)], "doc_id long, text string, score double")
    for folder in ("sf0.001", "odd"):
        got = score_toxicity(docs, spark.read.parquet(f"{data_root}/{folder}/labels.parquet")).collect()
        assert len(got) == 7 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got)
    assert score_toxicity(docs.limit(0), spark.createDataFrame([], "doc_id long, toxic int")).count() == 0
