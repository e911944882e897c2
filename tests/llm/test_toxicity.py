"""The toxicity network on texts made up for the test, judged by held-out accuracy."""

import random

import numpy as np

from roamlake.llm import toxicity
from roamlake.llm.toxicity import fit_network, score_texts, score_toxicity

INSULTS = ["grumbag", "snotful", "wretchy", "blorter"]  # made-up insults; endings vary


def made_up_texts(seed, n):
    rng = random.Random(seed)
    plain = [a + b for a in ("ka", "lo", "mi", "ter", "san") for b in ("sen", "du", "ra", "", "non")]
    texts, toxic = [], []
    for _ in range(n):
        words = rng.choices(plain, k=rng.randint(1, 300))
        toxic.append(rng.random() < 0.2)
        if toxic[-1]:
            for _ in range(2 + len(words) // 40):
                words[rng.randrange(len(words))] = rng.choice(INSULTS) + rng.choice(["", "en", "s", "ly"])
        texts.append(" ".join(words).encode())
    return texts, np.array(toxic, float)


def test_held_out_texts_are_told_apart():
    model = fit_network(*made_up_texts(1, 500))
    texts, toxic = made_up_texts(2, 300)
    scores = score_texts(model, texts)
    assert ((scores >= 0.3) == (toxic == 1)).mean() >= 0.95


def test_slopes_match_differences():
    draw = np.random.default_rng(1)
    x = draw.normal(size=(6, 3, 5))
    there = np.arange(6)[:, None] < np.array([6, 2, 4])
    layers = {name: value.astype(float) for name, value in toxicity._start(1).items()}
    loss = lambda: np.log1p(np.exp(toxicity._read(x * there[..., None], there, layers))).sum()
    scores, kept = toxicity._read(x * there[..., None], there, layers, True)
    slopes = toxicity._slopes(x * there[..., None], there, layers, kept, toxicity._sigmoid(scores))
    for name, layer in layers.items():
        at = tuple(draw.integers(0, n) for n in layer.shape)
        layer[at] += 1e-3
        high = loss()
        layer[at] -= 2e-3
        low = loss()
        layer[at] += 1e-3
        assert abs((high - low) / 2e-3 - slopes[name][at]) < 1e-2 * max(1, abs(slopes[name][at]))


def test_odd_rows(spark):
    model = fit_network(*made_up_texts(1, 100))
    rows = [(None, None, "a"), (1, "", "a"), (1, "...", None), (2, "ka " * 100_000, "a"), (2, "ka", "a"), (2, "ka", "a")]
    got = score_toxicity(spark.createDataFrame(rows, "doc_id long, text string, score string"), model)
    assert got.where("score between 0 and 1").count() == len(rows)
    assert score_toxicity(spark.createDataFrame([], "doc_id long, text string"), model).collect() == []
