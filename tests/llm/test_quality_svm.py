import random

import numpy as np

from quarry.llm.quality_svm import RUNS, fit_quality_machine, quality_score, train_machine
from tests.llm.rows import documents, odd_texts, prose


def test_quality_of_unseen_texts(spark):
    draw = random.Random(1)
    good = [k % 6 > 0 for k in range(700)]
    texts = []
    for k, fine in enumerate(good):
        words = prose(draw, draw.randint(5, 120)).split(" ")
        if not fine and k % 12:
            words = [w + draw.choice(["###", "%%"]) for w in words]
        elif not fine:
            words += [words[0]] * 20
        texts.append(" ".join(words))
    docs = documents(spark, texts)
    rows = [(k, int(g)) for k, g in enumerate(good[:500])] + [(None, 1), (1, None), (2, 1), (9999, 0)]
    labels = spark.createDataFrame(rows, "doc_id long, quality int")
    model = fit_quality_machine(docs, labels, sample_per_class=300)
    score = np.array([r["s"] for r in docs.select("doc_id", quality_score(model, "text").alias("s")).orderBy("doc_id").collect()])
    assert np.mean((score[500:] >= 0.5) == good[500:]) > 0.97
    again = fit_quality_machine(docs.repartition(5), labels.repartition(3), sample_per_class=300)
    assert (again.weights == model.weights).all() and again.slope == model.slope
    odd = [r["s"] for r in documents(spark, odd_texts()).select(quality_score(model, "text").alias("s")).collect()]
    assert len(odd) == len(odd_texts()) and all(0 <= s <= 1 for s in odd)
    for part in (labels.where("quality = 1"), labels.limit(0)):
        assert docs.select(quality_score(fit_quality_machine(docs, part), "text").alias("s")).distinct().count() == 1


def test_machine_reaches_the_least_loss():
    draw = np.random.default_rng(2)
    texts = [np.unique(draw.integers(0, 12, 5)) + RUNS for _ in range(60)]
    good = np.array([(RUNS + 3 in t) != (draw.random() < 0.1) for t in texts])
    ratios = draw.normal(size=1 << 16)
    x = np.zeros((60, 13))
    for k, t in enumerate(texts):
        x[k, t - RUNS] = ratios[t] / np.sqrt(len(t))
    x[:, 12] = 1
    side, bound = np.where(good, 1, -1), 30 / np.where(good, good.sum(), (~good).sum())
    loss = lambda w: w @ w / 2 + bound @ np.maximum(0, 1 - side * (x @ w))
    weights, bias = train_machine(texts, good, ratios, rounds=3000)
    found = np.append(weights[RUNS:RUNS + 12] / ratios[RUNS:RUNS + 12], bias)
    least = loss(found)
    for size in (0.3, 0.03, 0.003):
        assert all(loss(found + size * draw.normal(size=13)) > 0.999 * least for _ in range(500))
