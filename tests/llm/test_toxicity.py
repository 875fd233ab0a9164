"""Weak supervision on invented texts with invented insults: held-out accuracy, repeated voters, odd rows."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from deployscope.llm import toxicity

WORDS = "river stone garden under winter light slowly houses turn paper window seven morning letter".split()
INSULTS = ["Zorgface", "blimhead", "krumpels", "krumpelten"]  # made up for the test


def made_up_corpus(rng: random.Random, n: int) -> tuple[list[tuple], list[tuple]]:
    docs, labels = [], []
    for i in range(n):
        toxic = rng.random() < 0.25
        text = rng.choices(WORDS, k=rng.randint(10, 80))
        for _ in range(rng.randint(1, 3) * toxic):
            text.insert(rng.randrange(len(text)), rng.choice(INSULTS) + rng.choice(["", ",", "!"]))
        docs.append((i, " ".join(text)))
        labels.append((i, int(toxic) if rng.random() < 0.97 else 1 - int(toxic)))
    return docs, labels


def test_held_out_accuracy(spark):
    docs, labels = made_up_corpus(random.Random(3), 900)
    d, m = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    weights, intercept = toxicity.learn(d, m)
    got = toxicity.score(d, weights, intercept).withColumn("held_out", toxicity.fold() == 0).collect()
    held = [r for r in got if r.held_out]
    truth = {i: any(x.lower() in t.lower() for x in INSULTS) for i, t in docs}
    assert 100 < len(held) < 260 and len(got) == len(docs)
    assert np.mean([(r.score >= 0.5) == truth[r.doc_id] for r in held]) > 0.99


def test_marks_of_the_held_out_part_are_not_used(spark):
    docs, labels = made_up_corpus(random.Random(4), 300)
    d, m = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    flipped = m.withColumn("toxic", F.when(toxicity.fold() == 0, 1 - F.col("toxic")).otherwise(F.col("toxic")))
    assert toxicity.learn(d, m) == toxicity.learn(d, flipped)


def test_only_near_copies_are_dropped(spark):
    """Invented texts around a common passage; each has a copy that is marked differently."""
    rng = random.Random(6)
    passage = " ".join(rng.choices(WORDS, k=12))
    texts = [f"{passage} " + " ".join(f"{w}{i}" for w in rng.choices(WORDS, k=60)) for i in range(40)]
    docs = [(i, t) for i, t in enumerate(texts)] + [(100 + i, t.upper()) for i, t in enumerate(texts)]
    d = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    m = spark.createDataFrame([(i, int(i >= 100)) for i, _ in docs], "doc_id long, toxic int")
    marked = {r.doc_id for r in d.where(toxicity.fold() != 0).collect()}
    got = toxicity.marked_sample(d, m).collect()
    assert {r.doc_id for r in got} == {i for i in marked if i - 100 not in marked}
    assert all(r.toxic == int(r.doc_id >= 100) for r in got)


def test_repeated_voters_count_once():
    rng = np.random.default_rng(1)
    toxic = rng.random(3000) < 0.2
    fires = (rng.random(3000) < np.where(toxic, 0.6, 0.3)).astype(float)
    marks = np.where(rng.random(3000) < 0.9, toxic, ~toxic).astype(float)
    one = toxicity.label_model(fires[:, None], marks)
    five = toxicity.label_model(np.repeat(fires[:, None], 5, axis=1), marks)
    assert np.allclose(one, five, atol=1e-6)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a"), (1, None), (1, None), (2, "")], "doc_id long, text string").withColumn("score", F.lit("x"))
    labels = spark.createDataFrame([(None, 1.0), (1, None), (1, 0.0), (1, 0.0)], "doc_id long, toxic double")
    weights, intercept = toxicity.learn(docs, labels)
    scores = [r.score for r in toxicity.score(docs, weights, intercept).collect()]
    assert len(scores) == 4 and max(scores) < 0.5
    assert toxicity.score(docs.limit(0), weights, intercept).count() == 0
