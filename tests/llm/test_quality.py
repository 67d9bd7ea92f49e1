"""Quality scores: the fitted model against its own objective, and accuracy on labels that it has not seen."""

import numpy as np
from pyspark.sql import functions as F
from triplens.llm import jobs, quality


def test_descent_finds_the_least_hinge_loss():
    rng = np.random.default_rng(1)
    rows = rng.random((60, 12)) < 0.4
    good = rows[:, 0] ^ (rng.random(60) < 0.1)
    ratios, cost = rng.normal(size=12), np.where(good, 1.0, 2.0)
    weights, constant = quality.hinge_fit(rows, ratios, good, cost, rounds=3000)
    x = rows * ratios / np.maximum(np.sqrt((rows * ratios**2).sum(1)), 1e-9)[:, None]
    y = np.where(good, 1, -1)
    loss = lambda w, b: (w @ w + b * b) / 2 + (cost * np.maximum(0, 1 - y * (x @ w + b))).sum()
    least = loss(weights, constant)
    for size in (1e-3, 1e-2, 0.1, 1):
        for _ in range(200):
            assert loss(weights + rng.normal(size=12) * size, constant + rng.normal() * size) >= least - 0.02


def test_held_out_labels_are_told_apart(spark, sf001):
    scores = jobs.quality_scores(spark, sf001)
    assert scores.count() == jobs.table(spark, sf001, "documents").count()
    rows = scores.where("held_out").join(jobs.table(spark, sf001, "labels"), "doc_id").select("quality", "predicted").collect()
    for label in (0, 1):
        own = [r.predicted == label for r in rows if r.quality == label]
        assert sum(own) >= 0.9 * len(own)


def test_scores_come_from_the_text_alone(spark):
    """The labels are made up for the test."""
    clean = "These are plain words in a row, number %d of many."
    noise = "THESE!! ### words%% *** %d $$$ &&&"
    docs = [(i, (clean if i % 2 else noise) % i) for i in range(60)] + [(100, None), (101, ""), (102, clean % 3), (103, clean % 3)]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    labels = docs.where("doc_id < 60").select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    scores = {r.doc_id: r.score for r in quality.trained(docs, labels.union(labels)).score(docs).collect()}
    assert all((scores[i] >= 0.5) == (i % 2 == 1) for i in range(60))
    assert scores[100] == scores[101] and scores[102] == scores[103] == scores[3]


def test_one_kind_of_label(spark):
    docs = spark.createDataFrame([(0, "a"), (2, "b"), (3, None)], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "1 as quality")
    assert all(r.score > 0.5 for r in quality.trained(docs, labels).score(docs).collect())
