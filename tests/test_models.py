"""Fitted models can be used in any session, and their metrics agree with the scored rows (made up for the tests)."""

from pyspark.sql import Observation
from pyspark.sql import functions as F
from triplens.ml import features as fe
from triplens.ml import models as mo
from triplens.plans.ml_jobs import model_metrics
from triplens.session import run_dir


def test_a_logistic_model_scores_after_the_session_observed_a_metric(spark):
    seen = Observation("seen")
    rows = spark.range(40).select(*[F.lit("x").alias(c) for c in fe.CATEGORY_COLUMNS],
                                  *[F.col("id").alias(c) for c in fe.NUMERIC_FEATURES],
                                  (F.col("id") >= 20).cast("int").alias(fe.LABEL))
    rows.observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get["n"] == 40
    model = mo.reloaded(mo.fit(rows, "logistic", 40), run_dir(spark, "logistic"))
    assert mo.score(model, rows, [fe.LABEL]).where(f"predicted = {fe.LABEL}").count() >= 38


def test_metrics_of_scored_rows(spark):
    # label, probability of the test rows; the training row is right.
    test = [(1, 0.9), (1, 0.4), (0, 0.6), (0, 0.1), (0, 0.2)]
    rows = [("m", True, y, p, int(p > 0.5)) for y, p in test] + [("m", False, 1, 0.8, 1)]
    scores = spark.createDataFrame(rows, f"model string, is_test boolean, {fe.LABEL} int, p double, predicted int")
    (got,) = model_metrics(scores).collect()
    assert (got.model, got.train_accuracy, got.accuracy, got.precision, got.recall, got.f1) == ("m", 1.0, 0.6, 0.5, 0.5, 0.5)
    assert abs(got.auc - 5 / 6) < 1e-9
