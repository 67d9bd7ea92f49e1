"""Delay classifiers as MLlib pipelines.

One ``Pipeline`` carries the whole bundle -- NULL filling, the seven
category encoders, feature assembly, z-score scaling and the classifier --
so a saved ``PipelineModel`` scores raw trip rows exactly like the fitted
one. Training is distributed by MLlib; nothing is collected except model
parameters.

Encoders use ``StringIndexer(stringOrderType="alphabetAsc",
handleInvalid="keep")``: codes are ranks in sorted order and NULL or unseen
values get the number of classes. Scaling comes before the trees, which
also drops the nominal attribute metadata so high-cardinality codes are
treated as plain numbers.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier, LogisticRegression, RandomForestClassifier,
)
from pyspark.ml.feature import SQLTransformer, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplens.ml.features import CATEGORY_COLUMNS, ENCODED, LABEL, NUMERIC_FEATURES

MODEL_NAMES = ("logistic", "forest", "boosting", "weighted_boosting")
WEIGHT = "_weight"
POSITIVE_WEIGHT = 4.5


FILLED = [f"_f_{c}" for c in NUMERIC_FEATURES]


def preparation_stages():
    """NULL numeric features -> 0, encoders, assembly (feature order kept), scaling."""
    fill = ", ".join(f"coalesce(CAST({c} AS DOUBLE), 0D) AS _f_{c}" for c in NUMERIC_FEATURES)
    return [
        SQLTransformer(statement=f"SELECT *, {fill} FROM __THIS__"),
        StringIndexer(inputCols=CATEGORY_COLUMNS, outputCols=ENCODED,
                      stringOrderType="alphabetAsc", handleInvalid="keep"),
        VectorAssembler(inputCols=FILLED + ENCODED, outputCol="_raw_features"),
        StandardScaler(inputCol="_raw_features", outputCol="features", withMean=True, withStd=True),
    ]


def classifier(name: str, n_train: int | None = None, **params):
    """The estimator for one of the four compared models."""
    if name == "logistic":
        reg = 1.0 / n_train if n_train else 0.0
        return LogisticRegression(labelCol=LABEL, featuresCol="features", regParam=reg,
                                  elasticNetParam=0.0, standardization=False, maxIter=100)
    if name == "forest":
        return RandomForestClassifier(labelCol=LABEL, featuresCol="features", numTrees=100,
                                      maxDepth=params.get("maxDepth", 8),
                                      featureSubsetStrategy=params.get("featureSubsetStrategy",
                                                                       "auto"),
                                      minInstancesPerNode=params.get("minInstancesPerNode", 1),
                                      weightCol=WEIGHT, seed=42)
    if name == "boosting":
        return GBTClassifier(labelCol=LABEL, featuresCol="features", maxIter=100, maxDepth=3,
                             stepSize=0.1, seed=42)
    if name == "weighted_boosting":
        return GBTClassifier(labelCol=LABEL, featuresCol="features",
                             maxIter=params.get("maxIter", 100), maxDepth=params.get("maxDepth", 3),
                             stepSize=params.get("stepSize", 0.1),
                             featureSubsetStrategy=params.get("featureSubsetStrategy", "all"),
                             weightCol=WEIGHT, seed=42)
    raise ValueError(f"unknown model {name!r}")


def with_weights(train: DataFrame, name: str, positive_weight: float = POSITIVE_WEIGHT) -> DataFrame:
    """Add the training weight column a model needs.

    ``forest``: balanced class weights n / (2 * class count), from one
    aggregate. ``weighted_boosting``: label-1 rows weigh ``positive_weight``.
    """
    y = F.col(LABEL)
    if name == "forest":
        counts = train.agg(F.count(F.lit(1)).alias("_n"),
                           F.count_if(y == 1).alias("_pos"))
        w = F.when(y == 1, F.col("_n") / (2.0 * F.col("_pos"))).otherwise(
            F.col("_n") / (2.0 * (F.col("_n") - F.col("_pos"))))
        return train.crossJoin(F.broadcast(counts)).withColumn(WEIGHT, w.cast("double")) \
            .drop("_n", "_pos")
    if name == "weighted_boosting":
        return train.withColumn(WEIGHT, F.when(y == 1, F.lit(float(positive_weight)))
                                .otherwise(F.lit(1.0)))
    return train.withColumn(WEIGHT, F.lit(1.0))


def fit(train: DataFrame, name: str, n_train: int | None = None, **params) -> PipelineModel:
    """Fit the full bundle (encoders, scaler, classifier) on training rows only."""
    est = classifier(name, n_train, **params)
    return Pipeline(stages=preparation_stages() + [est]).fit(with_weights(train, name,
                                                                          params.get("posWeight",
                                                                                     POSITIVE_WEIGHT)))


def score(model: PipelineModel, rows: DataFrame, keep=()) -> DataFrame:
    """Label-1 probability (``p``) and the 0.5-cut prediction (``predicted``)."""
    out = model.transform(rows)
    p = vector_to_array("probability")[1]
    return out.select(*keep, p.alias("p"), F.when(p > 0.5, 1).otherwise(0).alias("predicted"))


def save(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def reloaded(model: PipelineModel, path: str) -> PipelineModel:
    """A saved and loaded copy without the training summary.

    The summary of a logistic regression holds the session, which tasks can't
    be sent once the session has observed a metric.
    """
    save(model, path)
    return load(path)
