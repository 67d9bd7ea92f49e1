"""The stored, tuned delay model: its search, its scores, and when it is fitted again."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from triplens.ml import features as fe
from triplens.plans import ml_jobs

DAY = dt.date(2026, 3, 20)


def trips(spark, n=600):
    """Trips made up for the test: operator B is late in the rush hour."""
    late = (F.col("Operator") == "B") & (F.col("is_rush_hour") == 1)
    day = F.date_add(F.lit(DAY), (F.col("id") % 10).cast("int"))
    rows = spark.range(n).select(F.col("id").cast("string").alias("AdvertisedTrainIdent"), day.alias("TripStartDate"), (F.col("id") % 97).cast("double").alias("DistanceKm"),
                                 *[(F.col("id") % k).cast("int").alias(c) for c, k in zip(fe.NUMERIC_FEATURES[1:], (24, 10, 2, 2, 3))],
                                 *[F.when(F.col("id") % 4 < 2, "A").otherwise("B").alias(c) if c == "Operator" else F.lit(None).cast("string").alias(c) for c in fe.CATEGORY_COLUMNS])
    return rows.withColumn("is_rush_hour", (F.col("is_rush_hour") == 1).cast("int")).withColumn(fe.LABEL, late.cast("int"))


def test_planned_codes_get_the_commonest_spelling(spark):
    history = spark.createDataFrame([("cst", "G"), ("Cst", "g"), ("Cst", None), ("CST", "G"), ("b ", "x"), ("B", "x")], fe.STATION_COLUMNS)
    planned = spark.createDataFrame([("CST", "G"), ("B", "NEW"), ("<UNKNOWN>", None)], fe.STATION_COLUMNS)
    got = fe.in_history_spelling(planned, history).collect()
    assert sorted(map(tuple, got), key=str) == sorted([("Cst", "G"), ("B", "NEW"), ("<UNKNOWN>", None)], key=str)


def test_saving_a_model_builds_the_features_once(spark, monkeypatch):
    rows, read = trips(spark, 200), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(ml_jobs, "_history", lambda *_: rows)
    monkeypatch.setattr(fe, "raw_features", lambda df: df.mapInArrow(counted, df.schema))
    scores = ml_jobs.save_and_reload_model(spark, "made-up").collect()
    assert scores and all(r.same for r in scores) and read.value == 200
