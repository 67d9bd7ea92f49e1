"""Model jobs: features, encoders, split, scaling, training, tuning, scoring and backtests.

Every function takes ``(spark, tables_dir)``. The scoring jobs share the tuned
model, which is stored below the session's shared warehouse folder and fitted
again only if the training trips have changed.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplens.functions.columns import model_label
from triplens.ml import evaluation as ev
from triplens.ml import features as fe
from triplens.ml import models as mo
from triplens.ml import tuning
from triplens.operators.ranking import top_k
from triplens.operators.trips import TRIP_COLUMNS
from triplens.plans import jobs
from triplens.session import checkpoint_dir, dataset_dir, run_dir

def _history(spark, tables_dir) -> DataFrame:
    return jobs.history(spark, tables_dir).select(*TRIP_COLUMNS)


# ---------------------------------------------------------------- features

def build_feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fe.feature_matrix(_history(spark, tables_dir))


def encode_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    codes = fe.fit_codes(fe.raw_features(_history(spark, tables_dir)))
    return fe.code_listing(codes)


def train_test_split(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    return fe.test_flag(_history(spark, tables_dir).select(*fe.TRIP_KEY), seed).select(*fe.TRIP_KEY, "is_test")


def feature_scaling(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fe.scaling_stats(build_feature_matrix(spark, tables_dir))


def raw_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The features and label of all trips before encoding, built once for several uses."""
    checkpoint_dir(spark)
    return fe.raw_features(_history(spark, tables_dir)).checkpoint()


def planned_features(spark: SparkSession, tables_dir: str, targets: DataFrame) -> DataFrame:
    """Features before encoding of the planned trips of each day in ``targets``, with normalised station codes."""
    planned = jobs.planned_trips_for(spark, tables_dir, targets, keep_code=True)
    return fe.planned_raw_features(planned, jobs._dimension(spark, tables_dir))


def comparable_features(spark: SparkSession, tables_dir: str, history: DataFrame, target=None) -> DataFrame:
    """Those of one target day, with station codes spelled as in the history."""
    return fe.in_history_spelling(planned_features(spark, tables_dir, jobs._targets(spark, tables_dir, target)), history)


def align_planned_features(spark: SparkSession, tables_dir: str, target=None) -> DataFrame:
    """The planned trips of a day with the features and codes of history trips."""
    history = raw_history(spark, tables_dir)
    raw = comparable_features(spark, tables_dir, history, target)
    enc = fe.filled(fe.apply_codes(raw, fe.fit_codes(history)), fe.NUMERIC_FEATURES)
    return enc.select("AdvertisedTrainIdent", "service_date", "start_planned", *fe.FEATURES)


# ---------------------------------------------------------------- evaluation with fixed rules

def confusion_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = fe.raw_features(_history(spark, tables_dir))
    return ev.confusion(m, fe.LABEL, "is_rush_hour").select(
        "tp", "fp", "tn", "fn", "accuracy", "precision", "recall", "f1")


def roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = fe.raw_features(_history(spark, tables_dir)).withColumn(
        "_score", F.col("start_hour").cast("double") / 23.0)
    return ev.roc_points(m, fe.LABEL, "_score")


# ---------------------------------------------------------------- training

def _split(spark, tables_dir, seed: int = 42):
    raw = fe.test_flag(raw_history(spark, tables_dir), seed)
    return raw.where(~F.col("is_test")), raw.where(F.col("is_test"))


def model_metrics(scores: DataFrame) -> DataFrame:
    """One row per model from scored rows (model, is_test, label, p, predicted)."""
    counts = ev.confusion(scores, fe.LABEL, "predicted", by=("model", "is_test"))
    on_train = counts.where(~F.col("is_test")).select("model", F.col("accuracy").alias("train_accuracy"))
    on_test = counts.where("is_test").select("model", "accuracy", "precision", "recall", "f1")
    names = sorted(r[0] for r in scores.select("model").distinct().collect())  # the compared models
    auc = [(n, ev.auc_of(scores.where(F.col("is_test") & (F.col("model") == n)), fe.LABEL, "p").first()[0])
           for n in names]
    auc = scores.sparkSession.createDataFrame(auc, "model string, auc double")
    return auc.join(on_train, "model", "left").join(on_test, "model", "left").select(
        "model", "train_accuracy", "accuracy", "precision", "recall", "f1", "auc")


def train_delay_models(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Fit the four classifiers on training rows (concurrently) and compare them on test rows.

    Features and scores are written once and read back, so that fits and
    metrics don't build the history again.
    """
    root = run_dir(spark, "model_comparison")
    rows = fe.test_flag(fe.raw_features(_history(spark, tables_dir)), seed)
    rows.write.parquet(f"{root}/features")
    rows = spark.read.schema(rows.schema).parquet(f"{root}/features")
    train = rows.where(~F.col("is_test"))
    n = train.count()
    with ThreadPoolExecutor(max_workers=len(mo.MODEL_NAMES)) as pool:
        fitted = list(pool.map(lambda name: mo.fit(train, name, n), mo.MODEL_NAMES))
    for name, model in zip(mo.MODEL_NAMES, fitted):
        model = mo.reloaded(model, f"{root}/models/{name}")
        scored = mo.score(model, rows, keep=["is_test", fe.LABEL]).withColumn("model", F.lit(name))
        scored.write.mode("append").parquet(f"{root}/scores")
    return model_metrics(spark.read.schema(scored.schema).parquet(f"{root}/scores"))


def tuned_model(spark: SparkSession, tables_dir: str, history: DataFrame | None = None, grid=tuning.GRID, seed: int = 42):
    """Results of the grid search over the training trips and the best setting's model.

    Both are stored, and loaded as long as the training trips are the same.
    """
    rows = raw_history(spark, tables_dir) if history is None else history
    train = fe.test_flag(rows, seed).where("not is_test").drop("is_test")
    return tuning.tuned(train, dataset_dir(spark, tables_dir, "models/tuned"), grid, seed)


def tune_delay_model(spark: SparkSession, tables_dir: str, seed: int = 42, grid=tuning.GRID) -> DataFrame:
    """Five-fold grid search of the weighted boosting model on positive-class F1; the best setting is refit and saved."""
    return tuned_model(spark, tables_dir, grid=grid, seed=seed)[0]


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    imp = tuned_model(spark, tables_dir)[1].importances()
    df = spark.createDataFrame(imp, "feature string, importance double")
    return top_k(df, [F.col("importance").desc(), F.col("feature").asc()], len(imp)).select(
        "rank", "feature", "importance")


def save_and_reload_model(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Fit, save, reload and score every test row with both bundles."""
    train, test = _split(spark, tables_dir, seed)
    model = mo.fit(train, "weighted_boosting")
    path = dataset_dir(spark, tables_dir, "models/weighted_boosting")
    mo.save(model, path)
    reloaded = mo.load(path)
    a = mo.score(model, test, keep=fe.TRIP_KEY).select(*fe.TRIP_KEY, F.col("p").alias("p_original"))
    b = mo.score(reloaded, test, keep=fe.TRIP_KEY).select(*fe.TRIP_KEY,
                                                          F.col("p").alias("p_reloaded"))
    return (a.join(b, fe.TRIP_KEY)
            .withColumn("same", F.col("p_original") == F.col("p_reloaded")))


# ---------------------------------------------------------------- scoring

def _scored(spark, tables_dir, target=None) -> DataFrame:
    history = raw_history(spark, tables_dir)
    raw = comparable_features(spark, tables_dir, history, target)
    model = tuned_model(spark, tables_dir, history)[1]
    keep = ["AdvertisedTrainIdent", "start_planned", "departure_station", "arrival_station",
            "Operator", "TrainOwner", "DistanceKm"]
    s = tuning.scored(raw, model.codes, {None: model}, keep)
    return s.select(*keep, F.col("predicted").alias("Predicted_Delay"), F.col("p").alias("Delay_Probability"))


def score_planned_trips(spark: SparkSession, tables_dir: str, target=None,
                        run_id: str | None = None) -> DataFrame:
    """Score a day's planned trips; write all predictions and, if any, the high-risk ones."""
    scored = _scored(spark, tables_dir, target)
    run_id = run_id or dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d_%H%M%S_%f")
    root = dataset_dir(spark, tables_dir, "predictions")
    out = scored.withColumn("run_id", F.lit(run_id))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_id").parquet(f"{root}/all"))
    written = spark.read.schema(out.schema).parquet(f"{root}/all").where(F.col("run_id") == run_id).drop("run_id")
    high = written.where(F.col("Predicted_Delay") == 1)
    if high.limit(1).count() > 0:
        high.write.mode("overwrite").parquet(f"{root}/highrisk/run_id={run_id}")
        (high.drop("AdvertisedTrainIdent").write.mode("overwrite").option("header", True)
         .csv(f"{root}/highrisk_csv/run_id={run_id}"))
    return written


def prediction_summary(spark: SparkSession, tables_dir: str, target=None) -> DataFrame:
    s = _scored(spark, tables_dir, target)
    late = F.count_if(F.col("Predicted_Delay") == 1)
    total = F.count(F.lit(1))
    return s.agg(total.alias("total"), late.alias("predicted_late"),
                 (total - late).alias("predicted_on_time")).select(
        "total", "predicted_late", "predicted_on_time",
        (100 * F.try_divide(F.col("predicted_late").cast("double"), F.col("total"))).alias("late_pct"),
        (100 * F.try_divide(F.col("predicted_on_time").cast("double"), F.col("total")))
        .alias("on_time_pct"))


def high_risk_summary(spark: SparkSession, tables_dir: str, target=None) -> DataFrame:
    s = _scored(spark, tables_dir, target).where(F.col("Predicted_Delay") == 1)
    s = s.select("Delay_Probability").checkpoint()  # read twice below, scored once
    p = F.col("Delay_Probability")
    stats = s.agg(F.count(F.lit(1)).alias("n"), F.avg(p).alias("mean_p"), F.max(p).alias("max_p"),
                  F.count_if(p > 0.8).alias("above_08"), F.count_if(p > 0.9).alias("above_09"))
    above = (s.crossJoin(F.broadcast(stats.select("mean_p")))
             .agg(F.count_if(p > F.col("mean_p")).alias("above_mean")))
    return stats.crossJoin(above).select("n", "mean_p", "max_p", "above_08", "above_09",
                                         "above_mean")


def top_high_risk_trips(spark: SparkSession, tables_dir: str, target=None, k: int = 15) -> DataFrame:
    s = _scored(spark, tables_dir, target).where(F.col("Predicted_Delay") == 1)
    order = [F.col("Delay_Probability").desc(), F.col("AdvertisedTrainIdent").asc(),
             F.col("start_planned").asc()]
    return top_k(s, order, k).select(
        "rank", "AdvertisedTrainIdent", "start_planned", "departure_station", "arrival_station",
        F.round(100 * F.col("Delay_Probability"), 1).alias("risk_pct"),
        F.round("DistanceKm", 0).cast("bigint").alias("km"))


# ---------------------------------------------------------------- backtest

def backtest_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every timetable day with a model trained only on trips before that day,
    then compare with the actual trips; per-trip validation rows are written.

    A timetable day without a fetch of its own falls back to an earlier one. Its
    model then sees only trips from before the first day that it scores, and a
    trip that several timetable days hold counts once, for the earliest of them.
    Codes come from trips before all of these days.
    """
    history = raw_history(spark, tables_dir)
    planned = planned_features(spark, tables_dir, jobs._all_targets(spark, tables_dir)).checkpoint()
    first = planned.groupBy("target").agg(F.least("target", F.min(F.to_date("start_planned"))).alias("day"))
    first = {r.target: r.day for r in first.collect()}  # one row per timetable day
    known = history.where(F.col("TripStartDate") < F.lit(min(first.values(), default=None)))
    codes = fe.fit_codes(known).checkpoint()
    table = tuning.bounded_table(history.where(F.col("TripStartDate") < F.lit(max(first.values(), default=None))), codes, seed=42)
    models = tuning.models_by_day(spark, table, codes, first)
    preds = tuning.scored(fe.in_history_spelling(planned, known), codes, models, ["AdvertisedTrainIdent", "start_planned", "target"], by="target")
    preds = preds.withColumnsRenamed({"predicted": "Predicted_Delay", "p": "Delay_Probability"})
    trip = ["AdvertisedTrainIdent", "start_planned"]
    others = [c for c in preds.columns if c not in trip]
    preds = preds.groupBy(*trip).agg(F.min(F.struct("target", *[c for c in others if c != "target"])).alias("p")).select(*trip, "p.*")
    actual = jobs.actual_trips(spark, tables_dir).select(
        F.col("AdvertisedTrainIdent").alias("_train"), F.col("DepartureAdvertised").alias("_dep"),
        "TripStartDate", "DelayMinutes")
    val = (preds.join(actual, (preds["AdvertisedTrainIdent"] == actual["_train"])
                      & (preds["start_planned"] == actual["_dep"]))
           .withColumn("is_delayed_actual", model_label("DelayMinutes"))
           .withColumn("Is_Correct", (F.col("is_delayed_actual") == F.col("Predicted_Delay"))
                       .cast("int"))
           .withColumn("service_date", F.to_date("start_planned")))
    path = dataset_dir(spark, tables_dir, "validation/backtest")
    val = val.drop("_train", "_dep")
    val.write.mode("overwrite").partitionBy("target").parquet(path)
    v = spark.read.schema(val.schema).parquet(path)
    counts = v.rollup("service_date").agg(
        F.grouping_id("service_date").alias("_g"),
        F.count(F.lit(1)).alias("matched"),
        F.count_if(F.col("is_delayed_actual") == 1).alias("actual_delays"),
        F.count_if(F.col("Predicted_Delay") == 1).alias("predicted_delays"),
        F.count_if((F.col("is_delayed_actual") == 1) & (F.col("Predicted_Delay") == 1)).alias("tp"),
        F.count_if((F.col("is_delayed_actual") == 1) & (F.col("Predicted_Delay") == 0)).alias("fn"),
        F.count_if((F.col("is_delayed_actual") == 0) & (F.col("Predicted_Delay") == 1)).alias("fp"),
        F.count_if((F.col("is_delayed_actual") == 0) & (F.col("Predicted_Delay") == 0)).alias("tn"))
    rated = ev.with_rates(counts)
    return rated.select(F.when(F.col("_g") == 0, F.col("service_date")).alias("service_date"),
                        "matched", "actual_delays", "predicted_delays",
                        F.col("tp").alias("found"), F.col("fn").alias("missed"),
                        F.col("fp").alias("false_alarms"), "precision", "recall", "f1")


def feature_drift_report(spark: SparkSession, tables_dir: str, target=None) -> DataFrame:
    """Per model feature, how far a day's planned trips differ from the history."""
    raw = raw_history(spark, tables_dir)
    codes = fe.fit_codes(raw).checkpoint()
    planned = comparable_features(spark, tables_dir, raw, target)
    return fe.feature_drift(fe.apply_codes(raw, codes), fe.apply_codes(planned, codes), codes)
