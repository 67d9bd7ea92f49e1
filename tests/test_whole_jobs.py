"""Jobs without a plain SQL form, run whole on the smallest tables and held against what their results promise."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from triplens.ml import features as fe
from triplens.plans import jobs, ml_jobs
from triplens.session import run_dir


def test_audit_counts_follow_from_the_tables(spark, sf0001):
    got = {r.stage: (r.rows_before, r.rows_after) for r in jobs.dedup_loss_audit(spark, sf0001).collect()}
    landed = jobs._announcements(spark, sf0001)
    targets = jobs._targets(spark, sf0001)
    events = jobs.deduped_planned_events(spark, sf0001, targets)
    assert got["exact_repeats"] == (landed.count(), landed.distinct().count())
    assert got["latest_fetch"] == (landed.distinct().count(), landed.select("ActivityId").distinct().count())
    assert got["history_merge"] == (jobs.daily_trips(spark, sf0001).count(), jobs.history(spark, sf0001).count())
    assert got["timetable_stage1"][1] == got["timetable_stage2"][0] and got["timetable_stage2"][1] == events.count()
    assert got["duration_filter"][1] == jobs.planned_trips_for(spark, sf0001, targets).count()


def test_a_daily_run_ends_well_and_can_be_repeated(spark, sf0001):
    for _ in range(2):
        status = jobs.daily_production_run(spark, sf0001).orderBy("step").collect()
        assert [r.status for r in status] == ["ok"] * 5
    assert status[4].rows == jobs.history(spark, sf0001).count()


def test_planned_trips_get_the_features_of_equal_history_trips(spark, sf001):
    """A trip that ran as planned has the same features on both sides, but for rounding of its distance."""
    day = dt.date(2026, 3, 24)
    planned = ml_jobs.align_planned_features(spark, sf001, day)
    actual = ml_jobs.build_feature_matrix(spark, sf001).withColumnsRenamed({c: f"a_{c}" for c in fe.FEATURES})
    both = planned.join(actual, (F.col("service_date") == F.col("TripStartDate")) & (planned.AdvertisedTrainIdent == actual.AdvertisedTrainIdent)).collect()
    assert len(both) > 20
    for c in fe.FEATURES[1:]:
        same = sum(r[c] == r[f"a_{c}"] for r in both)
        assert same >= 0.8 * len(both), c
    drift = {r.feature: r for r in ml_jobs.feature_drift_report(spark, sf001).collect()}
    assert len(drift) == 13 and all(drift[f"{c}_encoded"].planned_unknown < 0.2 for c in fe.STATION_COLUMNS)


def test_model_reports_agree_with_the_scored_trips(spark, sf0001, monkeypatch):
    monkeypatch.setattr(ml_jobs.tuned_model, "__defaults__", (None, ml_jobs.tuning.GRID[:2], 42))
    scores = ml_jobs.score_planned_trips(spark, sf0001).collect()
    assert len(scores) == jobs.planned_trips_for(spark, sf0001, jobs._targets(spark, sf0001)).count()
    assert all(0 <= r.Delay_Probability <= 1 and r.Predicted_Delay == (r.Delay_Probability > 0.5) for r in scores)
    late = sorted((r for r in scores if r.Predicted_Delay), key=lambda r: (-r.Delay_Probability, r.AdvertisedTrainIdent))
    summary = ml_jobs.prediction_summary(spark, sf0001).first()
    assert (summary.total, summary.predicted_late, summary.predicted_on_time) == (len(scores), len(late), len(scores) - len(late))
    assert ml_jobs.high_risk_summary(spark, sf0001).first().n == len(late)
    assert [r.AdvertisedTrainIdent for r in ml_jobs.top_high_risk_trips(spark, sf0001).orderBy("rank").collect()] == [r.AdvertisedTrainIdent for r in late[:15]]
    importance = ml_jobs.feature_importance(spark, sf0001).collect()
    assert {r.feature for r in importance} == set(fe.FEATURES) and sum(r.importance for r in importance) == pytest.approx(1)


def test_backtest_counts_agree(spark, sf001):
    rows = {r.service_date: r for r in ml_jobs.backtest_predictions(spark, sf001).collect()}
    for r in rows.values():
        assert r.found + r.missed == r.actual_delays and r.found + r.false_alarms == r.predicted_delays <= r.matched
    whole = rows.pop(None)
    assert whole.matched == sum(r.matched for r in rows.values()) > 100


def test_sketches_are_close_to_exact_results(spark, sf0001):
    trains = jobs._announcements(spark, sf0001).groupBy("batch_date").agg(F.count_distinct("AdvertisedTrainIdent").alias("n"))
    for r in jobs.approx_distinct_trains_per_day(spark, sf0001).join(trains, "batch_date").collect():
        assert abs(r.trains - r.n) <= max(1, 0.05 * r.n)
    exact = {r.Operator: r for r in jobs.delay_quantiles_by_operator(spark, sf0001).collect()}
    for r in jobs.approx_delay_quantiles_by_operator(spark, sf0001).collect():
        assert (r.n, r.max) == (exact[r.Operator].n, exact[r.Operator].max) and r.p50 <= r.p90 <= r.p99 <= r.max
    counts = {r.column_name: r.distinct_values for r in jobs.column_profile(spark, sf0001).collect()}
    assert all(abs(r.distinct_values - counts[r.column_name]) <= max(1, 0.1 * counts[r.column_name]) for r in jobs.approx_column_profile(spark, sf0001).collect())


def test_the_newest_target_day_is_the_current_view(spark, sf0001):
    path = run_dir(spark, "latest-planned")
    for day in (dt.date(2026, 3, 30), dt.date(2026, 3, 26)):
        jobs.build_planned_trips(spark, sf0001, day, path)
    key = ["AdvertisedTrainIdent", "start_planned"]
    rows = lambda df: sorted(map(tuple, df.select(*key).collect()))
    assert rows(jobs.latest_planned_trips(spark, sf0001, path)) == rows(jobs.planned_trips_for(spark, sf0001, jobs._targets(spark, sf0001, dt.date(2026, 3, 30))))


def test_landed_batches_replace_only_their_own_folders(spark, sf0001):
    path = run_dir(spark, "landed")
    landed = jobs._announcements(spark, sf0001)
    kinds = {r.ActivityType: r.kind for r in jobs.classify_activity_types(spark, sf0001).collect()}
    first = jobs.land_announcements(spark, sf0001, as_of="2026-03-28", out_path=path)
    assert {r[0] for r in first.select("batch_date").distinct().collect()} == {dt.date(2026, 3, 26), dt.date(2026, 3, 27)}
    again = jobs.land_announcements(spark, sf0001, as_of="2026-03-29", n_days=1, out_path=path)
    every = spark.read.parquet(path)
    for day in (26, 27, 28):
        own = landed.where(F.col("batch_date") == dt.date(2026, 3, day)).select("ActivityId", "fetched_at", "ActivityType").distinct().collect()
        expected = sorted((r.ActivityId, r.fetched_at, f"{kinds[r.ActivityType]}s") for r in own if kinds[r.ActivityType])
        assert sorted(map(tuple, every.where(F.col("batch_date") == dt.date(2026, 3, day)).select("ActivityId", "fetched_at", "kind").collect())) == expected
    assert again.count() == every.where("batch_date = date'2026-03-28'").count()


def test_predictions_are_exported_whole_and_late_ones_apart(spark, sf0001, monkeypatch):
    rows = [("1", dt.datetime(2026, 3, 30, 8), "A", "B", "O", "W", 1.0, 1, 0.9), ("2", dt.datetime(2026, 3, 30, 9), "A", "B", "O", "W", None, 0, 0.2)]
    schema = ("AdvertisedTrainIdent string, start_planned timestamp, departure_station string, arrival_station string, Operator string, TrainOwner string, "
              "DistanceKm double, Predicted_Delay int, Delay_Probability double")
    root = run_dir(spark, "exported")
    monkeypatch.setattr(ml_jobs, "dataset_dir", lambda *_: root)
    for run, some in (("both", rows), ("none late", rows[1:])):
        monkeypatch.setattr(ml_jobs, "_scored", lambda *_: spark.createDataFrame(some, schema))
        assert ml_jobs.score_planned_trips(spark, sf0001, run_id=run).count() == len(some)
    assert {(r.run_id, r.n) for r in spark.read.parquet(f"{root}/all").groupBy("run_id").agg(F.count("*").alias("n")).collect()} == {("both", 2), ("none late", 1)}
    late = spark.read.option("header", True).csv(f"{root}/highrisk_csv")
    assert "AdvertisedTrainIdent" not in late.columns and [(r.run_id, r.Delay_Probability) for r in late.collect()] == [("both", "0.9")]
