"""Stored trip tables stay complete when days are written again, late, or lose all their trips."""

import datetime as dt

from pyspark.sql import functions as F
from triplens.operators import history
from triplens.plans import jobs
from triplens.session import run_dir


def test_planned_trips_of_each_target_day_stay_apart(spark, sf0001):
    targets = [dt.date(2026, 3, d) for d in (30, 27, 26, 29)]
    shared = run_dir(spark, "planned-shared")
    key = ["AdvertisedTrainIdent", "service_date", "snapshot_date", "start_planned"]
    rows = lambda df: sorted(map(str, df.select(*key).collect()))
    for target in targets:
        alone = rows(jobs.planned_trips_for(spark, sf0001, jobs._targets(spark, sf0001, target)))
        assert rows(jobs.build_planned_trips(spark, sf0001, target, shared)) == alone
    again = rows(jobs.build_planned_trips(spark, sf0001, targets[1], shared))
    assert again == rows(jobs.planned_trips_for(spark, sf0001, jobs._targets(spark, sf0001, targets[1])))


def test_a_day_that_loses_its_last_row_is_emptied(spark):
    path = run_dir(spark, "days")
    rows = spark.createDataFrame([("a", "d1"), ("b", "d2")], "name string, day string")
    history.replace_days(spark, rows, rows, path, "day")
    history.replace_days(spark, rows.limit(0), rows.where("day = 'd1'"), path, "day")
    assert [tuple(r) for r in history.stored_rows(spark, path, rows.schema, "name").collect()] == [("b", "d2")]


def test_a_batch_that_lands_outside_the_window_enters_the_history(spark, sf0001):
    landed, stations = jobs._announcements(spark, sf0001), jobs._dimension(spark, sf0001)
    late, as_of = dt.date(2026, 3, 18), dt.date(2026, 3, 30)
    keys = lambda df: {(r.AdvertisedTrainIdent, r.TripStartDate) for r in df.select("AdvertisedTrainIdent", "TripStartDate").collect()}
    root = run_dir(spark, "late")
    before = keys(history.run_refresh(spark, landed.where(F.col("batch_date") != late), stations, as_of, 2, root))
    after = keys(history.run_refresh(spark, landed, stations, as_of, 2, root))
    whole = keys(history.run_refresh(spark, landed, stations, as_of, 2, run_dir(spark, "whole")))
    assert before < after and after == whole
