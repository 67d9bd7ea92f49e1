"""Properties: order and partitioning independence, idempotence, symmetry, brute-force checks."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from frames import diff_rows
from triplens.ml import evaluation as ev
from triplens.operators.events import current_events
from triplens.operators.stations import enrich, station_dimension
from triplens.operators.trips import build_trips, complete_trips, trip_endpoints
from triplens.plans import jobs
from triplens.sources import tables


def test_trips_do_not_depend_on_partitioning(spark, sf001):
    a = tables.announcements(spark, sf001)
    dim = station_dimension(tables.stations(spark, sf001))
    one = build_trips(current_events(a.coalesce(1)), dim).toPandas()
    many = build_trips(current_events(a.repartition(13).orderBy(F.rand(7))), dim).toPandas()
    assert diff_rows(many, one) == ""


def test_enrichment_keeps_row_count_and_distance_is_symmetric(spark, sf001):
    cur = current_events(tables.announcements(spark, sf001))
    dim = station_dimension(tables.stations(spark, sf001))
    bare = complete_trips(trip_endpoints(cur))
    fwd = enrich(bare, dim)
    assert fwd.count() == bare.count()
    rev = enrich(bare, dim, dep_col="LocationSignatureArrival", arr_col="LocationSignatureDeparture")
    f = fwd.select("AdvertisedTrainIdent", "TripStartDate", "DistanceKm").toPandas()
    r = rev.select("AdvertisedTrainIdent", "TripStartDate", "DistanceKm").toPandas()
    m = f.merge(r, on=["AdvertisedTrainIdent", "TripStartDate"])
    assert np.allclose(m.DistanceKm_x.fillna(-1), m.DistanceKm_y.fillna(-1), atol=1e-9)


def test_refresh_is_idempotent_and_matches_full_build(spark, sf001):
    import datetime as dt
    root = spark.conf.get("triplens.warehouse.dir") + "/refresh-test"
    first = jobs.refresh_recent_days(spark, sf001, as_of=dt.date(2026, 3, 30), n_days=14,
                                     root=root).toPandas()
    again = jobs.refresh_recent_days(spark, sf001, as_of=dt.date(2026, 3, 30), n_days=14,
                                     root=root).toPandas()
    assert diff_rows(again, first) == ""
    full = jobs.build_actual_trips(spark, sf001).toPandas()
    assert diff_rows(first, full) == ""


def test_sparse_refetch_keeps_stored_trips(spark, sf001):
    import datetime as dt
    root = spark.conf.get("triplens.warehouse.dir") + "/refresh-sparse"
    before = jobs.refresh_recent_days(spark, sf001, as_of=dt.date(2026, 3, 22), n_days=1,
                                      root=root).toPandas()
    assert len(before) >= len(jobs.history(spark, sf001).toPandas()) * 0.9


def _brute_roc(scores, labels):
    P, N = labels.sum(), (1 - labels).sum()
    pts = [(None, 0.0, 0.0)]
    for t in sorted(set(scores), reverse=True):
        sel = scores >= t
        pts.append((t, (labels[sel] == 1).sum() / P, (labels[sel] == 0).sum() / N))
    xs = sorted(pts, key=lambda p: (p[2], p[1]))
    auc = sum((b[2] - a[2]) * (a[1] + b[1]) / 2 for a, b in zip(xs, xs[1:]))
    return pts, auc


def test_roc_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    scores = np.round(rng.random(500), 2)
    labels = (rng.random(500) < scores * 0.6).astype(int)
    df = spark.createDataFrame(pd.DataFrame({"s": scores, "y": labels}))
    got = ev.roc_points(df, "y", "s", ranges=7).toPandas()
    pts, auc = _brute_roc(scores, labels)
    exp = pd.DataFrame(pts, columns=["threshold", "tpr", "fpr"]).assign(auc=auc)
    assert diff_rows(got, exp, digits=9) == ""


def test_confusion_matches_brute_force_and_zero_division(spark):
    df = spark.createDataFrame([(1, 0), (0, 0), (1, 0)], "y int, p int")
    r = ev.confusion(df, "y", "p").first()
    assert (r.tp, r.fp, r.tn, r.fn) == (0, 0, 1, 2)
    assert (r.precision, r.recall, r.f1) == (0.0, 0.0, 0.0)
    assert abs(r.accuracy - 1 / 3) < 1e-12


def test_planned_trip_one_minute_off_does_not_match(spark, monkeypatch):
    import datetime as dt
    start = dt.datetime(2026, 3, 24, 8)
    planned = spark.createDataFrame([("1", start), ("2", start + dt.timedelta(minutes=1))], "AdvertisedTrainIdent string, start_planned timestamp")
    actual = spark.createDataFrame([("1", start, 60, 0, False, 0.0), ("2", start, 60, 0, False, 0.0)], "AdvertisedTrainIdent string, DepartureAdvertised timestamp, "
                                   "DurationActualMinutes long, is_delayed int, Canceled boolean, DelayMinutes double")
    monkeypatch.setattr(jobs, "planned_trips_for", lambda *_: planned)
    monkeypatch.setattr(jobs, "actual_trips", lambda *_: actual)
    monkeypatch.setattr(jobs, "_all_targets", lambda *_: None)
    assert {r[0]: r["_matched"] for r in jobs.matched_planned_actual(spark, "").collect()} == {"1": True, "2": None}
