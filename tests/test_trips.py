import datetime as dt

from builders import DEFAULT_STATIONS, T0, announcements, event, stations
from triplens.operators.events import current_events
from triplens.operators.history import combine_history
from triplens.operators.stations import station_dimension
from triplens.operators.trips import TRIP_COLUMNS, build_trips

M = dt.timedelta(minutes=1)


def trips_of(spark, rows, flags=True):
    dim = station_dimension(stations(spark, DEFAULT_STATIONS))
    ev = current_events(announcements(spark, rows))
    return {(r.AdvertisedTrainIdent, r.TripStartDate): r
            for r in build_trips(ev, dim, keep_flags=flags).collect()}


def test_basic_trip(spark):
    rows = [event("a1", "Avgang", "1", T0, T0 + 1 * M, code="Aa"),
            event("a2", "Avgang", "1", T0 + 30 * M, T0 + 31 * M, code="Cc"),
            event("a3", "Ankomst", "1", T0 + 60 * M, T0 + 66 * M, code="Bb ")]
    t = trips_of(spark, rows)[("1", T0.date())]
    assert t.LocationSignatureDeparture == "Aa" and t.LocationSignatureArrival == "Bb "
    assert t.DelayMinutes == 6.0 and t.is_delayed == 1
    assert t.DurationActualMinutes == 65
    assert t.departure_station == "Alpha" and t.arrival_station == "Beta"
    assert t.end_station_county == "South"
    assert round(t.DistanceKm, 3) == 111.195
    assert t.trip_typeoftraffic == "PE" and t.start_hour == 8 and t.is_weekday == 1


def test_departures_only_gives_no_trip(spark):
    rows = [event("a1", "Avgang", "2", T0, T0), event("a2", "Avgang", "2", T0 + M, T0 + M)]
    assert trips_of(spark, rows) == {}


def test_missing_final_actual_drops_trip(spark):
    rows = [event("a1", "Avgang", "3", T0, T0),
            event("a2", "Ankomst", "3", T0 + 10 * M, T0 + 10 * M),
            event("a3", "Ankomst", "3", T0 + 20 * M, None)]
    assert trips_of(spark, rows) == {}


def test_cancelled_without_actuals_is_imputed_and_fully_cancelled(spark):
    rows = [event("a1", "Avgang", "4", T0, None, canceled=True),
            event("a2", "Ankomst", "4", T0 + 20 * M, None)]
    t = trips_of(spark, rows)[("4", T0.date())]
    assert t.Canceled and t.fully_cancelled
    assert t.ArrivalActual == T0 + 20 * M and t.DelayMinutes == 0.0 and t.is_delayed == 0


def test_middle_stop_cancel_does_not_cancel_trip(spark):
    rows = [event("a1", "Avgang", "5", T0, T0),
            event("a2", "Avgang", "5", T0 + 5 * M, None, canceled=True),
            event("a3", "Ankomst", "5", T0 + 9 * M, T0 + 9 * M)]
    t = trips_of(spark, rows)[("5", T0.date())]
    assert t.Canceled is False


def test_overnight_train_splits_at_utc_midnight(spark):
    late = dt.datetime(2026, 3, 20, 23, 30)
    rows = [event("a1", "Avgang", "6", late, late), event("a2", "Ankomst", "6", late + 60 * M,
                                                          late + 60 * M)]
    assert trips_of(spark, rows) == {}


def test_ties_go_to_activity_id(spark):
    rows = [event("b", "Avgang", "7", T0, T0, code="Cc"), event("a", "Avgang", "7", T0, T0, code="Aa"),
            event("y", "Ankomst", "7", T0 + 9 * M, T0 + 9 * M, code="Aa"),
            event("z", "Ankomst", "7", T0 + 9 * M, T0 + 9 * M, code="Bb")]
    t = trips_of(spark, rows)[("7", T0.date())]
    assert t.LocationSignatureDeparture == "Aa" and t.LocationSignatureArrival == "Bb"


def test_latest_fetch_wins_and_repeats_collapse(spark):
    later = dt.datetime(2026, 3, 22, 7, 0)
    rows = [event("a1", "Avgang", "8", T0, T0),
            event("a2", "Ankomst", "8", T0 + 9 * M, None),
            event("a2", "Ankomst", "8", T0 + 9 * M, None),
            event("a2", "Ankomst", "8", T0 + 9 * M, T0 + 19 * M, fetched=later)]
    t = trips_of(spark, rows)[("8", T0.date())]
    assert t.DelayMinutes == 10.0


def test_unknown_station_gives_null_names_and_distance(spark):
    rows = [event("a1", "Avgang", "9", T0, T0, code="Zz"), event("a2", "Ankomst", "9", T0 + M, T0 + M)]
    t = trips_of(spark, rows)[("9", T0.date())]
    assert t.departure_station is None and t.DistanceKm is None and t.arrival_station == "Alpha"


def test_history_keeps_most_complete_then_latest_batch(spark):
    base = {c: None for c in TRIP_COLUMNS}
    base.update(AdvertisedTrainIdent="1", TripStartDate=T0.date(), Canceled=False)
    a = dict(base, batch_date=dt.date(2026, 3, 20), Operator="X", TrainOwner="Y")
    b = dict(base, batch_date=dt.date(2026, 3, 21), Operator="X")
    c = dict(base, batch_date=dt.date(2026, 3, 19), Operator="X", TrainOwner="Y")
    from triplens.operators.trips import TRIP_SCHEMA
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("batch_date", T.DateType())] + TRIP_SCHEMA.fields)
    df = spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in (a, b, c)], schema)
    (row,) = combine_history(df).collect()
    assert row.batch_date == dt.date(2026, 3, 20)


def test_time_window_and_local_day_scans(spark):
    from triplens.sources.tables import advertised_between
    from triplens.sources.timetable import in_local_day
    rows = [event("a", "Avgang", "1", dt.datetime(2026, 3, 28, 23, 0), None),
            event("b", "Avgang", "1", dt.datetime(2026, 3, 29, 21, 59), None),
            event("c", "Avgang", "1", dt.datetime(2026, 3, 29, 22, 0), None)]
    df = announcements(spark, rows)
    assert sorted(r.ActivityId for r in advertised_between(
        df, "2026-03-28 23:00:00", "2026-03-29 22:00:00").collect()) == ["a", "b"]
    # 2026-03-29 is a 23-hour local day: 23:00 UTC on the 28th to 22:00 UTC on the 29th.
    assert sorted(r.ActivityId for r in in_local_day(df, "2026-03-29").collect()) == ["a", "b"]
    assert sorted(r.ActivityId for r in in_local_day(df, "2026-03-29", inclusive="neither")
                  .collect()) == ["b"]
