"""Disruptions, connections and journeys on hand-worked events made up for the test."""

import datetime as dt

from builders import announcements, event
from triplens.operators import disruptions
from triplens.operators.journeys import forecast_arrivals, whole_journeys
from triplens.plans import jobs

at = lambda day, hour, minute=0, second=0: dt.datetime(2026, 3, day, hour, minute, second)


def late(time, minutes):
    return time + dt.timedelta(minutes=minutes)


def test_a_spell_goes_on_across_midnight(spark):
    stop = lambda aid, train, time, delay=10, **more: event(aid, "Avgang", train, time, None if delay is None else late(time, delay), **more)
    rows = [stop("a", "1", at(20, 22, 50), 0), stop("b", "1", at(20, 23, 10)), stop("c", "2", at(20, 23, 50), None, canceled=True), stop("quiet", "9", at(20, 23, 59), None),
            stop("d", "3", at(21, 0, 20), 7), stop("e", "1", at(21, 1, 20), 30), stop("f", "4", at(21, 2, 21), 9), stop("g", "5", at(21, 3), 9), stop("h", "6", at(21, 3, 1), 5),
            stop("i", "7", at(21, 3, 2), 20), *(stop(f"x{i}", str(i), at(21, 12), 9, code=code) for i, code in enumerate(("Bb", " b b", None)))]
    got = {r.first_event: tuple(r) for r in disruptions.station_disruptions(announcements(spark, rows)).collect()}
    assert got == {"b": ("AA", "b", at(20, 23, 10), at(21, 1, 20), 4, 3, 1, 30.0), "f": ("AA", "f", at(21, 2, 21), at(21, 3), 2, 2, 0, 9.0), "x0": ("BB", "x0", at(21, 12), at(21, 12), 2, 2, 0, 9.0)}


def test_each_connection_has_one_outcome(spark):
    arrive = lambda aid, train, time, actual, **more: event(aid, "Ankomst", train, time, actual, **more)
    leave = lambda aid, train, time, actual, **more: event(aid, "Avgang", train, time, actual, **more)
    rows = [arrive("a", "1", at(20, 8), at(20, 8, 4)), leave("same train", "1", at(20, 8, 10), at(20, 8, 10)), leave("too soon", "2", at(20, 8, 4, 59), at(20, 9)),
            leave("missed", "3", at(20, 8, 5), at(20, 8, 8, 59)), leave("kept", "4", at(20, 8, 30), at(20, 8, 30)), leave("too late", "5", at(20, 8, 30, 1), at(20, 9)),
            leave("off", "6", at(20, 8, 20), None, canceled=True), leave("unknown", "7", at(20, 8, 20), None)]
    (row,) = disruptions.missed_connections(announcements(spark, rows)).collect()
    assert tuple(row) == ("AA", 4, 1, 1, 1, 1, 0.5)


def test_a_night_train_is_one_journey(spark):
    rows = [event("a", "Avgang", "1", at(20, 23), at(20, 23, 1)), event("b", None, "1", at(21, 4, 59), None), event("c", "Ankomst", "1", at(21, 6), late(at(21, 6), 8), code="Bb"),
            event("d", "Avgang", "1", at(21, 12, 1), at(21, 12, 1)), event("e", "Ankomst", "1", at(21, 13), at(21, 13)), event("f", "Ankomst", "2", at(21, 13), at(21, 13)),
            event("g", "Avgang", None, at(21, 13), at(21, 13))]
    got = {r.DepartureAdvertised: r for r in whole_journeys(announcements(spark, rows)).collect()}
    assert {k: (r.ArrivalAdvertised, r.DelayMinutes, r.is_delayed, r.utc_days) for k, r in got.items()} == {
        at(20, 23): (at(21, 6), 8.0, 1, 2), at(21, 12, 1): (at(21, 13), 0.0, 0, 1)}


def test_forecasts_know_nothing_of_the_future(spark):
    def run(train, hour, delays, day=20):
        kinds = ["Avgang", *["Ankomst"] * (len(delays) - 1)]
        times = [at(day, hour) + dt.timedelta(hours=i) for i in range(len(delays))]
        return [event(f"{train}-{i}", kind, train, t, None if d is None else late(t, d), code=f"S{i}") for i, (kind, t, d) in enumerate(zip(kinds, times, delays))]

    past = [e for i in range(5) for e in run(f"old{i}", 1, [0, 2, 6])]
    cases = [run("1", 9, [5, 7, 20]), run("2", 9, [5, None, None]), run("off", 9, [5, None, None]), run("arrived", 7, [0, 0, 0]), run("lost", 0, [5, None, None])]
    cases[2][2]["Canceled"] = True
    rows = past + [e for case in cases for e in case]
    now = at(20, 9, 30)
    got = {r.AdvertisedTrainIdent: (r.last_station, r.current_delay_minutes, r.forecast_delay_minutes) for r in forecast_arrivals(announcements(spark, rows), [now]).collect()}
    assert got == {"1": ("S0", 5.0, 11.0), "2": ("S0", 5.0, 11.0)}  # earlier trains lost six minutes on the same way


def test_forecasts_are_no_worse_than_the_current_delay(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = jobs.forecast_running_trains(spark, folder)
    ends = jobs.whole_train_journeys(spark, folder).where("not Canceled").select("AdvertisedTrainIdent", "DepartureAdvertised", "DelayMinutes")
    known = rows.join(ends, ["AdvertisedTrainIdent", "DepartureAdvertised"]).selectExpr(
        "count(*) n", "avg(abs(forecast_delay_minutes - DelayMinutes)) ours", "avg(abs(current_delay_minutes - DelayMinutes)) plain").first()
    assert known.n >= 500 and known.ours <= known.plain
