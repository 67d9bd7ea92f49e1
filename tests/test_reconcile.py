"""A day's timetable against its landed events, on rows made up for the test."""

import datetime as dt

from builders import announcements, event
from test_planned import doc, item
from triplens.operators.reconcile import reconcile_days
from triplens.sources.tables import TIMETABLE_RESPONSES_SCHEMA

DAY = dt.date(2026, 3, 29)  # clocks go forward: 23:00 UTC on the 28th to 22:00 UTC
utc = lambda day, hour, minute=0: dt.datetime(2026, 3, day, hour, minute)


def test_events_missing_moved_and_cancelled(spark):
    early, late = utc(28, 6), utc(28, 9)
    timetable = [(1, DAY, "departures", early, 0, doc([item("old", "1", "2026-03-29T10:00:00Z", "Aa")])),
                 (2, DAY, "departures", late, 0, doc([item("same", "1", "2026-03-29T10:00:00Z", "Aa"), item("moved", "1", "2026-03-29T12:00:00+02:00", "Aa"),
                                                      item("gone", "1", "2026-03-29T12:00:00Z", "Aa", canceled=True), item("", "1", "2026-03-29T12:00:00Z", "Aa")])),
                 (3, DAY, "departures", late, 1, doc([item("same", "1", "2026-03-29T10:05:00Z", "Aa"), item("off", "1", "not a time", "Aa"), item("was off", "1", "2026-03-29T11:00:00Z", "Aa", canceled=True)])),
                 (4, DAY, "arrivals", late, 0, "{"), (5, dt.date(2026, 3, 27), "departures", early, 0, doc([item("other day", "1", "2026-03-27T11:00:00Z", "Aa")]))]
    now = {"batch": DAY, "fetched": utc(30, 7)}
    landed = [event("same", "Avgang", "1", utc(29, 10), None, **now), event("moved", "Avgang", "1", utc(29, 9), None, fetched=utc(30, 1), batch=DAY),
              event("moved", "Avgang", "1", utc(29, 10, 15), None, **now), event("off", None, "1", utc(29, 21, 59), None, canceled=True, **now),
              event("was off", "Avgang", "1", utc(29, 11), None, canceled=True, **now), event("new", "Ankomst", "1", utc(28, 23), None, canceled=None, **now),
              event("next day", "Ankomst", "1", utc(29, 22), None, **now), event("day before", "Ankomst", "1", utc(28, 22, 59), None, **now)]
    got = reconcile_days(spark.createDataFrame(timetable, TIMETABLE_RESPONSES_SCHEMA), announcements(spark, landed)).collect()
    assert {r.service_day for r in got} == {DAY}
    assert {r.ActivityId: (r.status, r.planned_time, r.landed_time, r.shift_minutes, r.newly_cancelled) for r in got} == {
        "same": ("both", utc(29, 10), utc(29, 10), 0.0, False), "moved": ("both", utc(29, 10), utc(29, 10, 15), 15.0, False),
        "gone": ("timetable_only", utc(29, 12), None, None, False), "off": ("both", None, utc(29, 21, 59), None, True),
        "was off": ("both", utc(29, 11), utc(29, 11), 0.0, False), "new": ("landed_only", None, utc(28, 23), None, False)}
