"""Where delays come from: hand-worked days of a few trains, all made up for the tests."""

import datetime as dt

import pytest
from builders import DEFAULT_STATIONS, T0, announcements, event, stations
from triplens.ml import features
from triplens.operators import reports
from triplens.operators.events import delay_build_up
from triplens.operators.stations import station_dimension, station_pair_distance_audit
from triplens.operators.trips import build_trips

M = dt.timedelta(minutes=1)
DAY = 1440 * M


def trip(name, train, late, day=0, start="Aa", end="Bb", **more):
    at = T0 + day * DAY
    return [event(f"{name}d", "Avgang", train, at, at, code=start, **more),
            event(f"{name}a", "Ankomst", train, at + 30 * M, at + (30 + late) * M, code=end, **more)]


@pytest.fixture(scope="module")
def dim(spark):
    return station_dimension(stations(spark, [*DEFAULT_STATIONS, ("Dd", "Delta", "South", None, None)]))


def test_operator_shares_ignore_early_trains_and_share_ranks(spark, dim):
    rows = (trip("1", "1", 10, operator="A") + trip("2", "2", -5, operator="A") + trip("3", "3", 10, operator=None)
            + trip("4", "4", 0, operator="C") + trip("5", "5", -1, day=1, operator="A"))
    got = reports.operator_delay_contribution(build_trips(announcements(spark, rows), dim)).collect()
    first = {r.Operator: (r.trips, r.delay_minutes, r.delay_share, r["rank"]) for r in got if r.TripStartDate == T0.date()}
    assert first == {"A": (2, 10.0, 0.5, 1), None: (1, 10.0, 0.5, 1), "C": (1, 0.0, 0.0, 3)}
    assert [(r.delay_share, r["rank"]) for r in got if r.TripStartDate != T0.date()] == [(None, 1)]


def test_recent_delays_look_at_earlier_days_only(spark, dim):
    rows = trip("1", "1", 10) + trip("2", "1", 0, day=7) + trip("3", "1", 4, day=8) + trip("4", "2", 8, day=8, start=" aa", operator=None)
    got = {(r.AdvertisedTrainIdent, (r.TripStartDate - T0.date()).days): r[2:] for r in
           reports.recent_delays(build_trips(announcements(spark, rows), dim)).collect()}
    assert got == {("1", 0): (0, None, None) * 3, ("1", 7): (1, 10.0, 1.0) * 3, ("1", 8): (1, 0.0, 0.0) * 3,
                   ("2", 8): (0, None, None, 1, 0.0, 0.0, 0, None, None)}


def test_delay_builds_up_between_neighbouring_events(spark):
    rows = [event("1", "Avgang", "1", T0, T0, code="Aa"), event("2", "Ankomst", "1", T0 + 10 * M, T0 + 12 * M, code="bb "),
            event("3", "Avgang", "1", T0 + 11 * M, T0 + 12 * M, code="Bb"), event("4", "Ankomst", "1", T0 + 20 * M, None, code="Cc"),
            event("5", "Avgang", "1", T0 + 21 * M, T0 + 30 * M, code="Cc")]
    got = {tuple(r) for r in delay_build_up(announcements(spark, rows)).collect()}
    assert got == {("AA", "BB", 1, 1, 120.0, 120.0), ("BB", "BB", 1, 1, -60.0, 0.0)}


def test_distance_audit_names_the_gap(spark, dim):
    rows = (trip("1", "1", 0) + trip("2", "2", 0, end="Dd") + trip("3", "3", 0, end=" aA") + trip("4", "4", 0, start="Xx", end=" "))
    got = {tuple(r) for r in station_pair_distance_audit(build_trips(announcements(spark, rows), dim), dim).collect()}
    assert got == {("AA", "DD", 1, "missing", None, "no_coordinates"), ("AA", "AA", 1, "zero", None, None),
                   ("XX", None, 1, "missing", "unknown_station", "no_code")}


def test_drift_of_features(spark, dim):
    history = features.raw_features(build_trips(announcements(spark, trip("1", "1", 0) + trip("2", "2", 0, operator="Z")), dim))
    codes = features.fit_codes(history)
    coded = features.apply_codes(history, codes)
    other = features.apply_codes(history.where("Operator = 'Z'").replace("Z", "new", "Operator"), codes)
    got = {r.feature: r[1:] for r in features.feature_drift(coded, other, codes).collect()}
    assert len(got) == 13 and got["Operator_encoded"] == (1.0, 0.0, 1.0) and got["start_hour"] == (0.0, None, None)
    assert {r.drift for r in features.feature_drift(coded, other.limit(0), codes).collect()} == {None}
