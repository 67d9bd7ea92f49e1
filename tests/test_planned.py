"""Timetable parsing, snapshot choice, dedup and planned-trip rules.

The timetable documents below are made up for the tests.
"""

import datetime as dt
import json

from pyspark.sql import functions as F

from builders import DEFAULT_STATIONS, stations
from triplens.operators.planned import build_planned, dedup_events, planned_trips_unfiltered
from triplens.operators.stations import station_dimension
from triplens.sources.tables import TIMETABLE_RESPONSES_SCHEMA
from triplens.sources.timetable import choose_snapshot, document_audit, parse_documents
from triplens.streaming import documents

DAY = dt.date(2026, 3, 24)
FETCH = dt.datetime(2026, 3, 23, 8, 0)


def doc(items):
    return json.dumps({"RESPONSE": {"RESULT": [{"TrainAnnouncement": items}]}}, indent=1)


def item(aid, train, t, code, frm=None, to=None, canceled=None, op="OP", traffic=None):
    d = {"ActivityId": aid, "AdvertisedTrainIdent": train, "AdvertisedTimeAtLocation": t,
         "LocationSignature": code, "Operator": op, "TrainOwner": op,
         "FromLocation": frm if frm is not None else [{"LocationName": "Aa"}],
         "ToLocation": to if to is not None else [{"LocationName": "Bb"}],
         "TypeOfTraffic": traffic if traffic is not None else [{"Code": "PE", "Text": "Pendel"}],
         "Deviation": []}
    if canceled is not None:
        d["Canceled"] = canceled
    return d


def responses(spark, docs):
    rows = [(i, snap, kind, fetched, 0, body) for i, (snap, kind, fetched, body) in enumerate(docs)]
    return spark.createDataFrame(rows, TIMETABLE_RESPONSES_SCHEMA)


def test_parse_normalises_fields(spark):
    items = [item(" a1 ", " 10 ", "2026-03-24T08:00:00.000+01:00", " aa\t",
                  frm=[{"LocationName": " A"}, {"LocationName": "B"}, {"LocationName": "A"},
                       {"LocationName": ""}, {"LocationName": None}], canceled=True),
             item("a2", "10", "2026-03-24T08:30:00Z", None, frm={"LocationName": " y"}),
             item("a3", "10", "2026-03-24T09:00:00", "Bb", frm="zz "),
             item("a4", "10", "not a time", "", frm=[])]
    r = responses(spark, [(DAY, "departures", FETCH, doc(items)), (DAY, "departures", FETCH, "{trunc"),
                          (DAY, "arrivals", FETCH, '{"RESPONSE":{"RESULT":[{"ERROR":{}}]}}')])
    got = {x.ActivityId: x for x in parse_documents(r).collect()}
    assert set(got) == {"a1", "a2", "a3", "a4"}
    a1 = got["a1"]
    assert a1.AdvertisedTrainIdent == "10" and a1.LocationSignature == "AA"
    assert a1.AdvertisedTimeAtLocation == dt.datetime(2026, 3, 24, 7, 0)
    assert a1.FromLocations == "A,B" and a1.Canceled == 1 and a1.TypeOfTraffic == "Pendel"
    assert got["a2"].FromLocations == "y" and got["a2"].Canceled == 0
    assert got["a2"].AdvertisedTimeAtLocation == dt.datetime(2026, 3, 24, 8, 30)
    assert got["a3"].FromLocations == "zz" and got["a3"].AdvertisedTimeAtLocation == dt.datetime(
        2026, 3, 24, 9, 0)
    assert got["a4"].AdvertisedTimeAtLocation is None and got["a4"].LocationSignature is None
    assert got["a4"].FromLocations is None
    audit = {(x.kind): x for x in document_audit(r).collect()}
    assert (audit["departures"].documents, audit["departures"].bad_documents,
            audit["departures"].announcements) == (2, 1, 4)
    assert audit["arrivals"].bad_documents == 1


def test_landed_documents_are_read_once(spark, tmp_path):
    """One pass finds the events and the documents that can't be read; an empty list is neither."""
    mixed = item("a", "1", "2026-03-24T08:00:00Z", "Aa", frm=[{"LocationName": "A"}, " B ", {}], traffic=["x", {"Code": "PE"}])
    r = responses(spark, [(DAY, "departures", FETCH, body) for body in (doc([mixed, 7]), doc([]), "{trunc", None)])
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    documents.write_batch(r.mapInArrow(counted, r.schema), 0, str(tmp_path))
    got = documents.parsed_table(spark, str(tmp_path)).orderBy("ActivityId").collect()
    assert [(x.response_id, x.ActivityId, x.FromLocations, x.TypeOfTraffic) for x in got] == [(0, None, None, None), (0, "a", "A,B", "x")]
    assert sorted((x.response_id, x.kind, x.page) for x in documents.bad_table(spark, str(tmp_path)).collect()) == [(2, "departures", 0), (3, "departures", 0)]
    assert read.value == 4


def test_snapshot_choice_falls_back_to_newest_earlier_day(spark):
    ok = doc([item("a", "1", "2026-03-24T08:00:00Z", "Aa")])
    r = responses(spark, [
        (DAY, "departures", FETCH, '{"RESPONSE":{"RESULT":[{"ERROR":{}}]}}'),
        (DAY - dt.timedelta(days=1), "departures", FETCH - dt.timedelta(days=1), ok),
        (DAY - dt.timedelta(days=2), "departures", FETCH - dt.timedelta(days=2), ok),
        (DAY, "arrivals", FETCH, ok), (DAY, "arrivals", FETCH + dt.timedelta(hours=7), ok)])
    got = {x.kind: x for x in choose_snapshot(r, DAY).collect()}
    assert got["departures"].snapshot_date == DAY - dt.timedelta(days=1)
    assert not got["departures"].is_target
    assert got["arrivals"].fetched_at == FETCH + dt.timedelta(hours=7) and got["arrivals"].is_target


def _events(spark, rows):
    cols = ("source", "ActivityId", "AdvertisedTrainIdent", "AdvertisedTimeAtLocation",
            "LocationSignature", "FromLocations", "ToLocations", "Operator", "TrainOwner",
            "Canceled", "TypeOfTraffic", "TypeOfTrafficCode", "Deviation", "snapshot_date")
    schema = ("source string, ActivityId string, AdvertisedTrainIdent string, "
              "AdvertisedTimeAtLocation timestamp, LocationSignature string, FromLocations string, "
              "ToLocations string, Operator string, TrainOwner string, Canceled tinyint, "
              "TypeOfTraffic string, TypeOfTrafficCode string, Deviation string, snapshot_date date")
    full = []
    for r in rows:
        d = dict(zip(cols, [None] * len(cols)))
        d.update(snapshot_date=DAY, Canceled=0)
        d.update(r)
        full.append(tuple(d[c] for c in cols))
    return spark.createDataFrame(full, schema)


def test_two_stage_dedup(spark):
    t10 = dt.datetime(2026, 3, 24, 10, 0)
    t105 = dt.datetime(2026, 3, 24, 10, 5)
    ev = _events(spark, [
        dict(source="departures", ActivityId="x", AdvertisedTrainIdent="1",
             AdvertisedTimeAtLocation=t10, LocationSignature="AA"),
        dict(source="departures", ActivityId="x", AdvertisedTrainIdent="1",
             AdvertisedTimeAtLocation=t105, LocationSignature="AA"),
        dict(source="departures", ActivityId="y", AdvertisedTrainIdent="1",
             AdvertisedTimeAtLocation=t105, LocationSignature="AA")])
    kept = sorted((r.ActivityId, r.AdvertisedTimeAtLocation) for r in dedup_events(ev).collect())
    assert kept == [("x", t10), ("y", t105)]


def test_planned_trip_rules(spark):
    t = dt.datetime(2026, 3, 24, 6, 0)
    m = dt.timedelta(minutes=1)
    ev = _events(spark, [
        dict(source="departures", ActivityId="1", AdvertisedTrainIdent="5", AdvertisedTimeAtLocation=t,
             LocationSignature="BB", Operator="b", FromLocations="X,Y"),
        dict(source="departures", ActivityId="2", AdvertisedTrainIdent="5",
             AdvertisedTimeAtLocation=t + 10 * m, LocationSignature="AA", Operator="a", Canceled=1),
        dict(source="arrivals", ActivityId="3", AdvertisedTrainIdent="5",
             AdvertisedTimeAtLocation=t + 20 * m, LocationSignature="BB", Operator=None),
        dict(source="arrivals", ActivityId="4", AdvertisedTrainIdent="5",
             AdvertisedTimeAtLocation=t + 30 * m, LocationSignature=None, Operator=None,
             ToLocations="CC,DD"),
        dict(source="arrivals", ActivityId="9", AdvertisedTrainIdent="6",
             AdvertisedTimeAtLocation=t, LocationSignature=None)])
    dim = station_dimension(stations(spark, DEFAULT_STATIONS))
    got = {r.AdvertisedTrainIdent: r for r in planned_trips_unfiltered(ev).collect()}
    a = got["5"]
    assert a.through_stations == "BB,AA" and a.stops_count == 2
    assert a.start_station == "BB" and a.end_station == "CC"
    assert a.duration_minutes == 30.0 and a.any_canceled == 1
    assert a.Operator == "a"  # tie between 'a' and 'b' goes to the smallest
    b = got["6"]
    assert b.start_station == "<UNKNOWN>" and b.stops_count == 0 and b.through_stations is None
    built = {r.AdvertisedTrainIdent: r for r in build_planned(ev, dim).collect()}
    assert built["5"].distance_km == round(_haversine(60.0, 18.0, 59.5, 17.0), 3)
    assert built["6"].duration_minutes == 0.0 and built["6"].distance_km is None


def _haversine(lat1, lon1, lat2, lon2):
    import math
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = (math.sin((p2 - p1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2)
    return 2 * 6371.0 * math.atan2(math.sqrt(a), math.sqrt(1 - a))


def test_duration_filter_bounds(spark):
    from triplens.operators.planned import within_duration
    df = spark.createDataFrame([(-1.0,), (0.0,), (1500.0,), (1501.0,), (None,)], "duration_minutes double")
    assert sorted(r[0] for r in within_duration(df).collect()) == [0.0, 1500.0]
