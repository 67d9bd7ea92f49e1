"""Small hand-built inputs for the tests (all values are invented)."""

from __future__ import annotations

import datetime as dt

from triplens.sources.tables import ANNOUNCEMENTS_SCHEMA, STATIONS_SCHEMA

T0 = dt.datetime(2026, 3, 20, 8, 0)
FETCH = dt.datetime(2026, 3, 21, 7, 0)


def event(aid, kind, train, adv, actual=None, code="Aa", canceled=False, fetched=FETCH,
          operator="OP1", owner="OW1", traffic=(("PE", "Pendeltåg"),), deviation=(),
          batch=dt.date(2026, 3, 20)):
    return {
        "ActivityId": aid, "ActivityType": kind, "AdvertisedTrainIdent": train,
        "AdvertisedTimeAtLocation": adv, "EstimatedTimeAtLocation": None,
        "TimeAtLocationWithSeconds": actual, "LocationSignature": code,
        "FromLocation": [{"LocationName": "Aa", "Priority": 1, "Order": 0}],
        "ToLocation": [{"LocationName": "Bb", "Priority": 1, "Order": 0}],
        "InformationOwner": "IO", "TrainOwner": owner, "Canceled": canceled, "Operator": operator,
        "TypeOfTraffic": [{"Code": c, "Text": t} for c, t in traffic],
        "Deviation": [{"Code": c, "Description": d} for c, d in deviation],
        "batch_date": batch, "fetched_at": fetched,
    }


def announcements(spark, rows):
    return spark.createDataFrame([tuple(r[f.name] for f in ANNOUNCEMENTS_SCHEMA.fields)
                                  for r in rows], ANNOUNCEMENTS_SCHEMA)


def stations(spark, rows):
    """rows: (code, name, county, wkt, modified)."""
    return spark.createDataFrame(
        [(c, n, k, {"WGS84": g}, m or dt.datetime(2025, 1, 1)) for c, n, k, g, m in rows],
        STATIONS_SCHEMA)


DEFAULT_STATIONS = [
    ("Aa", "Alpha", "North", "POINT (18.0 59.0)", None),
    ("Bb", "Beta", "South", "POINT (18.0 60.0)", None),
    ("Cc", "Gamma", "South", "POINT (17.0 59.5)", None),
]
