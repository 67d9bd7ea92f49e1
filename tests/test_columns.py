import datetime as dt

import pytest
from pyspark.sql import functions as F

from triplens.functions import columns as C


def one(spark, expr, value, typ="string"):
    return spark.createDataFrame([(value,)], f"x {typ}").select(expr(F.col("x")).alias("y")).first()[0]


@pytest.mark.parametrize("raw,kind", [
    ("Avgang", "departure"), ("AVGÅNG", "departure"), (" avgångar\t", "departure"),
    ("Departure", "departure"), ("Ankomster", "arrival"), ("ARRIVAL", "arrival"),
    ("Genomfart", None), (None, None), ("", None)])
def test_activity_kind(spark, raw, kind):
    assert one(spark, C.activity_kind, raw) == kind


@pytest.mark.parametrize("raw,code", [
    (" s ö c ", "SÖC"), ("Hvc ", "HVC"), ("Tl\tlm", "TLLM"), ("   ", None), (None, None)])
def test_station_code(spark, raw, code):
    assert one(spark, C.station_code, raw) == code


def test_trimmed_upper_code_keeps_inner_space(spark):
    assert one(spark, C.trimmed_upper_code, " s ö c \t") == "S Ö C"


@pytest.mark.parametrize("wkt,lat,lon", [
    ("POINT (18.0 59.5)", 59.5, 18.0), ("POINT  (-1.5 +2)", 2.0, -1.5),
    ("POINT(20.7 55.7)", None, None), ("POINT (abc def)", None, None), ("POINT EMPTY", None, None),
    ("POINT (19.6)", None, None), ("", None, None), (None, None, None), ("junk", None, None)])
def test_wkt(spark, wkt, lat, lon):
    assert one(spark, C.wkt_lat, wkt) == lat
    assert one(spark, C.wkt_lon, wkt) == lon


def test_haversine(spark):
    df = spark.createDataFrame([(59.0, 18.0, 60.0, 18.0), (59.0, 18.0, 59.0, 18.0),
                                (59.0, 18.0, None, 18.0)], "a double, b double, c double, d double")
    got = [r[0] for r in df.select(C.haversine_km("a", "b", "c", "d")).collect()]
    assert round(got[0], 3) == 111.195
    assert got[1] == 0.0
    assert got[2] is None


@pytest.mark.parametrize("seconds,late,label", [(-60, 0, 0), (359, 0, 0), (359.5, 1, 0), (360, 1, 1)])
def test_lateness_thresholds(spark, seconds, late, label):
    adv = dt.datetime(2026, 3, 20, 8, 0)
    act = adv + dt.timedelta(seconds=seconds)
    df = spark.createDataFrame([(adv, act)], "adv timestamp, act timestamp")
    r = df.select(C.late_flag(C.micros_between("adv", "act")).alias("late"),
                  C.model_label(C.minutes_between("adv", "act")).alias("label")).first()
    assert (r.late, r.label) == (late, label)


def test_local_midnight_and_day_length(spark):
    df = spark.createDataFrame([(dt.date(2025, 10, 23),), (dt.date(2025, 10, 26),),
                                (dt.date(2026, 3, 29),)], "snapshot_date date")
    from triplens.sources.timetable import day_bounds
    rows = {r.snapshot_date: r for r in day_bounds(df).collect()}
    assert rows[dt.date(2025, 10, 23)].start_utc == dt.datetime(2025, 10, 22, 22, 0)
    assert rows[dt.date(2025, 10, 26)].hours == 25
    assert rows[dt.date(2026, 3, 29)].hours == 23
    assert rows[dt.date(2026, 3, 29)].label == "20260329"
