"""The streaming merge is idempotent and never loses stored events to a sparse refetch.

All announcements here are made up for the tests.
"""

import datetime as dt

from builders import DEFAULT_STATIONS, FETCH, T0, announcements, event, stations
from frames import diff_rows
from triplens.operators.events import ingest_volume_per_hour
from triplens.operators.stations import station_dimension
from triplens.streaming import trips, volume
from triplens.streaming.trips import TripTables, hourly_table, merge_batch, trip_table

M = dt.timedelta(minutes=1)
LATER = dt.datetime(2026, 3, 22, 7, 0)


def _first_fetch():
    rows = []
    for i in range(5):
        t = T0 + 60 * i * M
        rows += [event(f"d{i}", "Avgang", str(100 + i), t, t + M),
                 event(f"a{i}", "Ankomst", str(100 + i), t + 30 * M, None)]
    return rows


def test_replay_and_sparse_refetch(spark, tmp_path):
    dim = station_dimension(stations(spark, DEFAULT_STATIONS)).cache()
    tables = TripTables(str(tmp_path / "stream"))
    first = announcements(spark, _first_fetch())
    merge_batch(spark, first, dim, tables)
    assert trip_table(spark, tables.root).count() == 0  # arrivals lack actual times
    # A later, sparse fetch fills two arrivals only.
    late = announcements(spark, [
        event("a0", "Ankomst", "100", T0 + 30 * M, T0 + 38 * M, fetched=LATER),
        event("a1", "Ankomst", "101", T0 + 90 * M, T0 + 91 * M, fetched=LATER)])
    merge_batch(spark, late, dim, tables)
    got = trip_table(spark, tables.root).toPandas()
    assert sorted(got.AdvertisedTrainIdent) == ["100", "101"]
    assert sorted(got.is_delayed) == [0, 1]
    # Replaying both batches (a restart) changes nothing.
    merge_batch(spark, first, dim, tables)
    merge_batch(spark, late, dim, tables)
    again = trip_table(spark, tables.root).toPandas()
    assert diff_rows(again, got) == ""
    # The departures of the first fetch were kept although the refetch did not repeat them.
    events = spark.read.parquet(tables.events).count()
    assert events == 10


def test_a_day_that_loses_its_trips_is_emptied(spark, tmp_path):
    dim = station_dimension(stations(spark, DEFAULT_STATIONS)).cache()
    tables = TripTables(str(tmp_path / "stream"))
    leave, arrive = event("d", "Avgang", "1", T0, T0), event("a", "Ankomst", "1", T0 + 30 * M, T0 + 30 * M)
    merge_batch(spark, announcements(spark, [leave, arrive]), dim, tables)
    assert trip_table(spark, tables.root).count() == 1
    # The arrival moves to the next day, so that neither day has a whole trip.
    moved = event("a", "Ankomst", "1", T0 + 1440 * M, T0 + 1440 * M, fetched=LATER)
    for _ in range(2):
        merge_batch(spark, announcements(spark, [moved]), dim, tables)
        assert trip_table(spark, tables.root).count() == hourly_table(spark, tables.root).count() == 0


def test_volume_counts_late_files_and_late_refetches_once(spark, tmp_path):
    first = event("x", "Avgang", "1", T0)
    month_later = event("x", "Avgang", "1", T0, T0, fetched=LATER + 30 * 1440 * M)
    very_late = event("y", "Avgang", "2", T0, fetched=FETCH - 30 * 1440 * M)
    for rows in ([first], [month_later, very_late], [first]):
        volume.merge_batch(spark, announcements(spark, rows), str(tmp_path))
    landed = announcements(spark, [first, month_later, very_late])
    got = volume.volume_table(spark, str(tmp_path), landed)
    assert diff_rows(got.toPandas(), ingest_volume_per_hour(landed).toPandas()) == ""
    assert got.agg({"events": "sum"}).first()[0] == 2


def _columns_read(spark, tmp_path, monkeypatch, module, start):
    """The columns of the micro-batches that ``start`` hands to the module's merge."""
    announcements(spark, [event("x", "Avgang", "1", T0)]).write.parquet(f"{tmp_path}/landing")
    stream = spark.readStream.schema(announcements(spark, []).schema).parquet(f"{tmp_path}/landing")
    seen = []
    monkeypatch.setattr(module, "merge_batch", lambda _, batch, *rest: seen.append(batch.columns))
    start(stream).awaitTermination()
    return seen


def test_trip_stream_reads_only_what_trips_are_built_from(spark, tmp_path, monkeypatch):
    dim = station_dimension(stations(spark, DEFAULT_STATIONS))
    start = lambda stream: trips.start(spark, stream, dim, str(tmp_path))
    assert _columns_read(spark, tmp_path, monkeypatch, trips, start) == [trips.EVENT_COLUMNS]


def test_volume_stream_reads_only_what_it_counts(spark, tmp_path, monkeypatch):
    start = lambda stream: volume.start(spark, stream, str(tmp_path))
    assert _columns_read(spark, tmp_path, monkeypatch, volume, start) == [volume.EVENT_COLUMNS]
