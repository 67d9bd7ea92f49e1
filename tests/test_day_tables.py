"""Published days are replaced on their own and all at once; what isn't published doesn't show."""

import datetime as dt
from hashlib import sha256
from pathlib import Path

from builders import DEFAULT_STATIONS, FETCH, T0, announcements, event, stations
from pyspark.sql import functions as F
from triplens.operators import backfill, history
from triplens.operators.event_store import EventStore
from triplens.operators.stations import station_dimension
from triplens.plans import jobs
from triplens.session import run_dir
from triplens.sources.day_tables import Day, DayTable

D = [dt.date(2026, 3, d) for d in range(20, 25)]
HOUR = dt.timedelta(hours=1)


def rows(df, *columns):
    return sorted(map(str, df.select(*(columns or df.columns)).collect()))


def files(root):
    return {p: sha256(p.read_bytes()).hexdigest() for p in Path(root).rglob("*.parquet")}


def test_days_switch_together_and_others_keep_their_files(spark):
    def some(*pairs):
        return spark.createDataFrame(pairs, "name string, day date")

    schema = some(("a", D[0])).schema
    table = DayTable(spark, run_dir(spark, "day-table"), schema, "day")
    assert table.read().collect() == []
    table.switch(table.write(some(("a", D[0]), ("b", D[1]), ("c", D[2]))))
    before = files(table.root)
    unpublished = table.write(some(("x", D[1]), ("y", D[1])))
    assert rows(table.read(), "name") == rows(some(("a", D[0]), ("b", D[1]), ("c", D[2])), "name")
    table.switch(unpublished | {D[2]: Day()})
    assert [r.name for r in table.read().orderBy("name").collect()] == ["a", "x", "y"]
    assert [r.name for r in table.read(D[1]).orderBy("name").collect()] == ["x", "y"]
    assert before.items() <= files(table.root).items()


def trip(train, day, fetched=FETCH, late=0, batch=None, canceled=False):
    """Departure and arrival of one train, with ids that stay the same in every fetch."""
    at = dt.datetime.combine(day, T0.time())
    actual = None if canceled else at + dt.timedelta(minutes=late)
    common = {"fetched": fetched, "batch": batch or day, "canceled": canceled}
    return [event(f"{train}-{day}-d", "Avgang", train, at, actual, **common), event(f"{train}-{day}-a", "Ankomst", train, at + HOUR, actual and actual + HOUR, code="Bb", **common)]


def test_backfill_reports_on_each_date(spark):
    dim = station_dimension(stations(spark, DEFAULT_STATIONS))
    first = announcements(spark, [e for day in D[:3] for e in trip("1", day)])
    table = history.daily_table(spark, run_dir(spark, "backfill-test"))
    history.publish_daily(table, first, dim)
    again = FETCH + 24 * HOUR
    landed = first.unionByName(announcements(spark, [*trip("1", D[0], again, 9), *trip("1", D[1], again, 9), event("z", "Avgang", "1", T0, T0, fetched=again, batch=D[2]), *trip("1", D[3], again)]))
    damaged = landed.withColumn("Operator", F.when(F.col("batch_date") == D[3], F.raise_error(F.lit("unreadable"))).otherwise(F.col("Operator")))
    report = backfill.backfill(table, damaged, dim, [D[3], D[2], D[1], D[1], D[4]])
    assert [(r.batch_date, r.status, r.trips) for r in report.collect()] == [
        (D[1], "replaced", 1), (D[2], "no trips", 0), (D[3], "failed", 0), (D[4], "not landed", 0)]
    assert {r.batch_date: r.DelayMinutes for r in table.read().collect()} == {D[0]: 0, D[1]: 9, D[2]: 0}


def test_events_of_a_window(spark):
    at = lambda hour, minute=0: dt.datetime(2026, 3, 21, hour, minute)
    first = announcements(spark, [event("stays", "Avgang", "1", at(8), None), event("leaves", None, "1", at(8, 59), None), event("comes", "Ankomst", "1", at(3), None),
                                  event("edge", "Avgang", "1", at(9), None), event("far", "Avgang", "1", at(8) + 48 * HOUR, None), event("stays", "Avgang", "1", at(8), None)])
    store = EventStore(spark, run_dir(spark, "event-store"))
    names = lambda t0, t1: [r.ActivityId for r in store.window(t0, t1).orderBy("ActivityId").collect()]
    store.merge(first)
    assert names(at(8), at(9)) == ["leaves", "stays"]
    moved = [event("leaves", None, "1", at(8) + 24 * HOUR, None, fetched=FETCH + HOUR), event("comes", "Ankomst", "1", at(8, 30), None, fetched=FETCH + HOUR)]
    stale = [event("stays", "Avgang", "1", at(5), None, fetched=FETCH - HOUR)]
    landed = first.unionByName(announcements(spark, moved + stale))
    for _ in range(2):
        store.merge(landed)
        assert names(at(8), at(9)) == ["comes", "stays"] and names(at(9), at(9)) == names(at(9), at(8)) == []
        assert names(at(8), at(9)) + names(at(9), at(10)) == ["comes", "stays", "edge"]
        assert names(at(0), at(0) + 72 * HOUR) == ["comes", "edge", "far", "leaves", "stays"]
    assert len(store.window(at(8), at(9)).inputFiles()) < len(store.table.read().inputFiles())


def test_a_refetch_of_any_batch_gives_the_history_of_a_fresh_build(spark, sf0001):
    landed, dim = jobs._announcements(spark, sf0001), jobs._dimension(spark, sf0001)
    as_of, old = dt.date(2026, 3, 30), dt.date(2026, 3, 18)
    last = landed.where(F.col("batch_date") == old).agg(F.max("fetched_at")).first()[0]
    root = run_dir(spark, "refetched")
    before = rows(history.run_refresh(spark, landed.where((F.col("batch_date") != old) | (F.col("fetched_at") < last)), dim, dt.date(2026, 3, 28), 2, root))
    after = rows(history.run_refresh(spark, landed, dim, as_of, 2, root))
    assert before != after == rows(history.run_refresh(spark, landed, dim, as_of, 2, run_dir(spark, "fresh")))
    assert after == rows(history.run_refresh(spark, landed, dim, as_of, 2, root))


def test_refreshing_every_batch_gives_the_actual_trips(spark, sf0001):
    got = jobs.refresh_recent_days(spark, sf0001, as_of="2026-03-30", n_days=20, root=run_dir(spark, "all-days"))
    assert rows(got) == rows(jobs.build_actual_trips(spark, sf0001))


def test_older_cancelled_trips_and_late_refetches_reach_the_daily_tables(spark):
    dim = station_dimension(stations(spark, DEFAULT_STATIONS))
    table, off = (history.daily_table(spark, run_dir(spark, name)) for name in ("daily-kept", "daily-off"))
    first = announcements(spark, [e for day in D[:3] for e in trip("1", day) + trip("2", day, canceled=True)])
    history.publish_daily(table, first, dim, cancelled=off)
    again = announcements(spark, trip("1", D[0], FETCH + HOUR, late=30))
    history.publish_daily(table, first.unionByName(again), dim, since=D[2], cancelled=off)
    assert {r.batch_date: r.DelayMinutes for r in table.read().collect()} == {D[0]: 30, D[1]: 0, D[2]: 0}
    assert rows(off.read(), "batch_date") == rows(first.where(F.col("batch_date").isin(D[1], D[2])).select("batch_date").distinct())
