"""Trip history: merge daily trip files and refresh recent days.

Daily trip files overlap (a train-day can be built in two batches: overnight
trains, UTC versus local midnight, refetches). The history keeps, per
(train, day), the candidate with the fewest NULLs, preferring the later batch.
"""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triplens.functions.columns import null_count
from triplens.operators.event_store import EventStore
from triplens.operators.events import last_fetch_of_batch
from triplens.operators.trips import TRIP_COLUMNS, TRIP_KEY, TRIP_SCHEMA, build_trips, conform
from triplens.session import complete_folders, remove_own, version_name
from triplens.sources.day_tables import Day, DayTable

DAILY_SCHEMA = T.StructType([T.StructField("batch_date", T.DateType()), *TRIP_SCHEMA.fields])


def combine_history(daily: DataFrame) -> DataFrame:
    """Most complete row per (train, day); ties go to the later batch.

    A ``row_number() == 1`` window lets Spark apply a partial group limit
    before the shuffle, so each map task forwards one candidate per key.
    """
    missing = [k for k in TRIP_KEY if k not in daily.columns]
    if missing:
        raise ValueError(f"daily trips lack key columns: {', '.join(missing)}")
    w = Window.partitionBy(*TRIP_KEY).orderBy(F.col("_nulls").asc(),
                                              F.col("batch_date").desc_nulls_last())
    return (daily.withColumn("_nulls", null_count(TRIP_COLUMNS))
            .withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1)
            .select("batch_date", *TRIP_COLUMNS))


def write_history(history: DataFrame, path: str) -> None:
    """Write history partitioned by day, each day's file ordered by train id.

    Range partitioning on (day, train) gives sorted, evenly sized files
    without funnelling a whole day through one task.
    """
    (history.repartitionByRange("TripStartDate", "AdvertisedTrainIdent")
     .sortWithinPartitions("TripStartDate", "AdvertisedTrainIdent")
     .write.mode("overwrite").partitionBy("TripStartDate").parquet(path))


def new_version(root: str) -> str:
    """A folder for a new version of the table at ``root``; names sort by time."""
    return f"{root}/{version_name()}"


def latest_version(spark: SparkSession, root: str, schema) -> DataFrame:
    """The newest version that was written to its end."""
    return spark.read.schema(schema).parquet(max(complete_folders(spark, root)))


def affected_keys(current: DataFrame, batches) -> DataFrame:
    """(train, day) keys with a current event in one of ``batches``."""
    return (current.where(F.col("batch_date").isin(list(batches))
                          & F.col("AdvertisedTrainIdent").isNotNull())
            .select("AdvertisedTrainIdent",
                    F.to_date("AdvertisedTimeAtLocation").alias("TripStartDate"))
            .distinct())


def refreshed_history(stored_history: DataFrame, current: DataFrame, station_dim: DataFrame,
                      batches) -> DataFrame:
    """History after re-building every key touched by the refreshed batches.

    Affected keys are rebuilt from the current events of *all* batches, so
    a sparse refetch cannot shrink a trip; keys that no longer form a trip
    disappear; every other key keeps its stored row.
    """
    keys = affected_keys(current, batches)
    ev = current.withColumn("TripStartDate", F.to_date("AdvertisedTimeAtLocation"))
    ev = ev.join(keys, TRIP_KEY, "left_semi").drop("TripStartDate")
    rebuilt = build_trips(ev, station_dim)
    kept = stored_history.join(keys, TRIP_KEY, "left_anti")
    return conform(kept).unionByName(rebuilt)


def overwrite_partitions(spark: SparkSession, df: DataFrame, path: str, partition_col: str) -> None:
    """Replace only the partitions present in ``df`` (dynamic partition overwrite)."""
    prev = spark.conf.get("spark.sql.sources.partitionOverwriteMode", "static")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        df.write.mode("overwrite").partitionBy(partition_col).parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", prev)


def replace_days(spark: SparkSession, df: DataFrame, days: DataFrame, path: str, day_col: str) -> None:
    """Replace the stored rows of all ``days`` by those of ``df``.

    A dynamic overwrite leaves partitions alone that get no rows. A day that has
    none any more therefore gets one row of nulls, which ``stored_rows`` skips.
    """
    gone = days.select(day_col).distinct().join(df.select(day_col).distinct(), day_col, "left_anti")
    overwrite_partitions(spark, df.unionByName(gone, allowMissingColumns=True), path, day_col)


def stored_rows(spark: SparkSession, path: str, schema, always: str) -> DataFrame:
    """Rows written by ``replace_days``; ``always`` is a column that no real row lacks."""
    return spark.read.schema(schema).parquet(path).where(F.col(always).isNotNull())


def overwrite_partitions_multi(spark: SparkSession, df: DataFrame, path: str, partition_cols) -> None:
    """Dynamic partition overwrite on several partition columns."""
    prev = spark.conf.get("spark.sql.sources.partitionOverwriteMode", "static")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        df.write.mode("overwrite").partitionBy(*partition_cols).parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", prev)


def daily_table(spark: SparkSession, root: str) -> DayTable:
    """The published daily trips below ``root``."""
    return DayTable(spark, root, DAILY_SCHEMA, "batch_date")


def latest_fetches(landed: DataFrame) -> dict[dt.date, int]:
    """The last fetch of every batch, in microseconds; one row per batch."""
    last = landed.groupBy("batch_date").agg(F.unix_micros(F.max("fetched_at")).alias("at"))
    return {r.batch_date: r["at"] for r in last.collect()}


def publish_daily(table: DayTable, landed: DataFrame, station_dim: DataFrame, since: dt.date | None = None,
                  cancelled: DayTable | None = None) -> None:
    """Build and publish the trips of the batches from ``since`` on, and of every other
    batch that has been fetched again since its trips were published.

    With ``cancelled``, fully cancelled trips go to that table instead.
    """
    last, known = latest_fetches(landed), table.days()
    todo = [day for day, at in last.items() if since is None or day >= since or day not in known or known[day].source != at]
    if not todo:
        return
    events = last_fetch_of_batch(landed.where(F.col("batch_date").isin(todo)))
    trips = build_trips(events, station_dim, extra_keys=("batch_date",), keep_flags=True)
    empty = {day: Day(source=last[day]) for day in todo}
    of = lambda found: empty | {day: entry._replace(source=last[day]) for day, entry in found.items()}
    if cancelled:
        stage = f"{table.root}/staging/{version_name()}"
        trips.write.parquet(stage)
        trips = table.spark.read.schema(trips.schema).parquet(stage)
        cancelled.switch(of(cancelled.write(trips.where("fully_cancelled"))))
        table.switch(of(table.write(trips.where("not fully_cancelled"))))
        remove_own(table.spark, stage)  # written above in this run
    else:
        table.switch(of(table.write(trips)))


REFRESHED = "batch_date date, source long, in_window boolean"
REFRESHED_ROWS = pa.schema([("batch_date", pa.date32()), ("source", pa.int64()), ("in_window", pa.bool_())])


def run_refresh(spark: SparkSession, landed: DataFrame, station_dim: DataFrame, as_of: dt.date,
                n_days: int, root: str) -> DataFrame:
    """Bring the stored history at ``root`` up to date, with the batches [as_of - n_days, as_of - 1] refreshed.

    Trips of a refreshed batch's keys are built from the current events of all
    batches, so a sparse refetch can't shrink them; all others come from the
    merged daily trips. The result is what a build from nothing would give,
    whichever batch was fetched again.

    Below ``root``, ``store`` keeps the current events, ``daily`` each batch's
    trips and ``history`` the result by day. A run reads new fetches, then only
    days that hold events of batches in this window or the last run's, or of
    batches fetched again. Their new content is complete before one step
    publishes it, and what the run has covered is noted after that: a run that
    stops anywhere is made good by the next.
    """
    store = EventStore(spark, f"{root}/store")
    store.merge(landed)
    daily = daily_table(spark, f"{root}/daily")
    publish_daily(daily, landed, station_dim, since=dt.date.max)
    history = DayTable(spark, f"{root}/history", TRIP_SCHEMA, "TripStartDate")
    window = {as_of - dt.timedelta(days=i) for i in range(1, n_days + 1)}
    now = {day: (at, day in window) for day, at in latest_fetches(landed).items()}
    runs = complete_folders(spark, f"{root}/runs")
    before = {r[0]: (r[1], r[2]) for r in spark.read.schema(REFRESHED).parquet(max(runs)).collect()} if runs else {}
    changed = [day for day, state in now.items() if state != before.get(day) or state[1]]
    day_of = F.to_date("AdvertisedTimeAtLocation")
    days = [r[0] for r in landed.where(F.col("batch_date").isin(changed)).select(day_of).distinct().collect() if r[0]]
    if days:
        current = store.table.read(min(days), max(days)).where(F.col("advertised_day").isin(days))
        candidates = combine_history(daily.read().where(F.col("TripStartDate").isin(days)))
        rows = refreshed_history(candidates, current, station_dim, window)
        history.switch({day: Day() for day in days} | history.write(rows.repartition("TripStartDate")))
    covered = [dict(zip(REFRESHED_ROWS.names, (day, *state))) for day, state in now.items()]
    spark.createDataFrame(pa.Table.from_pylist(covered, REFRESHED_ROWS)).coalesce(1).write.parquet(f"{root}/runs/{version_name()}")
    return history.read().select(*TRIP_COLUMNS)
