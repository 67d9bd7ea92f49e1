"""Continuous trip maintenance with Structured Streaming.

Announcements arrive as a stream of fetches. Every micro-batch is merged
into two tables partitioned by ``TripStartDate`` (the UTC day of an event's
advertised time, which is also its trip's day):

* ``events`` -- the current events (latest fetch per ActivityId), with the columns that trips are built from;
* ``trips``  -- the trips built from those events by the batch trip rules;
* ``hourly`` -- RT+5 punctuality per hour of advertised arrival.

A micro-batch touches only the days its events belong to (plus the old day
of any event whose day changed between fetches). Those day partitions are
recomputed from the stored events plus the batch and overwritten. Every step is
a deterministic function of the stored tables and the batch, so replaying a
batch after a restart, or replaying repeated rows, leaves the tables unchanged.
Late rows of any age are merged the same way.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triplens.functions.columns import safe_share
from triplens.operators.events import current_events
from triplens.operators.history import overwrite_partitions, replace_days, stored_rows
from triplens.operators.trips import TRIP_COLUMNS, TRIP_SCHEMA, build_trips
from triplens.session import checkpoint_dir, path_exists, remove_own, use_utc

DAY = "TripStartDate"
# What the trip rules read. Other columns, such as the lists of locations, would be written anew with every merge.
EVENT_COLUMNS = ["ActivityId", "ActivityType", "AdvertisedTrainIdent", "AdvertisedTimeAtLocation", "TimeAtLocationWithSeconds",
                 "LocationSignature", "Canceled", "Operator", "TrainOwner", "TypeOfTraffic", "Deviation", "fetched_at"]
HOURLY_SCHEMA = T.StructType([
    T.StructField("hour_start", T.TimestampType()), T.StructField("trips", T.LongType()),
    T.StructField("delayed", T.LongType()), T.StructField("punctuality", T.DoubleType()),
    T.StructField(DAY, T.DateType())])


class TripTables:
    """Locations of the maintained tables below ``root``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.events = f"{self.root}/events"
        self.trips = f"{self.root}/trips"
        self.hourly = f"{self.root}/hourly"
        self.staging = f"{self.root}/staging"
        self.checkpoint = f"{self.root}/_checkpoint"


def _events_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if path_exists(spark, path):
        return stored_rows(spark, path, schema, "ActivityId")
    return spark.createDataFrame([], schema)


def hourly_punctuality(trips: DataFrame) -> DataFrame:
    """Trips, delayed and punctuality per UTC hour of advertised arrival."""
    return (trips.groupBy(F.col(DAY), F.date_trunc("hour", "ArrivalAdvertised").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("trips"), F.sum("is_delayed").cast("bigint").alias("delayed"))
            .withColumn("punctuality", 1 - safe_share("delayed", "trips")))


def _put_days(spark: SparkSession, rows: DataFrame, days: DataFrame, path: str) -> None:
    """Replace the stored rows of all ``days`` by ``rows``, which are built only once.

    Each day also gets a row of nulls, which ``stored_rows`` skips, so that a day
    without any other row is overwritten as well.
    """
    overwrite_partitions(spark, rows.unionByName(days, allowMissingColumns=True), path, DAY)


def merge_batch(spark: SparkSession, batch: DataFrame, station_dim: DataFrame,
                tables: TripTables) -> None:
    """Merge one micro-batch of raw announcements into the maintained tables."""
    use_utc(spark)
    b = batch.select(*EVENT_COLUMNS).withColumn(DAY, F.to_date("AdvertisedTimeAtLocation"))
    day_list = [r[0] for r in b.select(DAY).distinct().collect()]  # a handful of days per batch
    if not day_list:
        return
    stored = _events_or_empty(spark, tables.events, b.schema)
    elsewhere = stored.where(~F.col(DAY).isin(day_list)).select("ActivityId", DAY)
    moved = elsewhere.join(b.select("ActivityId"), "ActivityId", "left_semi").select(DAY).distinct()
    day_list += [r[0] for r in moved.collect()]
    merged = current_events(stored.where(F.col(DAY).isin(day_list)).unionByName(b))
    stage = f"{tables.staging}/{uuid.uuid4().hex[:12]}"
    merged.write.mode("overwrite").partitionBy(DAY).parquet(f"{stage}/events")
    staged_events = spark.read.schema(merged.schema).parquet(f"{stage}/events")
    touched = spark.createDataFrame([(d,) for d in day_list], f"{DAY} date").coalesce(1)
    # Events come last: a replay after a stop still sees which days an event left.
    _put_days(spark, build_trips(staged_events.drop(DAY), station_dim), touched, tables.trips)
    trips = stored_rows(spark, tables.trips, TRIP_SCHEMA, "AdvertisedTrainIdent")
    _put_days(spark, hourly_punctuality(trips.where(F.col(DAY).isin(day_list))), touched, tables.hourly)
    replace_days(spark, staged_events, touched, tables.events, DAY)
    remove_own(spark, stage)  # this batch's own staging copy, now merged


def start(spark: SparkSession, stream: DataFrame, station_dim: DataFrame, root: str,
          available_now: bool = True):
    """Start the upserting query; with ``available_now`` it processes what is there and stops."""
    tables = TripTables(root)
    checkpoint_dir(spark)
    dim = station_dim.checkpoint()  # built once for all batches
    # A micro-batch is read with all of the stream's columns, whatever its merge selects.
    writer = (stream.select(*EVENT_COLUMNS).writeStream.foreachBatch(lambda df, _id: merge_batch(spark, df, dim, tables))
              .option("checkpointLocation", tables.checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def trip_table(spark: SparkSession, root: str) -> DataFrame:
    return stored_rows(spark, TripTables(root).trips, TRIP_SCHEMA, "AdvertisedTrainIdent").select(*TRIP_COLUMNS)


def hourly_table(spark: SparkSession, root: str) -> DataFrame:
    return stored_rows(spark, TripTables(root).hourly, HOURLY_SCHEMA, "trips").select(
        "hour_start", "trips", "delayed", "punctuality")
