"""The current state of every stop event, stored by advertised day and time.

Landed tables hold one row per event and fetch, dealt by fetch. Reports on a
span of time want the latest row of each event, dealt by time. The store keeps
exactly these: each merge reads only fetches that it has not seen, finds the
days on which their events stood before, and writes the days anew that change.
A short window then reads the folders of its days, and within them only the
files and row groups whose times it meets.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triplens.operators.events import current_events
from triplens.session import path_exists
from triplens.sources.day_tables import Day, DayTable
from triplens.sources.tables import ANNOUNCEMENTS_SCHEMA, advertised_between

DAY = "advertised_day"
SCHEMA = T.StructType([*ANNOUNCEMENTS_SCHEMA.fields, T.StructField(DAY, T.DateType())])
FETCH = ["batch_date", "fetched_at"]
NO_TIME = dt.date(1900, 1, 1)  # the day of events without an advertised time


class EventStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.fetches = spark, f"{root}/fetches"
        self.table = DayTable(spark, f"{root}/events", SCHEMA, DAY)

    def new_fetches(self, landed: DataFrame) -> DataFrame:
        """(batch_date, fetched_at) of the landed fetches that aren't merged yet."""
        found = landed.select(*FETCH).distinct()
        if path_exists(self.spark, self.fetches):
            found = found.join(self.spark.read.schema(found.schema).parquet(self.fetches), FETCH, "left_anti")
        return found

    def merge(self, landed: DataFrame) -> None:
        """Take in the fetches that are new. Repeating a merge, or one that stopped, changes nothing."""
        fetches = self.new_fetches(landed).collect()  # one row per fetch
        if not fetches:
            return
        days = self.table.days()
        rows = landed
        if days:
            rows = rows.where(F.col("fetched_at").isin([f.fetched_at for f in fetches]) & F.col("batch_date").isin([f.batch_date for f in fetches]))
        rows = current_events(rows).withColumn(DAY, F.coalesce(F.to_date("AdvertisedTimeAtLocation"), F.lit(NO_TIME)))
        touched = {}
        if days:
            before = self.table.read().select("ActivityId", DAY).join(rows.select("ActivityId"), "ActivityId", "left_semi")
            touched = {r[0]: Day() for r in before.select(DAY).union(rows.select(DAY)).distinct().collect()}
            stored = self.table.read(min(touched), max(touched)).where(F.col(DAY).isin(list(touched)))
            rows = current_events(stored.unionByName(rows))
        by_time = ["AdvertisedTimeAtLocation", "ActivityId"]
        self.table.switch(touched | self.table.write(rows.repartitionByRange(DAY, *by_time).sortWithinPartitions(DAY, *by_time)))
        self.spark.createDataFrame([tuple(f) for f in fetches], T.StructType([SCHEMA[c] for c in FETCH])).coalesce(1).write.mode("append").parquet(self.fetches)

    def window(self, t0: dt.datetime, t1: dt.datetime) -> DataFrame:
        """Current events with an advertised time in [t0, t1); times without a zone are UTC."""
        t0, t1 = (t.replace(tzinfo=t.tzinfo or dt.timezone.utc).astimezone(dt.timezone.utc) for t in (t0, t1))
        if t0 >= t1:
            return self.spark.createDataFrame([], SCHEMA)
        return advertised_between(self.table.read(t0.date(), (t1 - dt.timedelta(microseconds=1)).date()), t0, t1)
