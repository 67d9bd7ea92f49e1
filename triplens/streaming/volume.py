"""Hourly landed-event counts kept up to date from a stream of announcements.

``seen`` holds every (batch day, kind, hour, ActivityId) that was counted, so a
later fetch of an event never counts again, however late it comes. Each
micro-batch appends what is new to it and counts the batch days that it touches
anew. Both steps give the same result when a micro-batch is replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplens.functions.columns import activity_kind, kind_plural, local_midnight_utc
from triplens.operators.events import hour_spine
from triplens.operators.history import overwrite_partitions
from triplens.session import path_exists, use_utc

KEY = ["batch_date", "kind", "hour_start"]
EVENT_COLUMNS = ["ActivityId", "ActivityType", "AdvertisedTimeAtLocation", "batch_date"]
SEEN_SCHEMA = "batch_date date, kind string, hour_start timestamp, ActivityId string"
COUNTS_SCHEMA = "batch_date date, kind string, hour_start timestamp, events bigint"


def countable(events: DataFrame, tz: str = "Europe/Stockholm") -> DataFrame:
    """Distinct (batch day, kind, hour, ActivityId) of events within their batch's local day."""
    at = F.col("AdvertisedTimeAtLocation")
    return (events.withColumn("kind", kind_plural(activity_kind("ActivityType")))
            .where(F.col("kind").isNotNull())
            .where((at >= local_midnight_utc("batch_date", tz))
                   & (at < local_midnight_utc(F.date_add("batch_date", 1), tz)))
            .select("batch_date", "kind", F.date_trunc("hour", at).alias("hour_start"), "ActivityId")
            .distinct())


def merge_batch(spark: SparkSession, batch: DataFrame, root: str, tz: str = "Europe/Stockholm") -> None:
    """Add one micro-batch of raw announcements to the tables below ``root``."""
    seen, counts = f"{root.rstrip('/')}/seen", f"{root.rstrip('/')}/counts"
    found = countable(batch, tz)
    days = [r[0] for r in found.select("batch_date").distinct().collect()]  # a handful per batch
    if not days:
        return
    if path_exists(spark, seen):
        stored = spark.read.schema(SEEN_SCHEMA).parquet(seen).where(F.col("batch_date").isin(days))
        found = found.join(stored, KEY + ["ActivityId"], "left_anti")
    found.write.mode("append").partitionBy("batch_date").parquet(seen)
    stored = spark.read.schema(SEEN_SCHEMA).parquet(seen).where(F.col("batch_date").isin(days))
    overwrite_partitions(spark, stored.groupBy(*KEY).agg(F.count_distinct("ActivityId").alias("events")),
                         counts, "batch_date")


def start(spark: SparkSession, stream: DataFrame, root: str, tz: str = "Europe/Stockholm",
          available_now: bool = True):
    use_utc(spark)
    # A micro-batch is read with all of the stream's columns, whatever its merge selects.
    writer = (stream.select(*EVENT_COLUMNS).writeStream.foreachBatch(lambda df, _id: merge_batch(spark, df, root, tz))
              .option("checkpointLocation", f"{root.rstrip('/')}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def volume_table(spark: SparkSession, root: str, batches: DataFrame,
                 tz: str = "Europe/Stockholm") -> DataFrame:
    """Counts of every hour of every batch's local day, zeros included."""
    path = f"{root.rstrip('/')}/counts"
    counts = (spark.read.schema(COUNTS_SCHEMA).parquet(path) if path_exists(spark, path)
              else spark.createDataFrame([], COUNTS_SCHEMA))
    spine = hour_spine(batches.select("batch_date").distinct(), tz)
    return (spine.join(counts, KEY, "left")
            .select(*KEY, F.coalesce("events", F.lit(0)).cast("bigint").alias("events")))
