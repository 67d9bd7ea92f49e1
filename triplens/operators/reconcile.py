"""Compare each local day's timetable with the stop events that were landed for it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplens.functions.columns import minutes_between
from triplens.operators.events import current_events
from triplens.sources.timetable import normalised_kind, parse_documents, valid_fetches


def latest_timetables(responses: DataFrame) -> DataFrame:
    """The documents of each day's and kind's latest valid fetch."""
    latest = valid_fetches(responses).groupBy("snapshot_date", "kind").agg(F.max("fetched_at").alias("fetched_at"))
    fetch = [F.col("snapshot_date"), normalised_kind("kind"), F.col("fetched_at")]
    chosen = latest.select(F.struct("snapshot_date", "kind", "fetched_at").alias("fetch"))
    return responses.withColumn("fetch", F.struct(fetch[0], fetch[1].alias("kind"), fetch[2])).join(chosen, "fetch", "left_semi").drop("fetch")


def reconcile_days(responses: DataFrame, landed: DataFrame, tz: str = "Europe/Stockholm") -> DataFrame:
    """One row per local day and event that its timetable or its landed events hold.

    A landed event belongs to the local day of its advertised time, so both sides
    meet on equal keys, also on days with a clock change. Only days with both a
    timetable and a landed batch are compared; a timetable that couldn't be
    fetched leaves its events on the landed side only.
    """
    days = responses.select(F.col("snapshot_date").alias("service_day")).distinct()
    days = days.join(landed.select(F.col("batch_date").alias("service_day")).distinct(), "service_day")
    planned = parse_documents(latest_timetables(responses)).where("ActivityId <> ''")
    planned = planned.groupBy(F.col("snapshot_date").alias("service_day"), "ActivityId").agg(
        F.min("AdvertisedTimeAtLocation").alias("planned_time"), (F.max("Canceled") == 1).alias("planned_off"), F.lit(True).alias("in_timetable"))
    events = current_events(landed.select("ActivityId", "AdvertisedTimeAtLocation", "Canceled", "fetched_at"))
    events = events.select(F.to_date(F.from_utc_timestamp("AdvertisedTimeAtLocation", tz)).alias("service_day"), "ActivityId",
                           F.col("AdvertisedTimeAtLocation").alias("landed_time"), F.coalesce("Canceled", F.lit(False)).alias("landed_off"), F.lit(True).alias("is_landed"))
    both = planned.join(events, ["service_day", "ActivityId"], "full").join(days, "service_day", "left_semi")
    status = F.when(F.col("is_landed").isNull(), "timetable_only").when(F.col("in_timetable").isNull(), "landed_only").otherwise("both")
    return both.select("service_day", "ActivityId", status.alias("status"), "planned_time", "landed_time",
                       minutes_between("planned_time", "landed_time").alias("shift_minutes"),
                       F.coalesce(F.col("landed_off") & ~F.col("planned_off"), F.lit(False)).alias("newly_cancelled"))
