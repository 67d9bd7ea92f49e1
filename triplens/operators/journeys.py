"""Whole train journeys: runs of a train's events without a long pause, whatever the date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triplens.functions.columns import micros_between
from triplens.operators.trips import complete_trips, trip_endpoints

JOURNEY_COLUMNS = ["AdvertisedTrainIdent", "DepartureAdvertised", "DepartureActual", "ArrivalAdvertised", "ArrivalActual", "LocationSignatureDeparture",
                   "LocationSignatureArrival", "Operator", "DelayMinutes", "DurationActualMinutes", "Canceled", "is_delayed", "utc_days"]


def with_journeys(current: DataFrame, gap_hours: float = 6) -> DataFrame:
    """Events of known trains, numbered by journey; a pause of over ``gap_hours`` begins a new one."""
    train = Window.partitionBy("AdvertisedTrainIdent").orderBy("AdvertisedTimeAtLocation", "ActivityId")
    pause = micros_between(F.lag("AdvertisedTimeAtLocation").over(train), "AdvertisedTimeAtLocation")
    events = current.where(F.col("AdvertisedTrainIdent").isNotNull()).withColumn("_new", F.coalesce(pause > gap_hours * 3_600_000_000, F.lit(True)).cast("int"))
    return events.withColumn("journey", F.sum("_new").over(train)).drop("_new")


def whole_journeys(current: DataFrame, gap_hours: float = 6) -> DataFrame:
    """One row per journey, by the rules of trips of a day."""
    events = with_journeys(current, gap_hours)
    no_day = F.lit(None).cast("date")
    trips = complete_trips(trip_endpoints(events, ("journey",), day=no_day), ("journey",))
    days = events.groupBy("AdvertisedTrainIdent", "journey").agg(F.count_distinct(F.to_date("AdvertisedTimeAtLocation")).cast("int").alias("utc_days"))
    return trips.join(days, ["AdvertisedTrainIdent", "journey"]).select(*JOURNEY_COLUMNS)


def forecast_arrivals(current: DataFrame, times: list[dt.datetime], gap_hours: float = 6, band_minutes: int = 30) -> DataFrame:
    """For each of ``times`` (UTC) and journey under way, the delay it last reported and the one to expect on arrival.

    Journeys that had arrived by then show how delays usually change over the planned
    time that is left; their median change is added. They are counted by change
    before the times are compared, so nothing is read once per time. Journeys
    whose end was due over six hours ago are taken for lost.
    """
    events = with_journeys(current, gap_hours)
    key = ["AdvertisedTrainIdent", "journey"]
    ends = trip_endpoints(events, ("journey",), day=F.lit(None).cast("date")).where("start is not null and end is not null and not (start.canceled or end.canceled)")
    ends = ends.select(*key, F.col("start.adv").alias("DepartureAdvertised"), F.col("end.adv").alias("ArrivalAdvertised"), F.col("end.actual").alias("arrived"))
    reports = events.where("TimeAtLocationWithSeconds is not null").select(
        *key, F.col("TimeAtLocationWithSeconds").alias("actual"), F.col("AdvertisedTimeAtLocation").alias("adv"), F.col("ActivityId").alias("id"), F.col("LocationSignature").alias("code"))
    reports = reports.join(ends, key).withColumn("delay", micros_between("adv", "actual"))
    at = F.array(*[F.lit(t.replace(tzinfo=t.tzinfo or dt.timezone.utc)) for t in sorted(set(times))])
    band = F.floor(micros_between("adv", "ArrivalAdvertised") / (band_minutes * 60_000_000))

    open_at = F.filter(at, lambda t: (t >= F.col("actual")) & F.coalesce(t < F.col("arrived"), F.lit(True)) & (t <= F.col("ArrivalAdvertised") + F.expr("INTERVAL 6 HOURS")))
    now = reports.select("*", F.explode(open_at).alias("as_of")).groupBy("as_of", *key, "DepartureAdvertised", "ArrivalAdvertised").agg(
        F.max(F.struct("actual", "adv", "id", "code", "delay")).alias("last"))
    now = now.select("*", "last.adv", F.col("last.code").alias("last_station"), (F.col("last.delay") / 60_000_000).alias("current_delay_minutes")).withColumn("band", band)

    change = F.round((micros_between("ArrivalAdvertised", "arrived") - F.col("delay")) / 30_000_000) / 2
    known = reports.where("actual <= arrived and adv < ArrivalAdvertised").select(F.array_min(F.filter(at, lambda t: t >= F.col("arrived"))).alias("from"), band.alias("band"), change.alias("change"))
    known = known.where(F.col("from").isNotNull()).groupBy("from", "band", "change").agg(F.count("*").alias("n"))
    known = known.select(F.explode(F.filter(at, lambda t: t >= F.col("from"))).alias("as_of"), "band", "change", "n")
    usual = known.groupBy("as_of", "band").agg(F.percentile("change", F.lit(0.5), F.col("n")).alias("usual"))
    return now.join(usual, ["as_of", "band"], "left").select(
        "as_of", "AdvertisedTrainIdent", "DepartureAdvertised", "ArrivalAdvertised", "last_station", "current_delay_minutes",
        (F.col("current_delay_minutes") + F.coalesce("usual", F.lit(0.0))).alias("forecast_delay_minutes"))
