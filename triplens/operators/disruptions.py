"""When and where traffic breaks down: spells of disturbed trains, and connections that passengers miss."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triplens.functions.columns import ARRIVAL, DEPARTURE, RT5_LATE_AFTER_SECONDS, activity_kind, micros_between, safe_share, station_code

MINUTE = 60_000_000


def station_disruptions(current: DataFrame, gap_minutes: int = 60, min_trains: int = 2) -> DataFrame:
    """Unbroken spells at a station in which every train was late or cancelled.

    Events that are neither cancelled nor reported are left out first. Runs are found
    within a station's day and then joined across midnight, so a busy station's
    events are never sorted in one task.
    """
    delay = micros_between("AdvertisedTimeAtLocation", "TimeAtLocationWithSeconds")
    off = F.coalesce("Canceled", F.lit(False))
    e = current.select(station_code("LocationSignature").alias("code"), F.to_date("AdvertisedTimeAtLocation").alias("day"), F.col("AdvertisedTimeAtLocation").alias("at"),
                       F.col("ActivityId").alias("id"), F.col("AdvertisedTrainIdent").alias("train"), off.alias("off"), delay.alias("delay"))
    e = e.where("code is not null and (off or delay is not null)")
    e = e.withColumn("disturbed", F.col("off") | F.coalesce(F.col("delay") > RT5_LATE_AFTER_SECONDS * 1_000_000, F.lit(False)))
    in_day = Window.partitionBy("code", "day").orderBy("at", "id")
    near = lambda before: F.coalesce(micros_between(before, F.col("at")) <= gap_minutes * MINUTE, F.lit(False))
    follows = F.coalesce(F.lag("disturbed").over(in_day), F.lit(False)) & near(F.lag("at").over(in_day))
    e = e.select("*", (~follows).cast("int").alias("new"), F.lag("id").over(in_day).isNull().alias("first"), F.lead("id").over(in_day).isNull().alias("last"))
    e = e.withColumn("run", F.sum("new").over(in_day)).where("disturbed")
    runs = e.groupBy("code", "day", "run").agg(F.min("at").alias("at"), F.max("at").alias("until"), F.bool_or("first").alias("first"), F.bool_or("last").alias("last"))
    in_order = Window.partitionBy("code").orderBy("at", "day", "run")
    goes_on = F.col("first") & F.coalesce(F.lag("last").over(in_order), F.lit(False)) & near(F.lag("until").over(in_order)) & (F.lag("day").over(in_order) < F.col("day"))
    runs = runs.withColumn("starts", (~goes_on).cast("int")).select("code", "day", "run", F.sum("starts").over(in_order).alias("spell"))
    spells = e.join(runs, ["code", "day", "run"]).groupBy("code", "spell").agg(
        F.min(F.struct("at", "id"))["id"].alias("first_event"), F.min("at").alias("started_at"), F.max("at").alias("ended_at"), F.count("*").alias("events"),
        F.count_distinct("train").alias("trains"), F.count_if("off").alias("cancelled"), (F.max("delay") / MINUTE).alias("max_delay_minutes"))
    return spells.where(F.col("trains") >= min_trains).drop("spell")


def missed_connections(current: DataFrame, change_minutes: int = 5, wait_minutes: int = 30) -> DataFrame:
    """Per station, the planned changes between trains and what became of them.

    Arrivals and departures meet by station and spans of ``wait_minutes``, so only
    events close in time are compared.
    """
    span = F.floor(F.unix_micros("AdvertisedTimeAtLocation") / (wait_minutes * MINUTE))
    e = current.select(station_code("LocationSignature").alias("code"), activity_kind("ActivityType").alias("kind"), span.alias("span"), F.col("AdvertisedTrainIdent").alias("train"),
                       F.unix_micros("AdvertisedTimeAtLocation").alias("at"), F.unix_micros("TimeAtLocationWithSeconds").alias("actual"), F.coalesce("Canceled", F.lit(False)).alias("off"))
    e = e.where("code is not null and train is not null")
    side = lambda kind, name: e.where(F.col("kind") == kind).select("code", "span", F.struct("train", "at", "actual", "off").alias(name))
    arrivals = side(ARRIVAL, "a").select("code", "a", F.explode(F.array("span", F.col("span") + 1)).alias("span"))
    wait = F.col("d.at") - F.col("a.at")
    pairs = arrivals.join(side(DEPARTURE, "d"), ["code", "span"]).where(wait.between(change_minutes * MINUTE, wait_minutes * MINUTE) & (F.col("a.train") != F.col("d.train")))
    left = F.col("d.actual") - F.col("a.actual")
    outcome = F.when(F.col("a.off") | F.col("d.off"), "cancelled").when(left.isNull(), "unknown").when(left < change_minutes * MINUTE, "missed").otherwise("kept")
    counts = pairs.select("code", outcome.alias("outcome")).groupBy("code").agg(
        F.count("*").alias("connections"), *[F.count_if(F.col("outcome") == o).alias(o) for o in ("cancelled", "unknown", "missed", "kept")])
    return counts.withColumn("missed_share", safe_share("missed", F.col("missed") + F.col("kept")))
