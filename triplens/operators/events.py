"""Event-level operators over landed announcements.

The landed table holds one row per stop event per fetch: the same
``ActivityId`` can come back in a later fetch with an actual time filled in,
and a fetch can repeat a row exactly. "Current events" are the latest fetch of
each event; everything that builds trips starts from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triplens.functions.columns import (
    ARRIVAL, DEPARTURE, activity_kind, blank, first_field, kind_plural, micros_between, station_code,
)
from triplens.operators.stations import small_side


def current_events(events: DataFrame) -> DataFrame:
    """Latest fetch of every ``ActivityId``; exact repeats collapse to one row.

    A ranking window with ``row_number() == 1`` lets Spark plan a partial
    group limit before the shuffle, so repeated fetches of an event are
    already thinned on the map side. Rows equal in (ActivityId, fetched_at)
    are copies, so the surviving row is fully determined.
    """
    w = Window.partitionBy("ActivityId").orderBy(F.col("fetched_at").desc())
    return (events.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def last_fetch_of_batch(events: DataFrame) -> DataFrame:
    """Rows of each batch's latest fetch: what a batch file holds after its last overwrite.

    The per-batch maximum is one row per batch day, so the planner can ship it
    to the events, which then need no shuffle.
    """
    last = events.groupBy("batch_date").agg(F.max("fetched_at").alias("_last"))
    return (events.join(last, "batch_date")
            .where(F.col("fetched_at") == F.col("_last")).drop("_last"))


def classify_activity_types(events: DataFrame) -> DataFrame:
    """Each raw ``ActivityType`` spelling with its kind and row count (NULL is one group)."""
    return (events.groupBy("ActivityType").count()
            .select("ActivityType", activity_kind("ActivityType").alias("kind"),
                    F.col("count").alias("rows")))


def flatten_lists(events: DataFrame) -> DataFrame:
    """Flatten every list-of-struct column into ``<column>_<field>`` from its first element.

    The struct fields are discovered from the schema, so any list column is
    handled; a NULL or empty list gives NULLs and the row count never changes.
    ``trip_typeoftraffic`` copies the traffic type code.
    """
    out = []
    for field in events.schema.fields:
        dt = field.dataType
        if dt.typeName() == "array" and dt.elementType.typeName() == "struct":
            for sub in dt.elementType.fields:
                out.append(first_field(field.name, sub.name).alias(f"{field.name}_{sub.name}"))
        else:
            out.append(F.col(field.name))
    flat = events.select(*out)
    if "TypeOfTraffic_Code" in flat.columns:
        flat = flat.withColumn("trip_typeoftraffic", F.col("TypeOfTraffic_Code"))
    return flat


def distinct_fetch_rows(events: DataFrame) -> DataFrame:
    """One row per (ActivityId, fetched_at); such rows are copies of each other."""
    w = Window.partitionBy("ActivityId", "fetched_at").orderBy(F.lit(1))
    return (events.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def landable(events: DataFrame) -> DataFrame:
    """Rows with a departure or arrival kind, tagged 'departures' / 'arrivals'."""
    k = activity_kind("ActivityType")
    return (events.withColumn("kind", kind_plural(k)).where(F.col("kind").isNotNull()))


def quarantine(events: DataFrame, station_dim: DataFrame) -> DataFrame:
    """Tag each (ActivityId, fetched_at) with the first rule it fails, or NULL when valid.

    Rules in order: no train, no station, no kind, station code unknown to
    the station dimension. The dimension is broadcast after its size check.
    """
    known = small_side(station_dim.select(F.col("code").alias("_known")).distinct())
    e = distinct_fetch_rows(events).withColumn("_code", station_code("LocationSignature"))
    e = e.join(known, e["_code"] == F.col("_known"), "left")
    reason = (F.when(blank("AdvertisedTrainIdent"), F.lit("no_train"))
              .when(blank("LocationSignature"), F.lit("no_station"))
              .when(activity_kind("ActivityType").isNull(), F.lit("bad_kind"))
              .when(F.col("_known").isNull(), F.lit("unknown_station")))
    return e.withColumn("reason", reason).drop("_code", "_known")


def unknown_station_codes(current: DataFrame, station_dim: DataFrame) -> DataFrame:
    """Normalised codes of current events missing from the station dimension, with volume."""
    e = (current.select(station_code("LocationSignature").alias("code"),
                        "AdvertisedTrainIdent")
         .where(F.col("code").isNotNull()))
    e = e.join(small_side(station_dim.select("code")), "code", "left_anti")
    return e.groupBy("code").agg(F.count(F.lit(1)).alias("events"),
                                 F.count_distinct("AdvertisedTrainIdent").alias("trains"))


def refetch_loss(events: DataFrame) -> DataFrame:
    """Per batch: fetch count, events in the first and last fetch, ids lost by the
    last fetch, and ids whose actual time was only filled by the last fetch.

    Works on one row per (batch, fetch, id) so every step is a hash aggregate.
    """
    per_fetch = (events.groupBy("batch_date", "fetched_at", "ActivityId")
                 .agg(F.max(F.col("TimeAtLocationWithSeconds").isNotNull().cast("int"))
                      .alias("has_actual")))
    bounds = (events.groupBy("batch_date")
              .agg(F.count_distinct("fetched_at").alias("fetches"),
                   F.min("fetched_at").alias("_first"), F.max("fetched_at").alias("_last")))
    f = per_fetch.join(bounds, "batch_date")
    per_id = (f.groupBy("batch_date", "ActivityId")
              .agg(F.max((F.col("fetched_at") == F.col("_first")).cast("int")).alias("in_first"),
                   F.max((F.col("fetched_at") == F.col("_last")).cast("int")).alias("in_last"),
                   F.max((F.col("fetched_at") < F.col("_last")).cast("int")).alias("in_earlier"),
                   F.max(F.when(F.col("fetched_at") == F.col("_last"), F.col("has_actual")))
                   .alias("last_actual"),
                   F.max(F.when((F.col("fetched_at") < F.col("_last"))
                                & (F.col("has_actual") == 0), 1).otherwise(0))
                   .alias("earlier_without")))
    counts = (per_id.groupBy("batch_date")
              .agg(F.sum("in_first").alias("first_fetch_events"),
                   F.sum("in_last").alias("last_fetch_events"),
                   F.sum(((F.col("in_earlier") == 1) & (F.col("in_last") == 0)).cast("int"))
                   .alias("lost_in_last"),
                   F.sum(((F.col("earlier_without") == 1) & (F.col("last_actual") == 1))
                         .cast("int")).alias("filled_later")))
    return (bounds.join(counts, "batch_date")
            .select("batch_date", "fetches",
                    F.col("first_fetch_events").cast("bigint").alias("first_fetch_events"),
                    F.col("last_fetch_events").cast("bigint").alias("last_fetch_events"),
                    F.col("lost_in_last").cast("bigint").alias("lost_in_last"),
                    F.col("filled_later").cast("bigint").alias("filled_later")))


def ingest_volume_per_hour(events: DataFrame, tz: str = "Europe/Stockholm") -> DataFrame:
    """Distinct events per batch day, kind and UTC hour of the batch's local day, zeros included.

    The hour spine is generated per (batch, kind) from the local day bounds
    (23 or 25 hours on clock-change days) and left-joined to the counts.
    """
    from triplens.functions.columns import local_midnight_utc

    e = (events.withColumn("kind", kind_plural(activity_kind("ActivityType")))
         .where(F.col("kind").isNotNull())
         .withColumn("_start", local_midnight_utc("batch_date", tz))
         .withColumn("_end", local_midnight_utc(F.date_add("batch_date", 1), tz))
         .where((F.col("AdvertisedTimeAtLocation") >= F.col("_start"))
                & (F.col("AdvertisedTimeAtLocation") < F.col("_end"))))
    counts = (e.groupBy("batch_date", "kind",
                        F.date_trunc("hour", "AdvertisedTimeAtLocation").alias("hour_start"))
              .agg(F.count_distinct("ActivityId").alias("events")))
    spine = hour_spine(events.select("batch_date").distinct(), tz)
    return (spine.join(counts, ["batch_date", "kind", "hour_start"], "left")
            .select("batch_date", "kind", "hour_start",
                    F.coalesce("events", F.lit(0)).cast("bigint").alias("events")))


def hour_spine(batches: DataFrame, tz: str = "Europe/Stockholm") -> DataFrame:
    """Every (batch_date, kind, UTC hour start) of each batch's local day."""
    from triplens.functions.columns import local_midnight_utc

    start = local_midnight_utc("batch_date", tz)
    end = local_midnight_utc(F.date_add("batch_date", 1), tz)
    hours = F.sequence(start, end - F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 1 HOUR"))
    kinds = F.array(F.lit(DEPARTURE + "s"), F.lit(ARRIVAL + "s"))
    return (batches.select("batch_date", F.explode(hours).alias("hour_start"))
            .select("batch_date", F.explode(kinds).alias("kind"), "hour_start"))


def delay_build_up(current: DataFrame) -> DataFrame:
    """Delay gained between consecutive events of a train's day, per pair of stations.

    Equal codes are a stand at the station. A pair counts only if both events
    have an actual time and a station; no pair skips an event.
    """
    delay = micros_between("AdvertisedTimeAtLocation", "TimeAtLocationWithSeconds")
    way = (Window.partitionBy("AdvertisedTrainIdent", F.to_date("AdvertisedTimeAtLocation"))
           .orderBy("AdvertisedTimeAtLocation", "ActivityId"))
    stop = F.struct(station_code("LocationSignature").alias("code"), delay.alias("delay"))
    pairs = (current.where(F.col("AdvertisedTrainIdent").isNotNull())
             .select("AdvertisedTrainIdent", stop.alias("a"), F.lead(stop).over(way).alias("b"))
             .select("AdvertisedTrainIdent", F.col("a.code").alias("from_code"), F.col("b.code").alias("to_code"),
                     (F.col("b.delay") - F.col("a.delay")).alias("gain")).dropna())
    return pairs.groupBy("from_code", "to_code").agg(
        F.count(F.lit(1)).alias("passes"), F.count_distinct("AdvertisedTrainIdent").alias("trains"),
        (F.sum("gain") / F.count(F.lit(1)) / 1_000_000).alias("avg_gain_seconds"),
        (F.sum(F.greatest("gain", F.lit(0))) / 1_000_000).alias("seconds_lost"))
