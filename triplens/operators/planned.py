"""Planned trips: one row per train and UTC day from a timetable snapshot.

Planned events are de-duplicated in two ordered stages per source, then
reduced per (train, UTC day). Unlike actual trips, NULL keys form groups and
a group with only departures or only arrivals still yields a trip. The
NULL-train group can be very large, so nothing here collects a group's rows:
endpoints use combinable ``min``/``max`` over structs, modes use Spark's
``mode`` (a per-group value counter), and the route is built from at most one
row per (train, day, station) after a first aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triplens.functions.columns import UNKNOWN_STATION, haversine_km, station_code
from triplens.operators.stations import small_side

PLANNED_KEY = ["AdvertisedTrainIdent", "service_date"]


def dedup_stage_one(events: DataFrame, extra_keys=()) -> DataFrame:
    """Per source and ActivityId, the row with the earliest time (NULL times last)."""
    w = Window.partitionBy(*extra_keys, "source", "ActivityId").orderBy(
        F.col("AdvertisedTimeAtLocation").asc_nulls_last())
    return events.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def dedup_stage_two(events: DataFrame, extra_keys=()) -> DataFrame:
    """Per source, train, station and time, the row with the smallest ActivityId.

    Window partitions treat NULLs as equal, matching the key rule.
    """
    w = Window.partitionBy(*extra_keys, "source", "AdvertisedTrainIdent", "LocationSignature",
                           "AdvertisedTimeAtLocation").orderBy(F.col("ActivityId").asc_nulls_first())
    return events.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def dedup_events(events: DataFrame, extra_keys=()) -> DataFrame:
    return dedup_stage_two(dedup_stage_one(events, extra_keys), extra_keys)


def _row_struct():
    return F.struct(
        F.col("AdvertisedTimeAtLocation").alias("t"),
        F.col("ActivityId").alias("id"),
        F.col("LocationSignature").alias("code"),
        F.col("FromLocations").alias("from_locs"),
        F.col("ToLocations").alias("to_locs"),
        F.col("Operator").alias("operator"),
        F.col("TrainOwner").alias("owner"),
        F.col("TypeOfTraffic").alias("traffic"),
        F.col("TypeOfTrafficCode").alias("traffic_code"),
        F.col("Deviation").alias("deviation"),
        F.col("snapshot_date").alias("snapshot_date"),
    )


def planned_trips_unfiltered(events: DataFrame, extra_keys=()) -> DataFrame:
    """Planned trips before the duration filter (includes ``TypeOfTrafficCode`` of the start row)."""
    src = F.lower(F.col("source"))
    row = _row_struct()
    keys = list(extra_keys) + PLANNED_KEY
    ev = events.withColumn("service_date", F.to_date("AdvertisedTimeAtLocation"))
    main = ev.groupBy(*keys).agg(
        F.min(F.when(src == "departures", row)).alias("_dep_first"),
        F.min(row).alias("_any_first"),
        F.max(F.when(src == "arrivals", row)).alias("_arr_last"),
        F.max(row).alias("_any_last"),
        F.max(F.col("Canceled")).cast("tinyint").alias("any_canceled"),
        F.mode("Operator", True).alias("Operator"),
        F.mode("TrainOwner", True).alias("TrainOwner"),
        F.mode("FromLocations", True).alias("FromLocations"),
        F.mode("ToLocations", True).alias("ToLocations"),
    )
    route = planned_routes(ev, extra_keys)
    route = route.select(*[F.col(k).alias(f"_rk_{k}") for k in keys], "through_stations",
                         "stops_count")
    trips = main.join(route, [main[k].eqNullSafe(route[f"_rk_{k}"]) for k in keys], "left")
    trips = trips.drop(*[f"_rk_{k}" for k in keys])
    s = F.coalesce(F.col("_dep_first"), F.col("_any_first"))
    e = F.coalesce(F.col("_arr_last"), F.col("_any_last"))
    start_station = F.coalesce(s.getField("code"),
                               F.substring_index(s.getField("from_locs"), ",", 1),
                               F.lit(UNKNOWN_STATION))
    end_station = F.coalesce(e.getField("code"),
                             F.substring_index(e.getField("to_locs"), ",", 1),
                             F.lit(UNKNOWN_STATION))
    duration = F.bround((F.unix_micros(e.getField("t")) - F.unix_micros(s.getField("t")))
                        / F.lit(60_000_000.0), 2)
    return trips.select(
        *extra_keys, "AdvertisedTrainIdent", "service_date",
        s.getField("snapshot_date").alias("snapshot_date"),
        s.getField("t").alias("start_planned"),
        e.getField("t").alias("end_planned"),
        duration.alias("duration_minutes"),
        start_station.alias("start_station"),
        end_station.alias("end_station"),
        F.coalesce(F.col("stops_count"), F.lit(0)).cast("int").alias("stops_count"),
        "through_stations", "any_canceled",
        "Operator", "TrainOwner", "FromLocations", "ToLocations",
        s.getField("operator").alias("start_operator"),
        s.getField("owner").alias("start_owner"),
        s.getField("traffic").alias("start_typeoftraffic"),
        s.getField("deviation").alias("start_deviation"),
        F.hour(s.getField("t")).alias("start_hour"),
        F.weekday(s.getField("t")).alias("start_weekday"),
        F.month(s.getField("t")).alias("start_month"),
        F.when(F.weekday(s.getField("t")) < 5, 1).when(s.getField("t").isNotNull(), 0)
        .cast("int").alias("is_weekday"),
        s.getField("traffic_code").alias("TypeOfTrafficCode"),
    )


def planned_routes(ev: DataFrame, extra_keys=()) -> DataFrame:
    """Distinct non-NULL station codes in first-visit order, and their count.

    First aggregate to one row per (train, day, station); the list collected
    per trip is then bounded by the number of stations, whatever the group size.
    """
    keys = list(extra_keys) + PLANNED_KEY
    first = (ev.where(F.col("LocationSignature").isNotNull())
             .groupBy(*keys, "LocationSignature")
             .agg(F.min(F.struct(F.col("AdvertisedTimeAtLocation").alias("t"),
                                 F.col("ActivityId").alias("id"))).alias("_first")))
    visits = F.array_sort(F.collect_list(F.struct(
        F.col("_first.t").alias("t"), F.col("_first.id").alias("id"),
        F.col("LocationSignature").alias("code"))))
    return (first.groupBy(*keys).agg(visits.alias("_visits"))
            .select(*keys,
                    F.array_join(F.transform("_visits", lambda x: x.getField("code")), ",")
                    .alias("through_stations"),
                    F.size("_visits").alias("stops_count")))


def within_duration(trips: DataFrame, lo: float = 0.0, hi: float = 1500.0) -> DataFrame:
    """Plausible trips only: duration in [lo, hi] minutes; NULL is dropped."""
    return trips.where(F.col("duration_minutes").between(lo, hi))


def with_distance(trips: DataFrame, station_dim: DataFrame) -> DataFrame:
    """Endpoint great-circle distance in km, rounded to 3 places."""
    d = small_side(station_dim.select("code", "lat", "lon"))
    a = d.select(F.col("code").alias("_sc"), F.col("lat").alias("_slat"), F.col("lon").alias("_slon"))
    b = d.select(F.col("code").alias("_ec"), F.col("lat").alias("_elat"), F.col("lon").alias("_elon"))
    t = (trips.withColumn("_sk", station_code("start_station"))
         .withColumn("_ek", station_code("end_station")))
    t = t.join(a, t["_sk"] == a["_sc"], "left").join(b, t["_ek"] == b["_ec"], "left")
    t = t.withColumn("distance_km",
                     F.bround(haversine_km("_slat", "_slon", "_elat", "_elon"), 3))
    return t.drop("_sk", "_ek", "_sc", "_ec", "_slat", "_slon", "_elat", "_elon")


PLANNED_COLUMNS = ["AdvertisedTrainIdent", "service_date", "snapshot_date", "start_planned",
                   "end_planned", "duration_minutes", "start_station", "end_station",
                   "stops_count", "through_stations", "any_canceled", "Operator", "TrainOwner",
                   "FromLocations", "ToLocations", "start_operator", "start_owner",
                   "start_typeoftraffic", "start_deviation", "start_hour", "start_weekday",
                   "start_month", "is_weekday", "distance_km"]


def build_planned(events: DataFrame, station_dim: DataFrame, keep_code: bool = False,
                  extra_keys=()) -> DataFrame:
    """De-duplicated planned events -> filtered planned trips with distance."""
    t = within_duration(planned_trips_unfiltered(events, extra_keys))
    t = with_distance(t, station_dim)
    cols = list(extra_keys) + PLANNED_COLUMNS + (["TypeOfTrafficCode"] if keep_code else [])
    return t.select(*cols)


def fetch_changes(parsed: DataFrame) -> DataFrame:
    """Per (snapshot_date, source) and each fetch after the first: ids added, ids removed
    and ids newly cancelled relative to the previous fetch.

    Each id row is emitted once as "current" for its own fetch and once as
    "previous" for the next fetch; one aggregation then compares both sides.
    The fetch list has one row per fetch.
    """
    ids = (parsed.groupBy("snapshot_date", "source", "fetched_at", "ActivityId")
           .agg(F.max("Canceled").alias("c")))
    fetches = parsed.select("snapshot_date", "source", "fetched_at").distinct()
    w = Window.partitionBy("snapshot_date", "source").orderBy("fetched_at")
    fetches = (fetches.withColumn("previous_fetched_at", F.lag("fetched_at").over(w))
               .withColumn("_next", F.lead("fetched_at").over(w)))
    cur = (ids.join(fetches, ["snapshot_date", "source", "fetched_at"])
           .where(F.col("previous_fetched_at").isNotNull())
           .select("snapshot_date", "source", "fetched_at", "previous_fetched_at", "ActivityId",
                   F.lit(1).alias("in_cur"), F.lit(0).alias("in_prev"),
                   F.col("c").alias("c_cur"), F.lit(None).cast("tinyint").alias("c_prev")))
    prev = (ids.join(fetches, ["snapshot_date", "source", "fetched_at"])
            .where(F.col("_next").isNotNull())
            .select("snapshot_date", "source", F.col("_next").alias("fetched_at"),
                    F.col("fetched_at").alias("previous_fetched_at"), "ActivityId",
                    F.lit(0).alias("in_cur"), F.lit(1).alias("in_prev"),
                    F.lit(None).cast("tinyint").alias("c_cur"), F.col("c").alias("c_prev")))
    per_id = (cur.unionByName(prev)
              .groupBy("snapshot_date", "source", "fetched_at", "previous_fetched_at", "ActivityId")
              .agg(F.max("in_cur").alias("in_cur"), F.max("in_prev").alias("in_prev"),
                   F.max("c_cur").alias("c_cur"), F.max("c_prev").alias("c_prev")))
    both = (F.col("in_cur") == 1) & (F.col("in_prev") == 1)
    counts = (per_id.groupBy("snapshot_date", "source", "fetched_at", "previous_fetched_at")
              .agg(F.count_if((F.col("in_cur") == 1) & (F.col("in_prev") == 0)).alias("added"),
                   F.count_if((F.col("in_cur") == 0) & (F.col("in_prev") == 1)).alias("removed"),
                   F.count_if(both & (F.coalesce("c_prev", F.lit(0)) == 0)
                              & (F.col("c_cur") == 1)).alias("newly_cancelled")))
    later = fetches.where(F.col("previous_fetched_at").isNotNull()).select(
        "snapshot_date", "source", "fetched_at", "previous_fetched_at")
    return (later.join(counts, ["snapshot_date", "source", "fetched_at", "previous_fetched_at"], "left")
            .select("snapshot_date", "source", "fetched_at", "previous_fetched_at",
                    F.coalesce("added", F.lit(0)).cast("bigint").alias("added"),
                    F.coalesce("removed", F.lit(0)).cast("bigint").alias("removed"),
                    F.coalesce("newly_cancelled", F.lit(0)).cast("bigint").alias("newly_cancelled")))
