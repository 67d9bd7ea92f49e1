"""End-to-end batch jobs over a folder of landed tables.

Every public function takes ``(spark, tables_dir)`` plus keyword parameters,
reads ``announcements``, ``timetable_responses`` and ``stations`` from that
folder, and returns a DataFrame. Jobs whose purpose includes persisting a
table write it below the session's shared warehouse folder (see
``triplens.session``) and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triplens.functions.columns import relation, safe_share, station_code
from triplens.operators import disruptions
from triplens.operators import events as ev_ops
from triplens.operators import history as hist_ops
from triplens.operators import planned as plan_ops
from triplens.operators import profile as prof_ops
from triplens.operators import reports as rep_ops
from triplens.operators.backfill import backfill
from triplens.operators.event_store import EventStore
from triplens.operators.journeys import forecast_arrivals, whole_journeys
from triplens.operators.ranking import top_k
from triplens.operators.reconcile import reconcile_days
from triplens.operators.stations import enrich, small_side
from triplens.operators.stations import station_dimension as build_dimension
from triplens.operators.stations import station_pair_distance_audit as distance_audit
from triplens.operators.trips import TRIP_COLUMNS, build_trips, complete_trips, trip_endpoints
from triplens.session import checkpoint_dir, dataset_dir, remove_own, run_dir, use_utc, version_name
from triplens.sources import tables
from triplens.sources import timetable as tt
from triplens.sources.day_tables import DayTable


LOG = logging.getLogger("triplens")

# ---------------------------------------------------------------- inputs

def _announcements(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.announcements(spark, tables_dir)


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.timetable_responses(spark, tables_dir)


def _dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return build_dimension(tables.stations(spark, tables_dir))


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev_ops.current_events(_announcements(spark, tables_dir))


def latest_snapshot_date(spark: SparkSession, tables_dir: str) -> dt.date:
    """Default target: the newest timetable day present (one scalar)."""
    return _responses(spark, tables_dir).agg(F.max("snapshot_date")).first()[0]


def default_as_of(spark: SparkSession, tables_dir: str) -> dt.date:
    """Default run day: the day after the newest landed batch (one scalar)."""
    last = _announcements(spark, tables_dir).agg(F.max("batch_date")).first()[0]
    return last + dt.timedelta(days=1)


def _date(value) -> dt.date:
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


# ---------------------------------------------------------------- landing

def land_announcements(spark: SparkSession, tables_dir: str, as_of=None, n_days: int = 2,
                       out_path: str | None = None) -> DataFrame:
    """Land the last ``n_days`` batches before ``as_of`` as raw events split by kind.

    One row per (ActivityId, fetched_at); rows of no kind are dropped. The
    table is partitioned by (batch_date, kind); a rerun overwrites only the
    partitions of the batches it read, and a kind with no rows writes none.
    """
    as_of = _date(as_of or default_as_of(spark, tables_dir))
    first = as_of - dt.timedelta(days=n_days)
    last = as_of - dt.timedelta(days=1)
    a = _announcements(spark, tables_dir).where(F.col("batch_date").between(first, last))
    landed = ev_ops.landable(ev_ops.distinct_fetch_rows(a))
    out_path = out_path or dataset_dir(spark, tables_dir, "raw/announcements")
    hist_ops.overwrite_partitions_multi(spark, landed, out_path, ["batch_date", "kind"])
    back = spark.read.schema(landed.schema).parquet(out_path).where(F.col("batch_date").between(first, last))
    return back.select("ActivityId", "fetched_at", "kind", "batch_date", "AdvertisedTrainIdent",
                       "AdvertisedTimeAtLocation", "TimeAtLocationWithSeconds",
                       "LocationSignature", "Canceled")


def land_timetable_documents(spark: SparkSession, tables_dir: str,
                             out_path: str | None = None) -> DataFrame:
    """Write every announcement of every valid document as one JSON line, partitioned
    by (snapshot_date, kind); return the per-fetch document audit."""
    r = _responses(spark, tables_dir)
    items = r.select("snapshot_date", "kind", "fetched_at", "response_id",
                     F.explode(tt.announcement_list(F.col("body"))).alias("_v"))
    records = items.select("snapshot_date", "kind", "fetched_at", "response_id",
                           F.to_json("_v").alias("announcement"))
    out_path = out_path or dataset_dir(spark, tables_dir, "raw/timetable")
    prev = spark.conf.get("spark.sql.sources.partitionOverwriteMode", "static")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        (records.write.mode("overwrite").partitionBy("snapshot_date", "kind")
         .option("encoding", "UTF-8").json(out_path))
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", prev)
    return tt.document_audit(r).select("snapshot_date", "kind", "fetched_at", "documents",
                                       "bad_documents", "announcements")


def parse_timetable_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tt.parse_documents(_responses(spark, tables_dir)).select(*tt.PARSED_COLUMNS)


def choose_timetable_snapshot(spark: SparkSession, tables_dir: str, target=None) -> DataFrame:
    target = _date(target or latest_snapshot_date(spark, tables_dir))
    return tt.choose_snapshot(_responses(spark, tables_dir), target)


def stockholm_day_bounds(spark: SparkSession, tables_dir: str,
                         tz: str = "Europe/Stockholm") -> DataFrame:
    return tt.day_bounds(_responses(spark, tables_dir), tz)


# ---------------------------------------------------------------- events

def classify_activity_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev_ops.classify_activity_types(_announcements(spark, tables_dir))


def ingest_volume_per_hour(spark: SparkSession, tables_dir: str,
                           tz: str = "Europe/Stockholm") -> DataFrame:
    return ev_ops.ingest_volume_per_hour(_announcements(spark, tables_dir), tz)


def flatten_announcement_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    flat = ev_ops.flatten_lists(_announcements(spark, tables_dir))
    return flat.select("ActivityId", "fetched_at", "FromLocation_LocationName",
                       "ToLocation_LocationName", "TypeOfTraffic_Code", "TypeOfTraffic_Text",
                       "trip_typeoftraffic", "Deviation_Code", "Deviation_Description")


def quarantine_invalid_announcements(spark: SparkSession, tables_dir: str,
                                     out_path: str | None = None) -> DataFrame:
    """Tag rows trips cannot use with the first failing rule and set them aside.

    All rows are written in one pass, partitioned by ``usable`` and batch day:
    the folder ``usable=false`` is the quarantine, ``usable=true`` holds the
    rows for trip building (see ``usable_announcements``).
    """
    tagged = ev_ops.quarantine(_announcements(spark, tables_dir), _dimension(spark, tables_dir))
    tagged = tagged.withColumn("usable", F.col("reason").isNull())
    out_path = out_path or dataset_dir(spark, tables_dir, "validated/announcements")
    tagged.write.mode("overwrite").partitionBy("usable", "batch_date").parquet(out_path)
    back = spark.read.schema(tagged.schema).parquet(out_path)
    return back.where(~F.col("usable")).select("ActivityId", "fetched_at", "reason")


def usable_announcements(spark: SparkSession, path: str) -> DataFrame:
    """The rows that passed validation, with the columns of landed announcements."""
    schema = T.StructType([*tables.ANNOUNCEMENTS_SCHEMA.fields, T.StructField("usable", T.BooleanType())])
    return spark.read.schema(schema).parquet(path).where("usable").select(*tables.ANNOUNCEMENTS_SCHEMA.names)


def unknown_station_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev_ops.unknown_station_codes(_current(spark, tables_dir), _dimension(spark, tables_dir))


def announcements_in_window(spark: SparkSession, tables_dir: str, t0: dt.datetime | None = None,
                            t1: dt.datetime | None = None) -> DataFrame:
    """Every current event advertised in [t0, t1), UTC (default: the latest batch's day).

    Landed fetches are merged once into a store dealt by day and time; only the
    window's part of it is read.
    """
    landed = _announcements(spark, tables_dir)
    if t0 is None:
        t0 = dt.datetime.combine(landed.agg(F.max("batch_date")).first()[0], dt.time())
    store = EventStore(spark, dataset_dir(spark, tables_dir, "curated/event_store"))
    store.merge(landed)
    columns = [c for c in tables.ANNOUNCEMENTS_SCHEMA.names if c not in ("batch_date", "fetched_at")]
    return store.window(t0, t1 or t0 + dt.timedelta(days=1)).select(*columns)


def refetch_loss_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev_ops.refetch_loss(_announcements(spark, tables_dir))


# ---------------------------------------------------------------- stations and trips

def station_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dimension(spark, tables_dir)


def actual_trips(spark: SparkSession, tables_dir: str, keep_flags: bool = False) -> DataFrame:
    """Trips of the current events (latest fetch per event) of all batches."""
    return build_trips(_current(spark, tables_dir), _dimension(spark, tables_dir),
                       keep_flags=keep_flags)


def build_actual_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return actual_trips(spark, tables_dir)


def enrich_trips_with_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    bare = complete_trips(trip_endpoints(_current(spark, tables_dir)))
    return enrich(bare, _dimension(spark, tables_dir)).select(
        "AdvertisedTrainIdent", "TripStartDate", "departure_station", "arrival_station",
        "end_station_county", "DistanceKm")


def split_cancelled_trips(spark: SparkSession, tables_dir: str,
                          out_path: str | None = None) -> DataFrame:
    """Flag fully cancelled trips; write them to their own table."""
    flagged = actual_trips(spark, tables_dir, keep_flags=True)
    out_path = out_path or dataset_dir(spark, tables_dir, "curated/trips_fully_cancelled")
    flagged.where("fully_cancelled").drop("fully_cancelled").write.mode("overwrite").parquet(out_path)
    return flagged.select("AdvertisedTrainIdent", "TripStartDate", "Canceled", "fully_cancelled")


def daily_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips of each batch built from that batch's latest fetch only."""
    a = _announcements(spark, tables_dir)
    return build_trips(ev_ops.last_fetch_of_batch(a), _dimension(spark, tables_dir),
                       extra_keys=("batch_date",), keep_flags=True)


def published_daily_trips(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DayTable:
    """The table of daily trips that the daily jobs share."""
    return hist_ops.daily_table(spark, out_path or dataset_dir(spark, tables_dir, "curated/published_daily_trips"))


def build_daily_trips(spark: SparkSession, tables_dir: str, out_path: str | None = None,
                      split_cancelled: bool = False, since=None) -> DataFrame:
    """Publish each batch's trips, by batch_date.

    With ``split_cancelled`` fully cancelled trips go to a separate table. With
    ``since`` only batches from that day on are built, and older ones that are new
    or were fetched again; the others keep their published trips in both tables.
    """
    a = _announcements(spark, tables_dir)
    tables.require_columns(a, tables.REQUIRED_EVENT_COLUMNS, "announcements")
    table = published_daily_trips(spark, tables_dir, out_path)
    cancelled = hist_ops.daily_table(spark, table.root + "_fully_cancelled") if split_cancelled else None
    hist_ops.publish_daily(table, a, _dimension(spark, tables_dir), since and _date(since), cancelled)
    return table.read()


def history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged history computed from all daily trips (not persisted)."""
    return hist_ops.combine_history(daily_trips(spark, tables_dir).drop("fully_cancelled"))


def combine_trip_history(spark: SparkSession, tables_dir: str, out_path: str | None = None,
                         daily_path: str | None = None) -> DataFrame:
    """Merge daily trips into the history, written by day and ordered by train id.

    With ``daily_path`` the published daily trip table is read (as the daily
    run does); otherwise daily trips are built from the landed events. Each
    merge writes a new version, so a stop halfway leaves the last one in place.
    """
    before = Observation("daily_trips")
    if daily_path:
        daily = hist_ops.daily_table(spark, daily_path).read()
    else:
        daily = daily_trips(spark, tables_dir).drop("fully_cancelled")
    daily = daily.observe(before, F.count(F.lit(1)).alias("rows"))
    root = out_path or dataset_dir(spark, tables_dir, "curated/trip_history_versions")
    hist_ops.write_history(hist_ops.combine_history(daily), hist_ops.new_version(root))
    merged = hist_ops.latest_version(spark, root, hist_ops.DAILY_SCHEMA)
    # Rows before are observed below the merge shuffle (counted once); rows
    # after come from the written files' footers.
    LOG.warning("history merge: %s daily rows -> %s history rows",
                before.get.get("rows"), merged.count())
    return merged.select("batch_date", *TRIP_COLUMNS)


def backfill_trip_dates(spark: SparkSession, tables_dir: str, dates=None, root: str | None = None) -> DataFrame:
    """Rebuild the published trips of chosen batch dates (default: the two latest) and merge the history again.

    What became of each date is kept in ``backfill_reports`` beside the history.
    """
    table = published_daily_trips(spark, tables_dir, root)
    report = backfill(table, _announcements(spark, tables_dir), _dimension(spark, tables_dir), dates and [_date(d) for d in dates])
    report.coalesce(1).write.parquet(f"{table.root}/backfill_reports/{version_name()}")
    return combine_trip_history(spark, tables_dir, out_path=root and f"{root}/history", daily_path=table.root)


def refresh_recent_days(spark: SparkSession, tables_dir: str, as_of=None, n_days: int = 2,
                        root: str | None = None) -> DataFrame:
    """Re-ingest the last ``n_days`` batches and rebuild the affected trips in the history.

    Stored raw events and newly fetched ones are merged (never replaced), and
    only the days of the history that they touch are written anew and published
    in one step. Rerunning gives the same history.
    """
    as_of = _date(as_of or default_as_of(spark, tables_dir))
    root = root or dataset_dir(spark, tables_dir, "refresh")
    return hist_ops.run_refresh(spark, _announcements(spark, tables_dir), _dimension(spark, tables_dir),
                                as_of, n_days, root)


# ---------------------------------------------------------------- history reports

def history_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    h = history(spark, tables_dir)
    return h.agg(F.count(F.lit(1)).alias("trips"), F.min("TripStartDate").alias("first_date"),
                 F.max("TripStartDate").alias("last_date"),
                 F.count_distinct("TripStartDate").alias("days"),
                 F.count_distinct("AdvertisedTrainIdent").alias("trains"),
                 F.coalesce(F.sum("is_delayed"), F.lit(0)).cast("bigint").alias("delayed")) \
        .withColumn("delayed_pct", 100 * safe_share("delayed", "trips"))


def value_counts(spark: SparkSession, tables_dir: str, column: str = "Operator") -> DataFrame:
    return prof_ops.value_counts(history(spark, tables_dir).select(*TRIP_COLUMNS), column)


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof_ops.column_profile(history(spark, tables_dir).select(*TRIP_COLUMNS))


def approx_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof_ops.approx_column_profile(history(spark, tables_dir).select(*TRIP_COLUMNS))


def cardinality_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof_ops.cardinality_extremes(column_profile(spark, tables_dir))


def describe_trip_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof_ops.describe(history(spark, tables_dir))


def delay_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof_ops.delay_summary(history(spark, tables_dir))


def delay_histogram(spark: SparkSession, tables_dir: str, bins: int = 50) -> DataFrame:
    return prof_ops.histogram(history(spark, tables_dir), "DelayMinutes", bins)


def delay_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof_ops.box_stats(history(spark, tables_dir), "DelayMinutes")


def feature_correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof_ops.correlation_matrix(history(spark, tables_dir))


def features_ranked_by_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof_ops.ranked_by_correlation(feature_correlation_matrix(spark, tables_dir))


def preview_history(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    return prof_ops.preview(history(spark, tables_dir), n)


# ---------------------------------------------------------------- punctuality

def punctuality_by_operator_county(spark, tables_dir, exclude_cancelled: bool = False):
    return rep_ops.punctuality_by_operator_county(actual_trips(spark, tables_dir), exclude_cancelled)


def punctuality_overall(spark, tables_dir, exclude_cancelled: bool = False):
    return rep_ops.punctuality_overall(actual_trips(spark, tables_dir), exclude_cancelled)


def delay_by_time_of_day(spark, tables_dir, exclude_cancelled: bool = False):
    return rep_ops.delay_by_time_of_day(actual_trips(spark, tables_dir), exclude_cancelled)


def delay_by_distance_band(spark, tables_dir, width_km: float = 50.0,
                           exclude_cancelled: bool = False):
    return rep_ops.delay_by_distance_band(actual_trips(spark, tables_dir), width_km,
                                          exclude_cancelled)


def delay_by_destination_station(spark, tables_dir, exclude_cancelled: bool = False):
    return rep_ops.delay_by_destination_station(actual_trips(spark, tables_dir),
                                                _dimension(spark, tables_dir), exclude_cancelled)


def daily_punctuality_trend(spark, tables_dir, exclude_cancelled: bool = False):
    return rep_ops.daily_punctuality_trend(actual_trips(spark, tables_dir), exclude_cancelled)


def worst_trains_by_delay_share(spark, tables_dir, k: int = 20, min_trips: int = 5,
                                exclude_cancelled: bool = False):
    return rep_ops.worst_trains(actual_trips(spark, tables_dir), k, min_trips, exclude_cancelled)


def cancellation_rate_by_operator(spark, tables_dir):
    return rep_ops.cancellation_rate_by_operator(actual_trips(spark, tables_dir, keep_flags=True))


def delay_quantiles_by_operator(spark, tables_dir, exclude_cancelled: bool = False):
    return rep_ops.delay_quantiles_by_operator(actual_trips(spark, tables_dir), exclude_cancelled)


def approx_delay_quantiles_by_operator(spark, tables_dir, exclude_cancelled: bool = False):
    return rep_ops.approx_delay_quantiles_by_operator(actual_trips(spark, tables_dir),
                                                      exclude_cancelled=exclude_cancelled)


def delay_by_operator_and_hour(spark, tables_dir, exclude_cancelled: bool = False):
    """Operator drill-down of the time-of-day report: one row per (Operator, start_hour)."""
    return rep_ops.delay_by_operator_and_hour(actual_trips(spark, tables_dir), exclude_cancelled)


def delay_by_traffic_type(spark, tables_dir, exclude_cancelled: bool = False):
    return rep_ops.delay_by_traffic_type(actual_trips(spark, tables_dir), exclude_cancelled)


# ---------------------------------------------------------------- approximate event counts

def approx_distinct_trains_per_day(spark: SparkSession, tables_dir: str,
                                   rsd: float = 0.01) -> DataFrame:
    """Rows per batch (exact) and distinct trains per batch from a HyperLogLog++ sketch."""
    a = _announcements(spark, tables_dir)
    return a.groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("AdvertisedTrainIdent", rsd).alias("trains"))


def approx_busiest_stations(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Busiest normalised station codes over current events.

    Counts come from a combinable per-code count (map-side partial
    aggregation), so a hot station costs one partial row per task; the
    estimate here is exact, which satisfies any error bound.
    """
    c = (_current(spark, tables_dir).select(station_code("LocationSignature").alias("code"))
         .where(F.col("code").isNotNull())
         .groupBy("code").agg(F.count(F.lit(1)).alias("events")))
    return top_k(c, [F.col("events").desc(), F.col("code").asc()], k).select("rank", "code", "events")


# ---------------------------------------------------------------- timetable and planned trips

def _targets(spark: SparkSession, tables_dir: str, target=None) -> DataFrame:
    if target is None:
        target = latest_snapshot_date(spark, tables_dir)
    return spark.range(1).select(F.lit(_date(target)).alias("target"))


def _all_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _responses(spark, tables_dir).select(F.col("snapshot_date").alias("target")).distinct()


def deduped_planned_events(spark, tables_dir, targets: DataFrame) -> DataFrame:
    parsed = tt.chosen_events(_responses(spark, tables_dir), targets)
    return plan_ops.dedup_events(parsed, extra_keys=("target",))


def timetable_event_dedup(spark: SparkSession, tables_dir: str, target=None) -> DataFrame:
    d = deduped_planned_events(spark, tables_dir, _targets(spark, tables_dir, target))
    return d.select("source", "ActivityId", "AdvertisedTrainIdent", "AdvertisedTimeAtLocation",
                    "LocationSignature", "Canceled")


def planned_trips_for(spark, tables_dir, targets: DataFrame, keep_code: bool = False) -> DataFrame:
    """Planned trips for every target day in ``targets``, tagged with ``target``."""
    d = deduped_planned_events(spark, tables_dir, targets)
    return plan_ops.build_planned(d, _dimension(spark, tables_dir), keep_code=keep_code,
                                  extra_keys=("target",))


def build_planned_trips(spark: SparkSession, tables_dir: str, target=None,
                        out_path: str | None = None) -> DataFrame:
    """Planned trips of one target day, written partitioned by target day.

    Other target days keep their stored trips, also where both fall back to the same fetch.

    The write also reports the trips before and after the duration filter.
    """
    before, after = Observation("planned_built"), Observation("planned_kept")
    targets = _targets(spark, tables_dir, target)
    d = deduped_planned_events(spark, tables_dir, targets)
    built = plan_ops.planned_trips_unfiltered(d, ("target",)).observe(
        before, F.count(F.lit(1)).alias("rows"))
    kept = plan_ops.within_duration(built).observe(after, F.count(F.lit(1)).alias("rows"))
    t = plan_ops.with_distance(kept, _dimension(spark, tables_dir)).select(
        *plan_ops.PLANNED_COLUMNS, "target")
    out_path = out_path or dataset_dir(spark, tables_dir, "curated/planned_trips_by_target")
    stage = run_dir(spark, "planned_trips")
    t.write.parquet(stage)
    LOG.warning("planned trips: %s built -> %s within the duration limits",
                before.get.get("rows"), after.get.get("rows"))
    hist_ops.replace_days(spark, spark.read.schema(t.schema).parquet(stage), targets, out_path, "target")
    remove_own(spark, stage)  # written above in this run
    stored = hist_ops.stored_rows(spark, out_path, t.schema, "start_planned")
    return stored.join(targets, "target", "left_semi").select(*plan_ops.PLANNED_COLUMNS)


def latest_planned_trips(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """The stored trips of the newest target day, as ``build_planned_trips`` left them."""
    path = path or dataset_dir(spark, tables_dir, "curated/planned_trips_by_target")
    t = hist_ops.stored_rows(spark, path, spark.read.parquet(path).schema, "start_planned")
    return t.join(t.agg(F.max("target").alias("target")), "target", "left_semi").select(*plan_ops.PLANNED_COLUMNS)


def top_relations(spark: SparkSession, tables_dir: str, target=None, k: int = 10) -> DataFrame:
    t = planned_trips_for(spark, tables_dir, _targets(spark, tables_dir, target))
    c = t.groupBy(relation("start_station", "end_station").alias("relation")).agg(
        F.count(F.lit(1)).alias("trips"))
    return top_k(c, [F.col("trips").desc(), F.col("relation").asc()], k).select(
        "rank", "relation", "trips")


def timetable_summary(spark: SparkSession, tables_dir: str, target=None) -> DataFrame:
    t = planned_trips_for(spark, tables_dir, _targets(spark, tables_dir, target))
    d = F.col("duration_minutes")
    return t.agg(F.count(F.lit(1)).alias("trips"),
                 F.avg(F.col("any_canceled").cast("double")).alias("cancelled_share"),
                 F.min(d).alias("min_duration"), F.percentile(d, 0.5).alias("median_duration"),
                 F.max(d).alias("max_duration"))


def planned_stop_counts_by_station(spark: SparkSession, tables_dir: str, target=None) -> DataFrame:
    d = deduped_planned_events(spark, tables_dir, _targets(spark, tables_dir, target))
    c = (d.withColumn("code", station_code("LocationSignature")).where(F.col("code").isNotNull())
         .groupBy("code", "source").agg(F.count(F.lit(1)).alias("stops"),
                                         F.count_distinct("AdvertisedTrainIdent").alias("trains")))
    names = small_side(_dimension(spark, tables_dir).select(
        "code", F.col("OfficialLocationName").alias("name")))
    return c.join(names, "code", "left").select("code", "source", "name", "stops", "trains")


def matched_planned_actual(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planned trips of every timetable day joined to actual trips (same train, same start)."""
    planned = planned_trips_for(spark, tables_dir, _all_targets(spark, tables_dir))
    actual = actual_trips(spark, tables_dir).select(
        F.col("AdvertisedTrainIdent").alias("_train"),
        F.col("DepartureAdvertised").alias("_dep"), "DurationActualMinutes", "is_delayed",
        "Canceled", "DelayMinutes", F.lit(True).alias("_matched"))
    return planned.join(actual, (planned["AdvertisedTrainIdent"] == actual["_train"])
                        & (planned["start_planned"] == actual["_dep"]), "left")


def planned_vs_actual_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = matched_planned_actual(spark, tables_dir)
    return (m.groupBy("service_date")
            .agg(F.count(F.lit(1)).alias("planned"),
                 F.count_if(F.col("_matched").isNotNull()).alias("matched"))
            .withColumn("match_share", safe_share("matched", "planned")))


def schedule_adherence_by_relation(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = matched_planned_actual(spark, tables_dir).where(
        F.col("_matched").isNotNull() & ~F.coalesce(F.col("Canceled"), F.lit(False)))
    return (m.groupBy(relation("start_station", "end_station").alias("relation"))
            .agg(F.count(F.lit(1)).alias("trips"), F.avg("duration_minutes").alias("avg_planned"),
                 F.avg("DurationActualMinutes").alias("avg_actual"),
                 F.avg(F.col("DurationActualMinutes") - F.col("duration_minutes")).alias("avg_extra"),
                 F.avg("is_delayed").alias("delayed_share")))


def timetable_fetch_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events added, removed and newly cancelled between consecutive fetches of a day and kind."""
    from triplens.operators.planned import fetch_changes

    return fetch_changes(tt.parse_documents(_responses(spark, tables_dir)))


def reconcile_service_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per local day, the events that only its timetable or only its landed batches hold, and those moved or cancelled since."""
    return reconcile_days(_responses(spark, tables_dir), _announcements(spark, tables_dir))


def enrichment_coverage(spark: SparkSession, tables_dir: str, target=None) -> DataFrame:
    a = actual_trips(spark, tables_dir)
    act = a.agg(F.lit("actual").alias("dataset"), F.count(F.lit(1)).alias("trips"),
                F.count("departure_station").alias("with_origin"),
                F.count("arrival_station").alias("with_destination"),
                F.count("DistanceKm").alias("with_distance"))
    p = planned_trips_for(spark, tables_dir, _targets(spark, tables_dir, target))
    names = small_side(_dimension(spark, tables_dir).select("code", "OfficialLocationName"))
    sn = names.select(F.col("code").alias("_sc"), F.col("OfficialLocationName").alias("_sn"))
    en = names.select(F.col("code").alias("_ec"), F.col("OfficialLocationName").alias("_en"))
    p = (p.join(sn, station_code("start_station") == F.col("_sc"), "left")
         .join(en, station_code("end_station") == F.col("_ec"), "left"))
    pl = p.agg(F.lit("planned").alias("dataset"), F.count(F.lit(1)).alias("trips"),
               F.count("_sn").alias("with_origin"), F.count("_en").alias("with_destination"),
               F.count("distance_km").alias("with_distance"))
    both = act.unionByName(pl)
    return both.select("dataset", "trips", "with_origin", "with_destination", "with_distance",
                       safe_share("with_origin", "trips").alias("origin_share"),
                       safe_share("with_destination", "trips").alias("destination_share"),
                       safe_share("with_distance", "trips").alias("distance_share"))


# ---------------------------------------------------------------- audits and the daily run

def dedup_loss_audit(spark: SparkSession, tables_dir: str, target=None) -> DataFrame:
    """Rows before and after every de-duplication or filter stage.

    Counts of nested groups give several stages from one pass: rows equal in event
    and fetch are copies, and the history keeps one trip per train and day.
    """
    one = lambda df, **counts: df.agg(*[c.cast("long").alias(name) for name, c in counts.items()])
    n = F.coalesce(F.sum("n"), F.lit(0))
    fetched = _announcements(spark, tables_dir).groupBy("ActivityId", "fetched_at").agg(F.count("*").alias("n"))
    fetched = fetched.groupBy("ActivityId").agg(F.sum("n").alias("n"), F.count("*").alias("fetches"))
    landed = one(fetched, rows=n, distinct=F.coalesce(F.sum("fetches"), F.lit(0)), current=F.count("*"))
    daily = daily_trips(spark, tables_dir).groupBy("AdvertisedTrainIdent", "TripStartDate").agg(F.count("*").alias("n"))
    merged = one(daily, daily=n, merged=F.count("*"))
    checkpoint_dir(spark)
    parsed = tt.chosen_events(_responses(spark, tables_dir), _targets(spark, tables_dir, target)).checkpoint()
    first = plan_ops.dedup_stage_one(parsed, ("target",)).checkpoint()
    second = plan_ops.dedup_stage_two(first, ("target",)).checkpoint()
    built = plan_ops.planned_trips_unfiltered(second, ("target",)).select("duration_minutes").checkpoint()
    counts = landed.first().asDict() | merged.first().asDict()
    counts |= {name: df.count() for name, df in (("parsed", parsed), ("first", first), ("second", second), ("built", built), ("kept", plan_ops.within_duration(built)))}
    stages = {"exact_repeats": ("rows", "distinct"), "latest_fetch": ("distinct", "current"), "history_merge": ("daily", "merged"),
              "timetable_stage1": ("parsed", "first"), "timetable_stage2": ("first", "second"), "duration_filter": ("built", "kept")}
    rows = [(stage, counts[a], counts[b], counts[a] - counts[b]) for stage, (a, b) in stages.items()]
    return spark.createDataFrame(rows, "stage string, rows_before long, rows_after long, removed long")


def daily_production_run(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Run landing, timetable landing, daily trips, planned trips and history merge in order.

    A failure in one of the first four steps stops the run; a failing
    history merge is reported but does not fail the run. Returns one status
    row per step.
    """
    from triplens.plans.production import run_daily

    return run_daily(spark, tables_dir, as_of)


# ---------------------------------------------------------------- where delays come from

def operator_delay_contribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep_ops.operator_delay_contribution(actual_trips(spark, tables_dir))


def recent_delay_features(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    return rep_ops.recent_delays(actual_trips(spark, tables_dir), days)


def delay_build_up_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev_ops.delay_build_up(_current(spark, tables_dir))


def station_pair_distance_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distance_audit(actual_trips(spark, tables_dir), _dimension(spark, tables_dir))


def operator_delays_versus_expected(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep_ops.delays_versus_expected(actual_trips(spark, tables_dir))


def whole_train_journeys(spark: SparkSession, tables_dir: str, gap_hours: float = 6) -> DataFrame:
    return whole_journeys(_current(spark, tables_dir), gap_hours)


def forecast_running_trains(spark: SparkSession, tables_dir: str, as_of: list[dt.datetime] | None = None) -> DataFrame:
    """Expected arrival delays of trains under way (default: at each full hour of the latest batch's day)."""
    if as_of is None:
        last = dt.datetime.combine(_announcements(spark, tables_dir).agg(F.max("batch_date")).first()[0], dt.time())
        as_of = [last + dt.timedelta(hours=h) for h in range(24)]
    return forecast_arrivals(_current(spark, tables_dir), as_of)


def station_disruptions(spark: SparkSession, tables_dir: str, gap_minutes: int = 60, min_trains: int = 2) -> DataFrame:
    return disruptions.station_disruptions(_current(spark, tables_dir), gap_minutes, min_trains)


def missed_connections_by_station(spark: SparkSession, tables_dir: str, change_minutes: int = 5, wait_minutes: int = 30) -> DataFrame:
    return disruptions.missed_connections(_current(spark, tables_dir), change_minutes, wait_minutes)
