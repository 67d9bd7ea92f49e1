"""Actual trips: one row per train and UTC day from its stop events.

A trip starts at the train's earliest departure and ends at its latest
arrival of that UTC day. Both endpoints are found in a single aggregation:
``min``/``max`` over a struct that leads with (advertised time, ActivityId)
pick the endpoint row and carry its payload along. The aggregate is
combinable, so each map task emits one partial row per key and the shuffle
carries at most one row per (task, train, day) -- a hot key cannot pile up in
one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triplens.functions.columns import (
    ARRIVAL, DEPARTURE, activity_kind, first_field, late_flag, micros_between,
    minutes_between, weekday_flag,
)
from triplens.operators.stations import enrich
from triplens.sources.tables import REQUIRED_EVENT_COLUMNS, require_columns

TRIP_SCHEMA = T.StructType([
    T.StructField("AdvertisedTrainIdent", T.StringType()),
    T.StructField("TripStartDate", T.DateType()),
    T.StructField("LocationSignatureDeparture", T.StringType()),
    T.StructField("LocationSignatureArrival", T.StringType()),
    T.StructField("DepartureAdvertised", T.TimestampType()),
    T.StructField("DepartureActual", T.TimestampType()),
    T.StructField("ArrivalAdvertised", T.TimestampType()),
    T.StructField("ArrivalActual", T.TimestampType()),
    T.StructField("DelayMinutes", T.DoubleType()),
    T.StructField("DurationActualMinutes", T.LongType()),
    T.StructField("DistanceKm", T.DoubleType()),
    T.StructField("Canceled", T.BooleanType()),
    T.StructField("Operator", T.StringType()),
    T.StructField("TrainOwner", T.StringType()),
    T.StructField("trip_typeoftraffic", T.StringType()),
    T.StructField("departure_station", T.StringType()),
    T.StructField("arrival_station", T.StringType()),
    T.StructField("end_station_county", T.StringType()),
    T.StructField("Deviation_Description", T.StringType()),
    T.StructField("start_hour", T.IntegerType()),
    T.StructField("start_day_of_month", T.IntegerType()),
    T.StructField("start_month", T.IntegerType()),
    T.StructField("is_weekday", T.IntegerType()),
    T.StructField("is_delayed", T.IntegerType()),
])
TRIP_COLUMNS = [f.name for f in TRIP_SCHEMA.fields]
TRIP_KEY = ["AdvertisedTrainIdent", "TripStartDate"]


def _endpoint_payload() -> F.Column:
    # Leading fields define the order; ActivityId is unique among current
    # events, so the remaining fields only ride along.
    return F.struct(
        F.col("AdvertisedTimeAtLocation").alias("adv"),
        F.col("ActivityId").alias("id"),
        F.col("TimeAtLocationWithSeconds").alias("actual"),
        F.col("LocationSignature").alias("code"),
        F.coalesce(F.col("Canceled"), F.lit(False)).alias("canceled"),
        F.col("Operator").alias("operator"),
        F.col("TrainOwner").alias("owner"),
        first_field("TypeOfTraffic", "Code").alias("traffic"),
        first_field("Deviation", "Description").alias("deviation"),
    )


def trip_endpoints(events: DataFrame, extra_keys=(), day: Column | None = None) -> DataFrame:
    """Start and end rows per (extra keys, train, UTC day), before any filtering.

    ``start`` is the earliest departure (ties to the smallest ActivityId),
    ``end`` the latest arrival (ties to the largest); either may be NULL. ``day``
    replaces the UTC day where the extra keys part the events themselves.
    """
    require_columns(events, REQUIRED_EVENT_COLUMNS, "announcements")
    kind = activity_kind("ActivityType")
    payload = _endpoint_payload()
    keys = list(extra_keys) + ["AdvertisedTrainIdent", "TripStartDate"]
    return (events
            .where(F.col("AdvertisedTrainIdent").isNotNull())
            .withColumn("TripStartDate", F.to_date("AdvertisedTimeAtLocation") if day is None else day)
            .withColumn("_kind", kind)
            .where(F.col("_kind").isNotNull())
            .groupBy(*keys)
            .agg(F.min(F.when(F.col("_kind") == DEPARTURE, payload)).alias("start"),
                 F.max(F.when(F.col("_kind") == ARRIVAL, payload)).alias("end")))


def complete_trips(endpoints: DataFrame, extra_keys=()) -> DataFrame:
    """Apply the completeness, cancellation and imputation rules; derive trip columns.

    A trip needs both endpoints. It is cancelled when either endpoint is.
    An endpoint without an actual time drops the trip unless it is
    cancelled, in which case the actual takes the advertised time.
    ``fully_cancelled`` records whether both actual times were missing
    before that imputation.
    """
    s, e = F.col("start"), F.col("end")
    canceled = s.getField("canceled") | e.getField("canceled")
    t = (endpoints.where(s.isNotNull() & e.isNotNull())
         .withColumn("Canceled", canceled)
         .where(F.col("Canceled")
                | (s.getField("actual").isNotNull() & e.getField("actual").isNotNull()))
         .withColumn("fully_cancelled",
                     F.col("Canceled") & s.getField("actual").isNull()
                     & e.getField("actual").isNull()))
    dep_actual = F.coalesce(s.getField("actual"), s.getField("adv"))
    arr_actual = F.coalesce(e.getField("actual"), e.getField("adv"))
    t = t.select(
        *extra_keys,
        "AdvertisedTrainIdent", "TripStartDate",
        s.getField("code").alias("LocationSignatureDeparture"),
        e.getField("code").alias("LocationSignatureArrival"),
        s.getField("adv").alias("DepartureAdvertised"),
        dep_actual.alias("DepartureActual"),
        e.getField("adv").alias("ArrivalAdvertised"),
        arr_actual.alias("ArrivalActual"),
        "Canceled", "fully_cancelled",
        s.getField("operator").alias("Operator"),
        s.getField("owner").alias("TrainOwner"),
        s.getField("traffic").alias("trip_typeoftraffic"),
        s.getField("deviation").alias("Deviation_Description"),
    )
    delay_us = micros_between("ArrivalAdvertised", "ArrivalActual")
    return (t.withColumn("DelayMinutes", minutes_between("ArrivalAdvertised", "ArrivalActual"))
            .withColumn("DurationActualMinutes",
                        F.bround(minutes_between("DepartureActual", "ArrivalActual"), 0)
                        .cast("bigint"))
            .withColumn("start_hour", F.hour("DepartureAdvertised"))
            .withColumn("start_day_of_month", F.dayofmonth("TripStartDate"))
            .withColumn("start_month", F.month("DepartureAdvertised"))
            .withColumn("is_weekday", weekday_flag("TripStartDate"))
            .withColumn("is_delayed", late_flag(delay_us)))


def conform(trips: DataFrame, extra_keys=(), keep=()) -> DataFrame:
    """Select the 24 trip columns in order, typed; absent ones become typed NULLs."""
    cols = [F.col(k) for k in extra_keys]
    for f in TRIP_SCHEMA.fields:
        if f.name in trips.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    cols += [F.col(k) for k in keep]
    return trips.select(*cols)


def build_trips(events: DataFrame, station_dim: DataFrame, extra_keys=(),
                keep_flags: bool = False) -> DataFrame:
    """Events (already reduced to the wanted fetch) -> enriched 24-column trips."""
    t = complete_trips(trip_endpoints(events, extra_keys), extra_keys)
    t = enrich(t, station_dim)
    return conform(t, extra_keys, keep=("fully_cancelled",) if keep_flags else ())
