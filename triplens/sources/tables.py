"""Declared schemas and readers for the landed input tables.

Every reader passes an explicit ``StructType`` so a missing optional column
arrives as a typed NULL and a renamed one fails loudly instead of silently
changing the schema. Readers only build a lazy scan: filters and column
selections applied later are pushed into the Parquet reader by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LOCATION_LIST = T.ArrayType(T.StructType([
    T.StructField("LocationName", T.StringType()),
    T.StructField("Priority", T.IntegerType()),
    T.StructField("Order", T.IntegerType()),
]))

TRAFFIC_LIST = T.ArrayType(T.StructType([
    T.StructField("Code", T.StringType()),
    T.StructField("Text", T.StringType()),
]))

DEVIATION_LIST = T.ArrayType(T.StructType([
    T.StructField("Code", T.StringType()),
    T.StructField("Description", T.StringType()),
]))

ANNOUNCEMENTS_SCHEMA = T.StructType([
    T.StructField("ActivityId", T.StringType()),
    T.StructField("ActivityType", T.StringType()),
    T.StructField("AdvertisedTrainIdent", T.StringType()),
    T.StructField("AdvertisedTimeAtLocation", T.TimestampType()),
    T.StructField("EstimatedTimeAtLocation", T.TimestampType()),
    T.StructField("TimeAtLocationWithSeconds", T.TimestampType()),
    T.StructField("LocationSignature", T.StringType()),
    T.StructField("FromLocation", LOCATION_LIST),
    T.StructField("ToLocation", LOCATION_LIST),
    T.StructField("InformationOwner", T.StringType()),
    T.StructField("TrainOwner", T.StringType()),
    T.StructField("Canceled", T.BooleanType()),
    T.StructField("Operator", T.StringType()),
    T.StructField("TypeOfTraffic", TRAFFIC_LIST),
    T.StructField("Deviation", DEVIATION_LIST),
    T.StructField("batch_date", T.DateType()),
    T.StructField("fetched_at", T.TimestampType()),
])

TIMETABLE_RESPONSES_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("kind", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

STATIONS_SCHEMA = T.StructType([
    T.StructField("LocationSignature", T.StringType()),
    T.StructField("OfficialLocationName", T.StringType()),
    T.StructField("CountyName", T.StringType()),
    T.StructField("Geometry", T.StructType([T.StructField("WGS84", T.StringType())])),
    T.StructField("ModifiedTime", T.TimestampType()),
])

# Columns the trip builder cannot work without.
REQUIRED_EVENT_COLUMNS = (
    "ActivityId", "ActivityType", "AdvertisedTrainIdent", "AdvertisedTimeAtLocation",
    "TimeAtLocationWithSeconds", "LocationSignature", "fetched_at",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def announcements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed stop events: one row per event per fetch."""
    return read_table(spark, table_path(tables_dir, "announcements"), ANNOUNCEMENTS_SCHEMA)


def timetable_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed timetable documents: one JSON text per row."""
    return read_table(spark, table_path(tables_dir, "timetable_responses"),
                      TIMETABLE_RESPONSES_SCHEMA)


def stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw station rows, one per listed signature spelling."""
    return read_table(spark, table_path(tables_dir, "stations"), STATIONS_SCHEMA)


def require_columns(df: DataFrame, columns, what: str = "input") -> None:
    """Fail early when a required column is absent."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required columns: {', '.join(missing)}")


def advertised_between(events: DataFrame, t0, t1) -> DataFrame:
    """Events whose advertised time lies in [t0, t1): the time-window scan, pushed to Parquet."""
    from pyspark.sql import functions as F

    t = F.col("AdvertisedTimeAtLocation")
    return events.where((t >= F.lit(t0).cast("timestamp")) & (t < F.lit(t1).cast("timestamp")))
