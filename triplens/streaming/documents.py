"""Timetable documents parsed as they land.

Parsing is stateless, so each micro-batch is parsed on its own with the same
expressions as the batch job. Parsed events and unreadable documents are
written per micro-batch id: a replayed batch overwrites its own folder, so
restarts neither lose nor duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplens.session import use_utc
from triplens.sources import timetable as tt


def write_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    found = tt.parse_documents(batch, extra=("page",), keep_bad=True).select("is_bad", "page", *tt.PARSED_COLUMNS)
    found.persist()  # written to two folders, parsed once
    try:
        (found.where("not is_bad").select(*tt.PARSED_COLUMNS)
         .write.mode("overwrite").parquet(f"{root}/parsed/batch_id={batch_id}"))
        (found.where("is_bad").select("response_id", "snapshot_date", F.col("source").alias("kind"), "fetched_at", "page")
         .write.mode("overwrite").parquet(f"{root}/bad/batch_id={batch_id}"))
    finally:
        found.unpersist()


def start(spark: SparkSession, stream: DataFrame, root: str, available_now: bool = True):
    use_utc(spark)
    root = root.rstrip("/")
    writer = (stream.writeStream.foreachBatch(lambda df, i: write_batch(df, i, root))
              .option("checkpointLocation", f"{root}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def parsed_table(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/parsed").drop("batch_id")


def bad_table(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/bad").drop("batch_id")


def selected(parsed: DataFrame) -> DataFrame:
    return parsed.select("response_id", "snapshot_date", "source", "ActivityId",
                         "AdvertisedTrainIdent", "AdvertisedTimeAtLocation", "LocationSignature",
                         F.col("Canceled"))
