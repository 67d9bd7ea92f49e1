"""Published tables of which single days are replaced, all days of a run at once.

The rows of a run go to a folder of their own. A manifest then names, for each
day, the version that holds it. Readers follow the newest complete manifest, so
they see all of a run's days or none of them, files of other days are never
touched, and a run that stops halfway changes nothing. One run at a time may
write to a table. The manifest has one row per day and is the only thing that
passes through the driver.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triplens.session import complete_folders, version_name

MANIFEST = "day date, version string, rows long, source long"
MANIFEST_ROWS = pa.schema([("day", pa.date32()), ("version", pa.string()), ("rows", pa.int64()), ("source", pa.int64())])


class Day(NamedTuple):
    """Where a day's rows are (no version: it has none) and, as microseconds, the fetch that they came from."""

    version: str | None = None
    rows: int = 0
    source: int | None = None


class DayTable:
    """A table below ``root`` with the declared ``schema``, in which ``day_col`` names the day of a row."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, day_col: str):
        self.spark, self.root, self.schema, self.day_col = spark, root.rstrip("/"), schema, day_col

    def days(self) -> dict[dt.date, Day]:
        manifests = complete_folders(self.spark, f"{self.root}/manifests")
        if not manifests:
            return {}
        return {r.day: Day(r.version, r.rows, r.source) for r in self.spark.read.schema(MANIFEST).parquet(max(manifests)).collect()}

    def write(self, rows: DataFrame) -> dict[dt.date, Day]:
        """Store rows without publishing them; returns the days that have any."""
        version = version_name()
        path = f"{self.root}/days/version={version}"
        rows.select(*self.schema.names).write.partitionBy(self.day_col).parquet(path)
        counts = self.spark.read.schema(T.StructType([self.schema[self.day_col]])).parquet(path).groupBy(self.day_col).count()
        return {r[0]: Day(version, r["count"]) for r in counts.collect()}

    def switch(self, days: dict[dt.date, Day]) -> None:
        """Publish ``days`` in one step; all others stay as they are."""
        rows = [{"day": day} | entry._asdict() for day, entry in sorted((self.days() | days).items())]
        self.spark.createDataFrame(pa.Table.from_pylist(rows, MANIFEST_ROWS)).coalesce(1).write.parquet(f"{self.root}/manifests/{version_name()}")

    def read(self, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
        """The published rows, of the days from ``first`` to ``last`` if these are given."""
        wanted = [f"{self.root}/days/version={e.version}/{self.day_col}={day}" for day, e in sorted(self.days().items())
                  if e.rows and (first is None or day >= first) and (last is None or day <= last)]
        if not wanted:
            return self.spark.createDataFrame([], self.schema)
        schema = T.StructType([*self.schema.fields, T.StructField("version", T.StringType())])
        rows = self.spark.read.schema(schema).option("basePath", f"{self.root}/days").parquet(*wanted)
        return rows.select(*[F.col(c) for c in self.schema.names])
