"""Rebuild the published daily trips of chosen dates and leave all others alone.

All dates are built in one job. If it fails, halves of them are tried, down to
the dates that can't be built, so one damaged batch doesn't stop the others. What
was built is published in one step at the end. A date that yields no trips, or
fails, keeps what was published before.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from py4j.protocol import Py4JJavaError

from triplens.operators.events import last_fetch_of_batch
from triplens.operators.history import latest_fetches
from triplens.operators.trips import build_trips
from triplens.sources.day_tables import Day, DayTable

LOG = logging.getLogger("triplens")
REPORT = "batch_date date, status string, trips long, message string"
REPLACED, NO_TRIPS, NOT_LANDED, FAILED = "replaced", "no trips", "not landed", "failed"


def build_dates(table: DayTable, landed: DataFrame, station_dim: DataFrame, dates: list[dt.date]) -> tuple[dict[dt.date, Day], dict[dt.date, str]]:
    """The stored trips of each date that has any, and the faults of dates that can't be built."""
    try:
        events = last_fetch_of_batch(landed.where(F.col("batch_date").isin(dates)))
        return table.write(build_trips(events, station_dim, extra_keys=("batch_date",))), {}
    except (PySparkException, Py4JJavaError) as fault:
        if len(dates) == 1:
            return {}, {dates[0]: str(fault).splitlines()[0][:500]}
    half = len(dates) // 2
    built, faults = build_dates(table, landed, station_dim, dates[:half])
    more, others = build_dates(table, landed, station_dim, dates[half:])
    return built | more, faults | others


def backfill(table: DayTable, landed: DataFrame, station_dim: DataFrame, dates=None) -> DataFrame:
    """Replace the trips of ``dates`` (default: the two latest batches) and report on each.

    The order and repetition of dates don't matter. Trips come from the last
    fetch of each batch.
    """
    last = latest_fetches(landed)
    chosen = sorted(last)[-2:] if dates is None else sorted(set(dates))
    here = [day for day in chosen if day in last]
    built, faults = build_dates(table, landed, station_dim, here) if here else ({}, {})
    if built:
        table.switch({day: entry._replace(source=last[day]) for day, entry in built.items()})
    report = []
    for day in chosen:
        status = REPLACED if day in built else FAILED if day in faults else NO_TRIPS if day in last else NOT_LANDED
        report.append((day, status, built[day].rows if day in built else 0, faults.get(day)))
        LOG.warning("backfill of %s: %s, %s trips", *report[-1][:3])
    return table.spark.createDataFrame(report, REPORT)
