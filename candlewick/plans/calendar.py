"""Calendar jobs: import the vendor calendar, preview it, gate dates, check drift."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from candlewick.operators import calendar as cal
from candlewick.session import run_dir
from candlewick.sources.store import read_snapshot, write_snapshot
from candlewick.sources.tables import SCHEMAS, Tables


def import_calendar(spark: SparkSession, stored: DataFrame, feed: DataFrame, after: dt.date,
                    store_root: str) -> str:
    """Merge the feed into the stored calendar and write it as a new snapshot."""
    merged = cal.merge_calendar(stored, feed, after)
    return write_snapshot(merged.repartition(1).sortWithinPartitions("day"), store_root,
                          "trading_days")


def calendar_import(spark: SparkSession, root: str, after: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    """The stored calendar after importing the vendor calendar's days after ``after``."""
    t = Tables(spark, root)
    path = import_calendar(spark, t.trading_days, t.calendar_feed, after,
                           run_dir(spark, "calendar_import"))
    return read_snapshot(spark, path, SCHEMAS["trading_days"])


def upcoming_trading_days(spark: SparkSession, root: str,
                          after: dt.date = dt.date(2025, 12, 12)) -> DataFrame:
    return cal.upcoming_days(Tables(spark, root).calendar_feed, after)


def trading_day_gate(spark: SparkSession, root: str, start: dt.date = dt.date(2024, 12, 23),
                     end: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    return cal.trading_day_gate(spark, Tables(spark, root).trading_days, start, end)


def calendar_drift(spark: SparkSession, root: str, first: dt.date = dt.date(2024, 1, 2),
                   last: dt.date = dt.date(2025, 12, 31), repair: bool = False) -> DataFrame:
    """Drift between stored and vendor calendars; with ``repair`` also write the
    stored calendar with one row per day as a new snapshot."""
    t = Tables(spark, root)
    if repair:
        write_snapshot(cal.trading_days(t.trading_days).repartition(1).sortWithinPartitions("day"),
                       run_dir(spark, "calendar_drift"), "trading_days")
    return cal.calendar_drift(t.trading_days, t.calendar_feed, first, last)
