"""Trading calendar operators.

The calendar holds one row per trading day, so its size is bounded by the
years it spans (about 250 rows a year), never by the market's data. That bound
is what lets calendar lookups broadcast and lets the two lookback cutoffs be
collected as literals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


class CalendarTooShort(ValueError):
    """Raised when the calendar lacks the trading days a lookback needs."""


def trading_days(calendar: DataFrame) -> DataFrame:
    """Distinct stored trading days (the stored calendar may repeat days)."""
    return calendar.select("day").where(F.col("day").isNotNull()).distinct()


def lookback_cutoffs(calendar: DataFrame, as_of: dt.date, ns: list[int]) -> dict[int, dt.date]:
    """The (n+1)-th latest distinct trading day strictly before ``as_of``, per n.

    Only the newest ``max(ns) + 1`` days are brought to the driver.
    """
    depth = max(ns) + 1
    rows = (trading_days(calendar).where(F.col("day") < F.lit(as_of))
            .orderBy(F.desc("day")).limit(depth).collect())
    days = [r["day"] for r in rows]
    out = {}
    for n in ns:
        if n >= len(days):
            raise CalendarTooShort(
                f"the calendar holds {len(days)} trading days before {as_of}; "
                f"a lookback of {n} needs {n + 1}")
        out[n] = days[n]
    return out


def cutoff_table(spark: SparkSession, cutoffs: dict[int, dt.date]) -> DataFrame:
    return spark.createDataFrame(sorted(cutoffs.items()), "n int, cutoff date")


def merge_calendar(stored: DataFrame, feed: DataFrame, after: dt.date) -> DataFrame:
    """Stored days plus feed days strictly after ``after``, one row per day."""
    new_days = feed.where(F.col("trade_date") > F.lit(after)).select(F.col("trade_date").alias("day"))
    return stored.select("day").unionByName(new_days).where(F.col("day").isNotNull()).distinct()


def upcoming_days(feed: DataFrame, after: dt.date) -> DataFrame:
    """Feed trading days strictly after ``after``."""
    return (feed.where(F.col("trade_date") > F.lit(after))
            .select(F.col("trade_date").alias("day")).distinct())


def date_spine(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """Every calendar date from start to end inclusive, generated in parallel."""
    n = (end - start).days + 1
    return spark.range(0, max(n, 0)).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("day"))


def trading_day_gate(spark: SparkSession, calendar: DataFrame, start: dt.date,
                     end: dt.date) -> DataFrame:
    """Each date of the range with whether it trades and its compact file stem."""
    spine = date_spine(spark, start, end)
    days = trading_days(calendar).where(F.col("day").between(F.lit(start), F.lit(end)))
    flagged = days.withColumn("is_trading_day", F.lit(True))
    return (spine.join(flagged, "day", "left")
            .select("day", F.coalesce("is_trading_day", F.lit(False)).alias("is_trading_day"),
                    F.date_format("day", "yyyyMMdd").alias("trade_date_text")))


def calendar_drift(stored: DataFrame, feed: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Days of the range missing from the store, missing from the feed, or stored twice."""
    in_range = F.col("day").between(F.lit(first), F.lit(last))
    counts = stored.where(in_range).groupBy("day").agg(F.count(F.lit(1)).cast("int").alias("stored_count"))
    feed_days = (feed.select(F.col("trade_date").alias("day")).where(in_range).distinct()
                 .withColumn("in_feed", F.lit(True)))
    joined = counts.join(feed_days, "day", "full")
    return (joined.select("day", F.coalesce("in_feed", F.lit(False)).alias("in_feed"),
                          F.coalesce("stored_count", F.lit(0)).alias("stored_count"))
            .where(~(F.col("in_feed") & (F.col("stored_count") == 1))))


def day_ordinals(calendar: DataFrame, dates: DataFrame) -> DataFrame:
    """For each distinct date of ``dates`` (column ``day``): ``n_le``, the number of
    distinct trading days on or before it, and ``is_trading``.

    The window runs over one row per calendar date of the span, a set bounded by
    the calendar itself, so a single ordered partition is fine here.
    """
    marked = (trading_days(calendar).withColumn("is_trading", F.lit(1))
              .unionByName(dates.select("day").withColumn("is_trading", F.lit(0)))
              .groupBy("day").agg(F.max("is_trading").alias("is_trading")))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return marked.select("day", F.sum("is_trading").over(running).alias("n_le"),
                         (F.col("is_trading") == 1).alias("is_trading"))
