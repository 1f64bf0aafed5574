"""Streaming alerts of newly selected codes as each day's bars arrive.

Arriving bars go to a bar log, in a folder for each day and batch. Each micro-batch
then screens every trading day from the first one that its bars can change: the day
after the last earlier day with bars, or its own earliest day. The codes selected on a
day but not on the trading day before it are stored as all alerts of that day, so a
later screen of the same day, with the rest of its bars, replaces them, and a repeated
batch changes nothing. A batch reads only the lookback of the days it screens.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlewick.operators import backtest as bt
from candlewick.params import DEFAULT_PARAMS, ScreenParams
from candlewick.sources.store import read_days, write_days
from candlewick.sources.tables import SCHEMAS
from candlewick.streaming.common import fs_exists

ALERT_SCHEMA = "day date, code string"


def start_selection_alerts(bar_stream: DataFrame, calendar: DataFrame, first: dt.date, last: dt.date,
                           bar_log: str, alerts: str, checkpoint: str,
                           p: ScreenParams = DEFAULT_PARAMS,
                           available_now: bool = True) -> StreamingQuery:
    spark = bar_stream.sparkSession
    # trading days with their index; bounded by the calendar, so kept on the driver
    index = [(r["day"], r["t"]) for r in bt.calendar_index(calendar).orderBy("day").collect()]
    position = {d: i for i, (d, _) in enumerate(index)}
    dates = [d for d, _ in index if first <= d <= last]

    def stored(day: dt.date) -> str | None:
        path = f"{bar_log}/day={day.isoformat()}"
        return path if fs_exists(spark, path) else None

    def write(batch: DataFrame, batch_id: int) -> None:
        own = [r["day"] for r in batch.select("day").distinct().collect()]
        if not own:
            return
        (batch.withColumn("batch", F.lit(batch_id)).hint("rebalance", "day").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch").parquet(bar_log))
        before = next((d for d, _ in reversed(index) if d < min(own) and stored(d)), None)
        latest = max([*own, *(d for d in dates if d > max(own) and stored(d))])
        todo = [d for d in dates if d <= latest and (before is None or d > before)]
        if not todo:
            return
        start = dates[max(dates.index(todo[0]) - 1, 0)]
        oldest = index[max(position[start] - p.baseline_days - 1, 0)][0]
        days = [oldest + dt.timedelta(n) for n in range((todo[-1] - oldest).days + 1)]
        paths = [path for path in map(stored, dict.fromkeys([p.anchor_day, *days])) if path]
        history = spark.read.option("basePath", bar_log).schema(SCHEMAS["daily_bars"]).parquet(*paths)
        selected = bt.backtest_selections(history, calendar, start, todo[-1], p)
        fresh = bt.new_selections(selected, calendar, first, last).where(F.col("day").isin(todo))
        write_days(fresh, alerts, todo)

    writer = (bar_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_alerts(spark: SparkSession, alerts: str) -> DataFrame:
    return read_days(spark, alerts, ALERT_SCHEMA)
