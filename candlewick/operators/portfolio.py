"""Paper trading of selections: which bars are held, and what holding them earned."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.operators.backtest import screen_dates
from candlewick.operators.bars import dedupe_bars


def held_bars(selections: DataFrame, bars: DataFrame, hold: int = 5) -> DataFrame:
    """(code, day, base, close) of each code's first ``hold`` bars after every date that selects it.

    Overlapping holdings count once. ``base`` is the price that the day's return starts
    from: the previous bar's close if that bar is held too, else the bar's own open, as
    an evening's selection can only be bought the next morning.

    A bar is held if the last selection before its day isn't older than the bar ``hold``
    places back, so selections are carried forward along the bars and never joined to them.
    """
    selected = selections.select("code", F.col("as_of").alias("selected")).distinct()
    by_day = Window.partitionBy("code").orderBy("day")
    own = dedupe_bars(bars.join(selected.select("code").distinct(), "code", "left_semi")).select(
        "code", "day", "open", "close", F.lag("close").over(by_day).alias("last_close"),
        F.lag("day", hold).over(by_day).alias("too_old"), F.lit(True).alias("is_bar"))
    events = selected.select("code", F.col("selected").alias("day"), "selected", F.lit(False).alias("is_bar"))
    # on its own day a selection comes after the bar, which it therefore doesn't hold
    order = Window.partitionBy("code").orderBy("day", F.desc("is_bar"))
    carried = (own.unionByName(events, allowMissingColumns=True)
               .withColumn("last_selected", F.last("selected", ignorenulls=True).over(order)).where("is_bar"))
    held = F.col("last_selected").isNotNull() & (F.col("too_old").isNull() | (F.col("last_selected") >= F.col("too_old")))
    flagged = carried.withColumn("held", held)
    was_held = F.coalesce(F.lag("held").over(by_day), F.lit(False))
    return (flagged.withColumn("base", F.when(was_held, F.col("last_close")).otherwise(F.col("open")))
            .where("held").select("code", "day", "base", "close"))


def portfolio_value(selections: DataFrame, bars: DataFrame, calendar: DataFrame, first: dt.date, last: dt.date,
                    hold: int = 5) -> DataFrame:
    """(day, held, day_return, value, drawdown) of every trading day of ``[first, last]``.

    The portfolio holds the same amount of every held code each day. A held bar with a base of 0 is
    left out. Bars after a day don't change its row.
    """
    held = held_bars(selections, bars, hold).where(F.col("base") != 0)
    earned = F.col("close").cast("double") / F.col("base").cast("double") - 1
    per_day = held.groupBy("day").agg(F.count("*").alias("held"), F.avg(earned).alias("day_return"))
    days = screen_dates(calendar, first, last).select("day").join(per_day, "day", "left").select(
        "day", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("held", "day_return")])
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row a trading day
    valued = days.withColumn("value", F.product(1 + F.col("day_return")).over(so_far))
    peak = F.greatest(F.max("value").over(so_far), F.lit(1.0))
    return valued.withColumn("drawdown", F.col("value") / peak - 1)
