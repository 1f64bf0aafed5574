"""Operators over the stored daily bars: repair, merge, reconcile, monitor."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.parsing import ratio_double
from candlewick.operators.calendar import day_ordinals, trading_days
from candlewick.sources.tables import BAR_COLUMNS

COMPARED = ["open", "close", "high", "low", "volume", "amount", "rate"]


def dedupe_bars(bars: DataFrame) -> DataFrame:
    """One row per code and day (rows sharing a key are exact repeats)."""
    return bars.dropDuplicates(["code", "day"]).select(*BAR_COLUMNS)


def merge_bars(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Row-by-row merge of new bars into stored ones, with the action taken.

    kept: stored only; inserted: new only; unchanged: both, values equal
    (stored row kept); updated: both, some value differs (new row wins).
    """
    s = dedupe_bars(stored).select("code", "day", *[F.col(c).alias("s_" + c)
                                                    for c in BAR_COLUMNS if c not in ("code", "day")])
    n = new.select("code", "day", *[F.col(c).alias("n_" + c)
                                    for c in BAR_COLUMNS if c not in ("code", "day")],
                   F.lit(True).alias("n_present"))
    j = s.join(n, ["code", "day"], "full")
    has_s = F.col("s_load_date").isNotNull()
    has_n = F.col("n_present").isNotNull()
    same = F.lit(True)
    for c in COMPARED:
        same = same & F.col("s_" + c).eqNullSafe(F.col("n_" + c))
    action = (F.when(has_s & ~has_n, "kept").when(~has_s & has_n, "inserted")
              .when(same, "unchanged").otherwise("updated"))
    take_new = action.isin("inserted", "updated")
    out = [F.col(c) if c in ("code", "day") else
           F.when(take_new, F.col("n_" + c)).otherwise(F.col("s_" + c)).alias(c)
           for c in BAR_COLUMNS]
    return j.select(*out, action.alias("action"))


def reconcile(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Keys on both sides whose prices, volume or amount differ."""
    fields = ["open", "high", "low", "close", "volume", "amount"]
    s = dedupe_bars(stored).select("code", "day", *[F.col(c).alias("s_" + c) for c in fields])
    r = recomputed.select("code", "day", *[F.col(c).alias("r_" + c) for c in fields])
    changed = F.concat_ws(",", *[F.when(~F.col("s_" + c).eqNullSafe(F.col("r_" + c)), F.lit(c))
                                 for c in fields])
    return (s.join(r, ["code", "day"])
            .select("code", "day", F.col("s_close").alias("stored_close"),
                    F.col("r_close").alias("recomputed_close"), changed.alias("changed"))
            .where(F.col("changed") != ""))


def price_jumps(bars: DataFrame, calendar: DataFrame, limit: Decimal) -> DataFrame:
    """Closes that moved more than ``limit`` from the code's previous stored bar."""
    b = dedupe_bars(bars).select("code", "day", "close")
    by_code = Window.partitionBy("code").orderBy("day")
    steps = (b.withColumn("prev_day", F.lag("day").over(by_code))
             .withColumn("prev_close", F.lag("close").over(by_code))
             .where(F.col("prev_day").isNotNull()))
    lim = F.lit(limit)
    exact_jump = F.when(F.col("prev_close") > 0,
                        F.abs(F.col("close") - F.col("prev_close")) > lim * F.col("prev_close"))
    jumps = steps.where(F.coalesce(exact_jump, F.abs(ratio_double(F.col("close"), F.col("prev_close")))
                                   > F.lit(float(limit))))
    # trading days strictly between prev_day and day from the running calendar count
    ords = F.broadcast(day_ordinals(calendar, bars.select("day").distinct()))  # one row per date
    cur = ords.select("day", "n_le", "is_trading")
    prev = ords.select(F.col("day").alias("prev_day"), F.col("n_le").alias("prev_n_le"))
    return (jumps.join(cur, "day").join(prev, "prev_day")
            .select("code", "day", "prev_day", "prev_close", "close",
                    ratio_double(F.col("close"), F.col("prev_close")).alias("change"),
                    (F.col("n_le") - F.col("is_trading").cast("int") - F.col("prev_n_le"))
                    .cast("int").alias("gap_days")))


def missed_load_days(calendar: DataFrame, bars: DataFrame) -> DataFrame:
    """Trading days within the bars' span on which no bar was stored."""
    bar_days = bars.select("day").distinct()
    bounds = bar_days.agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
    if bounds is None or bounds["first"] is None:
        return trading_days(calendar).limit(0)
    days = trading_days(calendar).where(F.col("day").between(F.lit(bounds["first"]),
                                                             F.lit(bounds["last"])))
    return days.join(bar_days, "day", "left_anti")


def suspension_gaps(calendar: DataFrame, bars: DataFrame) -> DataFrame:
    """Runs of market days without a bar inside each code's first-to-last span.

    Market days are trading days with at least one bar, so days that were never
    loaded do not count as suspensions.
    """
    b = dedupe_bars(bars).select("code", "day")
    bar_days = bars.select("day").distinct()
    market = trading_days(calendar).join(bar_days, "day", "left_semi")
    ords = F.broadcast(day_ordinals(market, bar_days))  # one row per date
    indexed = market.select("day", F.row_number().over(Window.orderBy("day")).alias("m"))
    # a bar on another day bounds its code's span: before the next market day if it
    # is the first bar, after the last one if it is the last
    of_code = Window.partitionBy("code")
    place = (F.when(F.col("is_trading") | (F.col("day") == F.min("day").over(of_code)), F.col("n_le"))
             .when(F.col("day") == F.max("day").over(of_code), F.col("n_le") + 1))
    coded = b.join(ords, "day").select("code", place.alias("m")).where(F.col("m").isNotNull())
    by_code = Window.partitionBy("code").orderBy("m")
    gaps = (coded.withColumn("prev_m", F.lag("m").over(by_code))
            .where(F.col("m") - F.col("prev_m") > 1)
            .select("code", (F.col("prev_m") + 1).alias("start_m"), (F.col("m") - 1).alias("end_m")))
    starts = indexed.select(F.col("m").alias("start_m"), F.col("day").alias("gap_start"))
    ends = indexed.select(F.col("m").alias("end_m"), F.col("day").alias("gap_end"))
    return (gaps.join(starts, "start_m").join(ends, "end_m")
            .select("code", "gap_start", "gap_end",
                    (F.col("end_m") - F.col("start_m") + 1).cast("bigint").alias("days")))


def coverage(calendar: DataFrame, bars: DataFrame) -> DataFrame:
    """Per code: bar span, bar count and trading days in the span."""
    b = dedupe_bars(bars).select("code", "day")
    spans = b.groupBy("code").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"),
                                  F.count(F.lit(1)).alias("bars"))
    ords = day_ordinals(calendar, spans.select(F.col("first_day").alias("day"))
                        .unionByName(spans.select(F.col("last_day").alias("day"))).distinct())
    first = ords.select(F.col("day").alias("first_day"), F.col("n_le").alias("n_first"),
                        F.col("is_trading").alias("first_trading"))
    last = ords.select(F.col("day").alias("last_day"), F.col("n_le").alias("n_last"))
    days = (F.col("n_last") - F.col("n_first") + F.col("first_trading").cast("int")).cast("bigint")
    return (spans.join(first, "first_day").join(last, "last_day")
            .select("code", "first_day", "last_day", "bars", days.alias("trading_days"),
                    F.try_divide(F.col("bars").cast("double"), days.cast("double")).alias("coverage")))


def market_breadth(bars: DataFrame) -> DataFrame:
    """Per stored bar day: codes with a bar, how many closed above, below or level
    with their own previous stored bar, how many had no earlier bar, and the
    total traded amount.

    Closes are back-adjusted, so an ex-date does not read as a fall. Copies
    collapse map-side before the window; a window partition is one code's
    series, and the per-day counts combine map-side before the last shuffle.
    """
    b = dedupe_bars(bars).select("code", "day", "close", "amount")
    prev_close = F.lag("close").over(Window.partitionBy("code").orderBy("day"))
    moved = b.withColumn("prev_close", prev_close)
    close, prev = F.col("close"), F.col("prev_close")
    return moved.groupBy("day").agg(
        F.count(F.lit(1)).alias("codes"),
        F.count(F.when(close > prev, 1)).alias("advancing"),
        F.count(F.when(close < prev, 1)).alias("declining"),
        F.count(F.when(close == prev, 1)).alias("unchanged"),
        F.count(F.when(prev.isNull(), 1)).alias("first_bars"),
        F.sum("amount").alias("total_amount"))


def period_candles(bars: DataFrame) -> DataFrame:
    """Weekly and monthly candles of every code, for periods with at least one bar.

    A week starts on its Monday, whichever month or year that lies in. Both periods
    come from one aggregate, which combines before its shuffle.
    """
    periods = F.explode(F.array(*[
        F.struct(F.lit(p).alias("period"), F.trunc("day", p).alias("period_start")) for p in ("week", "month")]))
    return (dedupe_bars(bars).select("*", periods.alias("p")).select("*", "p.*")
            .groupBy("code", "period", "period_start")
            .agg(F.min_by("open", "day").alias("open"), F.max_by("close", "day").alias("close"),
                 F.max("high").alias("high"), F.min("low").alias("low"), F.sum("volume").alias("volume"),
                 F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("bars")))
