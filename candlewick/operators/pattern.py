"""The double-wave breakout test, as window functions over each series.

A series is one security's bars of the recent period in day order. The key of a
series is ``["code"]`` for a screen as of one date, or ``["as_of", "code"]`` when
many screen dates run in one job. Every step is a window over the series key, so
the whole stage needs one exchange on that key and each window partition holds
one recent period (26 rows at the defaults), never a whole table.

Rises are decided on exact decimal sums of the trailing window: the mean rises
exactly when the sum does, and no float rounding can turn a tie into a rise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.params import DEFAULT_PARAMS, ScreenParams


def number_series(series: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``pos``, the 0-based rank of the day within its series."""
    w = Window.partitionBy(*keys).orderBy("day")
    return series.withColumn("pos", (F.row_number().over(w) - 1).cast("int"))


def _trailing_sum(col: str, keys: list[str], width: int) -> Column:
    w = Window.partitionBy(*keys).orderBy("day").rowsBetween(-(width - 1), 0)
    return F.when(F.count(col).over(w) == width, F.sum(col).over(w))


def with_means(numbered: DataFrame, keys: list[str], p: ScreenParams = DEFAULT_PARAMS) -> DataFrame:
    """Trailing ``mean_window``-row sums (exact) and means (double) of close and volume."""
    mw = p.mean_window
    df = (numbered.withColumn("sum_close", _trailing_sum("close", keys, mw))
          .withColumn("sum_volume", _trailing_sum("volume", keys, mw)))
    return (df.withColumn("mean_close", F.col("sum_close").cast("double") / F.lit(float(mw)))
            .withColumn("mean_volume", F.col("sum_volume").cast("double") / F.lit(float(mw))))


def with_changes(means: DataFrame, keys: list[str]) -> DataFrame:
    """Relative change of each mean from the previous row; null without both or from 0."""
    w = Window.partitionBy(*keys).orderBy("day")
    out = means
    for name in ("close", "volume"):
        prev = F.lag("sum_" + name).over(w)
        out = (out.withColumn("prev_sum_" + name, prev)
               .withColumn(name + "_change",
                           F.try_divide(F.col("sum_" + name).cast("double"),
                                        F.col("prev_sum_" + name).cast("double")) - F.lit(1.0)))
    return out


def with_streaks(changes: DataFrame, keys: list[str], p: ScreenParams = DEFAULT_PARAMS) -> DataFrame:
    """``price_rising`` / ``volume_rising``: the mean rose on each of the last ``streak`` rows.

    A rise needs both means and compares them exactly, so a rise from zero counts.
    """
    w = Window.partitionBy(*keys).orderBy("day").rowsBetween(-(p.streak - 1), 0)
    out = changes
    for name, flag in (("close", "price_rising"), ("volume", "volume_rising")):
        rose = F.coalesce(F.col("sum_" + name) > F.col("prev_sum_" + name), F.lit(False))
        out = out.withColumn(flag, F.sum(rose.cast("int")).over(w) == p.streak)
    return out


def with_pattern(streaks: DataFrame, keys: list[str], p: ScreenParams = DEFAULT_PARAMS) -> DataFrame:
    """Per-series trigger, spike start, first-wave peak, its position and the later high."""
    whole = Window.partitionBy(*keys)
    pos = F.col("pos")
    both = F.col("price_rising") & F.col("volume_rising")
    return (streaks
            .withColumn("trigger", F.min(F.when(both, pos)).over(whole))
            .withColumn("start", F.col("trigger") - F.lit(p.streak - 1))
            .withColumn("peak", F.max(F.when(pos.between(F.col("start"),
                                                         F.col("start") + (p.peak_rows - 1)),
                                             F.col("close"))).over(whole))
            .withColumn("peak_pos", F.min(F.when(F.col("close") == F.col("peak"), pos)).over(whole))
            .withColumn("later_high", F.max(F.when(pos >= F.col("peak_pos"),
                                                   F.col("close"))).over(whole)))


def selected_expr(p: ScreenParams = DEFAULT_PARAMS, ceiling=None) -> Column:
    """peak < later_high < ceiling x peak, compared exactly."""
    ceiling = p.ceiling if ceiling is None else ceiling
    peak, high = F.col("peak"), F.col("later_high")
    return (high > peak) & (high < F.lit(ceiling) * peak)


def pattern_rows(series: DataFrame, keys: list[str], p: ScreenParams = DEFAULT_PARAMS) -> DataFrame:
    """Every series row with all intermediate columns of the test."""
    numbered = number_series(series, keys)
    return with_pattern(with_streaks(with_changes(with_means(numbered, keys, p), keys), keys, p),
                        keys, p)


def double_wave(series: DataFrame, keys: list[str], p: ScreenParams = DEFAULT_PARAMS) -> DataFrame:
    """One row per triggered series: trigger, start, peak, peak_pos, later_high, selected.

    The first row of each series carries the series-wide values, so no further
    aggregation (and no further shuffle) is needed.
    """
    rows = pattern_rows(series, keys, p)
    return (rows.where((F.col("pos") == 0) & F.col("trigger").isNotNull())
            .select(*keys, "trigger", "start", "peak", "peak_pos", "later_high",
                    selected_expr(p).alias("selected")))
