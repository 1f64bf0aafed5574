"""Screen jobs over a folder of tables: lookbacks, surge screen, pattern, results.

Each job takes the session and the folder holding the tables, plus its
parameters with the defaults of the daily screen.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import pattern as pt
from candlewick.operators import screen as sc
from candlewick.operators.calendar import cutoff_table, lookback_cutoffs
from candlewick.params import DEFAULT_PARAMS, ScreenParams
from candlewick.session import run_dir
from candlewick.sources.loadstore import LoadStore
from candlewick.sources.tables import Tables

AS_OF = dt.date(2024, 12, 31)


def _setup(spark: SparkSession, root: str, as_of: dt.date, p: ScreenParams):
    t = Tables(spark, root)
    return t, sc.resolve_cutoffs(t.trading_days, as_of, p)


def trading_day_offset(spark: SparkSession, root: str, as_of: dt.date = AS_OF,
                       ns: tuple[int, ...] = (25, 100)) -> DataFrame:
    """The lookback cutoffs for each n; fails clearly on a short calendar."""
    t = Tables(spark, root)
    return cutoff_table(spark, lookback_cutoffs(t.trading_days, as_of, list(ns)))


def period_averages(spark: SparkSession, root: str, as_of: dt.date = AS_OF,
                    p: ScreenParams = DEFAULT_PARAMS) -> DataFrame:
    t, cut = _setup(spark, root, as_of, p)
    return sc.period_averages(sc.period_sums(t.daily_bars, cut, p))


def anchor_universe(spark: SparkSession, root: str,
                    anchor_day: dt.date = DEFAULT_PARAMS.anchor_day) -> DataFrame:
    """Codes with a stored bar on the anchor day."""
    bars = Tables(spark, root).daily_bars
    return bars.where(F.col("day") == F.lit(anchor_day)).select("code").distinct()


def surge_screen(spark: SparkSession, root: str, as_of: dt.date = AS_OF,
                 p: ScreenParams = DEFAULT_PARAMS) -> DataFrame:
    t, cut = _setup(spark, root, as_of, p)
    return sc.surge_candidates(sc.period_sums(t.daily_bars, cut, p), p)


def surge_screen_capped(spark: SparkSession, root: str, as_of: dt.date = AS_OF,
                        cap: int = 5) -> DataFrame:
    return surge_screen(spark, root, as_of, DEFAULT_PARAMS.with_(cap=cap))


def recent_series(spark: SparkSession, root: str, as_of: dt.date = AS_OF,
                  p: ScreenParams = DEFAULT_PARAMS) -> DataFrame:
    t, cut = _setup(spark, root, as_of, p)
    return sc.recent_series(t.daily_bars, cut)


def rolling_means(spark: SparkSession, root: str, as_of: dt.date = AS_OF,
                  p: ScreenParams = DEFAULT_PARAMS) -> DataFrame:
    t, cut = _setup(spark, root, as_of, p)
    series = sc.recent_bars(t.daily_bars, cut).select("code", "day", "close", "volume")
    means = pt.with_means(pt.number_series(series, ["code"]), ["code"], p)
    return means.select("code", "day", "pos", "mean_close", "mean_volume")


def mean_changes(spark: SparkSession, root: str, as_of: dt.date = AS_OF,
                 p: ScreenParams = DEFAULT_PARAMS) -> DataFrame:
    t, cut = _setup(spark, root, as_of, p)
    series = sc.recent_bars(t.daily_bars, cut).select("code", "day", "close", "volume")
    ch = pt.with_changes(pt.with_means(pt.number_series(series, ["code"]), ["code"], p), ["code"])
    return ch.select("code", "day", "pos", "close_change", "volume_change")


def rising_streaks(spark: SparkSession, root: str, as_of: dt.date = AS_OF,
                   p: ScreenParams = DEFAULT_PARAMS) -> DataFrame:
    t, cut = _setup(spark, root, as_of, p)
    series = sc.recent_bars(t.daily_bars, cut).select("code", "day", "close", "volume")
    s = pt.with_streaks(pt.with_changes(pt.with_means(pt.number_series(series, ["code"]), ["code"], p),
                                        ["code"]), ["code"], p)
    return s.select("code", "day", "pos", "price_rising", "volume_rising")


def spike_start(spark: SparkSession, root: str, as_of: dt.date = AS_OF,
                p: ScreenParams = DEFAULT_PARAMS) -> DataFrame:
    t, cut = _setup(spark, root, as_of, p)
    return sc.market_double_wave(t.daily_bars, cut, p).select("code", "trigger", "start")


def first_wave_peak(spark: SparkSession, root: str, as_of: dt.date = AS_OF,
                    p: ScreenParams = DEFAULT_PARAMS) -> DataFrame:
    t, cut = _setup(spark, root, as_of, p)
    return sc.market_double_wave(t.daily_bars, cut, p).select("code", "start", "peak", "peak_pos")


def post_peak_high(spark: SparkSession, root: str, as_of: dt.date = AS_OF,
                   p: ScreenParams = DEFAULT_PARAMS) -> DataFrame:
    t, cut = _setup(spark, root, as_of, p)
    return sc.market_double_wave(t.daily_bars, cut, p).select("code", "peak_pos", "later_high")


def double_wave(spark: SparkSession, root: str, as_of: dt.date = AS_OF,
                p: ScreenParams = DEFAULT_PARAMS) -> DataFrame:
    t, cut = _setup(spark, root, as_of, p)
    return sc.market_double_wave(t.daily_bars, cut, p).select(
        "code", "trigger", "peak", "peak_pos", "later_high", "selected")


def full_screen(spark: SparkSession, root: str, as_of: dt.date = AS_OF,
                p: ScreenParams = DEFAULT_PARAMS, out: str | None = None,
                store: str | None = None) -> DataFrame:
    """The whole screen. The selected codes are written as the run's result and
    read back, so the returned rows are the stored result.

    With ``out``, the result goes to its partition folder ``as_of=<date>``, so
    ``out`` reads as a table of screens partitioned by date; a date already
    stored there is refused rather than replaced. With ``store``, the bars are those
    that the daily loads left in that folder."""
    t, cut = _setup(spark, root, as_of, p)
    bars = LoadStore(spark, store, root).bars() if store else t.daily_bars
    result = sc.full_screen(bars, cut, p).select("code", "peak", "later_high")
    folder = out or f"{run_dir(spark, 'full_screen')}/selections"
    path = f"{folder.rstrip('/')}/as_of={as_of.isoformat()}"
    result.hint("rebalance").write.mode("errorifexists").parquet(path)
    return spark.read.schema(result.schema).parquet(path)


def screen_rejections(spark: SparkSession, root: str, as_of: dt.date = AS_OF,
                      p: ScreenParams = DEFAULT_PARAMS) -> DataFrame:
    t, cut = _setup(spark, root, as_of, p)
    return sc.screen_rejections(t.daily_bars, cut, p)


def parameter_sweep(spark: SparkSession, root: str, as_of: dt.date = AS_OF,
                    price_ratios=(Decimal("1.05"), Decimal("1.1"), Decimal("1.2")),
                    amount_ratios=(Decimal("1.5"), Decimal("2"), Decimal("3")),
                    ceilings=(Decimal("1.1"), Decimal("1.2"), Decimal("1.3"))) -> DataFrame:
    p = DEFAULT_PARAMS.with_(cap=None)
    t, cut = _setup(spark, root, as_of, p)
    return sc.parameter_sweep(t.daily_bars, cut, price_ratios, amount_ratios, ceilings, p)


def surge_ratio_quantiles(spark: SparkSession, root: str, as_of: dt.date = AS_OF,
                          qs=(0.5, 0.9, 0.99)) -> DataFrame:
    t, cut = _setup(spark, root, as_of, DEFAULT_PARAMS)
    return sc.ratio_quantiles(t.daily_bars, cut, qs)
