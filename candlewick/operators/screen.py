"""The market screen: lookback periods, surge screen, candidates and full screen.

Plan of a screen as of one date (cutoffs are collected first as literals):

1. Scan the bars of the baseline period plus the anchor day (both filters reach
   the Parquet scan), drop repeated rows with a map-side-combined aggregate on
   ``(code, day)`` and aggregate per code. Both periods come out of one
   conditional aggregate, so the bars are read and shuffled once for them.
2. Candidates pass both ratios, compared exactly by cross-multiplying decimal
   sums with counts, and have an anchor-day bar. The cap keeps the smallest
   codes with a top-k, so at most ``cap`` rows survive; that proven bound is what
   allows broadcasting them.
3. Only the candidates' recent bars (a broadcast semi join at the scan side)
   are shuffled on ``code`` for the pattern windows.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.operators.bars import dedupe_bars
from candlewick.operators.calendar import lookback_cutoffs
from candlewick.operators.pattern import double_wave, pattern_rows, selected_expr
from candlewick.params import DEFAULT_PARAMS, ScreenParams


@dataclass(frozen=True)
class Cutoffs:
    as_of: dt.date
    recent: dt.date
    baseline: dt.date


def resolve_cutoffs(calendar: DataFrame, as_of: dt.date, p: ScreenParams = DEFAULT_PARAMS) -> Cutoffs:
    c = lookback_cutoffs(calendar, as_of, [p.recent_days, p.baseline_days])
    return Cutoffs(as_of, c[p.recent_days], c[p.baseline_days])


def recent_bars(bars: DataFrame, cut: Cutoffs) -> DataFrame:
    """Bars of the recent period, repeats removed."""
    rows = bars.where((F.col("day") > F.lit(cut.recent)) & (F.col("day") <= F.lit(cut.as_of)))
    return dedupe_bars(rows)


def recent_series(bars: DataFrame, cut: Cutoffs) -> DataFrame:
    """Each code's recent bars numbered from 0 in day order."""
    w = Window.partitionBy("code").orderBy("day")
    return (recent_bars(bars, cut)
            .select("code", "day", (F.row_number().over(w) - 1).cast("int").alias("pos"),
                    "close", "volume", "amount"))


def _means(prefix: str) -> list[Column]:
    return [(F.col(f"{prefix}_close_sum").cast("double") / F.col(f"{prefix}_rows"))
            .alias(f"{prefix}_close_mean"),
            (F.col(f"{prefix}_amount_sum").cast("double") / F.col(f"{prefix}_rows"))
            .alias(f"{prefix}_amount_mean")]


def period_sums(bars: DataFrame, cut: Cutoffs, p: ScreenParams = DEFAULT_PARAMS) -> DataFrame:
    """Per code: close and amount sums and row counts of both periods, and the anchor flag."""
    in_baseline = (F.col("day") > F.lit(cut.baseline)) & (F.col("day") <= F.lit(cut.as_of))
    on_anchor = F.col("day") == F.lit(p.anchor_day)
    rows = dedupe_bars(bars.where(in_baseline | on_anchor))
    in_recent = (F.col("day") > F.lit(cut.recent)) & (F.col("day") <= F.lit(cut.as_of))
    return rows.groupBy("code").agg(
        F.sum(F.when(in_recent, F.col("close"))).alias("recent_close_sum"),
        F.sum(F.when(in_recent, F.col("amount"))).alias("recent_amount_sum"),
        F.count(F.when(in_recent, F.lit(1))).alias("recent_rows"),
        F.sum(F.when(in_baseline, F.col("close"))).alias("baseline_close_sum"),
        F.sum(F.when(in_baseline, F.col("amount"))).alias("baseline_amount_sum"),
        F.count(F.when(in_baseline, F.lit(1))).alias("baseline_rows"),
        F.max(on_anchor).alias("on_anchor"))


def period_averages(sums: DataFrame) -> DataFrame:
    """Means of both periods for codes with at least one recent bar."""
    return (sums.where(F.col("recent_rows") > 0)
            .select("code", *[_means("recent")[0], _means("baseline")[0],
                              _means("recent")[1], _means("baseline")[1]],
                    "recent_rows", "baseline_rows"))


def surge_pass(p: ScreenParams = DEFAULT_PARAMS, price_ratio=None, amount_ratio=None) -> Column:
    """recent mean > ratio x baseline mean for close and amount, exact on decimals."""
    pr = p.price_ratio if price_ratio is None else price_ratio
    ar = p.amount_ratio if amount_ratio is None else amount_ratio
    rn, bn = F.col("recent_rows"), F.col("baseline_rows")
    price = F.col("recent_close_sum") * bn > F.lit(pr) * F.col("baseline_close_sum") * rn
    amount = F.col("recent_amount_sum") * bn > F.lit(ar) * F.col("baseline_amount_sum") * rn
    return (rn > 0) & (bn > 0) & price & amount


def surge_candidates(sums: DataFrame, p: ScreenParams = DEFAULT_PARAMS) -> DataFrame:
    """Codes passing the surge test with an anchor-day bar, the ``cap`` smallest codes."""
    passing = sums.where(surge_pass(p) & F.col("on_anchor"))
    out = passing.select("code", *_means("recent")[:1], *_means("baseline")[:1])
    if p.cap is not None:
        out = out.orderBy("code").limit(p.cap)
    return out


def candidate_series(bars: DataFrame, candidates: DataFrame, cut: Cutoffs,
                     p: ScreenParams = DEFAULT_PARAMS) -> DataFrame:
    """Recent bars of the candidates only."""
    codes = candidates.select("code")
    rows = bars.where((F.col("day") > F.lit(cut.recent)) & (F.col("day") <= F.lit(cut.as_of)))
    return dedupe_bars(rows.join(codes, "code", "left_semi")).select("code", "day", "close", "volume")


def full_screen(bars: DataFrame, cut: Cutoffs, p: ScreenParams = DEFAULT_PARAMS) -> DataFrame:
    """Candidates that pass the double-wave test: code, peak, later_high."""
    candidates = surge_candidates(period_sums(bars, cut, p), p)
    waves = double_wave(candidate_series(bars, candidates, cut, p), ["code"], p)
    return waves.where(F.col("selected")).select("code", "peak", "later_high")


def screen_rejections(bars: DataFrame, cut: Cutoffs, p: ScreenParams = DEFAULT_PARAMS) -> DataFrame:
    """How far each candidate got through the pattern stage."""
    candidates = surge_candidates(period_sums(bars, cut, p), p)
    waves = double_wave(candidate_series(bars, candidates, cut, p), ["code"], p)
    joined = candidates.select("code").join(waves, "code", "left")
    stage = (F.when(F.col("trigger").isNull(), "no_trigger")
             .when(F.col("later_high") <= F.col("peak"), "no_second_high")
             .when(F.col("later_high") >= F.lit(p.ceiling) * F.col("peak"), "over_ceiling")
             .otherwise("selected"))
    return joined.select("code", stage.alias("stage"), "peak", "later_high")


def market_double_wave(bars: DataFrame, cut: Cutoffs, p: ScreenParams = DEFAULT_PARAMS) -> DataFrame:
    series = recent_bars(bars, cut).select("code", "day", "close", "volume")
    return double_wave(series, ["code"], p)


def parameter_sweep(bars: DataFrame, cut: Cutoffs, price_ratios, amount_ratios, ceilings,
                    p: ScreenParams = DEFAULT_PARAMS) -> DataFrame:
    """Selected-code counts for every combination of the threshold grid (no cap).

    The pattern does not depend on the ratios, so it runs once per code; every
    combination becomes one conditional count of a single aggregate, which is
    then unpivoted into one row per combination.
    """
    sums = period_sums(bars, cut, p).where(F.col("on_anchor"))
    waves = market_double_wave(bars, cut, p)
    per_code = sums.join(waves, "code")
    combos = [(pr, ar, c) for pr in price_ratios for ar in amount_ratios for c in ceilings]
    counts = per_code.agg(*[
        F.count(F.when(surge_pass(p, pr, ar) & selected_expr(p, c), F.lit(1))).alias(f"n{i}")
        for i, (pr, ar, c) in enumerate(combos)])
    stacked = ", ".join(f"cast({pr} as decimal(4,2)), cast({ar} as decimal(4,2)), "
                        f"cast({c} as decimal(4,2)), n{i}"
                        for i, (pr, ar, c) in enumerate(combos))
    return counts.selectExpr(
        f"stack({len(combos)}, {stacked}) as (price_ratio, amount_ratio, ceiling, selected)")


def ratio_quantiles(bars: DataFrame, cut: Cutoffs, qs, accuracy: int = 10000,
                    p: ScreenParams = DEFAULT_PARAMS) -> DataFrame:
    """Approximate quantiles of recent-to-baseline mean ratios across the market."""
    avgs = period_averages(period_sums(bars, cut, p))
    ratios = (avgs.where((F.col("baseline_close_mean") != 0) & (F.col("baseline_amount_mean") != 0))
              .select((F.col("recent_close_mean") / F.col("baseline_close_mean")).alias("pr"),
                      (F.col("recent_amount_mean") / F.col("baseline_amount_mean")).alias("ar")))
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    agg = ratios.agg(F.percentile_approx("pr", qarr, accuracy).alias("pr"),
                     F.percentile_approx("ar", qarr, accuracy).alias("ar"))
    return agg.select(F.explode(F.arrays_zip(qarr.alias("q"), F.col("pr"), F.col("ar"))).alias("z")) \
        .select(F.col("z.q").alias("q"), F.col("z.pr").alias("price_ratio"),
                F.col("z.ar").alias("amount_ratio"))
