"""Walk-forward choice of the screen's thresholds.

All settings are judged together: the pattern of a code on a date doesn't depend on the
thresholds, so it is worked out once, for codes that pass the loosest ones. Returns are
added up by setting and by the first month that may learn from them, and running totals
of these few rows give every month's training results.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.operators import backtest as bt
from candlewick.operators.bars import dedupe_bars
from candlewick.operators.pattern import double_wave, selected_expr
from candlewick.operators.screen import surge_pass
from candlewick.params import DEFAULT_PARAMS, ScreenParams

SETTING = ["price_ratio", "amount_ratio", "ceiling"]


def selections_by_setting(bars: DataFrame, calendar: DataFrame, first: dt.date, last: dt.date,
                          settings: list[tuple[Decimal, Decimal, Decimal]],
                          p: ScreenParams = DEFAULT_PARAMS) -> DataFrame:
    """(price_ratio, amount_ratio, ceiling, as_of, code) of every screen date's selections, without a cap."""
    loosest = p.with_(price_ratio=min(s[0] for s in settings), amount_ratio=min(s[1] for s in settings), cap=None)
    sums, b = bt.backtest_sums(bars, calendar, first, last, loosest)
    candidates = bt.surge_candidates_by_date(sums, bars, loosest)
    waves = double_wave(bt.candidate_series(candidates, b, loosest), ["as_of", "code"], loosest)
    judged = waves.select("as_of", "code", "peak", "later_high").join(sums, ["as_of", "code"])
    chosen = [F.when(surge_pass(p, price, amount) & selected_expr(p, ceiling), F.struct(*[
        F.lit(value).cast("decimal(4,2)").alias(name) for name, value in zip(SETTING, (price, amount, ceiling))]))
        for price, amount, ceiling in settings]
    return (judged.select("as_of", "code", F.explode(F.array_compact(F.array(*chosen))).alias("s"))
            .select("s.*", "as_of", "code"))


def walk_forward(selections: DataFrame, bars: DataFrame, first: dt.date, last: dt.date, horizon: int = 5) -> DataFrame:
    """For each month after that of ``first``, the setting that did best before it, and how it did in it.

    A selection counts for training once its ``horizon``-th later bar is dated before the
    month. The greatest mean return wins, then the smallest thresholds. A month without
    any training selection has no row.
    """
    by_code = Window.partitionBy("code").orderBy("day")
    ahead = (dedupe_bars(bars.where(F.col("day") >= F.lit(first))).select(
        "code", F.col("day").alias("as_of"), F.lead("day", horizon).over(by_code).alias("known_on"),
        (F.try_divide(F.lead("close", horizon).over(by_code).cast("double"), F.col("close").cast("double")) - 1)
        .alias("forward_return")))
    returns = selections.join(ahead, ["as_of", "code"], "left")
    sums = [F.count("*").alias("n"), F.count("forward_return").alias("known"), F.sum("forward_return").alias("total")]
    tested = returns.groupBy(*SETTING, F.trunc("as_of", "month").alias("month")).agg(*sums)
    learned = (returns.where(F.col("forward_return").isNotNull())
               .groupBy(*SETTING, F.add_months(F.trunc("known_on", "month"), 1).alias("from_month")).agg(*sums))
    months = bars.sparkSession.range(1).select(F.explode(F.sequence(
        F.add_months(F.trunc(F.lit(first), "month"), 1), F.trunc(F.lit(last), "month"), F.expr("interval 1 month"))).alias("month"))
    training = (learned.join(F.broadcast(months), F.col("from_month") <= F.col("month")).groupBy("month", *SETTING)
                .agg(F.sum("known").alias("train_selections"), F.sum("total").alias("total")))
    best = (training.withColumn("train_return", F.col("total") / F.col("train_selections")).groupBy("month")
            .agg(F.min(F.struct(-F.round("train_return", 9), *SETTING, "train_selections", "train_return")).alias("best"))
            .select("month", *[f"best.{c}" for c in (*SETTING, "train_selections", "train_return")]))
    return best.join(tested, ["month", *SETTING], "left").select(
        "month", *SETTING, "train_selections", "train_return", F.coalesce("n", F.lit(0)).cast("bigint").alias("test_selections"),
        F.try_divide("total", "known").alias("test_return"))

