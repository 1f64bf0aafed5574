"""Jobs for the review of surging codes: precedents of their charts, and what following the screen earned."""

from __future__ import annotations

import datetime as dt
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import backtest as bt
from candlewick.operators import groups, portfolio
from candlewick.operators import screen as sc
from candlewick.operators import shapes
from candlewick.params import DEFAULT_PARAMS, ScreenParams
from candlewick.plans.backtest import FIRST, LAST
from candlewick.session import run_dir
from candlewick.sources.tables import Tables


def surging_codes(t: Tables, cut: sc.Cutoffs, p: ScreenParams = DEFAULT_PARAMS) -> DataFrame:
    """All codes that pass the surge test, without a cap."""
    everyone = p.with_(cap=None)
    return sc.surge_candidates(sc.period_sums(t.daily_bars, cut, everyone), everyone).select("code")


def similar_shapes(spark: SparkSession, root: str, as_of: dt.date = LAST,
                   p: ScreenParams = DEFAULT_PARAMS) -> DataFrame:
    """For each surging code, the ten stretches of other codes that looked most alike, and what followed them."""
    t = Tables(spark, root)
    path = f"{run_dir(spark, 'similar_shapes')}/codes"
    codes = surging_codes(t, sc.resolve_cutoffs(t.trading_days, as_of, p), p)
    codes.write.parquet(path)
    return shapes.similar_stretches(t.daily_bars.where(F.col("day") <= F.lit(as_of)),
                                    spark.read.schema(codes.schema).parquet(path))


def surge_groups(spark: SparkSession, root: str, as_of: dt.date = LAST, p: ScreenParams = DEFAULT_PARAMS) -> DataFrame:
    """Surging codes grouped by prices that move together, so that one market move is reviewed once."""
    t, path, written = Tables(spark, root), run_dir(spark, "surge_groups"), count()
    cut = sc.resolve_cutoffs(t.trading_days, as_of, p)

    def stored(rows: DataFrame) -> DataFrame:
        part = f"{path}/part-{next(written)}"
        rows.write.parquet(part)
        return spark.read.schema(rows.schema).parquet(part)

    codes = stored(surging_codes(t, cut, p))
    returns = stored(groups.daily_returns(sc.candidate_series(t.daily_bars, codes, cut, p)))
    return groups.linked_groups(codes, stored(groups.linked_codes(returns)), stored)


def selection_portfolio(spark: SparkSession, root: str, first: dt.date = FIRST, last: dt.date = LAST,
                        p: ScreenParams = DEFAULT_PARAMS) -> DataFrame:
    """Value of a paper portfolio that buys each evening's selections the next morning and holds them for five bars."""
    t = Tables(spark, root)
    selections = bt.backtest_selections(t.daily_bars, t.trading_days, first, last, p)
    return portfolio.portfolio_value(selections, t.daily_bars, t.trading_days, first, last)
