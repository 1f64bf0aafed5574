"""Factor jobs: notices, latest factors, refresh, rebuild and checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from candlewick.operators import factors as fx
from candlewick.operators import quotes as qt
from candlewick.session import run_dir
from candlewick.sources.store import read_snapshot, write_snapshot
from candlewick.sources.tables import SCHEMAS, Tables

START = dt.date(2025, 1, 2)
END = dt.date(2025, 12, 31)


def eligible_notices(spark: SparkSession, root: str, start: dt.date = START,
                     end: dt.date = END) -> DataFrame:
    return fx.eligible_notices(Tables(spark, root).dividend_notices, start, end)


def latest_factor(spark: SparkSession, root: str, start: dt.date = START,
                  as_of: dt.date = END) -> DataFrame:
    t = Tables(spark, root)
    return fx.latest_factor(t.dividend_notices, t.factor_history, start, as_of)


def refresh_factors(stored: DataFrame, notices: DataFrame, history: DataFrame,
                    start: dt.date, as_of: dt.date) -> DataFrame:
    """Stored factors with the codes noticed in ``[start, as_of]`` refreshed."""
    return fx.upsert_factors(stored, fx.latest_factor(notices, history, start, as_of))


def factor_upsert(spark: SparkSession, root: str, start: dt.date = START,
                  as_of: dt.date = END) -> DataFrame:
    """Refresh the stored factors and write them as a new snapshot."""
    t = Tables(spark, root)
    fresh = refresh_factors(t.stock_factors, t.dividend_notices, t.factor_history, start, as_of)
    path = write_snapshot(fresh, run_dir(spark, "factor_upsert"), "stock_factors")
    return read_snapshot(spark, path, SCHEMAS["stock_factors"])


def factor_rebuild(spark: SparkSession, root: str, as_of: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Rebuild every code's factor from the history and store it as a new snapshot."""
    t = Tables(spark, root)
    rebuilt = fx.rebuild_factors(t.factor_history, as_of)
    path = write_snapshot(rebuilt, run_dir(spark, "factor_rebuild"), "stock_factors")
    return read_snapshot(spark, path, SCHEMAS["stock_factors"]).select("code", "day", "factor")


def factor_validity_ranges(spark: SparkSession, root: str) -> DataFrame:
    return fx.validity_ranges(Tables(spark, root).factor_history)


def stale_factor_codes(spark: SparkSession, root: str,
                       as_of: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    t = Tables(spark, root)
    return fx.stale_factor_codes(t.stock_factors, t.factor_history, as_of)


def factor_steps(spark: SparkSession, root: str) -> DataFrame:
    """Each change of a symbol's back-adjustment factor with its ratio, and whether
    a dividend notice of the code has that ex-date; unnoticed steps are factor
    changes the notice-driven refresh misses."""
    t = Tables(spark, root)
    return fx.factor_steps(t.factor_history, t.dividend_notices)


def skipped_notices(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return fx.skipped_notices(t.dividend_notices, t.factor_history)


def notice_factor_lag(spark: SparkSession, root: str, start: dt.date = START,
                      end: dt.date = END) -> DataFrame:
    """How many trading days after each eligible notice's ex-date the factor
    history first carries a row for it (null while none has arrived)."""
    t = Tables(spark, root)
    return fx.notice_factor_lag(t.dividend_notices, t.factor_history, t.trading_days, start, end)


def dividend_plan_check(spark: SparkSession, root: str) -> DataFrame:
    """Whether the factor history's step on each ex-date agrees with the announced plan."""
    t = Tables(spark, root)
    return fx.plan_check(t.dividend_notices, qt.staged_quotes(t.raw_quotes, keep_keys=True), t.factor_history)
