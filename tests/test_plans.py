"""Plan shape: filters reach the scan, no Python in the screen, bounded broadcasts only."""

import datetime as dt
import re

import pytest

from candlewick.operators import screen as sc
from candlewick.sources.tables import Tables
from helpers import data_dir


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def screen_plan(spark):
    t = Tables(spark, data_dir("sf0.001"))
    cut = sc.resolve_cutoffs(t.trading_days, dt.date(2024, 12, 31))
    return plan_text(sc.full_screen(t.daily_bars, cut))


def test_day_filters_reach_the_scan(screen_plan):
    pushed = re.findall(r"PushedFilters: \[[^\]]*\]", screen_plan)
    assert any("GreaterThan(day" in f and "LessThanOrEqual(day" in f for f in pushed)


def test_screen_runs_without_python(screen_plan):
    assert "BatchEvalPython" not in screen_plan and "ArrowEvalPython" not in screen_plan


def test_only_the_capped_candidates_are_broadcast(screen_plan):
    assert screen_plan.count("BroadcastExchange") == 1
    assert "TakeOrderedAndProject" in screen_plan


def test_windows_are_partitioned(spark):
    t = Tables(spark, data_dir("sf0.001"))
    cut = sc.resolve_cutoffs(t.trading_days, dt.date(2024, 12, 31))
    text = plan_text(sc.market_double_wave(t.daily_bars, cut))
    assert "SinglePartition" not in text


def test_scan_reads_only_needed_columns(spark):
    t = Tables(spark, data_dir("sf0.001"))
    cut = sc.resolve_cutoffs(t.trading_days, dt.date(2024, 12, 31))
    schemas = re.findall(r"ReadSchema: struct<[^>]*>", plan_text(sc.period_sums(t.daily_bars, cut)))
    assert schemas == ["ReadSchema: struct<day:date,code:string,close:decimal(18,4),amount:decimal(22,2)>"]
