"""Laws of the jobs: reruns change nothing, round trips are exact, batch forms agree."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F
from candlewick.operators import calendar as cal
from candlewick.operators import factors as fx
from candlewick.operators import quotes as qt
from candlewick.operators import securities as sec
from candlewick.plans import load
from candlewick.plans.factors import refresh_factors
from candlewick.sources import quote_csv
from candlewick.sources.loadstore import LoadStore
from candlewick.sources.tables import Tables
from helpers import data_dir


def same(a, b):
    return sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


@pytest.fixture(scope="module")
def t(spark):
    return Tables(spark, data_dir("sf0.01"))


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="candlewick-test-")


def test_calendar_import_is_idempotent_and_keeps_old_days(t):
    once = cal.merge_calendar(t.trading_days, t.calendar_feed, dt.date(2024, 1, 1))
    twice = cal.merge_calendar(once, t.calendar_feed, dt.date(2024, 1, 1))
    assert same(once, twice)
    assert cal.trading_days(t.trading_days).join(once, "day", "left_anti").count() == 0


def test_factor_refresh_twice_changes_nothing(t):
    args = (t.dividend_notices, t.factor_history, dt.date(2025, 1, 2), dt.date(2025, 12, 31))
    once = refresh_factors(t.stock_factors, *args)
    assert same(once, refresh_factors(once, *args))


def test_security_sync_twice_adds_nothing(t):
    once = sec.sync_securities(t.security_master, t.stock_factors, t.code_listings)
    assert same(once, sec.sync_securities(once, t.stock_factors, t.code_listings))
    kept = once.join(t.security_master, ["code", "name"], "left_semi").count()
    assert kept == t.security_master.count()


def test_rejects_and_staged_keys_partition_all_keys(t):
    keys = t.raw_quotes.select("ts_code", "trade_date").distinct()
    staged = qt.stage(qt.latest_versions(t.raw_quotes))
    ok = staged.where(F.col("reason") == "").select("ts_code", "trade_date")
    bad = qt.rejected_quotes(t.raw_quotes).select("ts_code", "trade_date")
    assert ok.join(bad, ["ts_code", "trade_date"]).count() == 0
    assert same(ok.unionByName(bad), keys)


def test_csv_round_trip_is_exact(spark, t, scratch):
    rows = quote_csv.export_rows(t.raw_quotes, t.trading_days, dt.date(2025, 1, 1), dt.date(2025, 3, 31))
    quote_csv.write_quote_files(rows, f"{scratch}/q")
    quote_csv.write_quote_files(rows, f"{scratch}/q")  # rerun replaces, never duplicates
    assert same(quote_csv.scan_quote_files(spark, f"{scratch}/q"), rows)


def test_daily_load_rerun_changes_nothing(spark, scratch):
    root = data_dir("sf0.001")
    store = LoadStore(spark, scratch, root)
    day = dt.date(2025, 6, 16)
    first = sorted(map(tuple, load.run_daily_load(spark, root, store, day).collect()))
    factors = sorted(map(tuple, store.factors().collect()))
    again = sorted(map(tuple, load.run_daily_load(spark, root, store, day).collect()))
    assert first == again and first
    assert sorted(map(tuple, store.factors().collect())) == factors
    audit = store.read_days("audit", load.AUDIT_SCHEMA).collect()
    assert len(audit) == 1 and audit[0]["loaded"] + audit[0]["rejected"] <= audit[0]["received"]


def test_non_trading_day_is_skipped_with_audit(spark, scratch):
    root = data_dir("sf0.001")
    store = LoadStore(spark, scratch, root)
    out = load.run_daily_load(spark, root, store, dt.date(2025, 6, 15))
    assert out.count() == 0
    audit = store.read_days("audit", load.AUDIT_SCHEMA).collect()
    assert [r["is_trading_day"] for r in audit] == [False]


def test_backfill_resumes_without_losing_or_doubling(spark, scratch):
    root = data_dir("sf0.001")
    start, end = dt.date(2024, 12, 23), dt.date(2025, 3, 31)
    whole = load.run_backfill(spark, root, LoadStore(spark, f"{scratch}/a", root), start, end, 16)
    resumed_store = LoadStore(spark, f"{scratch}/b", root)
    load.run_backfill(spark, root, resumed_store, start, dt.date(2025, 1, 31), 16)
    resumed = load.run_backfill(spark, root, resumed_store, start, end, 16)
    assert same(whole, resumed)
    days = resumed_store.read_days("progress", load.PROGRESS_SCHEMA)
    assert days.count() == days.select("day").distinct().count()


def test_validity_ranges_do_not_overlap(t):
    r = fx.validity_ranges(t.factor_history)
    bad = r.where(F.col("valid_to").isNotNull() & (F.col("valid_to") <= F.col("valid_from")))
    assert bad.count() == 0
    assert r.groupBy("symbol").agg(F.sum(F.col("valid_to").isNull().cast("int")).alias("n")) \
        .where("n != 1").count() == 0
