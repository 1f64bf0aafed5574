"""Loads that share one store, worked out by hand on made-up rows (codes, names and prices are invented)."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from candlewick.plans import load, screening
from candlewick.sources.loadstore import LoadStore
from candlewick.sources.tables import SCHEMAS

D = dt.date
DAY, NEXT = D(2024, 1, 3), D(2024, 1, 4)


def quote(code, day, close, landed):
    return (f"zh{day:%Y%m%d}.csv", landed, "0", code, f"{day:%Y%m%d}", "9", "12", "8", close, "9", "0", "1", "100", "900")


def bar(day, code, close):
    c = Decimal(close)
    return (day, code, c, c, Decimal(1), Decimal(1), c, c, Decimal(0), day)


@pytest.fixture
def tables(spark):
    def build(quotes, bars=(), **others):
        root = tempfile.mkdtemp(prefix="candlewick-lasting-")
        rows = {"raw_quotes": quotes, "daily_bars": list(bars), "trading_days": [(D(2024, 1, 2),), (DAY,), (NEXT,)],
                "calendar_feed": [], "stock_factors": [(D(2023, 1, 2), "000001", Decimal(2))], "dividend_notices": [],
                "factor_history": [], "security_master": [("000001", "甲公司")], "code_listings": [], **others}
        for name, content in rows.items():
            spark.createDataFrame(content, SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")
        return root

    return build


def closes(df):
    return sorted((r["day"], r["code"], r["close"]) for r in df.collect())


def test_a_wholly_rejected_day_replaces_its_stored_bars(spark, tables):
    root = tables([quote("000001.SZ", DAY, None, dt.datetime(2024, 1, 3, 16))], [bar(DAY, "000001", "7"), bar(NEXT, "000001", "8")])
    store = LoadStore(spark, tempfile.mkdtemp(), root)
    assert load.run_daily_load(spark, root, store, DAY).count() == 0
    assert closes(store.bars()) == [(NEXT, "000001", Decimal("8.0000"))]
    assert load.daily_load_backfill(spark, root, DAY, DAY).count() == 0


def test_a_correction_removes_the_old_reject(spark, tables):
    path = tempfile.mkdtemp()
    early = quote("000001.SZ", DAY, None, dt.datetime(2024, 1, 3, 16))
    late = quote("000001.SZ", DAY, "10", dt.datetime(2025, 1, 3, 16))  # a year later
    reasons = "day date, ts_code string, trade_date string, landed_at timestamp_ntz, reason string"
    for quotes, rejects, expected in (([early], 1, []), ([early, late], 0, [(DAY, "000001", Decimal("20.0000"))])):
        root = tables(quotes)
        store = LoadStore(spark, path, root)
        load.run_daily_load(spark, root, store, DAY)
        assert store.read_days("rejects", reasons).count() == rejects
        assert closes(store.bars()) == expected


def test_loads_into_one_store_add_up(spark, tables):
    root = tables([quote("000001.SZ", DAY, "10", dt.datetime(2024, 1, 3, 16)),
                   quote("000001.SZ", NEXT, "11", dt.datetime(2024, 1, 4, 16))], [bar(D(2024, 1, 2), "000001", "7")])
    path = tempfile.mkdtemp()
    for day in (DAY, NEXT, NEXT):
        load.daily_load(spark, root, day, store=path)
    assert closes(LoadStore(spark, path, root).bars()) == [
        (D(2024, 1, 2), "000001", Decimal("7.0000")), (DAY, "000001", Decimal("20.0000")), (NEXT, "000001", Decimal("22.0000"))]


@pytest.mark.parametrize("single_days", [False, True])
def test_a_day_that_lands_late_gets_the_factor_of_its_own_time(spark, tables, single_days):
    early, late = (quote("000001.SZ", DAY, "10", dt.datetime(2024, 1, 9)), quote("000001.SZ", NEXT, "11", dt.datetime(2024, 1, 4)))
    feeds = {"dividend_notices": [("000001", "甲公司", NEXT, DAY, "10派1元", "2023年报", "SZ", NEXT)],
             "factor_history": [("sz000001", dt.datetime(2024, 1, 4), "5")]}
    path = tempfile.mkdtemp()
    for quotes in ([late], [early, late]):
        root = tables(quotes, **feeds)
        if single_days:
            load.daily_load(spark, root, DAY if len(quotes) > 1 else NEXT, store=path)
        else:
            load.daily_load_backfill(spark, root, DAY, NEXT, store=path)
    store = LoadStore(spark, path, root)
    assert closes(store.bars()) == [(DAY, "000001", Decimal("20.0000")), (NEXT, "000001", Decimal("55.0000"))]
    assert [r["factor"] for r in store.factors().collect()] == [5]


def test_screening_in_several_runs_gives_the_same_rows(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    first, middle, last = D(2024, 12, 23), D(2025, 2, 28), D(2025, 4, 30)
    path = tempfile.mkdtemp()
    parts = load.load_and_screen(spark, root, first, middle, path).collect()
    parts += load.load_and_screen(spark, root, middle + dt.timedelta(1), last, path).collect()
    whole = load.load_and_screen(spark, root, first, last)
    assert sorted(parts) == sorted(whole.collect())
    as_of = max((r["as_of"] for r in parts), default=last)
    screened = screening.full_screen(spark, root, as_of, store=path).select("code", "peak", "later_high").collect()
    assert sorted(map(tuple, screened)) == sorted((r["code"], r["peak"], r["later_high"]) for r in parts if r["as_of"] == as_of)
