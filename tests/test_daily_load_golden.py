"""A worked daily load on a handful of made-up rows (codes, names and prices are invented)."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from candlewick.plans import load
from candlewick.sources.loadstore import LoadStore
from candlewick.sources.tables import SCHEMAS

DAY = dt.date(2024, 1, 3)
LANDED = dt.datetime(2024, 1, 3, 15, 40)

# made-up quote file rows: index, ts_code, trade_date, open, high, low, close, pre_close,
# change, rate, volume, amount (thousands)
QUOTES = [
    ("0", "000001.SZ", "20240103", "10.00", "10.60", "9.90", "10.50", "10.00", "0.50", "5.0", "1200.50", "1260.525"),
    ("1", "600000.SH", "20240103", "8.00", "8.20", "7.90", "8.10", "8.00", "0.10", "1.25", "500", "405"),
    ("2", "300001.SZ", "20240103", "20.00", "21.00", "19.50", "20.40", "20.00", "0.40", "2.0", "100", "204"),
    ("3", "830001.BJ", "20240103", "5.00", "5.10", "4.90", "5.00", "5.00", "0.00", "0.0", "10", "5"),
    ("4", "600001.SH", "20240103", "6.00", "6.10", "5.90", None, "6.00", "0.00", "0.0", "10", "6"),
]


@pytest.fixture(scope="module")
def tables(spark):
    root = tempfile.mkdtemp(prefix="candlewick-golden-")

    def put(name, rows):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")

    put("raw_quotes", [("zh20240103.csv", LANDED, *q) for q in QUOTES])
    put("trading_days", [(dt.date(2024, 1, 2),), (DAY,), (dt.date(2024, 1, 4),)])
    put("calendar_feed", [(dt.date(2024, 1, 2),), (DAY,), (dt.date(2024, 1, 4),)])
    put("stock_factors", [(dt.date(2023, 6, 14), "000001", Decimal("2.0")),
                          (dt.date(2023, 7, 21), "600000", Decimal("1.5"))])
    put("dividend_notices", [(c, "n", DAY, dt.date(2024, 1, 2), "p", "r", e, DAY)
                             for c, e in (("000001", "SZ"), ("300001", "SZ"), ("830001", "BJ"))])
    put("factor_history", [("sz000001", dt.datetime(2023, 6, 14), "2.0"),
                           ("sz000001", dt.datetime(2024, 1, 3), "2.5"),
                           ("sz300001", dt.datetime(2024, 1, 3), "1.25")])
    put("security_master", [("000001", "甲公司"), ("600000", "乙公司")])
    put("code_listings", [("000001", "甲集团"), ("600000", "乙公司"), ("300001", "丙公司")])
    put("daily_bars", [])
    return root


EXPECTED = {
    "000001": ("25", "26.5", "24.75", "26.25", "1200.50", "1260525"),
    "600000": ("12", "12.3", "11.85", "12.15", "500", "405000"),
    "300001": ("25", "26.25", "24.375", "25.5", "100", "204000"),
}


def test_golden_daily_load(spark, tables):
    store = LoadStore(spark, tempfile.mkdtemp(prefix="candlewick-store-"), tables)
    bars = {r["code"]: r for r in load.run_daily_load(spark, tables, store, DAY).collect()}
    assert set(bars) == set(EXPECTED)
    for code, (o, h, lo, c, v, a) in EXPECTED.items():
        r = bars[code]
        assert (r["open"], r["high"], r["low"], r["close"]) == tuple(Decimal(x) for x in (o, h, lo, c))
        assert (r["volume"], r["amount"]) == (Decimal(v), Decimal(a))
    factors = {r["code"]: r["factor"] for r in store.factors().collect()}
    assert factors == {"000001": Decimal("2.5"), "600000": Decimal("1.5"), "300001": Decimal("1.25")}
    names = {r["code"]: r["name"] for r in store.names().collect()}
    assert names == {"000001": "甲公司", "600000": "乙公司", "300001": "丙公司"}
    audit = store.read_days("audit", load.AUDIT_SCHEMA).collect()
    assert [(a["received"], a["rejected"], a["loaded"]) for a in audit] == [(5, 1, 3)]
    rejects = store.read_days("rejects", "day date, ts_code string, trade_date string, "
                                         "landed_at timestamp_ntz, reason string").collect()
    assert [(r["ts_code"], r["reason"]) for r in rejects] == [("600001.SH", "close")]

    again = {r["code"]: tuple(r) for r in load.run_daily_load(spark, tables, store, DAY).collect()}
    assert again == {k: tuple(v) for k, v in bars.items()}
    assert {r["code"]: r["factor"] for r in store.factors().collect()} == factors
    assert len(store.read_days("audit", load.AUDIT_SCHEMA).collect()) == 1
