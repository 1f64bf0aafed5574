"""Hand-worked rows of the period candles, limit moves and dividend plan check."""

import datetime as dt
from decimal import Decimal as D

from candlewick.operators import bars, factors, quotes
from candlewick.sources.tables import SCHEMAS

DAY = dt.date


def rows(spark, table, *values):
    """Rows of a table from dicts; columns not given are null."""
    schema = SCHEMAS[table]
    return spark.createDataFrame([tuple(v.get(n) for n in schema.names) for v in values], schema)


def quote(ts_code, day, close, pre_close):
    return {"ts_code": ts_code, "trade_date": day, "landed_at": dt.datetime(2025, 1, 9), "open": close, "high": close,
            "low": close, "close": close, "pre_close": pre_close, "rate": "0", "volume": "1", "amount": "1"}


def test_a_week_across_two_years_is_one_week(spark):
    bar = [{"code": "000001", "day": d, "open": D(o), "close": D(c), "high": D(9), "low": D(1), "volume": D(v), "amount": D(v)}
           for d, o, c, v in ((DAY(2024, 12, 31), 2, 3, 10), (DAY(2025, 1, 2), 4, 5, 7))]
    found = {(r["period"], r["period_start"]): (r["open"], r["close"], r["volume"], r["bars"])
             for r in bars.period_candles(rows(spark, "daily_bars", *bar, bar[0])).collect()}
    assert found == {("week", DAY(2024, 12, 30)): (2, 5, 17, 2),
                     ("month", DAY(2024, 12, 1)): (2, 3, 10, 1), ("month", DAY(2025, 1, 1)): (4, 5, 7, 1)}


def test_limits_round_half_up_and_follow_the_status_of_the_day(spark):
    status = rows(spark, "listing_status",
                  {"code": "000001", "valid_from": DAY(2024, 1, 1), "board": "MAIN", "risk_warning": False},
                  {"code": "000001", "valid_from": DAY(2025, 1, 7), "board": "MAIN", "risk_warning": True},
                  {"code": "300001", "valid_from": DAY(2025, 1, 7), "board": "GROWTH", "risk_warning": True})
    raw = rows(spark, "raw_quotes",
               quote("000001.SZ", "20250106", "11.06", "10.05"),   # 11.055 rounds to 11.06
               quote("000001.SZ", "20250107", "10.50", "10.00"),   # risk warning from this day on: 5 %
               quote("000001.SZ", "20250108", "9.00", "10.00"),    # past the limit of 9.50
               quote("000001.SZ", "20250109", "10.49", "10.00"),   # just short of it
               quote("000001.SZ", "20250110", "10.49", None),
               quote("300001.SZ", "20250106", "12.00", "10.00"),   # not listed yet
               quote("300001.SZ", "20250107", "12.00", "10.00"))
    found = {(r["code"], r["day"].day, r["side"], r["limit_price"], r["beyond"])
             for r in quotes.limit_moves(raw, status).collect()}
    assert found == {("000001", 6, "up", D("11.06"), False), ("000001", 7, "up", D("10.50"), False),
                     ("000001", 8, "down", D("9.50"), True), ("300001", 7, "up", D("12.00"), False)}


def test_plan_ratio_uses_the_last_close_before_the_ex_date(spark):
    notice = {"code": "000001", "ex_date": DAY(2025, 1, 8), "exchange": "sz", "plan": "10送2股派5元"}
    notices = rows(spark, "dividend_notices", notice, notice, {**notice, "plan": "不分配"}, {**notice, "exchange": None})
    raw = rows(spark, "raw_quotes", quote("000001.SZ", "20250106", "10.5", "10"), quote("000001.SZ", "20250108", "8", "10"))
    history = rows(spark, "factor_history",
                   {"symbol": "sz000001", "date": dt.datetime(2020, 1, 1), "hfq_factor": "2"},
                   {"symbol": "sz000001", "date": dt.datetime(2025, 1, 8), "hfq_factor": "2.52"})
    found = {(r["exchange"], r["plan"]): (r["implied_ratio"] and round(r["implied_ratio"], 9), r["factor_step"], r["agrees"])
             for r in factors.plan_check(notices, quotes.staged_quotes(raw, keep_keys=True), history).collect()}
    assert found == {("sz", "10送2股派5元"): (1.26, 1.26, True), ("sz", "不分配"): (None, 1.26, None),
                     (None, "10送2股派5元"): (None, None, None)}
