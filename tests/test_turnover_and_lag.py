"""Selection turnover and notice-to-factor lag on small built inputs with odd rows."""

import datetime as dt
from candlewick.operators import factors as fx

D = dt.date


def calendar(spark, days):
    # repeated days, as the stored calendar may hold them
    return spark.createDataFrame([(d,) for d in days + days[:2]], "day date")


def test_lag_counts_trading_days_after_ex_date(spark):
    days = [D(2025, 3, d) for d in (3, 4, 5, 6, 7, 10, 11)]
    cal = calendar(spark, days)
    notices = spark.createDataFrame([
        ("600000", "SH", D(2025, 3, 4), D(2025, 3, 1)),   # history row two trading days later
        ("600000", "SH", D(2025, 3, 4), D(2025, 3, 2)),   # later feed of the same notice
        ("000001", "SZ", D(2025, 3, 8), D(2025, 3, 1)),   # ex-date on a weekend
        ("000002", "SZ", D(2025, 3, 5), D(2025, 3, 1)),   # no history row yet
        ("000003", "SZ", D(2025, 3, 6), D(2025, 3, 1)),   # row dated on the ex-date
        ("000004", "BJ", D(2025, 3, 5), D(2025, 3, 1)),   # exchange not refreshed
        ("000005", "SZ", None, D(2025, 3, 1)),            # no ex-date
        ("000006", "SZ", D(2025, 3, 5), D(2024, 3, 1)),   # fed before the range
    ], "code string, exchange string, ex_date date, feed_date date")
    ts = lambda d: dt.datetime(d.year, d.month, d.day)
    history = spark.createDataFrame([
        ("sh600000", ts(D(2025, 3, 1)), "1.0"),
        ("sh600000", ts(D(2025, 3, 6)), "1.1"),
        ("sh600000", ts(D(2025, 3, 6)), "1.1"),
        ("sh600000", ts(D(2025, 3, 11)), "1.2"),
        ("sz000001", ts(D(2025, 3, 10)), "2.0"),
        ("sz000002", ts(D(2025, 3, 4)), "3.0"),
        ("sz000003", ts(D(2025, 3, 6)), "4.0"),
        ("sz000006", ts(D(2025, 3, 5)), "5.0"),
    ], "symbol string, date timestamp_ntz, hfq_factor string")
    got = {r["code"]: (r["first_feed_date"], r["factor_day"], r["lag_days"]) for r in
           fx.notice_factor_lag(notices, history, cal, D(2025, 1, 1), D(2025, 12, 31)).collect()}
    assert got == {
        "600000": (D(2025, 3, 1), D(2025, 3, 6), 2),
        "000001": (D(2025, 3, 1), D(2025, 3, 10), 1),
        "000002": (D(2025, 3, 1), None, None),
        "000003": (D(2025, 3, 1), D(2025, 3, 6), 0),
    }


def test_factor_steps_and_their_notices(spark):
    from decimal import Decimal
    ts = lambda d: dt.datetime(d.year, d.month, d.day)
    history = spark.createDataFrame([
        ("sh600000", ts(D(2024, 1, 2)), "1.0"),
        ("sh600000", ts(D(2024, 1, 2)), "1.0"),            # a repeated row
        ("sh600000", ts(D(2024, 6, 3)), "1.10000000"),     # noticed under another exchange
        ("sh600000", ts(D(2024, 9, 2)), "1.1"),            # same value again: no step
        ("sh600000", ts(D(2025, 6, 2)), "1.21"),           # no notice
        ("sz000001", ts(D(2024, 5, 6)), "2.0"),            # a single row has no step
    ], "symbol string, date timestamp_ntz, hfq_factor string")
    notices = spark.createDataFrame([
        ("600000", "SZ", D(2024, 6, 3), D(2024, 6, 1)),
        ("600000", None, D(2024, 6, 3), D(2024, 6, 2)),
        ("000001", "SZ", D(2024, 5, 6), D(2024, 5, 1)),
        ("600000", "SH", None, D(2024, 5, 1)),
    ], "code string, exchange string, ex_date date, feed_date date")
    got = {r["step_date"]: tuple(r) for r in fx.factor_steps(history, notices).collect()}
    assert set(got) == {D(2024, 6, 3), D(2025, 6, 2)}
    assert got[D(2024, 6, 3)][:5] == ("sh600000", "600000", D(2024, 6, 3),
                                      Decimal("1.00000000"), Decimal("1.10000000"))
    assert abs(got[D(2024, 6, 3)][5] - 1.1) < 1e-12 and got[D(2024, 6, 3)][6] is True
    assert abs(got[D(2025, 6, 2)][5] - 1.1) < 1e-12 and got[D(2025, 6, 2)][6] is False
