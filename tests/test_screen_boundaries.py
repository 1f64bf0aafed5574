"""Lookback cutoffs and the exact surge comparisons on small made-up tables."""

import datetime as dt
from decimal import Decimal

import pytest

from candlewick.operators import screen as sc
from candlewick.operators.calendar import CalendarTooShort, lookback_cutoffs
from candlewick.params import ScreenParams


def weekdays(start, end):
    d, out = start, []
    while d <= end:
        if d.weekday() < 5:
            out.append((d,))
        d += dt.timedelta(days=1)
    return out


@pytest.fixture(scope="module")
def calendar(spark):
    return spark.createDataFrame(weekdays(dt.date(2024, 1, 1), dt.date(2024, 9, 30)), "day date")


def test_today_is_excluded(calendar):
    assert lookback_cutoffs(calendar, dt.date(2024, 9, 6), [0])[0] == dt.date(2024, 9, 5)


def test_as_of_need_not_trade(calendar):
    assert lookback_cutoffs(calendar, dt.date(2024, 9, 8), [0])[0] == dt.date(2024, 9, 6)


def test_short_calendar_fails_clearly(calendar):
    with pytest.raises(CalendarTooShort):
        lookback_cutoffs(calendar, dt.date(2024, 9, 6), [500])


def bars(spark, rows):
    return spark.createDataFrame(
        [(d, "000001", Decimal(c), Decimal(c), Decimal(1), Decimal(a), Decimal(c), Decimal(c),
          Decimal(0), d) for d, c, a in rows],
        "day date, code string, open decimal(18,4), close decimal(18,4), volume decimal(20,2), "
        "amount decimal(22,2), high decimal(18,4), low decimal(18,4), rate decimal(18,4), load_date date")


CUT = sc.Cutoffs(dt.date(2024, 1, 10), dt.date(2024, 1, 8), dt.date(2024, 1, 4))
P = ScreenParams(anchor_day=dt.date(2024, 1, 2))


def passes(spark, recent_close, recent_amount):
    rows = [(dt.date(2024, 1, 2), 29, 100)]
    rows += [(dt.date(2024, 1, d), 29, 100) for d in (5, 8)]
    rows += [(dt.date(2024, 1, 9), recent_close, recent_amount)]
    cands = sc.surge_candidates(sc.period_sums(bars(spark, rows), CUT, P), P).collect()
    return [r["code"] for r in cands] == ["000001"]


def test_amount_ratio_exactly_two_fails(spark):
    # baseline amounts 100, 100, x with recent x: x > 2 * (200 + x) / 3 needs x > 400
    assert not passes(spark, "100", "400")
    assert passes(spark, "100", "400.01")


def test_price_ratio_exactly_one_point_one_fails(spark):
    # baseline closes 29, 29, c with recent c: c > 1.1 * (58 + c) / 3 needs c > 33.5789...
    assert passes(spark, "33.58", "1000")
    assert not passes(spark, "33.5", "1000")


def test_no_anchor_bar_is_no_candidate(spark):
    rows = [(dt.date(2024, 1, d), 29, 100) for d in (5, 8)] + [(dt.date(2024, 1, 9), 60, 1000)]
    assert sc.surge_candidates(sc.period_sums(bars(spark, rows), CUT, P), P).count() == 0
