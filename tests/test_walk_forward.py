"""Walk-forward thresholds: a month worked out by hand, and each setting's own backtest."""

import datetime as dt
from decimal import Decimal as D
from itertools import product

import pytest
from candlewick.operators import tuning
from candlewick.sources.tables import SCHEMAS


def test_a_tie_goes_to_the_smallest_thresholds(spark):
    days = [dt.date(2024, 7, n) for n in (1, 2, 3, 4)] + [dt.date(2024, 8, n) for n in (1, 2)]
    closes = {"000001": [10, 11, 12, 12, 6, 9], "000002": [10, 10, 11, 10, 10, 10]}
    bars = spark.createDataFrame([(day, code, D(c), D(c), D(1), D(1), D(c), D(c), D(0), day)
                                  for code, own in closes.items() for day, c in zip(days, own)], SCHEMAS["daily_bars"])
    low, high, poor = (D("1.05"), D("2"), D("1.2")), (D("1.1"), D("1.5"), D("1.1")), (D("1.05"), D("1.5"), D("1.1"))
    selections = spark.createDataFrame(
        [(*low, days[0], "000001"), (*high, days[0], "000001"), (*poor, days[0], "000002"),
         (*low, days[2], "000002"),  # its second later bar is in August, so it trains no setting for August
         (*low, days[4], "000001"), (*low, days[3], "000001"), (*poor, days[4], "000002")],
        "price_ratio decimal(4,2), amount_ratio decimal(4,2), ceiling decimal(4,2), as_of date, code string")
    found = tuning.walk_forward(selections, bars, days[0], days[-1], horizon=2).collect()
    assert [tuple(r) for r in found] == [
        (dt.date(2024, 8, 1), *low, 1, pytest.approx(0.2), 1, None)]
    assert tuning.walk_forward(selections.where("false"), bars, days[0], days[-1]).count() == 0
