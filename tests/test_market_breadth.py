"""Market breadth on small built bars with repeated rows, gaps and level closes."""

import datetime as dt
from decimal import Decimal

from candlewick.operators.bars import market_breadth
from candlewick.sources.tables import SCHEMAS

D = dt.date


def bar(day, code, close, amount="100.00"):
    c = Decimal(close)
    return (day, code, c, c, Decimal("10.00"), Decimal(amount), c, c, Decimal("0"), day)


def test_breadth_counts_each_code_against_its_own_previous_bar(spark):
    rows = [
        bar(D(2024, 3, 1), "A", "10"),
        bar(D(2024, 3, 1), "A", "10"),          # a copy counts once
        bar(D(2024, 3, 1), "B", "5"),
        bar(D(2024, 3, 4), "A", "11"),
        bar(D(2024, 3, 4), "C", "7"),           # first bar of C
        bar(D(2024, 3, 5), "A", "11"),          # level with its previous bar
        bar(D(2024, 3, 5), "B", "4.5", "50.50"),  # previous bar two days back
        bar(D(2024, 3, 5), "C", "6.99"),
    ]
    bars = spark.createDataFrame(rows, SCHEMAS["daily_bars"])
    got = {r["day"]: tuple(r)[1:] for r in market_breadth(bars).collect()}
    assert got == {
        D(2024, 3, 1): (2, 0, 0, 0, 2, Decimal("200.00")),
        D(2024, 3, 4): (2, 1, 0, 0, 1, Decimal("200.00")),
        D(2024, 3, 5): (3, 0, 2, 1, 0, Decimal("250.50")),
    }


def test_breadth_counts_add_up(spark):
    rows = [bar(D(2024, 1, d), code, str(d * k)) for d in range(1, 9)
            for k, code in enumerate(["A", "B", "C"], start=1)]
    bars = spark.createDataFrame(rows, SCHEMAS["daily_bars"])
    for r in market_breadth(bars).collect():
        assert r["advancing"] + r["declining"] + r["unchanged"] + r["first_bars"] == r["codes"]
