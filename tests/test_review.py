"""Review jobs: a portfolio and groups worked out by hand, precedents with odd histories."""

import datetime as dt
from decimal import Decimal as D
from itertools import count

import numpy as np
import pytest

from candlewick.operators import groups, portfolio, shapes
from candlewick.session import run_dir
from candlewick.sources.tables import SCHEMAS

DAYS = [dt.date(2024, 7, n) for n in range(1, 29)]


def bars(spark, closes, opens=None):
    return spark.createDataFrame(
        [(day, code, D(o), D(c), D(1), D(1), D(c), D(c), D(0), day) for code, own in closes.items()
         for day, c, o in zip(DAYS, own, (opens or closes)[code])], SCHEMAS["daily_bars"])


def test_portfolio_by_hand(spark):
    stored = bars(spark, {"000001": [10, 12, 9, 9, 18], "000002": [5, 5, 5, 5, 5]},
                  {"000001": [10, 10, 12, 9, 12], "000002": [5, 4, 0, 5, 5]})
    selections = spark.createDataFrame([(DAYS[0], "000001"), (DAYS[3], "000001"), (DAYS[1], "000002")],
                                       "as_of date, code string")
    calendar = spark.createDataFrame([(day,) for day in DAYS[:5]], "day date")
    found = portfolio.portfolio_value(selections, stored.union(stored), calendar, DAYS[0], DAYS[4], hold=2)
    assert [tuple(r) for r in found.orderBy("day").collect()] == [
        (DAYS[0], 0, 0.0, 1.0, 0.0),
        (DAYS[1], 1, pytest.approx(0.2), pytest.approx(1.2), 0.0),  # from the open
        (DAYS[2], 1, pytest.approx(-0.25), pytest.approx(0.9), pytest.approx(-0.25)),  # 000002 opened at 0
        (DAYS[3], 1, 0.0, pytest.approx(0.9), pytest.approx(-0.25)),  # only 000002 is still held
        (DAYS[4], 1, pytest.approx(0.5), pytest.approx(1.35), 0.0)]  # bought anew at the open
    assert {r["value"] for r in portfolio.portfolio_value(
        selections.where("false"), stored, calendar, DAYS[0], DAYS[4]).collect()} == {1.0}


def test_precedents_of_short_level_and_repeated_histories(spark):
    stored = bars(spark, {"000001": [7, 1, 2, 4], "000002": [10, 20, 40, 0, 10, 20, 40, 80], "000003": [5] * 8,
                          "000004": [1, 2], "000005": [3, 6, 12, 6]})
    codes = stored.select("code").distinct()
    found = {(r["code"], r["rank"]): tuple(r)[2:] for r in
             shapes.similar_stretches(stored, codes, width=3, ahead=1).collect()}
    assert found["000001", 1] == ("000002", DAYS[6], 0.0, 1.0)  # the later of two equal stretches
    assert found["000001", 2] == ("000005", DAYS[2], 0.0, -0.5)
    assert {code for code, _ in found} == {"000001", "000002", "000005"}
    assert shapes.similar_stretches(stored.where("false"), codes).count() == 0


def test_groups_of_codes_that_move_together(spark, monkeypatch):
    monkeypatch.setattr(groups, "BLOCK", 3)  # several passes
    rng = np.random.default_rng(3)
    a, b = rng.normal(size=(2, 24))
    b -= a * (a @ b) / (a @ a)
    b *= np.sqrt((a @ a) / (b @ b))
    moves = {"000005": a, "000003": a + 0.6 * b, "000004": a + 1.8 * b, "000002": b * -1, "000006": np.zeros(24)}
    returns = spark.createDataFrame(
        [(code, list(range(24)), [float(x) for x in own]) for code, own in moves.items()]
        + [("000007", list(range(19)), [float(x) for x in a[:19]]), ("000008", [], [])],
        "code string, days array<int>, returns array<double>")
    path, number = run_dir(spark, "groups-test"), count()

    def stored(rows):
        part = f"{path}/{next(number)}"
        rows.write.parquet(part)
        return spark.read.parquet(part)

    found = groups.linked_groups(returns.select("code"), stored(groups.linked_codes(returns)), stored)
    assert {tuple(r) for r in found.collect()} == {
        ("000003", "000003", 3, 2), ("000004", "000003", 3, 1), ("000005", "000003", 3, 1),  # 4 and 5 only through 3
        ("000002", "000002", 1, 0), ("000006", "000006", 1, 0), ("000007", "000007", 1, 0), ("000008", "000008", 1, 0)}
    assert groups.linked_codes(returns.where("false")).count() == 0
