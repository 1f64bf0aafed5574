"""Queries with no reference statement, checked against brute-force Python."""

import datetime as dt
import unicodedata

import pytest
from pyspark.sql import functions as F

from candlewick.operators import screen as sc
from candlewick.plans import screening, securities
from candlewick.sources.tables import Tables
from helpers import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ratio_quantiles_rank_error(spark, folder):
    root = data_dir(folder)
    got = {r["q"]: r for r in screening.surge_ratio_quantiles(spark, root).collect()}
    avgs = screening.period_averages(spark, root).collect()
    pr = sorted(a["recent_close_mean"] / a["baseline_close_mean"] for a in avgs
                if a["baseline_close_mean"] != 0 and a["baseline_amount_mean"] != 0)
    ar = sorted(a["recent_amount_mean"] / a["baseline_amount_mean"] for a in avgs
                if a["baseline_close_mean"] != 0 and a["baseline_amount_mean"] != 0)
    n = len(pr)
    for q in (0.5, 0.9, 0.99):
        for values, col in ((pr, "price_ratio"), (ar, "amount_ratio")):
            v = got[q][col]
            below = sum(1 for x in values if x < v)
            at_or_below = sum(1 for x in values if x <= v)
            assert below - 0.01 * n - 1 <= q * n <= at_or_below + 0.01 * n + 1


def folded(s):
    return unicodedata.normalize("NFKC", s).strip()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_name_drift_brute_force(spark, folder):
    t = Tables(spark, data_dir(folder))
    listed = {}
    for r in t.code_listings.collect():
        if r["name"] is not None:
            listed.setdefault(r["code"], set()).add(r["name"])
    expected = set()
    for r in t.security_master.collect():
        names = listed.get(r["code"])
        if names and not any(folded(n) == folded(r["name"]) for n in names):
            expected.add((r["code"], r["name"], min(names)))
    got = {tuple(r) for r in securities.security_name_drift(spark, data_dir(folder)).collect()}
    assert got == expected


def test_name_drift_folds_width_and_outer_space(spark):
    # made-up names: a full-width letter and a trailing space must not count as drift
    master = spark.createDataFrame([("000001", "ＡB科技"), ("000002", "乙公司"), ("000003", "丙")],
                                   "code string, name string")
    listing = spark.createDataFrame([("000001", "AB科技 "), ("000002", "*ST乙公司"), ("000003", None)],
                                    "code string, name string")
    from candlewick.operators.securities import name_drift
    assert {tuple(r) for r in name_drift(master, listing).collect()} == {("000002", "乙公司", "*ST乙公司")}


def test_bars_after_as_of_change_nothing(spark):
    t = Tables(spark, data_dir("sf0.01"))
    as_of = dt.date(2024, 10, 31)
    cut = sc.resolve_cutoffs(t.trading_days, as_of)
    whole = sorted(map(tuple, sc.full_screen(t.daily_bars, cut).collect()))
    cut_bars = t.daily_bars.where(F.col("day") <= F.lit(as_of))
    assert sorted(map(tuple, sc.full_screen(cut_bars, cut).collect())) == whole
