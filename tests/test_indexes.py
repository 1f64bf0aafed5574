"""Stored helpers beside the bars give what the bars themselves do."""

import datetime as dt
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from candlewick.operators import screen as sc
from candlewick.operators.bars import dedupe_bars
from candlewick.plans import indexes
from candlewick.sources.tables import Tables
from helpers import canon, data_dir, spark_rows


@pytest.fixture
def bars(spark):
    return Tables(spark, data_dir("sf0.001")).daily_bars


def test_totals_don_t_depend_on_the_order_of_loads(spark, bars):
    day = dt.date(2024, 6, 3)
    fresh, grown = (indexes.RunningTotals(spark, tempfile.mkdtemp()) for _ in range(2))
    changed = bars.where((F.col("day") != F.lit(day)) | (F.col("code") > "3")).withColumn(
        "close", F.when(F.col("day") == F.lit(day), 7).otherwise(F.col("close")).cast("decimal(18,4)"))
    fresh.update(changed)
    grown.update(bars.where(F.col("day") < F.lit(dt.date(2024, 9, 1))))
    before = grown.read().where(F.col("day") < F.lit(day)).inputFiles()
    grown.update(bars, dt.date(2024, 9, 1))
    grown.update(changed, day)
    assert canon(spark_rows(grown.read())) == canon(spark_rows(fresh.read()))
    assert set(before) <= set(grown.read().where(F.col("day") < F.lit(day)).inputFiles())


def test_period_means_from_two_rows_a_code(spark, bars):
    cut = sc.resolve_cutoffs(Tables(spark, data_dir("sf0.001")).trading_days, dt.date(2024, 12, 31))
    totals = indexes.RunningTotals(spark, tempfile.mkdtemp())
    totals.update(bars)
    sums = {r["code"]: tuple(r)[1:] for r in indexes.sums_between(totals.read(), cut.recent, cut.as_of).collect()}
    expected = sc.period_sums(bars, cut).where("recent_rows > 0")
    assert sums == {r["code"]: (r["recent_close_sum"], r["recent_amount_sum"], r["recent_rows"]) for r in expected.collect()}


def test_summaries_are_within_their_error(spark, bars):
    values = defaultdict(list)
    for r in dedupe_bars(bars).collect():
        for period, start in (("month", r["day"].replace(day=1)), ("year", r["day"].replace(month=1, day=1)),
                              ("quarter", r["day"].replace(month=(r["day"].month - 1) // 3 * 3 + 1, day=1))):
            values[period, start].append(r)
    found = indexes.range_summaries(spark, data_dir("sf0.001")).collect()
    assert {(r["period"], r["period_start"]) for r in found} == set(values) and len(found) == 3 * len(values)
    for r in found:
        own = values[r["period"], r["period_start"]]
        codes = len({b["code"] for b in own})
        assert r["bars"] == len(own) and abs(r["codes"] - codes) <= max(1, 0.05 * codes)
        for c in ("amount", "rate"):
            low, high = sum(b[c] < r[c] for b in own), sum(float(b[c]) <= r[c] for b in own)
            assert low - max(1, 0.02 * len(own)) <= r["q"] * len(own) <= high + max(1, 0.02 * len(own))


def test_a_reloaded_day_replaces_only_its_summary(spark, bars):
    folder, day = tempfile.mkdtemp(), dt.date(2024, 6, 3)
    few = bars.where(F.col("day").between(F.lit(dt.date(2024, 6, 1)), F.lit(dt.date(2024, 6, 7))))
    days = [r["day"] for r in few.select("day").distinct().collect()]
    indexes.store_summaries(few, folder, days)
    indexes.store_summaries(few.where(F.col("code") < "3"), folder, [day])
    found = indexes.summarize_ranges(spark, folder, [0.5]).where("period = 'month'").first()
    assert found["bars"] == dedupe_bars(few).where((F.col("day") != F.lit(day)) | (F.col("code") < "3")).count()


def test_bars_by_code_lie_together(spark, bars):
    found = indexes.bar_store_by_code(spark, data_dir("sf0.001")).collect()
    assert canon(tuple(r)[:10] for r in found) == canon(spark_rows(dedupe_bars(bars)))
    places = defaultdict(list)
    for r in sorted(found, key=lambda r: r["day"]):
        places[r["code"]].append((r["file"], r["file_row"]))
    for own in places.values():
        assert own == [(own[0][0], own[0][1] + i) for i in range(len(own))]
    stored = indexes.write_bars_by_code(bars, f"{tempfile.mkdtemp()}/bars", 4)
    previous = stored.select("code", F.lag("close").over(Window.partitionBy("code").orderBy("day")).alias("previous"))
    assert "Exchange" not in previous._jdf.queryExecution().executedPlan().toString()
