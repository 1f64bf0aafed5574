"""Bars of a version log upserted into the stored ones."""

import datetime as dt
import tempfile
from decimal import Decimal

from candlewick.operators import factors as fx
from candlewick.sources.tables import SCHEMAS
from candlewick.streaming import quotes as sq
from candlewick.streaming.common import write_batch_once


def test_new_bars_replace_stored_ones_and_the_log_is_resolved_once(spark):
    landed = dt.datetime(2024, 1, 3, 16)

    def quote(code, day, close):
        """A made-up quote; a close of None is rejected."""
        return (code, day, landed, "zh.csv", "9", "12", "8", close, "9", "0", "1", "100", "900")

    def bar(day, code, close):
        return (day, code, *map(Decimal, ("1", close, "1", "1", "1", "1", "1")), day)

    first, second = dt.date(2024, 1, 2), dt.date(2024, 1, 3)
    log = tempfile.mkdtemp()
    write_batch_once(spark.createDataFrame([
        quote("000001.SZ", "20240103", "10"), quote("000002.SZ", "20240103", None), quote("000003.SZ", "20240103", "7"),
        quote("000009.SZ", "20240103", "5")], sq.LOG_SCHEMA), log, 0)
    stored = [bar(first, "000001", "3"), bar(second, "000001", "4"), bar(second, "000001", "4"),
              bar(second, "000002", "6"), bar(second, "000002", "6"), bar(None, "000001", "8")]
    history = [(f"sz00000{i}", dt.datetime(2020, 1, 1), "2") for i in (1, 2, 3)]
    bars = sq.read_upserted_bars(spark, log, spark.createDataFrame(stored, SCHEMAS["daily_bars"]),
                                 fx.validity_ranges(spark.createDataFrame(history, SCHEMAS["factor_history"])))
    assert sorted(((str(r["day"]), r["code"], int(r["close"])) for r in bars.collect())) == [
        ("2024-01-02", "000001", 3), ("2024-01-03", "000001", 20), ("2024-01-03", "000002", 6),
        ("2024-01-03", "000003", 14), ("None", "000001", 8)]
    assert bars._jdf.queryExecution().optimizedPlan().toString().count("parquet") == 1
