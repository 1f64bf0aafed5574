"""Small made-up inputs whose results are worked out by hand."""

import datetime as dt
import tempfile
from decimal import Decimal

from candlewick.operators import bars, quotes
from candlewick.sources import quote_csv
from candlewick.sources.tables import RAW_TEXT_FIELDS, SCHEMAS
from candlewick.streaming import quotes as stream

D = dt.date


def bar(day, code, close="1"):
    c = Decimal(close)
    return (day, code, c, c, Decimal(1), Decimal(1), c, c, Decimal(0), day)


def quote(landed, close="10", amount="1"):
    return ("zh20240103.csv", landed, "0", "000001.SZ", "20240103", "9", "12", "8", close, "9", "0", "1", "100", amount)


def calendar(spark, *days):
    return spark.createDataFrame([(D(2024, 1, d),) for d in days], "day date")


def test_gaps_reach_to_bars_on_other_days(spark):
    days = calendar(spark, 2, 3, 4, 5, 8, 9)
    rows = [bar(D(2024, 1, d), "MARKET") for d in (2, 3, 4, 5, 8, 9)]
    rows += [bar(D(2024, 1, 2), "A"), bar(D(2024, 1, 6), "A")]  # last bar on a Saturday: 3 to 5 are missing
    rows += [bar(D(2024, 1, 6), "B"), bar(D(2024, 1, 9), "B")]  # first bar on a Saturday: 8 is missing
    rows += [bar(D(2024, 1, 3), "C"), bar(D(2024, 1, 7), "C"), bar(D(2024, 1, 9), "C")]  # in between: one gap
    found = bars.suspension_gaps(days, spark.createDataFrame(rows, SCHEMAS["daily_bars"])).collect()
    assert sorted(map(tuple, found)) == [
        ("A", D(2024, 1, 3), D(2024, 1, 5), 3), ("B", D(2024, 1, 8), D(2024, 1, 8), 1), ("C", D(2024, 1, 4), D(2024, 1, 8), 3)]


def test_price_jumps_count_the_trading_days_between(spark):
    rows = [bar(D(2024, 1, 2), "A", "10"), bar(D(2024, 1, 3), "A", "11.1"), bar(D(2024, 1, 9), "A", "20"),
            bar(D(2024, 1, 9), "A", "20")]
    found = bars.price_jumps(spark.createDataFrame(rows, SCHEMAS["daily_bars"]), calendar(spark, 2, 3, 4, 5, 8, 9), Decimal("0.11"))
    assert [(r["day"], r["prev_day"], r["gap_days"]) for r in found.collect()] == [(D(2024, 1, 9), D(2024, 1, 3), 3)]


def test_amounts_keep_five_decimals(spark):
    raw = spark.createDataFrame([quote(dt.datetime(2024, 1, 3), amount="123.45678")], SCHEMAS["raw_quotes"])
    assert quotes.staged_quotes(raw).first()["amount"] == Decimal("123456.78")


def test_quote_files_keep_outer_spaces(spark):
    fields = [" 000001.SZ", "20240103", " 10", "10 ", " ", *["1"] * 6]
    rows = spark.createDataFrame([("zh20240103.csv", 0, *fields)],
                                 "file_name string, row_index long, " + ", ".join(f"{f} string" for f in RAW_TEXT_FIELDS))
    path = tempfile.mkdtemp() + "/files"
    quote_csv.write_quote_files(rows, path)
    assert list(quote_csv.scan_quote_files(spark, path).first())[2:] == fields


def test_a_correction_that_lands_a_year_late_wins(spark):
    work = tempfile.mkdtemp()
    schema = SCHEMAS["raw_quotes"]
    for n, (landed, close) in enumerate([(dt.datetime(2024, 1, 3), "10"), (dt.datetime(2025, 1, 9), "11"), (dt.datetime(2024, 1, 5), "12")]):
        spark.createDataFrame([quote(landed, close)], schema).write.parquet(f"{work}/landing/{n}")
        arrivals = spark.readStream.schema(schema).option("recursiveFileLookup", True).parquet(f"{work}/landing")
        stream.start_version_log(arrivals, f"{work}/log", f"{work}/checkpoint").awaitTermination()
    assert [r["close"] for r in stream.read_staged(spark, f"{work}/log").collect()] == [Decimal("11.0000")]
