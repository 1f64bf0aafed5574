"""A bars table written by loads, read over the stored bars, on small built rows."""

import datetime as dt
import tempfile
from decimal import Decimal

from candlewick.operators.bars import dedupe_bars
from candlewick.sources.store import day_overlay, write_day_partitions
from candlewick.sources.tables import SCHEMAS

D = dt.date
SCHEMA = SCHEMAS["daily_bars"]


def bar(day, code, close):
    c = Decimal(close)
    return (day, code, c, c, Decimal(1), Decimal(1), c, c, Decimal(0), day)


def rows(df):
    return sorted((r["day"], r["code"], r["close"]) for r in df.collect())


def test_written_days_replace_stored_days_whole(spark):
    stored = spark.createDataFrame([
        bar(D(2024, 3, 1), "A", "10"), bar(D(2024, 3, 1), "B", "20"),
        bar(D(2024, 3, 4), "A", "11"), bar(D(2024, 3, 4), "A", "11"),  # a repeated row
        bar(D(2024, 3, 4), "B", "21"), bar(D(2024, 3, 5), "A", "12"),
    ], SCHEMA)
    path = tempfile.mkdtemp(prefix="overlay-") + "/bars"
    base = dedupe_bars(stored)

    # nothing written yet: the stored bars, repeats removed
    assert rows(day_overlay(spark, path, SCHEMA, base)) == rows(base)
    assert len(rows(day_overlay(spark, path, SCHEMA, base))) == 5

    # a load writes 2024-03-04 with one code only: B's stored bar of that day is gone
    write_day_partitions(spark.createDataFrame([bar(D(2024, 3, 4), "A", "11.5")], SCHEMA), path)
    got = day_overlay(spark, path, SCHEMA, base)
    assert rows(got) == [
        (D(2024, 3, 1), "A", Decimal("10.0000")), (D(2024, 3, 1), "B", Decimal("20.0000")),
        (D(2024, 3, 4), "A", Decimal("11.5000")), (D(2024, 3, 5), "A", Decimal("12.0000")),
    ]
    # a day filter gives the same rows as filtering the whole overlay
    one = got.where(got["day"] == D(2024, 3, 4))
    assert rows(one) == [(D(2024, 3, 4), "A", Decimal("11.5000"))]

    # writing a new day adds it; writing the same batch again changes nothing
    batch = spark.createDataFrame([bar(D(2024, 3, 6), "C", "5")], SCHEMA)
    write_day_partitions(batch, path)
    once = rows(day_overlay(spark, path, SCHEMA, base))
    write_day_partitions(batch, path)
    assert rows(day_overlay(spark, path, SCHEMA, base)) == once
    assert (D(2024, 3, 6), "C", Decimal("5.0000")) in once and len(once) == 5
