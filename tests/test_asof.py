import datetime as dt

from candlewick.operators.asof import join_latest_before


def test_each_row_gets_the_last_earlier_value(spark):
    d = dt.date
    left = spark.createDataFrame([("a", d(2024, 1, 3), 1), ("a", d(2024, 1, 1), 2), ("a", d(2024, 1, 9), 3), ("b", d(2024, 1, 9), 4),
                                  (None, d(2024, 1, 9), 5), ("a", None, 6), ("a", d(2024, 1, 9), 3)], "key string, day date, n int")
    right = spark.createDataFrame([("a", d(2024, 1, 1), 10), ("a", d(2024, 1, 3), 30), ("a", d(2024, 1, 4), None), (None, d(2024, 1, 1), 7),
                                   ("a", None, 8), ("c", d(2024, 1, 1), 9)], "key string, at date, close int")
    found = join_latest_before(left, right, "key", "day", "at", ["close"])
    assert found.columns == ["key", "day", "n", "close"]
    assert sorted((r["n"], r["close"]) for r in found.collect() if r["close"]) == [(1, 10)]
    assert found.count() == 7
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
