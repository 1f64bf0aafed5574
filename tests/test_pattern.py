"""The double-wave test on hand-built series with known outcomes, plus boundaries."""

import datetime as dt
from decimal import Decimal

import pytest

from candlewick.operators.pattern import double_wave

RISING = None  # volume 100 + 10 x position

# (closes, volumes, trigger, peak, peak_pos, later_high, selected)
GOLDEN = {
    "G01": ([10, 10, 10, 11, 12, 13, 12, 11, 11, 12, 14], RISING, 5, 13, 5, 14, True),
    "G02": ([10, 10, 10, 11, 12, 13, 12, 11, 11, 12, 16], RISING, 5, 13, 5, 16, False),
    "G03": ([10, 10, 10, 11, 12, 13, 12, 11, 11, 12, 13], RISING, 5, 13, 5, 13, False),
    "G04": ([7, 7, 7, 8, 9, 10, 9, 9, 9, 9, 12], RISING, 5, 10, 5, 12, False),
    "G05": ([100, 101, 102, 103, 104, 105, 106, 107, 108, 109, 110], RISING, 5, 108, 8, 110, True),
    "G06": ([13, 14, 9, 9, 9, 10, 11, 13, 12, 11, 10], RISING, 7, 13, 0, 14, True),
    "G07": ([10, 11, 12, 13, 14], RISING, None, None, None, None, None),
    "G08": ([10, 10, 10, 11, 12, 13, 12, 11, 11, 12, 14], [100] * 11, None, None, None, None, None),
    "G09": ([10, 10, 10, 11, 12, 13, 12, 12, 14, 13, 13], RISING, 5, 14, 8, 14, False),
    "G10": ([10, 10, 10, 11, 12, 13, 12, 11, 11, 12, 14], [0, 0, 0, 10, 20, 30, 40, 50, 60, 70, 80],
            5, 13, 5, 14, True),
    "G11": ([10, 10, 10, 11, 12, 13], RISING, 5, 13, 5, 13, False),
}


def series_rows():
    start = dt.date(2024, 6, 3)
    rows = []
    for code, (closes, vols, *_rest) in GOLDEN.items():
        vols = vols or [100 + 10 * i for i in range(len(closes))]
        for i, (c, v) in enumerate(zip(closes, vols)):
            rows.append((code, start + dt.timedelta(days=i), Decimal(c), Decimal(v)))
    return rows


@pytest.fixture(scope="module")
def waves(spark):
    df = spark.createDataFrame(series_rows(),
                               "code string, day date, close decimal(18,4), volume decimal(20,2)")
    return {r["code"]: r for r in double_wave(df, ["code"]).collect()}


@pytest.mark.parametrize("code", sorted(GOLDEN))
def test_golden_series(waves, code):
    _, _, trigger, peak, peak_pos, later_high, selected = GOLDEN[code]
    if trigger is None:
        assert code not in waves
        return
    row = waves[code]
    assert row["trigger"] == trigger
    assert row["peak"] == Decimal(peak)
    assert row["peak_pos"] == peak_pos
    assert row["later_high"] == Decimal(later_high)
    assert row["selected"] is selected


def test_row_order_and_partitioning_do_not_matter(spark, waves):
    rows = series_rows()[::-1]
    df = spark.createDataFrame(rows, "code string, day date, close decimal(18,4), volume decimal(20,2)")
    again = {r["code"]: tuple(r) for r in double_wave(df.repartition(5), ["code"]).collect()}
    assert again == {k: tuple(v) for k, v in waves.items()}
