"""Intraday convergence on a small built quote file with odd rows."""

import datetime as dt

from candlewick.operators.quotes import intraday_convergence

COLS = ("source_file string, landed_at timestamp_ntz, row_index string, ts_code string, "
        "trade_date string, open string, high string, low string, close string, "
        "pre_close string, change string, rate string, volume string, amount string")


def quote(landed, code, close, volume, day="20250408", name="zh20250408.csv"):
    return (name, landed, "0", code, day, "10", "11", "9", close, "10", "0", "1", volume, "5")


def test_early_versions_against_final(spark):
    t = lambda h, m=0, d=8: dt.datetime(2025, 4, d, h, m)
    rows = [
        quote(t(10), "000001.SZ", "9.5", "100"),
        quote(t(10), "000001.SZ", "9.5", "100"),       # exact copy inside one version
        quote(t(12), "000001.SZ", "10", "300"),
        quote(t(15), "000001.SZ", "10", "400"),       # final
        quote(t(10), "000002.SZ", "", "50"),          # blank close in an early version
        quote(t(15), "000002.SZ", "8", "0"),          # zero final volume: no ratio
        quote(t(10), "000003.SZ", "5", "10"),
        quote(t(15), "000003.SZ", "5", "10"),
        quote(t(16, d=10), "000003.SZ", "4", "10"),   # correction days later is the final
        # a file landed once and corrected on another day has no intraday pull
        quote(t(15, d=7), "000001.SZ", "7", "1", "20250407", "zh20250407.csv"),
        quote(t(15, d=9), "000001.SZ", "8", "1", "20250407", "zh20250407.csv"),
    ]
    raw = spark.createDataFrame(rows, COLS)
    got = {(r["landed_at"].hour, r["field"]): tuple(r)[3:] for r in intraday_convergence(raw).collect()}
    assert set(k[0] for k in got) == {10, 12}
    # 10:00 close: 000001 9.5 vs 10, 000003 5 vs 4; 000002 is blank
    c = got[(10, "close")]
    assert c[:2] == (2, 0)
    assert abs(c[2] - (0.05 + 0.25) / 2) < 1e-12 and abs(c[3] - 0.25) < 1e-12
    # 10:00 volume: 100 vs 400, 50 vs 0 (no ratio), 10 vs 10
    v = got[(10, "volume")]
    assert v[:2] == (3, 1)
    assert abs(v[2] - (0.75 + 0.0) / 2) < 1e-12 and abs(v[3] - 0.75) < 1e-12
    assert got[(12, "close")] == (1, 1, 0.0, 0.0)
    assert got[(12, "open")] == (1, 1, 0.0, 0.0)
