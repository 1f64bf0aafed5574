import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ["calendar_feed", "trading_days", "raw_quotes", "daily_bars", "factor_history",
          "dividend_notices", "code_listings", "stock_factors", "security_master", "listing_status"]


def data_dir(name: str) -> str:
    """A folder of tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9 - int(math.floor(math.log10(abs(v)))) if v else 9)
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def canon(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def approx_equal(a, b):
    if len(a) != len(b):
        return False
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12):
                    return False
            elif x != y and not (isinstance(x, dt.datetime) and isinstance(y, dt.datetime) and x == y):
                return False
    return True
