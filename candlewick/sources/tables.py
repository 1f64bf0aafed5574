"""Schemas of the stored and landed tables, and their readers.

Each table is a Parquet dataset named ``<name>.parquet`` (a file or a folder)
under one root folder. Readers select the declared columns by name, so extra
columns in the files are ignored and the scan reads only what a job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PRICE = T.DecimalType(18, 4)
VOLUME = T.DecimalType(20, 2)
AMOUNT = T.DecimalType(22, 2)
FACTOR = T.DecimalType(18, 8)

RAW_TEXT_FIELDS = ["ts_code", "trade_date", "open", "high", "low", "close",
                   "pre_close", "change", "rate", "volume", "amount"]
# fields that must parse for a quote to load, in reason order
REQUIRED_NUMERIC = ["open", "high", "low", "close", "rate", "volume", "amount"]

BAR_COLUMNS = ["day", "code", "open", "close", "volume", "amount", "high", "low",
               "rate", "load_date"]
STAGED_COLUMNS = ["code", "day", "open", "high", "low", "close", "rate", "volume",
                  "amount", "load_date"]


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "calendar_feed": _struct(("trade_date", T.DateType())),
    "trading_days": _struct(("day", T.DateType())),
    "raw_quotes": _struct(("source_file", T.StringType()),
                          ("landed_at", T.TimestampNTZType()),
                          ("row_index", T.StringType()),
                          *[(f, T.StringType()) for f in RAW_TEXT_FIELDS]),
    "daily_bars": _struct(("day", T.DateType()), ("code", T.StringType()),
                          ("open", PRICE), ("close", PRICE), ("volume", VOLUME),
                          ("amount", AMOUNT), ("high", PRICE), ("low", PRICE),
                          ("rate", PRICE), ("load_date", T.DateType())),
    "factor_history": _struct(("symbol", T.StringType()),
                              ("date", T.TimestampNTZType()),
                              ("hfq_factor", T.StringType())),
    "dividend_notices": _struct(("code", T.StringType()), ("name", T.StringType()),
                                ("ex_date", T.DateType()), ("record_date", T.DateType()),
                                ("plan", T.StringType()), ("report_period", T.StringType()),
                                ("exchange", T.StringType()), ("feed_date", T.DateType())),
    "code_listings": _struct(("code", T.StringType()), ("name", T.StringType())),
    "stock_factors": _struct(("day", T.DateType()), ("code", T.StringType()),
                             ("factor", FACTOR)),
    "security_master": _struct(("code", T.StringType()), ("name", T.StringType())),
    "listing_status": _struct(("code", T.StringType()), ("valid_from", T.DateType()),
                              ("exchange", T.StringType()), ("board", T.StringType()),
                              ("risk_warning", T.BooleanType())),
}

STAGED_SCHEMA = _struct(("code", T.StringType()), ("day", T.DateType()),
                        ("open", PRICE), ("high", PRICE), ("low", PRICE), ("close", PRICE),
                        ("rate", PRICE), ("volume", VOLUME), ("amount", AMOUNT),
                        ("load_date", T.DateType()))


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table under ``root``, keeping its declared columns and types."""
    schema = SCHEMAS[name]
    df = spark.read.parquet(table_path(root, name))
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


class Tables:
    """Lazy access to the tables of one root folder: ``Tables(spark, root).daily_bars``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
