"""Dated GBK quote CSV files: export and scan.

Layout: one folder per trading day, ``<path>/file_name=zhYYYYMMDD.csv/``, holding
one GBK CSV file with a header line and the 0-based row index as first field,
followed by the eleven raw text fields. Writes use dynamic partition overwrite,
so exporting a day again replaces that day's file and leaves other days alone.
A scan binds the twelve fields by position with a fixed all-text schema and
takes ``file_name`` from the folder name.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.functions.parsing import compact_date
from candlewick.operators import quotes as qt
from candlewick.operators.calendar import trading_days
from candlewick.session import apply_runtime_conf
from candlewick.sources.tables import RAW_TEXT_FIELDS

ENCODING = "GBK"
CSV_SCHEMA = T.StructType([T.StructField("row_index", T.StringType())]
                          + [T.StructField(f, T.StringType()) for f in RAW_TEXT_FIELDS])
EXPORT_COLUMNS = ["file_name", "row_index", *RAW_TEXT_FIELDS]


def export_rows(raw: DataFrame, calendar: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """The lines to export: each trading day's latest version per ticker, numbered."""
    in_range = F.col("trade_date").between(start.strftime("%Y%m%d"), end.strftime("%Y%m%d"))
    latest = qt.latest_versions(raw.where(in_range))
    days = trading_days(calendar).where(F.col("day").between(F.lit(start), F.lit(end)))
    on_trading = latest.withColumn("day", compact_date(F.col("trade_date"))).join(days, "day", "left_semi")
    per_file = Window.partitionBy("trade_date").orderBy("ts_code")
    return on_trading.select(F.concat(F.lit("zh"), F.col("trade_date"), F.lit(".csv")).alias("file_name"),
                             (F.row_number().over(per_file) - 1).alias("row_index"),
                             *RAW_TEXT_FIELDS)


def write_quote_files(rows: DataFrame, path: str) -> None:
    """Write one GBK CSV per ``file_name``; rewriting a day replaces its file."""
    apply_runtime_conf(rows.sparkSession)
    (rows.repartition("file_name").sortWithinPartitions("file_name", "row_index")
     .select("file_name", F.col("row_index").cast("string").alias("row_index"), *RAW_TEXT_FIELDS)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("header", True).option("encoding", ENCODING)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .partitionBy("file_name").csv(path))


def scan_quote_files(spark: SparkSession, path: str) -> DataFrame:
    """Read exported files back: header skipped, fields bound by position as text."""
    apply_runtime_conf(spark)
    schema = T.StructType(CSV_SCHEMA.fields + [T.StructField("file_name", T.StringType())])
    df = (spark.read.schema(schema).option("header", True).option("encoding", ENCODING)
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
          .option("enforceSchema", True).csv(path))
    return df.select("file_name", F.col("row_index").cast("bigint").alias("row_index"),
                     *RAW_TEXT_FIELDS)
