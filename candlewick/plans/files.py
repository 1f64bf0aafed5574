"""Quote file jobs: export trading days as dated GBK CSV files and scan them back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from candlewick.session import run_dir
from candlewick.sources import quote_csv
from candlewick.sources.tables import Tables

START = dt.date(2024, 12, 23)
END = dt.date(2025, 12, 31)


def export_quotes(spark: SparkSession, root: str, path: str, start: dt.date = START,
                  end: dt.date = END) -> None:
    t = Tables(spark, root)
    quote_csv.write_quote_files(quote_csv.export_rows(t.raw_quotes, t.trading_days, start, end), path)


def quote_csv_export(spark: SparkSession, root: str, start: dt.date = START,
                     end: dt.date = END) -> DataFrame:
    """Export the range and return the exported lines as written."""
    path = f"{run_dir(spark, 'quote_csv_export')}/quotes"
    export_quotes(spark, root, path, start, end)
    return quote_csv.scan_quote_files(spark, path)


def quote_csv_scan(spark: SparkSession, root: str, start: dt.date = START,
                   end: dt.date = END) -> DataFrame:
    """Build the dated files as the export does, then scan every file back."""
    path = f"{run_dir(spark, 'quote_csv_scan')}/quotes"
    export_quotes(spark, root, path, start, end)
    return quote_csv.scan_quote_files(spark, path)
