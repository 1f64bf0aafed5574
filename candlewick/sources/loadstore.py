"""The stored tables a load job reads and writes.

A load store is one folder. Small tables (names, factor changes) are kept as snapshot
folders and the newest one is current; until there is one, the seed folder's copy is.
Factors are stored as changes with the day from which they hold, so that a day which
lands late gets the factors of its own time. Bars: the store keeps only the
days that loads have written, as one day-partitioned table; every other day
reads through to the seed folder's bars, so a new store never copies the bar
history. Bars, audit, rejects and progress rows are kept by day, and a load names the
days it stores, so rerunning a day replaces its rows even when there are none now.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators.bars import dedupe_bars
from candlewick.operators.factors import factors_on
from candlewick.sources.store import DayBatch, newest_snapshot, read_days, write_snapshot
from candlewick.sources.tables import SCHEMAS, read_table

FACTOR_CHANGES = "code string, feed_date date, factor_day date, factor decimal(18,8)"


class LoadStore:
    def __init__(self, spark: SparkSession, root: str, seed_root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed_root = seed_root

    # small tables ---------------------------------------------------------
    def names(self) -> DataFrame:
        """Stored names of securities."""
        stored = newest_snapshot(self.spark, self.root, "security_master", SCHEMAS["security_master"])
        return read_table(self.spark, self.seed_root, "security_master") if stored is None else stored

    def write_names(self, df: DataFrame) -> None:
        write_snapshot(df, self.root, "security_master")

    def factor_changes(self) -> DataFrame:
        """Factors that notices set, and the feed date from which each holds."""
        stored = newest_snapshot(self.spark, self.root, "factor_changes", FACTOR_CHANGES)
        return self.spark.createDataFrame([], FACTOR_CHANGES) if stored is None else stored

    def record_factors(self, changes: DataFrame, start: dt.date, end: dt.date) -> None:
        """Store ``changes`` as all there are with a feed date in ``[start, end]``."""
        others = self.factor_changes().where(~F.col("feed_date").between(F.lit(start), F.lit(end)))
        write_snapshot(others.unionByName(changes), self.root, "factor_changes")

    def first_factors(self) -> DataFrame:
        """The factors from before any load into this store."""
        return read_table(self.spark, self.seed_root, "stock_factors")

    def factors(self, day: dt.date | None = None) -> DataFrame:
        """The factor of every code in force on ``day``, or after all loads."""
        return factors_on(self.first_factors(), self.factor_changes(), day)

    # tables kept by day -----------------------------------------------------
    def bars(self) -> DataFrame:
        """The days that loads stored, and the seed's bars (repeats removed) on all other days.

        A day filter on the result reaches both scans: partition pruning on the
        store's table and a pushed filter on the seed's.
        """
        seed = dedupe_bars(read_table(self.spark, self.seed_root, "daily_bars"))
        return read_days(self.spark, self.root, SCHEMAS["daily_bars"], seed, "bars")

    def batch(self, days: list[dt.date]) -> DayBatch:
        """A write that replaces ``days`` whole in the tables it is given; the seed is never written."""
        return DayBatch(self.spark, self.root, days)

    def read_days(self, table: str, schema) -> DataFrame:
        return read_days(self.spark, self.root, schema, table=table)
