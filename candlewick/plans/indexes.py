"""Stored helpers beside the bars: running totals, daily summaries and a copy laid out by code.

Each answers questions about long spans from few rows: a period's means from two rows a
code, a year's distribution from one summary a day, and one code's history from one file.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.operators.bars import dedupe_bars
from candlewick.plans.bars import adjusted_as_of, appended_bars
from candlewick.session import run_dir
from candlewick.sources.store import DayBatch, read_days, write_day_partitions
from candlewick.sources.tables import BAR_COLUMNS, Tables

TOTALS = "code string, day date, close_total decimal(28,4), amount_total decimal(32,2), bars bigint"
SUMMARIES = "day date, bars bigint, codes binary, amount binary, rate binary"
SKETCH_SIZE = 800  # of a quantile summary; its ranks are within 0.5 % or so
PERIODS = ("month", "quarter", "year")


class RunningTotals:
    """Sums of each code's closes and amounts up to every bar, stored by day in the folder ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def read(self) -> DataFrame:
        return read_days(self.spark, self.root, TOTALS, table="totals")

    def update(self, bars: DataFrame, since: dt.date | None = None) -> None:
        """Bring the totals up to date with ``bars``, whose days before ``since``, if given, haven't changed.

        Totals before that day stay as stored, and the later ones go on from them.
        """
        stored, from_day = self.read(), F.lit(True) if since is None else F.col("day") >= F.lit(since)
        before = (stored.where(~from_day).groupBy("code")
                  .agg(F.max_by(F.struct("close_total", "amount_total", "bars"), "day").alias("before")))
        running = Window.partitionBy("code").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
        new = dedupe_bars(bars.where(from_day)).join(before, "code", "left")
        totals = new.select("code", "day", *[
            (F.sum(value).over(running) + F.coalesce(f"before.{total}", F.lit(0))).cast(kind).alias(total)
            for value, total, kind in ((F.col("close"), "close_total", "decimal(28,4)"),
                                       (F.col("amount"), "amount_total", "decimal(32,2)"), (F.lit(1), "bars", "bigint"))])
        days = bars.where(from_day).select("day").union(stored.where(from_day).select("day")).distinct().collect()
        if days:  # at most one for each date
            batch = DayBatch(self.spark, self.root, [row["day"] for row in days])
            batch.write(totals, "totals")
            batch.commit()


def sums_between(totals: DataFrame, after: dt.date, last: dt.date) -> DataFrame:
    """(code, close_sum, amount_sum, rows) of the bars after ``after`` up to ``last``, from two rows a code."""
    values = {"close_total": "close_sum", "amount_total": "amount_sum", "bars": "rows"}
    ends = totals.where(F.col("day") <= F.lit(last)).groupBy("code").agg(
        F.max_by(F.struct(*values), "day").alias("to"),
        F.max_by(F.struct(*values), F.when(F.col("day") <= F.lit(after), F.col("day"))).alias("from"))
    return ends.select("code", *[(F.col(f"to.{c}") - F.coalesce(f"from.{c}", F.lit(0))).alias(name)
                                 for c, name in values.items()]).where(F.col("rows") > 0)


def running_totals(spark: SparkSession, root: str) -> DataFrame:
    """Running totals of the stored bars, brought up to date after the landed quotes replaced their days."""
    t, folder = Tables(spark, root), run_dir(spark, "running_totals")
    totals = RunningTotals(spark, folder)
    totals.update(t.daily_bars)
    write_day_partitions(adjusted_as_of(t), f"{folder}/bars")
    bars = appended_bars(spark, f"{folder}/bars", t.daily_bars)
    first = spark.read.schema(t.daily_bars.schema).parquet(f"{folder}/bars").agg(F.min("day")).first()[0]
    if first is not None:
        totals.update(bars, first)
    return totals.read()


def store_summaries(bars: DataFrame, root: str, days: list[dt.date]) -> None:
    """Summarize ``days`` of ``bars`` and store them in the folder ``root``, replacing only these days."""
    own = dedupe_bars(bars.where(F.col("day").isin(days)))
    summaries = own.groupBy("day").agg(
        F.count("*").alias("bars"), F.hll_sketch_agg("code", 12).alias("codes"),
        *[F.kll_sketch_agg_double(F.col(c).cast("double"), F.lit(SKETCH_SIZE)).alias(c) for c in ("amount", "rate")])
    batch = DayBatch(bars.sparkSession, root, days)
    batch.write(summaries, "summaries")
    batch.commit()


def summarize_ranges(spark: SparkSession, root: str, quantiles: list[float]) -> DataFrame:
    """Bars, codes and quantiles of amount and rate of every month, quarter and year, from stored summaries alone."""
    periods = F.explode(F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("day", p).alias("period_start")) for p in PERIODS]))
    merged = (read_days(spark, root, SUMMARIES, table="summaries").select("*", periods.alias("p"))
              .groupBy("p.period", "p.period_start")
              .agg(F.sum("bars").alias("bars"), F.hll_sketch_estimate(F.hll_union_agg("codes")).alias("codes"),
                   *[F.kll_merge_agg_double(c, F.lit(SKETCH_SIZE)).alias(c) for c in ("amount", "rate")]))
    ranks = F.array(*map(F.lit, quantiles))
    values = F.explode(F.arrays_zip(ranks.alias("q"), *[
        F.kll_sketch_get_quantile_double(c, ranks).alias(c) for c in ("amount", "rate")])).alias("v")
    return merged.select("period", "period_start", "bars", "codes", values).select(
        "period", "period_start", "v.q", "bars", "codes", "v.amount", "v.rate")


def range_summaries(spark: SparkSession, root: str, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """How amounts and daily changes spread over every month, quarter and year."""
    bars, folder = Tables(spark, root).daily_bars, run_dir(spark, "range_summaries")
    store_summaries(bars, folder, [row["day"] for row in bars.select("day").distinct().collect()])
    return summarize_ranges(spark, folder, list(quantiles))


def write_bars_by_code(bars: DataFrame, path: str, files: int = 32) -> DataFrame:
    """Write ``bars`` to the new folder ``path`` as a table in which each code's bars are one stretch of one file.

    The table is bucketed by code, so windows and joins by code need no shuffle. ``files``
    should grow with the market: a file holds the whole history of its codes.
    """
    name = f"bars_by_code_{uuid.uuid4().hex}"
    (dedupe_bars(bars).repartition(files, "code").write.format("parquet").option("path", path)
     .bucketBy(files, "code").sortBy("code", "day").saveAsTable(name))
    return bars.sparkSession.table(name)


def bar_store_by_code(spark: SparkSession, root: str) -> DataFrame:
    """The stored bars laid out by code, each with the file that holds it and its place there."""
    stored = write_bars_by_code(Tables(spark, root).daily_bars, f"{run_dir(spark, 'bar_store_by_code')}/bars")
    return stored.select(*BAR_COLUMNS, F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("file_row"))
