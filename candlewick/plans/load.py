"""Load jobs: the daily load, the resumable backfill and the load audit.

The daily load runs the steps in their required order: stage the day's quotes
(rejects kept with reasons), refresh factors from the day's notices, adjust
with the refreshed factors, replace the day in the bars table, add names of
new securities, and write the audit row last. Every write replaces what a
previous run of the same day wrote, so a rerun changes nothing.

The backfill reaches the same bars as running the daily load day after day,
but computes whole chunks of days at once: the factor in force for a code on a
day is the refresh of its latest eligible notice up to that day (an as-of join),
else its stored factor. Finished days are recorded, so a restart resumes at the
first unfinished chunk.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.functions.parsing import compact_date
from candlewick.operators import adjust as adj
from candlewick.operators import factors as fx
from candlewick.operators import quotes as qt
from candlewick.operators import securities as sec
from candlewick.operators.backtest import backtest_selections, backtest_sums, selections_of_sums
from candlewick.operators.calendar import date_spine, trading_days
from candlewick.operators.revisions import known_differences, known_selections, revised_selections
from candlewick.params import DEFAULT_PARAMS, ScreenParams
from candlewick.session import run_dir
from candlewick.sources.loadstore import LoadStore
from candlewick.sources.store import read_snapshot, write_snapshot
from candlewick.sources.tables import BAR_COLUMNS, Tables

AUDIT_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("is_trading_day", T.BooleanType()),
    T.StructField("received", T.LongType()), T.StructField("rejected", T.LongType()),
    T.StructField("loaded", T.LongType())])
PROGRESS_SCHEMA = T.StructType([T.StructField("day", T.DateType()),
                                T.StructField("finished_at", T.TimestampType())])


def _day_text(c: str = "trade_date"):
    return compact_date(F.col(c))


def _received(raw: DataFrame) -> DataFrame:
    return (raw.select(_day_text().alias("day"), "ts_code").where(F.col("day").isNotNull())
            .groupBy("day").agg(F.count_distinct("ts_code").alias("received")))


def _count_by_day(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy("day").agg(F.count(F.lit(1)).alias(name))


def resolved_versions(raw: DataFrame, folder: str) -> DataFrame:
    """The latest version of each quote key, typed and with its reject reason, resolved once and written."""
    latest = qt.stage(qt.latest_versions(raw))
    return read_snapshot(raw.sparkSession, write_snapshot(latest, folder, "versions"), latest.schema)


def audit_rows(spark: SparkSession, raw: DataFrame, calendar: DataFrame, rejects: DataFrame,
               loaded: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """One audit row per calendar date of ``[start, end]``; dates with nothing give zeros."""
    spine = date_spine(spark, start, end)
    td = trading_days(calendar).withColumn("is_trading_day", F.lit(True))
    rej = _count_by_day(rejects.select(_day_text().alias("day")), "rejected")
    out = (spine.join(td, "day", "left").join(_received(raw), "day", "left")
           .join(rej, "day", "left").join(_count_by_day(loaded, "loaded"), "day", "left"))
    return out.select("day", F.coalesce("is_trading_day", F.lit(False)).alias("is_trading_day"),
                      *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                        for c in ("received", "rejected", "loaded")])


def load_audit(spark: SparkSession, root: str, start: dt.date = dt.date(2024, 12, 23),
               end: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    """Audit of the landed range: trading flag, quotes received, rejected and loaded."""
    t = Tables(spark, root)
    in_range = F.col("trade_date").between(start.strftime("%Y%m%d"), end.strftime("%Y%m%d"))
    raw = t.raw_quotes.where(in_range)
    folder = run_dir(spark, "load_audit")
    latest = resolved_versions(raw, folder)
    loaded = adj.adjust_as_of(latest.where(F.col("reason") == "").drop("reason"), fx.validity_ranges(t.factor_history))
    rows = audit_rows(spark, latest, t.trading_days, latest.where(F.col("reason") != ""), loaded, start, end)
    path = f"{folder}/audit"
    rows.repartition(1).write.parquet(path)  # one row for each date
    return spark.read.schema(AUDIT_SCHEMA).parquet(path)


def run_daily_load(spark: SparkSession, tables_root: str, store: LoadStore, day: dt.date) -> DataFrame:
    """Load one day into ``store`` and return the day's bars as stored."""
    t = Tables(spark, tables_root)
    text = day.strftime("%Y%m%d")
    raw = t.raw_quotes.where(F.col("trade_date") == text)
    is_trading = trading_days(t.trading_days).where(F.col("day") == F.lit(day)).limit(1).count() > 0
    batch = store.batch([day])
    if not is_trading:
        nothing = spark.createDataFrame([], "day date")
        batch.write(audit_rows(spark, raw, t.trading_days, qt.rejected_quotes(raw), nothing, day, day), "audit")
        batch.commit()
        return spark.createDataFrame([], t.daily_bars.schema)

    # 1. staging and rejects, both read from the day's resolved quotes
    latest = resolved_versions(raw, store.root)
    staged = latest.where(F.col("reason") == "").select(*qt.STAGED_COLUMNS)
    rejects = latest.where(F.col("reason") != "").select("day", "ts_code", "trade_date",
                                                         "landed_at", "reason")
    batch.write(rejects.withColumn("day", F.lit(day)), "rejects")
    # 2. factors refreshed from the day's notices, before any adjustment
    store.record_factors(fx.notice_factors(t.dividend_notices, t.factor_history, day, day), day, day)
    # 3. adjust and replace the day's bars
    bars = batch.write(adj.adjust_with_current(staged, store.factors(day)), "bars")
    # 4. names of new securities
    store.write_names(sec.sync_securities(store.names(), store.factors(), t.code_listings))
    # 5. audit last
    batch.write(audit_rows(spark, latest, t.trading_days, rejects, bars, day, day), "audit")
    batch.commit()
    return bars


def daily_load(spark: SparkSession, root: str, day: dt.date = dt.date(2025, 6, 16),
               store: str | None = None) -> DataFrame:
    """Load one day. Loads into the same ``store`` folder add up; without one, a new store is made."""
    store = LoadStore(spark, store or run_dir(spark, "daily_load"), root)
    return run_daily_load(spark, root, store, day)


def factor_ranges(changes: DataFrame) -> DataFrame:
    """Factor changes with ``until``, the feed date of the code's next one."""
    by_code = Window.partitionBy("code").orderBy("feed_date")
    return changes.withColumn("until", F.lead("feed_date").over(by_code))


def with_daily_factor(quotes: DataFrame, first_factors: DataFrame, ranges: DataFrame) -> DataFrame:
    """Typed quotes with the ``factor`` that day-by-day loads apply, null where a code has none."""
    q = quotes.alias("q")
    r = ranges.alias("r")
    cond = ((F.col("q.code") == F.col("r.code")) & (F.col("q.day") >= F.col("r.feed_date"))
            & (F.col("r.until").isNull() | (F.col("q.day") < F.col("r.until"))))
    with_notice = q.join(r, cond, "left").select("q.*", F.col("r.factor").alias("notice_factor"))
    stored = first_factors.dropDuplicates(["code"]).select("code", F.col("factor").alias("stored_factor"))
    return (with_notice.join(stored, "code", "left")
            .withColumn("factor", F.coalesce("notice_factor", "stored_factor")).drop("notice_factor", "stored_factor"))


def backfill_bars(staged_with_keys: DataFrame, first_factors: DataFrame, ranges: DataFrame) -> DataFrame:
    """Bars as the day-by-day loads would have stored them."""
    return adj.apply_factor(with_daily_factor(staged_with_keys, first_factors, ranges).where(F.col("factor").isNotNull()))


def run_backfill(spark: SparkSession, tables_root: str, store: LoadStore, start: dt.date,
                 end: dt.date, chunk_days: int = 64, trading_only: bool = False) -> DataFrame:
    """Load every landed trade date of ``[start, end]`` in day order, chunk by chunk.

    With ``trading_only``, quotes of days that the calendar lacks are left out.

    Each chunk replaces its days whole in the bars table and records them as
    finished with their audit rows, all at once. A restart skips finished days. A day
    that lands late gets the factors that a run in day order would have given it.
    """
    t = Tables(spark, tables_root)
    raw = t.raw_quotes.where(F.col("trade_date").between(start.strftime("%Y%m%d"),
                                                         end.strftime("%Y%m%d")))
    days = [r["day"] for r in raw.select(_day_text().alias("day")).where(F.col("day").isNotNull())
            .distinct().orderBy("day").collect()]
    if trading_only:
        trading = {r["day"] for r in trading_days(t.trading_days).collect()}
        days = [d for d in days if d in trading]
    done = {r["day"] for r in store.read_days("progress", PROGRESS_SCHEMA).select("day").collect()}
    todo = [d for d in days if d not in done]
    store.record_factors(fx.notice_factors(t.dividend_notices, t.factor_history, start, end), start, end)
    ranges = factor_ranges(store.factor_changes())
    for i in range(0, len(todo), chunk_days):
        chunk = todo[i:i + chunk_days]
        lo, hi = chunk[0], chunk[-1]
        chunk_raw = raw.where(F.col("trade_date").between(lo.strftime("%Y%m%d"), hi.strftime("%Y%m%d")))
        latest = resolved_versions(chunk_raw, store.root)
        staged = latest.where(F.col("reason") == "").drop("reason")
        batch = store.batch(chunk)
        bars = batch.write(backfill_bars(staged, store.first_factors(), ranges).where(F.col("day").isin(chunk)), "bars")
        audit = audit_rows(spark, latest, t.trading_days, latest.where(F.col("reason") != ""), bars, lo, hi)
        batch.write(audit.where(F.col("day").isin(chunk)), "audit")
        batch.write(spark.createDataFrame([(d,) for d in chunk], "day date")
                    .withColumn("finished_at", F.current_timestamp()), "progress")
        batch.commit()
    store.write_names(sec.sync_securities(store.names(), store.factors(), t.code_listings))
    return store.bars().where(F.col("day").isin(days)).select(*BAR_COLUMNS)


def daily_load_backfill(spark: SparkSession, root: str, start: dt.date = dt.date(2024, 12, 23),
                        end: dt.date = dt.date(2025, 12, 31), store: str | None = None) -> DataFrame:
    """Load every landed day of a range, into the ``store`` folder if one is given."""
    store = LoadStore(spark, store or run_dir(spark, "daily_load_backfill"), root)
    return run_backfill(spark, root, store, start, end)


def load_and_screen(spark: SparkSession, root: str, first: dt.date = dt.date(2024, 12, 23),
                    last: dt.date = dt.date(2025, 12, 31), store: str | None = None,
                    p: ScreenParams = DEFAULT_PARAMS) -> DataFrame:
    """The daily operation over a range: load each trading day, then screen as of that day.

    Returns as_of, code, name, peak, later_high of every selection. A load changes only
    its own day and a screen reads no later one, so all screens are answered from the
    store in one job once the days are loaded. Later runs on the same ``store`` folder
    extend it, and days loaded before stay as they are.
    """
    kept = LoadStore(spark, store or run_dir(spark, "load_and_screen"), root)
    run_backfill(spark, root, kept, first, last, trading_only=True)
    t = Tables(spark, root)
    selected = backtest_selections(kept.bars(), t.trading_days, first, last, p)
    stored_names = t.security_master.select("code", "name")
    listed = t.code_listings.groupBy("code").agg(F.min("name").alias("listed_name"))
    return (selected.join(stored_names, "code", "left").join(listed, "code", "left")
            .select("as_of", "code", F.coalesce("name", "listed_name").alias("name"), "peak", "later_high"))


def selection_revisions(spark: SparkSession, root: str, first: dt.date = dt.date(2024, 12, 23),
                        last: dt.date = dt.date(2025, 12, 31), p: ScreenParams = DEFAULT_PARAMS) -> DataFrame:
    """Screen selections of a range that differ from what was selected on the evening itself.

    The final selections are those of ``load_and_screen``. On the evening only the files
    landed by then were known; late and corrected ones change later what was selected.
    """
    store = LoadStore(spark, run_dir(spark, "selection_revisions"), root)
    run_backfill(spark, root, store, first, last, trading_only=True)
    t = Tables(spark, root)
    raw = t.raw_quotes.where(F.col("trade_date").between(first.strftime("%Y%m%d"), last.strftime("%Y%m%d")))
    ranges = factor_ranges(store.factor_changes())
    differences = known_differences(raw, t.daily_bars, t.trading_days,
                                    lambda quotes: with_daily_factor(quotes, store.first_factors(), ranges))
    # both screens read the same sums and bars, so these are written once
    bars = store.bars()
    sums, b = backtest_sums(bars, t.trading_days, first, last, p, keep_days=p.baseline_days)
    differences, sums, b = (read_snapshot(spark, write_snapshot(df, store.root, name), df.schema) for name, df in
                            (("differences", differences), ("period_sums", sums), ("screened_bars", b)))
    known = known_selections(bars, sums, b, t.trading_days, differences, first, last, p)
    return revised_selections(selections_of_sums(bars, sums, b, p), known)
