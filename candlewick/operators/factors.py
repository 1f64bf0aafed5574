"""Back-adjustment factor operators.

The factor history holds a few rows per symbol (one per corporate action), so
every per-symbol step here is small; the large side is always the quotes or
bars that the factors are applied to (see ``operators.adjust``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.operators.asof import join_latest_before
from candlewick.operators.calendar import day_ordinals
from candlewick.functions.parsing import code_of_symbol, decimal_from_text, symbol_of
from candlewick.params import REFRESH_EXCHANGES
from candlewick.sources.tables import FACTOR


def parse_history(history: DataFrame) -> DataFrame:
    """Factor history with the date part and an exact decimal factor, one row per
    symbol and day (repeats collapse; of two rows on one day the later wins)."""
    typed = history.select(
        "symbol", "date", F.to_date("date").alias("day"),
        decimal_from_text(F.col("hfq_factor"), FACTOR.simpleString()).alias("factor"))
    picked = typed.groupBy("symbol", "day").agg(F.max(F.struct("date", "factor")).alias("v"))
    return picked.select("symbol", "day", F.col("v.date").alias("date"),
                         F.col("v.factor").alias("factor"))


def validity_ranges(history: DataFrame) -> DataFrame:
    """Non-overlapping ``[valid_from, valid_to)`` ranges per symbol; the last is open."""
    parsed = parse_history(history)
    by_symbol = Window.partitionBy("symbol").orderBy("day")
    return parsed.select(
        "symbol", code_of_symbol(F.col("symbol")).alias("code"),
        F.upper(F.substring("symbol", 1, 2)).alias("exchange"),
        F.col("day").alias("valid_from"),
        F.lead("day").over(by_symbol).alias("valid_to"),
        "factor")


def factor_as_of(history: DataFrame, as_of: dt.date) -> DataFrame:
    """Per symbol, the newest history row dated on or before ``as_of``."""
    parsed = parse_history(history).where(F.col("day") <= F.lit(as_of))
    newest = parsed.groupBy("symbol").agg(F.max(F.struct("day", "factor")).alias("v"))
    return newest.select("symbol", code_of_symbol(F.col("symbol")).alias("code"),
                         F.col("v.day").alias("day"), F.col("v.factor").alias("factor"))


def eligible_notices(notices: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Notices of SH or SZ (exact spelling) with feed date in ``[start, end]``."""
    return (notices.where(F.col("feed_date").between(F.lit(start), F.lit(end))
                          & F.col("exchange").isin(*REFRESH_EXCHANGES))
            .select("code", "exchange", symbol_of(F.col("exchange"), F.col("code")).alias("symbol"),
                    "feed_date")
            .distinct())


def latest_factor(notices: DataFrame, history: DataFrame, start: dt.date,
                  as_of: dt.date) -> DataFrame:
    """Newest history factor as of ``as_of`` for each symbol noticed in ``[start, as_of]``."""
    symbols = eligible_notices(notices, start, as_of).select("symbol").distinct()
    noticed = history.join(symbols, "symbol", "left_semi")
    return factor_as_of(noticed, as_of).select("symbol", "code", "day", "factor")


def notice_factors(notices: DataFrame, history: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """(code, feed_date, factor_day, factor) that each eligible notice of ``[start, end]`` sets.

    A notice sets the newest history factor dated on or before its feed date; without
    one it sets nothing.
    """
    elig = eligible_notices(notices, start, end)
    ranges = validity_ranges(history).select("symbol", "valid_from", "valid_to", "factor")
    cond = ((elig["symbol"] == ranges["symbol"]) & (elig["feed_date"] >= ranges["valid_from"])
            & (ranges["valid_to"].isNull() | (elig["feed_date"] < ranges["valid_to"])))
    return (elig.join(ranges, cond).groupBy("code", "feed_date")
            .agg(F.max(F.struct("valid_from", "factor")).alias("v"))
            .select("code", "feed_date", F.col("v.valid_from").alias("factor_day"), "v.factor"))


def factors_on(first: DataFrame, changes: DataFrame, day: dt.date | None = None) -> DataFrame:
    """(day, code, factor) in force on ``day`` (by default after all changes).

    ``changes`` are of ``notice_factors``; codes that they don't mention keep their ``first`` factor.
    """
    known = changes if day is None else changes.where(F.col("feed_date") <= F.lit(day))
    last = (known.groupBy("code").agg(F.max(F.struct("feed_date", "factor_day", "factor")).alias("v"))
            .select("code", F.col("v.factor_day").alias("day"), "v.factor"))
    return upsert_factors(first, last)


def one_per_code(factors: DataFrame) -> DataFrame:
    """Reduce factor rows to one per code (the newest day, then the larger factor)."""
    picked = factors.groupBy("code").agg(F.max(F.struct("day", "factor")).alias("v"))
    return picked.select(F.col("v.day").alias("day"), "code", F.col("v.factor").alias("factor"))


def upsert_factors(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Stored factors with fresh ones replacing or adding their codes."""
    fresh_one = one_per_code(fresh.select("code", "day", "factor"))
    kept = stored.dropDuplicates(["code"]).join(fresh_one.select("code"), "code", "left_anti")
    return kept.select("day", "code", "factor").unionByName(fresh_one)


def rebuild_factors(history: DataFrame, as_of: dt.date) -> DataFrame:
    """The current factor of every code with history, as of ``as_of``."""
    return one_per_code(factor_as_of(history, as_of))


def code_history_as_of(history: DataFrame, as_of: dt.date) -> DataFrame:
    """Per code, the newest row of its ``sh`` or ``sz`` symbol on or before ``as_of``."""
    main = history.where(F.substring("symbol", 1, 2).isin("sh", "sz"))
    return one_per_code(factor_as_of(main, as_of))


def stale_factor_codes(stored: DataFrame, history: DataFrame, as_of: dt.date) -> DataFrame:
    """Stored factors that differ from the history as of ``as_of``, or lack history."""
    hist = code_history_as_of(history, as_of).select(
        "code", F.col("day").alias("history_day"), F.col("factor").alias("history_factor"))
    joined = stored.dropDuplicates(["code"]).join(hist, "code", "left")
    return (joined.where(F.col("history_factor").isNull()
                         | (F.col("factor") != F.col("history_factor")))
            .select("code", F.col("day").alias("stored_day"), F.col("factor").alias("stored_factor"),
                    "history_day", "history_factor"))


def skipped_notices(notices: DataFrame, history: DataFrame) -> DataFrame:
    """Notices the refresh ignores for their exchange field, and what history they miss."""
    skipped = notices.where(~F.coalesce(F.col("exchange").isin(*REFRESH_EXCHANGES), F.lit(False)))
    grouped = skipped.groupBy("code", "ex_date", "exchange").agg(
        F.min("feed_date").alias("first_feed_date"))
    main = (history.where(F.substring("symbol", 1, 2).isin("sh", "sz"))
            .select(code_of_symbol(F.col("symbol")).alias("code"), F.to_date("date").alias("day")))
    codes = main.select("code").distinct().withColumn("has_history", F.lit(True))
    code_days = (main.select("code", F.col("day").alias("ex_date")).distinct()
                 .withColumn("factor_on_ex_date", F.lit(True)))
    return (grouped.join(codes, "code", "left").join(code_days, ["code", "ex_date"], "left")
            .select("code", "ex_date", "exchange", "first_feed_date",
                    F.coalesce("has_history", F.lit(False)).alias("has_history"),
                    F.coalesce("factor_on_ex_date", F.lit(False)).alias("factor_on_ex_date")))


def notice_factor_lag(notices: DataFrame, history: DataFrame, calendar: DataFrame,
                      start: dt.date, end: dt.date) -> DataFrame:
    """Per eligible notice (SH or SZ, feed date in ``[start, end]``), keyed by code,
    exchange and ex-date: its first feed date, the first factor history day on or
    after the ex-date, and ``lag_days``, the stored trading days after the ex-date
    up to that day (0 when the history row is dated on the ex-date; null when the
    history has no such row yet).
    """
    elig = (notices.where(F.col("feed_date").between(F.lit(start), F.lit(end))
                          & F.col("exchange").isin(*REFRESH_EXCHANGES)
                          & F.col("ex_date").isNotNull())
            .groupBy("code", "exchange", "ex_date").agg(F.min("feed_date").alias("first_feed_date"))
            .withColumn("symbol", symbol_of(F.col("exchange"), F.col("code"))))
    days = parse_history(history).select(F.col("symbol").alias("h_symbol"), F.col("day").alias("h_day"))
    cond = (F.col("symbol") == F.col("h_symbol")) & (F.col("h_day") >= F.col("ex_date"))
    firsts = (elig.join(days, cond, "left")
              .groupBy("code", "exchange", "ex_date", "first_feed_date")
              .agg(F.min("h_day").alias("factor_day")))
    ords = day_ordinals(calendar, firsts.select(F.col("ex_date").alias("day"))
                        .unionByName(firsts.select(F.col("factor_day").alias("day")))
                        .where(F.col("day").isNotNull()).distinct())
    at_ex = ords.select(F.col("day").alias("ex_date"), F.col("n_le").alias("n_ex"))
    at_factor = ords.select(F.col("day").alias("factor_day"), F.col("n_le").alias("n_factor"))
    return (firsts.join(at_ex, "ex_date", "left").join(at_factor, "factor_day", "left")
            .select("code", "exchange", "ex_date", "first_feed_date", "factor_day",
                    (F.col("n_factor") - F.col("n_ex")).cast("int").alias("lag_days")))


def factor_steps(history: DataFrame, notices: DataFrame) -> DataFrame:
    """Each date after a symbol's first history row on which its factor changes.

    ``step_ratio`` is the new factor over the previous one (a cash dividend or a
    bonus issue raises the back-adjustment factor); ``noticed`` says whether a
    dividend notice of the same code carries that date as its ex-date. The
    notice's exchange field is not required to match, since it is sometimes
    missing or misspelt; steps without any notice show factor changes the
    notice-driven refresh never hears about.

    A window partition is one symbol's history (one row per corporate action);
    the notice lookup is a join on ``(code, day)`` over distinct ex-dates.
    """
    parsed = parse_history(history)
    by_symbol = Window.partitionBy("symbol").orderBy("day")
    steps = (parsed.select("symbol", "day", "factor",
                           F.lag("factor").over(by_symbol).alias("prev_factor"))
             .where(F.col("prev_factor").isNotNull() & (F.col("factor") != F.col("prev_factor")))
             .withColumn("code", code_of_symbol(F.col("symbol"))))
    ex_dates = (notices.where(F.col("ex_date").isNotNull())
                .select("code", F.col("ex_date").alias("day")).distinct()
                .withColumn("noticed", F.lit(True)))
    return (steps.join(ex_dates, ["code", "day"], "left")
            .select("symbol", "code", F.col("day").alias("step_date"), "prev_factor", "factor",
                    F.try_divide(F.col("factor").cast("double"),
                                 F.col("prev_factor").cast("double")).alias("step_ratio"),
                    F.coalesce(F.col("noticed"), F.lit(False)).alias("noticed")))


def plan_check(notices: DataFrame, quotes: DataFrame, history: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Adjustment ratio that each notice's plan implies, against the factor's step on its ex-date.

    ``quotes`` are staged quotes with ``ts_code``. A plan gives cash, bonus shares and
    transferred shares per ten shares held; with the last close before the ex-date they
    imply how far the price falls. Either ratio is null where its inputs are missing.
    """
    key = ["code", "ex_date", "exchange", "plan"]
    part = {name: decimal_from_text(F.regexp_extract("plan", word + r"([0-9]+(?:\.[0-9]+)?)", 1), "decimal(18,8)")
            for name, word in (("cash", "派"), ("bonus", "送"), ("transferred", "转增"))}
    plans = notices.select(*key).distinct().select(
        "*", F.concat("code", F.lit("."), F.upper("exchange")).alias("ticker"), *[c.alias(n) for n, c in part.items()])
    closes = quotes.select(F.upper("ts_code").alias("ticker"), "day", "close")
    before = join_latest_before(plans, closes, "ticker", "ex_date", "day", ["close"])
    cash, bonus, transferred = (F.coalesce(F.col(n), F.lit(0)).cast("decimal(18,8)") for n in part)
    ten_after = F.col("close") * 10 - cash
    implied = F.when(F.coalesce(*part).isNotNull() & (ten_after > 0),
                     F.col("close").cast("double") * (10 + bonus + transferred).cast("double") / ten_after.cast("double"))
    by_symbol = Window.partitionBy("symbol").orderBy("day")
    steps = parse_history(history).select(
        F.lower("symbol").alias("symbol"), F.col("day").alias("step_day"),
        F.try_divide(F.col("factor").cast("double"), F.lag("factor").over(by_symbol).cast("double")).alias("factor_step"))
    return (before.withColumn("implied_ratio", implied)
            .join(steps, (symbol_of(F.col("exchange"), F.col("code")) == F.col("symbol"))
                  & (F.col("ex_date") == F.col("step_day")), "left")
            .select(*key, "implied_ratio", "factor_step",
                    (F.abs(F.col("implied_ratio") - F.col("factor_step")) <= tolerance).alias("agrees")))
