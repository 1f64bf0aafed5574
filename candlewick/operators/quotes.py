"""Landed quote operators: version resolution, typing, rejects and monitoring.

A quote key is ``(ts_code, trade_date)``. The same key can land many times (an
intraday pull, a correction days later, a file landed twice); the version with
the greatest ``landed_at`` wins. Resolving it is one hash aggregation on the key
whose ``max`` over a struct combines map-side, so repeated versions collapse
before the shuffle and no key ever has to gather its rows in one place.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.parsing import (code_of_ts_code, compact_date, decimal_from_text,
                                          exchange_of_ts_code, is_decimal_text)
from candlewick.sources.tables import (AMOUNT, PRICE, RAW_TEXT_FIELDS, REQUIRED_NUMERIC,
                                       STAGED_COLUMNS, VOLUME)

KEY = ["ts_code", "trade_date"]
VALUE_FIELDS = [f for f in RAW_TEXT_FIELDS if f not in KEY]

# target type of each required field, used both to validate and to cast
FIELD_TYPES = {"open": PRICE, "high": PRICE, "low": PRICE, "close": PRICE, "rate": PRICE,
               "volume": VOLUME, "amount": "decimal(27,5)"}


def _type_name(t) -> str:
    return t if isinstance(t, str) else t.simpleString()


def field_ok(name: str) -> Column:
    return is_decimal_text(F.col(name), _type_name(FIELD_TYPES[name]))


def loadable(prefix: str = "") -> Column:
    """True when every required numeric field parses."""
    cond = F.lit(True)
    for f in REQUIRED_NUMERIC:
        cond = cond & is_decimal_text(F.col(prefix + f), _type_name(FIELD_TYPES[f]))
    return cond


def _version_struct(also: list[str]) -> Column:
    # Ordering of the struct decides the winner: latest landed_at first; inside
    # one version a loadable copy beats a copy with blanked fields; then values.
    return F.struct(F.col("landed_at"), loadable().alias("ok"),
                    *[F.col(f) for f in [*VALUE_FIELDS, "source_file", *also]])


def latest_versions(raw: DataFrame, key: list[str] | None = None, also: tuple[str, ...] = ()) -> DataFrame:
    """One row per quote key from its latest landed version, with the columns ``also``."""
    key = key or KEY
    picked = raw.groupBy(*key).agg(F.max(_version_struct(list(also))).alias("v"))
    return picked.select(*key, *[F.col("v")[f].alias(f) for f in
                                 ["landed_at", *VALUE_FIELDS, "source_file", *also] if f not in key])


def versions(raw: DataFrame) -> DataFrame:
    """One row per quote key and landed version."""
    return latest_versions(raw, KEY + ["landed_at"]).select(*KEY, "landed_at", *VALUE_FIELDS,
                                                            "source_file")


def reject_reason() -> Column:
    """Comma-separated failing fields of a version, empty when it loads."""
    parts = [F.when(compact_date(F.col("trade_date")).isNull(), F.lit("trade_date"))]
    parts += [F.when(~field_ok(f), F.lit(f)) for f in REQUIRED_NUMERIC]
    return F.concat_ws(",", *parts)


def stage(latest: DataFrame, *also: Column) -> DataFrame:
    """Typed quotes from resolved versions, with the reason column for rejects.

    Keeps ``ts_code`` and ``exchange`` beside the staged columns, and adds the
    expressions ``also`` over the raw fields.
    """
    return latest.select(
        "ts_code", "trade_date", "landed_at",
        code_of_ts_code(F.col("ts_code")).alias("code"),
        exchange_of_ts_code(F.col("ts_code")).alias("exchange"),
        compact_date(F.col("trade_date")).alias("day"),
        *[decimal_from_text(F.col(f), _type_name(FIELD_TYPES[f])).alias(f)
          for f in ["open", "high", "low", "close", "rate", "volume"]],
        (decimal_from_text(F.col("amount"), "decimal(27,5)") * 1000).cast(AMOUNT).alias("amount"),
        F.to_date("landed_at").alias("load_date"),
        reject_reason().alias("reason"), *also)


def staged_quotes(raw: DataFrame, keep_keys: bool = False) -> DataFrame:
    """Loadable quotes: latest version per key, rejects removed."""
    staged = stage(latest_versions(raw)).where(F.col("reason") == "")
    if keep_keys:
        return staged.drop("reason")
    return staged.select(*STAGED_COLUMNS)


def rejected_quotes(raw: DataFrame) -> DataFrame:
    """Keys whose latest version cannot load, with the failing fields."""
    return (stage(latest_versions(raw)).where(F.col("reason") != "")
            .select("ts_code", "trade_date", "landed_at", "reason"))


def daily_snapshot(raw: DataFrame, day: dt.date) -> DataFrame:
    """The whole market's raw rows for one trade date, latest version per ticker."""
    text = day.strftime("%Y%m%d")
    rows = raw.where(F.col("trade_date") == F.lit(text))
    return latest_versions(rows).select(*RAW_TEXT_FIELDS, "landed_at")


def quote_corrections(raw: DataFrame) -> DataFrame:
    """Fields that the latest version changed against the previous one.

    Copies inside one landed version collapse in a map-side partial aggregate
    before any shuffle; the window then sees one row per landed version of a
    key, which grows with the file landings of that day, not with row count.
    """
    compared = ["open", "high", "low", "close", "rate", "volume", "amount"]
    per_version = versions(raw)
    newest_first = Window.partitionBy(*KEY).orderBy(F.desc("landed_at"))
    ranked = per_version.select(
        *KEY, "landed_at", *compared,
        F.row_number().over(newest_first).alias("rn"),
        F.lead("landed_at").over(newest_first).alias("previous_landed_at"),
        *[F.lead(c).over(newest_first).alias("prev_" + c) for c in compared])
    changed = F.concat_ws(",", *[F.when(~F.col(c).eqNullSafe(F.col("prev_" + c)), F.lit(c))
                                 for c in compared])
    return (ranked.where((F.col("rn") == 1) & F.col("previous_landed_at").isNotNull())
            .select(*KEY, "previous_landed_at", F.col("landed_at").alias("latest_landed_at"),
                    changed.alias("changed"))
            .where(F.col("changed") != ""))


def late_files(raw: DataFrame) -> DataFrame:
    """File versions that landed after their trade day.

    Versions are found from three narrow columns first (one row per version
    after a map-side partial aggregate); the distinct-row count, which has to
    shuffle whole rows, then runs only on the rows of the late versions.
    """
    all_cols = ["row_index", *RAW_TEXT_FIELDS]
    version = ["source_file", "landed_at"]
    per_version = raw.groupBy(*version).agg(F.min("trade_date").alias("trade_date"))
    by_file = Window.partitionBy("source_file")
    days_late = F.datediff(F.to_date("landed_at"), compact_date(F.col("trade_date")))
    late = (per_version
            .withColumn("is_latest", F.col("landed_at") == F.max("landed_at").over(by_file))
            .withColumn("days_late", days_late.cast("int"))
            .where(F.col("days_late") > 0))
    rows = (raw.join(late.select(*version), version, "left_semi")
            .groupBy(*version).agg(F.count_distinct(F.struct(*all_cols)).alias("rows")))
    return (late.join(rows, version)
            .select("source_file", "landed_at", "days_late", "rows", "is_latest"))


def sanity_violations(staged: DataFrame) -> DataFrame:
    """One row per loadable quote and broken price or volume rule."""
    o, h, lo, c = (F.col(x) for x in ("open", "high", "low", "close"))
    rules = [
        ("high_below_body", (h < o) | (h < c)),
        ("low_above_body", (lo > o) | (lo > c)),
        ("nonpositive_price", (o <= 0) | (h <= 0) | (lo <= 0) | (c <= 0)),
        ("negative_volume", (F.col("volume") < 0) | (F.col("amount") < 0)),
    ]
    failing = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]),
                       lambda x: x.isNotNull())
    return staged.select("code", "day", F.explode(failing).alias("rule"))


def unadjusted_quotes(staged_with_keys: DataFrame, factors: DataFrame) -> DataFrame:
    """Loadable quotes whose code has no stored factor."""
    return (staged_with_keys.join(factors.select("code"), "code", "left_anti")
            .select("code", "day", "exchange"))


def intraday_files(raw: DataFrame) -> DataFrame:
    """Names of quote files with two or more versions landed on one calendar date.

    Works on the distinct (file, version) pairs only, one row per landing, so
    the window partitions hold one file's landings each.
    """
    landings = raw.select("source_file", "landed_at").distinct()
    by_file = Window.partitionBy("source_file").orderBy("landed_at")
    return (landings.withColumn("next_landed_at", F.lead("landed_at").over(by_file))
            .where(F.to_date("next_landed_at") == F.to_date("landed_at"))
            .select("source_file").distinct())


CONVERGENCE_FIELDS = ["open", "high", "low", "close", "volume", "amount"]


def intraday_convergence(raw: DataFrame) -> DataFrame:
    """How far each early intraday version of a quote file sits from the final
    values, per version and field.

    An early version of a key is one followed by another version landed the
    same calendar date; the final value is the key's latest version (the one a
    load stages). Per trade date, early ``landed_at`` and field: ``compared``
    keys with both values present and parseable, ``unchanged`` keys equal to
    the final, and the mean and greatest ``|early - final| / |final|`` over
    those with a non-zero final.

    The quotes are first cut to intraday-pulled files by a broadcast semi join
    (at most one row per file, i.e. per trading day), so the scan is filtered
    without a shuffle and a heavily pulled day never lands in one task. They
    are then shuffled once by quote key: versions collapse in that partitioning
    and the window over a key's versions reuses it.
    """
    files = F.broadcast(intraday_files(raw))
    rows = raw.join(files, "source_file", "left_semi").repartition(*KEY)
    per_version = versions(rows)
    by_key = Window.partitionBy(*KEY).orderBy("landed_at")
    whole_key = by_key.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    typed = [decimal_from_text(F.col(f), _type_name(FIELD_TYPES[f])).alias(f)
             for f in CONVERGENCE_FIELDS]
    marked = per_version.select(
        *KEY, "landed_at", *typed,
        F.lead("landed_at").over(by_key).alias("next_landed_at"))
    finals = marked.select(
        "*", *[F.last(f).over(whole_key).alias("final_" + f) for f in CONVERGENCE_FIELDS])
    early = finals.where(F.to_date("next_landed_at") == F.to_date("landed_at"))
    long = early.select("trade_date", "landed_at", F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).cast("double").alias("value"),
                 F.col("final_" + f).cast("double").alias("final"),
                 (F.col(f) == F.col("final_" + f)).alias("same"))
        for f in CONVERGENCE_FIELDS])).alias("c")).select("trade_date", "landed_at", "c.*")
    rel = F.when(F.col("final") != 0, F.abs(F.col("value") - F.col("final")) / F.abs(F.col("final")))
    both = F.col("value").isNotNull() & F.col("final").isNotNull()
    return (long.groupBy("trade_date", "landed_at", "field")
            .agg(F.count(F.when(both, 1)).alias("compared"),
                 F.count(F.when(both & F.col("same"), 1)).alias("unchanged"),
                 F.avg(F.when(both, rel)).alias("mean_abs_rel_diff"),
                 F.max(F.when(both, rel)).alias("max_abs_rel_diff")))


def status_ranges(status: DataFrame) -> DataFrame:
    """Board and risk warning per code as ``[valid_from, valid_to)`` ranges; the last is open."""
    by_code = Window.partitionBy("code").orderBy("valid_from")
    return (status.dropDuplicates(["code", "valid_from"])
            .select("code", "board", "risk_warning", "valid_from",
                    F.lead("valid_from").over(by_code).alias("valid_to")))


def limit_moves(raw: DataFrame, status: DataFrame) -> DataFrame:
    """Loadable quotes whose close reached the up or down price limit of their day.

    The limit follows from the previous close, the board and the risk warning in
    force that day. ``beyond`` marks a close past the limit, as on an ex-date whose
    previous close was not adjusted. Quotes without a positive previous close or a
    listing status have no limit.
    """
    pre_close = decimal_from_text(F.col("pre_close"), PRICE.simpleString()).alias("pre_close")
    quotes = (stage(latest_versions(raw), pre_close)
              .where((F.col("reason") == "") & (F.col("pre_close") > 0))
              .select("code", "day", "close", "pre_close"))
    s = status_ranges(status)
    placed = quotes.join(s, (quotes["code"] == s["code"]) & (quotes["day"] >= s["valid_from"])
                         & (s["valid_to"].isNull() | (quotes["day"] < s["valid_to"]))).drop(s["code"])
    board = F.col("board")
    share = (F.when(board == "BJ", F.lit(Decimal("0.30")))
             .when(board.isin("GROWTH", "STAR"), F.lit(Decimal("0.20")))
             .when((board == "MAIN") & F.col("risk_warning"), F.lit(Decimal("0.05")))
             .when(board == "MAIN", F.lit(Decimal("0.10"))))
    up, down = (F.round(F.col("pre_close") * x, 2).cast(PRICE) for x in (1 + share, 1 - share))
    sides = F.array(
        F.when(F.col("close") >= up, F.struct(F.lit("up").alias("side"), up.alias("limit_price"))),
        F.when(F.col("close") <= down, F.struct(F.lit("down").alias("side"), down.alias("limit_price"))))
    return (placed.select("day", "code", "close", F.explode(F.filter(sides, lambda x: x.isNotNull())).alias("m"))
            .select("day", "code", "m.side", "close", "m.limit_price",
                    (F.col("close") != F.col("m.limit_price")).alias("beyond")))
