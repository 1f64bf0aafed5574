"""Groups of codes whose prices move together.

Each code's daily returns are one short row. Blocks of bounded size are compared with all
rows by matrix products over the days that both codes have, and only links come out.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 4_096  # codes compared with all others in one pass, one return a day each
LINKS = "code string, other string"


def daily_returns(series: DataFrame) -> DataFrame:
    """(code, days, returns) of each code's ``series`` (code, day, close); none after a close of 0."""
    before = F.lag("close").over(Window.partitionBy("code").orderBy("day")).cast("double")
    moves = series.select("code", F.unix_date("day").alias("day"),
                          F.when(before != 0, F.col("close").cast("double") / before - 1).alias("move"))
    rows = moves.groupBy("code").agg(  # a null move is no move, but its code stays
        F.array_sort(F.collect_list(F.when(F.col("move").isNotNull(), F.struct("day", "move")))).alias("moves"))
    return rows.select("code", F.col("moves.day").alias("days"), F.col("moves.move").alias("returns"))


def matrix(days: np.ndarray, rows: pd.DataFrame) -> np.ndarray:
    """Returns by code and day, NaN where a code has none."""
    out = np.full((len(rows), len(days)), np.nan)
    for line, own, returns in zip(out, rows["days"], rows["returns"]):
        line[np.searchsorted(days, np.asarray(own, int))] = returns
    return out


def correlated(own: np.ndarray, others: np.ndarray, least_days: int, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``own`` and ``others`` with at least ``least_days`` common days and a correlation of ``least``."""
    a, b = ~np.isnan(own), ~np.isnan(others)
    x, y = np.where(a, own, 0), np.where(b, others, 0)
    n = a.astype(float) @ b.T
    sum_x, sum_y = x @ b.T, a @ y.T
    spread = (n * ((x * x) @ b.T) - sum_x ** 2) * (n * (a @ (y * y).T) - sum_y ** 2)
    shared = n * (x @ y.T) - sum_x * sum_y
    # products are inexact, so all that could reach the limit are measured again
    left, right = np.nonzero((n >= least_days) & (shared >= (least - 1e-4) * np.sqrt(np.maximum(spread, 0))))
    keep = np.zeros(len(left), bool)
    for i, (p, q) in enumerate(zip(left, right)):
        both = a[p] & b[q]
        u, v = own[p, both], others[q, both]
        if np.ptp(u) > 0 and np.ptp(v) > 0:
            u, v = u - u.mean(), v - v.mean()
            keep[i] = round(u @ v / np.sqrt((u @ u) * (v @ v)), 9) >= least
    return left[keep], right[keep]


def linked_codes(returns: DataFrame, least_days: int = 20, least: float = 0.8) -> DataFrame:
    """(code, other): both directions of each link between two codes of ``returns`` (see ``daily_returns``)."""
    days = np.array(sorted(r[0] for r in returns.select(F.explode("days")).distinct().collect()), int)
    passes, found = -(-returns.count() // BLOCK), []

    def search(block: pd.DataFrame):
        names, own = block["code"].to_numpy(object), matrix(days, block)

        def run(batches):
            for batch in batches:
                left, right = correlated(own, matrix(days, batch), least_days, least)
                links = pd.DataFrame({"code": batch["code"].to_numpy(object)[right], "other": names[left]})
                yield links[links["code"] != links["other"]]

        return run

    for number in range(passes):
        block = returns.where(F.pmod(F.xxhash64("code"), F.lit(passes)) == number).toPandas()
        found.append(returns.mapInPandas(search(block), LINKS))
    return reduce(DataFrame.unionByName, found, returns.sparkSession.createDataFrame([], LINKS))


def linked_groups(codes: DataFrame, links: DataFrame, stored: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(code, group_code, members, links) of every code; a group's name is its smallest code.

    ``links`` holds both directions. Each pass hands the smallest name so far to all
    neighbours, then takes over the name that its own namesake has found, so long chains
    need few passes. ``stored`` writes a pass's result and reads it back.
    """
    named, changed = stored(codes.select("code", F.col("code").alias("group_code"))), True
    while changed:
        near = (links.join(named.withColumnRenamed("code", "other"), "other")
                .groupBy("code").agg(F.min("group_code").alias("near")))
        lower = stored(named.join(near, "code", "left").select(
            "code", F.least("group_code", "near").alias("group_code"), F.col("group_code").alias("before")))
        jump = lower.select(F.col("code").alias("group_code"), F.col("group_code").alias("further"))
        named = stored(lower.join(jump, "group_code").select("code", F.col("further").alias("group_code"), "before"))
        changed = not named.where("group_code <> before").isEmpty()
        named = named.drop("before")
    members = named.groupBy("group_code").agg(F.count("*").alias("members"))
    degree = links.groupBy("code").agg(F.count("*").alias("links"))
    return named.join(members, "group_code").join(degree, "code", "left").select(
        "code", "group_code", "members", F.coalesce("links", F.lit(0)).alias("links"))
