"""Search for past stretches of bars that look like the latest bars of given codes.

The shape of a stretch is its closes minus their mean, divided by their standard deviation,
so that price level and size of the moves don't matter. A stretch of equal closes has none.

The latest shapes are searched in blocks of bounded size against all histories. A history
is one row, at most one close a day, and a task keeps only the best few precedents of each
shape, so what is shuffled and held grows with the block, not with the pairs compared.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.operators.bars import dedupe_bars

BLOCK = 4_096  # latest shapes searched in one pass over the histories, 25 numbers each
SLICE = 256  # of them compared with a whole history at once
PENDING = 1_000_000  # precedents that a task gathers before it drops all but the best
FOUND = "code string, match_code string, match_day int, distance double, forward_return double"


def histories(bars: DataFrame) -> DataFrame:
    """(code, days, closes): all bars of a code in day order, days as numbers since 1970."""
    rows = dedupe_bars(bars).groupBy("code").agg(F.array_sort(F.collect_list(F.struct("day", "close"))).alias("bars"))

    def each(value) -> Column:
        return F.transform("bars", value)

    return rows.select("code", each(lambda b: F.unix_date(b.day)).alias("days"),
                       each(lambda b: b.close.cast("double")).alias("closes"))


def shapes(closes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """First positions and shapes of all stretches of ``width`` closes that have a shape."""
    if len(closes) < width:
        return np.empty(0, int), np.empty((0, width))
    stretches = np.lib.stride_tricks.sliding_window_view(closes, width)
    starts = np.flatnonzero(stretches.max(axis=1) > stretches.min(axis=1))
    centred = stretches[starts] - stretches[starts].mean(axis=1, keepdims=True)
    return starts, centred / centred.std(axis=1, keepdims=True)


def nearest(own: np.ndarray, past: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each shape of ``own``, the last of the nearest shapes of ``past`` and its distance to 6 decimals."""
    # the product is fast but inexact, so all that could be nearest are measured again
    squares = 2 * own.shape[1] - 2 * own @ past.T
    row, place = np.nonzero(squares <= squares.min(axis=1, keepdims=True) + 1e-4)
    distance = np.round(np.sqrt(((own[row] - past[place]) ** 2).sum(axis=1)), 6)
    order = np.lexsort((-place, distance, row))
    first = order[np.unique(row[order], return_index=True)[1]]
    return place[first], distance[first]


def _search(codes: np.ndarray, own: np.ndarray, width: int, ahead: int, limit: int):
    """A task's search: the best ``limit`` precedents of each shape among the histories it gets."""

    def best(found: list[pd.DataFrame]) -> list[pd.DataFrame]:
        ranked = pd.concat(found).sort_values(["code", "distance", "match_code"])
        return [ranked.groupby("code", sort=False).head(limit)]

    def run(batches):
        found, pending = [], 0
        for batch in batches:
            for code, days, closes in zip(batch["code"], batch["days"], batch["closes"]):
                closes = np.asarray(closes, float)
                starts, past = shapes(closes[:max(len(closes) - ahead, 0)], width)
                others = np.flatnonzero(codes != code)
                if not len(starts) or not len(others):
                    continue
                parts = [nearest(own[others[i:i + SLICE]], past) for i in range(0, len(others), SLICE)]
                end = starts[np.concatenate([place for place, _ in parts])] + width - 1
                with np.errstate(divide="ignore", invalid="ignore"):
                    later = np.where(closes[end] == 0, np.nan, closes[end + ahead] / closes[end] - 1)
                found.append(pd.DataFrame({
                    "code": codes[others], "match_code": code, "match_day": np.asarray(days)[end],
                    "distance": np.concatenate([distance for _, distance in parts]), "forward_return": later}))
                pending += len(others)
                if pending > PENDING:
                    found, pending = best(found), 0
        if found:
            yield from best(found)

    return run


def similar_stretches(bars: DataFrame, codes: DataFrame, width: int = 25, ahead: int = 5,
                      limit: int = 10) -> DataFrame:
    """(code, rank, match_code, match_end, distance, forward_return): precedents of each code's last ``width`` bars.

    A precedent is a stretch of another code with at least ``ahead`` later bars; of each
    other code only the nearest counts, ties to the latest. ``forward_return`` is what the
    precedent's close did over the next ``ahead`` bars, null after a close of 0. Codes with
    fewer bars, or whose last closes are all equal, have no rows, and neither has an empty table.
    """
    latest = (histories(bars.join(codes.select("code"), "code", "left_semi"))
              .where(F.size("closes") >= width).select("code", F.slice("closes", -width, width).alias("closes")))
    passes = -(-latest.count() // BLOCK)
    everything, found = histories(bars), []
    for number in range(passes):
        block = latest.where(F.pmod(F.xxhash64("code"), F.lit(passes)) == number).collect()
        block = [row for row in block if min(row["closes"]) < max(row["closes"])]
        if block:
            own = np.concatenate([shapes(np.array(row["closes"]), width)[1] for row in block])
            names = np.array([row["code"] for row in block], object)
            found.append(everything.mapInPandas(_search(names, own, width, ahead, limit), FOUND))
    if not found:
        found = [bars.sparkSession.createDataFrame([], FOUND)]
    ranked = reduce(DataFrame.unionByName, found).withColumn(
        "rank", F.row_number().over(Window.partitionBy("code").orderBy("distance", "match_code")))
    return ranked.where(F.col("rank") <= limit).select(
        "code", "rank", "match_code", F.date_from_unix_date("match_day").alias("match_end"), "distance",
        F.nanvl("forward_return", F.lit(None).cast("double")).alias("forward_return"))
