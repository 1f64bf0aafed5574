"""Back-adjustment of staged quotes into bars.

Two ways to pick a quote's factor:

- ``adjust_with_current``: the stored current factor per code (what a daily load
  applies on the day it runs).
- ``adjust_as_of``: the factor in force on the quote's own day, from the factor
  history's validity ranges. This is an equi-join on the symbol with a range
  condition. Ranges are a few rows per symbol, so the planner broadcasts them
  when their measured size is under the broadcast threshold; otherwise it is a
  sort-merge join that buffers only the small range side of each symbol while the
  quotes stream past, and AQE splits an oversized symbol's quote partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.parsing import adjusted_price, symbol_of
from candlewick.sources.tables import BAR_COLUMNS

PRICES = ["open", "high", "low", "close"]


def apply_factor(joined: DataFrame) -> DataFrame:
    """Bars from quotes that carry a ``factor`` column."""
    cols = {c: (adjusted_price(F.col(c), F.col("factor")) if c in PRICES else F.col(c))
            for c in BAR_COLUMNS}
    return joined.select(*[e.alias(c) for c, e in cols.items()])


def adjust_with_current(staged: DataFrame, factors: DataFrame) -> DataFrame:
    """Staged quotes times the stored factor of their code; codes without one drop out."""
    current = factors.select("code", "factor").dropDuplicates(["code"])
    return apply_factor(staged.join(current, "code"))


def adjust_as_of(staged_with_keys: DataFrame, ranges: DataFrame) -> DataFrame:
    """Staged quotes times the factor in force on their day.

    ``staged_with_keys`` carries ``exchange`` (the ticker suffix); ``ranges`` is
    ``operators.factors.validity_ranges``.
    """
    quotes = staged_with_keys.withColumn("symbol", symbol_of(F.col("exchange"), F.col("code")))
    r = ranges.select("symbol", "valid_from", "valid_to", "factor")
    cond = ((quotes["symbol"] == r["symbol"]) & (quotes["day"] >= r["valid_from"])
            & (r["valid_to"].isNull() | (quotes["day"] < r["valid_to"])))
    return apply_factor(quotes.join(r, cond).drop(r["symbol"]))
