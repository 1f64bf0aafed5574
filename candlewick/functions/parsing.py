"""Column expressions for landed text fields, symbols and price arithmetic."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from candlewick.sources.tables import PRICE

# plain decimal text: optional sign, digits with an optional fraction (no exponent)
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
COMPACT_DATE_TEXT = r"^[0-9]{8}$"


def is_decimal_text(c: Column, dtype: str = "decimal(38,10)") -> Column:
    """True when the text is a plain decimal number that fits ``dtype``; false for null or blank."""
    t = F.trim(c)
    return F.coalesce(t.rlike(DECIMAL_TEXT) & t.try_cast(dtype).isNotNull(), F.lit(False))


def decimal_from_text(c: Column, dtype: str) -> Column:
    """Text to an exact decimal; null when it is not a decimal number."""
    t = F.trim(c)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast(dtype))


def compact_date(c: Column) -> Column:
    """``yyyyMMdd`` text to a date; null when it is not a valid date."""
    return F.when(c.rlike(COMPACT_DATE_TEXT), F.try_to_date(c, "yyyyMMdd"))


def code_of_ts_code(ts_code: Column) -> Column:
    """The six-character code of a ``123456.SZ`` ticker."""
    return F.substring(ts_code, 1, 6)


def exchange_of_ts_code(ts_code: Column) -> Column:
    """The exchange suffix of a ticker, as written after the dot."""
    return F.substring_index(ts_code, ".", -1)


def symbol_of(exchange: Column, code: Column) -> Column:
    """Feed symbol: lower-case exchange followed by the code, e.g. ``sz000001``."""
    return F.concat(F.lower(exchange), code)


def code_of_symbol(symbol: Column) -> Column:
    return F.substring(symbol, 3, 1 << 20)


def adjusted_price(price: Column, factor: Column) -> Column:
    """Price times factor, rounded half up to 4 decimals."""
    return F.round(price * factor, 4).cast(PRICE)


def ratio_double(num: Column, den: Column) -> Column:
    """num / den - 1 as a double; null when den is null or zero."""
    return F.try_divide(num.cast("double"), den.cast("double")) - F.lit(1.0)
