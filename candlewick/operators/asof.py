"""As-of join: each row gets the latest earlier row of its key, without pairing it with all of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_latest_before(left: DataFrame, right: DataFrame, key: str, left_day: str, right_day: str,
                       values: list[str]) -> DataFrame:
    """``left`` with ``values`` of the key's last ``right`` row strictly before ``left_day``, null without one.

    Both sides are merged in day order and the last values are carried forward, so the
    work is one sort, whatever the number of earlier rows. A null key or day finds
    nothing. ``right`` needs at most one row a key and day; of more, the greatest values count.
    """
    columns = left.columns
    carried = F.struct(*[F.col(c) for c in values])
    events = (right.where(F.col(key).isNotNull() & F.col(right_day).isNotNull())
              .select(F.col(key).alias("k"), F.col(right_day).alias("at"), carried.alias("v")))
    rows = left.select(F.col(key).alias("k"), F.col(left_day).alias("at"), F.struct(*columns).alias("row"))
    merged = rows.unionByName(events, allowMissingColumns=True)
    # on the same day the left row comes first, so that it sees only earlier days
    order = (Window.partitionBy("k").orderBy(F.asc_nulls_first("at"), F.col("row").isNull(), "v")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = merged.select("k", "row", F.last("v", ignorenulls=True).over(order).alias("v")).where(F.col("row").isNotNull())
    return found.select("row.*", *[F.when(F.col("k").isNotNull(), F.col("v")[c]).alias(c) for c in values])
