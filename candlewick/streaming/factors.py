"""Streaming factor refresh from arriving dividend notices.

Eligible notices (exchange exactly SH or SZ) are joined, stream to static, with
the factor history's validity ranges to find the factor in force on the
notice's feed date. A stateful aggregate keeps, per code, the refresh of the
latest feed date. Each micro-batch writes a full snapshot of the current
factors named after its batch id: the previous snapshot (or the stored table)
with the batch's refreshed codes replaced. A replayed batch finds its snapshot
and is skipped, so no notice is applied twice or lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlewick.functions.parsing import symbol_of
from candlewick.operators import factors as fx
from candlewick.params import REFRESH_EXCHANGES
from candlewick.sources.tables import SCHEMAS
from candlewick.streaming.common import committed_batches, write_batch_once


def refresh_stream(notice_stream: DataFrame, history: DataFrame) -> DataFrame:
    """Per code, the refresh of its latest eligible notice seen so far."""
    elig = (notice_stream.where(F.col("exchange").isin(*REFRESH_EXCHANGES))
            .select("code", "feed_date", symbol_of(F.col("exchange"), F.col("code")).alias("symbol")))
    ranges = fx.validity_ranges(history).select(
        F.col("symbol").alias("r_symbol"), "valid_from", "valid_to", "factor")
    cond = ((F.col("symbol") == F.col("r_symbol")) & (F.col("feed_date") >= F.col("valid_from"))
            & (F.col("valid_to").isNull() | (F.col("feed_date") < F.col("valid_to"))))
    refreshed = elig.join(ranges, cond).select("code", "feed_date",
                                               F.col("valid_from").alias("day"), "factor")
    return (refreshed.groupBy("code").agg(F.max(F.struct("feed_date", "day", "factor")).alias("v"))
            .select("code", "v.feed_date", "v.day", "v.factor"))


def current_factors(spark: SparkSession, snapshots: str, stored: DataFrame) -> DataFrame:
    done = committed_batches(spark, snapshots)
    if not done:
        return stored.dropDuplicates(["code"]).select("day", "code", "factor")
    return spark.read.schema(SCHEMAS["stock_factors"]).parquet(done[-1])


def start_factor_refresh(notice_stream: DataFrame, history: DataFrame, stored: DataFrame,
                         snapshots: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    spark = notice_stream.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.select("code", "day", "factor")
        merged = fx.upsert_factors(current_factors(spark, snapshots, stored), fresh)
        write_batch_once(merged.repartition(1), snapshots, batch_id)

    writer = (refresh_stream(notice_stream, history).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(write))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
