"""Streaming quote ingest and bar upsert.

Both jobs append every arriving quote version, as it is, to a version log written
once per batch id. The stream keeps no state, so a correction may land any time.

The log is read merge-on-read: per key the greatest version wins, so a version
older than one already applied never overrides it, a replayed batch changes
nothing, and a later rejected version hides an earlier loadable one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlewick.operators import adjust as adj
from candlewick.operators import quotes as qt
from candlewick.sources.tables import BAR_COLUMNS, STAGED_COLUMNS
from candlewick.streaming.common import read_batch, read_batches, write_batch_once

LOG_SCHEMA = ("ts_code string, trade_date string, landed_at timestamp_ntz, source_file string, "
              "open string, high string, low string, close string, pre_close string, "
              "change string, rate string, volume string, amount string")


def start_version_log(raw_stream: DataFrame, log_path: str, checkpoint: str,
                      rejects_path: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Append every arriving quote version to the version log.

    Versions that cannot load also go to ``rejects_path`` with their reasons.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch.select(*[c.split(" ")[0] for c in LOG_SCHEMA.split(", ")]), log_path, batch_id)
        if rejects_path is not None:
            rows = read_batch(batch.sparkSession, log_path, batch_id, LOG_SCHEMA)
            rejects = (qt.stage(rows).where(F.col("reason") != "")
                       .select("ts_code", "trade_date", "landed_at", "reason"))
            write_batch_once(rejects, rejects_path, batch_id)

    writer = raw_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_latest(spark: SparkSession, log_path: str) -> DataFrame:
    """Latest version per key over the whole log."""
    return qt.latest_versions(read_batches(spark, log_path, LOG_SCHEMA))


def read_staged(spark: SparkSession, log_path: str) -> DataFrame:
    """Typed staged quotes as the log currently resolves them."""
    return (qt.stage(read_latest(spark, log_path)).where(F.col("reason") == "")
            .select(*STAGED_COLUMNS))


def read_rejects(spark: SparkSession, log_path: str) -> DataFrame:
    return (qt.stage(read_latest(spark, log_path)).where(F.col("reason") != "")
            .select("ts_code", "trade_date", "landed_at", "reason"))


def read_upserted_bars(spark: SparkSession, log_path: str, stored_bars: DataFrame,
                       ranges: DataFrame) -> DataFrame:
    """Stored bars with every loadable latest version adjusted and upserted by key.

    A key whose latest version is rejected or has no factor keeps its stored bar.
    Both tables are shuffled together once, so the log is resolved once.
    """
    staged = qt.stage(read_latest(spark, log_path)).where(F.col("reason") == "").drop("reason")
    new = adj.adjust_as_of(staged, ranges).select(*BAR_COLUMNS, F.lit(True).alias("is_new"))
    bars = stored_bars.select(*BAR_COLUMNS, F.lit(False).alias("is_new")).unionByName(new)
    new_first = Window.partitionBy("code", "day").orderBy(F.desc("is_new"))
    return (bars.withColumn("place", F.row_number().over(new_first))
            .where(F.col("is_new") | (F.col("place") == 1)).select(*BAR_COLUMNS))
