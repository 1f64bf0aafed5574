"""Snapshot writes for stored tables.

Parquet has no in-place update, so a changed dimension (calendar, factors,
security master, repaired bars) is written whole as a new snapshot folder and
readers move to it. A job never writes over a path its own plan is reading.
Tables kept by day are the exception: a batch replaces only its own days. A bars table written by
loads holds only the days they wrote; ``day_overlay`` reads it over the
original table, so starting one never copies the bar history.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def snapshot_path(root: str, table: str) -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{root.rstrip('/')}/{table}/snapshot-{stamp}-{uuid.uuid4().hex[:8]}"


def write_snapshot(df: DataFrame, root: str, table: str) -> str:
    """Write ``df`` as a new snapshot of ``table`` and return its path.

    Rows are dealt out evenly; the session's advisory partition size sets how many
    tasks write, so that a small table is one file and a large one many.
    """
    path = snapshot_path(root, table)
    df.hint("rebalance").write.mode("errorifexists").parquet(path)
    return path


def read_snapshot(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a snapshot with its known schema (an empty snapshot has no files to infer from)."""
    return spark.read.schema(schema).parquet(path)


def _fs_list(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def newest_snapshot(spark: SparkSession, root: str, table: str, schema) -> DataFrame | None:
    """The newest snapshot of ``table`` whose write finished, if there is one."""
    folder = f"{root.rstrip('/')}/{table}"
    names = sorted(n for n in _fs_list(spark, folder)
                   if n.startswith("snapshot-") and "_SUCCESS" in _fs_list(spark, f"{folder}/{n}"))
    return spark.read.schema(schema).parquet(f"{folder}/{names[-1]}") if names else None


def write_day_partitions(df: DataFrame, path: str) -> None:
    """Replace the days present in ``df`` under a day-partitioned table; others stay.

    Rows are clustered by day; a day that exceeds the session's advisory partition
    size is split over several writer tasks.
    """
    (df.hint("rebalance", "day").sortWithinPartitions("day", "code")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(path))


def _has_entries(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and len(fs.listStatus(p)) > 0


def day_overlay(spark: SparkSession, path: str, schema, base: DataFrame) -> DataFrame:
    """The day-partitioned table at ``path`` on its own days, ``base`` on all others.

    A day filter on the result reaches both sides: partition pruning on the
    table at ``path`` and a pushed filter on ``base``'s scan. The set of the
    table's days (one row per written day) meets ``base`` in an anti join.
    """
    if not _has_entries(spark, path):
        return base
    cols = [f.name for f in schema.fields]
    own = spark.read.schema(schema).parquet(path).select(*cols)
    own_days = own.select("day").distinct()
    return own.unionByName(base.join(own_days, "day", "left_anti").select(*cols))


class DayBatch:
    """Writes all there is of some days, also of those without rows, to tables under ``root``.

    Each batch is a new attempt. Its days are listed once the rows of all its tables are
    complete, in one write, and readers take each day of a table from the newest attempt
    that lists it. So all tables change together, and nothing is overwritten or deleted.
    """

    def __init__(self, spark: SparkSession, root: str, days: list[dt.date]):
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        self.spark, self.root, self.days, self.tables = spark, root, days, []
        self.attempt = f"attempt={stamp}-{uuid.uuid4().hex[:8]}"

    def write(self, df: DataFrame, table: str) -> DataFrame:
        """Write the rows of ``table``, which has a column day, and return them as written."""
        path = f"{self.root}/{table}/{self.attempt}"
        df.hint("rebalance", "day").write.partitionBy("day").parquet(path)
        self.tables.append(table)
        return self.spark.read.schema(df.schema).parquet(path).select(df.columns)

    def commit(self) -> None:
        listed = [(table, day) for table in self.tables for day in self.days]
        (self.spark.createDataFrame(listed, "table string, day date").coalesce(1)
         .write.parquet(f"{self.root}/days/{self.attempt}"))


def write_days(df: DataFrame, path: str, days: list[dt.date]) -> None:
    """Store ``df`` as all there is of ``days``, also of those it has no rows for."""
    batch = DayBatch(df.sparkSession, path, days)
    batch.write(df, "rows")
    batch.commit()


def read_days(spark: SparkSession, path: str, schema, base: DataFrame | None = None,
              table: str = "rows") -> DataFrame:
    """The rows that day batches stored in ``table``, and those of ``base`` on all other days."""
    if not isinstance(schema, T.StructType):
        schema = T.StructType.fromDDL(schema)
    columns = schema.names
    if not (_has_entries(spark, f"{path}/days") and _has_entries(spark, f"{path}/{table}")):
        return spark.createDataFrame([], schema) if base is None else base.select(columns)
    newest = (spark.read.schema("table string, day date, attempt string").parquet(f"{path}/days")
              .where(F.col("table") == table).groupBy("day").agg(F.max("attempt").alias("attempt")))
    stored = (spark.read.schema(T.StructType([*schema.fields, T.StructField("attempt", T.StringType())]))
              .parquet(f"{path}/{table}").join(newest, ["day", "attempt"], "left_semi").select(columns))
    return stored if base is None else stored.unionByName(base.join(newest, "day", "left_anti").select(columns))
