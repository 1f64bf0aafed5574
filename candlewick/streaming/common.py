"""Shared pieces of the streaming jobs.

Exactly-once output: each micro-batch writes under a folder named after its
batch id, each attempt into its own subfolder. A batch with a complete attempt
(one holding ``_SUCCESS``) is skipped, and readers take the first complete
attempt of each batch. After a crash Spark replays the unfinished batch with the
same id; it either finds a complete attempt or writes a new one. Nothing is
ever deleted or overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def fs_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def fs_list(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id:010d}"


def _complete_attempt(spark: SparkSession, batch_path: str) -> str | None:
    for name in fs_list(spark, batch_path):
        if name.startswith("attempt-") and fs_exists(spark, f"{batch_path}/{name}/_SUCCESS"):
            return f"{batch_path}/{name}"
    return None


def write_batch_once(df: DataFrame, root: str, batch_id: int) -> bool:
    """Write ``df`` as batch ``batch_id`` unless that batch is already stored."""
    path = batch_folder(root, batch_id)
    if _complete_attempt(df.sparkSession, path):
        return False
    df.write.mode("errorifexists").parquet(f"{path}/attempt-{uuid.uuid4().hex[:12]}")
    return True


def committed_batches(spark: SparkSession, root: str) -> list[str]:
    """The complete attempt of every stored batch, oldest batch first."""
    out = []
    for name in fs_list(spark, root):
        if name.startswith("batch="):
            done = _complete_attempt(spark, f"{root.rstrip('/')}/{name}")
            if done:
                out.append(done)
    return out


def read_batch(spark: SparkSession, root: str, batch_id: int, schema) -> DataFrame:
    """The rows of one stored batch."""
    return spark.read.schema(schema).parquet(_complete_attempt(spark, batch_folder(root, batch_id)))


def read_batches(spark: SparkSession, root: str, schema) -> DataFrame:
    paths = committed_batches(spark, root)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
