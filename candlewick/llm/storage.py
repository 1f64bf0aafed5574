"""Tables and binary files that the corpus operators write while they work.

Everything goes to a new folder under the session's shared work folder, through
Spark's own writers: output of a lost or repeated task is never seen, and any
store that Spark reaches will do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and return the written table, which cuts its lineage."""
    path = f"{run_dir(df.sparkSession, name)}/table"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def some_rows(df: DataFrame, rows: int, *key: str) -> DataFrame:
    """About ``rows`` rows, or all if there are fewer, chosen by a hash of the columns ``key``.

    Unlike a sorted limit, this sends nothing to a common place, however many tasks there are.
    """
    total = max(df.count(), 1)
    return df.where(F.pmod(F.xxhash64(*key), F.lit(total)) < rows)


def write_blocks(blocks: DataFrame, path: str, trailer: str, blocks_per_file: int = 0) -> None:
    """Write the single binary column of ``blocks`` as files of consecutive blocks.

    Each block is followed by ``trailer``, which the format must define as
    something its readers skip. The text writer copies the bytes of a string
    column unchanged, so the blocks need not be valid text.
    """
    (blocks.select(F.col(blocks.columns[0]).cast("string").alias("value"))
     .write.option("lineSep", trailer).option("maxRecordsPerFile", blocks_per_file).text(path))


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """(file, content) of the files that ``write_blocks`` wrote."""
    return (spark.read.format("binaryFile").load(path)
            .select(F.regexp_extract("path", "[^/]+$", 0).alias("file"), "content"))
