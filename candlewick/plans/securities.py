"""Security master jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.operators import securities as sec
from candlewick.session import run_dir
from candlewick.sources.store import read_snapshot, write_snapshot
from candlewick.sources.tables import SCHEMAS, Tables


def unnamed_securities(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sec.unnamed_securities(t.stock_factors, t.security_master)


def security_sync(spark: SparkSession, root: str) -> DataFrame:
    """Add listed names of unnamed factor codes; write the master as a new snapshot."""
    t = Tables(spark, root)
    synced = sec.sync_securities(t.security_master, t.stock_factors, t.code_listings)
    path = write_snapshot(synced, run_dir(spark, "security_sync"), "security_master")
    return read_snapshot(spark, path, SCHEMAS["security_master"])


def listing_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return sec.name_conflicts(Tables(spark, root).code_listings)


def security_name_drift(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sec.name_drift(t.security_master, t.code_listings)
