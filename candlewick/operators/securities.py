"""Security master operators: which codes lack names, adding names, name checks."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def unnamed_securities(factors: DataFrame, master: DataFrame) -> DataFrame:
    """Codes with a stored factor but no master row."""
    return factors.select("code").distinct().join(master.select("code"), "code", "left_anti")


def listing_names(listings: DataFrame) -> DataFrame:
    """One name per listed code: the smallest non-null name by code-point order."""
    return (listings.where(F.col("name").isNotNull()).groupBy("code")
            .agg(F.min("name").alias("name")))


def sync_securities(master: DataFrame, factors: DataFrame, listings: DataFrame) -> DataFrame:
    """The master plus listed names for factor codes it lacks; stored rows unchanged."""
    new_codes = unnamed_securities(factors, master)
    added = new_codes.join(listing_names(listings), "code")
    return master.select("code", "name").unionByName(added.select("code", "name"))


def name_conflicts(listings: DataFrame) -> DataFrame:
    """Codes the listing gives two or more distinct names."""
    grouped = (listings.where(F.col("name").isNotNull()).groupBy("code")
               .agg(F.array_sort(F.collect_set("name")).alias("names")))
    return (grouped.select("code", F.size("names").cast("int").alias("n_names"), "names")
            .where(F.col("n_names") >= 2))


@F.pandas_udf(T.StringType())
def nfkc_trim(s: pd.Series) -> pd.Series:
    """Unicode NFKC form with outer white space removed (full-width letters fold)."""
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFKC", v).strip())


def name_drift(master: DataFrame, listings: DataFrame) -> DataFrame:
    """Stored names that match none of the code's current listing names."""
    listed = listings.where(F.col("name").isNotNull()).select("code", "name").distinct()
    stored = master.select("code", F.col("name").alias("stored_name"))
    pairs = (listed.join(stored, "code")
             .withColumn("match", nfkc_trim(F.col("name")) == nfkc_trim(F.col("stored_name"))))
    per_code = pairs.groupBy("code", "stored_name").agg(
        F.max(F.col("match").cast("int")).alias("any_match"),
        F.min("name").alias("listed_name"))
    return per_code.where(F.col("any_match") == 0).select("code", "stored_name", "listed_name")
