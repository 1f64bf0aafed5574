"""The corpus operators applied to whole tables of a folder, with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm import (decontamination, exact_dedup, language_model, license_scan, packing, quality, simhash,
                            token_counts, token_files, url_filter, warc)
from candlewick.session import run_dir

URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def in_fold(doc_id: str, folds: int, fold: int = 2) -> Column:
    """Whether a document belongs to one of ``folds`` parts, by the checksum of its id; a null id doesn't."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(table(spark, folder, "documents"), shingle_words=4, max_bits=4)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the URL rules allow or block each crawled page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(table(spark, folder, "pages"), rules)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in every document."""
    return license_scan.find_licenses(table(spark, folder, "documents"))


def token_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of every document to files, and report what the files hold of each."""
    path = run_dir(spark, "token-files")
    token_files.write_token_files(table(spark, folder, "documents"), path, token_files.byte_tokenizer())
    return token_files.read_token_files(spark, path, keep_ids=False)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in training sequences of 4096 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"), packing.word_tokenizer(), keep_ids=False)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every crawled page, and report what the archives hold of each."""
    path = f"{run_dir(spark, 'archives')}/warc"
    warc.write_archives(table(spark, folder, "pages"), path, min_bytes=0)
    return warc.read_archives(spark, path, keep_html=False)


def quality_model(spark: SparkSession, folder: str) -> quality.QualityModel:
    """A classifier fitted on the labels of three quarters of the documents."""
    labels = table(spark, folder, "labels").where(~in_fold("doc_id", 4))
    return quality.train_quality_model(table(spark, folder, "documents"), labels)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document."""
    scores = quality.score_quality(table(spark, folder, "documents"), quality_model(spark, folder))
    return scores.select("doc_id", in_fold("doc_id", 4).alias("held_out"), "score", "predicted")


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a language model of six sevenths of them."""
    docs = table(spark, folder, "documents")
    model = language_model.train_language_model(docs.where(~in_fold("doc_id", 7)))
    scores = language_model.score_texts(docs, model)
    return scores.select("doc_id", in_fold("doc_id", 7).alias("held_out"), *scores.columns[1:])


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents hold."""
    return decontamination.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_dedup.mark_duplicates(table(spark, folder, "documents"))


def token_counts_of_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document."""
    return token_counts.count_tokens(table(spark, folder, "documents"), token_counts.byte_tokenizer())
