"""Exact deduplication of texts with a separate path for frequent ones.

Texts are compared by SHA-256 digest. A frequent-items summary (Misra-Gries
counters, merged over all tasks) names at most ``1 / support`` digests that may
fill more than that share of the rows. Their exact counts and winners are then
computed with map-side aggregation and broadcast, so copies of a very common text
are marked where they are read. All other digests are shuffled as usual; none of
their groups can hold more than ``support`` of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.storage import stored

# What mark_duplicates returns, as DuckDB SQL over a table `documents`.
EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def mark_duplicates(docs: DataFrame, support: float = 0.001) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text; other columns are ignored).

    Returns doc_id, keep_id, group_size, kept, text_sha256. Of equal texts the
    largest doc_id is kept. A null text equals an empty one. A null doc_id is
    kept only if its text has no row with an id. Rows that repeat both id and
    text are the same document: they count towards group_size and share their
    mark. An empty table gives no rows.
    """
    digests = stored(docs.select("doc_id", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
                                 .alias("digest")), "text-digests")
    frequent = (digests.freqItems(["digest"], support)
                .select(F.explode("digest_freqItems").alias("digest")))
    # at most 1 / support rows
    winners = F.broadcast(digests.join(F.broadcast(frequent), "digest", "left_semi")
                          .groupBy("digest")
                          .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")))
    same = Window.partitionBy("digest")
    columns = ["doc_id", "digest", "keep_id", "group_size"]
    common = digests.join(winners, "digest").select(columns)
    others = (digests.join(winners, "digest", "left_anti")
              .withColumn("keep_id", F.max("doc_id").over(same))
              .withColumn("group_size", F.count("*").over(same)).select(columns))
    return common.unionByName(others).select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_duplicates(docs: DataFrame, support: float = 0.001) -> DataFrame:
    """One row of ``docs`` for each distinct text: the one that ``mark_duplicates`` keeps."""
    def named(digest):
        return [digest.alias("_text_digest"), F.xxhash64("doc_id").alias("_id_hash")]

    kept = mark_duplicates(docs, support).where("kept").select(*named(F.unhex("text_sha256")))
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    return (docs.select("*", *named(digest)).join(kept, ["_text_digest", "_id_hash"], "left_semi")
            .dropDuplicates(["_text_digest", "_id_hash"])  # rows that repeat the one kept
            .select(docs.columns))


def keep_only(docs: DataFrame, ids: DataFrame, among: bool = True) -> DataFrame:
    """The rows of ``docs`` whose doc_id is (or, with ``among=False``, is not) in ``ids``.

    Rows without an id count as one document: they all stay or all go.
    """
    ids = ids.select(F.col("doc_id").alias("listed_doc_id"))
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["listed_doc_id"]), "left_semi" if among else "left_anti")
