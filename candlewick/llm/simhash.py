"""Near-duplicate groups by SimHash fingerprints, found through anchor points.

Two 64-bit fingerprints that differ in at most 4 bits differ in at most 2 bits in
one of their halves. The anchors of a half are the words of a covering code: the
Hamming code on 31 bits, plus one free bit, so every 32-bit value lies within
radius 1 of an anchor. For two halves that differ in 2 bits there is a value
within 1 bit of both; its nearest anchor is within 2 bits of both. Copying each
fingerprint to all anchors within that distance, 16.5 on average for each half,
therefore brings every pair to be found to a common anchor. There are 2^27
anchors for each half, so that unrelated fingerprints rarely meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.components import connected_components
from candlewick.llm.exact_dedup import keep_only
from candlewick.llm.storage import stored

HALF_RADIUS = 2
MAX_BITS = 2 * HALF_RADIUS + 1  # pigeonhole: 5 bits leave 2 or fewer to one half
BLOCK = 4096  # fingerprints of one anchor that are compared at a time


def fingerprint(text: str, shingle_words: int = 4) -> int:
    """64-bit SimHash of all word shingles of ``text``, repeats included; 0 without words.

    Words are separated by ASCII white space; A to Z are lower-cased. A text with
    fewer words than a shingle is one shingle.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    n = max(1, len(words) - shingle_words + 1)
    starts = [0, *(ends[:n - 1] + 1).tolist()]
    stops = ends[-n:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[i:j], 42) for i, j in zip(starts, stops)], dtype="<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """(doc_id, fingerprint as a signed long) of every row; a null text has no words."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py() or "", shingle_words) for t in batch.column(1)],
                              dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints)], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, fingerprint bigint")


def _nearby_anchor_offsets() -> list[list[int]]:
    """By syndrome, the changes of at most 2 bits that lead a half to an anchor."""
    by_syndrome: list[list[int]] = [[] for _ in range(32)]
    columns = [(i + 1) % 32 for i in range(32)]  # bit 31 is the free bit
    for i in range(32):
        by_syndrome[columns[i]].append(1 << i)
        for j in range(i):
            by_syndrome[columns[i] ^ columns[j]].append(1 << i | 1 << j)
    by_syndrome[0].append(0)
    return by_syndrome


def anchored(nodes: DataFrame) -> DataFrame:
    """(anchor, fingerprint): every fingerprint at each anchor that it must be compared at."""
    offsets = F.array(*[F.array(*[F.lit(x).cast("long") for x in row]) for row in _nearby_anchor_offsets()])
    found = []
    for which, half in enumerate((F.col("fingerprint").bitwiseAND(F.lit(0xFFFFFFFF)),
                                  F.shiftrightunsigned("fingerprint", 32))):
        syndrome = F.lit(0)
        for bit in range(5):
            mask = sum(1 << i for i in range(31) if (i + 1) >> bit & 1)
            syndrome = syndrome + F.pmod(F.bit_count(half.bitwiseAND(F.lit(mask))), F.lit(2)) * (1 << bit)
        near = F.explode(F.element_at(offsets, syndrome.cast("int") + 1))
        found.append(nodes.select("fingerprint", half.alias("half"), near.alias("offset")).select(
            (F.col("half").bitwiseXOR(F.col("offset")) + F.lit(which << 32)).alias("anchor"), "fingerprint"))
    return found[0].unionByName(found[1])


def spanning_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links of at most ``max_bits`` bits that connect what such links connect, without all pairs."""
    links, rest = [], prints.view(np.uint64)
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            close = np.bitwise_count(rest ^ at) <= max_bits
            if close.any():
                links += [(int(at.view(np.int64)), int(x)) for x in rest[close].view(np.int64)]
                reached += list(rest[close])
                rest = rest[~close]
    return links


def _compare(max_bits: int):
    """Task code: links within each run of rows with equal first three columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((4, 0), np.int64)
        for batch in batches:
            rows = np.concatenate([held, [c.to_numpy() for c in batch.columns]], axis=1)
            cut = np.flatnonzero((rows[:3, 1:] != rows[:3, :-1]).any(axis=0)) + 1
            done = cut[-1] if len(cut) else 0
            yield links_of(rows[3, :done], cut[:-1])
            held = rows[:, done:]
        yield links_of(held[3], np.zeros(0, np.int64))

    def links_of(prints: np.ndarray, cut: np.ndarray) -> pa.RecordBatch:
        starts = np.concatenate([[0], cut]).astype(np.int64)
        sizes = np.diff(np.append(starts, len(prints)))
        pairs = starts[sizes == 2]
        a, b = prints[pairs], prints[pairs + 1]
        near = np.bitwise_count((a ^ b).view(np.uint64)) <= max_bits
        more = [x for s, n in zip(starts[sizes > 2], sizes[sizes > 2])
                for x in spanning_links(prints[s:s + n], max_bits)]
        more_a, more_b = np.array(more, np.int64).reshape(-1, 2).T
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate([a[near], more_a])),
                                           pa.array(np.concatenate([b[near], more_b]))], ["a", "b"])

    return run


def similar_fingerprints(nodes: DataFrame, max_bits: int = 4, block: int = BLOCK) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_bits`` bits.

    An anchor with more than ``block`` fingerprints is dealt out as pairs of
    blocks, so that no task compares more than two blocks at once. The copies at
    anchors are many times larger than ``nodes``, from whose size Spark would choose
    to broadcast them, so the join is told to shuffle.
    """
    if max_bits > MAX_BITS:
        raise ValueError(f"anchors cover at most {MAX_BITS} differing bits")
    at = anchored(nodes)
    shared = (at.groupBy("anchor").count().where("count > 1")
              .select("anchor", F.ceil(F.col("count") / block).alias("blocks")))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    pairs = (at.hint("merge").join(shared, "anchor").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select("anchor", F.least("own", "other").alias("first"),
                     F.greatest("own", "other").alias("second"), "fingerprint"))
    keys = ["anchor", "first", "second"]
    return (pairs.repartition(*keys).sortWithinPartitions(*keys)
            .mapInArrow(_compare(max_bits), "a bigint, b bigint").distinct())


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per row of ``docs``: doc_id, fingerprint (16 hex digits), component_id.

    The component is the smallest doc_id that can be reached over links of at most
    ``max_bits`` differing bits. Texts without words share fingerprint zero, and
    link like all others. Repeated rows get equal results; a null doc_id gets its
    group's component, which is null only if no row of the group has an id. All
    joined tables grow with ``docs``, so that none is broadcast.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")), "distinct-fingerprints")
    groups = connected_components(similar_fingerprints(nodes.select("fingerprint"), max_bits))
    member = (nodes.join(groups.withColumnRenamed("node", "fingerprint").hint("merge"), "fingerprint", "left")
              .select("fingerprint", "first_doc", F.coalesce("component", "fingerprint").alias("component")))
    least = member.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    named = member.join(least.hint("merge"), "component").select("fingerprint", "component_id")
    return prints.join(named.hint("merge"), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest doc_id."""
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    return keep_only(docs, groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).hint("merge"))
