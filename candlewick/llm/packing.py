"""Packing of tokenized documents into as few fixed-length sequences as possible.

Minimum bin slack: each sequence starts with the longest piece left, and subset-sum
dynamic programming over the lengths still available, on a bitset, finds the
combination that fills the rest best. Only the number of pieces of each length
matters for this, so the plan is made from a histogram of at most ``capacity``
lengths, and a combination is used as often as the pieces left allow. Plan size and
planning time depend on the capacity, not on the number of documents. The pieces
are then numbered within their length, and the plan gives each number its place.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.storage import stored
from candlewick.llm.tokens import ID, encoder, wide

CAPACITY = 4096
TOKENS_PER_GROUP = 1 << 21  # of pieces of one length that are numbered together
PLAN_SCHEMA = "length int, first long, last long, copies int, sequence long, at int"


def word_tokenizer() -> str:
    """Path of the default tokenizer file, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = CAPACITY,
                 keep_ids: bool = True) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32[, ids]) of each whole text and its end id.

    Only documents longer than ``capacity`` are cut. ``ids`` holds little-endian
    unsigned 32-bit ids. A null text is empty: its one piece is the end id.
    """
    step, end = capacity * ID.itemsize, end_id.to_bytes(ID.itemsize, "little")
    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * keep_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer)
        for batch in batches:
            for at in range(0, len(batch), 512):  # ids of 512 documents at a time
                part = batch.slice(at, 512)
                rows, ids = [], []
                for i, text in enumerate(part.column(1)):
                    whole = wide(own.encode(text.as_py() or ""), own.kind) + end
                    for n, start in enumerate(range(0, len(whole), step)):
                        piece = whole[start:start + step]
                        rows.append((i, n, start // 4, len(piece) // 4, zlib.crc32(piece)))
                        ids += [piece] * keep_ids
                of, *columns = zip(*rows)
                kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(of)), *map(pa.array, columns, kinds),
                     *[pa.array(ids, pa.binary())] * keep_ids], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids)


def fullest(available: dict[int, int], room: int) -> dict[int, int]:
    """The available lengths, with their numbers, whose sum comes closest to ``room``."""
    reachable, steps = 1, []
    limit = (1 << room + 1) - 1
    for length in sorted(x for x in available if x <= room):
        left, chunk = min(available[length], room // length), 1
        while left:
            chunk = min(chunk, left)
            steps.append((length, chunk, reachable))
            reachable |= reachable << length * chunk & limit
            left, chunk = left - chunk, chunk * 2
    total, used = reachable.bit_length() - 1, {}
    for length, chunk, before in reversed(steps):  # long pieces first: short ones fill later gaps
        if total >= length * chunk and before >> total - length * chunk & 1:
            used[length] = used.get(length, 0) + chunk
            total -= length * chunk
    return used


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple]:
    """Rows of PLAN_SCHEMA: where the pieces numbered ``first`` to ``last`` of a length go.

    Piece ``first + i`` lies in sequence ``sequence + i // copies``, at position
    ``at + i % copies * length``.
    """
    left, given, plan, sequence = dict(counts), dict.fromkeys(counts, 0), [], 0
    while left:
        longest = max(left)
        others = {k: n - (k == longest) for k, n in left.items() if n > (k == longest)}
        used = fullest(others, capacity - longest)
        used[longest] = used.get(longest, 0) + 1
        times, at = min(left[k] // n for k, n in used.items()), 0
        for length, n in sorted(used.items(), reverse=True):
            first = given[length]
            given[length] += times * n
            plan.append((length, first, given[length] - 1, n, sequence, at))
            at += length * n
            left[length] -= times * n
            if not left[length]:
                del left[length]
        sequence += times
    return plan


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with sequence_id and offset.

    Needs doc_id, piece, ids_crc32 and a length of 1 to ``capacity``; other columns
    are kept. The table is read twice and must return the same rows each time.
    Repeated rows are packed as pieces of their own; an empty table gives no rows.
    """
    spark = pieces.sparkSession
    counts = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}  # at most `capacity` rows
    groups = F.broadcast(spark.createDataFrame(
        [(length, n * length // TOKENS_PER_GROUP + 1) for length, n in counts.items()], "group_length int, groups long"))
    salted = (pieces.join(groups, F.col("length") == F.col("group_length"))
              .select(*[pieces[c] for c in pieces.columns],
                      F.pmod(F.xxhash64("doc_id", "piece"), F.col("groups")).alias("pack_group")))
    before = (Window.partitionBy("length").orderBy("pack_group")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = (salted.groupBy("length", "pack_group").count()
               .select("length", "pack_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("pack_before")))
    order = Window.partitionBy("length", "pack_group").orderBy("doc_id", "piece", "ids_crc32")
    numbered = (salted.withColumn("pack_number", F.row_number().over(order) - 1)
                .join(offsets, ["length", "pack_group"])
                .withColumn("pack_number", F.col("pack_number") + F.col("pack_before")))
    plan = F.broadcast(spark.createDataFrame(plan_sequences(counts, capacity), PLAN_SCHEMA).select(
        F.col("length").alias("plan_length"), "first", "last", "copies", "sequence", "at"))
    nth = F.col("pack_number") - F.col("first")
    return (numbered.join(plan, (F.col("length") == F.col("plan_length"))
                          & F.col("pack_number").between(F.col("first"), F.col("last")))
            .select(*[numbered[c] for c in pieces.columns],
                    (F.col("sequence") + F.floor(nth / F.col("copies"))).alias("sequence_id"),
                    (F.col("at") + nth % F.col("copies") * F.col("length")).alias("offset")))


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = CAPACITY,
                   keep_ids: bool = True) -> DataFrame:
    """Tokenize whole documents and pack their pieces; see ``token_pieces`` and ``pack``."""
    return pack(stored(token_pieces(docs, tokenizer, end_id, capacity, keep_ids), "token-pieces"), capacity)
