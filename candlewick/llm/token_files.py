"""Token ids of documents as compact binary files.

Ids are replaced by their frequency rank, so that common ones are small numbers, and
coded in one to four bytes each. The lengths stand apart in control bytes, two bits
an id, which numpy decodes through a lookup table without a loop over ids.

A folder holds two datasets. ``ranking`` is one file of little-endian unsigned 32-bit
ids, most frequent first. ``tokens`` holds files that, read in name order, give the
documents by ascending doc_id. Each consists of blocks:

    magic "TOKB", then little-endian unsigned 64-bit numbers: documents, ids, data bytes
    doc_id of each document (signed 64-bit; with a byte each that is 1 for a null id)
    number of ids of each document (unsigned 64-bit)
    control bytes, four ids in each, lowest bits first
    data bytes, lowest first

and after each block the four bytes "ENDB".
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.llm.storage import read_files, stored, write_blocks
from candlewick.llm.tokens import ID, encoder

MAGIC, TRAILER = b"TOKB", "ENDB"
HEADER = "<4sQQQ"
BLOCK_IDS = 1 << 20  # a block ends with the document that reaches this
BLOCKS_PER_FILE = 16
LENGTHS = np.array([[(c >> 2 * i & 3) + 1 for i in range(4)] for c in range(256)], np.uint8)


def byte_tokenizer() -> str:
    """Path of the default tokenizer file, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pack_numbers(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit numbers."""
    numbers = numbers.astype("<u4")
    extra = ((numbers > 0xFF).astype(np.uint8) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)).astype(np.uint8)
    codes = np.zeros(-(-len(numbers) // 4) * 4, np.uint8)
    codes[:len(numbers)] = extra
    control = codes.reshape(-1, 4) @ np.array([1, 4, 16, 64], np.uint8)
    most = int(extra.max(initial=0)) + 1
    data = numbers.view(np.uint8).reshape(-1, 4)[:, :most][np.arange(most) <= extra[:, None]]
    return control.astype(np.uint8).tobytes(), data.tobytes()


def unpack_numbers(control: np.ndarray, data: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` numbers of ``pack_numbers``."""
    lengths = LENGTHS[control].ravel()[:n]
    starts = np.cumsum(lengths, dtype=np.int64) - lengths
    out = data[starts].astype(np.uint32)
    for i in range(1, int(lengths.max(initial=1))):
        more = np.flatnonzero(lengths > i)
        out[more] |= data[starts[more] + i].astype(np.uint32) << np.uint32(8 * i)
    return out


def tokenized(docs: DataFrame, tokenizer: str, end_id: int = 2) -> DataFrame:
    """(doc_id long, ids) of every row: ids of the whole text, as its encoder gives them, then the end id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer)
        end = end_id.to_bytes(own.kind.itemsize, "little")
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                ids = [own.encode(t.as_py() or "") + end for t in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids binary")


def _count(kind: np.dtype):
    """Task code: how often each id occurs in a task's documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            own = np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), kind), minlength=len(total))
            own[:len(total)] += total
            total = own
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["id", "n"])

    return run


def _blocks(rank_of: np.ndarray, kind: np.dtype):
    """Task code: the blocks of a task's documents, in their order."""

    def block(ids: list[int | None], texts: list[bytes]) -> pa.RecordBatch:
        all_ids = np.frombuffer(b"".join(texts), kind)
        control, data = pack_numbers(rank_of[all_ids])
        parts = [struct.pack(HEADER, MAGIC, len(ids), len(all_ids), len(data)), np.array([i or 0 for i in ids], "<i8").tobytes(),
                 bytes(i is None for i in ids), np.array([len(t) // kind.itemsize for t in texts], "<u8").tobytes(), control, data]
        return pa.RecordBatch.from_arrays([pa.array([b"".join(parts)], pa.binary())], ["block"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids.append(doc_id.as_py())
                texts.append(text.as_py())
                size += len(texts[-1]) // kind.itemsize
                if size >= BLOCK_IDS:
                    yield block(ids, texts)
                    ids, texts, size = [], [], 0
        if ids:
            yield block(ids, texts)

    return run


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2) -> None:
    """Encode every row of ``docs`` (doc_id, text) and write the files described above to new folders in ``path``.

    A null text is empty and has the end id only. A null doc_id comes first. Rows that
    repeat a doc_id are all written, next to each other. An empty table gives no blocks.
    """
    ids = stored(tokenized(docs, tokenizer, end_id), "token-ids")
    kind = encoder(tokenizer).kind
    counts = ids.select("ids").mapInArrow(_count(kind), "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    ranking = np.array([r[0] for r in counts.orderBy(F.desc("n"), "id").select("id").collect()], ID)  # the vocabulary
    spark = docs.sparkSession
    write_blocks(spark.createDataFrame([(bytearray(ranking.tobytes()),)], "block binary").coalesce(1),
                 f"{path}/ranking", TRAILER)
    rank_of = np.zeros(int(ranking.max(initial=0)) + 1, np.uint32)
    rank_of[ranking] = np.arange(len(ranking))
    in_order = ids.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    write_blocks(in_order.mapInArrow(_blocks(rank_of, kind), "block binary"), f"{path}/tokens", TRAILER, BLOCKS_PER_FILE)


def _documents(content: bytes, ranking: np.ndarray) -> Iterator[tuple[int | None, np.ndarray]]:
    at = 0
    while at < len(content):
        magic, docs, n, size = struct.unpack_from(HEADER, content, at)
        if magic != MAGIC:
            raise ValueError("not a block of token ids")
        at += struct.calcsize(HEADER)
        ids = np.frombuffer(content, "<i8", docs, at)
        null = np.frombuffer(content, np.uint8, docs, at + 8 * docs)
        ends = np.cumsum(np.frombuffer(content, "<u8", docs, at + 9 * docs).astype(np.int64))
        at += 17 * docs
        control = np.frombuffer(content, np.uint8, -(-n // 4), at)
        data = np.frombuffer(content, np.uint8, size, at + len(control))
        tokens = ranking[unpack_numbers(control, data, n)]
        at += len(control) + size + len(TRAILER)
        for doc_id, is_null, start, end in zip(ids.tolist(), null, [0, *ends[:-1]], ends):
            yield None if is_null else doc_id, tokens[start:end]


def read_token_files(spark: SparkSession, path: str, keep_ids: bool = True) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32[, ids]) of each document in the files.

    ``start`` is the number of ids of all documents before it; ``ids`` and the checksum
    are of little-endian unsigned 32-bit ids.
    """
    ranks = read_files(spark, f"{path}/ranking").first()  # one file, bounded by the vocabulary
    ranking = np.frombuffer(ranks["content"][:-len(TRAILER)], ID) if ranks else np.zeros(0, ID)
    names = ["file", "doc_id", "before", "n_tokens", "ids_crc32"] + ["ids"] * keep_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1)):
                rows, before = [], 0
                for doc_id, tokens in _documents(content.as_py(), ranking):
                    ids = tokens.astype(ID).tobytes()
                    rows.append((name.as_py(), doc_id, before, len(tokens), zlib.crc32(ids), ids)[:len(names)])
                    before += len(tokens)
                    if len(rows) == 256:
                        yield _batch(rows, names)
                        rows = []
                if rows:
                    yield _batch(rows, names)

    docs = read_files(spark, f"{path}/tokens").mapInArrow(
        run, "file string, doc_id long, before long, n_tokens long, ids_crc32 long" + ", ids binary" * keep_ids)
    docs = stored(docs, "decoded-tokens")
    number = F.regexp_extract("file", "part-([0-9]+)", 1).cast("long")  # names of many files differ in length
    earlier = Window.orderBy(number, "file").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    files = docs.groupBy("file").agg(F.sum("n_tokens").alias("size")).select(
        "file", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("file_start"))
    return docs.join(files, "file").select(
        "doc_id", (F.col("file_start") + F.col("before")).alias("start"), *names[3:])


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
