import base64
import hashlib

import pytest
import zstandard
from pyspark.sql import functions as F

from candlewick.llm import warc

PAGES = "page_id long, url string, html string"


@pytest.fixture
def samples(monkeypatch):
    """The records that dictionaries are trained on."""
    seen, train = [], zstandard.train_dictionary
    monkeypatch.setattr(zstandard, "train_dictionary", lambda size, given: seen.extend(given) or train(size, given))
    return seen


def test_archives_round_trip(spark, tmp_path, prose):
    rows = [(i, f"http://example.org/{i}", f"<p>{prose(i % 150, 80)}</p>") for i in range(400)]
    rows += [(900, None, None), (901, "x://a b\r\nWARC-Type: y\u00e9", ""), (902, "u", "\r\n\r\nWARC/1.1\r\n é\0"),
             (903, "u", "long " * 200_000), (904, "u", "long " * 200_000)]
    warc.write_archives(spark.createDataFrame(rows, PAGES).repartition(3), str(tmp_path / "a"))
    found = {r["page_id"]: r for r in warc.read_archives(spark, str(tmp_path / "a")).collect()}
    assert len(found) == len(rows)
    first = {}
    for page_id, url, html in rows:
        first.setdefault(html or "", page_id)
    for page_id, url, html in rows:
        r, payload = found[page_id], (html or "").encode()
        assert r["payload_bytes"] == len(payload)
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        original = first[html or ""]
        assert (r["record_type"], r["refers_to"]) == (
            ("response", None) if original == page_id else ("revisit", original))
        assert bytes(r["html"]) == (payload if original == page_id else b"")
    assert found[1]["url"] == "http://example.org/1" and found[900]["url"] is None
    assert found[901]["url"] == "x://a%20b%0D%0AWARC-Type:%20y\u00e9"


def test_small_payloads_null_ids_and_repeats(spark, tmp_path):
    rows = [(1, "a", "short"), (2, "b", "short"), (3, "c", "longer text"), (4, "d", "longer text"),
            (None, "e", "longer text"), (3, "c", "longer text")]
    warc.write_archives(spark.createDataFrame(rows, PAGES), str(tmp_path / "a"), min_bytes=8)
    found = [(r["page_id"], r["record_type"], r["refers_to"]) for r in warc.read_archives(spark, str(tmp_path / "a")).collect()]
    assert sorted(found, key=repr) == sorted(
        [(1, "response", None), (2, "response", None), (3, "response", None), (3, "response", None),
         (4, "revisit", 3), (None, "response", None)], key=repr)
    warc.write_archives(spark.createDataFrame([], PAGES), str(tmp_path / "b"))
    assert warc.read_archives(spark, str(tmp_path / "b")).count() == 0


def test_files_are_plain_zstandard_with_a_leading_dictionary(spark, tmp_path, prose):
    rows = [(i, "u", f"<html><body class='page'>{prose(i, 300)}</body></html>") for i in range(300)]
    warc.write_archives(spark.createDataFrame(rows, PAGES).coalesce(1), str(tmp_path / "a"))
    for path in (tmp_path / "a").glob("part-*"):
        content = path.read_bytes()
        assert int.from_bytes(content[:4], "little") == warc.DICTIONARY_MAGIC
        size = int.from_bytes(content[4:8], "little")
        assert size > 0
        shared = zstandard.ZstdCompressionDict(content[8:8 + size])
        first = zstandard.ZstdDecompressor(dict_data=shared).decompressobj().decompress(content[8 + size:])
        assert first.startswith(b"WARC/1.1\r\n") and first.count(b"WARC/1.1\r\n") == 1  # a record is a frame


def test_dictionary_sample_is_bounded_without_ids_and_with_repeats(spark, samples):
    pages = spark.range(20_000).select(
        F.when(F.col("id") % 2 == 0, F.lit(7)).alias("page_id"), F.lit("u").alias("url"),
        F.when(F.col("id") % 4 == 0, F.lit("the same page")).otherwise(F.concat(F.lit("page "), "id")).alias("html"))
    warc.train_dictionary(pages, rows=100)
    assert 50 < len(samples) < 200
    assert len(set(samples)) == len(samples)


def test_dictionary_learns_from_all_parts_of_long_pages(spark, samples):
    rows = [(i, "u", "head " * 8_000 + "tail " * 8_000) for i in range(60)]
    warc.train_dictionary(spark.createDataFrame(rows, PAGES))
    assert len(samples) == 60
    assert all(10 < sum(word in s for s in samples) < 60 for word in (b"head", b"tail"))


def test_files_end_at_a_fixed_size(spark, tmp_path, prose, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_BYTES", 2_000)
    monkeypatch.setattr(warc, "FILE_BLOCKS", 3)
    rows = [(i, None, f"<p>{prose(i, 200)}</p>") for i in range(300)]
    warc.write_archives(spark.createDataFrame(rows, PAGES).coalesce(1), str(tmp_path / "a"))
    files = [len(r["content"]) for r in spark.read.format("binaryFile").load(str(tmp_path / "a")).collect()]
    assert len(files) > 5 and max(files) < 3 * 4_000 + warc.DICTIONARY_BYTES
    assert sorted(r["page_id"] for r in warc.read_archives(spark, str(tmp_path / "a"), keep_html=False).collect()) == list(range(300))
