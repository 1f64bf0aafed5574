import os

import duckdb

from candlewick.llm import exact_dedup, queries


def test_equals_the_reference_statement(spark):
    for name in ("sf0.01", "odd"):
        folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
        con = duckdb.connect()
        con.execute(f"CREATE VIEW documents AS SELECT * FROM '{folder}/documents.parquet'")
        found = sorted(map(tuple, queries.exact_duplicates(spark, folder).collect()), key=repr)
        assert found == sorted(con.execute(exact_dedup.EXACT_DUPLICATES_SQL).fetchall(), key=repr)


def test_frequent_and_rare_texts_nulls_and_ties(documents):
    rows = [(i, "common") for i in range(600)] + [(1000, None), (1001, ""), (1002, "x"), (1003, "x "), (None, "y"),
                                                   (None, "common"), (1004, "long " * 50_000), (1004, "long " * 50_000)]
    docs = documents(rows)
    found = {(r["doc_id"], r["text_sha256"]): r for r in exact_dedup.mark_duplicates(docs).collect()}
    common = [r for (i, _), r in found.items() if r["group_size"] == 601]
    assert {r["keep_id"] for r in common} == {599} and sum(r["kept"] for r in common) == 1
    assert [r["keep_id"] for (i, _), r in sorted(found.items(), key=repr) if i in (1000, 1001)] == [1001, 1001]
    left = exact_dedup.drop_duplicates(docs).collect()
    assert sorted((r["doc_id"] or -1, r["text"][:6]) for r in left) == [
        (-1, "y"), (599, "common"), (1001, ""), (1002, "x"), (1003, "x "), (1004, "long l")]


def test_empty_table(documents):
    assert exact_dedup.mark_duplicates(documents([])).count() == 0
    assert exact_dedup.drop_duplicates(documents([])).columns == ["doc_id", "text", "lang", "source", "n_chars"]
