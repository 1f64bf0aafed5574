import os

import duckdb

from candlewick.llm import queries, url_filter

RULES = "host string, path string, verdict string"


def reference(folder, rules):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW pages AS SELECT * FROM '{folder}/pages.parquet'")
    con.execute("CREATE TABLE rules (host VARCHAR, path VARCHAR, verdict VARCHAR)")
    con.executemany("INSERT INTO rules VALUES (?, ?, ?)", rules)
    return con.execute(url_filter.URL_VERDICTS_SQL).fetchall()


def test_equals_the_reference_statement(spark):
    for name in ("sf0.01", "odd"):
        folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
        found = set(map(tuple, queries.url_verdicts(spark, folder).collect()))
        assert found == set(reference(folder, queries.URL_RULES))


def test_boundaries_of_hosts_and_paths(spark):
    pages = [(1, "https://www.Example.COM/en/a?x=/es/"), (2, "http://badexample.com/en/"), (3, "x://a.net/es"),
             (4, "x://a.net/es/#y"), (5, None), (6, "example.com/en/"), (7, "x://net"), (8, "x://example.com?/en/"),
             (9, "x://a://example.com/en/"), (10, "https://example.com/en/"), (10, "https://example.com/en/"),
             (11, "x://" + "a." * 3000 + "net/es/" + "b" * 100_000)]
    rules = spark.createDataFrame(queries.URL_RULES, RULES)
    found = url_filter.judge_urls(spark.createDataFrame(pages, "page_id long, url string"), rules).collect()
    verdicts = {r["page_id"]: (r["rule"], r["verdict"]) for r in found}
    assert len(found) == len(pages)
    assert verdicts == {1: ("www.example.com/en/", "allow"), 2: ("com/", "allow"), 3: (None, "allow"),
                        4: ("net/es/", "block"), 5: (None, "allow"), 6: (None, "allow"), 7: (None, "allow"),
                        8: (None, "allow"), 9: (None, "allow"), 10: ("example.com/en/", "block"),
                        11: ("net/es/", "block")}


def test_empty_tables(spark):
    pages = spark.createDataFrame([(1, "x://a.com/")], "page_id long, url string")
    no_rules = spark.createDataFrame([], RULES)
    assert [r["verdict"] for r in url_filter.judge_urls(pages, no_rules).collect()] == ["allow"]
    assert url_filter.judge_urls(pages.where("false"), no_rules).count() == 0
