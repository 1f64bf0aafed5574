import random
import re

import numpy as np
import pytest

from candlewick.llm import decontamination


@pytest.fixture
def benchmark(spark, prose):
    rows = [(i, f"{prose(1000 + i, 30)} item{i} marker{i}? It is answer{i} indeed{i}.") for i in range(30)]
    rows += [(90, None), (91, ""), (92, prose(5000, 300) + " final words here")]
    return spark.createDataFrame(rows, "item_id long, text string"), dict(rows)


def leaks(docs, benchmark):
    return {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(docs, benchmark).collect()}


def test_copies_and_rewordings_are_found_and_others_not(documents, prose, benchmark):
    table, texts = benchmark
    rng, rows, expected = random.Random(1), [], set()
    for i in range(30):
        words = texts[i].split()
        for at in rng.sample(range(len(words) - 5), 5):  # reworded: five words replaced
            words[at] = f"other{at}"
        rows += [(i, f"{prose(i, 7 * i)} {texts[i].upper()} {prose(i, 50)}"), (100 + i, prose(i, 90) + " " + " ".join(words)),
                 (200 + i, prose(i + 500, 200)), (300 + i, texts[i].split("?")[0])]  # the last: no answer
        expected |= {(i, i), (100 + i, i)}
    rows += [(400, texts[92]), (401, None), (402, ""), (403, "filler " * 40_000 + texts[3])]
    expected |= {(400, 92), (403, 3)}
    docs = documents(rows)
    assert leaks(docs, table) == expected
    left = decontamination.drop_leaks(docs, table)
    assert left.columns == docs.columns
    assert {r["doc_id"] for r in left.collect()} == {i for i, _ in rows} - {i for i, _ in expected}


def test_items_in_several_passes(documents, benchmark, monkeypatch):
    monkeypatch.setattr(decontamination, "ITEMS_PER_PASS", 10)
    table, texts = benchmark
    assert leaks(documents([(i, texts[i]) for i in range(30)]), table) == {(i, i) for i in range(30)}


def test_empty_tables(documents, benchmark):
    table, texts = benchmark
    assert leaks(documents([]), table) == set()
    docs = documents([(1, texts[1]), (None, texts[2])])
    assert leaks(docs, table.where("false")) == set() == leaks(docs, table.where("item_id > 89 AND item_id < 92"))
    assert leaks(docs, table) == {(1, 1), (None, 2)}
    assert decontamination.drop_leaks(docs, table.where("false")).count() == 2


def test_common_subsequence_equals_the_table_method():
    rng = random.Random(2)
    for _ in range(100):
        a, b = ([rng.randint(0, 5) for _ in range(rng.randint(0, 30))] for _ in range(2))
        rows = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                rows[i + 1][j + 1] = rows[i][j] + 1 if x == y else max(rows[i][j + 1], rows[i + 1][j])
        assert decontamination.common_words(a, b) == rows[-1][-1]


def test_latent_space_holds_the_leading_singular_vectors(spark):
    rng = np.random.default_rng(3)
    matrix = (rng.normal(size=(60, 8)) * 2.0 ** -np.arange(8)) @ np.linalg.qr(rng.normal(size=(40, 8)))[0].T
    at = bytearray(np.arange(40, dtype=np.int32).tobytes())
    rows = spark.createDataFrame([(at, bytearray(r.astype(np.float32).tobytes())) for r in matrix], "term binary, weight binary")
    space = decontamination.latent_space(rows, 40, rank=5)
    exact = np.linalg.svd(matrix)[2][:5]
    assert np.allclose(np.linalg.svd(exact @ space)[1], 1, atol=1e-3)


def test_short_items_are_found_in_long_texts(spark, documents):
    rng = np.random.default_rng(4)
    words = np.array([f"w{i}" for i in range(20_000)])
    share = 1 / np.arange(10, 20_010)

    def text(n):
        return " ".join(rng.choice(words, n, p=share / share.sum()))

    items = [text(rng.integers(8, 21)) for _ in range(3000)]
    docs = documents([(i, " ".join(f"{text(rng.integers(40, 90))} {item}" for item in items[10 * i:10 * i + 10]) + " " + text(70))
                      for i in range(300)])
    found = leaks(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert len({(i // 10, i) for i in range(3000)} - found) <= 3


def test_words_that_share_a_term_keep_their_own_weight():
    items = decontamination.Items([1], ["amber basin cedar delta ember fjord grove harbor"])
    idf, space = np.arange(1.0, 9), np.random.default_rng(1).standard_normal((3, 4)).astype(np.float32)
    own = decontamination.Searcher(items, idf, space)
    whole = decontamination.Searcher(items, idf, space[np.arange(8) % 3])
    words = np.array([0, 5, 7, -1, 2])
    assert own.weighted is None and whole.weighted is not None
    assert np.allclose(own.vectors(words), whole.vectors(words), atol=1e-5) and not own.vectors(words)[3].any()


def test_texts_without_enough_words_of_an_item_are_not_compared_with_it(monkeypatch):
    item = "which river runs through the old town and under its seven bridges? the silver danube"
    items = decontamination.Items([1], [item])
    count = len(items.numbers)
    searcher = decontamination.Searcher(items, np.ones(count), np.eye(count, dtype=np.float32))
    compared, check = [], searcher.check
    monkeypatch.setattr(searcher, "check", lambda words, at: compared.append(len(words)) or check(words, at))
    question = item.split("?")[0]
    assert searcher.search([question, f"{question} the grey thames", None, "the silver danube"]) == []
    assert compared == []
    assert [(text, at, share) for text, at, _, share in searcher.search([question, item])] == [(1, 0, 1.0)]
    assert compared


def test_words_are_runs_of_word_characters_in_any_script():
    for last in (128, 256, 0x3000):
        text = "".join(map(chr, range(last))) + " The caf\u00e9's No_1"
        assert decontamination.words_of(text) == re.findall(r"\w+", text.lower())
    assert decontamination.words_of(None) == []
