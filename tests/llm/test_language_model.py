import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa

from candlewick.llm import language_model, queries


def plain_words(text):
    return [*(text or "").encode().lower().split(), b"\n"]


def check_base(rows, training, found):
    counts = Counter(w for t in training for w in plain_words(t))
    total, distinct = sum(counts.values()), len(counts)
    by_id = {r["doc_id"]: r for r in found}
    for doc_id, text in rows:
        words, r = plain_words(text), by_id[doc_id]
        assert (r["n_tokens"], r["train_tokens"]) == (len(words), total)
        assert r["n_known"] == sum(counts[w] > 0 for w in words)
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words)
        assert math.isclose(r["base_score"], base, rel_tol=1e-9, abs_tol=1e-9)


def test_whole_table_and_held_out_gain(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = [(r["doc_id"], r["text"]) for r in queries.table(spark, folder, "documents").collect()]
    found = queries.text_probabilities(spark, folder).collect()
    held_out = {r["doc_id"] for r in found if r["held_out"]}
    check_base(docs, [t for i, t in docs if i not in held_out], found)
    assert sum(r["score"] for r in found if r["held_out"]) > sum(r["base_score"] for r in found if r["held_out"])


def test_words_beyond_the_hot_list_are_looked_up(spark, documents, prose, monkeypatch):
    monkeypatch.setattr(language_model, "HOT_WORDS", 5)
    rows = [(i, prose(i, 30)) for i in range(40)] + [(90, None), (91, "UNSEEN Words"), (92, "river " * 40_000)]
    training = documents(rows[:30])
    model = language_model.train_language_model(training)
    check_base(rows, [t for _, t in rows[:30]], language_model.score_texts(documents(rows), model).collect())


def test_chances_of_the_next_word_add_up_to_one():
    rng = np.random.default_rng(1)
    for words in (0, 1, 7, 8, 700):
        sizes = rng.integers(1, 1000, words + 1)  # the last one: all other words
        classes = language_model.Classes.of(sizes.tolist())
        weights = classes.new_weights()
        for scale in (0, 1):
            weights += scale * rng.normal(size=weights.shape).astype(np.float32)
            chances = []
            for word in range(words + 1):
                tokens = np.array([7, 300, 12, 12, word], np.uint64)
                token, node, pick, rows = classes.choices(
                    tokens, language_model.features(tokens, np.array([0])), len(weights))
                chance = language_model._softmax(classes.prior[node], weights, rows)[np.arange(len(rows)), pick]
                chances.append(np.prod(chance[token == 4]))
            assert abs(sum(chances) - 1) < 1e-4
            assert scale or np.allclose(chances, sizes / sizes.sum(), rtol=1e-4)  # without weights: the counts' shares


def test_context_counts_for_words_of_every_rank(documents):
    pairs = [(f"left{i}", f"right{i}") for i in range(1500)]
    model = language_model.train_language_model(documents([(i, " ".join(pairs[i % 1500])) for i in range(15_000)]))
    assert len(model.weights) >= len(model.hot) == 3001
    rows = [(i, f"{pairs[i][0]} {pairs[i - 700 * (i % 2)][1]}") for i in range(1500)]  # every second one is mixed up
    found = {r["doc_id"]: r["score"] for r in language_model.score_texts(documents(rows), model).collect()}
    assert sum(found[i] for i in range(0, 1500, 2)) / 750 > sum(found[i] for i in range(1, 1500, 2)) / 750 + 0.1


def test_empty_tables(documents):
    model = language_model.train_language_model(documents([]))
    assert language_model.score_texts(documents([]), model).count() == 0
    found = language_model.score_texts(documents([(1, "x"), (1, "x")]), model).collect()
    assert [(r["n_tokens"], r["n_known"], r["base_score"]) for r in found] == [(2, 0, 0.0)] * 2


def test_a_limit_among_equally_frequent_words_leaves_its_number(documents, monkeypatch):
    monkeypatch.setattr(language_model, "HOT_WORDS", 1000)
    rows = [(i, f"word{i % 1200} end{i % 1200}") for i in range(2400)]
    model = language_model.train_language_model(documents(rows))
    assert 850 < len(model.hot) < 1150
    check_base(rows[:50], [t for _, t in rows], language_model.score_texts(documents(rows[:50]), model).collect())


def test_texts_that_are_not_valid_utf8_are_counted_and_scored(spark):
    # bytes made up for the test: the middle word can't be decoded
    docs = spark.sql("SELECT 1L AS doc_id, CAST(X'4120FF4209620A' AS STRING) AS text")
    model = language_model.train_language_model(docs)
    assert {word for word, _ in model.hot} == {b"a", b"\xffb", b"b", b"\n"}
    assert [(r["n_tokens"], r["n_known"]) for r in language_model.score_texts(docs, model).collect()] == [(4, 4)]


def test_batches_hold_whole_texts_in_order():
    texts = [None, "", " \x1c\x1fA\x85 b\t\n\x0b\x0c\r c ", "É ABC", "  ", *(f"w{i} " * (i % 9) for i in range(300))]
    codes = language_model.Codes({b"\n": 0, b"b": 1, b"w7": 2})
    arrays = [pa.array(texts[:100]), pa.array([], pa.string()), pa.array(texts[100:])]
    found = []
    for tokens, starts in language_model._token_batches(iter(arrays), codes, 50):
        assert len(tokens) < 60
        found += [part.tolist() for part in np.split(tokens, starts[1:])]
    assert found == [[codes[word] for word in plain_words(text)] for text in texts]


def test_sums_of_stretches_equal_plain_sums():
    rng = np.random.default_rng(2)
    table = rng.normal(size=(50, 8)).astype(np.float32)
    for stretches in (1, 3, 200):
        order = rng.integers(0, 50, stretches * 7)
        ends = np.sort(np.append(rng.choice(np.arange(1, len(order)), stretches - 1, replace=False), len(order)))
        plain = [table[part].sum(axis=0) for part in np.split(order, ends[:-1])]
        assert np.allclose(language_model._sums(table, order, ends), plain, atol=1e-3)
