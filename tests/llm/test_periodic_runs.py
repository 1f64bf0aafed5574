import random

import numpy as np
import pytest

from candlewick.llm import periodic_runs


def all_runs(words, min_words=6, min_repeats=4):
    """Every stretch that keeps a period as far as it can, for every period that no smaller one explains."""
    found = []
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i + period == len(words) or words[i] != words[i + period]:
                length = i + period - start
                part = words[start:start + length]
                if length >= max(min_words, min_repeats * period) and not any(
                        part[q:] == part[:-q] for q in range(1, period)):
                    found.append((start, length, period))
                start = i + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("min_words,min_repeats", [(6, 4), (1, 3), (10, 5)])
def test_runs_equal_a_search_of_all_periods(min_words, min_repeats):
    rng = random.Random(min_repeats)
    texts = [[], [0], [0] * 5, [0] * 6, [0, 1] * 40 + [0, 0]]
    for _ in range(400):
        words = []
        while len(words) < rng.randint(1, 80):
            part = rng.choices(range(rng.choice([1, 2, 3, 9])), k=rng.randint(1, 12))
            words += (part * rng.randint(1, 9))[:rng.randint(1, 60)]
        texts.append(words)
    joined = np.array([word for words in texts for word in words])
    runs = periodic_runs.word_runs(joined, np.array(list(map(len, texts))), min_words, min_repeats)
    expected, at = [], 0
    for words in texts:
        expected += [(start + at, length, period) for start, length, period in all_runs(words, min_words, min_repeats)]
        at += len(words)
    assert list(map(tuple, runs.tolist())) == expected


def test_texts_are_collapsed(spark, documents, monkeypatch):
    monkeypatch.setattr(periodic_runs, "GROUP_WORDS", 10)
    rows = [(1, "buy now " * 5 + "please"), (2, None), (3, "\t\n"), (4, "no  repeats\there"), (5, "a " * 7), (5, "a " * 7),
            (None, "b b b b b c"), (6, "a a a a a a b " * 4)]
    docs = documents(rows).selectExpr("*", "1 AS runs", "2 AS collapsed").coalesce(1)
    found = [(r["doc_id"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in periodic_runs.find_runs(docs).collect()]
    assert found == [
        (1, [(0, 10, 2)], "buy now please"), (2, [], ""), (3, [], ""), (4, [], "no repeats here"),
        (5, [(0, 7, 1)], "a"), (5, [(0, 7, 1)], "a"), (None, [], "b b b b b c"),
        (6, [(0, 6, 1), (0, 28, 7), (7, 6, 1), (14, 6, 1), (21, 6, 1)], "a b")]
    assert periodic_runs.find_runs(docs.where("false")).count() == 0
