"""Runs of words that repeat themselves, such as a phrase said over and over.

A dictionary of basic factors names the stretches of 1, 2, 4, ... words that begin at each
place, so that equal stretches have equal names. Each level's names are made of pairs of
the level before. Where a stretch occurs again and again within twice its length, its
occurrences form an arithmetic progression, whose difference is the period of a run.
Stretches that occur once in a text can't be part of a longer one that occurs twice, so
ordinary prose leaves the dictionary after a few levels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

GROUP_WORDS = 1 << 18  # words of texts that are searched together
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def word_runs(words: np.ndarray, sizes: np.ndarray, min_words: int = 6, min_repeats: int = 4) -> np.ndarray:
    """Rows (start, length, period) of all runs, by start and period, in texts of ``sizes`` words joined.

    ``words`` holds small numbers, equal for equal words. A run is a stretch with this
    smallest period that can't be extended within its text, of at least ``min_words``
    words and ``min_repeats`` (3 or more) periods.
    """
    if min_repeats < 3:
        raise ValueError("runs of fewer than three periods are not found")
    text = np.repeat(np.arange(len(sizes)), sizes)
    end = np.cumsum(sizes)[text]
    place, pair = np.arange(len(words)), text * (int(words.max(initial=0)) + 1) + words
    name = np.full(len(words), -1)
    length, found = 1, []
    while len(place):
        order = np.argsort(pair, kind="stable")
        at, pair = place[order], pair[order]
        again = pair[1:] == pair[:-1]  # the next place in this order has the same stretch
        gap = np.where(again, np.diff(at), 0)
        near = (gap <= length) & (2 * gap > length)  # a period belongs to the first level it fits in
        step = np.zeros(len(words) + 1, np.int64)
        step[at[:-1][near]] = gap[near]
        edges = np.flatnonzero(np.diff(step, prepend=0))
        period = step[edges]
        run = np.diff(edges, append=len(words)) - 1 + period + length
        whole = (period > 0) & (run >= np.maximum(min_words, min_repeats * period))
        found.append(np.stack([edges[whole], run[whole], period[whole]], axis=1))
        repeated = np.append(again, False) | np.insert(again, 0, False)
        name[:] = -1
        name[at[repeated]] = np.cumsum(np.insert(~again, 0, False))[repeated]
        place = np.sort(at[repeated])
        place = place[place + 2 * length <= end[place]]
        place = place[name[place + length] >= 0]
        pair = name[place] * len(words) + name[place + length]
        length *= 2
    runs = np.concatenate([np.zeros((0, 3), np.int64), *found])
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _search(texts: list[list[bytes]], min_words: int, min_repeats: int) -> tuple[list[list[tuple]], list[bytes]]:
    """Runs of each text, and its words without the repeats, joined by blanks."""
    known: dict[bytes, int] = {}
    joined = [word for words in texts for word in words]
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    numbers = np.fromiter((known.setdefault(word, len(known)) for word in joined), np.int64, len(joined))
    runs = word_runs(numbers, sizes, min_words, min_repeats)
    begin = np.cumsum(sizes) - sizes
    bounds = np.searchsorted(runs[:, 0], np.append(begin, len(joined)))
    found, kept = [], []
    for i, words in enumerate(texts):
        own = (runs[bounds[i]:bounds[i + 1]] - [begin[i], 0, 0]).tolist()
        found.append([{"start": start, "length": length, "period": period} for start, length, period in own])
        if own:
            repeats = np.zeros(len(words) + 1, np.int64)
            for start, length, period in own:
                repeats[start + period] += 1
                repeats[start + length] -= 1
            words = [word for word, n in zip(words, np.cumsum(repeats).tolist()) if not n]
        kept.append(b" ".join(words))
    return found, kept


def find_runs(docs: DataFrame, min_words: int = 6, min_repeats: int = 4) -> DataFrame:
    """(doc_id, runs, collapsed) of every whole text of ``docs`` (doc_id, text).

    Words are what stands between ASCII white space. ``runs`` lists start (word number
    from 0), length and period in words, by start and period; see ``word_runs``.
    ``collapsed`` is the text's words joined by single blanks, without those that any run
    holds after its first period. A null text is empty and has no runs. Repeated rows are
    searched each, other columns are ignored, and an empty table gives no rows.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, texts, size = 0, [], 0
            for i, text in enumerate(batch.column(1)):
                texts.append((text.as_py() or "").encode("utf-8", "surrogatepass").split())
                size += len(texts[-1])
                if size >= GROUP_WORDS or i + 1 == len(batch):
                    runs, kept = _search(texts, min_words, min_repeats)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(at, len(texts)),
                         pa.array(runs, pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))),
                         pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])
                    at, texts, size = i + 1, [], 0

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(search, f"doc_id {kind}, runs {RUNS}, collapsed string")
