"""Search for benchmark items, also reworded ones, in documents.

Latent semantic retrieval: the items are cut into passages and weighted by TF-IDF,
with word counts over all documents. A randomised singular value decomposition,
whose products are summed over tasks, gives a small space in which overlapping
windows of each document, about as long as the passage, are compared with the
passages by cosine. Candidates are then read word by word: the longest common subsequence must hold most of the item,
and its answer must be there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.exact_dedup import keep_only
from candlewick.llm.storage import stored

WORDS = re.compile(r"\w+").findall
LATIN_WORDS = bytes(i if WORDS(chr(i)) else 32 for i in range(256))  # Latin-1 with spaces for all that isn't a word
STEP = 32  # words; the longest windows are two steps
TERMS = 1 << 15  # rows of the latent space; more words than that share them
RANK = 256  # at least
MAX_RANK = 1024
PASSAGES_PER_RANK = 8  # more passages need a larger space
EXTRA = 16  # columns of the random sketch beyond the rank
BLOCK = 64  # steps whose windows are compared at a time, few enough for the processor's cache
MIN_COSINE = 0.5
MIN_COMMON = 0.7  # share of an item's words that a document must hold in order
MIN_ANSWER = 0.7  # share of the answer's words that must be there
ITEMS_PER_PASS = 20_000  # items that are held in memory and searched for at a time


def window_of(length: int) -> tuple[int, int]:
    """Words of a step, and steps of a window, for a passage of ``length`` words."""
    if length >= 2 * STEP:
        return STEP, 2
    if length < 4:
        return 1, 2
    step = 1 << (length // 4).bit_length() - 1
    return step, 4 if length < 5 * step else 6


def words_of(text: str | None) -> list[str]:
    """Lower-case words of letters, digits and underscores."""
    text = (text or "").lower()
    try:  # several times as fast as the expression, where all characters are in Latin-1
        return text.encode("latin-1").translate(LATIN_WORDS).decode("latin-1").split()
    except UnicodeEncodeError:
        return WORDS(text)


def answer_of(text: str) -> list[str]:
    """Words after an item's last question mark, or else of its last sentence."""
    parts = [p for p in re.split(r"\?" if "?" in text else r"[.!\n]+", text) if WORDS(p)]
    return words_of(parts[-1]) if parts else []


@dataclass
class Items:
    """Benchmark items with the words they use, numbered from 0; other words are -1."""

    ids: list
    texts: list[str]
    numbers: dict[str, int] = field(default_factory=dict)

    def __post_init__(self):
        for text in self.texts:
            for word in words_of(text):
                self.numbers.setdefault(word, len(self.numbers))
        self.words = [self.encode(t) for t in self.texts]
        self.answers = [set(self.encode(" ".join(answer_of(t))).tolist()) for t in self.texts]
        cuts = [(i, w[at:at + 2 * STEP]) for i, w in enumerate(self.words)
                for at in range(0, max(len(w) - STEP, 1), 2 * STEP) if len(w)]
        self.passage_item = np.array([i for i, _ in cuts], np.int64)
        self.passages = [w for _, w in cuts]

    def encode(self, text: str | None) -> np.ndarray:
        words = words_of(text)
        return np.fromiter(map(self.numbers.get, words, repeat(-1)), np.int32, len(words))


def document_frequencies(docs: DataFrame, items: Items) -> tuple[int, np.ndarray]:
    """Number of documents, and in how many of them each word of the items occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size, known = np.zeros(len(items.numbers) + 1, np.int64), 0, frozenset(items.numbers)
        for batch in batches:
            size += len(batch)
            for text in batch.column(0):
                found[[items.numbers[w] for w in known.intersection(words_of(text.as_py()))]] += 1
        found[-1] = size
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(found[at])], ["word", "docs"])

    total = np.zeros(len(items.numbers) + 1, np.int64)
    counted = docs.select("text").mapInArrow(count, "word long, docs long").groupBy("word").agg(F.sum("docs"))
    for word, n in counted.collect():  # at most one row for each word of the items
        total[word] = n
    return int(total[-1]), total[:-1]


def _summed(passages: DataFrame, product) -> np.ndarray:
    """Sum over tasks of ``product(matrix of a task's passages)``, one row of the sum at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(product([(np.frombuffer(t, np.int32), np.frombuffer(x, np.float32))
                             for t, x in zip(b.column(0).to_pylist(), b.column(1).to_pylist())]) for b in batches)
        if not np.isscalar(total):
            at = np.flatnonzero(np.abs(total).sum(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array([r.tobytes() for r in total[at]], pa.binary())],
                                             ["row", "part"])

    def add(table: pa.Table) -> pa.Table:
        parts = np.frombuffer(b"".join(table["part"].to_pylist()), np.float64).reshape(len(table), -1)
        return pa.table({"row": table["row"][:1], "part": [parts.sum(axis=0).tobytes()]})

    rows = (passages.mapInArrow(run, "row long, part binary").groupBy("row")
            .applyInArrow(add, "row long, part binary").collect())  # at most TERMS rows
    out = np.zeros((max((r[0] for r in rows), default=-1) + 1, len(rows[0][1]) // 8 if rows else 0))
    for row, part in rows:
        out[row] = np.frombuffer(part, np.float64)
    return out


def latent_space(passages: DataFrame, terms: int, rank: int = RANK) -> np.ndarray:
    """(terms, rank) right singular vectors of the sparse rows (term binary, weight binary)."""
    width = min(rank + EXTRA, terms)
    basis = np.random.default_rng(7).standard_normal((terms, width))

    def gram(basis):
        def product(rows):
            out = np.zeros_like(basis)
            for at, x in rows:
                np.add.at(out, at, np.outer(x, x @ basis[at]))
            return out
        return product

    for _ in range(2):  # power iterations sharpen the sketch
        image = _summed(passages, gram(basis))
        basis = np.linalg.qr(np.pad(image, ((0, terms - len(image)), (0, 0))))[0]

    def inner(rows):
        y = np.array([x @ basis[at] for at, x in rows])
        return y.T @ y

    small = _summed(passages, inner)
    values, vectors = np.linalg.eigh(np.pad(small, (0, basis.shape[1] - len(small))))
    return (basis @ vectors[:, ::-1][:, :rank]).astype(np.float32)


def common_words(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, with a bit for each place of ``a``."""
    places: dict[int, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    all_ones = rows = (1 << len(a)) - 1
    for word in b:
        hit = rows & places.get(word, 0)
        if hit:
            rows = (rows + hit | rows - hit) & all_ones
    return len(a) - rows.bit_count()


class Searcher:
    """Finds the items in documents, many short ones or one long one at a time."""

    def __init__(self, items: Items, idf: np.ndarray, space: np.ndarray):
        self.items = items
        # a row for each term of the space, however many words share it; the last weight is that of no word, -1
        self.space, self.weights = space, np.append(idf, 0).astype(np.float32)[:, None]
        self.weighted = None
        if len(idf) <= len(space):  # no term is shared, so the weights can go into the rows
            self.weighted = np.vstack([idf[:, None] * space[:len(idf)], np.zeros((1, space.shape[1]))]).astype(np.float32)
        targets = np.array([self.vectors(p).sum(axis=0) for p in items.passages])
        targets /= np.maximum(np.linalg.norm(targets, axis=1, keepdims=True), 1e-9)
        kinds: dict[tuple[int, int], list[int]] = {}
        for i, passage in enumerate(items.passages):
            kinds.setdefault(window_of(len(passage)), []).append(i)
        self.kinds = [(*kind, targets[own].T, items.passage_item[own]) for kind, own in sorted(kinds.items())]

    def vectors(self, words: np.ndarray) -> np.ndarray:
        """Weighted rows of the latent space for these words."""
        if self.weighted is not None:
            return self.weighted.take(words, axis=0)
        rows = self.space.take(words % len(self.space), axis=0)
        rows *= self.weights.take(words, axis=0)
        return rows

    def candidates(self, words: np.ndarray) -> np.ndarray:
        """First word, length in words, and item of all similar windows; ``words`` fills whole steps."""
        found = [np.zeros((3, 0), np.int64)]
        words = np.concatenate([words, np.full(2 * STEP, -1, np.int32)])
        for at in range(0, len(words) - 2 * STEP, BLOCK * STEP):  # blocks share the length of a window
            part, size = words[at:at + (BLOCK + 2) * STEP], self.kinds[0][0]
            first, *others = part.reshape(-1, size).T
            sums = self.vectors(first)
            for column in others:
                sums += self.vectors(column)
            pairs = None
            for step, steps, targets, items in self.kinds:
                while size < step:
                    sums, size, pairs = sums[::2] + sums[1::2], 2 * size, None
                if pairs is None:
                    pairs = sums[:-1] + sums[1:]
                n = (len(part) - 2 * STEP) // step
                windows = pairs[:n] + pairs[2:n + 2] if steps > 2 else pairs[:n]
                for more in range(4, steps, 2):
                    windows += pairs[more:n + more]
                least = MIN_COSINE * np.maximum(np.sqrt(np.einsum("ij,ij->i", windows, windows)), 1e-9)
                window, passage = np.nonzero(windows @ targets > least[:, None])
                found.append(np.array([at + window * step, np.full(len(window), steps * step), items[passage]]))
        return np.concatenate(found, axis=1)

    def may_hold(self, present: np.ndarray, item: int) -> np.ndarray:
        """Which texts have enough words of the item and of its answer anywhere; ``present``: texts by words."""
        words, answer = self.items.words[item], list(self.items.answers[item])
        return ((present[:, words].sum(axis=1) / len(words) >= MIN_COMMON)
                & (present[:, answer].sum(axis=1) >= MIN_ANSWER * len(answer)))

    def check(self, words: np.ndarray, item: int) -> float:
        """Share of the item's words that ``words`` holds in order; 0 without its answer."""
        wanted, there = self.items.words[item], words[words >= 0].tolist()
        answer = self.items.answers[item]
        if len(answer & set(there)) < MIN_ANSWER * len(answer):
            return 0.0
        return common_words(wanted.tolist(), there) / len(wanted)

    def search(self, texts: list[str | None]) -> list[tuple[int, int, int, float]]:
        """(text, item, first word of the window, share of common words) of all items found."""
        encoded = [self.items.encode(t) for t in texts]
        sizes = [-(-len(w) // STEP) + 1 for w in encoded]  # an empty step keeps texts apart
        starts = np.cumsum([0, *sizes]) * STEP
        words = np.full(starts[-1], -1, np.int32)
        for start, own in zip(starts, encoded):
            words[start:start + len(own)] = own
        present = np.zeros((len(texts), len(self.items.numbers) + 1), bool)  # the last word is -1
        for own, text in zip(present, encoded):
            own[text] = True
        at, size, found = self.candidates(words)
        in_text = np.searchsorted(starts, at, "right") - 1
        possible = np.zeros((len(texts), len(self.items.words)), bool)
        for item in np.flatnonzero(np.bincount(found)).tolist():
            possible[:, item] = self.may_hold(present, item)
        kept = np.flatnonzero(possible[in_text, found])
        best: dict[tuple[int, int], tuple[float, int]] = {}
        for text, item, first, length in zip(*(x[kept].tolist() for x in (in_text, found, at - starts[in_text], size))):
            margin = len(self.items.words[item])
            share = self.check(encoded[text][max(0, first - margin):first + length + margin], item)
            if share >= MIN_COMMON and (share, -first) > best.get((text, item), (0.0, 0)):
                best[text, item] = share, -first
        return [(text, item, -first, share) for (text, item), (share, first) in sorted(best.items())]


def _find_in_pass(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    rows = benchmark.collect()  # at most about ITEMS_PER_PASS
    items = Items([r[0] for r in rows], [r[1] or "" for r in rows])
    n, frequency = document_frequencies(docs, items)
    idf = np.log((n + 1) / (frequency + 1)) + 0.01
    terms = max(1, min(TERMS, len(idf)))
    weighted = [(at % terms, c * idf[at]) for at, c in (np.unique(p, return_counts=True) for p in items.passages)]
    passages = docs.sparkSession.createDataFrame(
        [(bytearray(at.astype(np.int32).tobytes()), bytearray((x / np.linalg.norm(x)).astype(np.float32).tobytes()))
         for at, x in weighted], "term binary, weight binary")
    rank = min(max(RANK, len(items.passages) // PASSAGES_PER_RANK), MAX_RANK)
    searcher = Searcher(items, idf, latent_space(passages, terms, rank)) if items.passages else None
    item_ids = pa.array(items.ids, pa.int64())

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch) if searcher else 0, 256):
                part = batch.slice(at, 256)
                found = searcher.search(part.column(1).to_pylist())
                text, item, first, share = zip(*found) if found else ((), (), (), ())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(text, pa.int32())), item_ids.take(pa.array(item, pa.int32())),
                     pa.array(first, pa.int64()), pa.array(share, pa.float64())],
                    ["doc_id", "item_id", "first_word", "common"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        search, f"doc_id {kind}, item_id long, first_word long, common double")


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id, first_word, common for each benchmark item found in a document.

    ``benchmark`` has item_id (whole number) and text. ``first_word`` numbers the word
    at which the matching window starts; ``common`` is the share of the
    item's words that the document holds there in the same order. Null or wordless
    texts match nothing. Repeated rows give repeated results; a row without an id is
    searched too, and its null id returned. Empty tables give no rows.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text")
    passes = -(-items.count() // ITEMS_PER_PASS) or 1
    found = [_find_in_pass(docs, items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i))
             for i in range(passes)]
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents in which ``find_leaks`` finds an item."""
    leaks = stored(find_leaks(docs, benchmark).select("doc_id").distinct(), "leaks")
    return keep_only(docs, leaks, among=False)
