"""Maximum-entropy language model on hashed n-gram and skip features.

The softmax is factored by nested classes: one choice among a few classes, then one
among the classes within it, down to the word. The classes are drawn from the counts,
so that frequent words need few choices, and the number of weights follows the number
of words. Each choice starts from the counts' shares, to which the context adds the
weights of its features: the words up to four places back and the last pair. Words
beyond the most frequent ones share one place, in which a word's chance follows its
count plus one. Tasks each update the shared weights on their part of the corpus,
minibatch by minibatch, and the changes are averaged, each row by how much it was used.
Texts are scored in sparse numpy batches.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.storage import stored

END = b"\n"  # stands for the end of a text; no word can be equal to it
BRANCHES = 8  # choices within a class
HOT_WORDS = 100_000  # most frequent words, which have weights and whose counts each task holds, at most
ROWS_PER_WORD = 8  # of weights, at least
FEATURES = 5
BATCH = 1 << 14  # tokens of an update
RUN = 16  # choices in a row whose slopes are added up first
RATE = 0.2
ROUNDS = 2
TASK_TOKENS = 4_000_000  # that a task learns from, at least: each sends back about as much as these take


def _parts(texts: pa.Array, size: int) -> Iterator[pa.Array]:
    """Texts in order, about ``size`` bytes at a time."""
    done = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64) // size
    cuts = [0, *(np.flatnonzero(np.diff(done)) + 1).tolist(), len(texts)]
    return (texts.slice(start, end - start) for start, end in zip(cuts, cuts[1:]) if end > start)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words between ASCII white space, A to Z lower-cased, and how many there are up to the end of each text."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words = lists.flatten().cast(pa.binary())
    real = pc.greater(pc.binary_length(words), 0)  # white space at either end of a text leaves an empty word
    ends = np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False), dtype=np.int64)
    return words.filter(real), np.append(0, np.cumsum(real.to_numpy(zero_copy_only=False))).take(ends)


def word_counts(docs: DataFrame) -> DataFrame:
    """(word binary, n) over all texts, ends included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (part for batch in batches for part in _parts(batch.column(0), 1 << 25)):
            found = split_words(texts)[0].value_counts()
            words = pa.concat_arrays([found.field("values"), pa.array([END], pa.binary())])
            n = pa.concat_arrays([found.field("counts"), pa.array([len(texts)], pa.int64())])
            yield from pa.table({"word": words, "n": n}).to_batches(1 << 16)

    return docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Codes(dict):
    """Numbers of words: the rank of a frequent one, else its XXH64 with seed 42."""

    def __missing__(self, word: bytes) -> int:
        return max(xxhash.xxh64_intdigest(word, 42), HOT_WORDS)


@dataclass
class Classes:
    """Nested classes of the words by rank, and of all others together as the last place.

    ``node`` and ``pick`` (places x levels) hold the classes that a word is in and the
    choice to make in each, -1 where no more is needed; ``prior`` (classes x BRANCHES)
    holds the logarithms of the choices' shares.
    """

    node: np.ndarray
    pick: np.ndarray
    prior: np.ndarray

    @staticmethod
    def of(sizes: list[int]) -> Classes:
        """Classes with the fewest choices a token (a Huffman code) for places of these sizes."""
        heap = [(size, i) for i, size in enumerate(sizes)]
        heap += [(0, -1)] * (-(len(heap) - 1) % (BRANCHES - 1))  # so that every class is full
        heapify(heap)
        members, shares = [], []
        while len(heap) > 1:
            parts = [heappop(heap) for _ in range(BRANCHES)]
            heappush(heap, (sum(size for size, _ in parts), len(sizes) + len(members)))
            members.append([i for _, i in parts])
            shares.append([size for size, _ in parts])
        paths = {len(sizes) + len(members) - 1: ()}
        for node in reversed(range(len(members))):
            above = paths.pop(len(sizes) + node)
            paths.update((i, (*above, (node, pick))) for pick, i in enumerate(members[node]) if i >= 0)
        levels = max(map(len, paths.values()))
        steps = np.array([paths[i] + ((-1, -1),) * (levels - len(paths[i])) for i in range(len(sizes))], np.int32)
        steps = steps.reshape(len(sizes), levels, 2)
        part = np.array(shares, np.float64).reshape(-1, BRANCHES)
        prior = np.where(part > 0, np.log(np.maximum(part, 1) / part.sum(axis=1, keepdims=True)), -1e9)
        return Classes(steps[:, :, 0].copy(), steps[:, :, 1].copy(), prior.astype(np.float32))

    def new_weights(self) -> np.ndarray:
        """A row of BRANCHES weights for each hash of a feature in a class; a power of two of them."""
        return np.zeros((1 << max(10, (ROWS_PER_WORD * len(self.node) - 1).bit_length()), BRANCHES), np.float32)

    def choices(self, codes: np.ndarray, hashes: np.ndarray, rows: int):
        """Token, class and pick of every choice, and its rows among ``rows`` of weights."""
        place = np.minimum(codes, np.uint64(len(self.node) - 1)).astype(np.int64)
        nodes, levels = self.node.take(place, axis=0), self.node.shape[1]
        needed = np.flatnonzero(nodes >= 0)
        token, level = np.divmod(needed, levels)
        node, pick = nodes.ravel().take(needed), self.pick.ravel().take(place.take(token) * levels + level)
        at = hashes.take(token, axis=0)
        at += (node.astype(np.uint64) * np.uint64(0xA0761D6478BD642F))[:, None]
        at ^= at >> np.uint64(31)
        at *= np.uint64(0xE7037ED1A0B428DB)
        at >>= np.uint64(65 - rows.bit_length())
        return token, node, pick, at.view(np.int64)


def features(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """(tokens, FEATURES) hashes of what stands before each token of texts that begin at ``starts``."""
    place = np.arange(len(codes)) - np.repeat(starts, np.diff([*starts, len(codes)]))
    out = np.zeros((len(codes), FEATURES), np.uint64)
    mixed = codes * np.uint64(0x9E3779B97F4A7C15) + np.uint64(0x632BE59BD9B4E019)
    for back in range(1, FEATURES):
        out[back:, back - 1] = np.where(place[back:] >= back, mixed[:-back], 0)
    out[:, FEATURES - 1] = out[:, 0] * np.uint64(3) + out[:, 1]
    out += np.arange(1, FEATURES + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    return (out ^ out >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)


def _softmax(prior: np.ndarray, weights: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Chances of the choices, in place of ``prior``: a block of rows at a time, which the processor's cache holds."""
    ones = np.ones((BRANCHES, BRANCHES), np.float32)
    for start in range(0, len(at), 1 << 11):
        part = prior[start:start + (1 << 11)]
        for column in np.ascontiguousarray(at[start:start + (1 << 11)].T):
            part += weights.take(column, axis=0)
        np.minimum(np.maximum(part, -80, out=part), 80, out=part)  # within the range of single precision
        np.exp(part, out=part)
        part /= part @ ones
    return prior


def _sums(table: np.ndarray, order: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of the rows ``order`` of ``table`` up to the first of ``ends``, from there to the second, and so on.

    They are differences of running totals: those within RUN rows, taken for all such
    runs at once, and those of the runs before.
    """
    runs = np.resize(order, (-(-len(order) // RUN), RUN))
    totals = table.take(runs.T, axis=0)
    for i in range(1, RUN):
        totals[i] += totals[i - 1]
    before = np.cumsum(totals[-1], axis=0) - totals[-1]
    run, place = np.divmod(ends - 1, RUN)
    sums = totals.reshape(-1, table.shape[1]).take(place * len(runs) + run, axis=0)
    sums += before.take(run, axis=0)
    sums[1:] -= sums[:-1].copy()
    return sums


def _keep_freed_memory() -> None:
    """Let this process use freed arrays again instead of asking the system for new pages at each step.

    The C library returns freed blocks to the system only beyond twice the largest one seen, of up to 32 MB.
    """
    np.empty(31 << 20, np.uint8)


class Learner:
    """Adaptive gradient updates of a copy of the weights, with one step size for each row."""

    def __init__(self, classes: Classes, weights: np.ndarray):
        self.classes, self.weights = classes, weights.copy()
        self.whole_rows = self.weights.view(f"V{self.weights.itemsize * BRANCHES}").ravel()  # faster to write
        self.squares = np.ones(len(weights), np.float32)
        self.used = np.zeros(len(weights), np.float32)

    def learn(self, codes: np.ndarray, starts: np.ndarray) -> None:
        _, node, pick, at = self.classes.choices(codes, features(codes, starts), len(self.weights))
        error = _softmax(self.classes.prior.take(node, axis=0), self.weights, at)
        error.ravel()[np.arange(0, error.size, BRANCHES) + pick] -= 1
        # each row's slope is the sum over the choices that used it, which sorting brings together
        bits = len(at).bit_length()
        used = (at << bits | np.arange(len(at))[:, None]).ravel()
        used.sort()
        choice = used & (1 << bits) - 1
        used >>= bits
        ends = np.flatnonzero(np.diff(used, append=-1)) + 1
        rows, done = used.take(ends - 1), 0
        for start in range(0, len(rows), BATCH):
            row, end = rows[start:start + BATCH], ends[start:start + BATCH]
            slope, done = _sums(error, choice[done:end[-1]], end - done), end[-1]
            squares = self.squares.take(row) + np.square(slope) @ np.full(BRANCHES, 1 / BRANCHES, np.float32)
            self.squares[row] = squares
            slope *= (RATE / np.sqrt(squares))[:, None]
            new = self.weights.take(row, axis=0) - slope
            self.whole_rows[row] = new.view(self.whole_rows.dtype).ravel()
        self.used[rows] += np.diff(ends, prepend=0)


def _encoded(texts: pa.Array, codes: Codes) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all words and ends of texts, and where each text's end is passed."""
    words, ends = split_words(texts)
    found = words.dictionary_encode()
    distinct = found.dictionary.to_numpy(zero_copy_only=False)
    known = np.fromiter(map(codes.__getitem__, distinct), np.uint64, len(distinct))
    return np.insert(known.take(found.indices), ends, codes[END]), ends + np.arange(1, len(ends) + 1)


def _token_batches(arrays: Iterator[pa.Array], codes: Codes, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Codes of whole texts, about ``size`` tokens at a time, and where each text starts."""
    tokens, ends = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for texts in (part for array in arrays for part in _parts(array, 1 << 22)):
        more, more_ends = _encoded(texts, codes)
        ends = np.concatenate([ends, more_ends + len(tokens)])
        tokens = np.concatenate([tokens, more])
        start = first = 0
        while (last := np.searchsorted(ends, start + size)) < len(ends):
            yield tokens[start:ends[last]], np.array([0, *(ends[first:last] - start)])
            start, first = ends[last], last + 1
        tokens, ends = tokens[start:], ends[first:] - start
    if len(ends):
        yield tokens, np.array([0, *ends[:-1]])


def _packed(classes: Classes, weights: np.ndarray) -> bytes:
    """What tasks get of a model; each executor keeps a copy on disk. Half precision is ample for weights."""
    return zstandard.compress(pickle.dumps((classes, weights.astype(np.float16))))


def _unpacked(packed: bytes) -> tuple[Classes, np.ndarray]:
    classes, weights = pickle.loads(zstandard.decompress(packed))
    return classes, weights.astype(np.float32)


@dataclass
class LanguageModel:
    """A trained model: frequent words by rank with their counts, and the table (word, n) of all others."""

    rare: DataFrame
    hot: list[tuple[bytes, int]]
    tokens: int
    distinct: int
    classes: Classes
    weights: np.ndarray


def _round(docs: DataFrame, tokens: int, hot: list[tuple[bytes, int]], classes: Classes,
           weights: np.ndarray) -> np.ndarray:
    """The weights after all tasks have updated them on ``docs``, which hold about ``tokens`` tokens."""
    ranks, block, packed = [word for word, _ in hot], 1 << 10, _packed(classes, weights)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _keep_freed_memory()
        classes, weights = _unpacked(packed)
        codes, learner = Codes({word: i for i, word in enumerate(ranks)}), Learner(classes, weights)
        for tokens, starts in _token_batches((batch.column(0) for batch in batches), codes, BATCH):
            for at in range(0, len(tokens), 4 * BATCH):  # a very long text is learned in parts
                own = starts[(starts >= at) & (starts < at + 4 * BATCH)] - at
                learner.learn(tokens[at:at + 4 * BATCH], np.unique([0, *own]))
        for at in range(0, len(weights), block):
            used = learner.used[at:at + block, None]
            if used.any():
                change = (learner.weights[at:at + block] - weights[at:at + block]).astype(np.float16)
                yield pa.RecordBatch.from_arrays([pa.array([at], pa.int32()), pa.array(
                    [change.tobytes() + used.tobytes()], pa.binary())], ["row", "change"])

    def add(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, key = None, None
        for batch in tables:
            for part in batch.column("change"):
                data = part.as_py()
                used = np.frombuffer(data, np.float32, offset=2 * BRANCHES * block).astype(np.float64)[:, None]
                own = np.hstack([np.frombuffer(data, np.float16, BRANCHES * block).reshape(block, -1) * used, used])
                total = own if total is None else total + own
            key = batch.column("row")[:1]
        mean = (total[:, :-1] / np.maximum(total[:, -1:], 1)).astype(np.float32)
        yield pa.RecordBatch.from_arrays([key, pa.array([mean.tobytes()], pa.binary())], ["row", "change"])

    schema = "row int, change binary"
    new = weights.copy()
    summed = docs.select("text").coalesce(max(1, tokens // TASK_TOKENS)).mapInArrow(train, schema).groupBy("row").applyInArrow(add, schema)
    for row, change in summed.collect():  # as large as the weights, 32 MB at most
        new[row:row + block] += np.frombuffer(change, np.float32).reshape(block, -1)
    return new


def _is_hot(counts: DataFrame) -> Column:
    """Whether a word is one of about HOT_WORDS most frequent ones.

    Where the limit falls among words of about the same count (within 2 %), a hash decides
    between them, so that a limit anywhere leaves its number of words.
    """
    step = F.floor(F.log2("n") * 32)  # few values, however large the counts
    words = 0
    for value, size in counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        if words + size > HOT_WORDS:
            return (step > value) | ((step == value) & (F.pmod(F.xxhash64("word"), F.lit(size)) < HOT_WORDS - words))
        words += size
    return F.lit(True)


def train_language_model(docs: DataFrame, rounds: int = ROUNDS) -> LanguageModel:
    """Count all words of ``docs`` (text) and train on every text once, in ``rounds`` disjoint parts.

    A null text is empty: it has an end only. Repeated rows count as often as they occur.
    """
    counts = stored(word_counts(docs), "word-counts")
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    is_hot = _is_hot(counts)
    hot = sorted(((bytes(word), n) for word, n in counts.where(is_hot).collect()), key=lambda w: (-w[1], w[0]))
    others = tokens + distinct - sum(n + 1 for _, n in hot) + 1
    classes = Classes.of([*(n + 1 for _, n in hot), others])
    weights = classes.new_weights()
    for i in range(rounds):
        weights = _round(docs.where(F.pmod(F.xxhash64("text"), F.lit(rounds)) == i), tokens // rounds, hot, classes, weights)
    return LanguageModel(counts.where(~is_hot), hot, tokens, distinct, classes, weights)


def _score(hot: list[tuple[bytes, int]], classes: Classes, weights: np.ndarray):
    """Task code: sums over what a task knows of each text, and the hashes of its other words."""
    packed = _packed(classes, weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _keep_freed_memory()
        classes, weights = _unpacked(packed)
        codes = Codes({word: i for i, (word, _) in enumerate(hot)})
        gain = np.log10(np.array([n for _, n in hot] + [0], np.float64) + 1)  # by rank
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            done = 0
            for tokens, starts in _token_batches(iter([batch.column(1)]), codes, BATCH):
                context = np.zeros(len(tokens))  # log10 of the modelled factors
                hashes = features(tokens, starts)
                for at in range(0, len(tokens), 4 * BATCH):
                    part = slice(at, at + 4 * BATCH)
                    token, node, pick, rows = classes.choices(tokens[part], hashes[part], len(weights))
                    chances = _softmax(classes.prior.take(node, axis=0), weights, rows)
                    chance = chances.ravel().take(np.arange(0, chances.size, BRANCHES) + pick)
                    context[part] = np.bincount(token, np.log10(np.maximum(chance, 1e-30)), len(tokens[part]))
                known = tokens < len(hot)
                own_gain = gain[np.where(known, tokens, len(hot)).astype(np.int64)]
                sums = [np.add.reduceat(x, starts) for x in (
                    np.ones(len(tokens), np.int64), known.astype(np.int64), own_gain, context)]
                ends = np.cumsum(np.add.reduceat((~known).astype(np.int64), starts))
                rare = pa.ListArray.from_arrays(pa.array([0, *ends], pa.int32()),
                                                pa.array(tokens[~known].view(np.int64), pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(row, row + len(starts))), batch.column(0).slice(done, len(starts)),
                     *map(pa.array, sums), rare], ["row", "doc_id", *SUMS, "rare"])
                row, done = row + len(starts), done + len(starts)

    return run


SUMS = ["n_tokens", "n_known", "gain", "context"]


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score, score for every row of ``docs`` (doc_id, text).

    Scores are log10 probabilities of the whole text and its end: ``base_score`` by the
    words' counts plus one alone, ``score`` by the model. A word that training never saw
    has the chance of a word with count 0 in both. A null text is empty. Rows that repeat
    are scored each; an empty table gives no rows.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    own = stored(docs.select("doc_id", "text").mapInArrow(
        _score(model.hot, model.classes, model.weights), f"row long, doc_id {kind}, n_tokens long, n_known long,"
        " gain double, context double, rare array<long>"), "text-scores")
    joined = (own.select("row", F.explode("rare").alias("code"))
              .join(model.rare.select(F.xxhash64("word").alias("code"), "n"), "code")
              .groupBy("row").agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more_gain")))
    others = model.tokens + model.distinct - sum(n + 1 for _, n in model.hot) + 1
    gain = F.coalesce("more_gain", F.lit(0.0))
    return own.drop("rare").join(joined, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("gain") + gain - F.col("n_tokens") * F.log10(F.lit(float(model.tokens + model.distinct + 1))))
        .alias("base_score"),
        (F.col("context") + gain - (F.col("n_tokens") - F.col("n_known")) * F.log10(F.lit(float(others)))).alias("score"))
