"""Token counts of whole texts by a finite-state transducer compiled from a tokenizer file.

A byte-level BPE tokenizer splits a text into words and merges the bytes of each. What
merging makes of the start of a word depends on a few facts: for every place where a
token may still go on, the token before that place and the number of tokens up to there.
These facts, with the part of the splitting rule that is under way, are a state, and each
transition is annotated with the tokens that its character adds. Their sum is, at any
place, the number of tokens that the text would have if it ended there. States and
transitions are compiled when a text first needs them.

Texts are cut into chunks, which run side by side. A chunk maps the state before it to
the state after it. From the first place on where a word surely ends, that map is
constant; only the characters before it depend on the state that the chunk before hands
over. Maps are composed in rounds, one for all texts unless words are longer than chunks.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

LETTER, NUMBER, OTHER, SPACE, START = "a", "1", "!", " ", ""
ENDINGS = {"s", "t", "re", "ve", "m", "ll", "d"}  # that the splitting rule cuts off after an apostrophe
NO_TOKEN = (("", "", 0),)
# A word surely ends between characters of two of these kinds, unless the first is a mark.
SURE_KINDS = ["0-9", "A-Za-zÀ-ÖØ-öø-ÿ一-龥", " \n,.;:!?，。！？"]
CHUNK = 256  # characters
BLOCK = 1 << 20  # characters of texts that run together
TRANSITIONS = 1 << 20  # after which compilation starts over; takes about 300 MB
SLOTS = 22  # bits of a place in the table of transitions, twice as many as can be in use


def byte_tokenizer() -> str:
    """Path of the default tokenizer file, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Transducer:
    """The compiled token counter of a tokenizer file of the plain byte-level BPE kind."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        rule = json.loads(tokenizer.to_str())
        splitter, model = rule["pre_tokenizer"] or {}, rule["model"]
        plain = (splitter.get("type") == "ByteLevel" and splitter["use_regex"] and not splitter["add_prefix_space"]
                 and model["type"] == "BPE" and not model["ignore_merges"] and not rule["normalizer"])
        if not plain or any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in rule["added_tokens"]):
            raise ValueError(f"not a plain byte-level BPE tokenizer: {path}")
        added = sorted((re.escape(t["content"]) for t in rule["added_tokens"]), key=len, reverse=True)
        self.added = re.compile("|".join(added) or "(?!)")
        self.split, self.merge = tokenizer.pre_tokenizer.pre_tokenize_str, tokenizer.model.tokenize
        self.tokens = set(model["vocab"])
        self.prefixes = {token[:n] for token in self.tokens for n in range(1, len(token))}
        self.symbol = lru_cache(1 << 16)(self._symbol)
        self.adjacent = lru_cache(1 << 18)(self._adjacent)
        self.sure = np.zeros(0x110000, np.int8)
        for kind, chars in enumerate(SURE_KINDS, 1):
            self.sure[[i for i in range(0x10000) if re.match(f"[{chars}]", chr(i))]] = kind
        self._start_over()

    def _start_over(self) -> None:
        self.facts: list[tuple] = []
        self.number: dict[tuple, int] = {}
        self.keys, self.steps = np.full(1 << SLOTS, -1), np.zeros(1 << SLOTS, np.int64)
        self.key_at, self.step_at = memoryview(self.keys), memoryview(self.steps)
        self.transitions = 0
        self.state((START, NO_TOKEN, ""))

    def state(self, facts: tuple) -> int:
        """The number of a state; 0 is the one at the start of a text."""
        if facts not in self.number:
            self.number[facts] = len(self.facts)
            self.facts.append(facts)
        return self.number[facts]

    def _symbol(self, char: str) -> tuple[str, str]:
        """How the model spells a character, and as which kind the splitting rule takes it."""
        kinds = [kind for kind in (LETTER, NUMBER, OTHER) if len(self.split(kind + char)) == 1]
        return "".join(piece for piece, _ in self.split(char)), kinds[0] if kinds else SPACE

    def _adjacent(self, token: str, following: str) -> bool:
        """Whether merging leaves two tokens side by side; the first may be none."""
        return [t.value for t in self.merge(token + following)] == [token, following][not token:]

    def grow(self, word: tuple, spelled: str) -> tuple[tuple, int]:
        """The facts about a word after more of it, and the tokens added.

        A fact (open, token, n): ``token`` ends where ``open``, the start of a longer
        token, begins; up to there the word has n tokens more than as a whole.
        """
        gained = 0
        for letter in spelled:
            last, total, longer = None, 0, []
            for part, token, n in word:
                part += letter
                if last is None and part in self.tokens and self.adjacent(token, part):
                    last, total = part, n + 1
                if part in self.prefixes:
                    longer.append((part, token, n))
            word = (("", last, 0), *[(part, token, n - total) for part, token, n in longer])
            gained += total
        return word, gained

    def begin(self, char: str) -> tuple[tuple, int]:
        """Facts after the first character of a word, and its tokens."""
        spelled, kind = self.symbol(char)
        word, gained = self.grow(NO_TOKEN, spelled)
        if kind == SPACE:  # the next character tells whether this one belongs to the white space before it
            return (SPACE, NO_TOKEN, char), gained
        return (kind, word, char if char == "'" else ""), gained

    def follow(self, facts: tuple, char: str) -> tuple[tuple, int]:
        """Facts after one more character, and the tokens added."""
        kind, word, held = facts
        spelled, new_kind = self.symbol(char)
        if kind == SPACE:
            last = self.symbol(held)[0]
            run, counted = self.grow(word, last)
            if new_kind == SPACE:
                return (SPACE, run, char), self.grow(run, spelled)[1]
            if held == " ":  # a single blank begins the next word
                word, gained = self.grow(NO_TOKEN, last + spelled)
                return (new_kind, word, ""), gained - counted
            after, gained = self.begin(char)
            return after, self.grow(NO_TOKEN, last)[1] + gained - counted
        if held and held[1:] + char in ENDINGS:
            apart = sum(self.grow(NO_TOKEN, c)[1] for c in held)
            return (START, NO_TOKEN, ""), self.grow(NO_TOKEN, held + char)[1] - apart
        if held == "'" and char in "rvl":
            after, gained = self.begin(char)
            return (*after[:2], held + char), gained
        if kind == new_kind:
            word, gained = self.grow(word, spelled)
            return (kind, word, ""), gained
        return self.begin(char)

    def step(self, states: np.ndarray, chars: np.ndarray) -> np.ndarray:
        """Next state * 65536 + tokens added + 32768, for each pair of state and character."""
        want = states << 21 | chars
        slot = (want * -0x61C8864680B583EB).view(np.uint64) >> np.uint64(64 - SLOTS)
        found = self.keys.take(slot)
        if (found == want).all():
            return self.steps.take(slot)
        late = np.flatnonzero(found != want)  # these transitions lie in one of the next places, or are new
        for i, key, place in zip(late.tolist(), want[late].tolist(), slot[late].tolist()):
            while self.key_at[place] not in (key, -1):
                place = place + 1 & (1 << SLOTS) - 1
            if self.key_at[place] < 0:
                facts, gained = self.follow(self.facts[key >> 21], chr(key & 0x1FFFFF))
                self.key_at[place], self.step_at[place] = key, self.state(facts) << 16 | gained + 32768
                self.transitions += 1
            slot[i] = place
        return self.steps.take(slot)

    def run(self, chars: np.ndarray, begin: np.ndarray, end: np.ndarray,
            states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """States after the parts begin:end of ``chars``, from the given ones, and the tokens added."""
        order = np.argsort(begin - end, kind="stable")  # longest first, so that those under way stay together
        at, size = begin[order], (end - begin)[order]
        states, tokens = states[order], np.zeros(len(order), np.int64)
        under_way = len(order) - np.searchsorted(size[::-1], np.arange(size[0] if len(size) else 0), "right")
        for i, n in enumerate(under_way):
            step = self.step(states[:n], chars.take(at[:n] + i))
            states[:n] = step >> 16
            tokens[:n] += (step & 0xFFFF) - 32768
        back = np.empty_like(order)
        back[order] = np.arange(len(order))
        return states[back], tokens[back]

    def scan(self, texts: list[str], state: int = 0) -> tuple[int, np.ndarray]:
        """Tokens of each text, the first of which begins in ``state``; and the state after the last."""
        chars = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").astype(np.int64)
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        chunks = -(-sizes // CHUNK)
        text = np.repeat(np.arange(len(texts)), chunks)
        begin = np.arange(len(text)) - np.repeat(np.cumsum(chunks) - chunks, chunks)
        first = begin == 0
        begin = begin * CHUNK + np.repeat(np.cumsum(sizes) - sizes, chunks)
        end = np.minimum(begin + CHUNK, np.cumsum(sizes)[text])
        kind = self.sure[chars]
        cuts = np.flatnonzero((kind[:-1] != kind[1:]) & (kind[:-1] % 3 > 0) & (kind[1:] > 0)) + 1
        cut = np.minimum(np.append(cuts, len(chars))[np.searchsorted(cuts, begin)], end)
        after, tokens = self.run(chars, cut, end, np.zeros(len(text), np.int64))
        after[cut == end] = -1  # not known before the chunk before it
        waiting = np.arange(len(text))
        while len(waiting):
            before = np.where(first[waiting], np.where(text[waiting] == 0, state, 0), after[waiting - 1])
            now = waiting[before >= 0]
            reached, more = self.run(chars, begin[now], cut[now], before[before >= 0])
            tokens[now] += more
            after[now] = np.where(after[now] < 0, reached, after[now])
            waiting = waiting[before < 0]
        return int(after[-1]) if len(after) else state, np.bincount(text, tokens, len(texts)).astype(np.int64)

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text, whatever its length."""
        found, facts, group, size = np.zeros(len(texts), np.int64), self.facts[0], [], 0
        parts = [(i, text[at:at + BLOCK]) for i, text in enumerate(texts) for at in range(0, len(text), BLOCK)]
        for n, (i, part) in enumerate(parts):
            group.append((i, part))
            size += len(part)
            if n + 1 == len(parts) or size + len(parts[n + 1][1]) > BLOCK:
                owners, own = zip(*group)
                state, tokens = self.scan(own, self.state(facts))
                np.add.at(found, list(owners), tokens)
                goes_on = n + 1 < len(parts) and parts[n + 1][0] == i
                facts, group, size = self.facts[state if goes_on else 0], [], 0
                if self.transitions > TRANSITIONS:
                    self._start_over()
        return found


@lru_cache(maxsize=2)
def transducer(path: str) -> Transducer:
    """The transducer of a tokenizer file, loaded once in each Python worker."""
    return Transducer(path)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) of every whole text of ``docs`` (doc_id, text).

    Counts are those of the tokenizer file's library without tokens at a text's begin and
    end; an added token's string inside a text is that one token. A null text is empty and
    has none. Repeated rows are counted each, other columns are ignored, and an empty table
    gives no rows.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = transducer(tokenizer)
        for batch in batches:
            for at in range(0, len(batch), 512):
                rows = batch.slice(at, 512)
                texts = [own.added.split(text or "") for text in rows.column(1).to_pylist()]
                parts = own.count([part for text in texts for part in text])
                places = np.cumsum([0, *map(len, texts[:-1])])
                tokens = np.add.reduceat(parts, places) + [len(text) - 1 for text in texts]
                size = pc.fill_null(pc.binary_length(rows.column(1)), 0).cast(pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), size, pa.array(tokens), pa.array(tokens > limit)],
                    ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        count, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")
