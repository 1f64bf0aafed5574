"""Token ids of whole texts from tokenizer files, with a cache of words.

The tokenizers used here split texts before white space, so a text's ids are those
of its words, each with the white space before it, one after the other. Most words
recur, and are looked up instead of encoded again. A new word of plain letters goes
straight to the tokenizer's model, past the costly search for places to split it.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable
from functools import lru_cache

import numpy as np

WORDS = re.compile(r"[ \n]*[^ \n]+|[ \n]+").findall
OTHER_SPACES = [c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n"]
LETTERS = "".join(map(chr, [*range(65, 91), *range(97, 123), *range(192, 215), *range(216, 247), *range(248, 256)]))
PLAIN_WORD = re.compile(f"(\n?)( ?[{LETTERS}]+)([.,]?)").fullmatch
REMEMBERED_WORDS = 800_000  # about 150 MB; later words are encoded each time
ID = np.dtype("<u4")


class WordIds(dict):
    """Ids of words, encoded when they are first looked up."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(word)
        if len(self) < REMEMBERED_WORDS:
            self[word] = ids
        return ids


class Encoder:
    """Encodes texts as bytes of little-endian ids of type ``kind``, without special tokens.

    Vocabularies of up to 65,536 ids take two bytes an id, larger ones four.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        # texts that may hold an added token's string go to the tokenizer whole
        added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.added_marks = {re.match(r"[^\w\s]*", content)[0] for content in added}
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known = WordIds(self._encode_word)
        self.model = self.tokenizer.model
        self.spelling = self._spelling()
        self.marks = {mark: self._encode(mark) for mark in ("", "\n", ".", ",")}

    def _pieces(self, text: str) -> list[str]:
        """The pieces of a text that the tokenizer's model gets, as it spells them."""
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return [piece for piece, _ in splitter.pre_tokenize_str(text)] if splitter else [text]

    def _spelling(self) -> dict[int, str] | None:
        """How the model spells a blank and each letter; None if plain words aren't pieces of their own."""
        spelling = {ord(c): "".join(self._pieces(c)) for c in " " + LETTERS}
        whole = all(self._pieces(line + word + mark) == [*self._pieces(line), word.translate(spelling), *self._pieces(mark)]
                    for line in ("", "\n") for word in (LETTERS, " " + LETTERS) for mark in ("", ".", ","))
        only_special = all(t.special for t in self.tokenizer.get_added_tokens_decoder().values())
        return spelling if whole and only_special else None

    def _bytes(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{'H' if self.kind.itemsize == 2 else 'I'}", *ids)

    def _encode(self, text: str) -> bytes:
        return self._bytes(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids)

    def _encode_word(self, word: str) -> bytes:
        """Ids of a word with the white space before it."""
        plain = self.spelling and PLAIN_WORD(word)
        if not plain:
            return self._encode(word)
        line, bare, mark = plain.groups()
        ids = self.known.get(bare)
        if ids is None:
            ids = self._bytes([t.id for t in self.model.tokenize(bare.translate(self.spelling))])
        return self.marks[line] + ids + self.marks[mark]

    def encode(self, text: str) -> bytes:
        """Ids of a whole text."""
        # other white space may join with blanks and line ends
        if any(map(text.__contains__, OTHER_SPACES)) or any(map(text.__contains__, self.added_marks)):
            return self._encode(text)
        return b"".join(map(self.known.__getitem__, WORDS(text)))


def wide(ids: bytes, kind: np.dtype) -> bytes:
    """Ids of type ``kind`` as little-endian unsigned 32-bit numbers."""
    return ids if kind == ID else np.frombuffer(ids, kind).astype(ID).tobytes()


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of a tokenizer file, loaded once in each Python worker."""
    return Encoder(path)
