import random
import zlib
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from candlewick.llm import packing, token_files, tokens

ODD = ["", " ", "\n", "a  b\n\n c \n", "tab\there", "It's <|endoftext|> now", "<|ENDOFTEXT|>x", "<|startoftext|> <|", "ÀÉÎ über\u00a0x", "日本語 text", "e\u0301 \u0301x",
       " lead", "trail  ", "x" * 3000, "1234 5 6,7!! ?", "\u2028y\x85z", "ΑΣ ΣΑΣ.",
       "Plain words, and\nothers.\n Last, last. last", "Él über Ÿ ß× ÷a ña.. ña,.", "can't I'm don. 'tis"]


library = lru_cache(Tokenizer.from_file)


def plain(path, text):
    return library(path).encode(text, add_special_tokens=False).ids


def test_cached_encoding_equals_the_tokenizer(prose):
    for path in (token_files.byte_tokenizer(), packing.word_tokenizer()):
        for text in [*ODD, *ODD, prose(1, 500)]:
            own = tokens.encoder(path)
            assert np.frombuffer(own.encode(text), own.kind).tolist() == plain(path, text), repr(text)


def test_plain_words_go_to_the_model_only_where_they_stand_alone(tmp_path):
    path = token_files.byte_tokenizer()
    assert tokens.Encoder(path).spelling and tokens.Encoder(packing.word_tokenizer()).spelling
    joined = Tokenizer.from_file(path)
    joined.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)  # a text is one piece
    joined.save(str(tmp_path / "joined.json"))
    assert tokens.Encoder(str(tmp_path / "joined.json")).spelling is None
    added = Tokenizer.from_file(path)
    added.add_tokens(["word"])
    added.save(str(tmp_path / "added.json"))
    assert tokens.Encoder(str(tmp_path / "added.json")).spelling is None


def test_number_coding_round_trip():
    rng = np.random.default_rng(1)
    for n in (0, 1, 3, 4, 5, 1000):
        numbers = (rng.integers(0, 2 ** 32, n) >> rng.integers(0, 32, n)).astype(np.uint32)
        control, data = token_files.pack_numbers(numbers)
        back = token_files.unpack_numbers(np.frombuffer(control, np.uint8), np.frombuffer(data, np.uint8), n)
        assert (back == numbers).all()


def test_files_round_trip_in_document_order(spark, documents, tmp_path, prose):
    path = token_files.byte_tokenizer()
    rows = [(i, t) for i, t in enumerate(ODD)] + [(900 - i, prose(i, 200)) for i in range(300)] + [(-4, "first"), (5000, None)]
    random.Random(1).shuffle(rows)
    token_files.write_token_files(documents(rows).repartition(5), str(tmp_path), path)
    found = sorted(token_files.read_token_files(spark, str(tmp_path)).collect(), key=lambda r: r["start"])
    start = 0
    for (doc_id, text), r in zip(sorted(rows, key=lambda r: r[0]), found, strict=True):
        ids = np.array([*plain(path, text or ""), 2], "<u4").tobytes()
        assert (r["doc_id"], r["start"], r["n_tokens"], bytes(r["ids"])) == (doc_id, start, len(ids) // 4, ids)
        assert r["ids_crc32"] == zlib.crc32(ids)
        start += r["n_tokens"]


def test_files_of_null_ids_repeats_and_no_rows(spark, documents, tmp_path):
    path = token_files.byte_tokenizer()
    token_files.write_token_files(documents([(None, "x"), (3, "y"), (3, "y")]), f"{tmp_path}/a", path)
    found = token_files.read_token_files(spark, f"{tmp_path}/a", keep_ids=False).orderBy("start").collect()
    assert [(r["doc_id"], r["start"]) for r in found] == [(None, 0), (3, 2), (3, 4)]
    token_files.write_token_files(documents([]), f"{tmp_path}/b", path)
    assert token_files.read_token_files(spark, f"{tmp_path}/b").count() == 0
