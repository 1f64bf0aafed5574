import random

import pytest
from tokenizers import Tokenizer

from candlewick.llm import packing, token_counts

PATH = token_counts.byte_tokenizer()
ODD = ["", " ", "\n", "a  b\n\n c \n", "tab\there", "It's 're 'rex don't I'll'x 'l 'v 'rr 'ss !'s", "''s 's's", "\n\n\n x",
       "日本語 text。 x   y", "é ́x", "\x1c \x1d a", "1234 5 6,7!! ?", " 're", " '", " 'r", "'r's", "'v\n",
       "a\n b\n  c\r\n", "\u0085x", " " * 1000 + "a", "x" * 3000, "Now <|endoftext|> x", "<|endoftext|><|endoftext|>",
       "<|endoftext|", "\U0001f600 smile"]


def plain(texts):
    library = Tokenizer.from_file(PATH)
    return [len(library.encode(text, add_special_tokens=False).ids) for text in texts]


@pytest.mark.parametrize("chunk", [1, 3, 256])
def test_chunks_of_any_size_give_the_library_s_counts(monkeypatch, chunk):
    monkeypatch.setattr(token_counts, "CHUNK", chunk)
    rng = random.Random(chunk)
    texts = [t for t in ODD if "<|endoftext|>" not in t]
    texts += ["".join(rng.choices("abst'rev l mdL1 \n\t.,!é日 ' ", k=rng.randint(1, 40))) for _ in range(5000)]
    assert token_counts.transducer(PATH).count(texts).tolist() == plain(texts)


def test_texts_longer_than_a_block_and_renewed_compilation(monkeypatch, prose):
    texts = ["", prose(1, 30), prose(2, 400), "x" * 100, prose(3, 90), ""]
    monkeypatch.setattr(token_counts, "BLOCK", 64)
    monkeypatch.setattr(token_counts, "TRANSITIONS", 20)
    assert token_counts.Transducer(PATH).count(texts).tolist() == plain(texts)


def test_rows_of_a_table(spark, documents, prose):
    rows = [*enumerate(ODD), (100, None), (101, prose(5, 1500)), (101, prose(5, 1500)), (None, "x")]
    docs = documents(rows).selectExpr("*", "1 AS n_tokens", "2 AS n_bytes", "3 AS over_limit")
    found = sorted(token_counts.count_tokens(docs, PATH).collect(), key=repr)
    expected = [(i, len((t or "").encode()), n, n > 1024) for (i, t), n in zip(rows, plain([t or "" for _, t in rows]))]
    assert [tuple(r) for r in found] == sorted(expected, key=lambda r: f"Row(doc_id={r[0]}, n_bytes={r[1]}")
    assert token_counts.count_tokens(docs.where("false"), PATH).count() == 0


def test_other_kinds_of_tokenizers_are_refused():
    with pytest.raises(ValueError, match="plain byte-level"):
        token_counts.Transducer(packing.word_tokenizer())
