import random
from collections import defaultdict

from candlewick.llm import packing


def check_places(rows, capacity):
    """Sequences are full of pieces without gap or overlap; returns their number."""
    by_sequence = defaultdict(list)
    for r in rows:
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    return len(by_sequence)


def test_fullest_equals_all_subsets():
    rng = random.Random(2)
    for _ in range(200):
        lengths = [rng.randint(1, 30) for _ in range(rng.randint(0, 8))]
        room = rng.randint(0, 60)
        sums = {0}
        for x in lengths:
            sums |= {s + x for s in sums if s + x <= room}
        used = packing.fullest({x: lengths.count(x) for x in set(lengths)}, room)
        assert sum(k * n for k, n in used.items()) == max(sums)
        assert all(n <= lengths.count(k) for k, n in used.items())


def test_pieces_fill_sequences(spark, monkeypatch):
    monkeypatch.setattr(packing, "TOKENS_PER_GROUP", 500)
    rng = random.Random(4)
    rows = [(i, 0, i, rng.choice([1, 2, 3, 7, 20, 55, 64, rng.randint(1, 64)])) for i in range(3000)]
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, ids_crc32 long, length int")
    found = packing.pack(pieces, 64).collect()
    assert sorted(r["doc_id"] for r in found) == list(range(3000))
    assert check_places(found, 64) <= -(-sum(r[3] for r in rows) // 64) + 1


def test_documents_are_cut_only_when_too_long(documents, prose):
    rows = [(1, None), (2, ""), (3, prose(1, 9000)), (4, "amber"), (4, "amber"), (None, "basin")]
    found = packing.pack_documents(documents(rows), packing.word_tokenizer()).collect()
    check_places(found, 4096)
    long = sorted((r["piece"], r["start"], r["length"]) for r in found if r["doc_id"] == 3)
    assert [p for p, _, _ in long] == list(range(len(long))) and all(n == 4096 for _, _, n in long[:-1])
    assert [s for _, s, _ in long] == [4096 * p for p, _, _ in long]
    assert sorted(r["length"] for r in found if r["doc_id"] in (1, 2)) == [1, 1]
    assert all(len(r["ids"]) == 4 * r["length"] for r in found) and sum(r["doc_id"] == 4 for r in found) == 2
    assert packing.pack_documents(documents([]), packing.word_tokenizer()).count() == 0
