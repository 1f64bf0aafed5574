import random
from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import functions as F

from candlewick.llm import components, simhash


def plain_fingerprint(text, n=4):
    """Bit by bit, as the fingerprint is defined."""
    words = [w for w in text.encode().lower().split() if w]
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + n]), 42) for i in range(max(1, len(words) - n + 1))]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def least_reachable(prints, max_bits):
    """Component of every (doc_id, fingerprint), over all pairs."""
    least = {i: i for i, _ in prints}
    changed = True
    while changed:
        changed = False
        for (i, a), (j, b) in combinations(prints, 2):
            if (a ^ b).bit_count() <= max_bits and least[i] != least[j]:
                least[i] = least[j] = min(least[i], least[j])
                changed = True
    return least


def test_fingerprint_follows_its_definition(prose):
    for text in ("", " \n\t ", "One", "one two THREE", "a b c d", "ÄÖ x\u00a0y É z \x0b q", prose(1, 700)):
        assert simhash.fingerprint(text) == plain_fingerprint(text)


def test_links_equal_all_pairs(spark):
    rng = random.Random(3)
    prints = [rng.getrandbits(64) for _ in range(60)]
    for base in prints[:40]:  # neighbours at 1 to 6 bits, some of them in chains
        for _ in range(6):
            for bit in rng.sample(range(64), rng.randint(1, 6)):
                base ^= 1 << bit
            prints.append(base)
    prints = sorted(set(prints))
    nodes = spark.createDataFrame([(int(np.uint64(p).astype(np.int64)),) for p in prints], "fingerprint long")
    for block in (4096, 2):
        links = simhash.similar_fingerprints(nodes, 4, block).collect()
        from candlewick.llm.components import connected_components
        groups = {r["node"]: r["component"] for r in connected_components(
            spark.createDataFrame(links, "a long, b long")).collect()}
        expected = least_reachable(list(enumerate(prints)), 4)
        signed = [int(np.uint64(p).astype(np.int64)) for p in prints]
        found = {i: groups.get(p, p) for i, p in enumerate(signed)}
        assert all((found[i] == found[j]) == (expected[i] == expected[j]) for i, j in combinations(range(len(prints)), 2))


def test_copies_at_anchors_are_never_broadcast(spark):
    nodes = spark.range(100).select(F.xxhash64("id").alias("fingerprint"))
    plan = simhash.similar_fingerprints(nodes)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_tables_that_grow_with_the_documents_are_never_broadcast(documents, prose):
    docs = documents([(i, prose(i // 2, 60)) for i in range(20)])
    plan = simhash.drop_near_duplicates(docs)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_minima_of_links_are_never_broadcast(spark):
    links = spark.range(100).select(F.col("id").alias("high"), (F.col("id") - 1).alias("low"))
    for both_ways in (True, False):
        plan = components._towards_least(links, both_ways)._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_groups_of_documents_with_odd_rows(documents, prose):
    base = prose(5, 400)
    rows = [(i, prose(100 + i, 60)) for i in range(20)]
    rows += [(50, base), (51, base + " extra"), (52, base.upper()), (53, None), (54, ""), (55, " \n "), (None, base),
             (56, "word " * 60_000), (50, base)]
    found = simhash.near_duplicate_groups(documents(rows)).collect()
    assert len(found) == len(rows)
    prints = [(i, plain_fingerprint(t or "")) for i, t in dict(r for r in rows if r[0] is not None).items()]
    expected = least_reachable(prints, 4)
    for r in found:
        assert r["component_id"] == (expected[r["doc_id"]] if r["doc_id"] is not None else 50)
    assert {r["fingerprint"] for r in found if r["doc_id"] in (53, 54, 55)} == {"0" * 16}
    left = simhash.drop_near_duplicates(documents(rows)).collect()
    assert {r["doc_id"] for r in left} == set(expected.values())


def test_empty_table(documents):
    assert simhash.near_duplicate_groups(documents([])).count() == 0
    assert simhash.drop_near_duplicates(documents([])).count() == 0
