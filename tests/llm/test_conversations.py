"""Repairs against all edits of short conversations. All turns here are made up for the test."""

import random
from functools import lru_cache
from hashlib import sha256

from candlewick.llm import conversations
from candlewick.llm.conversations import repair_conversations, summarize_repairs

TURNS = "conv_id long, turn long, role string, text string"


def cheapest(turns):
    """(cost, letters) of the best edits, by comparing the letters of all equally cheap ones as strings."""

    @lru_cache(None)
    def rest(i, state, inserted):
        found = [(0, "")] if i == len(turns) and state in "a" else []
        follow = {"": "u", "s": "u", "u": "a", "a": "u"}[state]
        if inserted < 3:
            cost, letters = rest(i, follow, inserted + 1)
            found.append((cost + 2, "I" + letters))
        if i < len(turns):
            role, fault = turns[i]
            cost, letters = rest(i + 1, state, 0)
            found.append((cost + 3, "D" + letters))
            if fault not in ("blank", "duplicate"):
                more = fault == "truncated"
                cost, letters = rest(i + 1, follow, 0)
                found.append((cost + 2 + more, "R" + letters))
                if role == follow or (state, role) == ("", "s"):
                    cost, letters = rest(i + 1, role, 0)
                    found.append((cost + more, "K" + letters))
        return min(found, default=(1 << 30, ""))

    return rest(0, "", 0)


def test_edits_equal_the_best_of_all(monkeypatch):
    rng = random.Random(7)
    for trial in range(3000):
        monkeypatch.setattr(conversations, "WIDTH", rng.choice([8, 16, 64]))
        faults = rng.choice([[None], [None, None, "truncated"], [None, "blank", "duplicate", "truncated"], ["blank"]])
        turns = tuple((rng.choice(rng.choice(["suax", "ua", "uuua"])), rng.choice(faults)) for _ in range(rng.randint(0, 30)))
        repair = conversations.Repair()
        edits = [edit for i, (role, fault) in enumerate(turns) for edit in repair.add((i, role, "", fault))]
        edits += repair.finish()
        cost, letters = cheapest(turns)
        assert "".join(edit[0] for edit in edits) == letters, turns
        assert [edit[1] for edit in edits if edit[0] != "I"] == list(range(len(turns)))
        kept = "".join(edit[4][0] for edit in edits if edit[4])
        assert kept.removeprefix("s") == "ua" * (len(kept) // 2)


def summaries(spark, rows):
    turns = spark.createDataFrame(rows, TURNS).selectExpr("*", "1 AS fault", "2 AS edit", "3 AS old_role")
    return {r["conv_id"]: tuple(r)[1:] for r in summarize_repairs(repair_conversations(turns)).collect()}


def test_repaired_conversations(spark):
    def digest(*lines):
        return sha256("\n".join(lines).encode()).hexdigest()

    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello!"), (1, 2, "assistant", "Hi. \n"),
        (2, 1, "user", "One?"), (2, 4, "user", "Two?"), (2, 5, "assistant", " \t"),
        (3, 0, "user", "Same."), (3, 0, "user", "Same."), (3, None, "assistant", "cut off"),
        (4, None, None, None), (4, None, "user", ""),
        (None, 3, "assistant", "Yes."), (None, 2, "user", "No?")]
    found = summaries(spark, rows)
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.", "user:Hello!", "assistant:Hi. \n")),
        2: (2, 1, 0, 0, 1, 5, "KRD", digest("user:One?", "assistant:Two?")),
        3: (0, 0, 1, 1, 1, 8, "DKDI", digest("user:Same.", "assistant:")),
        4: (0, 2, 0, 0, 1, 6, "DD", digest()),
        None: (0, 0, 0, 0, 0, 0, "KK", digest("user:No?", "assistant:Yes."))}
    assert summaries(spark, []) == {}


def test_a_very_long_conversation_is_a_stream(spark):
    repair, waiting = conversations.Repair(), 0
    for i in range(20_000):
        for _ in repair.add((i, "user" if i % 2 == 0 or i % 100 == 1 else "assistant", "", None)):
            pass
        waiting = max(waiting, len(repair.waiting))
    assert waiting <= conversations.WIDTH and repair.width == conversations.WIDTH
