"""Repair of conversations whose turns were dropped, repeated, emptied or given a wrong role.

A sound conversation may begin with a system turn, after which user and assistant take
turns, the assistant last. The cheapest edits that make it so are a shortest path over the
turns, between states that name the last role. Edits are letters: Delete, Insert, Keep and
Rerole. A path's weight is one integer, whose high digits are its cost and whose low
digits are its letters from the left, with zeros after them. The least integer is
therefore the cheapest path and, among those, the one whose letters come first in ASCII.

Letters on which all paths agree are settled at once, so a conversation of any length is
read as a stream. Its turns depend on each other in order, so one task reads them all.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
LETTERS = " DIKR"  # by digit
DELETE, INSERT, KEEP, REROLE = 1, 2, 3, 4
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}  # role after a state; states are initials, empty before any turn
ROLES = {"u": "user", "a": "assistant"}
ANY_STATE = 7  # from the cheapest path's state, any other one's future costs at most this much more
WIDTH = 64  # letters that a weight has room for at first
EDITS = "edit string, turn {turn}, fault string, old_role string, role string, text string"
SUMMARY = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
           "repaired_sha256 string")


class Repair:
    """The cheapest edits of one conversation, whose turns (turn, role, text, fault) arrive in order."""

    def __init__(self):
        self.width, self.state, self.waiting = WIDTH, "", deque()
        self.paths = {"": (0, 0)}  # weight and number of letters of the best path to each state

    def _extend(self, paths: dict, state: str, path: tuple[int, int], edit: int, more: int = 0) -> None:
        weight, letters = path
        weight += (COSTS[edit] + more << 3 * self.width) + (edit << 3 * (self.width - 1 - letters))
        if state not in paths or weight < paths[state][0]:
            paths[state] = weight, letters + 1

    def _insert(self) -> None:
        for _ in range(2):  # a third inserted turn would lead back to the state after the first
            for state, path in list(self.paths.items()):
                self._extend(self.paths, NEXT[state], path, INSERT)

    def add(self, turn: tuple) -> Iterator[tuple]:
        """Read a turn; gives the edits that are settled by now."""
        self.waiting.append(turn)
        _, role, _, fault = turn
        self._insert()
        paths: dict = {}
        for state, path in self.paths.items():
            self._extend(paths, state, path, DELETE)
            if fault not in ("blank", "duplicate"):
                more = int(fault == "truncated")
                self._extend(paths, NEXT[state], path, REROLE, more)
                if role[:1] == NEXT[state] or (state, role[:1]) == ("", "s"):
                    self._extend(paths, role[:1], path, KEEP, more)
        limit = min(paths.values())[0] + (ANY_STATE + 1 << 3 * self.width)
        self.paths = {state: path for state, path in paths.items() if path[0] < limit}
        if max(letters for _, letters in self.paths.values()) > self.width - 4:
            yield from self._settle()
            if max(letters for _, letters in self.paths.values()) > self.width // 2:
                self.paths = {state: (weight << 3 * self.width, n) for state, (weight, n) in self.paths.items()}
                self.width *= 2

    def finish(self) -> Iterator[tuple]:
        """The edits still open after the last turn."""
        self._insert()
        self.paths = dict([min((item for item in self.paths.items() if item[0] in ("", "a")), key=itemgetter(1))])
        yield from self._settle()

    def _settle(self) -> Iterator[tuple]:
        low = (1 << 3 * self.width) - 1
        common = next(iter(self.paths.values()))[0] & low
        apart = 0
        for weight, _ in self.paths.values():
            apart |= weight & low ^ common
        settled = min([self.width + -apart.bit_length() // 3, *(letters for _, letters in self.paths.values())])
        for i in range(settled):
            yield self._edit(common >> 3 * (self.width - 1 - i) & 7)
        self.paths = {state: (weight & ~low | (weight & low) << 3 * settled & low, letters - settled)
                      for state, (weight, letters) in self.paths.items()}

    def _edit(self, edit: int) -> tuple:
        turn, old_role, text, fault = (None, None, "", None) if edit == INSERT else self.waiting.popleft()
        role = None
        if edit == KEEP:
            role, self.state = old_role, old_role[:1]
        elif edit != DELETE:
            self.state = NEXT[self.state]
            role = ROLES[self.state]
        return LETTERS[edit], turn, fault, old_role, role, text


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for at in range(0, len(batch), 256):
            yield from zip(*(column.to_pylist() for column in batch.slice(at, 256).columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of about a megabyte of text, or 4096 rows."""
    part, size = [], 0
    for row in rows:
        part.append(row)
        size += len(row[-1])
        if size > 1 << 20 or len(part) == 4096:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)
            part, size = [], 0
    if part:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per edit of every conversation of ``turns`` (conv_id, turn, role, text).

    Columns: conv_id, edit (D, I, K or R), turn, fault, old_role, role (null if deleted) and
    text. The rows of a conversation come together and in order; those not deleted are the
    repaired conversation. A fault is the first that holds of: blank (nothing but white
    space), duplicate (role and text occurred before) and truncated (doesn't end in one of
    ``.!?``). Blank and duplicate turns are always deleted, and keeping a truncated one costs 1.

    Turns are ordered by ``turn``, nulls first, and where it repeats by role and text. A null
    role or text counts as one blank. A conversation of which nothing can be kept has only
    deleted turns; other columns are ignored, and an empty table gives no rows.
    """
    trimmed = F.rtrim(F.col("text"), F.lit(WHITE_SPACE))
    same = Window.partitionBy("conv_id", "role", F.sha2("text", 256)).orderBy(F.asc_nulls_first("turn"))
    fault = (F.when(trimmed == "", "blank").when(F.row_number().over(same) > 1, "duplicate")
             .when(~F.substring(trimmed, -1, 1).isin(*".!?"), "truncated"))
    ordered = (turns.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
               .repartition("conv_id").withColumn("fault", fault)
               .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text"))
    kinds = {c: turns.schema[c].dataType.simpleString() for c in ("conv_id", "turn")}

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return

        def edits() -> Iterator[tuple]:
            rows = _rows(batch for part in ([first], batches) for batch in part)
            for conv_id, own in groupby(rows, key=itemgetter(0)):
                conversation = Repair()
                for row in own:
                    for edit in conversation.add(row[1:]):
                        yield conv_id, *edit
                for edit in conversation.finish():
                    yield conv_id, *edit

        columns = [("conv_id", first.schema.field(0).type), ("edit", pa.string()), ("turn", first.schema.field(1).type),
                   *((name, pa.string()) for name in ("fault", "old_role", "role", "text"))]
        yield from _batches(edits(), pa.schema(columns))

    return ordered.mapInArrow(repair, f"conv_id {kinds['conv_id']}, " + EDITS.format(turn=kinds["turn"]))


def summarize_repairs(edits: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_conversations``: what was wrong, and what the repair did.

    ``gaps`` counts missing turn numbers between the least and the greatest, ``blank``,
    ``duplicate`` and ``truncated`` the faults, ``illegal`` neighbours whose roles may not follow
    each other. ``audit`` holds the edits' letters and ``cost`` their cost.
    ``repaired_sha256`` is the hash of the repaired turns as lines ``role:text``. An empty
    table gives no rows.
    """

    def summary(rows: Iterator[tuple]) -> tuple:
        faults, audit, digest = dict.fromkeys(("blank", "duplicate", "truncated"), 0), [], hashlib.sha256()
        numbers, least, last, before, illegal, cost, line_end = 0, None, None, None, 0, 0, ""
        for _, edit, turn, fault, old_role, role, text in rows:
            audit.append(edit)
            cost += COSTS[LETTERS.index(edit)] + (fault == "truncated" and edit != "D")
            if edit != "I":
                if fault:
                    faults[fault] += 1
                illegal += before is not None and before + old_role[:1] not in ("su", "ua", "au")
                before = old_role[:1]
            if turn is not None and turn != last:  # turns come in order
                numbers, least, last = numbers + 1, turn if least is None else least, turn
            if edit != "D":
                digest.update(f"{line_end}{role}:{text}".encode("utf-8", "surrogatepass"))
                line_end = "\n"
        gaps = last - least + 1 - numbers if numbers else 0
        return gaps, *faults.values(), illegal, cost, "".join(audit), digest.hexdigest()

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        rows = _rows(batch for part in ([first], batches) for batch in part)
        found = ((conv_id, *summary(own)) for conv_id, own in groupby(rows, key=itemgetter(0)))
        names = [part.split() for part in SUMMARY.split(", ")]
        yield from _batches(found, pa.schema([("conv_id", first.schema.field(0).type), *(
            (name, pa.int64() if kind == "long" else pa.string()) for name, kind in names)]))

    return edits.mapInArrow(fold, f"conv_id {edits.schema['conv_id'].dataType.simpleString()}, {SUMMARY}")
