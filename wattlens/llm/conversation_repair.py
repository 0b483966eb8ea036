"""Conversations brought back to alternating turns by the cheapest edits.

A repair is a derivation.  The item ``(i, last)`` says that the first ``i`` rows are dealt
with and that the last turn kept is ``last``'s.  From an item and the reading of the next
row (kept, given another role or deleted) follows the next item, and an inserted turn leads
from one item to another at the same row.  Items wait in an agenda and leave it lightest
first, by cost and then by the letters of the edits; the first time an item leaves, its
derivation is final, and the search ends with the goal.

Letters of edits: K keep, R give another role, D delete, I insert.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from wattlens.llm.batches import map_batches

RENAME = INSERT = TRUNCATED = 3
DELETE = 4
ROLES = {"u": "user", "a": "assistant"}
# Which turns may follow which; a conversation may end where it began or after an answer.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
GOALS = ("", "a")
BLOCK_ROWS = 512
_SCHEMA = ("conv_id {}, gaps long, blank long, duplicate long, truncated long, illegal long, "
           "cost long, audit string, repaired_sha256 string")


@lru_cache(maxsize=100_000)
def lightest(rows: str, begun: tuple, ends: bool) -> tuple:
    """The lightest derivations over a block of rows.

    ``rows`` has two letters a row: the first letter of its role, and ``x`` if it must go,
    ``t`` if it is cut off, else a space.  ``begun`` holds ``(cost, audit, last)`` of the
    items before the block.  Returns ``(cost, audit, last, first)`` of the goal if the
    conversation ends here, else of every item behind the block; ``first`` is the number of
    the item it came from.
    """
    agenda: list[tuple] = []
    for first, (cost, audit, last) in enumerate(begun):
        heappush(agenda, (cost, audit, 0, last, first))
    final, behind, length = set(), [], len(rows) // 2
    while agenda:
        cost, audit, i, last, first = heappop(agenda)
        if (i, last) in final:
            continue
        final.add((i, last))
        if i == length and (last in GOALS or not ends):
            behind.append((cost, audit, last, first))
            if ends:
                break
        for turn in FOLLOWS[last]:
            if turn in ROLES:
                heappush(agenda, (cost + INSERT, audit + "I", i, turn, first))
        if i < length:
            role, fault = rows[2 * i:2 * i + 2]
            heappush(agenda, (cost + DELETE, audit + "D", i + 1, last, first))
            if fault != "x":
                extra = TRUNCATED if fault == "t" else 0
                for turn in FOLLOWS[last]:
                    if turn == role:
                        heappush(agenda, (cost + extra, audit + "K", i + 1, turn, first))
                    if turn in ROLES:
                        heappush(agenda, (cost + extra + RENAME, audit + "R", i + 1, turn, first))
    return tuple(behind)


class _Conversation:
    """One conversation, read row by row in blocks; only its audit grows with its length."""

    def __init__(self, conv_id):
        self.conv_id, self.counts = conv_id, dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.illegal, self.role, self.turns = 0, None, [None, None, 0]
        self.rows, self.marks, self.audit = [], [], ""
        self.begun, self.written = ((0, "", ""),), [hashlib.sha256()]

    def add(self, turn, role: str, text: str, again: bool) -> None:
        if len(self.rows) == BLOCK_ROWS:
            self._repair(False)
        if turn is not None and turn != self.turns[1]:
            self.turns = [turn if self.turns[0] is None else self.turns[0], turn, self.turns[2] + 1]
        shown = text.rstrip(" \t\n\v\f\r")
        fault = "blank" if not shown else "duplicate" if again else "truncated" if shown[-1] not in ".!?" else None
        if fault:
            self.counts[fault] += 1
        if self.role is not None and self.role + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.role = role[:1]
        self.rows.append((role, text))
        self.marks.append((self.role if self.role in ("s", "u", "a") else "-") + ("x" if fault in ("blank", "duplicate") else "t" if fault else " "))

    def _repair(self, ends: bool) -> None:
        """Deal with the block read so far and write what each item behind it keeps."""
        base = self.begun[0][0]
        found = lightest("".join(self.marks), tuple((cost - base, audit, last) for cost, audit, last in self.begun), ends)
        written = []
        for cost, audit, _, first in found:
            digest, last = self.written[first].copy(), self.begun[first][2]
            rows = iter(self.rows)
            for edit in audit[len(self.begun[first][1]):]:
                role, text = ("", "") if edit == "I" else next(rows)
                if edit == "D":
                    continue
                turn = role[:1] if edit == "K" else next(turn for turn in FOLLOWS[last] if turn in ROLES)
                digest.update((("\n" if last else "") + f"{role if edit == 'K' else ROLES[turn]}:{text}").encode("utf-8", "surrogatepass"))
                last = turn
            written.append(digest)
        # What all items share is settled.
        settled = len(commonprefix([audit for _, audit, _, _ in found]))
        self.audit += found[0][1][:settled]
        self.begun = tuple((base + cost, audit[settled:], last) for cost, audit, last, _ in found)
        self.written, self.rows, self.marks = written, [], []

    def result(self) -> tuple:
        self._repair(True)
        low, high, distinct = self.turns
        return (self.conv_id, high - low + 1 - distinct if distinct else 0, *self.counts.values(), self.illegal,
                self.begun[0][0], self.audit, self.written[0].hexdigest())


def repair(conversations: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation (``conv_id, turn, role, text``).

    Rows count in the order of their turns, null first, then by role and text.  ``gaps`` are
    missing turn numbers.  A row is ``blank``, else a ``duplicate`` of an earlier one, else
    ``truncated`` if it ends without ``.``, ``!`` or ``?``; blank rows and duplicates must
    go.  ``illegal`` counts neighbours whose roles may not follow each other.  After the
    repair, an opening system turn may stand before questions and answers in turn, or
    nothing is left.  ``audit`` holds the edits in order, the first in the alphabet among
    equally cheap ones, and ``repaired_sha256`` the digest of the repaired ``role:text``
    lines.  A null role or text counts as one space, an empty role as none of the three;
    other columns are ignored.  Rows without a ``conv_id`` are one conversation.
    """
    rows = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"),
                                *[F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name) for name in ("role", "text")])
    nth = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    ordered = (rows.repartition("conv_id").withColumn("again", nth > 1)
               .sortWithinPartitions("conv_id", "turn", "role", "text", "again"))
    schema = _SCHEMA.format(conversations.schema["conv_id"].dataType.simpleString())
    names = [field.split()[0] for field in schema.split(", ")]

    def table(results: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        kinds = [kind] + [pa.int64()] * 6 + [pa.string()] * 2
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*results), kinds)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, kind = None, None
        for batch in batches:
            kind, done = batch.schema.field(0).type, []
            for conv_id, *row in zip(*(column.to_pylist() for column in batch.columns)):
                if now is None or conv_id != now.conv_id:
                    if now is not None:
                        done.append(now.result())
                    now = _Conversation(conv_id)
                now.add(*row)
            if done:
                yield table(done, kind)
        if now is not None:
            yield table([now.result()], kind)

    return map_batches(ordered, run, schema)
