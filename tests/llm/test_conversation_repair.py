"""Repaired conversations against a search of all edits, on short chats made up here."""

import hashlib
import random
import re

import pytest

from wattlens.llm import conversation_repair

ROWS = "conv_id long, turn long, role string, text string, cost string"  # the last: a column nobody needs


def all_edits(rows, budget):
    """Every series of edits within the budget: ``(cost, letters, lines)``."""
    found = []

    def step(i, cost, letters, lines):
        if cost > budget:
            return
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in lines)):
            found.append((cost, letters, lines))
        for role in ("user", "assistant"):
            step(i, cost + 3, letters + "I", lines + [(role, "")])
        if i < len(rows):
            role, text, fault = rows[i]
            step(i + 1, cost + 4, letters + "D", lines)
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                step(i + 1, cost + extra, letters + "K", lines + [(role, text)])
                for other in ("user", "assistant"):
                    step(i + 1, cost + extra + 3, letters + "R", lines + [(other, text)])

    step(0, 0, "", [])
    return found


def plain(conv_id, rows):
    rows = sorted(((t is not None, t or 0, " " if r is None else r, " " if x is None else x) for _, t, r, x, *_ in rows))
    seen, marked, counts = set(), [], dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    for _, _, role, text in rows:
        shown = re.findall(r"[^ \t-\r]", text)
        fault = "blank" if not shown else "duplicate" if (role, text) in seen else None if shown[-1] in ".!?" else "truncated"
        seen.add((role, text))
        marked.append((role, text, fault))
        if fault:
            counts[fault] += 1
    turns = {t for known, t, *_ in rows if known}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(a[:1] + b[:1] not in ("su", "ua", "au") for (a, *_), (b, *_) in zip(marked, marked[1:]))
    cost, letters, lines = min(all_edits(marked, 4 * len(marked)), key=lambda e: e[:2])
    digest = hashlib.sha256("\n".join(f"{r}:{x}" for r, x in lines).encode()).hexdigest()
    return (conv_id, gaps, *counts.values(), illegal, cost, letters, digest)


@pytest.mark.parametrize("block_rows", [512, 1, 2])
def test_equal_to_all_edits(spark, monkeypatch, block_rows):
    monkeypatch.setattr(conversation_repair, "BLOCK_ROWS", block_rows)
    rng = random.Random(9)
    chats = {}
    for conv_id in [None, *range(250)]:
        chats[conv_id] = [(conv_id, rng.choice([None, 0, 1, 2, 3, 5, 9]), rng.choice(["user", "assistant", "system", "user", "assistant", "tool", "", None]),
                           rng.choice(["Hi.", "Yes!", "so", "Why? ", "é.", "", " \n", None]), "c") for _ in range(rng.randint(1, 4))]
    rows = [row for chat in chats.values() for row in chat]
    made = [conversation_repair._Conversation(conv_id) for conv_id in chats] if block_rows < 512 else []
    if made:  # in blocks, as long conversations are read
        got = []
        for conversation in made:
            seen = set()
            for turn, role, text in sorted(((t, " " if r is None else r, " " if x is None else x) for _, t, r, x, _ in chats[conversation.conv_id]),
                                           key=lambda row: (row[0] is not None, row[0] or 0, *row[1:])):
                conversation.add(turn, role, text, (role, text) in seen)
                seen.add((role, text))
            got.append(conversation.result())
    else:
        got = list(map(tuple, conversation_repair.repair(spark.createDataFrame(rows, ROWS)).collect()))
    assert sorted(got, key=str) == sorted((plain(conv_id, chat) for conv_id, chat in chats.items()), key=str)


def test_a_long_conversation(spark):
    rows = spark.range(6_000).selectExpr("7 AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role", "concat('Line ', id, '.') AS text")
    found = conversation_repair.repair(rows.filter("turn <> 3001")).first()
    assert (found.gaps, found.illegal, found.cost) == (1, 1, 3) and found.audit == "K" * 3001 + "I" + "K" * 2998


def test_no_rows(spark):
    assert conversation_repair.repair(spark.createDataFrame([], ROWS)).count() == 0
