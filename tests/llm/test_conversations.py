"""Conversation repair against a search over all edits."""

from __future__ import annotations

import hashlib
import heapq
import random

import numpy as np
import pytest

from vinledger.llm import turn_repair
from vinledger.llm.conversations import COUNTS, conversation_digests, repair_conversations

TURNS = "conv_id long, turn long, role string, text string, part string, audit string"


def cheapest_edits(turns):
    """Cost and smallest edit string by uniform-cost search; turns are (role, fault)."""
    queue, seen = [(0, "", 0, "")], set()
    while queue:
        cost, edits, i, last = heapq.heappop(queue)
        if (i, last) in seen:
            continue
        seen.add((i, last))
        if i == len(turns) and last in ("", "a"):
            return cost, edits
        after = "a" if last == "u" else "u"
        heapq.heappush(queue, (cost + 5, edits + "I", i, after))
        if i < len(turns):
            role, fault = turns[i]
            heapq.heappush(queue, (cost + 2, edits + "D", i + 1, last))
            if fault not in ("blank", "duplicate"):
                stays = cost + 5 * (fault == "truncated")
                if role[:1] == after or (role[:1] == "s" and last == ""):
                    heapq.heappush(queue, (stays, edits + "K", i + 1, role[:1]))
                heapq.heappush(queue, (stays + 1, edits + "R", i + 1, after))


def test_block_tables_give_the_smallest_cheapest_edits():
    draw = random.Random(2)
    roles = ["system", "user", "assistant", "tool"]
    for _ in range(1500):
        turns = [(draw.choice(roles), draw.choice(["", "", "", "truncated", "blank"])) for _ in range(draw.randint(0, 14))]
        symbols = np.array([turn_repair.MUST_GO if fault == "blank" else turn_repair.symbol(role, bool(fault))
                            for role, fault in turns], dtype=np.int64)
        edits, state = turn_repair.edit(symbols)
        assert edits + turn_repair.closing(state) == cheapest_edits(turns)[1]
    assert len(turn_repair.tables().vectors) < 50


def made_up_turns():
    """Invented chats with faults: gaps, blanks, copies, broken texts and wrong roles."""
    draw = random.Random(9)
    rows = []
    for conv_id in range(40):
        for turn in range(draw.choice([1, 2, 5, 9, 30])):
            if draw.random() < 0.9:
                text = draw.choice(["Yes.", "No!", "Why?", f"{turn} is it.", f"{turn} is", "é", "", " \n", None])
                rows.append((conv_id, draw.choice([turn, turn, turn, turn * 2, None]),
                             draw.choice(["user", "assistant", "assistant", "user", "system", "tool", "", None]),
                             text if draw.random() < 0.95 else "long " * 3000 + "end.", "clash", "clash"))
    return rows


def expected(rows):
    out = set()
    for conv_id in {row[0] for row in rows}:
        turns = sorted(((t is not None, t or 0), " " if role is None else role, " " if text is None else text)
                       for c, t, role, text, *_ in rows if c == conv_id)
        faults = []
        for i, (_, role, text) in enumerate(turns):
            end = text.strip(" \t\n\v\f\r")[-1:]
            faults.append("blank" if not end else "duplicate" if (role, text) in [t[1:] for t in turns[:i]]
                          else "" if end in ".!?" else "truncated")
        numbers = {t[0][1] for t in turns if t[0][0]}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))
        cost, edits = cheapest_edits([(t[1], f) for t, f in zip(turns, faults, strict=True)])
        lines, left = [], iter(turns)
        for edit in edits:
            turn = next(left) if edit != "I" else None
            role = "assistant" if lines and lines[-1][0] == "u" else "user"
            if edit != "D":
                lines.append(f"{turn[1] if edit == 'K' else role}:{turn[2] if turn else ''}")
        out.add((conv_id, gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, edits,
                 hashlib.sha256("\n".join(lines).encode()).hexdigest()))
    return out


@pytest.mark.parametrize("most_turns", [1000, 3])
def test_repair_of_whole_and_divided_conversations(spark, most_turns):
    rows = made_up_turns()
    df = spark.createDataFrame(rows, TURNS).repartition(4)
    got = conversation_digests(repair_conversations(df, most_turns)).select(
        "conv_id", *COUNTS, "audit", "repaired_sha256").collect()
    assert {tuple(r) for r in got} == expected(rows) and len(got) == len({r[0] for r in rows})


def test_empty_table_and_turns_without_conversation(spark):
    assert conversation_digests(repair_conversations(spark.createDataFrame([], TURNS))).count() == 0
    rows = [(None, i, role, f"{i}.", "", "") for i, role in enumerate(["user", "assistant"] * 4)]
    for most_turns in (1000, 3):
        got = conversation_digests(repair_conversations(spark.createDataFrame(rows, TURNS), most_turns)).collect()
        assert [(r.conv_id, r.cost, r.audit) for r in got] == [(None, 0, "K" * 8)]
