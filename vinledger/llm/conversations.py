"""Structure repair of chat conversations.

Turns are sorted across the cluster by conversation and turn, and stored as *parts*: one
row holds a whole conversation, or a bounded piece of a long one.  Each part is repaired
by itself with the block tables of ``turn_repair``.  A piece of a long conversation first
needs to know what surrounds it: which turns were seen before, the state it starts in, and
the costs that follow it.  These come from small summaries, joined along the conversation,
so no conversation is ever gathered in one task.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vinledger.llm import turn_repair as tr
from vinledger.session import cut_lineage

WHITE_SPACE = " \t\n\v\f\r"
TURN = pa.struct([("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())])
PART_SCHEMA = "conv_id long, part long, turns array<struct<turn: long, role: string, text: string>>"
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
REPAIRED_SCHEMA = (f"conv_id long, part long, whole boolean, {', '.join(f'{c} long' for c in COUNTS)}, "
                   "audit string, turns array<struct<role: string, text: string>>")


def into_parts(turns: DataFrame, most_turns: int = 1000, most_characters: int = 1_000_000) -> DataFrame:
    """Conversations as rows of sorted turns; the parts of a long one are numbered in order."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32
        open_id, held, size = None, [], 0
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                conv_id = row.pop("conv_id")
                if held and (conv_id != open_id or len(held) == most_turns or size >= most_characters):
                    done.append((open_id, part, held))
                    part, held, size = part + 1, [], 0
                open_id = conv_id
                held.append(row)
                size += len(row["text"])
            yield as_batch(done)
        if held:
            yield as_batch([(open_id, part, held)])

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        ids, parts, held = zip(*rows, strict=True) if rows else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(parts, pa.int64()),
                                           pa.array(held, pa.list_(TURN))], ["conv_id", "part", "turns"])

    blank = F.lit(" ")
    # The row number parts even many equal rows; which of them comes first makes no difference.
    order = ["conv_id", F.asc_nulls_first("turn"), "role", "text", "copy"]
    return (turns.select("conv_id", F.col("turn").cast("long"), F.coalesce("role", blank).alias("role"),
                         F.coalesce("text", blank).alias("text"), F.monotonically_increasing_id().alias("copy"))
            .repartitionByRange(*order).sortWithinPartitions(*order).drop("copy").mapInArrow(pack, PART_SCHEMA))


def key(role: str, text: str) -> str:
    """What names a turn's content in the summaries of other parts."""
    return hashlib.md5(f"{len(role)}:{role}{text}".encode()).hexdigest()


def key_column(turn: Column) -> Column:
    """``key`` as a column."""
    return F.md5(F.concat(F.length(turn["role"]).cast("string"), F.lit(":"), turn["role"], turn["text"]))


def faults(turns: list[dict], seen_before: set[str]) -> tuple[list[str], np.ndarray]:
    """Each turn's first fault ("" for none) and its symbol for the block tables."""
    found, symbols, seen = [], [], set()
    for row in turns:
        role, text = row["role"], row["text"]
        end = text.rstrip(WHITE_SPACE)[-1:]
        if not end:
            found.append("blank")
        elif (role, text) in seen or (seen_before and key(role, text) in seen_before):
            found.append("duplicate")
        else:
            found.append("" if end in ".!?" else "truncated")
        seen.add((role, text))
        symbols.append(tr.MUST_GO if found[-1] in ("blank", "duplicate") else tr.symbol(role, bool(found[-1])))
    return found, np.array(symbols, dtype=np.int64)


def surroundings(parts: DataFrame) -> DataFrame:
    """What each part of a conversation with several parts must know of the others.

    Columns: part, seen (keys of its turns that earlier parts hold), state (before
    its first turn), costs (number of the cost vector after its last turn), last (whether the
    conversation ends with it), and before (turn and role of the turn before it).
    """
    long = parts.groupBy(F.col("conv_id").alias("id")).count().where("count > 1")
    parts = parts.join(long, F.col("conv_id").eqNullSafe(F.col("id")), "left_semi")
    keys = (parts.select("conv_id", "part", F.explode("turns").alias("t"))
            .select("conv_id", "part", key_column(F.col("t")).alias("key")).distinct())
    place = F.row_number().over(Window.partitionBy("conv_id", "key").orderBy("part"))
    seen = cut_lineage(keys.withColumn("place", place).where("place > 1")
                       .groupBy("part").agg(F.collect_list("key").alias("seen")), "seen-turns")

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = np.arange(len(tr.tables().vectors))
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                _, symbols = faults(row["turns"], set(row["seen"] or ()))
                row |= {"starts": tr.vector_at_start(symbols, vectors).tolist(), "end": row["turns"][-1],
                        "ends": [tr.edit(symbols, int(v), state)[1] for v in vectors for state in range(4)]}
            yield pa.RecordBatch.from_pylist(rows, summary)

    def connect(group: pa.Table) -> pa.Table:
        rows = sorted(group.to_pylist(), key=lambda row: row["part"])
        costs, state, before = 0, tr.START, None
        for row in reversed(rows):
            row |= {"costs": costs, "last": row is rows[-1]}
            costs = row["starts"][costs]
        for row in rows:
            row |= {"state": state, "before": before}
            state, before = row["ends"][4 * row["costs"] + state], row["end"]
        return pa.Table.from_pylist(rows, surrounding)

    end = pa.struct([("turn", pa.int64()), ("role", pa.string())])
    summary = pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("starts", pa.list_(pa.int32())),
                         ("ends", pa.list_(pa.int32())), ("end", end)])
    surrounding = pa.schema([("part", pa.int64()), ("state", pa.int32()), ("costs", pa.int32()),
                             ("last", pa.bool_()), ("before", end)])
    connected = (parts.join(seen, "part", "left")
                 .mapInArrow(summarise, "conv_id long, part long, starts array<int>, ends array<int>, "
                                        "end struct<turn: long, role: string>")
                 .groupBy("conv_id")
                 .applyInArrow(connect, "part long, state int, costs int, last boolean, "
                                        "before struct<turn: long, role: string>"))
    return cut_lineage(connected.join(seen, "part", "left"), "surroundings")


def repair_part(row: dict) -> dict:
    """Counts, edits and repaired turns of one part with its surroundings."""
    turns, whole = row["turns"], row["last"] is None
    found, symbols = faults(turns, set(row["seen"] or ()))
    audit, state = tr.edit(symbols, row["costs"] or 0, row["state"] or tr.START)
    if whole or row["last"]:
        audit += tr.closing(state)
    counts = Counter(found)
    cost = (tr.DELETE * audit.count("D") + tr.INSERT * audit.count("I") + tr.RELABEL * audit.count("R"))
    repaired, state, left = [], row["state"] or tr.START, iter(zip(turns, found, symbols.tolist(), strict=True))
    for letter in audit:
        if letter == "I":
            state, role, text = tr.NEXT[state], None, ""
        else:
            turn, fault, symbol = next(left)
            if letter == "D":
                continue
            cost += tr.BROKEN * (fault == "truncated")
            text, role = turn["text"], turn["role"] if letter == "K" else None
            state = tr.kept_state(state, symbol) if letter == "K" else tr.NEXT[state]
        repaired.append({"role": role or ("user" if state == tr.USER else "assistant"), "text": text})
    in_order = [*([row["before"]] if row["before"] else []), *turns]
    return {"conv_id": row["conv_id"], "part": row["part"], "whole": whole, "audit": audit, "turns": repaired,
            "gaps": sum(max(b["turn"] - a["turn"] - 1, 0) for a, b in pairwise(in_order) if a["turn"] is not None),
            "illegal": sum(a["role"][:1] + b["role"][:1] not in ("su", "ua", "au") for a, b in pairwise(in_order)),
            "cost": cost, **{fault: counts[fault] for fault in ("blank", "duplicate", "truncated")}}


def repair_conversations(turns: DataFrame, most_turns: int = 1000) -> DataFrame:
    """Repair the roles and texts of conversations at the least cost.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    A null role or text counts as one space.  Turns are taken in order of ``turn``, nulls
    first, then of role and text; those without ``conv_id`` form a conversation.  A repaired conversation has an optional system turn, then
    user and assistant in turns, and ends with the assistant; it may also be empty.

    Edits: keep a turn (K, free), make it a user or assistant turn (R, 1), delete it (D, 2),
    or insert an empty one (I, 5).  Blank turns and copies of earlier ones must go; a turn that
    doesn't end with ``.``, ``!`` or ``?`` costs 5 more if it stays.  Of equally cheap edits,
    the smallest string of letters counts.

    Returns ``conv_id``, ``part``, ``whole``, the counts ``gaps`` (turn numbers left out), ``blank``,
    ``duplicate``, ``truncated`` (each turn's first fault), ``illegal`` (neighbours whose roles don't
    follow each other) and ``cost``, then ``audit`` (letters of the edits) and ``turns`` (the repaired
    ones).  One row holds a conversation, or up to ``most_turns`` turns of a longer one, whose counts
    add up and whose edits and turns join in order of ``part``.  An empty table gives no rows.
    """
    parts = cut_lineage(into_parts(turns, most_turns), "conversations")
    known = surroundings(parts)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "part", "whole", *COUNTS, "audit", "turns"]
        types = [pa.int64(), pa.int64(), pa.bool_(), *[pa.int64()] * len(COUNTS), pa.string(),
                 pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))]
        for batch in batches:
            rows = [repair_part(row) for row in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], t)
                                              for n, t in zip(names, types, strict=True)], names)

    return parts.join(known, "part", "left").mapInArrow(repair, REPAIRED_SCHEMA)


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_conversations``: summed counts, ``audit``, ``repaired_sha256``.

    The hash is that of the repaired turns as ``role:text`` lines, joined by line feeds.  Texts
    are hashed where they are; only parts of long conversations are brought together, and those
    stream through the hash one after another.
    """
    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, audit, digest = None, [], None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if total is None or row["conv_id"] != total["conv_id"]:
                    if total:
                        done.append(finished(total, audit, digest))
                    total, audit, digest = {"conv_id": row["conv_id"], **dict.fromkeys(COUNTS, 0)}, [], hashlib.sha256()
                    gap = ""
                total |= {c: total[c] + row[c] for c in COUNTS} | {"sha256": row["sha256"]}
                audit.append(row["audit"])
                if row["text"]:
                    digest.update((gap + row["text"]).encode())
                    gap = "\n"
            yield pa.RecordBatch.from_pylist(done, schema)
        if total:
            yield pa.RecordBatch.from_pylist([finished(total, audit, digest)], schema)

    def finished(total: dict, audit: list[str], digest) -> dict:
        return {**total, "audit": "".join(audit), "repaired_sha256": total["sha256"] or digest.hexdigest()}

    schema = pa.schema([("conv_id", pa.int64()), *[(c, pa.int64()) for c in COUNTS],
                        ("audit", pa.string()), ("repaired_sha256", pa.string())])
    text = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    return (repaired.withColumn("text", text)
            .select("conv_id", "part", *COUNTS, "audit", F.when(F.col("whole"), F.sha2("text", 256)).alias("sha256"),
                    F.when(~F.col("whole"), F.col("text")).alias("text"))
            .repartition("conv_id").sortWithinPartitions("conv_id", "part")
            .mapInArrow(combine, f"conv_id long, {', '.join(f'{c} long' for c in COUNTS)}, "
                                 "audit string, repaired_sha256 string"))
