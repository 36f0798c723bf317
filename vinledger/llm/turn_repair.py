"""Cheapest repair of a sequence of chat turns, by block tables (the Four-Russians way).

A conversation is in order when its roles are an optional system turn and then user
and assistant in turns, ending with the assistant.  Each turn is one of nine symbols:
its role's place in that order, whether its text breaks off, or that it must go.

``costs[state]`` is what the rest of a conversation costs from a state on.  Less their
smallest entry, only a few such vectors exist, so a table holds, for every vector and
every block of ``BLOCK`` symbols, the vector before the block.  A conversation is read
backward block by block through that table.  The edits are then chosen forward, where
each block is expanded to its single turns; among equally cheap edits, the first letter
in the order D, I, K, R wins, which gives the smallest of all cheapest edit strings.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np

#: States: before the first turn, after a system, a user and an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
ENDS = (START, ASSISTANT)
#: Next state when a turn is inserted or gets another role.
NEXT = (USER, USER, ASSISTANT, USER)
DELETE, INSERT, RELABEL, BROKEN = 2, 5, 1, 5
FAR = 1000
#: Symbols: role (system, user, assistant, other), plus 4 when the text breaks off; 8 must go.
ROLES, MUST_GO, SYMBOLS, BLOCK = "sua", 8, 9, 4


def symbol(role: str, broken: bool) -> int:
    found = ROLES.find(role[:1]) if role else -1
    return (found if found >= 0 else 3) + 4 * broken


def kept_state(state: int, turn: int) -> int | None:
    """State after keeping a turn as it is, or None where its role is out of order."""
    role = turn % 4
    if role == 0:
        return SYSTEM if state == START else None
    return role + 1 if role < 3 and role + 1 == NEXT[state] else None


def with_inserts(costs: list[int]) -> tuple[int, ...]:
    """``costs`` when turns may be inserted first."""
    for _ in range(3):
        costs = [min(cost, INSERT + costs[NEXT[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


def costs_before(turn: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs from each state before a turn, given those after it."""
    return with_inserts([min(cost for _, cost, _ in choices(turn, state, after)) for state in range(4)])


def choices(turn: int, state: int, after: tuple[int, ...]) -> list[tuple[str, int, int]]:
    """What may be done with a turn: letter, cost of it and of all that follows, next state."""
    found = [("D", DELETE + after[state], state)]
    if turn != MUST_GO:
        broken = BROKEN * (turn >= 4)
        kept = kept_state(state, turn)
        if kept is not None:
            found.append(("K", broken + after[kept], kept))
        found.append(("R", broken + RELABEL + after[NEXT[state]], NEXT[state]))
    return found


class Tables(NamedTuple):
    vectors: list[tuple[int, ...]]
    before: np.ndarray      # vector number before a turn, by vector number and symbol
    before_block: np.ndarray    # the same for whole blocks, by vector number and block code


#: Costs at the end of a conversation; its number among the vectors is 0.
END_COSTS = with_inserts([0 if state in ENDS else FAR for state in range(4)])


@lru_cache(maxsize=1)
def tables() -> Tables:
    numbers, vectors, before = {END_COSTS: 0}, [END_COSTS], []
    for vector in vectors:      # grows until no new vector turns up
        row = []
        for turn in range(SYMBOLS):
            costs = costs_before(turn, vector)
            costs = tuple(cost - min(costs) for cost in costs)
            if costs not in numbers:
                numbers[costs] = len(vectors)
                vectors.append(costs)
            row.append(numbers[costs])
        before.append(row)
    one = np.array(before)
    block = one
    for _ in range(BLOCK - 1):
        # One more turn in front of the blocks so far: its code leads.
        block = np.moveaxis(one[block], -1, 1).reshape(len(vectors), -1)
    return Tables(vectors, one, block)


def vectors_before(symbols: np.ndarray, end: np.ndarray | int) -> tuple[list, np.ndarray]:
    """Block codes, and the vector number after each block, from the vector(s) at the ``end``.

    The first block may be shorter; it comes first and as its symbols.
    """
    short = len(symbols) % BLOCK
    codes = symbols[short:].reshape(-1, BLOCK) @ SYMBOLS ** np.arange(BLOCK)[::-1]
    after = [end]
    for code in codes[::-1]:
        after.append(tables().before_block[after[-1], code])
    return codes, after[::-1]


def vector_at_start(symbols: np.ndarray, end: np.ndarray | int) -> np.ndarray | int:
    """Number of the vector before ``symbols``, given that (or those) after them."""
    _, after = vectors_before(symbols, end)
    at = after[0]
    for turn in symbols[:len(symbols) % BLOCK][::-1]:
        at = tables().before[at, turn]
    return at


@lru_cache(maxsize=200_000)
def expand(turns: tuple[int, ...], end: int, state: int) -> tuple[str, int]:
    """Edits of a few turns from ``state`` on, and the state after them."""
    after = [end]
    for turn in turns[:0:-1]:
        after.append(int(tables().before[after[-1], turn]))
    edits = []
    for turn, number in zip(turns, reversed(after), strict=True):
        costs = tables().vectors[number]
        best = costs_before(turn, costs)
        while True:
            options = choices(turn, state, costs)
            if best[NEXT[state]] + INSERT == best[state]:
                options.append(("I", best[state], NEXT[state]))
            letter, _, state = min(option for option in options if option[1] == best[state])
            edits.append(letter)
            if letter != "I":
                break
    return "".join(edits), state


def edit(symbols: np.ndarray, end: int = 0, state: int = START) -> tuple[str, int]:
    """Cheapest edits of ``symbols`` as letters, and the state after them.

    ``end`` numbers the vector after the last symbol and ``state`` is the one before
    the first, for a part of a longer conversation.
    """
    codes, after = vectors_before(symbols, end)
    short = len(symbols) % BLOCK
    out = []
    blocks = [symbols[:short], *symbols[short:].reshape(-1, BLOCK)] if short else list(symbols.reshape(-1, BLOCK))
    for turns, number in zip(blocks, after[0 if short else 1:], strict=True):
        letters, state = expand(tuple(turns.tolist()), int(number), state)
        out.append(letters)
    return "".join(out), state


def closing(state: int) -> str:
    """Inserts that end a conversation from ``state``."""
    return {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}[state]
