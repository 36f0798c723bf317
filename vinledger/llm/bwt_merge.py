"""Repeated substrings of many short strings by merging Burrows-Wheeler transforms.

Shards of strings are transformed on their own.  Their merged order is found by
iterative interleave refinement (Holt and McMillan, 2014): starting from the
shards one after the other, each round sorts the interleave stably by the
characters of the transforms, which orders the suffixes by one more character.
Suffixes of different shards are never compared or sorted again.  The rounds
also tell which suffixes agree on their first characters, that is, the repeated
intervals.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: Fills the ends of strings; no byte of UTF-8 text has this value.
END = 255


class Transform(NamedTuple):
    """Rotations of the rows of a shard in sorted order.

    ``rotation``: number of each, row by row; ``before``: the byte before it;
    ``left``: place of the rotation that starts one byte earlier.
    """

    rotation: np.ndarray
    before: np.ndarray
    left: np.ndarray


def transform(strings: np.ndarray) -> Transform:
    """Burrows-Wheeler transform of a shard.

    Ranks double the compared length in each step until they are all different
    or cover twice the width, after which equal rotations stay equal.
    """
    rows, width = strings.shape
    size, length = rows * width, 7
    rank = np.zeros((rows, width), dtype=np.int64)
    for k in range(length):                               # seven bytes fit one signed integer
        rank = (rank << 8) | np.roll(strings, -k, axis=1)
    while True:
        order = np.argsort(rank, axis=None)
        ordered = rank.ravel()[order]
        dense = np.cumsum(np.concatenate(([0], ordered[1:] != ordered[:-1])))
        if length >= 2 * width or dense[-1] == size - 1:
            break
        rank = np.empty(size, dtype=np.int64)
        rank[order] = dense
        rank = rank.reshape(rows, width)
        rank, length = rank * size + np.roll(rank, -length, axis=1), 2 * length
    place = np.empty(size, dtype=np.int32)
    place[order] = np.arange(size, dtype=np.int32)
    return Transform(order, np.roll(strings, 1, axis=1).ravel()[order],
                     np.roll(place.reshape(rows, width), 1, axis=1).ravel()[order])


def merge(shards: list[Transform], width: int, starts: int, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave the shards' rotations by their first ``depth`` characters.

    Only rotations that begin at the first ``starts`` bytes of a row are
    wanted, so each round follows just those that lead to them.  Returns, in
    merged order, their numbers (counted through all shards) and their groups;
    a group agrees on ``depth`` characters.
    """
    offsets = np.cumsum([0, *(len(s.rotation) for s in shards)])
    before = np.concatenate([s.before for s in shards])
    left = np.concatenate([s.left + np.int32(o) for s, o in zip(shards, offsets, strict=False)])
    rotation = np.concatenate([s.rotation + o for s, o in zip(shards, offsets, strict=False)])
    at = np.flatnonzero((rotation % width - depth) % width < starts).astype(np.int32)
    group = np.zeros(len(at), dtype=np.int32)
    for _ in range(depth):
        character = before[at]
        order = np.argsort(character, kind="stable")
        at, character, group = left[at[order]], character[order], group[order]
        new = (character[1:] != character[:-1]) | (group[1:] != group[:-1])
        group[:1] = 0
        np.cumsum(new, out=group[1:])
    return rotation[at], group


def smallest_holders(strings: np.ndarray, owners: np.ndarray, starts: int, depth: int,
                     shard_rows: int = 2000) -> np.ndarray:
    """Smallest owner of a row that holds the same ``depth`` bytes, for the first ``starts`` bytes of each row.

    ``strings`` has one string per row, filled up with ``END``.  Results for starts whose bytes
    reach an end have no meaning.
    """
    strings = np.pad(strings, ((0, 0), (0, 1)), constant_values=END)
    width = strings.shape[1]
    rotation, group = merge([transform(strings[first:first + shard_rows])
                             for first in range(0, len(strings), shard_rows)], width, starts, depth)
    row, column = np.divmod(rotation, width)
    first = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
    out = np.empty((len(strings), starts), dtype=owners.dtype)
    out[row, column] = np.minimum.reduceat(owners[row], first)[group]
    return out
