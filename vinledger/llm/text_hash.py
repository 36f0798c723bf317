"""Hashes of words, shingles and byte windows for many texts at once.

Texts are joined to one byte array; a running polynomial sum modulo 2**64 then
gives the hash of any span in a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: A random number for each byte value.
BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_SPACE = np.isin(np.arange(256), (9, 10, 11, 12, 13, 32))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    factors = np.full(size, base, dtype=np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


@dataclass(frozen=True)
class Texts:
    """Several texts as one byte array, a line feed after each."""

    data: np.ndarray
    starts: np.ndarray      # of each text, and the end of the last

    @staticmethod
    def of(texts: Iterable[str | None]) -> Texts:
        parts = [(text or "").encode() + b"\n" for text in texts]
        starts = np.concatenate(([0], np.cumsum([len(p) for p in parts], dtype=np.int64)))
        return Texts(np.frombuffer(b"".join(parts), dtype=np.uint8), starts)

    def sums(self, data: np.ndarray) -> np.ndarray:
        """Running sums from which ``span_hash`` takes spans."""
        size = 1 << max(10, int(len(data)).bit_length())
        out = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(BYTE_VALUES[data] * _powers(BASE, size)[:len(data)], out=out[1:])
        return out


def span_hash(sums: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hashes of the spans from ``first`` up to ``last``, equal for equal content."""
    size = 1 << max(10, int(len(sums) - 1).bit_length())
    return mix((sums[last] - sums[first]) * _powers(INVERSE, size)[first] + (last - first).astype(np.uint64))


def batches_of(texts: list[str | None], most_bytes: int = 1_000_000) -> Iterator[slice]:
    """Slices of ``texts`` with about ``most_bytes`` characters each, or one longer text."""
    first = size = 0
    for i, text in enumerate(texts):
        length = len(text or "") + 1
        if i > first and size + length > most_bytes:
            yield slice(first, i)
            first, size = i, 0
        size += length
    if first < len(texts):
        yield slice(first, len(texts))


def shingles(texts: Iterable[str | None], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of ``words`` words of each text, A-Z lower-cased.

    Returns text numbers and shingle hashes, sorted by both.  A text with fewer
    words has one shingle of all its words; one without words has none.
    """
    joined = Texts.of(texts)
    space = IS_SPACE[joined.data]
    first = np.flatnonzero(~space & np.concatenate(([True], space[:-1])))
    last = np.flatnonzero(space & np.concatenate(([False], ~space[:-1])))
    if not len(first):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    word = span_hash(joined.sums(LOWER[joined.data]), first, last)
    text = np.searchsorted(joined.starts, first, side="right") - 1
    factors = mix(np.arange(1, words + 1, dtype=np.uint64)) | np.uint64(1)
    whole = np.flatnonzero(text[:len(text) - words + 1] == text[words - 1:]) if len(text) >= words else text[:0]
    values = sum(word[whole + k] * factors[k] for k in range(words))
    counts = np.bincount(text, minlength=len(joined.starts) - 1)
    begins = np.cumsum(counts) - counts
    owners, hashes = [text[whole]], [mix(np.asarray(values, dtype=np.uint64))]
    for size in range(1, words):
        short = np.flatnonzero(counts == size)
        if len(short):
            owners.append(short)
            hashes.append(mix(sum(word[begins[short] + k] * factors[k] for k in range(size)) + np.uint64(size)))
    owner, value = np.concatenate(owners), np.concatenate(hashes)
    order = np.lexsort((value, owner))
    owner, value = owner[order], value[order]
    new = np.ones(len(owner), dtype=bool)
    new[1:] = (owner[1:] != owner[:-1]) | (value[1:] != value[:-1])
    return owner[new], value[new]
