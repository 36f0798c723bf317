"""Token counts of a document's sections, from one encoding of the whole document.

Each document is encoded once.  The tokens' byte lengths give their offsets,
which are joined to the sections by interval.  A token that crosses a section
boundary belongs to the section that holds its first byte.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

#: Splits text into the pieces that a byte-level vocabulary merges within.
PIECES = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

COLUMNS = "doc_id long, section int, start long, n_bytes long, n_tokens long, doc_tokens long"


@lru_cache(maxsize=2)
def _encoding(vocabulary: bytes):
    """Encoder and token byte lengths from a vocabulary file's content."""
    import tiktoken

    ranks = {base64.b64decode(token): int(rank) for token, rank in
             (line.split() for line in vocabulary.splitlines() if line)}
    lengths = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
    for token, rank in ranks.items():
        lengths[rank] = len(token)
    return tiktoken.Encoding("sections", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={}), lengths


def section_starts(data: bytes) -> np.ndarray:
    """Byte offsets at which the sections of a UTF-8 text start: 0 and after every line feed."""
    raw = np.frombuffer(data, dtype=np.uint8)
    starts = np.flatnonzero(raw == 10) + 1
    return np.concatenate(([0], starts[starts < len(raw)]))


def count_by_section(starts: np.ndarray, token_lengths: np.ndarray) -> np.ndarray:
    """Tokens of each section; a token counts where its first byte lies."""
    offsets = np.cumsum(token_lengths) - token_lengths
    return np.bincount(np.searchsorted(starts, offsets, side="right") - 1, minlength=len(starts))


def count_tokens(documents: DataFrame, vocabulary_path: str) -> DataFrame:
    """Tokens of every section (line) of every document.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    ``vocabulary_path`` names a byte-level vocabulary file (base64 token and
    rank per line) that Spark's driver can read; its content, which has a fixed
    size, goes along with the tasks.

    Returns ``doc_id``, ``section`` (from 0), ``start`` and ``n_bytes`` (the
    section's bytes, line feed included), ``n_tokens`` and ``doc_tokens``.  A
    document's sections add up to ``doc_tokens``.  Null and empty texts have
    one empty section without tokens.  Repeated rows are counted one by one;
    an empty table gives no rows.
    """
    with open(os.fspath(vocabulary_path), "rb") as file:
        vocabulary = documents.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding, lengths = _encoding(vocabulary.value)
        for batch in batches:
            parts = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                text = text or ""
                data = text.encode()
                starts = section_starts(data)
                tokens = encoding.encode_ordinary(text)
                counts = count_by_section(starts, lengths[np.asarray(tokens, dtype=np.int64)])
                parts.append((doc_id, len(tokens), starts, np.diff(starts, append=len(data)), counts))
            sizes = [len(p[2]) for p in parts]
            yield pd.DataFrame({
                "doc_id": pd.Series([p[0] for p in parts], dtype="Int64").repeat(sizes).reset_index(drop=True),
                "section": np.concatenate([np.arange(n, dtype=np.int32) for n in sizes]),
                "start": np.concatenate([p[2] for p in parts]),
                "n_bytes": np.concatenate([p[3] for p in parts]),
                "n_tokens": np.concatenate([p[4] for p in parts]),
                "doc_tokens": np.repeat([p[1] for p in parts], sizes)})

    return documents.select("doc_id", "text").mapInPandas(count, COLUMNS)
