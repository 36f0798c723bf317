"""Packing documents into fixed-size training sequences without conflicts.

Best fit with constraints: open bins are ordered by the room they have left.
For each piece the search starts at the tightest bin that has room and goes on
to the next ones until a compatible bin is found.  Each bin carries bitmaps of
the duplicate clusters and of the source slots it holds, so copies of a text
never meet in one bin and no source fills it.

Documents are dealt by hash into shards of bounded size, which are packed
independently; only sizes and keys are shuffled, never texts.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinledger.llm.words import text_or_empty, word_count
from vinledger.session import cut_lineage

COLUMNS = "doc_id long, piece int, start_word long, n_words long, bin string, place int"


def best_fit(pieces: Iterable[tuple[int, int, int]], capacity: int) -> list[int]:
    """Bin number of each piece (size, cluster bit, source bit); sizes are at most ``capacity``."""
    bins: list[tuple[int, int]] = []      # room left and number, tightest first
    clusters: list[int] = []
    sources: list[int] = []
    chosen = []
    for size, cluster, source in pieces:
        at = bisect_left(bins, (size, -1))
        while at < len(bins) and (clusters[bins[at][1]] & cluster or sources[bins[at][1]] & source):
            at += 1
        if at < len(bins):
            room, number = bins.pop(at)
        else:
            room, number = capacity, len(clusters)
            clusters.append(0)
            sources.append(0)
        clusters[number] |= cluster
        sources[number] |= source
        if room > size:
            insort(bins, (room - size, number))
        chosen.append(number)
    return chosen


def pack_documents(documents: DataFrame, capacity: int = 2048, source_slots: int = 8,
                   shard_documents: int = 2000) -> DataFrame:
    """Assign every document to bins of ``capacity`` words.

    ``documents`` needs ``doc_id``, ``text`` and ``source``; other columns are
    ignored.  A document longer than a bin is cut into full pieces, which fill
    bins of their own, and a rest that is packed like any other document.
    Documents with equal text never share a bin, and a bin holds at most
    ``source_slots`` documents of one source.

    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start_word``,
    ``n_words``, ``bin`` and ``place`` (order in the bin).  Null and blank
    texts have no words and get one empty piece without a bin.  Null sources
    count as one source.  Repeated rows are packed as copies.  An empty table
    gives no rows.
    """
    sized = cut_lineage(documents.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"),
        F.xxhash64(text_or_empty(F.col("text"))).alias("cluster")), "packing")
    shards = max(1, -(-sized.count() // shard_documents))

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "cluster", "doc_id"], ascending=[False, True, True], kind="stable")
        rest = (rows["size"] % capacity).to_numpy()
        order = rest.argsort(kind="stable")[::-1]
        order = order[rest[order] > 0]
        cluster = pd.factorize(rows["cluster"])[0]
        source = pd.factorize(rows["source"], use_na_sentinel=False)[0] * source_slots + [
            int(c) % source_slots for c in rows["cluster"]]
        fitted = best_fit(((int(rest[i]), 1 << int(cluster[i]), 1 << int(source[i])) for i in order), capacity)
        bin_of = dict(zip(order.tolist(), fitted, strict=True))
        out, filled, places = [], 0, {}
        for i, (doc_id, size) in enumerate(zip(rows["doc_id"], rows["size"], strict=True)):
            full = int(size) // capacity
            for piece in range(full):
                out.append((doc_id, piece, piece * capacity, capacity, f"{key[0]}-full-{filled}", 0))
                filled += 1
            if i in bin_of:
                place = places[bin_of[i]] = places.get(bin_of[i], -1) + 1
                out.append((doc_id, full, full * capacity, int(rest[i]), f"{key[0]}-{bin_of[i]}", place))
            elif not full:
                out.append((doc_id, 0, 0, 0, None, None))
        packed = pd.DataFrame(out, columns=["doc_id", "piece", "start_word", "n_words", "bin", "place"])
        return packed.astype({"doc_id": "Int64", "place": "Int64"})

    return (sized.withColumn("shard", F.pmod(F.xxhash64("doc_id", "cluster"), F.lit(shards)))
            .groupBy("shard").applyInPandas(pack, COLUMNS))
