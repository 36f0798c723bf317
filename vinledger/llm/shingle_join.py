"""Near-duplicate documents: an exact Jaccard join on word shingles.

Vertical partitioning: the global order of all shingles is cut into fragments,
which cut each document's shingle set into segments.

1. Sets are cut into more fragments than two similar sets can differ by, so
   similar sets agree on several whole segments.  Each set may therefore leave
   out its most common segments, such as those of a passage that many documents
   hold.  Documents that share one of the others, also by way of others, form a
   block; most documents share none and drop out.
2. Blocks are divided by small bitmaps that hold the parity of each set's shingles.
   They differ in no more bits than the sets do in shingles, so sets whose
   bitmaps differ too much are told apart without their texts.
3. Within a block, the overlaps of each fragment are counted separately for all
   pairs and summed per pair.

Equal sets are compared once, pairs never leave the task that finds them, and
large blocks are compared in parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vinledger.llm.components import among, connected_components, deal_blocks, local_components
from vinledger.llm.text_hash import batches_of, mix, shingles
from vinledger.session import cut_lineage

FRAGMENT = 4096
#: Cells of the table that tells how common segments are.
CELL_BITS = 18
#: Bits of a set's parity bitmap.
PARITY_BITS = 4096


def size_classes(percent: int, largest: int) -> np.ndarray:
    """First set size of each class; similar sets are in the same or in adjacent classes."""
    first = [1]
    while first[-1] <= largest:
        first.append(first[-1] * 100 // percent + 1)
    return np.array([*first, first[-1] * 100 // percent + 1])


def cell_of(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def segment_keys(owner: np.ndarray, value: np.ndarray, percent: int,
                 common: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the segments of each set; two similar sets have a key in common.

    Every set is cut by the scheme of its own size class and by that of the
    class below.  A scheme has more fragments than similar sets can differ in,
    and some to spare.  Fragments that are empty in both sets use up spare ones;
    for each one left, a set drops its most common key by the table ``common``
    (none are dropped without it).  All sets order keys alike, so the rarest key
    that two similar sets share stays in both.  Sets with more empty fragments
    than spare ones also get the keys of a second cut for each.
    """
    sizes = np.bincount(owner) if len(owner) else np.zeros(0, dtype=np.int64)
    if not len(sizes):
        return owner, value
    classes = size_classes(percent, int(sizes.max()))
    own = np.searchsorted(classes, np.maximum(sizes, 1), side="right") - 1
    differ = (classes[1:] - 1) * (100 - percent) // percent
    spare = (differ + 1) // 2
    weight = mix(value ^ np.uint64(0xA5A5A5A5A5A5A5A5))
    owners, keys = [], []
    for scheme in (own, own - 1):
        used = (scheme >= 0) & (differ[np.maximum(scheme, 0)] > 0) & (sizes > 0)
        parts = (differ + spare + 1)[np.maximum(scheme, 0)].astype(np.uint64)
        chosen = used[owner]
        who, high = owner[chosen], value[chosen] >> np.uint64(32)
        if not len(who):
            continue
        part = (high * parts[who]) >> np.uint64(32)
        new = np.flatnonzero(np.concatenate(([True], (who[1:] != who[:-1]) | (part[1:] != part[:-1]))))
        label = mix(scheme.astype(np.uint64) + np.uint64(7))
        key = mix(np.add.reduceat(weight[chosen], new) + mix(part[new] + np.uint64(1)) + label[who[new]])
        who = who[new]
        filled = np.bincount(who, minlength=len(sizes))
        left = spare[np.maximum(scheme, 0)] - (parts.astype(np.int64) - filled)
        if common is not None:
            order = np.lexsort((key, common[cell_of(key)], who))
            place = np.arange(len(who)) - (np.cumsum(filled) - filled)[who]
            order = order[place < (filled - np.maximum(left, 0))[who]]
            who, key = who[order], key[order]
        owners.append(who)
        keys.append(key)
        for doc in np.flatnonzero(used & (left < 0)):
            first, last = np.searchsorted(owner, (doc, doc + 1))
            n = int(parts[doc])
            empty = np.setdiff1d(np.arange(n), ((value[first:last] >> np.uint64(32)) * parts[doc]) >> np.uint64(32))
            again = np.zeros(n, dtype=np.uint64)
            np.add.at(again, ((weight[first:last] >> np.uint64(32)) * parts[doc]) >> np.uint64(32), weight[first:last])
            second = mix(again + mix(np.arange(n, dtype=np.uint64) + np.uint64(1 << 40)) + label[doc])
            both = mix(second[None, :] + mix(empty.astype(np.uint64) + np.uint64(1 << 41))[:, None]).ravel()
            owners.append(np.full(len(both), doc))
            keys.append(both)
    return (np.concatenate(owners), np.concatenate(keys)) if owners else (owner[:0], value[:0])


def link_equal_keys(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First place of each key in sorted order, and links between the owners of equal keys.

    The links (two arrays) join every owner to the smallest one of its component.
    """
    order = np.lexsort((owners, keys))
    keys, owners = keys[order], owners[order]
    new = np.concatenate(([True], keys[1:] != keys[:-1]))
    first = np.flatnonzero(new)
    leader = owners[first][np.cumsum(new) - 1]
    joined = leader != owners
    names, places = np.unique(np.concatenate((owners[joined], leader[joined])), return_inverse=True)
    half = len(places) // 2
    root = names[local_components(places[:half], places[half:], len(names))]
    return order[first], names[root != names], root[root != names]


def shared_cells(keys: np.ndarray) -> bytes:
    """Cells of the keys that occur more than once, and how often, as pairs of integers."""
    found, uses = np.unique(keys, return_counts=True)
    cells = np.bincount(cell_of(found[uses > 1]), weights=uses[uses > 1], minlength=1)
    present = np.flatnonzero(cells)
    return np.stack((present, cells[present].astype(np.int64)), axis=1).tobytes()


def common_segments(packed: DataFrame) -> np.ndarray:
    """How common the keys of each cell are, from the ``cells`` that ``shared_cells`` packed.

    The table has a fixed size.  It only orders keys, so keys that meet in a
    cell change the work, never the result.
    """
    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pairs = np.frombuffer(b"".join(batch["cells"]), dtype=np.int64).reshape(-1, 2)
            cells = np.bincount(pairs[:, 0], weights=pairs[:, 1], minlength=1)
            present = np.flatnonzero(cells)
            yield pd.DataFrame({"cell": present, "uses": cells[present].astype(np.int64)})

    rows = (packed.where("cells IS NOT NULL").select("cells").mapInPandas(unpack, "cell long, uses long")
            .groupBy("cell").agg(F.sum("uses").alias("uses")).toPandas())
    table = np.zeros(1 << CELL_BITS, dtype=np.float32)
    table[rows["cell"].to_numpy(np.int64)] = rows["uses"]
    return table


def share_segment(documents: DataFrame, words: int, percent: int, buckets: int, common: np.ndarray) -> DataFrame:
    """Links ``a``-``b`` between sets (by ``set_id``) that agree on a segment.

    A task links the sets of its own documents and sends each key only once,
    so a segment that very many documents share stays small.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, found = batch["text"].tolist(), []
            for part in batches_of(texts):
                owner, value = shingles(texts[part], words)
                if len(owner):
                    names = set_ids(owner, value)
                    who, keys = segment_keys(owner, value, percent, common)
                    found.append((keys, names[who]))
            if not found:
                continue
            keys, owners = (np.concatenate(x) for x in zip(*found, strict=True))
            if not len(keys):
                continue
            first, a, b = link_equal_keys(keys, owners)
            keys, owners = keys[first], owners[first]
            bucket = ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
            present, cuts = np.unique(bucket, return_index=True)
            rows = [(int(n), k.tobytes(), o.tobytes(), b"", b"") for n, k, o in zip(
                present, np.split(keys, cuts[1:]), np.split(owners, cuts[1:]), strict=True)]
            step = -(-len(a) // max(1, len(rows))) or 1
            for i, at in enumerate(range(0, len(a), step)):
                rows[i] = (*rows[i][:3], a[at:at + step].tobytes(), b[at:at + step].tobytes())
            yield pd.DataFrame(rows, columns=["bucket", "keys", "owners", "a", "b"])

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        keys = np.frombuffer(b"".join(rows["keys"]), dtype=np.uint64)
        owners, a, b = (np.frombuffer(b"".join(rows[c]), dtype=np.int64) for c in ("owners", "a", "b"))
        _, more_a, more_b = link_equal_keys(keys, owners)
        return pd.DataFrame({"a": np.concatenate((a, more_a)), "b": np.concatenate((b, more_b))})

    packed = documents.select("text").mapInPandas(
        cut, "bucket long, keys binary, owners binary, a binary, b binary")
    return packed.groupBy("bucket").applyInPandas(join, "a long, b long")


def set_ids(owner: np.ndarray, value: np.ndarray) -> np.ndarray:
    """A 64-bit id of each text's shingle set; 0 for texts without shingles."""
    new = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
    sums = mix(np.add.reduceat(mix(value), new) + np.diff(new, append=len(owner)).astype(np.uint64))
    out = np.zeros(int(owner[-1]) + 1, dtype=np.int64)
    out[owner[new]] = sums.view(np.int64)
    return out


def block_shingles(texts: list[str | None], words: int) -> tuple[np.ndarray, np.ndarray]:
    """``shingles`` of a whole block, hashed a few texts at a time."""
    owners, values = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.uint64)]
    for part in batches_of(texts):
        owner, value = shingles(texts[part], words)
        owners.append(owner + part.start)
        values.append(value)
    return np.concatenate(owners), np.concatenate(values)


def compare_block(owner: np.ndarray, value: np.ndarray, size: int, percent: int) -> np.ndarray:
    """Which of ``size`` sets are similar: a symmetric matrix, the diagonal excluded."""
    sizes = np.bincount(owner, minlength=size).astype(np.float64)
    names, column, uses = np.unique(value, return_inverse=True, return_counts=True)
    shared = uses[column] > 1
    owner, column = owner[shared], (np.cumsum(uses > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    overlap = np.zeros((size, size), dtype=np.float64)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, FRAGMENT):
        first, last = np.searchsorted(column, (start, start + FRAGMENT))
        member = np.zeros((size, min(FRAGMENT, int(column[-1]) + 1 - start)), dtype=np.float32)
        member[owner[first:last], column[first:last] - start] = 1
        overlap += member @ member.T
    similar = 100 * overlap >= percent * (sizes[:, None] + sizes[None, :] - overlap)
    similar[sizes == 0] = similar[:, sizes == 0] = False
    np.fill_diagonal(similar, False)
    return similar


def deal_tasks(members: DataFrame, weight: Column, most_weight: int, most_documents: int) -> DataFrame:
    """Deal blocks to tasks: small ones together, large ones in pairs of parts."""
    weighed = members.withColumn("weight", weight)
    parts = weighed.groupBy("block").agg(F.ceil(F.greatest(
        F.count("*") / most_documents, F.sum("weight") / most_weight)).alias("parts"))
    tasks = max(64, (weighed.agg(F.sum("weight")).first()[0] or 0) // most_weight)
    alone = members.join(parts, "block").withColumn("alone", F.col("parts") == 1)
    return (deal_blocks(alone, "block", "first_id", "parts")
            .withColumn("task", F.when(F.col("alone"), F.pmod("block", F.lit(tasks)))
                        .otherwise(F.xxhash64("block", "low", "high")))
            .drop("alone"))


def block_edges(rows: pd.DataFrame) -> np.ndarray:
    """First row of each block, and the end of the last; ``rows`` are sorted by block."""
    block = rows[["block", "low", "high"]].to_numpy()
    return np.flatnonzero(np.concatenate((
        [True], (block[1:] != block[:-1]).any(axis=1), [True])))


def divide_blocks(texts: DataFrame, members: DataFrame, words: int, percent: int, most_documents: int) -> DataFrame:
    """The members whose bitmap is close enough to another's, in blocks of such members."""
    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            held = batch["text"].tolist()
            for part in batches_of(held):
                owner, value = shingles(held[part], words)
                count = part.stop - part.start
                odd = np.zeros((count, PARITY_BITS), dtype=np.uint8)
                np.add.at(odd, (owner, (value % np.uint64(PARITY_BITS)).astype(np.int64)), 1)
                yield pd.DataFrame({"first_id": batch["first_id"].iloc[part],
                                    "parity": [row.tobytes() for row in np.packbits(odd & 1, axis=1)]})

    def resemble(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["block", "low", "high", "first_id"], kind="stable")
        ids, sizes = rows["first_id"].to_numpy(), rows["set_size"].to_numpy(np.float64)
        roots, edges = ids.copy(), block_edges(rows)
        for first, last in zip(edges[:-1], edges[1:], strict=True):
            packed = np.frombuffer(b"".join(rows["parity"].iloc[first:last]), dtype=np.uint8)
            signs = 1 - 2 * np.unpackbits(packed.reshape(last - first, -1), axis=1).astype(np.float32)
            differ = (PARITY_BITS - (signs @ signs.T).astype(np.float64)) / 2
            size = sizes[first:last]
            close = (100 + percent) * differ <= (100 - percent) * (size[:, None] + size)
            roots[first:last] = ids[first:last][local_components(*np.nonzero(close), last - first)]
        return pd.DataFrame({"a": ids, "b": roots})

    # Similar sets are in the same or in adjacent size classes, so a block is compared class by class.
    largest = members.agg(F.max("set_size")).first()[0] or 0
    classes = F.array(*[F.lit(int(first)) for first in size_classes(percent, int(largest))])
    size_class = F.size(F.filter(classes, lambda first: first <= F.col("set_size")))
    sized = (members.withColumn("window", F.explode(F.array(size_class - 1, size_class)))
             .withColumn("block", F.xxhash64("block", "window")))
    shared = sized.groupBy("block").count().where("count > 1").select("block")
    dealt = deal_tasks(cut_lineage(sized.join(shared, "block").drop("window"), "sized"),
                       F.lit(1), most_documents, most_documents)
    links = (texts.mapInPandas(draw, "first_id long, parity binary").join(dealt, "first_id")
             .groupBy("task").applyInPandas(resemble, "a long, b long"))
    blocks = connected_components(links).select(F.col("node").alias("first_id"), F.col("component").alias("block"))
    return cut_lineage(members.drop("block").join(blocks, "first_id"), "divided")


def link_documents(documents: DataFrame, words: int = 5, percent: int = 80,
                   most_documents: int = 1000, most_shingles: int = 1_000_000) -> DataFrame:
    """Groups of documents whose shingle sets are similar.

    ``documents`` needs ``doc_id`` (long) and ``text``; other columns are
    ignored.  Words are runs of characters other than ASCII white space, with
    A-Z lower-cased.  Two documents link when their sets of ``words``-word
    shingles have a Jaccard similarity of at least ``percent`` hundredths.

    Returns one row per input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (smallest ``doc_id`` reachable by links) and ``n_links``
    (other documents linked directly).  Null, empty and blank texts have no
    shingles and link with nothing.  Shorter texts count as one shingle.  Rows
    with equal text are linked; rows without an id take part in no group.  An
    empty table gives no rows.
    """
    def profile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, sizes, names, keys = batch["text"].tolist(), [], [], []
            for part in batches_of(texts):
                owner, value = shingles(texts[part], words)
                count = part.stop - part.start
                found = set_ids(owner, value) if len(owner) else np.zeros(0, dtype=np.int64)
                sizes.append(np.bincount(owner, minlength=count))
                names.append(np.pad(found, (0, count - len(found))))
                keys.append(segment_keys(owner, value, percent)[1])
            if not names:
                continue
            cells = np.full(len(batch), None, dtype=object)      # of the whole batch, in its first row
            cells[0] = shared_cells(np.concatenate(keys))
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "n_shingles": np.concatenate(sizes),
                                "set_id": np.concatenate(names), "cells": cells})

    profiled = cut_lineage(documents.select("doc_id", "text").mapInPandas(
        profile, "doc_id long, n_shingles long, set_id long, cells binary"), "shingles")
    common = common_segments(profiled)
    sets = (profiled.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()).groupBy("set_id")
            .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"),
                 F.first("n_shingles").alias("set_size")))
    total = sets.agg(F.sum("set_size")).first()[0] or 0
    buckets = max(64, total * (200 - 2 * percent) // percent // 500_000)
    blocks = connected_components(share_segment(documents, words, percent, buckets, common))
    members = cut_lineage(blocks.join(sets, F.col("node") == F.col("set_id"))
                          .select(F.col("component").alias("block"), "first_id", "copies", "set_size"), "blocks")
    texts = documents.select(F.col("doc_id").alias("first_id"), "text")
    members = divide_blocks(among(texts, "first_id", members, "first_id"), members, words, percent, most_documents)
    dealt = deal_tasks(members, F.col("set_size"), most_shingles, most_documents).drop("set_size")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["block", "low", "high", "first_id"], kind="stable")
        ids, copies, part = (rows[c].to_numpy() for c in ("first_id", "copies", "part"))
        cuts = block_edges(rows)
        links, roots = np.zeros(len(rows), dtype=np.int64), ids.copy()
        for first, last in zip(cuts[:-1], cuts[1:], strict=True):
            similar = compare_block(*block_shingles(rows["text"].iloc[first:last].tolist(), words), last - first, percent)
            if rows["low"].iloc[first] != rows["high"].iloc[first]:
                similar &= part[first:last, None] != part[None, first:last]
            links[first:last] = similar @ copies[first:last]
            roots[first:last] = ids[first:last][local_components(*np.nonzero(similar), last - first)]
        return pd.DataFrame({"first_id": ids, "n": links, "root": roots})

    compared = cut_lineage(
        among(texts, "first_id", members, "first_id")
        .join(dealt, "first_id")
        .dropDuplicates(["first_id", "task", "block", "low", "high"])
        .groupBy("task").applyInPandas(compare, "first_id long, n long, root long"), "compared")
    groups = connected_components(compared.select(F.col("first_id").alias("a"), F.col("root").alias("b")))
    named = (sets.join(compared.groupBy("first_id").agg(F.sum("n").alias("n")), "first_id", "left")
             .join(groups.withColumnRenamed("node", "first_id"), "first_id", "left")
             .select(F.col("set_id").alias("of"), F.coalesce("component", "first_id").alias("component"),
                     (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("links")))
    grouped = F.col("doc_id").isNotNull() & F.col("component").isNotNull()
    return profiled.join(named, F.col("set_id") == F.col("of"), "left").select(
        "doc_id", "n_shingles", F.when(grouped, F.col("component")).otherwise(F.col("doc_id")).alias("component_id"),
        F.when(grouped, F.col("links")).otherwise(0).alias("n_links"))
