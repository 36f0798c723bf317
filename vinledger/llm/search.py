"""Ranked lexical search of a document table, without an index of the documents.

An Aho-Corasick automaton of the items' terms is sent to every task and reads each
text once.  Terms stand between two blanks in it, and so do the words of the
normalised text, so only whole terms match.  That one pass gives each term's
occurrences in each document; the corpus counts follow from it, and a second pass
over these small counts scores the items.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vinledger.session import cut_lineage

#: Letters, digits and all bytes of non-ASCII characters belong to terms; A-Z is lower-cased.
FOLD = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Documents scored at once, and terms whose scores are added at once: such a sum is exact in doubles.
ROWS, TERMS = 512, 4096
NO_ID = np.iinfo(np.int64).max


def folded(text: str | None) -> bytes:
    """The UTF-8 bytes of ``text`` with blanks between its terms."""
    return (text or "").encode().translate(FOLD)


def guarded(terms: bytes) -> str:
    """What the automaton reads: one character for each byte, between two blanks."""
    return f" {terms.decode('latin-1')} "


def item_blocks(items: DataFrame, most_characters: int) -> Iterator[list[tuple]]:
    """Items as (id, terms), in blocks whose texts hold about ``most_characters``."""
    block, size = [], 0
    for item_id, text in items.select("item_id", "text").toLocalIterator():
        terms = sorted(set(folded(text).split()))
        if block and size + len(text or "") > most_characters:
            yield block
            block, size = [], 0
        block.append((item_id, terms))
        size += len(text or "")
    if block:
        yield block


def count_terms(documents: DataFrame, terms: list[bytes]) -> DataFrame:
    """``doc_id``, ``length`` (all terms of the text), and the ``terms`` in it with their ``counts``.

    Terms are named by their place in ``terms``.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for number, term in enumerate(terms):
            automaton.add_word(guarded(term), number)
        automaton.make_automaton()
        for batch in batches:
            lengths, found, counts = [], [], []
            for text in batch["text"]:
                plain = folded(text.as_py())
                lengths.append(len(plain.split()))
                hits = np.fromiter((number for _, number in automaton.iter(guarded(plain))), dtype=np.int32)
                numbers, times = np.unique(hits, return_counts=True)
                found.append(numbers)
                counts.append(times)
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(lengths, pa.int64()),
                 pa.ListArray.from_arrays(ends, pa.array(np.concatenate([*found, ends[:0]]), pa.int32())),
                 pa.ListArray.from_arrays(ends, pa.array(np.concatenate([*counts, ends[:0]]), pa.int64()))],
                ["doc_id", "length", "terms", "counts"])

    return (documents.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(scan if terms else count_nothing, "doc_id long, length long, terms array<int>, counts array<long>"))


def count_nothing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What ``count_terms`` gives when no item has a term."""
    yield from ()


def best(number: np.ndarray, score: np.ndarray, doc: np.ndarray, top: int) -> tuple[np.ndarray, ...]:
    """The ``top`` rows of each item ``number``, highest score first, then smallest document."""
    order = np.lexsort((doc, -score, number))
    number, score, doc = number[order], score[order], doc[order]
    place = np.arange(len(number)) - np.searchsorted(number, number)
    keep = place < top
    return number[keep], score[keep], doc[keep]


def rank_block(documents: DataFrame, items: list[tuple], top: int) -> DataFrame:
    """``rank_documents`` for the items of one block."""
    spark = documents.sparkSession
    terms = sorted({term for _, held in items for term in held})
    place = {term: i for i, term in enumerate(terms)}
    counted = cut_lineage(count_terms(documents, terms), "term-counts")
    n, total = counted.agg(F.count_if(F.col("length") > 0), F.sum("length")).first()
    weights = np.zeros(len(terms), dtype=np.int64)
    for term, holders in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * n + 2) / (2 * holders + 1)))
    # Which item (column) holds which term (row).
    held = np.array([(place[t], i) for i, (_, held) in enumerate(items) for t in held], dtype=np.int64).reshape(-1, 2)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = (np.zeros(0, dtype=np.int64),) * 3
        least = np.ones(len(items), dtype=np.int64)      # scores that may still enter an item's best
        holds = np.zeros((len(terms), len(items)))
        holds[held[:, 0], held[:, 1]] = 1
        for whole in batches:
            for first in range(0, whole.num_rows, ROWS):
                batch = whole.slice(first, ROWS)
                docs = batch["doc_id"].fill_null(NO_ID).to_numpy()
                norm = 50 + (50 * batch["length"].to_numpy() * n) // total
                row = np.repeat(np.arange(len(docs)), batch["terms"].value_lengths().to_numpy())
                term, count = batch["terms"].flatten().to_numpy(), batch["counts"].flatten().to_numpy()
                value = weights[term] * ((1_000_000_000 * count) // (1000 * count + 20 * norm[row]))
                sums = np.zeros((len(docs), len(items)), dtype=np.int64)
                for low in range(0, len(terms), TERMS):
                    part = holds[low:low + TERMS]
                    here = (term >= low) & (term < low + TERMS)
                    values = np.zeros((len(docs), len(part)))
                    values[row[here], term[here] - low] = value[here]
                    sums += (values @ part).astype(np.int64)
                at, item = np.nonzero(sums >= least)
                kept = best(*(np.concatenate(pair) for pair in zip(kept, (item, sums[at, item], docs[at]), strict=True)), top)
                full = np.bincount(kept[0], minlength=len(items)) == top
                last = np.searchsorted(kept[0], np.arange(len(items)), side="right") - 1
                least[full] = kept[1][last[full]]
        number, value, doc = kept
        yield pa.RecordBatch.from_arrays(
            [pa.array(number), pa.array(value), pa.array(doc, mask=doc == NO_ID)], ["item", "score", "doc_id"])

    ids = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(items)], "item long, item_id long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (counted.where(F.size("terms") > 0).mapInArrow(score, "item long, score long, doc_id long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score"))


def rank_documents(documents: DataFrame, items: DataFrame, top: int = 50,
                   block_characters: int = 100_000) -> DataFrame:
    """The ``top`` documents of each item: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    ``documents`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and ``text``;
    other columns are ignored.  A term is a run of letters, digits and non-ASCII
    characters.  Scores follow BM25 with k1 = 2 and b = 0.5 in whole numbers, so they
    don't depend on the order of additions.

    Only scores above 0 count; equal ones go by ``doc_id``, nulls last.  Null and
    empty texts hold no terms.  Repeated items are ranked one by one.  Texts are read
    whole, whatever their length.

    Items are searched in blocks of about ``block_characters``, so the automaton sent
    to the tasks has a bound; each block reads the documents once.
    """
    found = [rank_block(documents, block, top) for block in item_blocks(items, block_characters)]
    if not found:
        return documents.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out
