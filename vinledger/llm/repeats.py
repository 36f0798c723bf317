"""Removal of byte strings that already occur in an earlier document.

Any string of ``window`` bytes has an anchor: its ``GRAM``-byte substring with
the smallest hash.  Equal strings have equal anchors, so only the surroundings
of anchors that several documents hold can repeat.  These surroundings are
gathered by anchor, and merged Burrows-Wheeler transforms find the equal
strings among them.  Equal surroundings are merged within each task before
anything is sent, so passages that very many documents share stay small.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinledger.llm.bwt_merge import END, smallest_holders
from vinledger.llm.text_hash import BASE, BYTE_VALUES, Texts, batches_of, mix, span_hash

GRAM = 24
CHUNK = 500_000
#: Surroundings whose transforms are merged at once; each takes some kilobytes meanwhile.
MOST_STRINGS = 4_000
WHITE_SPACE = b" \t\n\v\f\r"


def _slide(values: np.ndarray, width: int, least) -> np.ndarray:
    """``least`` (minimum or maximum) over every ``width`` neighbours."""
    size = len(values) - width + 1
    step = 1
    while 2 * step <= width:
        values = least(values[:-step], values[step:])
        step *= 2
    return least(values[:size], values[width - step:width - step + size])


def find_anchors(joined: Texts, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions, hashes and text numbers of the anchors of all strings of ``window`` bytes."""
    size, reach = len(joined.data), window - GRAM + 1
    nothing = np.zeros(0, dtype=np.int64)
    if size < window:
        return nothing, nothing.astype(np.uint64), nothing
    at = np.arange(size - GRAM + 1)
    hashes = span_hash(joined.sums(joined.data), at, at + GRAM) | np.uint64(1)
    text = np.repeat(np.arange(len(joined.starts) - 1), np.diff(joined.starts))
    least = _slide(hashes, reach, np.minimum)
    # A string lies within its text if the line feed after the text comes later.
    ends = joined.starts[1:][text[:len(least)]] - 1
    least[np.arange(len(least)) + window > ends] = 0
    edge = np.zeros(reach - 1, dtype=np.uint64)
    chosen = np.flatnonzero(_slide(np.concatenate((edge, least, edge)), reach, np.maximum) == hashes)
    return chosen, hashes[chosen], text[chosen]


def _runs(*sorted_columns: np.ndarray) -> np.ndarray:
    """First index of each run of equal rows."""
    new = np.zeros(len(sorted_columns[0]), dtype=bool)
    new[:1] = True
    for column in sorted_columns:
        new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(new)


def batches_of_groups(sorted_keys: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Ranges of whole groups of equal keys with up to ``most`` rows, or one larger group."""
    starts, low = np.append(_runs(sorted_keys), len(sorted_keys)), 0
    while low < len(sorted_keys):
        fitting = np.searchsorted(starts, low + most, side="right") - 1
        high = int(starts[max(fitting, np.searchsorted(starts, low) + 1)])
        yield low, high
        low = high


def _squeeze(values: np.ndarray) -> bytes:
    """Compressed bytes of an array, the first byte of every value first, then the second, ..."""
    planes = np.ascontiguousarray(values).reshape(-1).view(np.uint8).reshape(-1, values.dtype.itemsize).T
    return zstandard.compress(planes.tobytes(), 3)


def _unsqueeze(values: pd.Series, kind: type) -> np.ndarray:
    """The values of all rows that ``_squeeze`` made; empty rows hold none."""
    size = np.dtype(kind).itemsize
    parts = [np.frombuffer(zstandard.decompress(v), dtype=np.uint8).reshape(size, -1).T.tobytes() for v in values if v]
    return np.frombuffer(b"".join(parts), dtype=kind)


def _packed(bucket: np.ndarray, squeeze: bool = False, **columns: np.ndarray) -> pd.DataFrame:
    """One row per bucket with the bytes of each column's values."""
    order = np.argsort(bucket, kind="stable")
    present, cuts = np.unique(bucket[order], return_index=True)
    to_bytes = _squeeze if squeeze else np.ndarray.tobytes
    return pd.DataFrame({"bucket": present.astype(np.int64)} | {
        name: [to_bytes(part) for part in np.split(values[order], cuts[1:])] for name, values in columns.items()})


def _unpacked(values: pd.Series, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(values), dtype=kind)


def row_hashes(rows: np.ndarray) -> np.ndarray:
    """Hashes of the rows of a byte matrix, equal for equal rows."""
    total = np.zeros(len(rows), dtype=np.uint64)
    for column in range(rows.shape[1]):
        total = total * np.uint64(BASE) + BYTE_VALUES[rows[:, column]]
    return mix(total)


def may_share(rows: np.ndarray, side: int, together: int = 8) -> np.ndarray:
    """Which surroundings can hold a string that another row holds at the same place.

    Strings have ``side`` bytes beside the anchor.  Those that start at some neighbouring
    bytes have all but a few bytes in common, and a row that agrees with no other on these
    holds none of them.
    """
    able = np.zeros(len(rows), dtype=bool)
    for first in range(0, side + 1, together):
        last = min(first + together - 1, side)
        _, kind, count = np.unique(row_hashes(rows[:, last:first + side + GRAM]), return_inverse=True, return_counts=True)
        able |= count[kind] > 1
    return able


def shared_anchors(documents: DataFrame, window: int, buckets: int, homes: int) -> DataFrame:
    """``of`` (doc_id) and packed ``places`` (byte offsets) of the anchors that several documents hold.

    One row per document.  ``homes`` is the number of groups of documents in
    which the places found in all buckets are gathered.
    """
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, ids, found = batch["text"].tolist(), batch["doc_id"].to_numpy(np.int64), []
            for part in batches_of(texts, CHUNK):
                joined = Texts.of(texts[part])
                at, key, text = find_anchors(joined, window)
                found.append((key, ids[part][text], at - joined.starts[text]))
            key, doc, place = (np.concatenate(x) for x in zip(*found, strict=True))
            order = np.argsort(key)
            key, doc, place = key[order], doc[order], place[order]
            first = _runs(key)
            if not len(first):
                continue
            several = np.maximum.reduceat(doc, first) > np.minimum.reduceat(doc, first)
            known = np.repeat(several, np.diff(first, append=len(key)))      # by documents of this task
            sent = ~known
            sent[first] = True
            kind = np.where(known, 1, 0).astype(np.uint8)
            bucket = ((key >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
            yield _packed(bucket[sent], squeeze=True, key=key[sent], doc=doc[sent], place=place[sent].astype(np.int32),
                          known=kind[sent]).assign(more_doc=b"", more_place=b"")
            rest = known & ~sent
            if rest.any():
                yield _packed(doc[rest] % buckets, more_doc=doc[rest], more_place=place[rest].astype(np.int32)).assign(
                    key=b"", doc=b"", place=b"", known=b"")[
                        ["bucket", "key", "doc", "place", "known", "more_doc", "more_place"]]

    def match(rows: pd.DataFrame) -> pd.DataFrame:
        key, doc = _unsqueeze(rows["key"], np.uint64), _unsqueeze(rows["doc"], np.int64)
        place, known = _unsqueeze(rows["place"], np.int32), _unsqueeze(rows["known"], np.uint8)
        order = np.argsort(key)
        key, doc, place, known = key[order], doc[order], place[order], known[order]
        first = _runs(key)
        if len(first):
            several = ((np.maximum.reduceat(doc, first) > np.minimum.reduceat(doc, first))
                       | (np.maximum.reduceat(known, first) > 0))
            held = np.repeat(several, np.diff(first, append=len(key)))
            doc, place = doc[held], place[held]
        doc = np.concatenate((doc, _unpacked(rows["more_doc"], np.int64)))
        place = np.concatenate((place, _unpacked(rows["more_place"], np.int32)))
        if not len(doc):
            return pd.DataFrame({"home": [], "docs": [], "places": []})
        return _packed(doc % homes, squeeze=True, docs=doc, places=place).rename(columns={"bucket": "home"})

    def gather(rows: pd.DataFrame) -> pd.DataFrame:
        doc, place = _unsqueeze(rows["docs"], np.int64), _unsqueeze(rows["places"], np.int32)
        return _packed(doc, places=place).rename(columns={"bucket": "of"})

    return (documents.select("doc_id", "text").mapInPandas(find, "bucket long, key binary, doc binary, place binary, known binary, "
                                        "more_doc binary, more_place binary")
            .groupBy("bucket").applyInPandas(match, "home long, docs binary, places binary")
            .groupBy("home").applyInPandas(gather, "of long, places binary"))


def repeated_spans(texts: DataFrame, window: int, buckets: int) -> DataFrame:
    """``of`` (doc_id) and packed ``spans`` (first and last byte) that repeat an earlier document.

    One row per document; its spans are merged and in order.

    ``texts`` is joined as a left side without a filter, as in
    ``remove_repeats``, so that Spark shuffles the texts once for both joins.
    """
    side = window - GRAM
    width = window + side
    homes = max(8, buckets // 8)      # documents are dealt to these, to gather their spans

    def surroundings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch[batch["places"].notna()]
            if batch.empty:
                continue
            texts, ids, found = batch["text"].tolist(), batch["doc_id"].to_numpy(np.int64), []
            places = [np.frombuffer(p, dtype=np.int32) for p in batch["places"]]
            for part in batches_of(texts, CHUNK):
                joined = Texts.of(texts[part])
                counts = [len(p) for p in places[part]]
                text = np.repeat(np.arange(len(counts)), counts)
                at = np.concatenate(places[part]).astype(np.int64) + joined.starts[text]
                low = np.maximum(at - side, joined.starts[text])
                high = np.minimum(at + window, joined.starts[text + 1] - 1)
                sums = joined.sums(joined.data)
                anchor = span_hash(sums, at, at + GRAM)
                content = mix(span_hash(sums, low, high) + (at - low).astype(np.uint64))
                order = np.lexsort((ids[part][text], content))
                first = _runs(content[order])
                least = np.repeat(ids[part][text][order][first], np.diff(first, append=len(order)))
                own = ids[part][text][order] == least
                keep, gone = order[own], order[~own]
                index = at[keep, None] + np.arange(-side, window)
                strings = np.where((index >= low[keep, None]) & (index < high[keep, None]),
                                   joined.data[np.clip(index, 0, len(joined.data) - 1)], np.uint8(END))
                start = joined.starts[text]
                found.append((anchor[keep], content[keep], ids[part][text][keep], (low - start)[keep],
                              (high - start)[keep], (at - start)[keep], strings))
                if len(gone):
                    names, spans = merge_spans(ids[part][text][gone], np.stack((low - start, high - start), axis=1)[gone])
                    yield _packed(names % buckets, more_doc=names, more=spans).assign(
                        doc=b"", span=b"", strings=b"")[COLUMNS]
            anchor, content, doc, low, high, at, strings = (np.concatenate(x) for x in zip(*found, strict=True))
            if len(anchor):
                # Once more for the whole batch: only the first document's copy is compared with other tasks'.
                order = np.lexsort((doc, content))
                first = _runs(content[order])
                own = doc[order] == np.repeat(doc[order][first], np.diff(first, append=len(order)))
                keep, gone = order[own], order[~own]
                if len(gone):
                    names, spans = merge_spans(doc[gone], np.stack((low, high), axis=1)[gone])
                    yield _packed(names % buckets, more_doc=names, more=spans).assign(
                        doc=b"", span=b"", strings=b"")[COLUMNS]
                anchor, content, doc, low, high, at, strings = (
                    x[keep] for x in (anchor, content, doc, low, high, at, strings))
                bucket = ((anchor >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
                # Both hashes can be had from the strings again, so they aren't sent.
                yield _packed(bucket, squeeze=True, doc=doc,
                              span=np.stack((low, high, at), axis=1).astype(np.int32), strings=strings).assign(
                                  more_doc=b"", more=b"")[COLUMNS]

    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        doc, span = _unsqueeze(rows["doc"], np.int64), _unsqueeze(rows["span"], np.int32).astype(np.int64).reshape(-1, 3)
        strings = _unsqueeze(rows["strings"], np.uint8).reshape(-1, width)
        anchor, content = row_hashes(strings[:, side:side + GRAM]), row_hashes(strings)
        docs, spans = [_unpacked(rows["more_doc"], np.int64)], [_unpacked(rows["more"], np.int64).reshape(-1, 2)]
        if len(anchor):
            order = np.lexsort((doc, content, anchor))
            anchor, content, doc, span = anchor[order], content[order], doc[order], span[order]
            first = _runs(anchor, content)
            run = np.repeat(np.arange(len(first)), np.diff(first, append=len(order)))
            later = doc > doc[first][run]
            docs.append(doc[later])
            spans.append(span[later][:, :2])
            # Only anchors with different surroundings need a closer look.
            groups = _runs(anchor[first])
            several = np.repeat(np.diff(groups, append=len(first)) > 1, np.diff(groups, append=len(first)))
            chosen = np.flatnonzero(several)
            chosen = chosen[may_share(strings[order[first[chosen]]], side)]
            number = np.full(len(first), -1)
            number[chosen] = np.arange(len(chosen))
            rest = np.flatnonzero(~later & (number[run] >= 0))
            held = number[run[rest]]
            # Equal strings share their anchor, so some anchors at a time are enough.
            for low, high in batches_of_groups(anchor[first[chosen]], MOST_STRINGS):
                part = first[chosen[low:high]]
                holders = smallest_holders(strings[order[part]], doc[part], side + 1, window)
                rows_of = slice(*np.searchsorted(held, (low, high)))
                own, at = rest[rows_of], held[rows_of] - low
                start = span[own, 2:] - side + np.arange(side + 1)
                repeated = ((holders[at] < doc[own, None])
                            & (start >= span[own, :1]) & (start + window <= span[own, 1:2]))
                row, column = np.nonzero(repeated)
                if len(row):
                    found = merge_spans(doc[own][row], np.stack((start[row, column], start[row, column] + window), axis=1))
                    docs.append(found[0])
                    spans.append(found[1])
        doc, span = np.concatenate(docs), np.concatenate(spans)
        if not len(doc):
            return pd.DataFrame({"home": [], "docs": [], "spans": []})
        doc, span = merge_spans(doc, span)
        return _packed(doc % homes, squeeze=True, docs=doc, spans=span).rename(columns={"bucket": "home"})

    def gather(rows: pd.DataFrame) -> pd.DataFrame:
        doc, span = merge_spans(_unsqueeze(rows["docs"], np.int64), _unsqueeze(rows["spans"], np.int64).reshape(-1, 2))
        return _packed(doc, spans=span).rename(columns={"bucket": "of"})

    known = texts.where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= window))
    held = shared_anchors(known, window, buckets, homes)
    return (texts.join(held, F.col("doc_id") == F.col("of"), "left")
            .mapInPandas(surroundings, "bucket long, doc binary, span binary, strings binary, "
                                       "more_doc binary, more binary")
            .groupBy("bucket").applyInPandas(settle, "home long, docs binary, spans binary")
            .groupBy("home").applyInPandas(gather, "of long, spans binary"))


COLUMNS = ["bucket", "doc", "span", "strings", "more_doc", "more"]


def merge_spans(doc: np.ndarray, span: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join overlapping and touching spans of the same document."""
    order = np.lexsort((span[:, 0], doc))
    doc, span = doc[order], span[order]
    number = np.cumsum(np.concatenate(([0], doc[1:] != doc[:-1])))
    shift = number * (int(span.max()) + 2)            # keeps documents apart in one running maximum
    reach = np.maximum.accumulate(span[:, 1] + shift)
    first = np.flatnonzero(np.concatenate(([True], span[1:, 0] + shift[1:] > reach[:-1])))
    last = np.append(first[1:], len(doc)) - 1
    return doc[first], np.stack((span[first, 0], (reach - shift)[last]), axis=1)


def long_runs(data: bytes, spans: np.ndarray, min_words: int) -> np.ndarray:
    """The whole words within each span, for spans with at least ``min_words`` of them."""
    runs = []
    for first, last in spans.tolist():
        if first and data[first - 1] not in WHITE_SPACE:          # starts within a word
            while first < last and data[first] not in WHITE_SPACE:
                first += 1
        while first < last and data[first] in WHITE_SPACE:        # stays between the words around the cut
            first += 1
        if last < len(data) and data[last] not in WHITE_SPACE:    # ends within a word
            while first < last and data[last - 1] not in WHITE_SPACE:
                last -= 1
        if len(data[first:last].split()) >= min_words:
            runs.append((first, last))
    return np.array(runs, dtype=np.int64).reshape(-1, 2)


def remove_repeats(documents: DataFrame, window: int = 50, carry: tuple[str, ...] = (),
                   min_words: int = 0) -> DataFrame:
    """Remove every byte covered by a string of ``window`` bytes that an earlier document holds.

    ``documents`` needs ``doc_id`` (long) and ``text``; of the other columns,
    those named in ``carry`` are passed on.  Texts are taken as UTF-8 bytes.  A document is earlier if its
    ``doc_id`` is smaller; strings are judged on the input, so the first
    document always keeps its copy.  With ``min_words``, only runs of at least
    so many whole words are removed, and no part of a word is.

    Returns one row per input row: ``doc_id``, ``rest`` (remaining bytes),
    ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept_sha256``.
    Null and empty texts have no bytes.  Rows that share an id count as one
    document and keep what only they hold.  Rows without an id stay whole.  An
    empty table gives no rows.
    """
    texts = documents.select("doc_id", "text", *carry)
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    spans = repeated_spans(texts, window, max(64, total // 1_500_000))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text, packed in zip(batch["text"], batch["spans"], strict=True):
                data, gone = (text or "").encode(), np.zeros((0, 2), dtype=np.int64)
                if packed is not None:
                    gone = np.frombuffer(packed, dtype=np.int64).reshape(-1, 2)
                    if min_words:
                        gone = long_runs(data, gone, min_words)
                edges = [0, *gone.ravel().tolist(), len(data)]
                rest = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                out.append((rest, len(data), len(data) - len(rest), len(gone), hashlib.sha256(rest).hexdigest()))
            ids = batch[["doc_id", *carry]].astype({"doc_id": "Int64"}).reset_index(drop=True)
            yield pd.concat([ids, pd.DataFrame(
                out, columns=["rest", "n_bytes", "n_removed", "n_spans", "kept_sha256"])], axis=1)

    kinds = dict(documents.dtypes)
    carried = "".join(f"{name} {kinds[name]}, " for name in carry)
    return texts.join(spans, F.col("doc_id") == F.col("of"), "left").select(
        "doc_id", "text", "spans", *carry).mapInPandas(
        cut, f"doc_id long, {carried}rest binary, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
