"""Ranked document search against a plain reading of its formula."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from vinledger.llm.search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCUMENTS = "doc_id long, text string, item_id string, score string"


def terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def expected(documents, items, top):
    counts = {doc_id: Counter(terms(text)) for doc_id, text in documents}
    length = {doc_id: sum(held.values()) for doc_id, held in counts.items()}
    n, total = sum(size > 0 for size in length.values()), sum(length.values())
    holders = Counter(term for held in counts.values() for term in held)
    out = set()
    for item_id, text in items:
        scores = []
        for doc_id, held in counts.items():
            norm = 50 + 50 * length[doc_id] * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1)))
                        * (10**9 * held[t] // (1000 * held[t] + 20 * norm)) for t in set(terms(text)) & held.keys())
            if score > 0:
                scores.append((-score, doc_id))
        out |= {(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top], 1)}
    return out


def test_ranking_equals_the_formula(spark):
    draw = random.Random(4)
    words = ["Cat", "cat", "dog", "été", "ÉTÉ", "x1", "sea", "\u00a0", "à", "…", "İ", "fish"] + [f"w{i}" for i in range(60)]
    def text(size):
        return "".join(draw.choice(words) + draw.choice([" ", ", ", "\n", "-", "_"]) for _ in range(size))
    documents = [(i, text(draw.choice([1, 3, 20, 200]))) for i in range(1300)]
    documents += [(2000, None), (2001, ""), (2002, " ,.\n"), (2003, "cat " * 30_000), (2004, "cat"), (2005, "cat")]
    items = [(i, text(12)) for i in range(30)] + [(50, None), (51, ""), (52, "unknownterm"), (53, "CAT cat")]
    df = spark.createDataFrame([(*row, "clash", "clash") for row in documents], DOCUMENTS).repartition(5)
    wanted = expected(documents, items, 7)
    queries = spark.createDataFrame(items, "item_id long, text string")
    for block in (100_000, 300):
        got = rank_documents(df, queries, top=7, block_characters=block).collect()
        assert {tuple(r) for r in got} == wanted and len(got) == len(wanted)


def test_search_of_or_for_nothing_finds_nothing(spark):
    some = spark.createDataFrame([(1, "cat")], "doc_id long, text string")
    item = spark.createDataFrame([(1, "cat")], "item_id long, text string")
    assert rank_documents(some.where("false"), item).count() == 0
    assert rank_documents(some, item.where("false")).count() == 0
    assert rank_documents(some, item.withColumn("text", item.text.substr(9, 9))).count() == 0
