"""Toxicity scores from a weighted lexicon.

The lexicon is learnt from labelled documents: words and word beginnings that
toxic documents hold far more often than others, each weighted by its log odds.
Texts are folded first, so that look-alike letters and digits standing for
letters don't hide a word.  An Aho-Corasick automaton then finds all entries in
one pass over the text; matches inside an exception phrase don't count.  The
sum of the weights, plain and per word, becomes a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Letters of other scripts, and digits and signs, that stand in for Latin letters.
LOOK_ALIKES = str.maketrans(
    "авеєкмнорстухіјѕԁԛԝαβεικνορτυχ013457@",
    "abeekmhopctyxijsdqwabeikvoptuxoieasta")

#: Harmless phrases that hold words often used as insults.
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "sore loser rule", "pond scum", "soap scum")

NOT_LETTERS = re.compile(r"[\W_]+")


def fold(text: str | None) -> str:
    """Lower-case words of ``text``, look-alikes replaced, one space before and after each."""
    return f" {NOT_LETTERS.sub(' ', (text or '').lower().translate(LOOK_ALIKES))} "


def word_features(word: str, longest: int = 8) -> list[str]:
    """The whole word (with its end) and its beginnings of three characters and more."""
    return [f" {word} ", *(f" {word[:n]}" for n in range(3, min(longest, len(word)) + 1))]


@dataclass(frozen=True)
class Lexicon:
    """Entries with their weights, and the coefficients that turn sums into a probability."""

    weights: dict[str, float]
    coefficients: tuple[float, float, float] = (0.0, 0.0, 0.0)
    exceptions: tuple[str, ...] = EXCEPTIONS


def automaton(lexicon: Lexicon):
    """Aho-Corasick automaton over the lexicon's entries and exception phrases."""
    import ahocorasick

    found = ahocorasick.Automaton()
    for entry, weight in lexicon.weights.items():
        found.add_word(entry, (len(entry), weight))
    for phrase in lexicon.exceptions:
        found.add_word(fold(phrase), (len(fold(phrase)), None))
    if len(found):
        found.make_automaton()
    return found


def evidence(text: str | None, entries) -> tuple[float, float]:
    """Sum of the weights found in ``text``, on a log scale, and the weight per word.

    Several entries may match at one word; the largest weight counts.
    """
    folded = fold(text)
    best: dict[int, float] = {}
    excepted = []
    if len(entries):
        for end, (length, weight) in entries.iter(folded):
            start = end - length + 1
            if weight is None:
                excepted.append((start, end))
            elif weight > best.get(start, 0.0):
                best[start] = weight
    for first, last in excepted:
        for start in [s for s in best if first <= s < last]:
            del best[start]
    total = sum(best.values())
    return math.log1p(total), total / max(1, folded.count(" ") - 1)


def learn_lexicon(labelled: DataFrame, sample_rows: int = 12_000, min_documents: int = 4,
                  min_log_odds: float = 2.0, max_entries: int = 4000) -> Lexicon:
    """Learn a lexicon from ``labelled`` (``doc_id``, ``text``, ``toxic`` 0 or 1).

    At most about ``sample_rows`` rows are used, picked by a hash of
    ``doc_id``.  An entry needs ``min_documents`` toxic documents and
    ``min_log_odds``.  Without labels of both kinds every score is the share
    of toxic labels.
    """
    labelled = labelled.where(F.col("toxic").isin(0, 1)).select("doc_id", "text", F.col("toxic").cast("int"))
    share = min(1.0, sample_rows / max(1, labelled.count()))
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: dict[int, Counter] = {0: Counter(), 1: Counter()}
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                seen[toxic].update({f for word in set(fold(text).split()) for f in word_features(word)})
                seen[toxic][""] += 1     # the documents themselves
            # What no toxic document of this batch holds may still be common in another.
            features = list(seen[0].keys() | seen[1].keys())
            yield pd.DataFrame({"feature": features, "clean": [seen[0][f] for f in features],
                                "toxic": [seen[1][f] for f in features]})

    counted = (sample.mapInPandas(count, "feature string, clean long, toxic long")
               .groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
               .where((F.col("toxic") >= min_documents) | (F.col("feature") == "")))
    totals = counted.where(F.col("feature") == "").first()
    clean, toxic = (totals["clean"], totals["toxic"]) if totals else (0, 0)
    prior = (toxic + 0.5) / (clean + toxic + 1)
    base = (math.log(prior / (1 - prior)), 0.0, 0.0)
    if not clean or not toxic:
        return Lexicon({}, base)
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    entries = (counted.where(F.col("feature") != "").withColumn("weight", odds)
               .where(F.col("weight") >= min_log_odds)
               .orderBy(F.desc(F.col("weight") * F.sqrt("toxic")), "feature").limit(max_entries).collect())
    lexicon = Lexicon({row["feature"]: row["weight"] for row in entries}, base)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = automaton(lexicon)
        for batch in batches:
            rows = [evidence(text, found) for text in batch["text"]]
            yield pd.DataFrame(rows, columns=["total", "density"]).assign(toxic=batch["toxic"].to_numpy())

    rows = sample.mapInPandas(measure, "total double, density double, toxic int").toPandas()
    return Lexicon(lexicon.weights, fit_logistic(rows[["total", "density"]].to_numpy(), rows["toxic"].to_numpy()))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.05) -> tuple[float, float, float]:
    """Intercept and two coefficients by Newton's method, slightly shrunk."""
    x = np.column_stack([np.ones(len(x)), x])
    b, penalty = np.zeros(3), np.diag([1e-6, ridge, ridge])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty, x.T @ (y - p) - penalty @ b)
        b += step
        if np.abs(step).max() < 1e-6:
            break
    return float(b[0]), float(b[1]), float(b[2])


def toxicity(text: Column, lexicon: Lexicon) -> Column:
    """Probability that ``text`` is toxic; null and empty texts count as texts without matches."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        found = automaton(lexicon)
        base, by_total, by_density = lexicon.coefficients
        for texts in batches:
            rows = np.array([evidence(t, found) for t in texts]).reshape(-1, 2)
            odds = base + by_total * rows[:, 0] + by_density * rows[:, 1]
            yield pd.Series(1 / (1 + np.exp(-np.clip(odds, -30, 30))))

    return score(text)


def score_toxicity(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of each document's whole text.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    Repeated rows are scored one by one; an empty table gives no rows.
    """
    return documents.select("doc_id", toxicity(F.col("text"), lexicon).alias("score"))
