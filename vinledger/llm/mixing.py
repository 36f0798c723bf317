"""Mixing document sources to target weights by weighted sampling without replacement.

Every source gets a word target from its weight.  A target above the source's
size is met by complete passes over the source first; the rest is a weighted
sample (Efraimidis and Spirakis, 2006): each document draws the key
``-ln(u) / quality``, and documents are taken in key order until the running
sum of their sizes reaches the budget.

The running sum never gathers a source in one task: keys are cut into ranges,
the ranges are summed first, and each range then only orders its own documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vinledger.llm.words import occurrences, text_or_empty, word_count
from vinledger.session import cut_lineage

#: Weights of the sources in code-point order, repeated as often as needed.
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)


def text_quality(text: Column) -> Column:
    """Quality weight from 0.25 to 1: the share of characters that aren't markup or shouting marks."""
    text = text_or_empty(text)
    noise = occurrences(text, "#*$%&|<>!")
    return F.greatest(F.lit(0.25), 1 - 4 * noise / F.greatest(F.length(text), F.lit(1)))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS,
                   share: float = 1.5, max_epochs: float = 2.0) -> DataFrame:
    """Word target of each source.

    ``sizes`` has one row per source: ``source`` (may be null, ordered last)
    and ``source_size``.  The sources share ``share`` times all words by
    weight.  No target exceeds ``max_epochs`` times its source's size; what a
    capped source can't take is shared again among the others.  With the
    sources ordered by the level at which each is capped, the final level is
    the first one that its source isn't capped at.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_cap = Window.orderBy("cap_level", "place").rowsBetween(Window.unboundedPreceding, -1)
    pattern = F.array(*[F.lit(float(w)) for w in weights])
    capped = (
        sizes
        .withColumn("place", F.row_number().over(by_name))
        .withColumn("weight", F.get(pattern, (F.col("place") - 1) % len(weights)))
        .withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("cap_level", F.col("cap") / F.col("weight"))
        .withColumn("words", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("level",
                    (F.col("words") - F.coalesce(F.sum("cap").over(by_cap), F.lit(0.0)))
                    / (F.sum("weight").over(everything)
                       - F.coalesce(F.sum("weight").over(by_cap), F.lit(0.0))))
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("cap_level"), F.struct("cap_level", "level")))
                    .over(everything)["level"])
    )
    return capped.select("source", "source_size", F.least(
        F.col("cap"), F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target"))


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS,
                share: float = 1.5, max_epochs: float = 2.0, seed: int = 17,
                key_ranges: int = 1024) -> DataFrame:
    """How many words the mix takes of each document.

    ``documents`` needs ``doc_id``, ``text`` and ``source``; other columns are
    ignored.  Returns one row per input row: ``doc_id``, ``source``, ``size``
    (words), ``source_size``, ``target`` (its source's), ``copies`` (how often
    the mix holds the document) and ``taken`` (``copies * size``).

    The key depends only on ``doc_id`` and ``seed``, so reruns agree.  A
    document is taken when at least half of it lies within the budget, so a
    source misses its target by half a document at most.  Null and blank texts
    have size 0 and take no words.  A null source is a source of its own.
    Repeated rows count as separate documents.  An empty table gives no rows.
    """
    sized = cut_lineage(documents.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"),
        text_quality(F.col("text")).alias("quality")), "mix")
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    keyed = (
        sized
        .withColumn("key", -F.log(uniform) / F.col("quality"))
        .withColumn("range", F.floor((1 - F.exp(-F.col("key"))) * key_ranges).cast("int"))
    )
    summed = keyed.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    targets = source_targets(summed.groupBy("source").agg(F.sum("range_size").alias("source_size")),
                             weights, share, max_epochs)
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        summed.withColumn("words_before", F.coalesce(F.sum("range_size").over(before), F.lit(0)))
        .alias("r").join(targets.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source")))
        .select(F.col("r.source").alias("range_source"), F.col("range").alias("range_no"),
                "words_before", "source_size", "target")
    )
    within = (Window.partitionBy("source", "range").orderBy("key", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    return (
        keyed.withColumn("range_before", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(ranges, F.col("source").eqNullSafe(F.col("range_source"))
              & (F.col("range") == F.col("range_no")))
        .withColumn("epochs", epochs)
        .withColumn("budget", F.col("target") - F.col("epochs") * F.col("source_size"))
        .withColumn("middle", F.col("words_before") + F.col("range_before") + F.col("size") / 2)
        .withColumn("copies", (F.col("epochs") + (F.col("middle") < F.col("budget")).cast("int")).cast("int"))
        .select("doc_id", "source", "size", "source_size", "target", "copies",
                (F.col("copies") * F.col("size")).cast("long").alias("taken"))
    )
