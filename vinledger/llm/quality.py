"""Document quality rules whose thresholds follow the corpus.

Fixed rules reject documents that are too short or mostly repetition.  The
other limits are learnt: each measure's quantiles are sketched per language
and source (KLL sketches, merged from all tasks and again from sources to
languages), and a document fails where it lies far outside the spread of its
own group.  Only documents that pass the fixed rules are learnt from.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vinledger.llm.words import WORD, bind, occurrences, text_or_empty
from vinledger.session import cut_lineage

#: Smallest distance above a group's median at which a measure can fail.
#: It keeps groups of nearly equal documents from rejecting harmless ones.
LEAST_MARGIN = {
    "symbols_per_word": 0.1,
    "marks_per_word": 0.1,
    "dup_line_share": 0.1,
    "repeat_share": 0.1,
    "chars_per_word": 1.5,      # the mean of 50 words varies by about this much
}
#: Measures that are 0 in most documents but not in all good ones, so that
#: quartiles don't show their spread.
RARE = ("dup_line_share", "repeat_share")
#: Size parameter of the sketches; it puts the 99th percentile within about 0.3 points.
SKETCH_SIZE = 1000
#: Fewest documents from which a source gets limits of its own.  In smaller
#: ones a few bad documents set the quartiles.
LEAST_DOCUMENTS = 50


def repeated_words(words: Column) -> Column:
    """Words that lie in a 3-word window occurring at least twice in ``words``.

    Windows are hashed and sorted with their positions; equal neighbours are
    repeats.  The windows' words are then counted once each.  Up to a million
    words, hash and position share one integer, which sorts faster.
    """
    def same(ordered: Column, i: Column, key) -> Column:
        return ((key(F.get(ordered, i)) == key(F.get(ordered, i + 1)))
                | (key(F.get(ordered, i)) == key(F.get(ordered, i - 1))))

    def positions(hashes: Column) -> Column:
        starts = F.slice(hashes, 1, F.greatest(F.size(hashes) - 2, F.lit(0)))

        def window(h: Column, i: Column) -> Column:
            return F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2))

        packed = bind(
            F.sort_array(F.transform(starts, lambda h, i: F.shiftleft(F.shiftright(window(h, i), 20), 20)
                                     .bitwiseOR(i.cast("long")))),
            lambda o: F.transform(F.filter(o, lambda w, i: same(o, i, lambda x: F.shiftright(x, 20))),
                                  lambda w: w.bitwiseAND(F.lit((1 << 20) - 1)).cast("int")))
        paired = bind(
            F.sort_array(F.transform(starts, lambda h, i: F.struct(window(h, i).alias("window"), i.alias("at")))),
            lambda o: F.transform(F.filter(o, lambda w, i: same(o, i, lambda x: x["window"])), lambda w: w["at"]))
        return F.sort_array(F.when(F.size(hashes) < 1 << 20, packed).otherwise(paired))

    nothing = F.struct(F.lit(0).alias("covered"), F.lit(0).alias("end"))
    return F.aggregate(
        bind(F.transform(words, lambda w: F.xxhash64(w)), positions), nothing,
        lambda seen, at: F.struct((seen["covered"] + at + 3 - F.greatest(at, seen["end"])).alias("covered"),
                                  (at + 3).alias("end")),
        lambda seen: seen["covered"].cast("long"))


def repeated_lines(text: Column) -> Column:
    """Lines of ``text`` that hold a word and equal an earlier line."""
    return bind(F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)),
                lambda lines: (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"))


def measure(documents: DataFrame) -> DataFrame:
    """Counts and shares of each document's whole text; a null text counts as empty."""
    text = F.col("text")
    counted = (
        documents.select("doc_id", "lang", "source", text_or_empty(F.col("text")).alias("text"))
        .withColumn("words", F.regexp_extract_all(text, F.lit(WORD), F.lit(0)))
        .select(
            "doc_id", "lang", "source",
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            occurrences(text, "#*$%&|<>").alias("n_symbols"),
            repeated_lines(text).alias("n_dup_lines"),
            repeated_words(F.col("words")).alias("n_repeat_words"),
            occurrences(text, "!?").alias("n_marks"),
            F.size(F.split(text, "\n")).alias("n_lines"))
    )
    n_words = F.greatest("n_words", F.lit(1))
    return counted.withColumns({
        "symbols_per_word": F.col("n_symbols") / n_words,
        "marks_per_word": F.col("n_marks") / n_words,
        "dup_line_share": F.col("n_dup_lines") / F.col("n_lines"),
        "repeat_share": F.col("n_repeat_words") / n_words,
        "chars_per_word": F.col("word_chars") / n_words,
    })


def adaptive_limits(measured: DataFrame, spread: float = 4.0) -> DataFrame:
    """One row per language and source with ``limit_<measure>`` for every measure.

    A limit is the upper quartile plus ``spread`` interquartile ranges, and at
    least the margin above the median.  The looser of the source's and its
    language's limit holds, so a small or uniform source isn't judged by
    itself alone; one with fewer than ``LEAST_DOCUMENTS`` documents has only its
    language's limit.  For measures in ``RARE``, a language's limit also lies at
    least three times as far above the median as its 99th percentile.
    """
    def limit(measure: str, tail: bool) -> Column:
        low, middle, high, top = (F.kll_sketch_get_quantile_double(F.col(measure), F.lit(q))
                                  for q in (0.25, 0.5, 0.75, 0.99))
        bounds = [high + spread * (high - low), middle + LEAST_MARGIN[measure]]
        if tail and measure in RARE:
            bounds.append(middle + 3 * (top - middle))
        return F.greatest(*bounds)

    names = list(LEAST_MARGIN)
    by_source = measured.groupBy("lang", "source").agg(
        *[F.kll_sketch_agg_double(F.col(m), F.lit(SKETCH_SIZE)).alias(m) for m in names])
    by_lang = by_source.groupBy("lang").agg(
        *[F.kll_merge_agg_double(F.col(m), F.lit(SKETCH_SIZE)).alias(m) for m in names])
    s = by_source.select("lang", "source", *[
        F.when(F.kll_sketch_get_n_double(F.col(m)) >= LEAST_DOCUMENTS, limit(m, tail=False)).alias(m)
        for m in names]).alias("s")
    g = by_lang.select("lang", *[limit(m, tail=True).alias(m) for m in names]).alias("g")
    return s.join(g, F.col("s.lang").eqNullSafe(F.col("g.lang"))).select(
        F.col("s.lang").alias("limit_lang"), F.col("s.source").alias("limit_source"),
        *[F.greatest(F.col(f"s.{m}"), F.col(f"g.{m}")).alias(f"limit_{m}") for m in names])


def judge_quality(documents: DataFrame, min_words: int = 50, max_repeat_percent: int = 50,
                  spread: float = 4.0) -> DataFrame:
    """Measures and verdict of each document.

    ``documents`` needs ``doc_id``, ``text``, ``lang`` and ``source``; other
    columns are ignored.  Returns one row per input row with the counts
    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words``, then ``base_failed`` (too short or too repetitive) and
    ``kept`` (passes the fixed rules and its group's limits).

    Null and empty texts have no words and fail.  Null languages and sources
    form groups of their own.  An empty table gives no rows.
    """
    measured = cut_lineage(measure(documents), "quality").withColumn(
        "base_failed", (F.col("n_words") < min_words)
        | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
    within = reduce(lambda a, b: a & b, [F.col(m) <= F.col(f"limit_{m}") for m in LEAST_MARGIN])
    return (
        measured.join(adaptive_limits(measured.where(~F.col("base_failed")), spread),
                      F.col("lang").eqNullSafe(F.col("limit_lang"))
                      & F.col("source").eqNullSafe(F.col("limit_source")), "left")
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                "base_failed", (~F.col("base_failed") & F.coalesce(within, F.lit(True))).alias("kept"))
    )
