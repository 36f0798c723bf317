"""Licence notices in documents: exact phrases and a set-similarity join with templates.

Two searches run over every whole text:

* fixed phrases ("mit license", ...) at any place where their words follow each
  other;
* neighbouring lines that contain most words of a template notice.  This is an exact
  containment join with prefix, length and positional filters: with a
  template's words ordered from the rarest in the corpus to the commonest,
  lines that hold the needed share must hold one of the first few.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vinledger.llm.words import bind, lower_ascii, text_or_empty
from vinledger.session import cut_lineage

#: A word is a run of ASCII letters and digits or non-ASCII characters.
TERM = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that name a licence by themselves, with their labels.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

#: Common licence notices, with their labels.
TEMPLATES = (
    ("mit", "released under the mit license"),
    ("apache", "licensed under the apache license version 2 0"),
    ("gpl", "this work is licensed under the gnu general public license version 3"),
    ("lgpl", "licensed under the gnu lesser general public license version 3"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("cc-by", "licensed under cc by 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license"),
    ("all-rights-reserved", "copyright all rights reserved no part may be reproduced without permission"),
)


def _least(template: str, containment: float) -> int:
    """Fewest of the template's distinct words that a matching line holds."""
    return math.ceil(len(set(template.split())) * containment - 1e-9)


def _signs(template: str, containment: float) -> list[str]:
    """The template's longest words, so many that a matching line must hold one of them."""
    terms = sorted(set(template.split()), key=lambda t: (-len(t), t))
    return terms[:len(terms) - _least(template, containment) + 1]


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def phrase_places(words: Column) -> Column:
    """Places of the fixed phrases in an array of words.

    A struct of ``n_base`` (all places), ``first_word``, ``last_word`` (their
    smallest and largest start, null without any) and ``base_labels`` (array).
    The text is cut before each phrase; the words of the first and last piece
    give the positions.
    """
    cut = " (?=(?:" + "|".join(PHRASES) + ") )"

    def places(text: Column) -> Column:
        return bind(F.split(text, cut), lambda pieces: F.struct(
            (F.size(pieces) - 1).cast("long").alias("n_base"),
            F.when(F.size(pieces) > 1, _spaces(F.get(pieces, F.lit(0)))).cast("long").alias("first_word"),
            F.when(F.size(pieces) > 1, F.size(words) - _spaces(F.element_at(pieces, -1)))
            .cast("long").alias("last_word"),
            F.filter(F.array(*[F.when(text.contains(f" {p} "), F.lit(label)) for p, label in PHRASES.items()]),
                     lambda label: label.isNotNull()).alias("base_labels")))

    return bind(F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" ")), places)


def template_table(documents: DataFrame) -> DataFrame:
    """The templates, one row each: ``template``, ``label`` and its distinct ``terms``."""
    return documents.sparkSession.createDataFrame(
        [(i, label, sorted(set(text.split()))) for i, (label, text) in enumerate(TEMPLATES)],
        "template int, label string, terms array<string>")


def match_templates(blocks: DataFrame, templates: DataFrame, frequency: DataFrame,
                    containment: float) -> DataFrame:
    """The templates that each text block contains, to at least ``containment``.

    One whose words in the block all belong to another counts only if it fits better.

    ``blocks``: ``block`` (id) and ``terms`` (its distinct words among those of
    all templates); ``frequency``: ``term`` and ``uses``.  Returns ``block``,
    ``label`` and ``score``.
    """
    ranked = (
        templates.withColumn("term", F.explode("terms"))
        .join(frequency, "term", "left")
        .groupBy("template", "label")
        .agg(F.sort_array(F.collect_list(F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), "term"))).alias("t"))
        .select("template", "label", F.transform("t", lambda x: x["term"]).alias("wanted"))
        .withColumn("least", F.ceil(F.size("wanted") * F.lit(containment) - 1e-9).cast("int"))
        .select("*", F.posexplode(F.slice("wanted", F.lit(1), F.size("wanted") - F.col("least") + 1)))
        .withColumnsRenamed({"pos": "place", "col": "term"})
    )
    shared = F.array_intersect("wanted", "terms")
    rank = F.struct(F.size("shared").alias("size"), (F.size("shared") / F.size("wanted")).alias("score"), "label", "shared")

    def stands(notice: Column) -> Column:
        better = F.filter("notices", lambda other: (
            (F.struct(other["size"], other["score"]) > F.struct(notice["size"], notice["score"]))
            & (F.size(F.array_except(notice["shared"], other["shared"])) == 0)))
        return F.size(better) == 0

    return (
        blocks.withColumn("term", F.explode("terms")).join(ranked, "term")
        .where(F.size("terms") >= F.col("least"))                    # length filter
        .where(F.size("wanted") - F.col("place") >= F.col("least"))  # positional filter
        .withColumn("shared", shared).where(F.size("shared") >= F.col("least"))
        .groupBy("block").agg(F.collect_set(rank).alias("notices"))     # at most one for each template
        .select("block", F.explode(F.filter("notices", stands)).alias("notice"))
        .select("block", "notice.label", "notice.score")
    )


def scan_licenses(documents: DataFrame, containment: float = 0.8) -> DataFrame:
    """Licence labels of each document.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``n_words``, ``n_base``,
    ``first_word``, ``last_word``, ``base_labels``, ``labels`` (sorted and
    comma-joined) and ``score``, the best share of a template found in two
    neighbouring lines (0 if none reaches ``containment``).

    Null and empty texts have no words and no labels.  Rows are told apart by
    their content, so repeated rows and ids keep a row each.  An empty table
    gives no rows.
    """
    terms = sorted({term for _, text in TEMPLATES for term in text.split()})
    known = F.array(*[F.lit(t) for t in terms])
    fewest = min(_least(text, containment) for _, text in TEMPLATES)
    signs = "|".join(sorted({sign for _, text in TEMPLATES for sign in _signs(text, containment)}))

    def line_terms(line: Column) -> Column:
        return F.array_intersect(F.regexp_extract_all(line, F.lit(TERM), F.lit(0)), known)

    def blocks_of(text: Column) -> Column:
        """Template words of each line together with the next one, as notices may be wrapped."""
        return bind(F.transform(F.split(text, "\n"), line_terms), lambda lines: F.transform(
            lines, lambda line, i: F.sort_array(F.array_union(line, F.coalesce(F.get(lines, i + 1), F.array().cast("array<string>"))))))

    text, words = F.col("text"), F.col("words")
    found = cut_lineage(
        documents.select("doc_id", lower_ascii(text_or_empty(text)).alias("text"))
        .withColumn("words", F.regexp_extract_all(text, F.lit(TERM), F.lit(0)))
        .select(
            "doc_id", F.size("words").cast("long").alias("n_words"),
            F.when(text.contains("license"), phrase_places(words)).alias("places"),
            F.array_intersect(words, known).alias("terms"),
            F.when(text.rlike(signs), F.array_distinct(F.filter(
                blocks_of(text), lambda t: F.size(t) >= fewest))).alias("lines")),
        "licenses")
    frequency = found.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("uses"))
    # Equal lines are matched once, whatever number of documents hold them.
    blocks = (found.select(F.explode("lines").alias("terms")).distinct()
              .withColumn("block", F.to_json("terms")))
    matches = match_templates(blocks, template_table(documents), frequency, containment)
    line_labels = matches.groupBy("block").agg(
        F.collect_set("label").alias("line_labels"), F.max("score").alias("line_score"))
    by_row = (
        found.where(F.size("lines") > 0)
        .withColumn("block", F.explode(F.transform("lines", lambda t: F.to_json(t))))
        .join(line_labels, "block")
        .groupBy("doc_id", "lines")
        .agg(F.array_distinct(F.flatten(F.collect_set("line_labels"))).alias("more_labels"),
             F.max("line_score").alias("best"))
        .withColumnsRenamed({"doc_id": "match_id", "lines": "match_lines"})
    )
    base = F.coalesce(F.col("places.base_labels"), F.array().cast("array<string>"))
    more = F.coalesce("more_labels", F.array().cast("array<string>"))
    return (
        found.join(by_row, F.col("doc_id").eqNullSafe(F.col("match_id"))
                   & (F.col("lines") == F.col("match_lines")), "left")
        .select("doc_id", "n_words", F.coalesce("places.n_base", F.lit(0)).cast("long").alias("n_base"),
                F.col("places.first_word").alias("first_word"), F.col("places.last_word").alias("last_word"),
                F.array_join(F.sort_array(F.array_distinct(base)), ",").alias("base_labels"),
                F.array_join(F.sort_array(F.array_union(base, more)), ",").alias("labels"),
                F.coalesce("best", F.lit(0.0)).alias("score"))
    )
