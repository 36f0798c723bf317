"""Column expressions on the words of a text, shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def text_or_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased, for comparing ASCII words.

    Other letters may change case too, but never into ASCII: texts with the
    two characters whose lower case is ASCII take the slower exact way.
    """
    exact = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.when(text.contains("\u212a") | text.contains("\u0130"), exact).otherwise(F.lower(text))


def word_count(text: Column) -> Column:
    """Number of words of ``text``; 0 for null."""
    return F.regexp_count(text_or_empty(text), F.lit(WORD)).cast("long")


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, computing ``value`` once per row however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def occurrences(text: Column, characters: str) -> Column:
    """How many code points of ``text`` are among the ASCII ``characters``."""
    size = F.octet_length(text)
    count = sum((size - F.octet_length(F.replace(text, F.lit(c), F.lit(""))) for c in characters), F.lit(0))
    any_of = "[" + "".join("\\" + c for c in characters) + "]"
    return F.when(text.rlike(any_of), count).otherwise(0).cast("long")
