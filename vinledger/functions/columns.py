"""Column expressions shared by the jobs: text clean-up and calendar keys.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from vinledger.functions import patterns


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.trim(col_of(c), F.lit(patterns.WHITE_SPACE))


def blank_to_null(c: str | Column) -> Column:
    """``regexp_extract`` yields '' on a miss; turn that into NULL."""
    return F.nullif(col_of(c), F.lit(""))


def nan_to_null(c: str | Column) -> Column:
    """Float NaN becomes NULL, so sums skip it as pandas does."""
    return F.nanvl(col_of(c), F.lit(None).cast("double"))


def quarter_label(ts: str | Column) -> Column:
    """Calendar quarter written as '2024Q1'."""
    return F.date_format(col_of(ts), "yyyy'Q'Q")


def iso_week(ts: str | Column) -> Column:
    """ISO-8601 week number, 1-53 (2024-12-30 is week 1)."""
    return F.weekofyear(col_of(ts)).cast("int")


def iso_week_year(ts: str | Column) -> Column:
    """ISO-8601 week-numbering year (2024-12-30 belongs to 2025)."""
    return F.extract(F.lit("YEAROFWEEK"), col_of(ts)).cast("int")


def month_start(ts: str | Column) -> Column:
    return F.trunc(F.to_date(col_of(ts)), "month")


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """Exact difference of two timestamps in seconds, as a double."""
    diff_us = F.timestamp_diff("MICROSECOND", col_of(earlier), col_of(later))
    return diff_us / F.lit(1_000_000.0)


def exact_sum(c: str | Column) -> Column:
    """Sum of doubles that does not depend on row order.

    Values are summed as decimal(38, 6), then cast back to double, so the
    result is the same for any partitioning.  NULLs are skipped.
    """
    return F.sum(col_of(c).cast("decimal(38,6)")).cast("double")


def sum_or_zero(c: str | Column) -> Column:
    """``exact_sum`` that yields 0.0 when every value is NULL."""
    return F.coalesce(exact_sum(c), F.lit(0.0))


#: Decimal digits of every script but ASCII, and their values.
OTHER_DIGITS = "".join(c for c in map(chr, range(128, sys.maxunicode + 1)) if c.isdecimal())
OTHER_DIGIT_VALUES = "".join(str(int(c)) for c in OTHER_DIGITS)


def ascii_digits(digits: Column) -> Column:
    """``digits`` with the decimal digits of other scripts written as 0-9."""
    return F.when(digits.rlike(r"^[0-9]*\z"), digits).otherwise(
        F.translate(digits, OTHER_DIGITS, OTHER_DIGIT_VALUES))
