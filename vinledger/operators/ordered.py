"""Prefix scans over a global order without funnelling every row into one task.

A window with no ``partitionBy`` sends all rows to a single task.  Here the
rows are first cut into blocks by a range of the leading order key; each block
is scanned by its own task, and only one summary row per block goes through
the small global scan that yields the block offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BLOCK = "__block"


def ordered_scan(df: DataFrame, order_cols: Sequence[str], block: Column,
                 sums: Sequence[str] = (), carry: Sequence[str] = (),
                 rank_col: str | None = None) -> DataFrame:
    """Add global exclusive prefix sums and previous-row values to ``df``.

    * ``order_cols``: the global order; it must be a total order.
    * ``block``: a column that is non-decreasing along the order (for example
      the leading key divided by a block width); rows of one block are
      scanned together.
    * ``sums``: for each column ``c``, adds ``c_before``: the sum of ``c`` over
      all rows strictly before this one (0 for the first).
    * ``carry``: for each column ``c``, adds ``prev_c``: the value of ``c`` on
      the row right before this one (NULL for the first row).
    * ``rank_col``: if given, adds the 1-based global row number.
    """
    order = [F.col(c) for c in order_cols]
    staged = df.withColumn(_BLOCK, block)
    w = Window.partitionBy(_BLOCK).orderBy(*order)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    local = staged.withColumns({
        "__local_rank": F.row_number().over(w),
        **{f"__local_{c}": F.coalesce(F.sum(c).over(before), F.lit(0)) for c in sums},
        **{f"__local_prev_{c}": F.lag(c).over(w) for c in carry},
    })

    order_key = F.struct(*order)
    blocks = staged.groupBy(_BLOCK).agg(
        F.count(F.lit(1)).alias("__block_rows"),
        *[F.sum(c).alias(f"__block_sum_{c}") for c in sums],
        *[F.max_by(F.col(c), order_key).alias(f"__block_last_{c}") for c in carry],
    )
    # One row per block: small enough for a single ordered scan.
    wb = Window.orderBy(_BLOCK)
    wb_before = wb.rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        _BLOCK,
        F.coalesce(F.sum("__block_rows").over(wb_before), F.lit(0)).alias("__rows_before"),
        *[F.coalesce(F.sum(f"__block_sum_{c}").over(wb_before), F.lit(0)).alias(f"__offset_{c}")
          for c in sums],
        *[F.lag(f"__block_last_{c}").over(wb).alias(f"__prev_block_{c}") for c in carry],
    )

    out = local.join(offsets, _BLOCK, "inner")
    new_cols = {f"{c}_before": F.col(f"__offset_{c}") + F.col(f"__local_{c}") for c in sums}
    for c in carry:
        new_cols[f"prev_{c}"] = F.when(F.col("__local_rank") == 1, F.col(f"__prev_block_{c}")) \
                                 .otherwise(F.col(f"__local_prev_{c}"))
    if rank_col:
        new_cols[rank_col] = F.col("__rows_before") + F.col("__local_rank")
    out = out.withColumns(new_cols)
    return out.drop(*[c for c in out.columns if c.startswith("__")])
