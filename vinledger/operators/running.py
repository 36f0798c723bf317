"""Running totals per key that stay balanced when one key is very hot.

A window partitioned by the key alone puts all rows of a hot key in one task.
Instead rows are cut into (key, time bucket) groups: bucket totals come from
a partial aggregate, a small window over one row per (key, bucket) turns them
into offsets, and each group's window starts from its offset (a seed row
sorted before the data rows).  One exchange on (key, bucket) moves the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], value: str,
                  bucket: Column, out: str = "running", prev_out: str | None = None) -> DataFrame:
    """Add the inclusive running sum of ``value`` per ``keys`` in ``order_cols`` order.

    ``bucket`` must not decrease along the order within a key (for example
    the day of the timestamp that leads the order).  ``prev_out``, if given,
    receives the running sum of the row before (0 for a key's first row).
    """
    cols = df.columns
    staged = df.withColumn("__bucket", bucket)
    totals = staged.groupBy(*keys, "__bucket").agg(F.sum(value).alias("__total"))
    wk = (Window.partitionBy(*keys).orderBy("__bucket")
          .rowsBetween(Window.unboundedPreceding, -1))
    row_type = staged.select(F.struct(*[F.col(c) for c in cols]).alias("r")).schema["r"].dataType
    seeds = totals.select(
        *keys, "__bucket", F.lit(0).alias("__seed"),
        F.coalesce(F.sum("__total").over(wk), F.lit(0)).cast("long").alias("__v"),
        F.lit(None).cast(row_type).alias("__r"))
    rows = staged.select(
        *keys, "__bucket", F.lit(1).alias("__seed"), F.col(value).cast("long").alias("__v"),
        F.struct(*[F.col(c) for c in cols]).alias("__r"))
    w = (Window.partitionBy(*keys, "__bucket")
         .orderBy("__seed", *[F.col("__r")[c] for c in order_cols]))
    framed = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out_df = seeds.unionByName(rows).withColumn(out, F.sum("__v").over(framed))
    if prev_out:
        out_df = out_df.withColumn(prev_out, F.lag(out).over(w))
    extra = [out] + ([prev_out] if prev_out else [])
    return (out_df.filter(F.col("__seed") == 1)
            .select(*[F.col("__r")[c].alias(c) for c in cols], *extra))


def highest_before(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], value: str,
                   bucket: Column, out: str) -> DataFrame:
    """Add the greatest ``value`` of all earlier rows per ``keys``, NULL for the first row.

    Rows that tie in ``order_cols`` are taken in order of ``value``.  ``bucket``
    is as in ``running_total``.
    """
    staged = df.withColumn("__bucket", bucket)
    earlier = (Window.partitionBy(*keys).orderBy("__bucket")
               .rowsBetween(Window.unboundedPreceding, -1))
    seeds = (staged.groupBy(*keys, "__bucket").agg(F.max(value).alias("__top"))
             .select(*keys, "__bucket", F.max("__top").over(earlier).alias("__seed")))
    within = (Window.partitionBy(*keys, "__bucket").orderBy(*order_cols, value)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (staged.join(seeds, [*keys, "__bucket"])
            .withColumn(out, F.greatest(F.max(value).over(within), "__seed"))
            .drop("__bucket", "__seed"))
