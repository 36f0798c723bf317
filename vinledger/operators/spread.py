"""Spread a scan whose rows would keep only a few of the cluster's cores busy.

A Parquet row group is read by one task, however many splits its file has, and
every narrow step after it (regex cutting of whole log files, for instance)
would run in that task too.  When the scan has fewer partitions than the default
parallelism, or one of them holds far more than its share of the rows, the rows
are redistributed round-robin first.  An input that already splits evenly is
left alone, so no shuffle is added for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Times the even share of one core that a partition may hold.
MOST_SHARES = 2


def spread(df: DataFrame) -> DataFrame:
    parallelism, partitions = df.sparkSession.sparkContext.defaultParallelism, df.rdd.getNumPartitions()
    if partitions >= parallelism:
        # No column is read for this: Parquet files name their row counts.
        largest, rows = (df.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n"))
                         .agg(F.max("n"), F.sum("n")).first())
        if not rows or largest * parallelism <= MOST_SHARES * rows:
            return df
    return df.repartition(max(parallelism, partitions))
