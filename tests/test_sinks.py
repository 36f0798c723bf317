"""CSV and text sinks read back exactly what was written."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from vinledger.plans.pipeline import same_rows


def test_comparing_tables_reads_each_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def counted(value: int) -> int:
        seen.add(1)
        return value

    rows = spark.range(100).select(F.udf(counted, "long")("id").alias("id"))
    assert same_rows(rows, spark.range(100))
    assert seen.value == 100
    a = spark.createDataFrame([(1, None), (1, None), (2, "x")], "n int, t string")
    assert same_rows(a, a.orderBy("n"))
    assert not same_rows(a, a.distinct()) and not same_rows(a.distinct(), a)
