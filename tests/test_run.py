"""The whole run writes every output, and each run replaces the one before."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import golden
from vinledger import jobs
from vinledger.operators.asof import bucket_seconds_for


def _rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("job", [jobs.region_volume, jobs.ending_inventory, jobs.running_position])
def test_jobs_without_prices_do_not_read_quotes(spark, small_tables, job):
    assert not [f for f in job(spark, small_tables).inputFiles() if "market_prices" in f]


def test_burst_on_a_rare_key_keeps_the_bucket_width(spark):
    busy = spark.range(1000).select(F.lit("busy").alias("k"), F.timestamp_seconds(F.col("id") * 3600).alias("t"))
    burst = spark.range(5).select(F.lit("rare").alias("k"), F.timestamp_seconds(F.lit(7)).alias("t"))
    widths = {bucket_seconds_for(df, "k", "t", rows_per_bucket=10) for df in (busy, busy.union(burst))}
    assert widths == {35_964}
