"""The learned jobs meet their quality bars and stay within their inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vinledger import jobs
from vinledger.plans import models


@pytest.mark.parametrize("table", ["sf0.001", "sf0.01", "odd"])
def test_price_forecast_beats_previous_price(spark, data_root, table):
    inputs = jobs.Inputs(spark, f"{data_root}/{table}")
    forecast = models.price_forecast(inputs.dedup)
    prev = models.price_features(inputs.dedup).select("sku", "timestamp", "prev_price")
    scored = forecast.join(prev, ["sku", "timestamp"]).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(F.col("predicted") - F.col("price_usd")) / F.col("price_usd")).alias("model"),
        F.avg(F.abs(F.col("prev_price") - F.col("price_usd")) / F.col("price_usd")).alias("base"),
        F.min("predicted").alias("lowest"),
        F.min("timestamp").alias("first")).first()
    assert scored.n == forecast.count() > 0
    assert scored.model <= scored.base
    assert scored.lowest > 0
    assert str(scored.first) >= "2025-01-01"


def test_price_features_use_only_earlier_quotes(spark):
    rows = [("S", "2025-01-01 10:00:00", 10.0), ("S", "2025-01-01 11:00:00", 20.0),
            ("S", "2025-01-03 09:00:00", 30.0), ("S", "2025-01-03 09:30:00", 40.0)]
    dedup = spark.createDataFrame(rows, "sku string, ts string, price_usd double").select(
        "sku", F.col("ts").cast("timestamp_ntz").alias("timestamp"), "price_usd")
    feats = {str(r.timestamp): r for r in models.price_features(dedup).collect()}
    assert feats["2025-01-01 10:00:00"].prev_price is None
    assert feats["2025-01-01 11:00:00"].mean_1d == 10.0
    assert feats["2025-01-03 09:00:00"].mean_1d is None          # no quote on 2025-01-02
    assert feats["2025-01-03 09:00:00"].mean_3d == 15.0
    assert feats["2025-01-03 09:30:00"].mean_3d == 20.0
    assert feats["2025-01-03 09:30:00"].prev_price == 30.0


def test_anomaly_flags_pick_out_huge_trades(spark):
    base = [("t%03d" % i, "2024-01-%02d 10:00:00" % (1 + i % 28), "S", 2024, "2024Q1",
             5 + i % 3, 50.0) for i in range(60)]
    # A made-up order far larger than the others in its SKU and quarter.
    base.append(("big", "2024-02-10 10:00:00", "S", 2024, "2024Q1", 40000, 400000.0))
    ledger = spark.createDataFrame(
        base, "trace_id string, ts string, sku string, year int, quarter string, "
              "quantity long, transaction_value double") \
        .withColumn("timestamp", F.col("ts").cast("timestamp_ntz"))
    flags = models.trade_anomaly_flags(ledger).filter("unusual_quantity").collect()
    assert [r.trace_id for r in flags] == ["big"]


def test_demand_forecast_holdout_beats_last_week(spark, data_root):
    inputs = jobs.Inputs(spark, f"{data_root}/sf0.01")
    holdout = models.demand_forecast(inputs.ledger).filter("is_holdout").agg(
        F.avg(F.abs(F.col("forecast") - F.col("net_quantity"))).alias("model"),
        F.avg(F.abs(F.col("baseline") - F.col("net_quantity"))).alias("base")).first()
    assert holdout.model < holdout.base
