"""Forecasts and anomaly flags learned from quotes and the ledger.

Everything is computed with Spark aggregates, windows over bounded
per-SKU calendars, and (for demand) Spark ML's distributed linear
regression.  No group of raw rows is gathered in one place: windows see one
row per SKU and day (or week), and per-row features come from the bucketed
as-of join or from windows within one SKU-day.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vinledger.operators.asof import DEFAULT_BUCKET_SECONDS, asof_join
from vinledger.session import cut_lineage

TRAILING_DAYS = (1, 3, 7, 14, 30)
BLEND_WEIGHTS = tuple(i / 10 for i in range(11))


def _day_number(c: str):
    return F.datediff(F.col(c), F.lit("1970-01-01").cast("date"))


def price_features(dedup: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Per quote: the previous price and trailing means over earlier quotes.

    ``mean_<w>d``: mean price of the SKU's quotes in the ``w`` calendar days
    before the quote's day plus the quotes earlier the same day.  All
    features use only quotes with an earlier timestamp.
    """
    q = (dedup.filter(F.col("price_usd").isNotNull() & (F.col("price_usd") > 0))
         .select("sku", "timestamp", "price_usd", F.to_date("timestamp").alias("day")))
    prev = q.select("sku", F.col("timestamp").alias("prev_time"),
                    F.col("price_usd").alias("prev_price"))
    q = asof_join(q, prev, "sku", "timestamp", "prev_time", ["prev_price"], strict=True,
                  bucket_seconds=bucket_seconds, out="prev") \
        .withColumn("prev_price", F.col("prev.prev_price")).drop("prev")

    daily = q.groupBy("sku", "day").agg(F.sum("price_usd").alias("day_sum"),
                                        F.count(F.lit(1)).alias("day_n"))
    wd = Window.partitionBy("sku").orderBy(_day_number("day"))
    trailing = daily.select("sku", "day", *[
        x for w in TRAILING_DAYS for x in (
            F.sum("day_sum").over(wd.rangeBetween(-w, -1)).alias(f"sum_{w}"),
            F.sum("day_n").over(wd.rangeBetween(-w, -1)).alias(f"n_{w}"))])
    # Quotes earlier the same day: a window within one SKU-day.
    win_day = (Window.partitionBy("sku", "day").orderBy("timestamp")
               .rowsBetween(Window.unboundedPreceding, -1))
    q = q.withColumns({"today_sum": F.coalesce(F.sum("price_usd").over(win_day), F.lit(0.0)),
                       "today_n": F.count(F.lit(1)).over(win_day)})
    q = q.join(trailing, ["sku", "day"], "left")
    means = {}
    for w in TRAILING_DAYS:
        total_n = F.coalesce(F.col(f"n_{w}"), F.lit(0)) + F.col("today_n")
        total = F.coalesce(F.col(f"sum_{w}"), F.lit(0.0)) + F.col("today_sum")
        means[f"mean_{w}d"] = F.when(total_n > 0, total / total_n)
    return q.withColumns(means).select("sku", "timestamp", "price_usd", "prev_price",
                                       *means.keys())


def fit_price_blend(features: DataFrame) -> tuple[int, float]:
    """Choose the trailing window and blend weight with the lowest training error.

    predicted = a * prev_price + (1 - a) * mean_<w>d (the previous price
    alone when the mean is missing).  a = 1 is the previous-price baseline
    itself, so the chosen rule never does worse than it on training rows.
    The grid is scored in one aggregate pass.
    """
    rows = features.filter(F.col("prev_price").isNotNull())
    scores = []
    for w in TRAILING_DAYS:
        mean = F.coalesce(F.col(f"mean_{w}d"), F.col("prev_price"))
        for a in BLEND_WEIGHTS:
            pred = F.lit(a) * F.col("prev_price") + F.lit(1 - a) * mean
            scores.append(F.avg(F.abs(pred - F.col("price_usd")) / F.col("price_usd"))
                          .alias(f"w{w}_a{int(a * 10)}"))
    result = rows.agg(*scores).first().asDict()
    best = min(result, key=lambda k: (result[k], -int(k.split("_a")[1])))
    w, a = best[1:].split("_a")
    return int(w), int(a) / 10


def price_forecast(dedup: DataFrame, test_from: str = "2025-01-01 00:00:00",
                   bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Forecast each quote's price from earlier quotes; score on recent ones.

    Learned on quotes before ``test_from``; returns one row per later quote
    that has an earlier quote of its SKU: sku, timestamp, price_usd,
    predicted.
    """
    # Features feed both the fit and the forecast: computed once.
    feats = cut_lineage(price_features(dedup, bucket_seconds), "price-features")
    cutoff = F.lit(test_from).cast("timestamp_ntz")
    w, a = fit_price_blend(feats.filter(F.col("timestamp") < cutoff))
    mean = F.coalesce(F.col(f"mean_{w}d"), F.col("prev_price"))
    predicted = F.lit(a) * F.col("prev_price") + F.lit(1 - a) * mean
    return (feats.filter((F.col("timestamp") >= cutoff) & F.col("prev_price").isNotNull())
            .select("sku", "timestamp", "price_usd", predicted.alias("predicted")))


def weekly_net_quantity(ledger: DataFrame, last_week: str | None = None) -> DataFrame:
    """Net quantity per SKU and week (Monday start), zero-filled between a
    SKU's first traded week and the last week of the ledger."""
    rows = (ledger.filter(F.col("sku").isNotNull())
            .withColumn("week_start", F.to_date(F.date_trunc("week", "timestamp"))))
    weekly = rows.groupBy("sku", "week_start").agg(F.sum("quantity").alias("net_quantity"))
    last = (F.lit(last_week).cast("date") if last_week
            else F.lit(weekly.agg(F.max("week_start")).scalar()))
    firsts = weekly.groupBy("sku").agg(F.min("week_start").alias("first"))
    grid = firsts.select("sku", F.explode(F.sequence("first", last, F.expr("interval 7 days")))
                         .alias("week_start"))
    return (grid.join(weekly, ["sku", "week_start"], "left")
            .withColumn("net_quantity", F.coalesce("net_quantity", F.lit(0)).cast("long")))


def demand_forecast(ledger: DataFrame, holdout_weeks: int = 12) -> DataFrame:
    """Forecast weekly net quantity per SKU from its recent weeks.

    Features per (sku, week): the last four weeks and the 4- and 12-week
    trailing means, all strictly before the week.  A linear regression is fit
    on all but the last ``holdout_weeks`` weeks and applied to those.
    Columns: sku, week_start, net_quantity (actual), forecast,
    baseline (last week's quantity), is_holdout.  The last row of each SKU
    forecasts the coming week, whose actual quantity is NULL.
    """
    past = weekly_net_quantity(ledger)
    last = past.agg(F.max("week_start")).scalar()
    weekly = past.union(past.select("sku").distinct().select(
        "sku", F.date_add(F.lit(last), 7), F.lit(None).cast("long")))
    w = Window.partitionBy("sku").orderBy("week_start")
    feats = weekly.withColumns({
        **{f"lag{k}": F.coalesce(F.lag("net_quantity", k).over(w), F.lit(0)).cast("double")
           for k in (1, 2, 3, 4)},
        "mean4": F.coalesce(F.avg("net_quantity").over(w.rowsBetween(-4, -1)), F.lit(0.0)),
        "mean12": F.coalesce(F.avg("net_quantity").over(w.rowsBetween(-12, -1)), F.lit(0.0)),
    })
    split = F.date_sub(F.lit(last), 7 * (holdout_weeks - 1))
    feats = feats.withColumn("is_holdout", (F.col("week_start") >= split) & F.col("net_quantity").isNotNull())
    cols = ["lag1", "lag2", "lag3", "lag4", "mean4", "mean12"]
    assembled = VectorAssembler(inputCols=cols, outputCol="features").transform(feats)
    model = LinearRegression(featuresCol="features", labelCol="net_quantity",
                             regParam=0.1, elasticNetParam=0.0) \
        .fit(assembled.filter(~F.col("is_holdout") & F.col("net_quantity").isNotNull()))
    scored = model.transform(assembled)
    return scored.select("sku", "week_start", "net_quantity",
                         F.col("prediction").alias("forecast"),
                         F.col("lag1").alias("baseline"), "is_holdout")


def trade_anomaly_flags(ledger: DataFrame, threshold: float = 4.0, min_scale: float = 0.5,
                        accuracy: int = 1000) -> DataFrame:
    """Flag trades whose size or value is far out of line for their SKU and quarter.

    Sizes are compared on a log scale, x = log(1 + |quantity|) (likewise for
    |transaction_value|), since trade sizes are mostly small with rare huge
    ones.  For each (sku, year, quarter) the median of x and the median
    absolute deviation (MAD) come from mergeable quantile sketches
    (``percentile_approx``), so a hot SKU never sits in one task.  The robust
    score is |x - median| / max(1.4826 * MAD, ``min_scale``); the floor keeps
    small or uniform groups from flagging ordinary trades.  With the
    defaults a flagged trade is at least e^2 (about 7.4) times larger or
    smaller than the group's typical trade.

    One row per ledger row with a SKU: trace_id, timestamp, sku, year,
    quarter, quantity, transaction_value, the group's typical quantity and
    value, both scores, unusual_quantity and unusual_value.
    """
    rows = (ledger.filter(F.col("sku").isNotNull())
            .select("trace_id", "timestamp", "sku", "year", "quarter", "quantity",
                    "transaction_value",
                    F.log1p(F.abs("quantity").cast("double")).alias("x_qty"),
                    F.log1p(F.abs("transaction_value")).alias("x_value")))
    # The rows feed two aggregates and two joins: computed once.
    rows = cut_lineage(rows, "anomaly-rows")
    keys = ["sku", "year", "quarter"]
    medians = rows.groupBy(*keys).agg(
        F.percentile_approx("x_qty", 0.5, accuracy).alias("med_qty"),
        F.percentile_approx("x_value", 0.5, accuracy).alias("med_value"))
    dev = rows.join(medians, keys).withColumns({
        "dev_qty": F.abs(F.col("x_qty") - F.col("med_qty")),
        "dev_value": F.abs(F.col("x_value") - F.col("med_value"))})
    mads = dev.groupBy(*keys).agg(
        F.percentile_approx("dev_qty", 0.5, accuracy).alias("mad_qty"),
        F.percentile_approx("dev_value", 0.5, accuracy).alias("mad_value"))
    scored = dev.join(mads, keys)

    def score(d: str, m: str):
        return F.col(d) / F.greatest(F.lit(1.4826) * F.col(m), F.lit(min_scale))

    scored = scored.withColumns({"qty_score": score("dev_qty", "mad_qty"),
                                 "value_score": score("dev_value", "mad_value")})
    return scored.select(
        "trace_id", "timestamp", "sku", "year", "quarter", "quantity", "transaction_value",
        F.expm1("med_qty").alias("typical_quantity"), F.expm1("med_value").alias("typical_value"),
        "qty_score", "value_score",
        (F.col("qty_score") > threshold).alias("unusual_quantity"),
        (F.coalesce(F.col("value_score"), F.lit(0.0)) > threshold).alias("unusual_value"))
