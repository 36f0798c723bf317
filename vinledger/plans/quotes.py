"""Market quotes: cleaning, de-duplication and price analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vinledger.plans import sql_fragments as sqlf
from vinledger.functions.columns import (month_start, nan_to_null, quarter_label,
                                         seconds_between)
from vinledger.operators.asof import DEFAULT_BUCKET_SECONDS, asof_join
from vinledger.session import cut_lineage
from vinledger.sinks.parts import part_clean_and_bad

QUOTE_COLUMNS = ["quote_id", "timestamp", "price_usd", "venue", "received_at", "sku"]


def quote_sku(quote_id: str = "quote_id"):
    """SKU of a quote: its ID without the final '-<digits>'; NULL without one.

    The ID has such a suffix if there is text after its last '-', all of it digits (an ID
    of just '-<digits>' gives an empty SKU).  Spark repeats this expression wherever a plan
    uses the SKU, so it does without a regular expression and trims only that short text.
    """
    c = F.col(quote_id)
    last = F.substring_index(c, "-", -1)
    return F.when((F.length(last) > 0) & (F.length(last) < F.length(c))
                  & (F.rtrim(last, F.lit("0123456789")) == ""),
                  F.substring(c, F.lit(1), F.length(c) - F.length(last) - 1))


def market_quotes(market_prices: DataFrame) -> DataFrame:
    """Every quote, NaN prices as NULL, with the SKU derived from its ID."""
    return market_prices.select(
        "quote_id", "timestamp", nan_to_null("price_usd").alias("price_usd"),
        "venue", "received_at", quote_sku().alias("sku"))


def priceable_quotes(quotes: DataFrame) -> DataFrame:
    """Quotes that can price a trade: with a SKU and a time."""
    return quotes.filter(F.col("sku").isNotNull() & F.col("timestamp").isNotNull())


def quote_quarantine(market_prices: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write quotes that can price a trade and the others below ``folder``; returns both.

    The others come with their first failing reason.
    """
    reason = (F.when(F.col("sku").isNull(), F.lit("no_sku"))
              .when(F.col("timestamp").isNull(), F.lit("null_time"))
              .when(F.col("price_usd").isNull(), F.lit("null_price")))
    clean, bad = part_clean_and_bad(market_quotes(market_prices).withColumn("reason", reason), folder,
                                    F.col("reason").isNotNull())
    return clean.select(*QUOTE_COLUMNS), bad.select("quote_id", "timestamp", "price_usd", "reason")


def quote_dedup(quotes: DataFrame) -> DataFrame:
    """One quote per (sku, timestamp): greatest quote_id, then greatest price.

    A partial aggregate; a hot SKU is split across many (sku, timestamp)
    groups, so it does not skew the shuffle.
    """
    best = F.max(F.struct("quote_id", "price_usd")).alias("best")
    return (priceable_quotes(quotes)
            .groupBy("sku", "timestamp")
            .agg(best, F.count(F.lit(1)).alias("n_rows"))
            .select("sku", "timestamp", "best.quote_id", "best.price_usd", "n_rows"))


def latest_quote_per_sku(quotes: DataFrame, cutoff: str | None = "2025-02-01 00:00:00") -> DataFrame:
    """Each SKU's latest quote at or before ``cutoff`` (no cutoff if None)."""
    q = priceable_quotes(quotes)
    if cutoff is not None:
        q = q.filter(F.col("timestamp") <= F.lit(cutoff).cast("timestamp_ntz"))
    return (q.groupBy("sku")
            .agg(F.max(F.struct("timestamp", "quote_id", "price_usd")).alias("q"))
            .select("sku", F.col("q.timestamp").alias("price_time"),
                    F.col("q.price_usd").alias("price_usd"), F.col("q.quote_id").alias("quote_id")))


def quote_daily_ohlc(dedup: DataFrame) -> DataFrame:
    """Daily open, high, low, close and count of quoted prices per SKU."""
    priced = dedup.filter(F.col("price_usd").isNotNull()) \
                  .withColumn("day", F.to_date("timestamp"))
    return priced.groupBy("sku", "day").agg(
        F.min_by("price_usd", "timestamp").alias("open"),
        F.max("price_usd").alias("high"),
        F.min("price_usd").alias("low"),
        F.max_by("price_usd", "timestamp").alias("close"),
        F.count(F.lit(1)).alias("n_quotes"))


def quote_returns(dedup: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Change from each quote to the SKU's previous quote.

    The previous quote is found with the bucketed as-of join (strictly
    earlier), so a hot SKU is spread over many tasks.
    """
    priced = dedup.filter(F.col("price_usd").isNotNull()).select("sku", "timestamp", "price_usd")
    # Both sides of the join read the same quotes: computed once.
    priced = cut_lineage(priced, "priced-quotes")
    prev = priced.select("sku", F.col("timestamp").alias("prev_time"),
                         F.col("price_usd").alias("prev_price"))
    joined = asof_join(priced, prev, "sku", "timestamp", "prev_time", ["prev_price"],
                       strict=True, bucket_seconds=bucket_seconds, out="prev")
    return (joined.filter(F.col("prev").isNotNull())
            .select("sku", "timestamp", "price_usd",
                    F.col("prev.prev_time").alias("prev_time"),
                    F.col("prev.prev_price").alias("prev_price"))
            .withColumn("pct_change",
                        F.when(F.col("prev_price") != 0,
                               F.col("price_usd") / F.col("prev_price") - 1)))


def monthly_price_volatility(returns: DataFrame) -> DataFrame:
    """Per SKU and month: count, mean, sample deviation, min and max of changes."""
    r = returns.filter(F.col("pct_change").isNotNull()).withColumn("month", month_start("timestamp"))
    return r.groupBy("sku", "month").agg(
        F.count(F.lit(1)).alias("n_changes"),
        F.avg("pct_change").alias("mean_change"),
        F.stddev_samp("pct_change").alias("volatility"),
        F.min("pct_change").alias("min_change"),
        F.max("pct_change").alias("max_change"))


def daily_price_grid(dedup: DataFrame, catalog_flat: DataFrame,
                     start: str = "2023-07-01", end: str = "2025-06-30") -> DataFrame:
    """A price per catalog SKU and day, carried forward from the last quote.

    Quotes are first reduced to the last one per (sku, day) by a partial
    aggregate; the carry-forward window then sees one row per SKU and day,
    whatever the quote volume of a SKU.
    """
    skus = catalog_flat.select("sku").filter(F.col("sku").isNotNull()).distinct()
    days = F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date")))
    grid = skus.select("sku", days.alias("day"))
    daily_last = (dedup.withColumn("day", F.to_date("timestamp"))
                  .groupBy("sku", "day")
                  .agg(F.max(F.struct("timestamp", "quote_id", "price_usd")).alias("q")))
    # Quotes before the grid starts seed its first day.
    before = (daily_last.filter(F.col("day") < F.lit(start).cast("date"))
              .groupBy("sku").agg(F.max("q").alias("q"))
              .withColumn("day", F.lit(start).cast("date")))
    inside = daily_last.filter(F.col("day").between(F.lit(start).cast("date"),
                                                    F.lit(end).cast("date")))
    day_quotes = (inside.unionByName(before.select("sku", "day", "q"))
                  .groupBy("sku", "day").agg(F.max("q").alias("q")))
    w = Window.partitionBy("sku").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (grid.join(day_quotes, ["sku", "day"], "left")
            .withColumn("q", F.last("q", ignorenulls=True).over(w))
            .select("sku", "day", F.col("q.timestamp").alias("price_time"),
                    F.col("q.price_usd").alias("price")))


def quote_arrival_lag(market_prices: DataFrame) -> DataFrame:
    """Per venue and delivery day: rows, greatest lag, late and early rows."""
    q = (market_prices.filter(F.col("timestamp").isNotNull())
         .select("venue", F.to_date("received_at").alias("day"),
                 seconds_between("received_at", "timestamp").alias("lag")))
    return q.groupBy("venue", "day").agg(
        F.count(F.lit(1)).alias("n"),
        F.max("lag").alias("max_lag_seconds"),
        F.count(F.when(F.col("lag") > 86_400, F.lit(1))).alias("late_rows"),
        F.count(F.when(F.col("lag") < 0, F.lit(1))).alias("negative_lag"))


def approx_price_quantiles(dedup: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of quoted price per SKU and quarter.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so the
    aggregation is partial and never gathers a group's prices in one place.
    Its rank error is at most 1/accuracy of the group size.
    """
    priced = dedup.filter(F.col("price_usd").isNotNull()) \
                  .withColumn("quarter", quarter_label("timestamp"))
    return (priced.groupBy("sku", "quarter")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("price_usd", [0.25, 0.5, 0.75], accuracy).alias("p"))
            .select("sku", "quarter", "n", F.col("p")[0].alias("p25"),
                    F.col("p")[1].alias("p50"), F.col("p")[2].alias("p75")))


__all__ = [
    "QUOTE_COLUMNS", "market_quotes", "priceable_quotes", "quote_quarantine", "quote_dedup",
    "latest_quote_per_sku", "quote_daily_ohlc", "quote_returns", "monthly_price_volatility",
    "daily_price_grid", "quote_arrival_lag", "approx_price_quantiles",
]


# Reference SQL (DuckDB) stating what the jobs above return.
MARKET_QUOTES_SQL = "WITH" + sqlf.QUOTE_CTES + "\nSELECT * FROM quotes"

QUOTE_DEDUP_SQL = "WITH" + sqlf.QUOTE_CTES + "\nSELECT * FROM dedup"

LATEST_QUOTE_PER_SKU_SQL = ("WITH" + sqlf.QUOTE_CTES + """,
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY sku ORDER BY timestamp DESC) AS r
    FROM dedup WHERE timestamp <= TIMESTAMP '2025-02-01 00:00:00')
SELECT sku, timestamp AS price_time, price_usd, quote_id FROM ranked WHERE r = 1""")

QUOTE_QUARANTINE_SQL = ("WITH" + sqlf.QUOTE_CTES + """
SELECT quote_id, timestamp, price_usd,
       CASE WHEN sku IS NULL THEN 'no_sku'
            WHEN timestamp IS NULL THEN 'null_time'
            ELSE 'null_price' END AS reason
FROM quotes WHERE sku IS NULL OR timestamp IS NULL OR price_usd IS NULL""")

QUOTE_DAILY_OHLC_SQL = ("WITH" + sqlf.QUOTE_CTES + """
SELECT sku, CAST(timestamp AS DATE) AS day, arg_min(price_usd, timestamp) AS open,
       max(price_usd) AS high, min(price_usd) AS low, arg_max(price_usd, timestamp) AS close,
       count(*) AS n_quotes
FROM dedup WHERE price_usd IS NOT NULL GROUP BY 1, 2""")

QUOTE_RETURNS_SQL = ("WITH" + sqlf.QUOTE_CTES + """,
priced AS (
    SELECT sku, timestamp, price_usd,
           lag(timestamp) OVER (PARTITION BY sku ORDER BY timestamp) AS prev_time,
           lag(price_usd) OVER (PARTITION BY sku ORDER BY timestamp) AS prev_price
    FROM dedup WHERE price_usd IS NOT NULL)
SELECT sku, timestamp, price_usd, prev_time, prev_price,
       CASE WHEN prev_price <> 0 THEN price_usd / prev_price - 1 END AS pct_change
FROM priced WHERE prev_time IS NOT NULL""")

DAILY_PRICE_GRID_SQL = ("WITH" + sqlf.QUOTE_CTES + "," + sqlf.CATALOG_CTE + """,
grid AS (
    SELECT s.sku, CAST(d.day AS DATE) AS day, CAST(d.day AS TIMESTAMP) + INTERVAL 1 DAY AS next_day
    FROM (SELECT DISTINCT sku FROM catalog WHERE sku IS NOT NULL) s,
         generate_series(DATE '2023-07-01', DATE '2025-06-30', INTERVAL 1 DAY) d(day))
SELECT g.sku, g.day, q.timestamp AS price_time, q.price_usd AS price
FROM grid g ASOF LEFT JOIN dedup q ON g.sku = q.sku AND g.next_day > q.timestamp""")

QUOTE_ARRIVAL_LAG_SQL = """
WITH q AS (
    SELECT venue, CAST(received_at AS DATE) AS day,
           (epoch_us(received_at) - epoch_us(timestamp)) / 1000000.0 AS lag
    FROM market_prices WHERE timestamp IS NOT NULL)
SELECT venue, day, count(*) AS n, max(lag) AS max_lag_seconds,
       count(*) FILTER (WHERE lag > 86400) AS late_rows,
       count(*) FILTER (WHERE lag < 0) AS negative_lag
FROM q GROUP BY venue, day"""
