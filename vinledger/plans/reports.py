"""Reports over the ledger: regions, brands, inventory and volumes.

Sums of money are taken as exact decimals and cast back to double, so a
report does not change with the number of partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vinledger.functions.columns import exact_sum, iso_week, iso_week_year, sum_or_zero
from vinledger.plans import sql_fragments as sqlf

SELL, BUY = "sell", "buy"


def region_volume(ledger: DataFrame) -> DataFrame:
    """Net quantity (sells minus buys) per SKU, year, quarter and region."""
    keys = ["sku", "year", "quarter", "region_id", "region_name"]
    return (ledger.dropna(subset=keys)
            .groupBy(*keys).agg(F.sum("quantity").alias("quantity")))


def top_region_per_sku(volume: DataFrame) -> DataFrame:
    """The region with the largest net quantity per (sku, year, quarter).

    Ties go to the lowest region_id, then region_name.  Spark plans the
    ``row_number() == 1`` filter as a group limit, keeping one row per group
    before the final sort.
    """
    w = (Window.partitionBy("sku", "year", "quarter")
         .orderBy(F.desc("quantity"), F.asc("region_id"), F.asc("region_name")))
    return (volume.withColumn("rn", F.row_number().over(w))
            .filter(F.col("rn") == 1).drop("rn"))


def _in_brand_window(ledger: DataFrame, year: int, last_week: int, action: str) -> DataFrame:
    return (ledger
            .filter((F.col("year") == year) & (F.col("week") <= last_week)
                    & (F.col("action") == action))
            .dropna(subset=["brand_id", "brand_name", "sku"]))


def brand_window_trades(trades: DataFrame, year: int = 2024, last_week: int = 21,
                        action: str = SELL) -> DataFrame:
    """Trades that ``brand_ranking`` ranks; only these need a price."""
    return trades.filter((F.year("timestamp") == year) & (iso_week("timestamp") <= last_week)
                         & (F.col("action") == action))


def brand_ranking(ledger: DataFrame, year: int = 2024, last_week: int = 21,
                  action: str = SELL) -> DataFrame:
    """Brand-SKU pairs ranked by sales value within the given weeks.

    ``week`` is the ISO week and ``year`` the calendar year, so the last days
    of December that fall in ISO week 1 are included.  The ranking is a
    global order over one row per brand-SKU pair, which is bounded by the
    catalog size.
    """
    sums = (_in_brand_window(ledger, year, last_week, action)
            .groupBy("brand_id", "brand_name", "sku")
            .agg(sum_or_zero("transaction_value").alias("transaction_value")))
    w = Window.orderBy(F.desc("transaction_value"), F.asc("brand_id"), F.asc("sku"))
    return sums.select(F.row_number().over(w).cast("int").alias("rank"),
                       "brand_id", "brand_name", "sku", "transaction_value")


def top_brands(ranking: DataFrame, k: int = 2) -> DataFrame:
    """The ``k`` highest-ranked brand-SKU pairs."""
    return ranking.filter(F.col("rank") <= k)


def brand_headline(top: DataFrame) -> DataFrame:
    """One sentence naming the top brands and their sales values."""
    ordered = top.agg(F.sort_array(F.collect_list(
        F.struct("rank", "brand_name", F.format_string("%.2f", "transaction_value").alias("v"))))
        .alias("items"))
    names = F.array_join(F.transform("items", lambda x: x["brand_name"]), " and ")
    values = F.array_join(F.transform("items", lambda x: x["v"]), " and $")
    return ordered.select(F.concat(
        F.lit("The top two most profitable brands are "), names,
        F.lit(" with total revenues of $"), values, F.lit(".")).alias("headline"))


def ending_inventory(ledger: DataFrame, watchlist: DataFrame,
                     cutoff: str = "2025-02-01 00:00:00") -> DataFrame:
    """Net stock per watched SKU before ``cutoff``, in watch-list order.

    The watch list is joined first, so only watched SKUs are aggregated.
    """
    rows = (ledger.filter((F.col("timestamp") < F.lit(cutoff).cast("timestamp_ntz"))
                          & F.col("sku").isNotNull())
            .join(watchlist.select("position", "sku"), "sku"))
    return (rows.groupBy("position", "sku")
            .agg(F.sum("quantity").alias("ending_inventory"))
            .orderBy("position"))


def ending_inventory_all(ledger: DataFrame, cutoff: str = "2025-02-01 00:00:00") -> DataFrame:
    """Net stock and row count for every traded SKU before ``cutoff``."""
    return (ledger.filter((F.col("timestamp") < F.lit(cutoff).cast("timestamp_ntz"))
                          & F.col("sku").isNotNull())
            .groupBy("sku").agg(F.sum("quantity").alias("ending_inventory"),
                                F.count(F.lit(1)).alias("n_rows")))


def inventory_ageing(ledger: DataFrame, cutoff: str = "2025-02-01 00:00:00") -> DataFrame:
    """Net stock at ``cutoff`` per SKU and the day it came in, oldest stock leaving first.

    What is left are the units that came in last.  So each day keeps what the days after
    it don't account for.  The window runs over one row per SKU and day.
    """
    end = F.lit(cutoff).cast("timestamp_ntz")
    days = (ledger.filter((F.col("timestamp") < end) & F.col("sku").isNotNull())
            .groupBy("sku", F.to_date("timestamp").alias("day"))
            .agg(F.sum(F.greatest("quantity", F.lit(0))).alias("came_in"), F.sum("quantity").alias("net")))
    later = Window.partitionBy("sku").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("net").over(Window.partitionBy("sku")) - F.coalesce(F.sum("came_in").over(later), F.lit(0))
    return (days.withColumn("quantity", F.least("came_in", left)).filter("quantity > 0")
            .select("sku", "day", "quantity", F.date_diff(F.to_date(end), "day").alias("age_days")))


def brand_quarter_sales(ledger: DataFrame) -> DataFrame:
    """Sales value, quantity and trade counts per brand and quarter."""
    sells = ledger.filter(F.col("action") == SELL).dropna(subset=["brand_id", "brand_name"])
    return sells.groupBy("brand_id", "brand_name", "year", "quarter").agg(
        sum_or_zero("transaction_value").alias("sales_value"),
        F.sum("quantity").alias("quantity"),
        F.count(F.lit(1)).alias("n_trades"),
        F.count(F.when(F.col("transaction_value").isNull(), F.lit(1))).alias("unpriced_trades"))


def top_brands_per_quarter(ledger: DataFrame, k: int = 2) -> DataFrame:
    """For each quarter, the top ``k`` brand-SKU pairs by sales value."""
    sells = ledger.filter(F.col("action") == SELL).dropna(subset=["brand_id", "brand_name", "sku"])
    sums = (sells.groupBy("year", "quarter", "brand_id", "brand_name", "sku")
            .agg(sum_or_zero("transaction_value").alias("transaction_value")))
    w = (Window.partitionBy("year", "quarter")
         .orderBy(F.desc("transaction_value"), F.asc("brand_id"), F.asc("sku")))
    return (sums.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= k)
            .select("year", "quarter", "rank", "brand_id", "brand_name", "sku",
                    "transaction_value"))


def brand_market_share(brand_sales: DataFrame) -> DataFrame:
    """Each brand's share of the quarter's total sales value."""
    # One row per brand and quarter, so the quarter window stays small.
    total = (F.sum(F.col("sales_value").cast("decimal(38,6)"))
             .over(Window.partitionBy("year", "quarter")).cast("double"))
    return (brand_sales.withColumn("total", total)
            .select("brand_id", "brand_name", "year", "quarter", "sales_value",
                    F.when(F.col("total") != 0, F.col("sales_value") / F.col("total"))
                     .alias("share")))


def sku_daily_trade_summary(ledger: DataFrame) -> DataFrame:
    """Per SKU and day: buy and sell counts and quantities, net and value."""
    rows = ledger.filter(F.col("sku").isNotNull()).withColumn("day", F.to_date("timestamp"))
    is_buy, is_sell = F.col("action") == BUY, F.col("action") == SELL
    return rows.groupBy("sku", "day").agg(
        F.count(F.when(is_buy, F.lit(1))).alias("n_buys"),
        F.count(F.when(is_sell, F.lit(1))).alias("n_sells"),
        F.coalesce(-F.sum(F.when(is_buy, F.col("quantity"))), F.lit(0)).alias("buy_quantity"),
        F.coalesce(F.sum(F.when(is_sell, F.col("quantity"))), F.lit(0)).alias("sell_quantity"),
        F.sum("quantity").alias("net_quantity"),
        sum_or_zero("transaction_value").alias("value"),
        F.count(F.when(F.col("market_price").isNull(), F.lit(1))).alias("unpriced"))


def rolling_7d_volume(daily: DataFrame) -> DataFrame:
    """Trailing seven-day volume per SKU on each day it trades.

    A range window over day numbers; it sees one row per SKU and day, so its
    size per SKU is bounded by the calendar, not by trade volume.
    """
    day_no = F.datediff(F.col("day"), F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("sku").orderBy(day_no).rangeBetween(-6, 0)
    return daily.select(
        "sku", "day",
        F.sum(F.col("buy_quantity") + F.col("sell_quantity")).over(w).alias("volume_7d"),
        F.sum("net_quantity").over(w).alias("net_7d"),
        F.count(F.lit(1)).over(w).cast("int").alias("active_days_7d"))


def category_week_volume(ledger: DataFrame) -> DataFrame:
    """Sell and buy quantity and value per product category and ISO week."""
    rows = (ledger.filter(F.col("product_category_id").isNotNull())
            .withColumns({"iso_year": iso_week_year("timestamp"),
                          "iso_week": iso_week("timestamp")}))
    is_buy, is_sell = F.col("action") == BUY, F.col("action") == SELL
    return rows.groupBy("product_category_id", "product_category_name", "iso_year",
                        "iso_week").agg(
        F.coalesce(F.sum(F.when(is_sell, F.col("quantity"))), F.lit(0)).alias("sell_quantity"),
        F.coalesce(-F.sum(F.when(is_buy, F.col("quantity"))), F.lit(0)).alias("buy_quantity"),
        sum_or_zero("transaction_value").alias("value"))


def country_quarter_volume(ledger: DataFrame) -> DataFrame:
    """Net quantity and values per country and region by quarter, with subtotals.

    One aggregation with grouping sets: (country, region, quarter) rows and
    (country, quarter) subtotals whose region columns are NULL.
    """
    rows = ledger.filter(F.col("country_id").isNotNull() & F.col("region_id").isNotNull())
    region_keys = ["country_id", "country_name", "region_id", "region_name", "year", "quarter"]
    country_keys = ["country_id", "country_name", "year", "quarter"]

    def value_of(action: str):
        picked = F.when(F.col("action") == action, F.col("transaction_value"))
        return F.coalesce(exact_sum(picked), F.lit(0.0))

    return (rows.groupingSets([region_keys, country_keys], *region_keys)
            .agg(F.sum("quantity").alias("quantity"),
                 value_of(SELL).alias("sell_value"),
                 value_of(BUY).alias("buy_value")))


def heavy_hitter_skus(orders: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` SKUs with the most parsed orders, with their counts.

    Counts are exact: a partial aggregate per SKU is cheap because the number
    of SKUs is small next to the number of orders, and exact counts meet any
    error bound an estimate would.  The top ``k`` are taken with a bounded
    top-k (``TakeOrderedAndProject``), not a full sort.
    """
    counts = orders.groupBy("sku").agg(F.count(F.lit(1)).alias("est_orders"))
    top = counts.orderBy(F.desc("est_orders"), F.asc("sku")).limit(k)
    w = Window.orderBy(F.desc("est_orders"), F.asc("sku"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "sku", "est_orders")


# Reference SQL (DuckDB) stating what the jobs above return.
REGION_VOLUME_SQL = ("WITH" + sqlf.LEDGER_CTES + """
SELECT sku, year, quarter, region_id, region_name, sum(quantity) AS quantity
FROM ledger
WHERE sku IS NOT NULL AND year IS NOT NULL AND quarter IS NOT NULL
  AND region_id IS NOT NULL AND region_name IS NOT NULL
GROUP BY sku, year, quarter, region_id, region_name""")

TOP_REGION_PER_SKU_SQL = ("WITH" + sqlf.LEDGER_CTES + """,
volume AS (
    SELECT sku, year, quarter, region_id, region_name, sum(quantity) AS quantity
    FROM ledger
    WHERE sku IS NOT NULL AND year IS NOT NULL AND quarter IS NOT NULL
      AND region_id IS NOT NULL AND region_name IS NOT NULL
    GROUP BY sku, year, quarter, region_id, region_name),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY sku, year, quarter
                                 ORDER BY quantity DESC, region_id, region_name) AS r
    FROM volume)
SELECT sku, year, quarter, region_id, region_name, quantity FROM ranked WHERE r = 1""")

_BRAND_RANKING_CTES = sqlf.LEDGER_CTES + f""",
brand_sums AS (
    SELECT brand_id, brand_name, sku, {sqlf.money_sum('transaction_value')} AS transaction_value
    FROM ledger
    WHERE year = 2024 AND week <= 21 AND action = 'sell'
      AND brand_id IS NOT NULL AND brand_name IS NOT NULL AND sku IS NOT NULL
    GROUP BY brand_id, brand_name, sku),
ranking AS (
    SELECT CAST(row_number() OVER (ORDER BY transaction_value DESC, brand_id, sku) AS INTEGER)
               AS rank, brand_id, brand_name, sku, transaction_value
    FROM brand_sums)"""

BRAND_RANKING_SQL = "WITH" + _BRAND_RANKING_CTES + "\nSELECT * FROM ranking"

TOP_TWO_BRANDS_SQL = "WITH" + _BRAND_RANKING_CTES + "\nSELECT * FROM ranking WHERE rank <= 2"

ENDING_INVENTORY_SQL = ("WITH" + sqlf.LEDGER_CTES + """
SELECT w.position, l.sku, sum(l.quantity) AS ending_inventory
FROM ledger l JOIN watchlist w ON l.sku = w.sku
WHERE l.timestamp < TIMESTAMP '2025-02-01 00:00:00'
GROUP BY w.position, l.sku""")

ENDING_INVENTORY_ALL_SQL = ("WITH" + sqlf.LEDGER_CTES + """
SELECT sku, sum(quantity) AS ending_inventory, count(*) AS n_rows
FROM ledger
WHERE timestamp < TIMESTAMP '2025-02-01 00:00:00' AND sku IS NOT NULL
GROUP BY sku""")

INVENTORY_AGEING_SQL = ("WITH" + sqlf.LEDGER_CTES + """,
days AS (
    SELECT sku, CAST(timestamp AS DATE) AS day, sum(greatest(quantity, 0)) AS came_in, sum(quantity) AS net
    FROM ledger WHERE timestamp < TIMESTAMP '2025-02-01 00:00:00' AND sku IS NOT NULL AND quantity IS NOT NULL
    GROUP BY 1, 2),
rest AS (
    SELECT d.sku, d.day, d.came_in,
           (SELECT sum(net) FROM days a WHERE a.sku = d.sku)
           - coalesce((SELECT sum(came_in) FROM days l WHERE l.sku = d.sku AND l.day > d.day), 0) AS remaining
    FROM days d)
SELECT sku, day, CAST(least(came_in, remaining) AS BIGINT) AS quantity,
       CAST(DATE '2025-02-01' - day AS INTEGER) AS age_days
FROM rest WHERE came_in > 0 AND remaining > 0""")

BRAND_HEADLINE_SQL = ("WITH" + _BRAND_RANKING_CTES + """
SELECT 'The top two most profitable brands are '
       || coalesce(string_agg(brand_name, ' and ' ORDER BY rank), '')
       || ' with total revenues of $'
       || coalesce(string_agg(printf('%.2f', transaction_value), ' and $' ORDER BY rank), '')
       || '.' AS headline
FROM ranking WHERE rank <= 2""")

_BRAND_QUARTER_CTES = sqlf.LEDGER_CTES + f""",
brand_quarter AS (
    SELECT brand_id, brand_name, year, quarter,
           {sqlf.money_sum('transaction_value')} AS sales_value,
           sum(quantity) AS quantity, count(*) AS n_trades,
           count(*) FILTER (WHERE transaction_value IS NULL) AS unpriced_trades
    FROM ledger
    WHERE action = 'sell' AND brand_id IS NOT NULL AND brand_name IS NOT NULL
    GROUP BY brand_id, brand_name, year, quarter)"""

BRAND_QUARTER_SALES_SQL = "WITH" + _BRAND_QUARTER_CTES + "\nSELECT * FROM brand_quarter"

BRAND_MARKET_SHARE_SQL = ("WITH" + _BRAND_QUARTER_CTES + """,
totals AS (
    SELECT year, quarter, CAST(sum(CAST(sales_value AS DECIMAL(38,6))) AS DOUBLE) AS total
    FROM brand_quarter GROUP BY year, quarter)
SELECT b.brand_id, b.brand_name, b.year, b.quarter, b.sales_value,
       CASE WHEN t.total <> 0 THEN b.sales_value / t.total END AS share
FROM brand_quarter b JOIN totals t USING (year, quarter)""")

TOP_BRANDS_PER_QUARTER_SQL = ("WITH" + sqlf.LEDGER_CTES + f""",
sums AS (
    SELECT year, quarter, brand_id, brand_name, sku,
           {sqlf.money_sum('transaction_value')} AS transaction_value
    FROM ledger
    WHERE action = 'sell' AND brand_id IS NOT NULL AND brand_name IS NOT NULL AND sku IS NOT NULL
    GROUP BY year, quarter, brand_id, brand_name, sku),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY year, quarter
                                      ORDER BY transaction_value DESC, brand_id, sku) AS INTEGER)
                  AS rank
    FROM sums)
SELECT year, quarter, rank, brand_id, brand_name, sku, transaction_value
FROM ranked WHERE rank <= 2""")

_DAILY_CTES = sqlf.LEDGER_CTES + f""",
daily AS (
    SELECT sku, CAST(timestamp AS DATE) AS day,
           count(*) FILTER (WHERE action = 'buy') AS n_buys,
           count(*) FILTER (WHERE action = 'sell') AS n_sells,
           coalesce(-sum(quantity) FILTER (WHERE action = 'buy'), 0) AS buy_quantity,
           coalesce(sum(quantity) FILTER (WHERE action = 'sell'), 0) AS sell_quantity,
           sum(quantity) AS net_quantity,
           {sqlf.money_sum('transaction_value')} AS value,
           count(*) FILTER (WHERE market_price IS NULL) AS unpriced
    FROM ledger WHERE sku IS NOT NULL GROUP BY sku, CAST(timestamp AS DATE))"""

SKU_DAILY_TRADE_SUMMARY_SQL = "WITH" + _DAILY_CTES + "\nSELECT * FROM daily"

ROLLING_7D_VOLUME_SQL = ("WITH" + _DAILY_CTES + """
SELECT a.sku, a.day, sum(b.buy_quantity + b.sell_quantity) AS volume_7d,
       sum(b.net_quantity) AS net_7d, CAST(count(*) AS INTEGER) AS active_days_7d
FROM daily a JOIN daily b
  ON a.sku = b.sku AND b.day BETWEEN a.day - INTERVAL 6 DAY AND a.day
GROUP BY a.sku, a.day""")

CATEGORY_WEEK_VOLUME_SQL = ("WITH" + sqlf.LEDGER_CTES + f"""
SELECT product_category_id, product_category_name,
       CAST(isoyear(timestamp) AS INTEGER) AS iso_year,
       CAST(weekofyear(timestamp) AS INTEGER) AS iso_week,
       coalesce(sum(quantity) FILTER (WHERE action = 'sell'), 0) AS sell_quantity,
       coalesce(-sum(quantity) FILTER (WHERE action = 'buy'), 0) AS buy_quantity,
       {sqlf.money_sum('transaction_value')} AS value
FROM ledger WHERE product_category_id IS NOT NULL
GROUP BY 1, 2, 3, 4""")

COUNTRY_QUARTER_VOLUME_SQL = ("WITH" + sqlf.LEDGER_CTES + f"""
SELECT country_id, country_name, region_id, region_name, year, quarter,
       sum(quantity) AS quantity,
       {sqlf.money_sum("CASE WHEN action = 'sell' THEN transaction_value END")} AS sell_value,
       {sqlf.money_sum("CASE WHEN action = 'buy' THEN transaction_value END")} AS buy_value
FROM ledger WHERE country_id IS NOT NULL AND region_id IS NOT NULL
GROUP BY GROUPING SETS ((country_id, country_name, region_id, region_name, year, quarter),
                        (country_id, country_name, year, quarter))""")
