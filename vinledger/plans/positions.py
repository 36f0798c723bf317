"""Positions and inventory: running, month-end, daily value, FIFO margin.

Positions count sells as positive and buys as negative, from a zero start,
as the ledger's signed quantity does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vinledger.functions.columns import month_start, sum_or_zero
from vinledger.operators.asof import DEFAULT_BUCKET_SECONDS, time_bucket
from vinledger.operators.running import highest_before, running_total
from vinledger.plans import sql_fragments as sqlf
from vinledger.plans.quotes import latest_quote_per_sku
from vinledger.plans.reports import ending_inventory_all
from vinledger.session import cut_lineage

POSITION_ORDER = ["timestamp", "trace_id", "quantity"]


def running_position(ledger: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                     with_previous: bool = False) -> DataFrame:
    """Running net position per SKU after every ledger row, in time order."""
    rows = ledger.filter(F.col("sku").isNotNull()).select("sku", *POSITION_ORDER)
    return running_total(rows, ["sku"], POSITION_ORDER, "quantity",
                         time_bucket("timestamp", bucket_seconds), out="position",
                         prev_out="prev_position" if with_previous else None)


def negative_position_events(ledger: DataFrame,
                             bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Rows after which a SKU's position drops below zero.

    The row before a SKU's first row counts as position 0, so a first row
    that goes negative is an event too.
    """
    pos = running_position(ledger, bucket_seconds, with_previous=True)
    return (pos.filter((F.col("position") < 0) & (F.col("prev_position") >= 0))
            .select("sku", "timestamp", "trace_id", "quantity", "position"))


def monthly_net_position(ledger: DataFrame, last_month: str = "2025-06") -> DataFrame:
    """Month-end position per SKU, from its first month to ``last_month``.

    Rows are first summed per (sku, month); the cumulative window then sees
    one row per SKU and month, bounded by the calendar.
    """
    last = F.lit(f"{last_month}-01").cast("date")
    rows = ledger.filter(F.col("sku").isNotNull()).withColumn("month", month_start("timestamp"))
    monthly = rows.groupBy("sku", "month").agg(F.sum("quantity").alias("month_quantity"))
    firsts = (monthly.groupBy("sku").agg(F.min("month").alias("first"))
              .filter(F.col("first") <= last))
    grid = firsts.select("sku", F.explode(F.sequence("first", last, F.expr("interval 1 month")))
                         .alias("month"))
    # Months before the first grid month cannot exist: the grid starts at the first row.
    w = Window.partitionBy("sku").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return (grid.join(monthly, ["sku", "month"], "left")
            .withColumn("month_quantity", F.coalesce("month_quantity", F.lit(0)).cast("long"))
            .withColumn("position", F.sum("month_quantity").over(w).cast("long"))
            .select("sku", "month", "month_quantity", "position"))


def daily_inventory_value(ledger: DataFrame, price_grid: DataFrame,
                          end: str = "2025-06-30") -> DataFrame:
    """Daily position per SKU, valued at the carried-forward daily price."""
    last = F.lit(end).cast("date")
    rows = ledger.filter(F.col("sku").isNotNull()).withColumn("day", F.to_date("timestamp"))
    daily = rows.groupBy("sku", "day").agg(F.sum("quantity").alias("day_quantity"))
    firsts = (daily.groupBy("sku").agg(F.min("day").alias("first"))
              .filter(F.col("first") <= last))
    grid = firsts.select("sku", F.explode(F.sequence("first", last)).alias("day"))
    w = Window.partitionBy("sku").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    positions = (grid.join(daily, ["sku", "day"], "left")
                 .withColumn("position",
                             F.sum(F.coalesce("day_quantity", F.lit(0))).over(w).cast("long")))
    prices = price_grid.select("sku", "day", "price")
    return (positions.join(prices, ["sku", "day"], "left")
            .select("sku", "day", "position", "price",
                    (F.col("position") * F.col("price")).alias("value")))


def mark_to_market_inventory(ledger: DataFrame, quotes: DataFrame,
                             cutoff: str = "2025-02-01 00:00:00") -> DataFrame:
    """Ending inventory at ``cutoff`` valued at each SKU's latest quote then."""
    inv = ending_inventory_all(ledger, cutoff)
    latest = latest_quote_per_sku(quotes, cutoff).select("sku", "price_time", "price_usd")
    return (inv.join(latest, "sku", "left")
            .select("sku", "ending_inventory", "price_time", "price_usd",
                    (F.col("ending_inventory") * F.col("price_usd")).alias("value")))


def fifo_realized_margin(ledger: DataFrame,
                         bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Realized margin per SKU, matching sold units to earlier bought units first in, first out.

    A sell takes the oldest units bought before it and not yet sold; units
    sold beyond that stock stay unmatched for good.  Up to any trade, the
    unmatched units are the most by which sales have ever exceeded purchases,
    so running totals give each trade's matched units and no buy-sell pairs
    are ever formed.  The matched cost is that of the first units bought.

    Columns: sku, bought_units, sold_units, matched_units, matched_revenue,
    matched_cost, realized_margin (revenue minus cost over priced units),
    unpriced_matched_units (matched units whose trade has no price).
    """
    legs = (ledger.filter(F.col("sku").isNotNull() & F.col("action").isin("buy", "sell"))
            .select("sku", "action", *POSITION_ORDER, "market_price",
                    F.abs("quantity").alias("units")))
    # The legs feed both sides and the side totals: computed once.
    legs = cut_lineage(legs, "fifo-legs")
    bucket = time_bucket("timestamp", bucket_seconds)
    is_buy, is_sell = F.col("action") == "buy", F.col("action") == "sell"

    def matched_side(rows: DataFrame, value: str, unpriced: str) -> DataFrame:
        worth = (F.col("taken") * F.col("market_price")).cast("decimal(38,6)")
        return rows.groupBy("sku").agg(
            F.sum("taken").alias("matched_units"), F.sum(worth).alias(value),
            F.sum(F.when(F.col("market_price").isNull(), F.col("taken"))).alias(unpriced))

    oversold = running_total(legs, ["sku"], POSITION_ORDER, "quantity", bucket, out="oversold")
    most = F.greatest(F.lit(0), "most_oversold")
    sells = (highest_before(oversold, ["sku"], POSITION_ORDER, "oversold", bucket, "most_oversold")
             .filter(is_sell)
             .withColumn("taken", F.col("units") - F.greatest(F.col("oversold") - most, F.lit(0))))
    sold = cut_lineage(matched_side(sells, "revenue", "unpriced_sold"), "fifo-sold")

    through = F.col("units_through")
    buys = (running_total(legs.filter(is_buy), ["sku"], POSITION_ORDER, "units", bucket,
                          out="units_through")
            .join(sold.select("sku", "matched_units"), "sku")
            .withColumn("taken", F.greatest(
                F.least(through, "matched_units") - (through - F.col("units")), F.lit(0))))
    bought = matched_side(buys, "cost", "unpriced_bought").drop("matched_units")

    totals = legs.groupBy("sku").agg(
        F.sum(F.when(is_buy, F.col("units")).otherwise(0)).alias("bought_units"),
        F.sum(F.when(is_sell, F.col("units")).otherwise(0)).alias("sold_units"))
    both = totals.join(sold, "sku", "left").join(bought, "sku", "left").fillna(
        0, ["matched_units", "revenue", "cost", "unpriced_sold", "unpriced_bought"])
    return both.select(
        "sku", "bought_units", "sold_units", "matched_units",
        F.col("revenue").cast("double").alias("matched_revenue"),
        F.col("cost").cast("double").alias("matched_cost"),
        (F.col("revenue") - F.col("cost")).cast("double").alias("realized_margin"),
        (F.col("unpriced_sold") + F.col("unpriced_bought")).alias("unpriced_matched_units"))


def inventory_value_at_risk(inventory: DataFrame, price_grid: DataFrame,
                            cutoff: str = "2025-02-01", days: int = 366) -> DataFrame:
    """What the stock held at ``cutoff`` would gain if each past day's price moves came again.

    ``inventory`` has a SKU's ``ending_inventory`` and ``price_grid`` its daily ``price``.
    Days are ranked from the greatest loss on; ``tail_mean`` is the mean of a day and all
    worse ones.  The windows run over one row per SKU and day, then over the ``days``.
    """
    last = F.date_sub(F.lit(cutoff).cast("date"), 1)
    grid = price_grid.where(F.col("day").between(F.date_sub(last, days), last))
    held = (inventory.join(grid.where(F.col("day") == last), "sku").where("price is not null")
            .select("sku", (F.col("ending_inventory") * F.col("price")).alias("holding")))
    before = F.lag("price").over(Window.partitionBy("sku").orderBy("day"))
    moves = (grid.withColumn("before", before)
             .select("sku", "day", F.coalesce(F.when(F.col("before") != 0, F.col("price") / F.col("before") - 1),
                                              F.lit(0.0)).alias("move")))
    pnl = (held.join(moves, "sku").groupBy("day")
           .agg(sum_or_zero(F.col("holding") * F.col("move")).alias("pnl")))
    calendar = price_grid.sparkSession.range(1).select(
        F.explode(F.sequence(F.date_sub(last, days - 1), last)).alias("day"))
    order = Window.orderBy("pnl", "day")        # one row per day
    return (calendar.join(pnl, "day", "left").select("day", F.coalesce("pnl", F.lit(0.0)).alias("pnl"))
            .select("day", "pnl", F.row_number().over(order).alias("rank"),
                    F.avg("pnl").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("tail_mean")))


# Reference SQL (DuckDB) stating what the jobs above return.
_RUNNING_CTES = sqlf.LEDGER_CTES + """,
running AS (
    SELECT sku, timestamp, trace_id, quantity,
           sum(quantity) OVER (PARTITION BY sku ORDER BY timestamp, trace_id, quantity
                               ROWS UNBOUNDED PRECEDING) AS position
    FROM ledger WHERE sku IS NOT NULL)"""

RUNNING_POSITION_SQL = "WITH" + _RUNNING_CTES + "\nSELECT * FROM running"

NEGATIVE_POSITION_EVENTS_SQL = ("WITH" + _RUNNING_CTES + """
SELECT sku, timestamp, trace_id, quantity, position FROM running
WHERE position < 0 AND position - quantity >= 0""")

MONTHLY_NET_POSITION_SQL = ("WITH" + sqlf.LEDGER_CTES + """,
monthly AS (
    SELECT sku, CAST(date_trunc('month', timestamp) AS DATE) AS month,
           sum(quantity) AS q
    FROM ledger WHERE sku IS NOT NULL GROUP BY 1, 2),
grid AS (
    SELECT sku, CAST(m AS DATE) AS month
    FROM (SELECT sku, min(month) AS first FROM monthly GROUP BY sku) f,
         generate_series(f.first, DATE '2025-06-01', INTERVAL 1 MONTH) g(m))
SELECT g.sku, g.month, CAST(coalesce(m.q, 0) AS BIGINT) AS month_quantity,
       CAST(sum(coalesce(m.q, 0)) OVER (PARTITION BY g.sku ORDER BY g.month) AS BIGINT)
           AS position
FROM grid g LEFT JOIN monthly m ON g.sku = m.sku AND g.month = m.month""")

DAILY_INVENTORY_VALUE_SQL = ("WITH" + sqlf.LEDGER_CTES + """,
daily AS (
    SELECT sku, CAST(timestamp AS DATE) AS day, sum(quantity) AS q
    FROM ledger WHERE sku IS NOT NULL GROUP BY 1, 2),
grid AS (
    SELECT sku, CAST(d AS DATE) AS day
    FROM (SELECT sku, min(day) AS first FROM daily GROUP BY sku) f,
         generate_series(f.first, DATE '2025-06-30', INTERVAL 1 DAY) g(d)),
positions AS (
    SELECT g.sku, g.day,
           CAST(sum(coalesce(d.q, 0)) OVER (PARTITION BY g.sku ORDER BY g.day) AS BIGINT)
               AS position
    FROM grid g LEFT JOIN daily d ON g.sku = d.sku AND g.day = d.day),
prices AS (
    SELECT c.sku, CAST(x.day AS DATE) AS day, CAST(x.day AS TIMESTAMP) + INTERVAL 1 DAY AS next_day
    FROM (SELECT DISTINCT sku FROM catalog WHERE sku IS NOT NULL) c,
         generate_series(DATE '2023-07-01', DATE '2025-06-30', INTERVAL 1 DAY) x(day)),
day_prices AS (
    SELECT p.sku, p.day, q.price_usd AS price
    FROM prices p ASOF LEFT JOIN dedup q ON p.sku = q.sku AND p.next_day > q.timestamp)
SELECT s.sku, s.day, s.position, p.price, s.position * p.price AS value
FROM positions s LEFT JOIN day_prices p ON s.sku = p.sku AND s.day = p.day""")

INVENTORY_VALUE_AT_RISK_SQL = ("WITH" + sqlf.LEDGER_CTES + f""",
grid AS (
    SELECT s.sku, CAST(d.day AS DATE) AS day, q.price_usd AS price
    FROM (SELECT DISTINCT sku FROM catalog WHERE sku IS NOT NULL) s
    CROSS JOIN generate_series(DATE '2024-01-31', DATE '2025-01-31', INTERVAL 1 DAY) d(day)
    ASOF LEFT JOIN dedup q ON s.sku = q.sku AND CAST(d.day AS TIMESTAMP) + INTERVAL 1 DAY > q.timestamp),
held AS (
    SELECT l.sku, sum(quantity) * any_value(g.price) AS holding
    FROM ledger l JOIN grid g ON g.sku = l.sku AND g.day = DATE '2025-01-31' AND g.price IS NOT NULL
    WHERE l.timestamp < TIMESTAMP '2025-02-01 00:00:00'
    GROUP BY l.sku),
moves AS (SELECT *, lag(price) OVER (PARTITION BY sku ORDER BY day) AS before FROM grid),
days AS (
    SELECT day, {sqlf.money_sum('holding * CASE WHEN before <> 0 THEN coalesce(price / before - 1, 0) ELSE 0 END')} AS pnl
    FROM moves LEFT JOIN held USING (sku) WHERE day > DATE '2024-01-31' GROUP BY day)
SELECT day, pnl, CAST(row_number() OVER (ORDER BY pnl, day) AS INTEGER) AS rank,
       avg(pnl) OVER (ORDER BY pnl, day ROWS UNBOUNDED PRECEDING) AS tail_mean
FROM days""")

MARK_TO_MARKET_INVENTORY_SQL = ("WITH" + sqlf.LEDGER_CTES + """,
inv AS (
    SELECT sku, sum(quantity) AS ending_inventory FROM ledger
    WHERE timestamp < TIMESTAMP '2025-02-01 00:00:00' AND sku IS NOT NULL GROUP BY sku),
latest AS (
    SELECT sku, timestamp AS price_time, price_usd,
           row_number() OVER (PARTITION BY sku ORDER BY timestamp DESC) AS r
    FROM dedup WHERE timestamp <= TIMESTAMP '2025-02-01 00:00:00')
SELECT i.sku, i.ending_inventory, l.price_time, l.price_usd,
       i.ending_inventory * l.price_usd AS value
FROM inv i LEFT JOIN (SELECT * FROM latest WHERE r = 1) l ON i.sku = l.sku""")
