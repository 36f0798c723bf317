"""The priced trade ledger and the checks around it.

Trades are priced first (the as-of join shuffles only the narrow trade
rows), then the catalog attributes are attached with an equi-join.  The
catalog is small (one row per product, ~20k at most), so Spark broadcasts it
after checking its size against ``spark.sql.autoBroadcastJoinThreshold``, and
falls back to a sort-merge join beyond that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vinledger.functions import patterns
from vinledger.plans import sql_fragments as sqlf
from vinledger.functions.columns import (iso_week, quarter_label, seconds_between, strip_unicode,
                                         sum_or_zero)
from vinledger.operators.asof import asof_join, time_borders
from vinledger.plans.catalog import LEDGER_CATALOG_COLUMNS
from vinledger.plans.quotes import priceable_quotes
from vinledger.session import cut_lineage

LEDGER_TRADE_COLUMNS = ["timestamp", "message_type", "trace_id", "action", "sku", "quantity"]
PRICED_COLUMNS = ["trace_id", "timestamp", "sku", "quantity", "price_time", "market_price"]
LEDGER_COLUMNS = (LEDGER_TRADE_COLUMNS + LEDGER_CATALOG_COLUMNS
                  + ["price_time", "market_price", "transaction_value", "quarter", "week"])

LEDGER_SCHEMA_DDL = ", ".join(f"{c} {t}" for c, t in [
    ("timestamp", "timestamp_ntz"), ("message_type", "string"), ("trace_id", "string"),
    ("action", "string"), ("sku", "string"), ("quantity", "bigint"),
    ("product_category_id", "bigint"), ("product_category_name", "string"),
    ("region_id", "bigint"), ("region_name", "string"), ("country_id", "bigint"),
    ("country_name", "string"), ("sub_varietal_id", "bigint"), ("sub_varietal_name", "string"),
    ("brand_id", "bigint"), ("brand_name", "string"), ("abv", "double"), ("bottle_ml", "double"),
    ("year", "int"), ("age", "bigint"), ("grape_variety", "string"), ("grain_variety", "string"),
    ("blend", "string"), ("barrel_type", "string"), ("price_time", "timestamp_ntz"),
    ("market_price", "double"), ("transaction_value", "double"), ("quarter", "string"),
    ("week", "int")])


def attach_catalog(trades: DataFrame, catalog_flat: DataFrame) -> DataFrame:
    """Trades with catalog attributes; unknown SKUs keep NULL attributes."""
    cat = catalog_flat.select("sku", "id", "brand_id", "brand_name", "region_id", "region_name",
                              F.col("year").alias("vintage"))
    return (trades.join(cat, "sku", "left")
            .select("trace_id", "timestamp", "action", "sku", "quantity", "id", "brand_id",
                    "brand_name", "region_id", "region_name", "vintage"))


def _quotes_for_pricing(quotes: DataFrame, *more: str) -> DataFrame:
    return priceable_quotes(quotes).select(
        "sku", F.col("timestamp").alias("price_time"), "quote_id",
        F.col("price_usd").alias("market_price"), *more)


def _traded(quotes: DataFrame, trades: DataFrame) -> DataFrame:
    return quotes.join(trades.select("sku").distinct(), "sku", "left_semi")


def price_trades(trades: DataFrame, quotes: DataFrame,
                 bucket_seconds: int | None = None, store_quotes: bool = True) -> DataFrame:
    """Trades with a time, each with the latest quote of its SKU at or before it.

    Adds price_time, market_price and quote_id (all NULL without an earlier quote).
    Among quotes of equal time the greatest quote_id, then price, wins; a
    picked quote without a price leaves the trade unpriced.  Without a
    ``bucket_seconds``, busy SKUs are cut where their own trades and quotes are
    dense.  Only quotes of traded SKUs are sorted.  They are written once and read
    from there, unless ``store_quotes`` is false: ledgers that grow by small batches
    would leave a copy of the quotes with each.
    """
    timed = trades.filter(F.col("timestamp").isNotNull())
    q, borders = _traded(_quotes_for_pricing(quotes), timed), None
    if bucket_seconds is None:
        if store_quotes:
            q = cut_lineage(q, "traded-quotes")
        borders = time_borders([(timed, "timestamp"), (q, "price_time")], "sku")
    joined = asof_join(timed, q, "sku", "timestamp", "price_time", ["market_price"],
                       tie_cols=["quote_id", "market_price"], borders=borders,
                       bucket_seconds=bucket_seconds, out="quote")
    return joined.withColumns({
        "price_time": F.col("quote.price_time"),
        "market_price": F.col("quote.market_price"),
        "quote_id": F.col("quote.quote_id"),
    }).drop("quote")


def asof_market_price(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Each timed trade with the price in force at order time."""
    return price_trades(trades, quotes).select(*PRICED_COLUMNS)


def _stored_quotes(quotes: DataFrame, trades: DataFrame) -> DataFrame:
    """Quotes of traded SKUs, written once for all lookups among them."""
    return cut_lineage(_traded(priceable_quotes(quotes), trades)
                       .select("sku", "timestamp", "quote_id", "price_usd", "received_at"), "traded-quotes")


def _price_as_known(rows: DataFrame, stored: DataFrame, usable: Column) -> DataFrame:
    """Timed ``rows`` with ``known``: the quote that prices them, had only usable ones existed.

    ``stored`` holds the quotes of their SKUs (see ``_stored_quotes``).

    ``usable`` gives the time from which a quote (price_time, received_at) counts.  One
    delivered twice counts from its first delivery.
    """
    q = _quotes_for_pricing(stored, "received_at").withColumn("usable", usable)
    borders = time_borders([(rows, "timestamp"), (q, "usable")], "sku")
    return asof_join(rows, q, "sku", "timestamp", "price_time", ["market_price"],
                     tie_cols=["quote_id", "market_price"], borders=borders, bucket_seconds=None,
                     known_from="usable", out="known")


def price_known_at_trade(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Each timed trade with the price known at the time beside the price known today.

    A quote is usable from its delivery or from its own time, whichever is later.
    ``restated`` marks trades whose price later deliveries changed.
    """
    stored = _stored_quotes(quotes, trades)
    priced = cut_lineage(price_trades(trades, stored, store_quotes=False).select(*PRICED_COLUMNS), "priced-trades")
    known = _price_as_known(priced, stored, F.greatest("price_time", "received_at"))
    known_time, known_price = F.col("known.price_time"), F.col("known.market_price")
    return known.select(
        "trace_id", "timestamp", "sku", "quantity", known_time.alias("known_price_time"),
        known_price.alias("known_price"), "price_time", "market_price",
        (~(known_time.eqNullSafe(F.col("price_time")) & known_price.eqNullSafe(F.col("market_price"))))
        .alias("restated"))


def quarter_close_restatement(ledger: DataFrame, quotes: DataFrame) -> DataFrame:
    """Brand sales per quarter as reported at its end, against today's value.

    A report at quarter end knows the quotes delivered until then.  So a quote delivered in
    a later quarter than its own counts from the start of that later quarter on.
    """
    sold = cut_lineage(ledger.filter(F.col("action") == "sell").dropna(subset=["brand_id", "brand_name"])
                       .select("brand_id", "brand_name", "year", "quarter", "timestamp", "sku", "quantity",
                               "market_price", "transaction_value"), "sold")
    delivered = F.date_trunc("quarter", "received_at").cast("timestamp_ntz")
    own = F.date_trunc("quarter", "price_time").cast("timestamp_ntz")
    closed = _price_as_known(sold.withColumnRenamed("market_price", "price_now"), _stored_quotes(quotes, sold),
                             F.when(delivered > own, delivered).otherwise(F.col("price_time")))
    price = F.col("known.market_price")
    return closed.groupBy("brand_id", "brand_name", "year", "quarter").agg(
        sum_or_zero(F.col("quantity") * price).alias("closed_value"),
        sum_or_zero("transaction_value").alias("current_value"),
        F.count_if(~price.eqNullSafe(F.col("price_now"))).alias("restated_trades"))


def _ledger(trades: DataFrame, catalog_flat: DataFrame, quotes: DataFrame,
            extra: tuple[str, ...] = (), bucket_seconds: int | None = None,
            keep_quote: bool = False) -> DataFrame:
    priced = price_trades(trades.select(*LEDGER_TRADE_COLUMNS, *extra), quotes, bucket_seconds,
                          store_quotes=not keep_quote)
    cat = catalog_flat.select("sku", *[c for c in LEDGER_CATALOG_COLUMNS if c != "year"])
    enriched = priced.join(cat, "sku", "left")
    derived = enriched.withColumns({
        "year": F.year("timestamp").cast("int"),
        "transaction_value": F.col("quantity") * F.col("market_price"),
        "quarter": quarter_label("timestamp"),
        "week": iso_week("timestamp"),
    })
    return derived.select(*LEDGER_COLUMNS, *extra, *(["quote_id"] if keep_quote else []))


def ledger_build(trades: DataFrame, catalog_flat: DataFrame, quotes: DataFrame,
                 bucket_seconds: int | None = None) -> DataFrame:
    """The 29-column priced ledger; trades without a time are left out.

    ``bucket_seconds`` is as in ``price_trades``.
    """
    return _ledger(trades, catalog_flat, quotes, bucket_seconds=bucket_seconds)


def stored_ledger(trades: DataFrame, catalog_flat: DataFrame, quotes: DataFrame) -> DataFrame:
    """``ledger_build`` with the ID of each row's quote, for ledgers that are corrected later."""
    return _ledger(trades, catalog_flat, quotes, keep_quote=True)


def unknown_sku_trades(trades: DataFrame, skus: DataFrame) -> DataFrame:
    """Matched trades whose SKU equals no catalog code, summed per SKU."""
    codes = skus.select(F.col("code").alias("sku"))
    return (trades.join(codes, "sku", "left_anti")
            .groupBy("sku")
            .agg(F.count(F.lit(1)).alias("n_trades"),
                 F.sum("quantity").alias("net_quantity"),
                 F.min("timestamp").alias("first_seen"),
                 F.max("timestamp").alias("last_seen")))


def unpriced_trades(ledger: DataFrame) -> DataFrame:
    """Ledger rows without a market price: 'no_quote' or 'null_price'."""
    return (ledger.filter(F.col("market_price").isNull())
            .select("trace_id", "timestamp", "sku", "quantity",
                    F.when(F.col("price_time").isNull(), F.lit("no_quote"))
                     .otherwise(F.lit("null_price")).alias("reason")))


def booked_amount(text: str = "transaction_amount"):
    """A TRANSACTION amount as a number: trimmed, 'USD ' and commas removed."""
    cleaned = F.regexp_replace(F.regexp_replace(strip_unicode(text), r"^USD ", ""), ",", "")
    return F.when(cleaned.rlike(patterns.AMOUNT), cleaned.cast("double"))


def transaction_amount_reconciliation(trades: DataFrame, catalog_flat: DataFrame,
                                      quotes: DataFrame) -> DataFrame:
    """Booked TRANSACTION amount against the marked value of each ledger row."""
    rows = _ledger(trades, catalog_flat, quotes, extra=("transaction_amount",))
    booked = booked_amount()
    marked = F.abs(F.col("transaction_value"))
    return rows.select("trace_id", "sku", "quantity", booked.alias("booked"),
                       marked.alias("marked"), (booked - marked).alias("diff"))


def quote_coverage(ledger: DataFrame, quotes: DataFrame) -> DataFrame:
    """Per traded SKU: its quotes, their time span, its trades and unpriced trades."""
    trades = (ledger.filter(F.col("sku").isNotNull()).groupBy("sku")
              .agg(F.count(F.lit(1)).alias("n_trades"),
                   F.count(F.when(F.col("market_price").isNull(), F.lit(1))).alias("unpriced")))
    per_sku = (quotes.filter(F.col("sku").isNotNull()).groupBy("sku")
               .agg(F.count(F.lit(1)).alias("n_quotes"),
                    F.min("timestamp").alias("first_quote"),
                    F.max("timestamp").alias("last_quote")))
    return (trades.join(per_sku, "sku", "left")
            .select("sku", F.coalesce("n_quotes", F.lit(0)).alias("n_quotes"),
                    "first_quote", "last_quote", "n_trades", "unpriced"))


def quote_age_at_trade(ledger: DataFrame, stale_seconds: int = 30 * 86_400) -> DataFrame:
    """Age of the pricing quote per SKU and quarter, and the stale trades."""
    aged = (ledger.filter(F.col("price_time").isNotNull())
            .withColumn("age", seconds_between("timestamp", "price_time"))
            .withColumn("age_us", F.timestamp_diff("MICROSECOND", F.col("price_time"),
                                                   F.col("timestamp"))))
    # The mean is taken over exact decimal microseconds, so it does not
    # depend on the order in which partitions are combined.
    mean_age = (F.avg(F.col("age_us").cast("decimal(38,0)")) / F.lit(1_000_000)).cast("double")
    return aged.groupBy("sku", "year", "quarter").agg(
        F.count(F.lit(1)).alias("n_priced"),
        F.max("age").alias("max_age_seconds"),
        mean_age.alias("mean_age_seconds"),
        F.count(F.when(F.col("age") > stale_seconds, F.lit(1))).alias("stale_trades"))


# Reference SQL (DuckDB) stating what the jobs above return.
LEDGER_BUILD_SQL = "WITH" + sqlf.LEDGER_CTES + "\nSELECT * FROM ledger"

ASOF_MARKET_PRICE_SQL = ("WITH" + sqlf.LEDGER_CTES + """
SELECT trace_id, timestamp, sku, quantity, price_time, market_price FROM priced""")

ATTACH_CATALOG_SQL = ("WITH" + sqlf.ORDER_CTES + "," + sqlf.CATALOG_CTE + """
SELECT t.trace_id, t.timestamp, t.action, t.sku, t.quantity, c.id, c.brand_id, c.brand_name,
       c.region_id, c.region_name, c.year AS vintage
FROM trades t LEFT JOIN catalog c ON t.sku = c.sku""")

UNKNOWN_SKU_TRADES_SQL = ("WITH" + sqlf.ORDER_CTES + """
SELECT sku, count(*) AS n_trades, sum(quantity) AS net_quantity,
       min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM trades t
WHERE NOT EXISTS (SELECT 1 FROM skus s WHERE s.code = t.sku)
GROUP BY sku""")

PRICE_KNOWN_AT_TRADE_SQL = ("WITH" + sqlf.LEDGER_CTES + """,
numbered AS (SELECT *, row_number() OVER () AS row_no FROM priced),
known AS (
    SELECT t.row_no, arg_max({'t': q.timestamp, 'p': q.price_usd},
                             {'t': q.timestamp, 'i': q.quote_id, 'n': q.price_usd IS NOT NULL, 'p': q.price_usd}) AS k
    FROM numbered t JOIN quotes q
      ON q.sku = t.sku AND q.timestamp <= t.timestamp AND q.received_at <= t.timestamp
    GROUP BY t.row_no)
SELECT trace_id, timestamp, sku, quantity, k.t AS known_price_time, k.p AS known_price, price_time, market_price,
       k.t IS DISTINCT FROM price_time OR k.p IS DISTINCT FROM market_price AS restated
FROM numbered LEFT JOIN known USING (row_no)""")

QUARTER_CLOSE_RESTATEMENT_SQL = ("WITH" + sqlf.LEDGER_CTES + f""",
sold AS (
    SELECT *, row_number() OVER () AS row_no, date_trunc('quarter', timestamp) + INTERVAL 3 MONTH AS closes
    FROM ledger WHERE action = 'sell' AND brand_id IS NOT NULL AND brand_name IS NOT NULL),
closing AS (
    SELECT s.row_no, arg_max({{'p': q.price_usd}}, {{'t': q.timestamp, 'i': q.quote_id, 'n': q.price_usd IS NOT NULL,
                                                     'p': q.price_usd}}).p AS price
    FROM sold s JOIN quotes q ON q.sku = s.sku AND q.timestamp <= s.timestamp AND q.received_at < s.closes
    GROUP BY s.row_no)
SELECT brand_id, brand_name, year, quarter, {sqlf.money_sum('quantity * price')} AS closed_value,
       {sqlf.money_sum('transaction_value')} AS current_value,
       count(*) FILTER (WHERE price IS DISTINCT FROM market_price) AS restated_trades
FROM sold LEFT JOIN closing USING (row_no)
GROUP BY brand_id, brand_name, year, quarter""")

UNPRICED_TRADES_SQL = ("WITH" + sqlf.LEDGER_CTES + """
SELECT trace_id, timestamp, sku, quantity,
       CASE WHEN price_time IS NULL THEN 'no_quote' ELSE 'null_price' END AS reason
FROM ledger WHERE market_price IS NULL""")

QUOTE_COVERAGE_SQL = ("WITH" + sqlf.LEDGER_CTES + """,
traded AS (
    SELECT sku, count(*) AS n_trades, count(*) FILTER (WHERE market_price IS NULL) AS unpriced
    FROM ledger WHERE sku IS NOT NULL GROUP BY sku),
quoted AS (
    SELECT sku, count(*) AS n_quotes, min(timestamp) AS first_quote, max(timestamp) AS last_quote
    FROM quotes WHERE sku IS NOT NULL GROUP BY sku)
SELECT t.sku, coalesce(q.n_quotes, 0) AS n_quotes, q.first_quote, q.last_quote,
       t.n_trades, t.unpriced
FROM traded t LEFT JOIN quoted q ON t.sku = q.sku""")

TRANSACTION_AMOUNT_RECONCILIATION_SQL = ("WITH" + sqlf.LEDGER_CTES.replace(
    "    SELECT p.timestamp, p.message_type,", "    SELECT p.transaction_amount, p.timestamp, p.message_type,")
    + f""",
cleaned AS (
    SELECT *, replace(regexp_replace(
               regexp_replace(transaction_amount, '^[{sqlf.WS}]+|[{sqlf.WS}]+$', '', 'g'),
               '^USD ', ''), ',', '') AS amount_text
    FROM ledger),
booked AS (
    SELECT *, CASE WHEN regexp_matches(amount_text, '^-?[0-9]+(\\.[0-9]+)?$')
                   THEN CAST(amount_text AS DOUBLE) END AS booked,
           abs(transaction_value) AS marked
    FROM cleaned)
SELECT trace_id, sku, quantity, booked, marked, booked - marked AS diff FROM booked""")
