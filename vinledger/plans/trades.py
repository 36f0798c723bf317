"""Orders, transactions and their matching into trades."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vinledger.functions import patterns
from vinledger.plans import sql_fragments as sqlf
from vinledger.functions.columns import ascii_digits
from vinledger.plans.logs import ENTRY_COLUMNS, result_status

ORDER_COLUMNS = ENTRY_COLUMNS + ["action", "sku", "quantity"]
TRADE_COLUMNS = ORDER_COLUMNS + ["transaction_amount"]


def order_entries(entries: DataFrame) -> DataFrame:
    return entries.filter(F.col("message_type") == "ORDER")


def transaction_entries(entries: DataFrame) -> DataFrame:
    return entries.filter(F.col("message_type") == "TRANSACTION")


def order_parse(entries: DataFrame) -> DataFrame:
    """ORDER entries with action, SKU and signed quantity (buys negative).

    The first match of '(buy|sell) <sku> <digits>' anywhere in the details
    counts, with Unicode white space and digits; entries without one are
    dropped (see ``unparsed_orders``).  Further columns of ``entries`` stay.  A quantity too long for a 64-bit
    integer is null.
    """
    # Details are matched once: white space parts the three groups of a match, and none of
    # them holds any.  (The generator keeps Spark from repeating the match in the filter.)
    found = F.regexp_substr("details", F.lit(patterns.ORDER_DETAILS))
    groups = [F.get("groups", i).alias(name) for i, name in enumerate(("action", "sku", "digits"))]
    parsed = (order_entries(entries)
              .select("*", F.explode(F.array(F.split(found, patterns.SPACES, 3))).alias("groups"))
              .filter(F.col("groups").isNotNull()).select(*entries.columns, *groups))
    sign = F.when(F.col("action") == "buy", F.lit(-1)).otherwise(F.lit(1))
    return parsed.select(*entries.columns, "action", "sku",
                         (sign * ascii_digits(F.col("digits")).try_cast("long")).alias("quantity"))


def unparsed_orders(entries: DataFrame) -> DataFrame:
    """ORDER entries whose details hold no action, SKU and quantity."""
    return order_entries(entries).filter(~F.col("details").rlike(patterns.ORDER_DETAILS)) \
                                 .select(*ENTRY_COLUMNS)


def trade_match(orders: DataFrame, entries: DataFrame) -> DataFrame:
    """Every (order, TRANSACTION) pairing on the same trace ID.

    An inner equi-join on the exact trace ID: m orders and n transactions on
    one trace give m x n rows.  The trade keeps the ORDER's time; the
    TRANSACTION's details become ``transaction_amount``.
    """
    txns = transaction_entries(entries).select(
        "trace_id", F.col("details").alias("transaction_amount"))
    return orders.join(txns, "trace_id", "inner").select(*TRADE_COLUMNS)


def unmatched_orders(orders: DataFrame, entries: DataFrame) -> DataFrame:
    """Parsed orders whose trace has no TRANSACTION entry."""
    txns = transaction_entries(entries).select("trace_id")
    return orders.join(txns, "trace_id", "left_anti").select(*ORDER_COLUMNS)


def orphan_transactions(orders: DataFrame, entries: DataFrame) -> DataFrame:
    """TRANSACTION entries whose trace has no parsed order."""
    return (transaction_entries(entries)
            .join(orders.select("trace_id"), "trace_id", "left_anti")
            .select(*ENTRY_COLUMNS))


def multi_match_traces(orders: DataFrame, entries: DataFrame) -> DataFrame:
    """Traces that yield more than one trade pairing.

    Both sides are first reduced to one row per trace, so the join never
    materialises the pairs themselves.
    """
    per_order = orders.groupBy("trace_id").agg(F.count(F.lit(1)).alias("n_orders"))
    per_txn = (transaction_entries(entries).groupBy("trace_id")
               .agg(F.count(F.lit(1)).alias("n_transactions"),
                    F.count_distinct(F.struct(*ENTRY_COLUMNS)).alias("n_distinct")))
    # The struct is never NULL itself, so entries equal in all four columns
    # (a NULL timestamp included) count as one distinct value.
    return (per_order.join(per_txn, "trace_id")
            .withColumn("pairings", F.col("n_orders") * F.col("n_transactions"))
            .filter(F.col("pairings") > 1)
            .select("trace_id", "n_orders", "n_transactions", "pairings",
                    (F.col("n_distinct") == 1).alias("identical_transactions")))


def order_result_check(entries: DataFrame) -> DataFrame:
    """Traces whose booked trades disagree with the service's RESULT messages.

    Problems: ``rejected_but_booked`` (rejected, never accepted, yet with a TRANSACTION),
    ``filled_not_booked`` (accepted without a TRANSACTION) and ``other_quantity`` (filled
    and ordered quantities differ).  One aggregate per trace finds all three.
    """
    orders = order_parse(entries).select("trace_id", F.abs("quantity").alias("ordered"), F.lit(1).alias("is_order"),
                                         F.lit(None).cast("long").alias("filled"),
                                         *[F.lit(None).cast("int").alias(c) for c in ("n_rejected", "n_transactions")])
    status, kind = result_status(F.col("details")), F.col("message_type")
    others = entries.select(
        "trace_id", F.lit(None).cast("long").alias("ordered"), F.lit(0).alias("is_order"),
        F.when((kind == "RESULT") & (status == "accepted"),
               F.coalesce(F.regexp_extract("details", "[0-9]+", 0).try_cast("long"), F.lit(0))).alias("filled"),
        F.when((kind == "RESULT") & (status == "rejected"), 1).alias("n_rejected"),
        F.when(kind == "TRANSACTION", 1).alias("n_transactions"))
    traces = (orders.unionByName(others.filter("filled is not null or n_rejected = 1 or n_transactions = 1"))
              .groupBy("trace_id").agg(
                  F.sum("ordered").alias("ordered"), F.sum("filled").alias("filled"), F.max("is_order").alias("is_order"),
                  F.count("n_rejected").alias("n_rejected"), F.count("n_transactions").alias("n_transactions"))
              .filter("is_order = 1"))
    problems = F.array_compact(F.array(
        F.when((F.col("n_rejected") > 0) & (F.col("n_transactions") > 0) & F.col("filled").isNull(),
               F.lit("rejected_but_booked")),
        F.when(F.col("filled").isNotNull() & (F.col("n_transactions") == 0), F.lit("filled_not_booked")),
        F.when(F.col("filled").isNotNull() & ~F.col("filled").eqNullSafe(F.col("ordered")), F.lit("other_quantity"))))
    return traces.select("trace_id", F.explode(problems).alias("problem"), "ordered", "filled", "n_rejected",
                         "n_transactions")


# Reference SQL (DuckDB) stating what the jobs above return.
ORDER_PARSE_SQL = "WITH" + sqlf.ORDER_CTES + "\nSELECT * FROM orders"

UNPARSED_ORDERS_SQL = ("WITH" + sqlf.ENTRY_CTES + f"""
SELECT timestamp, message_type, trace_id, details FROM entries
WHERE message_type = 'ORDER' AND NOT regexp_matches(details, '{sqlf.ORDER_RE}')""")

TRADE_MATCH_SQL = "WITH" + sqlf.ORDER_CTES + "\nSELECT * FROM trades"

ORDER_RESULT_CHECK_SQL = ("WITH" + sqlf.ORDER_CTES + f""",
results AS (
    SELECT trace_id, details,
           lower(regexp_replace(split_part(details, ' | ', 1), '^[{sqlf.WS}]+|[{sqlf.WS}]+$', '', 'g')) AS status
    FROM entries WHERE message_type = 'RESULT'),
traces AS (
    SELECT trace_id, sum(abs(quantity)) AS ordered,
           (SELECT sum(coalesce(TRY_CAST(regexp_extract(details, '[0-9]+') AS BIGINT), 0))
            FROM results r WHERE r.trace_id = o.trace_id AND status = 'accepted') AS filled,
           (SELECT count(*) FROM results r WHERE r.trace_id = o.trace_id AND status = 'rejected') AS n_rejected,
           (SELECT count(*) FROM transactions t WHERE t.trace_id = o.trace_id) AS n_transactions
    FROM orders o GROUP BY trace_id)
SELECT trace_id, unnest(list_filter([
           CASE WHEN n_rejected > 0 AND n_transactions > 0 AND filled IS NULL THEN 'rejected_but_booked' END,
           CASE WHEN filled IS NOT NULL AND n_transactions = 0 THEN 'filled_not_booked' END,
           CASE WHEN filled IS NOT NULL AND filled IS DISTINCT FROM ordered THEN 'other_quantity' END],
           lambda p: p IS NOT NULL)) AS problem, CAST(ordered AS BIGINT) AS ordered, CAST(filled AS BIGINT) AS filled,
       n_rejected, n_transactions
FROM traces""")

UNMATCHED_ORDERS_SQL = ("WITH" + sqlf.ORDER_CTES + """
SELECT * FROM orders o
WHERE NOT EXISTS (SELECT 1 FROM transactions t WHERE t.trace_id = o.trace_id)""")

ORPHAN_TRANSACTIONS_SQL = ("WITH" + sqlf.ORDER_CTES + """
SELECT timestamp, message_type, trace_id, details FROM transactions t
WHERE NOT EXISTS (SELECT 1 FROM orders o WHERE o.trace_id = t.trace_id)""")

MULTI_MATCH_TRACES_SQL = ("WITH" + sqlf.ORDER_CTES + """,
o AS (SELECT trace_id, count(*) AS n_orders FROM orders GROUP BY trace_id),
t AS (SELECT trace_id, count(*) AS n_transactions,
             count(DISTINCT (timestamp, message_type, trace_id, details)) AS n_distinct
      FROM transactions GROUP BY trace_id)
SELECT trace_id, n_orders, n_transactions, n_orders * n_transactions AS pairings,
       n_distinct = 1 AS identical_transactions
FROM o JOIN t USING (trace_id)
WHERE n_orders * n_transactions > 1""")
