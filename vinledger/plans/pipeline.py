"""The whole ledger run, its audit, and the CSV round trips.

``run_ledger_job`` builds every output from the raw inputs over one shared,
materialised ledger.  Each run writes into its own run folder; only when every
output is written does it append a commit marker, so a run that fails half
way is never picked up, and the newest committed run replaces the previous
one for readers (``latest_run``).  Earlier run folders are left in place.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinledger.functions import patterns
from vinledger.functions.columns import sum_or_zero
from vinledger.plans import catalog as cat
from vinledger.plans import ledger as led
from vinledger.plans import logs
from vinledger.plans import quotes as qt
from vinledger.plans import reports as rep
from vinledger.plans import sql_fragments as sqlf
from vinledger.plans import trades as tr
from vinledger.session import cut_lineage
from vinledger.sinks.files import read_csv, read_lines, write_csv, write_lines
from vinledger.sinks.markers import newest_marker, put_marker
from vinledger.sources.files import read_catalog_json, read_log_dir, read_quote_files



def ledger_order():
    """Sink order of the ledger: trace_id, then newest quote first, nulls last."""
    return [F.asc("trace_id"), F.desc_nulls_last("price_time")]


QUOTES_SCHEMA_DDL = ("quote_id string, timestamp timestamp_ntz, price_usd double, venue string, "
                     "received_at timestamp_ntz, sku string")
REGION_SCHEMA_DDL = ("sku string, year int, quarter string, region_id bigint, "
                     "region_name string, quantity bigint")
INVENTORY_SCHEMA_DDL = "position int, sku string, ending_inventory bigint"
RANKING_SCHEMA_DDL = ("rank int, brand_id bigint, brand_name string, sku string, "
                      "transaction_value double")

COMMITS = "finished-runs"


@dataclass
class Stages:
    """Intermediate tables of one run, each materialised once."""
    records: DataFrame
    entries: DataFrame
    orders: DataFrame
    trades: DataFrame
    catalog: DataFrame
    quotes: DataFrame
    ledger: DataFrame


def build_stages(log_files: DataFrame, skus: DataFrame, market_prices: DataFrame) -> Stages:
    """Parse, match and price once; later steps read the materialised tables."""
    records = logs.stored_records(log_files, logs.parse_raw)
    entries = logs.entries_from_records(records)
    orders = tr.order_parse(entries)
    trades = cut_lineage(tr.trade_match(orders, entries))
    catalog = cat.sku_catalog_flat(skus)
    quotes = qt.market_quotes(market_prices)
    ledger = cut_lineage(led.ledger_build(trades, catalog, quotes))
    return Stages(records, entries, orders, trades, catalog, quotes, ledger)


def run_audit(log_files: DataFrame, skus: DataFrame, market_prices: DataFrame,
              stages: Stages | None = None) -> DataFrame:
    """Row counts at every stage of the run: (stage, n)."""
    s = stages or build_stages(log_files, skus, market_prices)
    codes = skus.select(F.col("code").alias("sku"))
    one = F.lit(1)

    def count_if(cond):
        return F.count(F.when(cond, one))

    def stacked(df: DataFrame, **measures) -> DataFrame:
        """One aggregate pass over ``df``, returned as (stage, n) rows."""
        agg = df.agg(*[m.alias(name) for name, m in measures.items()])
        rows = F.explode(F.array(*[
            F.struct(F.lit(name).alias("stage"), F.col(name).cast("long").alias("n"))
            for name in measures]))
        return agg.select(rows.alias("s")).select("s.stage", "s.n")

    entry = F.col("n_parts") == 4
    is_order = entry & (F.col("message_type") == "ORDER")
    parts = [
        stacked(log_files, files=F.count(one), empty_files=count_if(F.length("body") == 0)),
        stacked(s.records,
                records=F.count(one),
                rejects=count_if(F.col("n_parts") < 4),
                entries=count_if(entry),
                bad_timestamps=count_if(entry & F.col("timestamp").isNull()),
                orders=count_if(is_order),
                unparsed_orders=count_if(is_order & ~F.col("details").rlike(
                    patterns.ORDER_DETAILS)),
                transactions=count_if(entry & (F.col("message_type") == "TRANSACTION"))),
        stacked(s.trades, trades=F.count(one),
                trades_null_time=count_if(F.col("timestamp").isNull())),
        stacked(s.ledger.join(codes.distinct().withColumn("known", one), "sku", "left"),
                ledger_rows=F.count(one),
                unpriced_rows=count_if(F.col("market_price").isNull()),
                unknown_sku_rows=count_if(F.col("known").isNull())),
        stacked(s.quotes, quotes=F.count(one),
                quotes_no_sku=count_if(F.col("sku").isNull()),
                quotes_null_time=count_if(F.col("timestamp").isNull())),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _new_run_name() -> str:
    return time.strftime("run-%Y%m%dT%H%M%SZ", time.gmtime()) + "-" + uuid.uuid4().hex[:12]


def latest_run(spark: SparkSession, out_dir: str) -> str | None:
    """Folder of the newest committed run under ``out_dir``, if any."""
    newest = newest_marker(spark, f"{out_dir.rstrip('/')}/{COMMITS}")
    return f"{out_dir.rstrip('/')}/{newest.split()[1]}" if newest else None


def run_ledger_job(spark: SparkSession, log_files: DataFrame, skus: DataFrame,
                   market_prices: DataFrame, watchlist: DataFrame, out_dir: str,
                   year: int = 2024, last_week: int = 21, k: int = 2,
                   cutoff: str = "2025-02-01 00:00:00") -> DataFrame:
    """Run the whole job and publish its outputs; returns (output, rows).

    Outputs: merged_log (text), market_data, ledger, top_region_per_sku,
    most_profitable_brands, two_most_profitable_brands, headline and
    ending_inventory (CSV).  The ending inventory of the watch list is computed
    from the ledger CSV as read back.
    """
    run = f"{out_dir.rstrip('/')}/{_new_run_name()}"
    s = build_stages(log_files, skus, market_prices)

    counts = {"merged_log": write_lines(logs.merged_log_text(log_files), f"{run}/merged_log")}

    def write(output: str, rows: DataFrame, order_by=()) -> None:
        counts[output] = write_csv(rows, f"{run}/{output}", order_by=order_by)

    write("market_data", s.quotes)
    write("ledger", s.ledger, ledger_order())
    write("top_region_per_sku", rep.top_region_per_sku(rep.region_volume(s.ledger)), ["sku", "year", "quarter"])
    ranking = cut_lineage(rep.brand_ranking(s.ledger, year, last_week))
    write("most_profitable_brands", ranking, ["rank"])
    top = rep.top_brands(ranking, k)
    write("two_most_profitable_brands", top, ["rank"])
    write("headline", rep.brand_headline(top))
    ledger_back = read_csv(spark, f"{run}/ledger", led.LEDGER_SCHEMA_DDL)
    write("ending_inventory", rep.ending_inventory(ledger_back, watchlist, cutoff), ["position"])

    # Publish once every output is written; markers sort by the time of their commit.
    put_marker(spark, f"{out_dir.rstrip('/')}/{COMMITS}", f"{time.time_ns():020d} {run.rsplit('/', 1)[1]}")
    return spark.createDataFrame(list(counts.items()), "output string, rows bigint")


def run_folders_job(spark: SparkSession, log_dir: str, catalog_path: str, quote_dir: str,
                    watchlist: DataFrame, out_dir: str) -> DataFrame:
    """``run_ledger_job`` from raw files; returns (output, rows, total) as read back.

    ``log_dir`` holds ``log_<n>.txt`` files, ``catalog_path`` is a JSON array of products and
    ``quote_dir`` holds ``market_prices_*.parquet``.  Files with other names are ignored; an
    input that is missing or can't be read fails the run.
    """
    # The quotes' files aren't read again for each output made of them.
    quotes = cut_lineage(read_quote_files(spark, quote_dir), "raw-quotes")
    run_ledger_job(spark, cut_lineage(read_log_dir(spark, log_dir), "raw-logs"),
                   cut_lineage(read_catalog_json(spark, catalog_path), "raw-catalog"), quotes, watchlist, out_dir)
    return run_totals(spark, latest_run(spark, out_dir))


#: Schema of each CSV output.
OUTPUTS = {
    "market_data": QUOTES_SCHEMA_DDL,
    "ledger": led.LEDGER_SCHEMA_DDL,
    "top_region_per_sku": REGION_SCHEMA_DDL,
    "most_profitable_brands": RANKING_SCHEMA_DDL,
    "two_most_profitable_brands": RANKING_SCHEMA_DDL,
    "headline": "headline string",
    "ending_inventory": INVENTORY_SCHEMA_DDL,
}
#: What the total of an output sums up; of texts, it counts the characters.
TOTALS = {"market_data": "price_usd", "ledger": "transaction_value", "top_region_per_sku": "quantity",
          "most_profitable_brands": "transaction_value", "two_most_profitable_brands": "transaction_value",
          "ending_inventory": "ending_inventory"}


def table_totals(tables: dict[str, DataFrame]) -> DataFrame:
    """``output``, ``rows`` and ``total`` of named outputs."""
    out = None
    for name, rows in tables.items():
        value = F.col(TOTALS[name]) if name in TOTALS else F.length(rows.columns[0])
        row = rows.agg(F.lit(name).alias("output"), F.count(F.lit(1)).alias("rows"), sum_or_zero(value).alias("total"))
        out = row if out is None else out.union(row)
    return out


def run_totals(spark: SparkSession, run: str) -> DataFrame:
    """Rows and total of each output of a finished run, as read back."""
    return table_totals({"merged_log": read_lines(spark, f"{run}/merged_log")} | {
        name: read_csv(spark, f"{run}/{name}", schema) for name, schema in OUTPUTS.items()})


def csv_roundtrip(spark: SparkSession, df: DataFrame, path: str, schema: str,
                  order_by=()) -> DataFrame:
    """Write ``df`` as CSV at ``path`` and read it back with ``schema``."""
    write_csv(df, path, order_by=order_by)
    return read_csv(spark, path, schema)


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """True when ``a`` and ``b`` hold the same multiset of rows.

    Rows of ``a`` count 1 and those of ``b`` -1, so one shuffle of both finds any difference.
    """
    columns = [f"c{i}" for i in range(len(a.columns))]
    both = (a.toDF(*columns).withColumn("n", F.lit(1)).union(b.toDF(*columns).withColumn("n", F.lit(-1))))
    return both.groupBy(*columns).agg(F.sum("n").alias("n")).where("n != 0").isEmpty()


def report_csv_roundtrip(spark: SparkSession, stages: Stages, work: str,
                         year: int = 2024, last_week: int = 21, k: int = 2) -> DataFrame:
    """Write the quote export and report files, read them back, compare."""
    region = rep.top_region_per_sku(rep.region_volume(stages.ledger))
    ranking = cut_lineage(rep.brand_ranking(stages.ledger, year, last_week))
    reports = [
        ("market_data", stages.quotes, QUOTES_SCHEMA_DDL, ()),
        ("top_region_per_sku", region, REGION_SCHEMA_DDL, ["sku", "year", "quarter"]),
        ("most_profitable_brands", ranking, RANKING_SCHEMA_DDL, ["rank"]),
        ("two_most_profitable_brands", rep.top_brands(ranking, k), RANKING_SCHEMA_DDL, ["rank"]),
    ]
    rows = []
    for name, df, schema, order in reports:
        back = csv_roundtrip(spark, df, f"{work}/{name}", schema, order)
        rows.append((name, back.count(), same_rows(df, back)))
    return spark.createDataFrame(rows, "report string, rows bigint, matches boolean")


# Reference SQL (DuckDB) stating what ``run_audit`` returns.
RUN_AUDIT_SQL = ("WITH" + sqlf.LEDGER_CTES + """,
counts AS (
    SELECT 'files' AS stage, count(*) AS n FROM log_files
    UNION ALL SELECT 'empty_files', count(*) FROM log_files WHERE length(body) = 0
    UNION ALL SELECT 'records', count(*) FROM split
    UNION ALL SELECT 'rejects', count(*) FROM split WHERE NOT ok
    UNION ALL SELECT 'entries', count(*) FROM entries
    UNION ALL SELECT 'bad_timestamps', count(*) FROM entries WHERE timestamp IS NULL
    UNION ALL SELECT 'orders', count(*) FROM entries WHERE message_type = 'ORDER'
    UNION ALL SELECT 'unparsed_orders',
        (SELECT count(*) FROM entries WHERE message_type = 'ORDER') - (SELECT count(*) FROM orders)
    UNION ALL SELECT 'transactions', count(*) FROM transactions
    UNION ALL SELECT 'trades', count(*) FROM trades
    UNION ALL SELECT 'trades_null_time', count(*) FROM trades WHERE timestamp IS NULL
    UNION ALL SELECT 'ledger_rows', count(*) FROM ledger
    UNION ALL SELECT 'unpriced_rows', count(*) FROM ledger WHERE market_price IS NULL
    UNION ALL SELECT 'unknown_sku_rows', count(*) FROM ledger l
        WHERE NOT EXISTS (SELECT 1 FROM skus s WHERE s.code = l.sku)
    UNION ALL SELECT 'quotes', count(*) FROM market_prices
    UNION ALL SELECT 'quotes_no_sku', count(*) FROM quotes WHERE sku IS NULL
    UNION ALL SELECT 'quotes_null_time', count(*) FROM quotes WHERE timestamp IS NULL)
SELECT stage, CAST(n AS BIGINT) AS n FROM counts""")
