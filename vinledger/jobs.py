"""Entry points: one function per job, each taking ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the input tables as Parquet
(``log_files``, ``skus``, ``market_prices``, ``watchlist``).  Each function
reads what it needs and returns a lazy DataFrame; nothing runs until the
caller acts on it (except the small metadata checkpoint of log stitching).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinledger.functions import patterns
from vinledger.operators.asof import DEFAULT_BUCKET_SECONDS
from vinledger.plans import catalog as cat
from vinledger.plans import ledger as led
from vinledger.plans import logs
from vinledger.plans import models
from vinledger.plans import pipeline as pipe
from vinledger.plans import positions as pos
from vinledger.plans import quotes as qt
from vinledger.plans import reports as rep
from vinledger.plans import trades as tr
from vinledger.session import cut_lineage, require_checkpoint_root, work_dir
from vinledger.sources.tables import Tables
from vinledger.streaming.incremental import IncrementalLedger
from vinledger.streaming.quote_history import merge_by_delivery_month
from vinledger.streaming.resume import published_ledger, run_resumable_ledger


class Inputs(Tables):
    """Input tables plus the derived tables most jobs start from.

    ORDER and TRANSACTION entries and matched trades feed several branches
    of a plan (orders and transactions, the as-of join's seeds and rows), so
    each is materialised once per job with ``cut_lineage`` instead of
    re-parsing the logs for every branch.
    """

    @property
    def entries(self) -> DataFrame:
        return logs.log_entries(self.log_files)

    @cached_property
    def trade_entries(self) -> DataFrame:
        """ORDER and TRANSACTION entries, the only ones trades are made of."""
        return logs.stored_entries(self.log_files, "ORDER", "TRANSACTION")

    @property
    def orders(self) -> DataFrame:
        return tr.order_parse(self.trade_entries)

    @cached_property
    def matched(self) -> DataFrame:
        return cut_lineage(tr.trade_match(self.orders, self.trade_entries), "trades")

    def trades(self) -> DataFrame:
        return self.matched

    @property
    def catalog(self) -> DataFrame:
        return cat.sku_catalog_flat(self.skus)

    @property
    def quotes(self) -> DataFrame:
        return qt.market_quotes(self.market_prices)

    @property
    def dedup(self) -> DataFrame:
        return qt.quote_dedup(self.quotes)

    @cached_property
    def ledger(self) -> DataFrame:
        return led.ledger_build(self.trades(), self.catalog, self.quotes)


    @cached_property
    def brand_ledger(self) -> DataFrame:
        """Ledger rows of the brand ranking's weeks: trades are filtered before they are priced."""
        return led.ledger_build(rep.brand_window_trades(self.trades()), self.catalog, self.quotes)

    @cached_property
    def unpriced_ledger(self) -> DataFrame:
        """The ledger for jobs that use no price: a given bucket width needs no look at the
        quotes, and Spark drops the as-of join from their plans."""
        return led.ledger_build(self.trades(), self.catalog, self.quotes, DEFAULT_BUCKET_SECONDS)


# --- log jobs -------------------------------------------------------------

def log_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Inputs(spark, tables_dir).entries


def log_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.log_rejects(Inputs(spark, tables_dir).log_files)


def log_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.log_quarantine(Inputs(spark, tables_dir).log_files, work_dir(spark, "log-quarantine"))[1]


def log_cross_file_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.log_cross_file_records(Inputs(spark, tables_dir).log_files)


def merged_log_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.merged_log_text(Inputs(spark, tables_dir).log_files)


def result_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.result_status_counts(Inputs(spark, tables_dir).entries)


def trace_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.trace_latency(Inputs(spark, tables_dir).entries)


def approx_distinct_traces_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    # The entries feed the sketch pass and the exact recount: computed once.
    entries = cut_lineage(Inputs(spark, tables_dir).entries.select("timestamp", "trace_id"),
                          "dated-entries")
    return logs.approx_distinct_traces_daily(entries)


# --- orders and trades ----------------------------------------------------

def order_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Inputs(spark, tables_dir).orders


def unparsed_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tr.unparsed_orders(Inputs(spark, tables_dir).trade_entries)


def trade_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Inputs(spark, tables_dir).trades()


def unmatched_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = Inputs(spark, tables_dir)
    return tr.unmatched_orders(inputs.orders, inputs.trade_entries)


def orphan_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = Inputs(spark, tables_dir)
    return tr.orphan_transactions(inputs.orders, inputs.trade_entries)


def multi_match_traces(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = Inputs(spark, tables_dir)
    return tr.multi_match_traces(inputs.orders, inputs.trade_entries)


def order_result_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tr.order_result_check(cut_lineage(Inputs(spark, tables_dir).entries, "entries"))


def heavy_hitter_skus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.heavy_hitter_skus(Inputs(spark, tables_dir).orders)


# --- catalog --------------------------------------------------------------

def sku_catalog_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Inputs(spark, tables_dir).catalog


def catalog_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.catalog_validation(Inputs(spark, tables_dir).skus, work_dir(spark, "catalog-check"))[1]


# --- quotes ---------------------------------------------------------------

def market_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Inputs(spark, tables_dir).quotes


def quote_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qt.quote_quarantine(Inputs(spark, tables_dir).market_prices, work_dir(spark, "quote-quarantine"))[1]


def quote_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Inputs(spark, tables_dir).dedup


def latest_quote_per_sku(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qt.latest_quote_per_sku(Inputs(spark, tables_dir).quotes)


def quote_daily_ohlc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qt.quote_daily_ohlc(Inputs(spark, tables_dir).dedup)


def quote_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qt.quote_returns(Inputs(spark, tables_dir).dedup)


def monthly_price_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qt.monthly_price_volatility(qt.quote_returns(Inputs(spark, tables_dir).dedup))


def daily_price_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = Inputs(spark, tables_dir)
    return qt.daily_price_grid(inputs.dedup, inputs.catalog)


def quote_arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qt.quote_arrival_lag(Inputs(spark, tables_dir).market_prices)


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qt.approx_price_quantiles(Inputs(spark, tables_dir).dedup)


# --- ledger ---------------------------------------------------------------

def attach_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = Inputs(spark, tables_dir)
    return led.attach_catalog(inputs.trades(), inputs.catalog)


def asof_market_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = Inputs(spark, tables_dir)
    return led.asof_market_price(inputs.trades(), inputs.quotes)


def price_known_at_trade(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = Inputs(spark, tables_dir)
    return led.price_known_at_trade(inputs.trades(), inputs.quotes)


def quarter_close_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = Inputs(spark, tables_dir)
    return led.quarter_close_restatement(inputs.ledger, inputs.quotes)


def ledger_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Inputs(spark, tables_dir).ledger


def unknown_sku_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = Inputs(spark, tables_dir)
    return led.unknown_sku_trades(inputs.trades(), inputs.skus)


def unpriced_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    return led.unpriced_trades(Inputs(spark, tables_dir).ledger)


def transaction_amount_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = Inputs(spark, tables_dir)
    return led.transaction_amount_reconciliation(inputs.trades(), inputs.catalog, inputs.quotes)


def quote_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = Inputs(spark, tables_dir)
    return led.quote_coverage(inputs.ledger, inputs.quotes)


def quote_age_at_trade(spark: SparkSession, tables_dir: str) -> DataFrame:
    return led.quote_age_at_trade(Inputs(spark, tables_dir).ledger)


# --- reports --------------------------------------------------------------

def region_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.region_volume(Inputs(spark, tables_dir).unpriced_ledger)


def top_region_per_sku(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.top_region_per_sku(rep.region_volume(Inputs(spark, tables_dir).unpriced_ledger))


def brand_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.brand_ranking(Inputs(spark, tables_dir).brand_ledger)


def top_two_brands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.top_brands(rep.brand_ranking(Inputs(spark, tables_dir).brand_ledger), k=2)


def brand_headline(spark: SparkSession, tables_dir: str) -> DataFrame:
    ranking = rep.brand_ranking(Inputs(spark, tables_dir).brand_ledger)
    return rep.brand_headline(rep.top_brands(ranking, k=2))


def ending_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = Inputs(spark, tables_dir)
    return rep.ending_inventory(inputs.unpriced_ledger, inputs.watchlist)


def ending_inventory_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.ending_inventory_all(Inputs(spark, tables_dir).unpriced_ledger)


def inventory_ageing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.inventory_ageing(Inputs(spark, tables_dir).unpriced_ledger)


def brand_quarter_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.brand_quarter_sales(Inputs(spark, tables_dir).ledger)


def top_brands_per_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.top_brands_per_quarter(Inputs(spark, tables_dir).ledger)


def brand_market_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.brand_market_share(rep.brand_quarter_sales(Inputs(spark, tables_dir).ledger))


def sku_daily_trade_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.sku_daily_trade_summary(Inputs(spark, tables_dir).ledger)


def rolling_7d_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.rolling_7d_volume(rep.sku_daily_trade_summary(Inputs(spark, tables_dir).ledger))


def category_week_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.category_week_volume(Inputs(spark, tables_dir).ledger)


def country_quarter_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.country_quarter_volume(Inputs(spark, tables_dir).ledger)


# --- positions ------------------------------------------------------------

def running_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pos.running_position(Inputs(spark, tables_dir).unpriced_ledger)


def negative_position_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pos.negative_position_events(Inputs(spark, tables_dir).unpriced_ledger)


def monthly_net_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pos.monthly_net_position(Inputs(spark, tables_dir).unpriced_ledger)


def daily_inventory_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = Inputs(spark, tables_dir)
    grid = qt.daily_price_grid(inputs.dedup, inputs.catalog)
    return pos.daily_inventory_value(inputs.unpriced_ledger, grid)


def mark_to_market_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = Inputs(spark, tables_dir)
    return pos.mark_to_market_inventory(inputs.unpriced_ledger, inputs.quotes)


def inventory_value_at_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = Inputs(spark, tables_dir)
    grid = cut_lineage(qt.daily_price_grid(inputs.dedup, inputs.catalog), "price-grid")
    return pos.inventory_value_at_risk(rep.ending_inventory_all(inputs.unpriced_ledger), grid)


def fifo_realized_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pos.fifo_realized_margin(Inputs(spark, tables_dir).ledger)


# --- whole run, audit and round trips ---------------------------------------

def run_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = Inputs(spark, tables_dir)
    return pipe.run_audit(inputs.log_files, inputs.skus, inputs.market_prices)


def trade_ledger_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole job; its outputs replace those of earlier runs below the checkpoint folder."""
    inputs = Inputs(spark, tables_dir)
    return pipe.run_ledger_job(spark, inputs.log_files, inputs.skus, inputs.market_prices,
                               inputs.watchlist, f"{require_checkpoint_root(spark)}/vinledger-runs")


def ledger_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = Inputs(spark, tables_dir)
    return pipe.csv_roundtrip(spark, inputs.ledger, work_dir(spark, "ledger-csv"),
                              led.LEDGER_SCHEMA_DDL, order_by=pipe.ledger_order())


def report_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = Inputs(spark, tables_dir)
    stages = pipe.build_stages(inputs.log_files, inputs.skus, inputs.market_prices)
    return pipe.report_csv_roundtrip(spark, stages, work_dir(spark, "report-csv"))


# --- incremental, resumable and merged state --------------------------------

def _file_number():
    return F.regexp_extract("file_name", patterns.FILE_NUMBER, 1).cast("decimal(38,0)")


def ledger_incremental_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build ledger state from the files up to the median file number, then
    merge the later files into it, then merge them again (a no-op)."""
    inputs = Inputs(spark, tables_dir)
    engine = IncrementalLedger(spark, work_dir(spark, "ledger-merge"), inputs.catalog,
                               inputs.quotes)
    files = inputs.log_files
    boundary = files.agg(F.percentile(_file_number(), 0.5)).first()[0]
    engine.fold(files.filter(_file_number() <= F.lit(boundary)))
    engine.fold(files)
    engine.fold(files)
    return engine.ledger()


def ledger_late_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build a ledger without the second log file that holds text, then fold that file in.

    Returns the ledger rows that its arrival adds and removes.  The file is delivered twice.
    """
    inputs = Inputs(spark, tables_dir)
    files = inputs.log_files
    late = (files.where(F.length("body") > 0).select("file_name", _file_number().alias("n"))
            .orderBy("n", "file_name").offset(1).limit(1))
    late_name = F.lit(next((row.file_name for row in late.collect()), None))
    engine = IncrementalLedger(spark, work_dir(spark, "late-file"), inputs.catalog, inputs.quotes)
    engine.fold(files.where(~F.col("file_name").eqNullSafe(late_name)))
    before = engine.state()
    for _ in range(2):
        engine.fold(files.where(F.col("file_name") == late_name))
    return engine.changes(before, engine.state()).select(
        "change", "trace_id", "timestamp", "action", "sku", "quantity", "price_time", "market_price",
        "transaction_value")


def ledger_reprice(spark: SparkSession, tables_dir: str, cutoff: str = "2025-02-01 00:00:00") -> DataFrame:
    """Price a ledger with the quotes delivered before ``cutoff``, then fold the later ones in.

    Returns the ledger rows whose price that changes.
    """
    inputs = Inputs(spark, tables_dir)
    late = F.col("received_at") >= F.lit(cutoff).cast("timestamp_ntz")
    engine = IncrementalLedger(spark, work_dir(spark, "reprice"), inputs.catalog, inputs.quotes.where(~late))
    engine.fold(inputs.log_files)
    return engine.reprice(inputs.quotes.where(late))


def ledger_catalog_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build a ledger without the newest tenth of the catalog, then fold those entries in.

    Returns the ledger rows that the update adds and removes.
    """
    inputs = Inputs(spark, tables_dir)
    delivered = inputs.skus.select("id").orderBy(F.desc("id")).limit(-(-inputs.skus.count() // 10))
    before = cat.sku_catalog_flat(inputs.skus.join(delivered, "id", "left_anti"))
    engine = IncrementalLedger(spark, work_dir(spark, "recatalog"), before, inputs.quotes)
    engine.fold(inputs.log_files)
    state = engine.state()
    engine.recatalog(before, inputs.catalog)
    return engine.changes(state, engine.state()).select(
        "change", "trace_id", "timestamp", "sku", "quantity", "product_category_name", "brand_id", "brand_name",
        "region_id", "region_name", "transaction_value")


def ledger_restart_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the resumable job with two planned stops, then to the end."""
    inputs = Inputs(spark, tables_dir)
    root = work_dir(spark, "ledger-resume")
    for stop_after in (1, 1, None):
        run_resumable_ledger(spark, inputs.log_files, inputs.catalog, inputs.quotes, root,
                             files_per_batch=2, stop_after=stop_after)
    return published_ledger(spark, root)


def quote_history_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the quote feed into a history month by month of delivery."""
    return merge_by_delivery_month(spark, Inputs(spark, tables_dir).market_prices,
                                   work_dir(spark, "quote-history"))


# --- forecasts and anomaly flags ------------------------------------------

def price_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.price_forecast(Inputs(spark, tables_dir).dedup)


def demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.demand_forecast(Inputs(spark, tables_dir).ledger)


def trade_anomaly_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.trade_anomaly_flags(Inputs(spark, tables_dir).ledger)
