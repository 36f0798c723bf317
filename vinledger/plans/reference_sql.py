"""Reference SQL per job name, for jobs whose result SQL can state exactly.

Each statement is DuckDB SQL over the input tables registered as views under
their own names.  Jobs with approximate, learned or open-ended results, and
jobs that write files, have no entry.
"""

from vinledger.plans import catalog, ledger, logs, pipeline, positions, quotes, reports, trades

REFERENCE_SQL = {
    "log_entries": logs.LOG_ENTRIES_SQL,
    "log_rejects": logs.LOG_REJECTS_SQL,
    "merged_log_text": logs.MERGED_LOG_TEXT_SQL,
    "order_parse": trades.ORDER_PARSE_SQL,
    "unparsed_orders": trades.UNPARSED_ORDERS_SQL,
    "trade_match": trades.TRADE_MATCH_SQL,
    "unmatched_orders": trades.UNMATCHED_ORDERS_SQL,
    "orphan_transactions": trades.ORPHAN_TRANSACTIONS_SQL,
    "sku_catalog_flat": catalog.SKU_CATALOG_FLAT_SQL,
    "market_quotes": quotes.MARKET_QUOTES_SQL,
    "quote_dedup": quotes.QUOTE_DEDUP_SQL,
    "latest_quote_per_sku": quotes.LATEST_QUOTE_PER_SKU_SQL,
    "quote_quarantine": quotes.QUOTE_QUARANTINE_SQL,
    "ledger_build": ledger.LEDGER_BUILD_SQL,
    "asof_market_price": ledger.ASOF_MARKET_PRICE_SQL,
    "attach_catalog": ledger.ATTACH_CATALOG_SQL,
    "unknown_sku_trades": ledger.UNKNOWN_SKU_TRADES_SQL,
    "unpriced_trades": ledger.UNPRICED_TRADES_SQL,
    "region_volume": reports.REGION_VOLUME_SQL,
    "top_region_per_sku": reports.TOP_REGION_PER_SKU_SQL,
    "brand_ranking": reports.BRAND_RANKING_SQL,
    "top_two_brands": reports.TOP_TWO_BRANDS_SQL,
    "ending_inventory": reports.ENDING_INVENTORY_SQL,
    "ending_inventory_all": reports.ENDING_INVENTORY_ALL_SQL,
    "result_status_counts": logs.RESULT_STATUS_COUNTS_SQL,
    "trace_latency": logs.TRACE_LATENCY_SQL,
    "multi_match_traces": trades.MULTI_MATCH_TRACES_SQL,
    "catalog_validation": catalog.CATALOG_VALIDATION_SQL,
    "quote_daily_ohlc": quotes.QUOTE_DAILY_OHLC_SQL,
    "quote_returns": quotes.QUOTE_RETURNS_SQL,
    "daily_price_grid": quotes.DAILY_PRICE_GRID_SQL,
    "quote_arrival_lag": quotes.QUOTE_ARRIVAL_LAG_SQL,
    "quote_coverage": ledger.QUOTE_COVERAGE_SQL,
    "transaction_amount_reconciliation": ledger.TRANSACTION_AMOUNT_RECONCILIATION_SQL,
    "brand_headline": reports.BRAND_HEADLINE_SQL,
    "brand_quarter_sales": reports.BRAND_QUARTER_SALES_SQL,
    "brand_market_share": reports.BRAND_MARKET_SHARE_SQL,
    "top_brands_per_quarter": reports.TOP_BRANDS_PER_QUARTER_SQL,
    "sku_daily_trade_summary": reports.SKU_DAILY_TRADE_SUMMARY_SQL,
    "rolling_7d_volume": reports.ROLLING_7D_VOLUME_SQL,
    "category_week_volume": reports.CATEGORY_WEEK_VOLUME_SQL,
    "country_quarter_volume": reports.COUNTRY_QUARTER_VOLUME_SQL,
    "running_position": positions.RUNNING_POSITION_SQL,
    "negative_position_events": positions.NEGATIVE_POSITION_EVENTS_SQL,
    "monthly_net_position": positions.MONTHLY_NET_POSITION_SQL,
    "daily_inventory_value": positions.DAILY_INVENTORY_VALUE_SQL,
    "mark_to_market_inventory": positions.MARK_TO_MARKET_INVENTORY_SQL,
    "run_audit": pipeline.RUN_AUDIT_SQL,
    "price_known_at_trade": ledger.PRICE_KNOWN_AT_TRADE_SQL,
    "quarter_close_restatement": ledger.QUARTER_CLOSE_RESTATEMENT_SQL,
    "inventory_value_at_risk": positions.INVENTORY_VALUE_AT_RISK_SQL,
    "inventory_ageing": reports.INVENTORY_AGEING_SQL,
    "order_result_check": trades.ORDER_RESULT_CHECK_SQL,
}
