"""Every job runs on the smallest tables and returns its declared columns and types."""

from __future__ import annotations

import pytest
from pyspark.sql.types import _parse_datatype_string

from vinledger import jobs

# Declared output columns of each job, in order, with Spark SQL types.
SCHEMAS = {
    "approx_distinct_traces_daily": "day date, n_entries bigint, distinct_traces bigint",
    "approx_price_quantiles": "sku string, quarter string, n bigint, p25 double, p50 double, p75 double",
    "asof_market_price": "trace_id string, timestamp timestamp_ntz, sku string, quantity bigint, price_time timestamp_ntz, market_price double",
    "attach_catalog": "trace_id string, timestamp timestamp_ntz, action string, sku string, quantity bigint, id bigint, brand_id bigint, brand_name string, region_id bigint, region_name string, vintage bigint",
    "brand_headline": "headline string",
    "brand_market_share": "brand_id bigint, brand_name string, year int, quarter string, sales_value double, share double",
    "brand_quarter_sales": "brand_id bigint, brand_name string, year int, quarter string, sales_value double, quantity bigint, n_trades bigint, unpriced_trades bigint",
    "brand_ranking": "rank int, brand_id bigint, brand_name string, sku string, transaction_value double",
    "catalog_validation": "id bigint, code string, problem string",
    "category_week_volume": "product_category_id bigint, product_category_name string, iso_year int, iso_week int, sell_quantity bigint, buy_quantity bigint, value double",
    "country_quarter_volume": "country_id bigint, country_name string, region_id bigint, region_name string, year int, quarter string, quantity bigint, sell_value double, buy_value double",
    "daily_inventory_value": "sku string, day date, position bigint, price double, value double",
    "daily_price_grid": "sku string, day date, price_time timestamp_ntz, price double",
    "ending_inventory": "position int, sku string, ending_inventory bigint",
    "ending_inventory_all": "sku string, ending_inventory bigint, n_rows bigint",
    "heavy_hitter_skus": "rank int, sku string, est_orders bigint",
    "latest_quote_per_sku": "sku string, price_time timestamp_ntz, price_usd double, quote_id string",
    "ledger_build": "timestamp timestamp_ntz, message_type string, trace_id string, action string, sku string, quantity bigint, product_category_id bigint, product_category_name string, region_id bigint, region_name string, country_id bigint, country_name string, sub_varietal_id bigint, sub_varietal_name string, brand_id bigint, brand_name string, abv double, bottle_ml double, year int, age bigint, grape_variety string, grain_variety string, blend string, barrel_type string, price_time timestamp_ntz, market_price double, transaction_value double, quarter string, week int",
    "ledger_csv_roundtrip": "timestamp timestamp_ntz, message_type string, trace_id string, action string, sku string, quantity bigint, product_category_id bigint, product_category_name string, region_id bigint, region_name string, country_id bigint, country_name string, sub_varietal_id bigint, sub_varietal_name string, brand_id bigint, brand_name string, abv double, bottle_ml double, year int, age bigint, grape_variety string, grain_variety string, blend string, barrel_type string, price_time timestamp_ntz, market_price double, transaction_value double, quarter string, week int",
    "ledger_incremental_merge": "timestamp timestamp_ntz, message_type string, trace_id string, action string, sku string, quantity bigint, product_category_id bigint, product_category_name string, region_id bigint, region_name string, country_id bigint, country_name string, sub_varietal_id bigint, sub_varietal_name string, brand_id bigint, brand_name string, abv double, bottle_ml double, year int, age bigint, grape_variety string, grain_variety string, blend string, barrel_type string, price_time timestamp_ntz, market_price double, transaction_value double, quarter string, week int",
    "ledger_restart_resume": "timestamp timestamp_ntz, message_type string, trace_id string, action string, sku string, quantity bigint, product_category_id bigint, product_category_name string, region_id bigint, region_name string, country_id bigint, country_name string, sub_varietal_id bigint, sub_varietal_name string, brand_id bigint, brand_name string, abv double, bottle_ml double, year int, age bigint, grape_variety string, grain_variety string, blend string, barrel_type string, price_time timestamp_ntz, market_price double, transaction_value double, quarter string, week int",
    "log_cross_file_records": "first_file string, last_file string, n_files int, record string",
    "log_entries": "timestamp timestamp_ntz, message_type string, trace_id string, details string",
    "log_quarantine": "reason string, record string, file_name string",
    "log_rejects": "excerpt string",
    "mark_to_market_inventory": "sku string, ending_inventory bigint, price_time timestamp_ntz, price_usd double, value double",
    "market_quotes": "quote_id string, timestamp timestamp_ntz, price_usd double, venue string, received_at timestamp_ntz, sku string",
    "merged_log_text": "line_no bigint, text string",
    "monthly_net_position": "sku string, month date, month_quantity bigint, position bigint",
    "monthly_price_volatility": "sku string, month date, n_changes bigint, mean_change double, volatility double, min_change double, max_change double",
    "multi_match_traces": "trace_id string, n_orders bigint, n_transactions bigint, pairings bigint, identical_transactions boolean",
    "negative_position_events": "sku string, timestamp timestamp_ntz, trace_id string, quantity bigint, position bigint",
    "order_parse": "timestamp timestamp_ntz, message_type string, trace_id string, details string, action string, sku string, quantity bigint",
    "orphan_transactions": "timestamp timestamp_ntz, message_type string, trace_id string, details string",
    "price_forecast": "sku string, timestamp timestamp_ntz, price_usd double, predicted double",
    "quote_age_at_trade": "sku string, year int, quarter string, n_priced bigint, max_age_seconds double, mean_age_seconds double, stale_trades bigint",
    "quote_arrival_lag": "venue string, day date, n bigint, max_lag_seconds double, late_rows bigint, negative_lag bigint",
    "quote_coverage": "sku string, n_quotes bigint, first_quote timestamp_ntz, last_quote timestamp_ntz, n_trades bigint, unpriced bigint",
    "quote_daily_ohlc": "sku string, day date, open double, high double, low double, close double, n_quotes bigint",
    "quote_dedup": "sku string, timestamp timestamp_ntz, quote_id string, price_usd double, n_rows bigint",
    "quote_history_merge": "sku string, timestamp timestamp_ntz, quote_id string, price_usd double, n_rows bigint",
    "quote_quarantine": "quote_id string, timestamp timestamp_ntz, price_usd double, reason string",
    "quote_returns": "sku string, timestamp timestamp_ntz, price_usd double, prev_time timestamp_ntz, prev_price double, pct_change double",
    "region_volume": "sku string, year int, quarter string, region_id bigint, region_name string, quantity bigint",
    "report_csv_roundtrip": "report string, rows bigint, matches boolean",
    "result_status_counts": "month date, status string, n_results bigint, n_traces bigint",
    "rolling_7d_volume": "sku string, day date, volume_7d bigint, net_7d bigint, active_days_7d int",
    "run_audit": "stage string, n bigint",
    "running_position": "sku string, timestamp timestamp_ntz, trace_id string, quantity bigint, position bigint",
    "sku_catalog_flat": "id bigint, sku string, product_category_id bigint, product_category_name string, region_id bigint, region_name string, country_id bigint, country_name string, sub_varietal_id bigint, sub_varietal_name string, brand_id bigint, brand_name string, abv double, bottle_ml double, year bigint, age bigint, grape_variety string, grain_variety string, blend string, barrel_type string",
    "sku_daily_trade_summary": "sku string, day date, n_buys bigint, n_sells bigint, buy_quantity bigint, sell_quantity bigint, net_quantity bigint, value double, unpriced bigint",
    "top_brands_per_quarter": "year int, quarter string, rank int, brand_id bigint, brand_name string, sku string, transaction_value double",
    "top_region_per_sku": "sku string, year int, quarter string, region_id bigint, region_name string, quantity bigint",
    "top_two_brands": "rank int, brand_id bigint, brand_name string, sku string, transaction_value double",
    "trace_latency": "trace_id string, n_orders bigint, n_transactions bigint, n_results bigint, n_responses bigint, first_order timestamp_ntz, first_transaction timestamp_ntz, latency_seconds bigint",
    "trade_ledger_run": "output string, rows bigint",
    "trade_match": "timestamp timestamp_ntz, message_type string, trace_id string, details string, action string, sku string, quantity bigint, transaction_amount string",
    "transaction_amount_reconciliation": "trace_id string, sku string, quantity bigint, booked double, marked double, diff double",
    "unknown_sku_trades": "sku string, n_trades bigint, net_quantity bigint, first_seen timestamp_ntz, last_seen timestamp_ntz",
    "unmatched_orders": "timestamp timestamp_ntz, message_type string, trace_id string, details string, action string, sku string, quantity bigint",
    "unparsed_orders": "timestamp timestamp_ntz, message_type string, trace_id string, details string",
    "unpriced_trades": "trace_id string, timestamp timestamp_ntz, sku string, quantity bigint, reason string",
}

# Jobs whose outputs are open-ended: only that they run and return rows is checked.
OPEN = ["demand_forecast", "trade_anomaly_flags", "fifo_realized_margin"]


def _types(df):
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]


@pytest.mark.parametrize("name", sorted(SCHEMAS))
def test_columns_and_types(spark, small_tables, name):
    df = getattr(jobs, name)(spark, small_tables)
    expected = _parse_datatype_string(SCHEMAS[name])
    assert _types(df) == [(f.name, f.dataType.simpleString()) for f in expected.fields]
    df.write.format("noop").mode("overwrite").save()


@pytest.mark.parametrize("name", OPEN)
def test_open_jobs_run(spark, small_tables, name):
    assert getattr(jobs, name)(spark, small_tables).count() > 0
