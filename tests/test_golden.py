"""The hand-worked case run through the ledger and the three reports."""

from __future__ import annotations

import golden
from vinledger.plans import catalog, ledger, logs, quotes, reports, trades


def _ledger(spark):
    log_files, skus, prices, watchlist = golden.frames(spark)
    entries = logs.log_entries(log_files)
    matched = trades.trade_match(trades.order_parse(entries), entries)
    built = ledger.ledger_build(matched, catalog.sku_catalog_flat(skus),
                                quotes.market_quotes(prices))
    return built, watchlist


def test_ledger_rows(spark):
    built, _ = _ledger(spark)
    rows = sorted(((r.trace_id, r.quantity, r.market_price, r.transaction_value, r.quarter,
                    r.week) for r in built.collect()), key=repr)
    assert rows == golden.LEDGER
    years = {r.trace_id: r.year for r in built.collect()}
    assert years["t1"] == 2024      # the trade year replaces the vintage


def test_top_region(spark):
    built, _ = _ledger(spark)
    top = reports.top_region_per_sku(reports.region_volume(built))
    assert sorted((r.sku, r.quarter, r.region_name, r.quantity) for r in top.collect()) == \
        golden.TOP_REGION


def test_brand_ranking_and_headline(spark):
    built, _ = _ledger(spark)
    ranking = reports.brand_ranking(built)
    got = [(r["rank"], r.brand_name, r.sku, r.transaction_value)
           for r in ranking.orderBy("rank").collect()]
    assert got == golden.BRAND_RANKING
    headline = reports.brand_headline(reports.top_brands(ranking, 2)).first().headline
    assert headline == ("The top two most profitable brands are Alpha and Alpha with total "
                        "revenues of $440.00 and $300.00.")


def test_ending_inventory(spark):
    built, watchlist = _ledger(spark)
    got = [tuple(r) for r in reports.ending_inventory(built, watchlist).collect()]
    assert got == golden.ENDING_INVENTORY


def test_headline_with_one_or_no_row(spark):
    one = spark.createDataFrame([(1, 7, "Solo", "S-1", -1234.5)],
                                "rank int, brand_id bigint, brand_name string, sku string, "
                                "transaction_value double")
    assert reports.brand_headline(one).first().headline == (
        "The top two most profitable brands are Solo with total revenues of $-1234.50.")
    none = one.limit(0)
    assert reports.brand_headline(none).first().headline == (
        "The top two most profitable brands are  with total revenues of $.")
