"""Relations that must hold between jobs, and approximate jobs within their bounds."""

from __future__ import annotations

import collections
import datetime
import math

import pytest
from pyspark.sql import functions as F

from vinledger import jobs
from vinledger.plans import ledger as led
from vinledger.plans import positions, quotes, reports
from vinledger.session import cut_lineage


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def inputs(request, spark, data_root):
    return jobs.Inputs(spark, f"{data_root}/{request.param}")


def test_last_running_position_is_ending_inventory(inputs):
    cutoff = "2025-02-01 00:00:00"
    before = inputs.ledger.filter(F.col("timestamp") < F.lit(cutoff).cast("timestamp_ntz"))
    pos = positions.running_position(before).groupBy("sku").agg(
        F.max_by("position", F.struct("timestamp", "trace_id", "quantity")).alias("last"))
    inv = reports.ending_inventory_all(inputs.ledger, cutoff)
    joined = pos.join(inv, "sku", "full_outer")
    assert joined.filter(~F.col("last").eqNullSafe(F.col("ending_inventory"))).isEmpty()


def test_negative_events_are_first_drops_below_zero(inputs):
    events = positions.negative_position_events(inputs.ledger).collect()
    rows = positions.running_position(inputs.ledger).collect()
    by_sku = collections.defaultdict(list)
    for r in rows:
        by_sku[r.sku].append(r)
    expected = collections.Counter()
    for sku, rs in by_sku.items():
        prev = 0
        for r in sorted(rs, key=lambda r: (r.timestamp, r.trace_id, r.quantity)):
            if r.position < 0 <= prev:
                expected[(sku, r.timestamp, r.trace_id, r.quantity, r.position)] += 1
            prev = r.position
    assert collections.Counter(tuple(e) for e in events) == expected


def test_month_end_position_matches_cumulative_sum(inputs):
    monthly = positions.monthly_net_position(inputs.ledger)
    last = monthly.filter(F.col("month") == F.lit("2025-06-01").cast("date"))
    totals = (inputs.ledger.filter(F.col("sku").isNotNull()
                                   & (F.col("timestamp") < F.lit("2025-07-01").cast("timestamp_ntz")))
              .groupBy("sku").agg(F.sum("quantity").alias("total")))
    joined = last.join(totals, "sku", "left")
    assert joined.filter(F.col("position") != F.coalesce("total", F.lit(0))).isEmpty()


def test_country_subtotals_equal_their_regions(inputs):
    cq = reports.country_quarter_volume(inputs.ledger)
    subtotal = cq.filter(F.col("region_id").isNull())
    regions = (cq.filter(F.col("region_id").isNotNull())
               .groupBy("country_id", "country_name", "year", "quarter")
               .agg(F.sum("quantity").alias("q")))
    joined = subtotal.join(regions, ["country_id", "country_name", "year", "quarter"], "full_outer")
    assert joined.filter(~F.col("quantity").eqNullSafe(F.col("q"))).isEmpty()


def test_market_shares_add_up_to_one(inputs):
    share = reports.brand_market_share(reports.brand_quarter_sales(inputs.ledger))
    sums = share.filter(F.col("share").isNotNull()).groupBy("year", "quarter") \
                .agg(F.sum("share").alias("s")).collect()
    assert all(abs(r.s - 1) < 1e-9 for r in sums)


def test_pricing_against_dedup_equals_asof_price(inputs):
    trades = inputs.trades()
    dedup = quotes.quote_dedup(inputs.quotes).select(
        "sku", "timestamp", "quote_id", "price_usd", F.lit("x").alias("venue"),
        F.col("timestamp").alias("received_at"))
    a = led.asof_market_price(trades, inputs.quotes)
    b = led.asof_market_price(trades, dedup)
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_approx_price_quantiles_within_rank_bounds(inputs):
    approx = {(r.sku, r.quarter): r for r in quotes.approx_price_quantiles(inputs.dedup).collect()}
    prices = collections.defaultdict(list)
    for r in (inputs.dedup.filter(F.col("price_usd").isNotNull())
              .select("sku", F.date_format("timestamp", "yyyy'Q'Q").alias("quarter"), "price_usd")
              .collect()):
        prices[(r.sku, r.quarter)].append(r.price_usd)
    for key, values in prices.items():
        values.sort()
        n = len(values)
        row = approx[key]
        assert row.n == n
        for q, got in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            target = math.ceil(q * n)
            slack = max(1, 0.01 * n)
            ok = [i + 1 for i, v in enumerate(values) if v == got]
            assert any(abs(pos - target) <= slack for pos in ok), (key, q)


def test_distinct_traces_within_bounds(inputs):
    approx = {r.day: r for r in jobs.logs.approx_distinct_traces_daily(inputs.entries).collect()}
    exact = (inputs.entries.filter(F.col("timestamp").isNotNull())
             .groupBy(F.to_date("timestamp").alias("day"))
             .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("trace_id").alias("d")).collect())
    assert len(exact) == len(approx)
    for r in exact:
        got = approx[r.day]
        assert got.n_entries == r.n
        assert got.distinct_traces == r.d if r.d < 100 else abs(got.distinct_traces - r.d) <= 0.05 * r.d


def test_heavy_hitters_meet_error_bounds(inputs):
    orders = inputs.orders
    counts = collections.Counter(r.sku for r in orders.select("sku").collect())
    total = sum(counts.values())
    top = jobs.rep.heavy_hitter_skus(orders).collect()
    for r in top:
        assert abs(r.est_orders - counts[r.sku]) <= 0.001 * total
    kth = sorted(counts.values(), reverse=True)[min(19, len(counts) - 1)]
    reported = {r.sku for r in top}
    assert all(s in reported for s, c in counts.items() if c > kth + 0.002 * total)


def unit_matching(legs):
    """Matched units, revenue, cost and unpriced units of one SKU's (action, units, price) legs."""
    stock, matched, revenue, cost, unpriced = collections.deque(), 0, 0.0, 0.0, 0
    for action, units, price in legs:
        if action == "buy":
            stock.append([units, price])
            continue
        while units and stock:
            taken = min(units, stock[0][0])
            for side, p in (("revenue", price), ("cost", stock[0][1])):
                unpriced += taken * (p is None)
                revenue += taken * (p or 0) * (side == "revenue")
                cost += taken * (p or 0) * (side == "cost")
            matched, units, stock[0][0] = matched + taken, units - taken, stock[0][0] - taken
            if not stock[0][0]:
                stock.popleft()
    return matched, revenue, cost, unpriced


def check_margins(ledger):
    rows = (ledger.filter(F.col("sku").isNotNull() & F.col("action").isin("buy", "sell"))
            .select("sku", "action", "timestamp", "trace_id", "quantity", "market_price").collect())
    got = {r.sku: r for r in positions.fifo_realized_margin(ledger).collect()}
    by_sku = collections.defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.timestamp, r.trace_id, r.quantity)):
        by_sku[r.sku].append((r.action, abs(r.quantity), r.market_price))
    assert got.keys() == by_sku.keys()
    for sku, legs in by_sku.items():
        matched, revenue, cost, unpriced = unit_matching(legs)
        r = got[sku]
        assert (r.matched_units, r.unpriced_matched_units) == (matched, unpriced)
        assert abs(r.matched_revenue - revenue) < 1e-4 and abs(r.matched_cost - cost) < 1e-4
    return got


def test_fifo_margin_matches_unit_matching(inputs):
    check_margins(inputs.ledger)


def test_sell_before_any_buy_stays_unmatched(spark):
    day = datetime.datetime(2024, 1, 1)
    legs = [("a", "sell", 0, 5), ("a", "buy", 1, -3), ("a", "sell", 2, 2), ("a", "sell", 3, 2), ("a", "sell", 3, 2),
            ("a", "buy", 4, -9), ("b", "sell", 0, 4), ("b", "buy", 40, -4), ("c", "buy", 0, -1)]
    ledger = spark.createDataFrame(
        [(sku, action, day + datetime.timedelta(days=d), f"t{d}", q, 10.0 + d) for sku, action, d, q in legs],
        "sku string, action string, timestamp timestamp_ntz, trace_id string, quantity bigint, market_price double")
    got = check_margins(ledger)
    assert {sku: r.matched_units for sku, r in got.items()} == {"a": 3, "b": 0, "c": 0}


def test_both_prices_of_a_trade_use_one_copy_of_the_quotes(spark, small_tables, monkeypatch):
    stored = []

    def noted(df, name="stage"):
        stored.append(name)
        return cut_lineage(df, name)

    monkeypatch.setattr(led, "cut_lineage", noted)
    assert jobs.price_known_at_trade(spark, small_tables).count() > 0
    assert [name for name in stored if "quotes" in name] == ["traded-quotes"]
