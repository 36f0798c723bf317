"""Log stitching and record parsing: hand-worked cases and laws."""

from __future__ import annotations

import collections

import pyarrow.parquet as pq
import pytest

import golden
from vinledger.operators.stitch import inside_and_edges, normalized_files
from vinledger.plans import catalog, logs, quotes, trades
from vinledger.session import work_dir


def _df(spark, rows):
    return spark.createDataFrame(rows, "file_name string, body string")


def _entries(df):
    return collections.Counter(
        (str(r.timestamp), r.message_type, r.trace_id, r.details) for r in logs.log_entries(df).collect())


def test_golden_records(spark):
    df = _df(spark, golden.LOG_FILES)
    entries = logs.log_entries(df).collect()
    assert len(entries) == 17
    assert [r.excerpt for r in logs.log_rejects(df).collect()] == [
        "2024-02-03 08:00:00 | RESPONSE | t5 |"]
    by_trace = {(r.trace_id, r.message_type): r.details for r in entries}
    # A record wrapped over two lines, and a header cut across two files.
    assert by_trace[("t2", "ORDER")] == "sell WINE-AAA-001 4"
    assert by_trace[("t3", "ORDER")] == "sell WHKY-BBB-003 5"


# The log texts below are made up for the tests; the expected entries are worked out by hand.
@pytest.mark.parametrize("rows, expected", [
    # A file without a final line feed: the next header joins the record's details.
    ([("log_1.txt", "2024-01-01 00:00:00 | ORDER | a | buy X 1"),
      ("log_2.txt", "2024-01-01 00:00:01 | TRANSACTION | a | 5\n")],
     [("2024-01-01 00:00:00", "ORDER", "a", "buy X 12024-01-01 00:00:01 | TRANSACTION | a | 5")]),
    # A record wrapping from a file that ends in a line feed: two spaces.
    ([("log_1.txt", "2024-01-01 00:00:00 | ORDER | a | buy\n"),
      ("log_2.txt", "X 1\n2024-01-01 00:00:01 | TRANSACTION | a | 5")],
     [("2024-01-01 00:00:00", "ORDER", "a", "buy  X 1"), ("2024-01-01 00:00:01", "TRANSACTION", "a", "5")]),
    # CRLF and lone CR line ends, a DEBUG line, an impossible date.
    ([("log_3.txt", "2024-01-01 00:00:00 | ORDER | a | buy X 2\r\n"
                    "2024-01-01 00:00:00 | DEBUG | a | noise\r"
                    "2024-02-30 00:00:01 | TRANSACTION | a | 5\r\n")],
     [("2024-01-01 00:00:00", "ORDER", "a", "buy X 2 2024-01-01 00:00:00 | DEBUG | a | noise"),
      ("None", "TRANSACTION", "a", "5")]),
    # Empty files, a record wrapping over whole files, and numeric file order (2 before 10).
    ([("log_10.txt", "tail of ten\n"), ("log_2.txt", ""),
      ("log_1.txt", "pre\n2024-01-01 00:00:00 | RESULT | r | error\n"),
      ("log_3.txt", "line a\nline b\n"), ("log_4.txt", ""),
      ("log_5.txt", "2024-01-01 00:00:02 | RESPONSE | r | ack")],
     [("2024-01-01 00:00:00", "RESULT", "r", "error  line a line b"),
      ("2024-01-01 00:00:02", "RESPONSE", "r", "acktail of ten")]),
    # A header cut inside the time, across three files.
    ([("log_1.txt", "x\n2024-01-01 00:00:00 | ORDER | a | sell Y 3\n2024-01"),
      ("log_2.txt", "-01 00:00"), ("log_3.txt", ":09 | TRANSACTION | a | 1\n")],
     [("2024-01-01 00:00:00", "ORDER", "a", "sell Y 3"), ("2024-01-01 00:00:09", "TRANSACTION", "a", "1")]),
    # Only empty or preamble text.
    ([("log_1.txt", "just a banner"), ("log_2.txt", "")], []),
])
def test_hand_worked_cases(spark, rows, expected):
    assert _entries(_df(spark, rows)) == collections.Counter(expected)


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_moving_a_cut_inside_a_line_changes_nothing(spark, data_root, table):
    path = f"{data_root}/{table}/log_files.parquet"
    rows = sorted(((r["file_name"], r["body"]) for r in pq.read_table(path).to_pylist() if r["body"]),
                  key=lambda r: int(r[0][4:-4]))
    moved, shifts = [list(r) for r in rows], 0
    for one, following in zip(moved, moved[1:], strict=False):
        piece = following[1][:5]
        if one[1][-1] not in "\r\n" and len(following[1]) > 5 and not set(piece) & set("\r\n"):
            one[1], following[1], shifts = one[1] + piece, following[1][5:], shifts + 1
    assert shifts
    assert _entries(_df(spark, [tuple(r) for r in moved])) == _entries(spark.read.parquet(path))


def test_rejects_plus_entries_equal_records(spark, small_tables):
    df = spark.read.parquet(f"{small_tables}/log_files.parquet")
    recs = logs.records(df).count()
    assert logs.log_entries(df).count() + logs.log_rejects(df).count() == recs


def test_quarantine_and_clean_entries_cover_records(spark, small_tables):
    df = spark.read.parquet(f"{small_tables}/log_files.parquet")
    clean, quarantined = logs.log_quarantine(df, work_dir(spark, "test-quarantine"))
    assert set(r.reason for r in quarantined.select("reason").distinct().collect()) <= {
        "short_record", "bad_timestamp"}
    assert quarantined.count() + clean.count() == logs.records(df).count()
    assert clean.exceptAll(logs.log_entries(df).where("timestamp is not null")).isEmpty()


def test_clean_and_bad_quotes_and_products_make_up_the_input(spark, odd_tables):
    prices, skus = (spark.read.parquet(f"{odd_tables}/{t}.parquet") for t in ("market_prices", "skus"))
    clean, bad = quotes.quote_quarantine(prices, work_dir(spark, "test-quarantine"))
    assert clean.count() > 0 and bad.count() > 0 and clean.count() + bad.count() == prices.count()
    assert clean.where("sku is null or timestamp is null or price_usd is null").isEmpty()
    clean, problems = catalog.catalog_validation(skus, work_dir(spark, "test-quarantine"))
    assert clean.count() + problems.select("id").distinct().count() == skus.count()
    assert clean.join(problems, "id").isEmpty()


def test_order_details_rules(spark):
    rows = [("log_1.txt", "\n".join([
        "2024-01-01 00:00:00 | ORDER | a | rebuy X 5",
        "2024-01-01 00:00:00 | ORDER | b | sell X 12.5",
        "2024-01-01 00:00:00 | ORDER | c | BUY X 5",
        "2024-01-01 00:00:00 | ORDER | d | sell X -5",
        "2024-01-01 00:00:00 | ORDER | e | sell X 3,250",
        "2024-01-01 00:00:00 | ORDER | f | cancel X",
        "2024-01-01 00:00:00 | ORDER | g | sell X \u0661\u0665",     # Arabic-Indic digits
        "2024-01-01 00:00:00 | ORDER | h | sell X 99999999999999999999",
    ]))]
    entries = logs.log_entries(_df(spark, rows))
    parsed = {r.trace_id: (r.action, r.quantity) for r in trades.order_parse(entries).collect()}
    assert parsed == {"a": ("buy", -5), "b": ("sell", 12), "e": ("sell", 3),
                      "g": ("sell", 15), "h": ("sell", None)}
    unparsed = sorted(r.trace_id for r in trades.unparsed_orders(entries).collect())
    assert unparsed == ["c", "d", "f"]


def test_a_filter_on_the_fields_does_not_repeat_the_clean_up(spark):
    raw = spark.createDataFrame([("2024-01-05 09:00:00 | ORDER | t1 | sell WINE-AAA-001 2\n",)], "raw string")
    orders = logs.parse_raw(raw).where("n_parts = 4 and message_type in ('ORDER', 'TRANSACTION')")
    assert orders._jdf.queryExecution().optimizedPlan().toString().count("trim(") == 1
    assert [tuple(row)[2:] for row in orders.select("record", "n_parts", "message_type", "trace_id", "details").collect()] \
        == [("ORDER", "t1", "sell WINE-AAA-001 2")]


def test_stored_entries_take_one_pass_over_the_files(spark):
    files = _df(spark, golden.LOG_FILES).coalesce(1)
    rows = inside_and_edges(normalized_files(files), logs.parse_raw)
    rows.collect()
    assert "ReusedExchange" in rows._jdf.queryExecution().executedPlan().toString()
    stored = logs.stored_entries(files, "ORDER", "TRANSACTION").collect()
    assert collections.Counter(stored) == collections.Counter(
        logs.log_entries(files).where("message_type in ('ORDER', 'TRANSACTION')").collect())
