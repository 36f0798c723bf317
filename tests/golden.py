"""A small hand-made input whose results were worked out by hand.

The log text, catalog and quotes are made up for the tests.  The three log
files exercise a wrapped record, a header cut across files, a record with
empty details, an unparseable order, an unknown SKU, a doubled transaction,
ISO week 1 in December, a quote at exactly the order time and a latest quote
without a price.
"""

from __future__ import annotations

import datetime as dt

LOG_FILES = [
    ("log_1.txt",
     "boot banner\n"
     "2024-01-05 09:00:00 | ORDER | t1 | buy WINE-AAA-001 10\n"
     "2024-01-05 09:00:01 | TRANSACTION | t1 | 1000.00\n"
     "2024-01-10 09:00:00 | ORDER | t2 | sell\n"
     "WINE-AAA-001 4\n"
     "2024-01-10 09:00:01 | TRANSACTION | t2 | 440.00\n"
     "2024-02-01 12:00:00 | ORD"),
    ("log_2.txt",
     "ER | t3 | sell WHKY-BBB-003 5\n"
     "2024-02-01 12:00:01 | TRANSACTION | t3 | 95.00\n"
     "2024-02-02 08:00:00 | ORDER | t4 | sell WINE-AAA-002 7\n"
     "2024-02-02 08:00:01 | RESULT | t4 | rejected | no stock\n"
     "2024-02-03 08:00:00 | RESPONSE | t5 |\n"
     "2024-02-04 08:00:00 | ORDER | t6 | cancel WINE-AAA-001\n"
     "2024-02-04 08:00:01 | TRANSACTION | t6 | 0\n"),
    ("log_10.txt",
     "2024-03-05 10:00:00 | ORDER | t7 | sell GIN-ZZZ-999 2\n"
     "2024-03-05 10:00:01 | TRANSACTION | t7 | 60.00\n"
     "2024-12-30 10:00:00 | ORDER | t8 | sell WINE-AAA-002 3\n"
     "2024-12-30 10:00:01 | TRANSACTION | t8 | 75.00\n"
     "2024-12-30 10:00:02 | TRANSACTION | t8 | 75.00\n"
     "2025-02-01 00:00:00 | ORDER | t9 | sell WINE-AAA-001 1\n"
     "2025-02-01 00:00:01 | TRANSACTION | t9 | 120.00\n"),
]


def _product(pid, code, brand, region, vintage):
    return (pid, code, (1, "Wine"), (region[0], region[1], (1, "Country")), None,
            brand, (13.0, 750.0, vintage, None, "grape", None, None, None))


CATALOG = [
    _product(1, "WINE-AAA-001", (1, "Alpha"), (1, "North"), 1990),
    _product(2, "WINE-AAA-002", (1, "Alpha"), (2, "South"), 2001),
    _product(3, "WHKY-BBB-003", (2, "Beta"), (3, "Isle"), 2010),
]


def _t(s):
    return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")


QUOTES = [
    ("WINE-AAA-001-1", _t("2024-01-01 00:00:00"), 100.0, "FEED", _t("2024-01-01 00:00:01")),
    ("WINE-AAA-001-2", _t("2024-01-10 09:00:00"), 110.0, "FEED", _t("2024-01-10 09:00:01")),
    ("WINE-AAA-001-3", _t("2024-06-01 00:00:00"), None, "FEED", _t("2024-06-01 00:00:01")),
    ("WINE-AAA-002-1", _t("2024-01-01 00:00:00"), 50.0, "FEED", _t("2024-01-01 00:00:01")),
    ("WHKY-BBB-003-1", _t("2024-03-01 00:00:00"), 20.0, "FEED", _t("2024-03-01 00:00:01")),
    ("badquote", _t("2024-01-01 00:00:00"), 1.0, "FEED", _t("2024-01-01 00:00:01")),
]

WATCHLIST = [(1, "WINE-AAA-002"), (2, "GIN-ZZZ-999"), (3, "WINE-AAA-001"), (4, "NONE-000")]

# Expected ledger rows: trace_id, quantity, market_price, transaction_value, quarter, week.
LEDGER = sorted([
    ("t1", -10, 100.0, -1000.0, "2024Q1", 1),
    ("t2", 4, 110.0, 440.0, "2024Q1", 2),
    ("t3", 5, None, None, "2024Q1", 5),
    ("t7", 2, None, None, "2024Q1", 10),
    ("t8", 3, 50.0, 150.0, "2024Q4", 1),
    ("t8", 3, 50.0, 150.0, "2024Q4", 1),
    ("t9", 1, None, None, "2025Q1", 5),
], key=repr)

TOP_REGION = sorted([
    ("WHKY-BBB-003", "2024Q1", "Isle", 5),
    ("WINE-AAA-001", "2024Q1", "North", -6),
    ("WINE-AAA-001", "2025Q1", "North", 1),
    ("WINE-AAA-002", "2024Q4", "South", 6),
])

BRAND_RANKING = [
    (1, "Alpha", "WINE-AAA-001", 440.0),
    (2, "Alpha", "WINE-AAA-002", 300.0),
    (3, "Beta", "WHKY-BBB-003", 0.0),
]

ENDING_INVENTORY = [(1, "WINE-AAA-002", 6), (2, "GIN-ZZZ-999", 2), (3, "WINE-AAA-001", -6)]


def frames(spark):
    from vinledger.sources.tables import (CATALOG_SCHEMA, LOG_FILES_SCHEMA, QUOTES_SCHEMA,
                                          WATCHLIST_SCHEMA)
    return (spark.createDataFrame(LOG_FILES, LOG_FILES_SCHEMA),
            spark.createDataFrame(CATALOG, CATALOG_SCHEMA),
            spark.createDataFrame(QUOTES, QUOTES_SCHEMA),
            spark.createDataFrame(WATCHLIST, WATCHLIST_SCHEMA))
