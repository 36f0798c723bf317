"""Incremental folding, resumable runs and quote history merges equal batch results."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import golden
from vinledger import jobs
from vinledger.functions import patterns
from vinledger.plans import catalog, ledger, logs, quotes, trades


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def _batch_ledger(log_files, skus, prices):
    entries = logs.log_entries(log_files)
    matched = trades.trade_match(trades.order_parse(entries), entries)
    return ledger.ledger_build(matched, catalog.sku_catalog_flat(skus), quotes.market_quotes(prices))


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_merge_in_two_batches(spark, data_root, table):
    tables = f"{data_root}/{table}"
    result = jobs.ledger_incremental_merge(spark, tables)
    assert _same(result, jobs.ledger_build(spark, tables))


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_late_log_file(spark, data_root, table):
    tables = f"{data_root}/{table}"
    inputs = jobs.Inputs(spark, tables)
    changes = jobs.ledger_late_file(spark, tables)
    number = F.regexp_extract("file_name", patterns.FILE_NUMBER, 1).cast("int")
    late = sorted(r.n for r in inputs.log_files.where("length(body) > 0").select(number.alias("n")).collect())[1]
    before = _batch_ledger(inputs.log_files.where(number != late), inputs.skus, inputs.market_prices)
    after = jobs.ledger_build(spark, tables)
    columns = changes.columns[1:]
    assert not changes.isEmpty()
    assert _same(changes.where("change = 'added'").drop("change"), after.exceptAll(before).select(*columns))
    assert _same(changes.where("change = 'removed'").drop("change"), before.exceptAll(after).select(*columns))


def _unfinished_write(spark, folder):
    """Leave what Spark leaves behind when it stops while it writes to ``folder``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/_temporary/0/task_1/part-00000")
    path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path).close()
