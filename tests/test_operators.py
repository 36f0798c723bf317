"""The as-of join, running totals and ordered scan against plain Python."""

from __future__ import annotations

import bisect
import collections
import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from vinledger.operators.asof import asof_join, bucket_seconds_for, time_borders, time_bucket
from vinledger.operators.ordered import ordered_scan
from vinledger.operators.running import running_total
from vinledger.operators.spread import spread

BASE = dt.datetime(2024, 1, 1)


def _random_case(seed, n_left=200, n_right=300):
    rnd = random.Random(seed)
    keys = ["A", "B", "C", None]
    right = []
    for i in range(n_right):
        t = BASE + dt.timedelta(hours=rnd.randrange(0, 24 * 20), seconds=rnd.choice([0, 0, 0.5]))
        price = rnd.choice([None, 1.0, 2.5, 3.0, float(i)])
        right.append((rnd.choice(keys[:3]) if rnd.random() > 0.05 else None,
                      t if rnd.random() > 0.02 else None, f"q{rnd.randrange(0, 50):03d}", price))
    left = []
    for i in range(n_left):
        # Some left times equal right times exactly.
        t = rnd.choice(right)[1] if rnd.random() < 0.2 else \
            BASE + dt.timedelta(hours=rnd.randrange(-24, 24 * 21))
        left.append((i, rnd.choice(keys), t or BASE))
    return left, right


def _expected(left, right, strict):
    out = {}
    for i, key, t in left:
        best = None
        for k, rt, qid, price in right:
            if k is None or rt is None or key is None or k != key:
                continue
            if rt < t or (rt == t and not strict):
                cand = (rt, qid, (price is not None, price if price is not None else 0))
                if best is None or cand > best[0]:
                    best = (cand, (rt, qid, price))
        out[i] = best[1] if best else None
    return out


@pytest.mark.parametrize("seed,strict,bucket", [(1, False, 86_400), (2, False, 3_600),
                                               (3, True, 86_400), (4, False, 7 * 86_400),
                                               (5, True, 600)])
def test_asof_matches_brute_force(spark, seed, strict, bucket):
    left, right = _random_case(seed)
    ldf = spark.createDataFrame(left, "id int, key string, t timestamp_ntz")
    rdf = spark.createDataFrame(right, "key string, rt timestamp_ntz, qid string, price double")
    got = asof_join(ldf, rdf, "key", "t", "rt", ["price"], tie_cols=["qid", "price"],
                    strict=strict, bucket_seconds=bucket)
    rows = got.collect()
    assert len(rows) == len(left)
    expected = _expected(left, right, strict)
    for r in rows:
        m = r.match
        assert (None if m is None else (m.rt, m.qid, m.price)) == expected[r.id], r.id


def _burst_case():
    """Key A has most rows within a few minutes of a year; B and C are rare."""
    rnd = random.Random(23)
    def when(key):
        seconds = rnd.randrange(0, 300) if key == "A" and rnd.random() < 0.8 else rnd.randrange(0, 365 * 86_400)
        return BASE + dt.timedelta(seconds=seconds)
    keys = rnd.choices("ABC", weights=[20, 1, 1], k=900)
    left = [(i, k, when(k)) for i, k in enumerate(keys[:300])]
    right = [(k, when(k), f"{rnd.randrange(50)}", rnd.choice([None, 1.0, 2.0])) for k in keys[300:]]
    return left, right


def test_borders_follow_bursts_and_keep_the_result(spark):
    left, right = _burst_case()
    ldf = spark.createDataFrame(left, "id int, key string, t timestamp_ntz")
    rdf = spark.createDataFrame(right, "key string, rt timestamp_ntz, qid string, price double")
    borders = time_borders([(ldf, "t"), (rdf, "rt")], "key", rows_per_bucket=50)
    cuts = {r["__key"]: r["__borders"] for r in borders.collect()}
    assert "A" in cuts and cuts["A"] == sorted(cuts["A"])
    times = sorted((t - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
                   for k, t in [(r[1], r[2]) for r in left] + [(r[0], r[1]) for r in right] if k == "A")
    held = collections.Counter(bisect.bisect_right(cuts["A"], t) for t in times)
    assert max(held.values()) <= 100 and len(held) > 10
    assert time_borders([(ldf, "t"), (rdf, "rt")], "key") is None       # no key fills a bucket
    expected = _expected(left, right, False)
    for cut in (borders, None):
        for r in asof_join(ldf, rdf, "key", "t", "rt", ["price"], tie_cols=["qid", "price"], borders=cut,
                           bucket_seconds=None).collect():
            assert (None if r.match is None else (r.match.rt, r.match.qid, r.match.price)) == expected[r.id]


def test_rows_count_from_when_they_are_known(spark):
    left, right = _burst_case()
    rnd = random.Random(3)      # deliveries come early, at once, or up to 20 days late, some twice
    right = [(*r, r[1] + dt.timedelta(seconds=rnd.choice([-60, 0, 5, 1_700_000]))) for r in right]
    right += [(*r[:4], r[4] + dt.timedelta(days=3)) for r in right[:100]]
    ldf = spark.createDataFrame(left, "id int, key string, t timestamp_ntz")
    rdf = spark.createDataFrame([(*r, max(r[1], r[4])) for r in right],
                                "key string, rt timestamp_ntz, qid string, price double, got timestamp_ntz, known timestamp_ntz")
    borders = time_borders([(ldf, "t"), (rdf, "known")], "key", rows_per_bucket=50)
    for cut, seconds in ((borders, None), (None, 86_400), (None, None)):
        got = asof_join(ldf, rdf, "key", "t", "rt", ["price"], tie_cols=["qid", "price"], borders=cut,
                        bucket_seconds=seconds, known_from="known").collect()
        for r in got:
            usable = [(q[1], q[2], q[3] is not None, q[3]) for q in right if q[0] == r.key and max(q[1], q[4]) <= r.t]
            best = max(usable, default=None)
            assert (None if r.match is None else (r.match.rt, r.match.qid, r.match.price)) == (
                None if best is None else (best[0], best[1], best[3]))


def test_asof_plan_has_no_nested_loop_or_python(spark):
    left, right = _random_case(7, 10, 10)
    ldf = spark.createDataFrame(left, "id int, key string, t timestamp_ntz")
    rdf = spark.createDataFrame(right, "key string, rt timestamp_ntz, qid string, price double")
    plan = asof_join(ldf, rdf, "key", "t", "rt", ["price"])._jdf.queryExecution() \
        .executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert "EvalPython" not in plan


def test_time_bucket_is_monotone(spark):
    times = [BASE + dt.timedelta(seconds=s) for s in range(-100_000, 100_000, 7_777)]
    df = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
    buckets = [r.b for r in df.select(time_bucket("t", 3_600).alias("b")).collect()]
    assert buckets == sorted(buckets)


def test_running_total_matches_cumulative_sum(spark):
    rnd = random.Random(11)
    rows = [(rnd.choice("XYZ"), BASE + dt.timedelta(hours=rnd.randrange(0, 24 * 30)),
             f"t{i:04d}", rnd.randrange(-50, 50)) for i in range(400)]
    df = spark.createDataFrame(rows, "sku string, ts timestamp_ntz, trace string, q long")
    got = running_total(df, ["sku"], ["ts", "trace", "q"], "q", time_bucket("ts", 86_400),
                        out="pos", prev_out="prev").collect()
    expected = {}
    for sku in "XYZ":
        acc = 0
        for r in sorted((r for r in rows if r[0] == sku), key=lambda r: (r[1], r[2], r[3])):
            expected[r[2]] = (acc + r[3], acc)
            acc += r[3]
    assert {r.trace: (r.pos, r.prev) for r in got} == expected


def test_ordered_scan_across_blocks(spark):
    rows = [(n, f"f{n}", n % 3, n % 2 == 0) for n in [1, 2, 3, 7, 8, 20, 21, 22, 50]]
    df = spark.createDataFrame(rows, "n long, name string, v long, flag boolean")
    out = ordered_scan(df, ["n", "name"], F.floor(F.col("n") / 10), sums=["v"], carry=["flag"],
                       rank_col="rank").orderBy("n").collect()
    acc, prev = 0, None
    for i, (r, src) in enumerate(zip(out, rows), start=1):
        assert (r["rank"], r.v_before, r.prev_flag) == (i, acc, prev)
        acc += src[2]
        prev = src[3]


def test_bucket_width_follows_the_densest_key(spark):
    # Key "hot": 3,600 rows over one hour (1 row/s); key "cold": 2 rows a day apart.
    hot = [("hot", BASE + dt.timedelta(seconds=s)) for s in range(3600)]
    cold = [("cold", BASE), ("cold", BASE + dt.timedelta(days=1))]
    df = spark.createDataFrame(hot + cold, "k string, t timestamp_ntz")
    assert 590 <= bucket_seconds_for(df, "k", "t", rows_per_bucket=600) <= 610
    assert bucket_seconds_for(df, "k", "t", rows_per_bucket=10, shortest=60) == 60
    assert bucket_seconds_for(df.filter("k = 'cold'"), "k", "t", rows_per_bucket=10,
                              longest=3600) == 3600


def test_spread_deals_out_a_row_group_that_one_task_would_read(spark, tmp_path):
    path = str(tmp_path / "one-row-group")
    spark.range(4000).coalesce(1).write.parquet(path)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        table = spark.read.parquet(path)
        assert table.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
        assert max(table.rdd.glom().map(len).collect()) == 4000
        dealt = spread(table)
        assert max(dealt.rdd.glom().map(len).collect()) <= 2 * 4000 / spark.sparkContext.defaultParallelism
        assert sorted(row.id for row in dealt.collect()) == list(range(4000))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
