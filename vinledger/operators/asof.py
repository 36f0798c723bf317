"""Backward as-of join that stays balanced when one key is very hot.

For each left row, find the right row of the same key with the greatest
(time, tie-break...) at or before the left row's time (or strictly before it).

Spark has no as-of join, and a window partitioned by the key alone sends every
row of a hot key to one task.  Here both sides are cut into (key, time bucket)
groups instead:

1. The last right row of each (key, bucket) comes from a partial aggregate.
2. A small window over those per-bucket rows (one row per key and bucket)
   gives each bucket the last right row of all *earlier* buckets: its seed.
3. Seeds, right rows and left rows are unioned; one window per
   (key, bucket), ordered by time, carries the last right row forward to
   each left row.

The right row is carried as a struct, so a NULL payload (a quote without a
price) is picked like any other row and never skipped for an older one.
Only the union's (key, bucket) exchange moves full rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vinledger.session import cut_lineage

# Default bucket width: one day.  Size it so that the rows of the hottest key
# in one bucket fit comfortably in one task.
DEFAULT_BUCKET_SECONDS = 86_400
#: Size of the quantile sketches: ranks are off by less than 0.01 % of a key's rows.
SKETCH_SIZE = 32_768


def bucket_seconds_for(df: DataFrame, key: str, time: str, rows_per_bucket: int = 1_000_000,
                       shortest: int = 60, longest: int = 30 * 86_400) -> int:
    """A bucket width that keeps the busiest key's rows per bucket near a target.

    One partial aggregate finds the busiest key's row count and time span; their
    ratio sets the width, clamped to [``shortest``, ``longest``] seconds.  A burst on
    a rare key leaves it unchanged.  Any width gives the same results; the width only
    balances the work across tasks.
    """
    busiest = (
        df.filter(F.col(key).isNotNull() & F.col(time).isNotNull())
        .groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.min(time).alias("first"), F.max(time).alias("last"))
        .agg(F.max(F.struct("n", "first", "last"))).first()[0])
    if busiest is None:
        return longest
    span = max((busiest.last - busiest.first).total_seconds(), 1)
    return int(min(max(rows_per_bucket * span / busiest.n, shortest), longest))


def time_borders(tables: Sequence[tuple[DataFrame, str]], key: str,
                 rows_per_bucket: int = 1_000_000) -> DataFrame | None:
    """Times that cut each busy key's rows into buckets of about ``rows_per_bucket``.

    ``tables`` are pairs of a table with the column ``key`` and the name of its time; their
    rows count together.  Columns: __key and __borders (sorted, in microseconds), for keys
    with more rows than one bucket holds; None if there are no such keys.  The borders come
    from mergeable quantile sketches, so they follow each key's own bursts.  Only rows of
    equal time stay together, whatever their number.
    """
    times = None
    for df, time in tables:
        part = df.select(F.col(key).alias("__key"), _micros(F.col(time)).alias("__at")).dropna()
        times = part if times is None else times.unionByName(part)
    busy = times.groupBy("__key").agg(F.count("*").alias("__n")).where(F.col("__n") > rows_per_bucket)
    most = busy.agg(F.max("__n")).first()[0]
    if most is None:
        return None
    # One list of ranks serves all keys; each takes as many of them as it needs buckets.
    cuts = -(-most // rows_per_bucket)
    ranks = F.array(*[F.lit(i / cuts) for i in range(1, cuts)])
    buckets = F.ceil(F.col("__n") / rows_per_bucket)
    starts_bucket = F.filter("__at", lambda at, i: F.floor((i + 1) * buckets / cuts) > F.floor(i * buckets / cuts))
    return cut_lineage(
        times.join(busy, "__key").groupBy("__key", "__n")
        .agg(F.kll_sketch_agg_bigint("__at", F.lit(SKETCH_SIZE)).alias("__sketch"))
        .select("__key", "__n", F.kll_sketch_get_quantile_bigint("__sketch", ranks).alias("__at"))
        .select("__key", F.array_distinct(starts_bucket).alias("__borders")), "borders")


def _micros(time: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), time)


def time_bucket(ts: str | Column, bucket_seconds: int) -> Column:
    """Bucket number of a zone-less timestamp: seconds since 1970 / width."""
    c = F.col(ts) if isinstance(ts, str) else ts
    seconds = F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)
    return F.floor(seconds / F.lit(bucket_seconds)).cast("long")


def asof_join(left: DataFrame, right: DataFrame, by: str, left_time: str, right_time: str,
              right_cols: Sequence[str], tie_cols: Sequence[str] = (),
              strict: bool = False, bucket_seconds: int | None = DEFAULT_BUCKET_SECONDS,
              out: str = "match", borders: DataFrame | None = None,
              known_from: str | None = None) -> DataFrame:
    """Left rows with the latest right row of the same ``by`` value.

    * ``left_time`` must not be NULL; right rows with a NULL key or time are
      ignored.
    * Among right rows of equal time the greatest ``tie_cols`` (in order,
      NULLs lowest) wins, then the greatest remaining ``right_cols``.
    * ``strict``: match only right rows strictly before the left time;
      otherwise an equal time matches.
    * ``borders`` (see ``time_borders``) cuts each key at times of its own, in place of
      buckets of ``bucket_seconds``; without either, each key is one bucket.
    * ``known_from`` names a right column with the time from which a row can be used, if
      that isn't ``right_time``.  A left row then gets the greatest row usable at its time.
    * The result has all left columns plus ``out``: a struct of
      ``right_time``, ``tie_cols`` and ``right_cols`` (NULL when nothing
      matches).  Left row count is kept.
    """
    payload = [right_time, *tie_cols, *[c for c in right_cols if c not in tie_cols]]
    q_struct = F.struct(*[F.col(c) for c in payload])
    q_type = right.select(q_struct.alias("q")).schema["q"].dataType

    def bucketed(rows: DataFrame) -> DataFrame:
        """Rows (__key, __time, ...) with the bucket of their time."""
        if borders is None:
            return rows.withColumn("__bucket", time_bucket("__time", bucket_seconds) if bucket_seconds
                                   else F.lit(0).cast("long"))
        passed = F.size(F.filter("__borders", lambda border: border <= _micros(F.col("__time"))))
        return (rows.join(borders, "__key", "left")
                .withColumn("__bucket", F.coalesce(F.when(F.col("__borders").isNotNull(), passed), F.lit(0)).cast("long"))
                .drop("__borders"))

    usable = known_from or right_time
    r = bucketed(right.filter(F.col(by).isNotNull() & F.col(right_time).isNotNull() & F.col(usable).isNotNull())
                 .select(F.col(by).alias("__key"), F.col(usable).alias("__time"), q_struct.alias("__q")))
    left_cols = left.columns
    lft = bucketed(left.select(F.col(by).alias("__key"), F.col(left_time).alias("__time"),
                               F.struct(*[F.col(c) for c in left_cols]).alias("__l")))
    l_type = lft.schema["__l"].dataType

    def carried(column: str, window) -> Column:
        """The last right row so far, or the greatest if they aren't in their own order."""
        return (F.last(column, ignorenulls=True) if known_from is None else F.max(column)).over(window)

    # Seeds: the last right row of all earlier buckets, for buckets with left rows.
    per_bucket = (r.groupBy("__key", "__bucket").agg(F.max("__q").alias("__last"))
                  .withColumn("__has_left", F.lit(False)))
    left_buckets = (lft.select("__key", "__bucket").distinct()
                    .withColumn("__last", F.lit(None).cast(q_type))
                    .withColumn("__has_left", F.lit(True)))
    # A left bucket sorts before the right rows of its own bucket, so the
    # rows before it are exactly the earlier buckets.
    wk = (Window.partitionBy("__key").orderBy("__bucket", F.desc("__has_left"))
          .rowsBetween(Window.unboundedPreceding, -1))
    seeds = (per_bucket.unionByName(left_buckets)
             .withColumn("__seed", carried("__last", wk))
             .filter(F.col("__has_left") & F.col("__seed").isNotNull())
             # A seed comes before all rows of its bucket.
             .select("__key", F.lit(None).cast("timestamp_ntz").alias("__time"), F.col("__seed").alias("__q"), "__bucket"))

    if borders is not None or bucket_seconds:
        r = r.unionByName(seeds)
    right_side = 0 if not strict else 2
    ties = payload[1:]
    rows = (r.select("__key", "__bucket", "__time", F.lit(right_side).alias("__side"),
                    *[F.col("__q")[c].alias(f"__tie{i}") for i, c in enumerate(ties)],
                    "__q", F.lit(None).cast(l_type).alias("__l"))
            .unionByName(lft.select("__key", "__bucket", "__time", F.lit(1).alias("__side"),
                                    *[F.lit(None).cast(q_type[c].dataType).alias(f"__tie{i}")
                                      for i, c in enumerate(ties)],
                                    F.lit(None).cast(q_type).alias("__q"), "__l")))
    # Plain sort keys (time, side, then the tie-break fields, NULLs first)
    # order equal-time right rows the way the struct comparison would.
    w = (Window.partitionBy("__key", "__bucket")
         .orderBy("__time", "__side", *[F.col(f"__tie{i}").asc_nulls_first()
                                        for i in range(len(ties))])
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    picked = (rows.withColumn(out, carried("__q", w))
              .filter(F.col("__side") == 1))
    return picked.select(*[F.col("__l")[c].alias(c) for c in left_cols], out)
