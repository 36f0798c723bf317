"""Log jobs: records, entries, rejects, quarantine and log-level reports.

A record is cut from the stitched text (see ``operators.stitch``), stripped of
leading and trailing Unicode white space, its line feeds turned into spaces,
and split at the first three ' | '.  Records with fewer than four fields are
rejected; the rest become entries (timestamp, message_type, trace_id,
details).  A header with an impossible date gives a NULL timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vinledger.functions import patterns
from vinledger.plans import sql_fragments as sqlf
from vinledger.functions.columns import strip_unicode
from vinledger.operators.stitch import raw_records, stitched_lines, stored_records
from vinledger.sinks.parts import part_clean_and_bad

ENTRY_COLUMNS = ["timestamp", "message_type", "trace_id", "details"]


def records(log_files: DataFrame) -> DataFrame:
    """All records found, parsed as far as they go.

    Columns: record (stripped, line feeds as spaces), n_parts, timestamp,
    message_type, trace_id, details, first_file, last_file, n_files.
    """
    return parse_raw(raw_records(log_files))


def parse_raw(raw: DataFrame) -> DataFrame:
    """Strip, flatten and split raw record texts (see ``records``); other columns stay."""
    others = [c for c in raw.columns if c not in ("raw", "is_record")]
    cleaned = raw.select(F.replace(strip_unicode("raw"), F.lit("\n"), F.lit(" ")).alias("record"), *others)
    # A generator's rows hold the fields, so that a filter on them can't move below it: Spark
    # would clean and split each record again for every field the filter names.
    split = cleaned.select("*", F.explode(F.array(F.split("record", patterns.FIELD_SEPARATOR, 4))).alias("parts"))
    return split.select(
        "record",
        F.size("parts").alias("n_parts"),
        F.get("parts", 0).try_cast("timestamp_ntz").alias("timestamp"),
        F.get("parts", 1).alias("message_type"),
        F.get("parts", 2).alias("trace_id"),
        F.get("parts", 3).alias("details"),
        *others)


def entries_from_records(recs: DataFrame) -> DataFrame:
    return recs.filter(F.col("n_parts") == 4).select(*ENTRY_COLUMNS)


def log_entries(log_files: DataFrame) -> DataFrame:
    """One row per well-formed record: timestamp, message_type, trace_id, details."""
    return entries_from_records(records(log_files))


def stored_entries(log_files: DataFrame, *message_types: str) -> DataFrame:
    """``log_entries`` of some message types, written once for jobs that read them several times."""
    return stored_records(log_files, lambda raw: entries_from_records(parse_raw(raw))
                          .where(F.col("message_type").isin(*message_types)))


def rejects_from_records(recs: DataFrame) -> DataFrame:
    return recs.filter(F.col("n_parts") < 4).select(
        F.substring("record", 1, 50).alias("excerpt"))


def log_rejects(log_files: DataFrame) -> DataFrame:
    """Records with fewer than four fields, shown by their first 50 characters."""
    return rejects_from_records(records(log_files))


def with_reason(recs: DataFrame) -> DataFrame:
    """Records with why they are bad: 'short_record', 'bad_timestamp', or NULL for clean entries."""
    return recs.withColumn("reason", F.when(F.col("n_parts") < 4, F.lit("short_record"))
                           .when(F.col("timestamp").isNull(), F.lit("bad_timestamp")))


def log_quarantine(log_files: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write clean entries and bad records below ``folder``, parsed once; returns both.

    Together they account for every record found.
    """
    clean, bad = part_clean_and_bad(with_reason(records(log_files)), folder, F.col("reason").isNotNull())
    return clean.select(*ENTRY_COLUMNS), bad.select("reason", "record", F.col("first_file").alias("file_name"))


def log_cross_file_records(log_files: DataFrame) -> DataFrame:
    """Records whose text spans two or more files, rejected ones included."""
    return (records(log_files)
            .filter(F.col("n_files") > 1)
            .select("first_file", "last_file", F.col("n_files").cast("int"), "record"))


def merged_log_text(log_files: DataFrame) -> DataFrame:
    """The stitched text of all files, one row per line: line_no, text."""
    return stitched_lines(log_files)


def result_status(details: Column) -> Column:
    """Outcome of a RESULT: its details before the first ' | ', trimmed and lower-cased."""
    return F.lower(strip_unicode(F.split(details, patterns.FIELD_SEPARATOR, 2)[0]))


def result_status_counts(entries: DataFrame) -> DataFrame:
    """RESULT records per month and outcome status.

    status: details before the first ' | ' (all of it without one), trimmed
    of Unicode white space and lower-cased.  A NULL timestamp forms its own
    month group.
    """
    results = entries.filter(F.col("message_type") == "RESULT")
    status = result_status(F.col("details"))
    return (results
            .select(F.trunc(F.to_date("timestamp"), "month").alias("month"),
                    status.alias("status"), "trace_id")
            .groupBy("month", "status")
            .agg(F.count(F.lit(1)).alias("n_results"),
                 F.count_distinct("trace_id").alias("n_traces")))


def trace_latency(entries: DataFrame) -> DataFrame:
    """Per trace with an ORDER: counts per type and ORDER-to-TRANSACTION delay."""
    mt = F.col("message_type")

    def count_of(kind: str):
        return F.count(F.when(mt == kind, F.lit(1)))

    per_trace = entries.groupBy("trace_id").agg(
        count_of("ORDER").alias("n_orders"),
        count_of("TRANSACTION").alias("n_transactions"),
        count_of("RESULT").alias("n_results"),
        count_of("RESPONSE").alias("n_responses"),
        F.min(F.when(mt == "ORDER", F.col("timestamp"))).alias("first_order"),
        F.min(F.when(mt == "TRANSACTION", F.col("timestamp"))).alias("first_transaction"),
    )
    latency = F.timestamp_diff("SECOND", F.col("first_order"), F.col("first_transaction"))
    return (per_trace.filter(F.col("n_orders") > 0)
            .withColumn("latency_seconds", latency.cast("long")))


def approx_distinct_traces_daily(entries: DataFrame, log_entries: int = 14) -> DataFrame:
    """Entries per day and an estimate of the distinct trace IDs that day.

    One pass builds a theta sketch of ``2**log_entries`` values per day, merged
    map-side, so no (day, trace) shuffle is needed.  Up to that many IDs the
    sketch is exact; beyond, its standard error is below 1%.
    """
    return (entries.filter(F.col("timestamp").isNotNull())
            .groupBy(F.to_date("timestamp").alias("day"))
            .agg(F.count(F.lit(1)).cast("long").alias("n_entries"),
                 F.theta_sketch_estimate(F.theta_sketch_agg("trace_id", log_entries))
                 .cast("long").alias("distinct_traces")))


# Reference SQL (DuckDB) stating what the jobs above return.
LOG_ENTRIES_SQL = ("WITH" + sqlf.ENTRY_CTES
                   + "\nSELECT timestamp, message_type, trace_id, details FROM entries")

LOG_REJECTS_SQL = ("WITH" + sqlf.ENTRY_CTES
                   + "\nSELECT substr(record, 1, 50) AS excerpt FROM split WHERE NOT ok")

MERGED_LOG_TEXT_SQL = ("WITH" + sqlf.ENTRY_CTES + """,
lines AS (
    SELECT CAST(i AS BIGINT) AS line_no, arr[i] AS text
    FROM (SELECT string_split(t, chr(10)) AS arr FROM stitched) s,
         range(1, len(s.arr) + 1) r(i))
SELECT line_no, text FROM lines
WHERE NOT (line_no = (SELECT max(line_no) FROM lines) AND text = '')""")

RESULT_STATUS_COUNTS_SQL = ("WITH" + sqlf.ENTRY_CTES + f"""
SELECT CAST(date_trunc('month', timestamp) AS DATE) AS month,
       lower(regexp_replace(split_part(details, ' | ', 1), '^[{sqlf.WS}]+|[{sqlf.WS}]+$', '', 'g'))
           AS status,
       count(*) AS n_results, count(DISTINCT trace_id) AS n_traces
FROM entries WHERE message_type = 'RESULT'
GROUP BY 1, 2""")

TRACE_LATENCY_SQL = ("WITH" + sqlf.ENTRY_CTES + """,
per_trace AS (
    SELECT trace_id,
           count(*) FILTER (WHERE message_type = 'ORDER') AS n_orders,
           count(*) FILTER (WHERE message_type = 'TRANSACTION') AS n_transactions,
           count(*) FILTER (WHERE message_type = 'RESULT') AS n_results,
           count(*) FILTER (WHERE message_type = 'RESPONSE') AS n_responses,
           min(timestamp) FILTER (WHERE message_type = 'ORDER') AS first_order,
           min(timestamp) FILTER (WHERE message_type = 'TRANSACTION') AS first_transaction
    FROM entries GROUP BY trace_id)
SELECT *, CAST(epoch(first_transaction) - epoch(first_order) AS BIGINT) AS latency_seconds
FROM per_trace WHERE n_orders > 0""")
