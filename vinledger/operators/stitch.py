"""Rebuild log records from rotated log files, in parallel.

The files, read in number order, form one text: a body that does not end in a
line feed runs straight on into the next file, and a body that does gets one
more line feed before the next (so the text starts with a line feed too).  A
record starts at every line that begins with a header and runs to the next
one.

Rather than building that text in one place, each file is cut at the line
feeds that are followed by a header.  Chunks in the middle of a file are whole
records and need no shuffle.  Only the first and last chunk of each file can
belong to a record that crosses a file boundary; those edge chunks are grouped
by *seam* (a file's last chunk together with the first chunks of the files
that follow, up to the next file that has a cut of its own), glued in order
and cut again.  The seam numbers come from an ordered scan over one small
metadata row per file.

Each file must fit in one task's memory, which suits rotated logs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinledger.functions import patterns
from vinledger.operators.ordered import ordered_scan
from vinledger.operators.spread import spread
from vinledger.session import cut_lineage

# Files per block of the ordered scan over file metadata.
FILES_PER_BLOCK = 4096

_SEG_TYPE = "array<struct<file_name:string,start:int,stop:int>>"


def normalized_files(log_files: DataFrame) -> DataFrame:
    """Non-empty files with their number and LF-only text.

    Columns: file_no, file_name, text.  A file name without a number fails
    the job, since its place in the text would be unknown.
    """
    number = F.regexp_extract("file_name", patterns.FILE_NUMBER, 1)
    return (spread(log_files)
            .select(
                F.when(number == "", F.raise_error(
                    F.concat(F.lit("log file name without a number: "), F.col("file_name"))))
                 .otherwise(number.cast("decimal(38,0)")).alias("file_no"),
                "file_name",
                F.replace(F.replace("body", F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\n")).alias("text"),
                F.length("body").alias("body_length"))
            # Line-feed normalisation never empties a body, so the cheap
            # length test on the raw body is the same filter.
            .filter(F.col("body_length") > 0).drop("body_length"))


def edge_rows(files: DataFrame) -> DataFrame:
    """One small row per non-empty file: metadata and its first and last chunk.

    Columns: file_no, file_name, ends_lf, cut (1 when the file holds a header
    at a line start after its first line), n_lf (line feeds), head (text
    before the first cut, or all of it) and tail (text from the last cut, or
    NULL).  Both edges come from anchored regex matches, so no file is cut
    into all of its records here.
    """
    first_cut = r"(?sU)^(.*?\n)(?=" + patterns.HEADER + ")"
    last_cut = r"(?sU)^.*\n(" + patterns.HEADER + ".*)$"
    cut = F.col("text").rlike(r"(?U)\n" + patterns.HEADER)
    return files.select(
        "file_no", "file_name",
        F.col("text").endswith("\n").alias("ends_lf"),
        cut.cast("int").alias("cut"),
        (F.length("text") - F.length(F.replace("text", F.lit("\n")))).alias("n_lf"),
        F.when(cut, F.regexp_extract("text", first_cut, 1)).otherwise(F.col("text")).alias("head"),
        F.when(cut, F.regexp_extract("text", last_cut, 1)).alias("tail"))


def file_edges(files: DataFrame) -> DataFrame:
    """``edge_rows``, materialised: they are few and feed both the ordered scan and the seams."""
    return cut_lineage(edge_rows(files))


def file_layout(edges: DataFrame) -> DataFrame:
    """The place of each non-empty file in the stitched text.

    Columns: file_no, file_name, file_rank (1-based order), ends_lf,
    lead_lf (1 when a line feed is put in front of the file: it is the first
    file, or the file before it ends in a line feed), lf_before (line feeds of
    the stitched text before this file, added ones included), cuts_before
    (earlier files holding a cut).
    """
    meta = edges.select("file_no", "file_name", "ends_lf", "cut", "n_lf",
                        F.col("ends_lf").cast("int").alias("ends"))
    block = F.floor(F.col("file_no") / F.lit(FILES_PER_BLOCK))
    scanned = ordered_scan(meta, ["file_no", "file_name"], block,
                           sums=["cut", "n_lf", "ends"], carry=["ends"], rank_col="file_rank")
    not_first = (F.col("file_rank") > 1).cast("int")
    return scanned.select(
        "file_no", "file_name", "file_rank", "ends_lf", "n_lf",
        F.coalesce(F.col("prev_ends"), F.lit(1)).alias("lead_lf"),
        (F.col("n_lf_before") + not_first + F.col("ends_before")
         - F.coalesce(F.col("prev_ends"), F.lit(0))).alias("lf_before"),
        F.col("cut_before").alias("cuts_before"))


def _middle_chunks(files: DataFrame) -> DataFrame:
    """Chunks strictly between a file's first and last cut: whole records.

    The middle of the chunk array is sliced off before it is exploded, so
    the generator consumes the array and no generated row carries a copy of
    it (keeping the array beside each row would cost quadratic copying).
    The text is split at the line feeds themselves, which are quicker to find
    than places between characters; each middle chunk gets its own one back.
    """
    parts = files.select("file_name", F.split("text", patterns.HEADER_BREAK, -1).alias("parts"))
    middle = parts.select(
        "file_name",
        F.slice("parts", 2, F.greatest(F.size("parts") - 2, F.lit(0))).alias("middle"))
    # explode_outer: an inner explode makes Spark infer a size filter on the
    # array and push it below the spread, into the scan task.  Chunks are
    # never NULL, so dropping NULL rows afterwards is exact.
    return (middle.select("file_name", F.explode_outer("middle").alias("chunk"))
            .filter(F.col("chunk").isNotNull())
            .select("file_name", F.concat("chunk", F.lit("\n")).alias("chunk")))


def raw_records(log_files: DataFrame) -> DataFrame:
    """Every record of the stitched text, before any parsing.

    Columns: raw (the record's text from its header to the next header, or
    to the end of the text, line feeds kept), first_file and last_file (files
    holding its first and last character), n_files (files with characters in
    it; a line feed added between files belongs to none).
    """
    pieces = record_pieces(normalized_files(log_files))
    return pieces.filter(F.col("is_record")).select("raw", "first_file", "last_file", "n_files")


def record_pieces(files: DataFrame) -> DataFrame:
    """Cut normalised files (file_no, file_name, text) into record pieces.

    Columns: raw, first_file, last_file, n_files and is_record (the piece starts
    with a header; the only other piece is text before the first header).
    """
    edges = file_edges(files)
    return middle_records(files).unionByName(cut_seams(seam_texts(edges)).drop("seam"))


def inside_and_edges(files: DataFrame, parse: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What one pass over the files can tell: the records inside them, parsed, and ``edge_rows``.

    The latter are structs in the column ``edge``, which is null for records.  Both sides start
    from the same spread scan, so a query that holds them together reads the files once.
    """
    edges = edge_rows(files).select(F.struct("*").alias("edge"))
    return parse(middle_records(files)).unionByName(edges, allowMissingColumns=True)


def edges_among(rows: DataFrame) -> DataFrame:
    """The edge rows of ``inside_and_edges``, once it is written."""
    return rows.where("edge.file_name is not null").select("edge.*")


def stored_records(log_files: DataFrame, parse: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The records of ``raw_records`` as ``parse`` returns them, written once.

    ``parse`` works on each record alone and may leave some out.  Jobs that read their
    records several times use this: it takes one pass over the files, not two.
    """
    rows = cut_lineage(inside_and_edges(normalized_files(log_files), parse), "records")
    seams = cut_seams(seam_texts(cut_lineage(edges_among(rows), "edges"))).where("is_record").drop("seam")
    return rows.where("edge is null").drop("edge").unionByName(cut_lineage(parse(seams), "seam-records"))


def middle_records(files: DataFrame) -> DataFrame:
    """The records that lie inside one file, whatever files come before and after it."""
    return (_middle_chunks(files)
            .select(F.col("chunk").alias("raw"),
                    F.col("file_name").alias("first_file"),
                    F.col("file_name").alias("last_file"),
                    F.lit(1).alias("n_files"),
                    F.lit(True).alias("is_record")))


def seam_texts(edges_by_file: DataFrame) -> DataFrame:
    """The text of each seam, glued from the first and last chunks of neighbouring files.

    Columns: seam (number of the file whose last chunk starts it, -1 for the start of
    the text), text, and ranges (characters [start, stop) of each file in it).
    """
    layout = file_layout(edges_by_file)
    sides = F.array(
        F.struct(F.lit(0).alias("pos"), F.col("head").alias("chunk")),
        F.struct(F.lit(1).alias("pos"), F.col("tail").alias("chunk")))
    edges = (edges_by_file.select("file_no", "file_name", F.explode(sides).alias("e"))
             .filter(F.col("e.chunk").isNotNull())
             .select("file_no", "file_name", "e.pos", "e.chunk")
             .join(layout.select("file_no", "file_name", "cuts_before", "lead_lf"),
                   ["file_no", "file_name"])
             .select(
                 (F.col("cuts_before") + F.col("pos")).alias("place"),
                 F.when(F.col("pos") == 1, F.col("file_no")).alias("starts"),
                 F.struct(
                     "file_no", "file_name", "pos",
                     F.when((F.col("pos") == 0) & (F.col("lead_lf") == 1), F.lit("\n"))
                      .otherwise(F.lit("")).alias("lead"),
                     "chunk").alias("seg")))
    return (edges.groupBy("place")
            .agg(F.coalesce(F.max("starts"), F.lit(-1).cast("decimal(38,0)")).alias("seam"),
                 F.array_sort(F.collect_list("seg")).alias("segs"))
            .select(
                "seam",
                F.array_join(F.transform("segs", lambda s: F.concat(s["lead"], s["chunk"])), "")
                 .alias("text"),
                F.expr(f"""aggregate(segs,
                       named_struct('at', 0, 'out', cast(array() as {_SEG_TYPE})),
                       (st, s) -> named_struct(
                           'at', st.at + length(s.lead) + length(s.chunk),
                           'out', array_append(st.out, named_struct(
                               'file_name', s.file_name,
                               'start', st.at + length(s.lead),
                               'stop', st.at + length(s.lead) + length(s.chunk))))).out""")
                 .alias("ranges")))


def cut_seams(seams: DataFrame) -> DataFrame:
    """Record pieces of ``seam_texts``, as in ``record_pieces`` and with their ``seam``."""
    pieces = seams.select("seam", "ranges", F.split("text", patterns.RECORD_CUT, -1).alias("parts"))
    pieces = pieces.select(
        "seam", "ranges",
        F.expr("""transform(parts, (p, i) -> named_struct(
                    'raw', p,
                    'start', aggregate(slice(parts, 1, i), 0, (acc, q) -> acc + length(q))))""")
         .alias("parts"))
    pieces = pieces.select("seam", "ranges", F.explode("parts").alias("p"))
    pieces = pieces.select(
        "seam", F.col("p.raw").alias("raw"),
        F.col("p.raw").rlike(patterns.STARTS_WITH_HEADER).alias("is_record"),
        F.expr("""filter(ranges, r -> r.stop > r.start
                                   and r.start < p.start + length(p.raw)
                                   and r.stop > p.start)""").alias("hit"))
    return pieces.select(
        "seam", "raw",
        F.try_element_at("hit", F.lit(1))["file_name"].alias("first_file"),
        F.try_element_at("hit", F.lit(-1))["file_name"].alias("last_file"),
        F.size("hit").alias("n_files"),
        "is_record")


def stitched_lines(log_files: DataFrame) -> DataFrame:
    """The stitched text as numbered lines: line_no (from 1) and text.

    Lines inside a file are numbered from the file's offset; only the first
    and last line piece of each file can join pieces of other files, so only
    those are grouped.  A final line feed adds no empty line after it.
    """
    files = normalized_files(log_files)
    layout = file_layout(file_edges(files))
    placed = files.join(layout.select("file_no", "file_name", "file_rank", "lead_lf", "lf_before"),
                        ["file_no", "file_name"])
    lead = F.when(F.col("lead_lf") == 1, F.lit("\n")).otherwise(F.lit(""))
    split = placed.select("file_rank", (F.col("lf_before") + 1).alias("first_line"),
                          F.split(F.concat(lead, F.col("text")), "\n", -1).alias("parts"))
    split = split.select("file_rank", "first_line", F.size("parts").alias("n_pieces"),
                         F.get("parts", 0).alias("first_piece"),
                         F.element_at("parts", -1).alias("last_piece"),
                         F.slice("parts", 2, F.greatest(F.size("parts") - 2, F.lit(0)))
                          .alias("middle"))
    # Pieces strictly inside a file are whole lines; the middle of the array
    # is exploded on its own so no generated row carries the array.
    inner = split.select("first_line", F.posexplode_outer("middle").alias("i", "text")) \
                 .filter(F.col("text").isNotNull()) \
                 .select((F.col("first_line") + F.col("i") + 1).cast("long").alias("line_no"),
                         "text")
    ends = split.select("file_rank", F.explode(F.array(
        F.struct(F.col("first_line").cast("long").alias("line_no"), F.lit(0).alias("i"),
                 F.col("first_piece").alias("piece")),
        F.when(F.col("n_pieces") > 1, F.struct(
            (F.col("first_line") + F.col("n_pieces") - 1).cast("long").alias("line_no"),
            (F.col("n_pieces") - 1).alias("i"), F.col("last_piece").alias("piece")))))
        .alias("e")).filter(F.col("e").isNotNull()).select("file_rank", "e.*")
    joined = (ends.groupBy("line_no")
              .agg(F.array_sort(F.collect_list(F.struct("file_rank", "i", "piece"))).alias("ps"))
              .select("line_no", F.array_join(F.transform("ps", lambda p: p["piece"]), "")
                      .alias("text")))
    lines = inner.unionByName(joined)
    # A final line feed ends the last line; it does not open an empty one.
    # The last line's number and whether the text ends in a line feed come
    # from the small per-file layout, not from another pass over the text.
    last = layout.agg(F.max_by(F.struct(
        (F.col("lf_before") + F.col("lead_lf") + F.col("n_lf") + 1).cast("long").alias("line_no"),
        F.col("ends_lf")), F.col("file_rank")).alias("last"))
    empty_last = last.select(F.when(F.col("last.ends_lf"), F.col("last.line_no"))).scalar()
    return lines.filter(~F.col("line_no").eqNullSafe(empty_last))
