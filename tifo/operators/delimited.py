"""Raw CSV exports stored one physical line per row.

A record may span lines when a quoted field holds a line break, and a quote
only opens a field at its beginning; elsewhere it is text.  So whether a line
starts a record depends on every earlier line of its file.  But a line can
begin in two states only, at a record's start or inside a quoted field, and
each line turns either into a state at its end.  These small maps are chained
in chunks of lines, spread over many tasks, and then from chunk to chunk;
records are numbered, their lines glued together and split into fields.
"""

from __future__ import annotations

import csv
import sys
from collections.abc import Iterable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructType

from tifo.functions.text import READER_NULL_TOKENS

# Workers need no installed copy of the Python helpers below.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Export files whose fields are separated by ';'; the others use ','.
SEMICOLON_FILES = ("competitor_followers.csv", "twitter_competitor_profiles.csv", "youtube_comments.csv")

# Consecutive lines per chunk when records are found: a file of any length
# is spread over tasks chunk by chunk.
CHUNK_ROWS = 1 << 16

# Delimiters tried when a file's dialect is unknown, in order of preference.
CANDIDATE_DELIMITERS = (",", ";", "\t", "|")

_QUOTED = r'"(?:[^"]|"")*"'


def base_name(c: Column | str) -> Column:
    return F.regexp_extract(c, r"([^/]*)$", 1)


def export_delimiter(file_col: str = "file_name") -> Column:
    """The delimiter of an export file, by its base name."""
    return F.when(base_name(file_col).isin(*SEMICOLON_FILES), F.lit(";")).otherwise(F.lit(","))


def _csv_rows(lines: Iterable[str], delim: str) -> list[list[str]]:
    """Rows of Python's csv reader, with fields of any length and carriage returns as text."""
    csv.field_size_limit(2**31 - 1)
    rows = csv.reader([line.replace("\r", "\ue000") for line in lines], delimiter=delim)
    return [[field.replace("\ue000", "\r") for field in row] for row in rows]


@F.arrow_udf(ArrayType(StringType()))
def _quoted_fields(records: pa.Array, delims: pa.Array) -> pa.Array:
    pairs = zip(records.to_pylist(), delims.to_pylist(), strict=True)
    return pa.array([None if r is None else _csv_rows([r], d)[0] for r, d in pairs], pa.list_(pa.string()))


@F.arrow_udf(StructType().add("fresh", BooleanType()).add("quoted", BooleanType()))
def _quoted_ends(lines: pa.Array, delims: pa.Array) -> pa.Array:
    """Whether a line with quotes ends inside a quoted field, if it begins a record and if it begins inside such a field."""
    kind = pa.struct([("fresh", pa.bool_()), ("quoted", pa.bool_())])

    def is_open(line: str, delim: str) -> bool:
        # Another line becomes a row of its own unless a quoted field takes it in.
        return len(_csv_rows([line + "\n", "x"], delim)) == 1

    pairs = zip(lines.to_pylist(), delims.to_pylist(), strict=True)
    return pa.array([None if r is None else {"fresh": is_open(r, d), "quoted": is_open('"' + r, d)} for r, d in pairs], kind)


def split_fields(record: Column, delim: Column) -> Column:
    """The fields of a record as Python's csv module reads them: a field that
    begins with a quote may hold delimiters, line breaks and doubled quotes
    (one quote each); other quotes are text."""
    quoted = record.contains('"')
    plain = F.split(record, F.concat(F.lit("["), delim, F.lit("]")))
    return F.when(quoted, _quoted_fields(F.when(quoted, record), delim)).otherwise(plain)


def count_outside_quotes(text: Column, ch: str) -> Column:
    """Occurrences of `ch` outside double-quoted text."""
    bare = F.regexp_replace(text, _QUOTED, "")
    return F.length(bare) - F.length(F.replace(bare, F.lit(ch), F.lit("")))


def _states(df: DataFrame, fresh: str, quoted: str, rows: WindowSpec) -> DataFrame:
    """Adds _in_fresh and _in_quoted: whether a row begins inside a quoted
    field, if the window's first row begins a record or inside such a field.

    `fresh` and `quoted` tell how a row ends in either case.  A row that ends
    alike in both fixes the state; after it, only rows that swap the states
    matter, by whether their number is odd.
    """
    upto = rows.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swaps = F.sum((F.col(fresh) & ~F.col(quoted)).cast("int")).over(upto)
    df = df.withColumn("_odd", swaps % 2 == 1)
    df = df.withColumn("_fixed", F.when(F.col(fresh) == F.col(quoted), F.col(fresh) != F.col("_odd")))
    last = F.last("_fixed", ignorenulls=True).over(rows.rowsBetween(Window.unboundedPreceding, -1))
    df = df.withColumns({"_last": last, "_before": F.coalesce(F.lag("_odd").over(rows), F.lit(False))})
    start = {"_in_fresh": F.lit(False), "_in_quoted": F.lit(True)}
    return df.withColumns({k: F.coalesce("_last", v) != F.col("_before") for k, v in start.items()}).drop("_fixed", "_odd", "_last", "_before")


def records(lines: DataFrame, delimiter: Column | None = None, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """(file_name, rec_idx, first_line, record): the file's records in order,
    rec_idx 0 being the header; a record's lines are joined by line breaks.

    Lines are cut into chunks of consecutive line numbers.  Inside a chunk,
    windows give for both possible states at its start which lines start
    records and how many have started so far.  One row per chunk then fixes
    each chunk's real state and the records started before it, and the lines
    pick the matching case.  All lines pass through one shuffle; a file of any
    length spreads over many tasks.  A quoted field that never ends takes in
    the rest of its file, as in any reader.
    """
    delim = delimiter if delimiter is not None else export_delimiter()
    has_quote = F.col("line").contains('"')
    ends = _quoted_ends(F.when(has_quote, F.col("line")), delim)
    q = lines.select("file_name", "line_no", "line", F.floor(F.col("line_no") / chunk_rows).alias("_chunk"))
    # Quotes are read after the shuffle, as a small Parquet file may come in one task.
    q = q.repartition("file_name", "_chunk").select("*", ends.alias("_ends"))
    # A line without quotes keeps the state it begins in.
    q = q.select("*", F.coalesce("_ends.fresh", F.lit(False)).alias("_fresh"), F.coalesce("_ends.quoted", F.lit(True)).alias("_quoted")).drop("_ends")
    inner = Window.partitionBy("file_name", "_chunk").orderBy("line_no")
    upto = inner.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    q = _states(q, "_fresh", "_quoted", inner)
    cases = ("fresh", "quoted")
    q = q.withColumns({f"_n_{c}": F.sum((~F.col(f"_in_{c}")).cast("int")).over(upto) for c in cases})
    # Where each line, and so the chunk's last one, ends.
    q = q.withColumns({f"_end_{c}": F.when(F.col(f"_in_{c}"), F.col("_quoted")).otherwise(F.col("_fresh")) for c in cases})
    chunks = q.groupBy("file_name", "_chunk").agg(
        *[F.max_by(f"_end_{c}", "line_no").alias(f"_end_{c}") for c in cases], *[F.max(f"_n_{c}").alias(f"_total_{c}") for c in cases]
    )
    order = Window.partitionBy("file_name").orderBy("_chunk")
    chunks = _states(chunks, "_end_fresh", "_end_quoted", order).withColumnRenamed("_in_fresh", "_open")
    started = F.when(F.col("_open"), F.col("_total_quoted")).otherwise(F.col("_total_fresh"))
    before = F.sum(started).over(order.rowsBetween(Window.unboundedPreceding, -1))
    chunks = chunks.select("file_name", "_chunk", "_open", F.coalesce(before, F.lit(0)).alias("_before"))
    # The lines are sorted by chunk already; broadcasting them would put them all in each task.
    q = q.join(chunks.hint("merge"), ["file_name", "_chunk"])
    rec = F.col("_before") + F.when(F.col("_open"), F.col("_n_quoted")).otherwise(F.col("_n_fresh"))
    grouped = q.groupBy("file_name", (rec - 1).alias("rec_idx")).agg(
        F.min("line_no").alias("first_line"),
        F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("_lines"),
    )
    return grouped.select(
        "file_name", "rec_idx", "first_line", F.array_join(F.transform("_lines", lambda x: x["line"]), "\n").alias("record")
    )


def reader_null(c: Column) -> Column:
    return F.when(~c.isin(*READER_NULL_TOKENS), c)


def parse_rows(lines: DataFrame, delimiter: Column | None = None, headers: bool = False) -> DataFrame:
    """Data records of each export file as text fields, as a delimited-file
    reader gives them.

    Output: file_name, record_no (data records numbered from 0, skipped ones
    included), header (names as written), fields (the header's count of
    values, padded with nulls; reader null tokens as null), n_fields, and
    `fits` (false for records with more fields than the header, which a
    reader skips).  With `headers`, each file's header is a record too, number -1.
    """
    delim = delimiter if delimiter is not None else export_delimiter()
    recs = records(lines, delim).withColumn("_fields", split_fields(F.col("record"), delim))
    header = recs.where(F.col("rec_idx") == 0).select("file_name", F.col("_fields").alias("header"))
    data = (recs if headers else recs.where(F.col("rec_idx") > 0)).join(header, "file_name")
    n = F.size("header")
    padded = F.transform(
        F.sequence(F.lit(0), n - 1), lambda i: reader_null(F.get(F.col("_fields"), i))
    )
    return data.select(
        "file_name",
        (F.col("rec_idx") - 1).cast("bigint").alias("record_no"),
        "header",
        F.when(n > 0, padded).otherwise(F.array().cast("array<string>")).alias("fields"),
        F.size("_fields").alias("n_fields"),
        (F.size("_fields") <= n).alias("fits"),
    )


def sniff(lines: DataFrame, candidates=CANDIDATE_DELIMITERS) -> DataFrame:
    """Each file's delimiter (the candidate most frequent outside quotes in
    the header line, ties to the earlier one, ',' if none occurs), the
    header's field count under it, and the number of other lines."""
    head = lines.where(F.col("line_no") == 0).select("file_name", "line")
    counts = [count_outside_quotes(F.col("line"), d) for d in candidates]
    best = F.lit(candidates[0])
    best_n = counts[0]
    # Strictly greater wins, so ties keep the earlier candidate.
    for d, c in zip(candidates[1:], counts[1:]):
        best = F.when(c > best_n, F.lit(d)).otherwise(best)
        best_n = F.greatest(best_n, c)
    head = head.select("file_name", "line", best.alias("delimiter"))
    n_fields = None
    for d in candidates:
        c = count_outside_quotes(F.col("line"), d) + 1
        n_fields = F.when(F.col("delimiter") == d, c) if n_fields is None else n_fields.when(F.col("delimiter") == d, c)
    head = head.select("file_name", "delimiter", n_fields.cast("int").alias("header_fields"))
    others = lines.groupBy("file_name").agg(F.count_if(F.col("line_no") != 0).alias("data_lines"))
    return others.join(head, "file_name", "left").select("file_name", "delimiter", "header_fields", "data_lines")
