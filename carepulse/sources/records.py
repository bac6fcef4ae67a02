"""CSV records from text lines: quoted fields may span lines.

A line break ends a record unless it stands inside a quoted field, and whether
it does depends on all lines before. So each line is read twice, once as if it
began outside quotes and once as if inside, which says how it changes either
state. A line that ends the same way in both cases settles the state; the
others keep or turn it. The state before a line thus follows from the last line
that settled it and the number of turns since: plain window functions.

Files are cut into slices of lines. Each slice passes on its overall effect, so
the state is carried from slice to slice and no task reads a whole file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepulse.sources.intake import LINES_PER_SLICE, QUOTED, field_patterns

DEFAULT_DELIMITER = ","


def open_quote(line: Column, delimiter: Column, inside: bool) -> Column:
    """Whether a quoted field is open at the end of ``line``, which begins outside or inside one."""
    mark, other = field_patterns(delimiter)
    closed = F.concat(F.lit("(?:"), mark, F.lit(f'(?:"{QUOTED}"'), other, F.lit('|(?!")'), other, F.lit("))*+"))
    left_open = F.concat(closed, mark, F.lit(f'"{QUOTED}\\z'))
    if inside:
        text, pattern = F.concat(F.lit('"'), line), F.concat(F.lit(f'\\A"{QUOTED}(?:\\z|"'), other, left_open, F.lit(")"))
    else:
        text, pattern = F.concat(delimiter, line), F.concat(F.lit("\\A"), left_open)
    return F.regexp_substr(text, pattern).isNotNull()


def _with_states(rows: DataFrame, group: list[str], order: str) -> DataFrame:
    """Add ``turns`` and ``settled``, before each row and after it.

    ``settled`` is the state of the last row that settled it, taken back by the
    turns up to there; it is null as long as none did.
    """
    upto = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    turn = F.when(F.col("from_outside") & ~F.col("from_inside"), 1).otherwise(0)
    settles = F.when(
        F.col("from_outside") == F.col("from_inside"), (F.col("from_outside").cast("int") + F.col("turns")) % 2
    )
    return (
        rows.withColumn("turns", F.sum(turn).over(upto))
        .withColumn("__settles", settles)
        .withColumn("settled", F.last("__settles", ignorenulls=True).over(upto))
        .withColumn("turns_before", F.coalesce(F.lag("turns").over(Window.partitionBy(*group).orderBy(order)), F.lit(0)))
        .withColumn("settled_before", F.last("__settles", ignorenulls=True).over(before))
        .drop("__settles")
    )


def _state(settled: str, turns: str, at_start: Column) -> Column:
    """Whether a quote is open, given the state (0 or 1) at the start of the group."""
    return (F.coalesce(F.col(settled), at_start) + F.col(turns)) % 2 == 1


def join_records(lines: DataFrame, delimiters: DataFrame, lines_per_slice: int = LINES_PER_SLICE) -> DataFrame:
    """Records of files given as text lines, in the columns of ``lines``.

    ``lines`` has file_name, source_name, line_no and line, split at line feeds
    only; ``delimiters`` has one row for each source_name with its
    csv_delimiter (a comma for others). In the result ``line`` is a whole
    record with the line breaks of its quoted fields, and ``line_no`` rises
    with the records of a file, from 0 for the first.

    A carriage return at a record's end, a byte order mark at the file's
    start and empty lines between records are dropped. A quote that is never
    closed makes the rest of its file one record.
    """
    first_line = F.regexp_replace("line", "^\\x{FEFF}", "")
    named = (
        lines.select("file_name", "source_name", "line_no", F.when(F.col("line_no") == 0, first_line).otherwise(F.col("line")).alias("line"))
        .join(delimiters.select("source_name", "csv_delimiter"), "source_name", "left")
    )
    delimiter = F.coalesce("csv_delimiter", F.lit(DEFAULT_DELIMITER))
    read = named.select(
        "file_name", "source_name", "line_no", "line",
        F.floor(F.col("line_no") / lines_per_slice).alias("slice"),
        open_quote(F.col("line"), delimiter, inside=False).alias("from_outside"),
        open_quote(F.col("line"), delimiter, inside=True).alias("from_inside"),
    )
    read = _with_states(read, ["file_name", "slice"], "line_no")

    # what each slice as a whole does to the state
    last = read.groupBy("file_name", "slice").agg(F.max_by(F.struct("turns", "settled"), "line_no").alias("e")).select(
        "file_name", "slice", "e.*"
    )
    effects = last.select(
        "file_name", "slice", _state("settled", "turns", F.lit(0)).alias("from_outside"),
        _state("settled", "turns", F.lit(1)).alias("from_inside"),
    )
    carried = _with_states(effects, ["file_name"], "slice").select(
        "file_name", "slice", _state("settled_before", "turns_before", F.lit(0)).cast("int").alias("open_at_start")
    )
    begun = read.join(carried, ["file_name", "slice"]).withColumn(
        "starts", ~_state("settled_before", "turns_before", F.col("open_at_start"))
    )

    # every line belongs to the last record that began before it, maybe slices ago
    in_slice = Window.partitionBy("file_name", "slice").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("file_name").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    start = F.when(F.col("starts"), F.col("line_no"))
    starts = begun.groupBy("file_name", "slice").agg(F.max(start).alias("last_start")).select(
        "file_name", "slice", F.last("last_start", ignorenulls=True).over(earlier).alias("earlier_start")
    )
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line_no", "line"))), lambda x: x["line"]), "\n")
    records = (
        begun.withColumn("own_start", F.last(start, ignorenulls=True).over(in_slice))
        .join(starts, ["file_name", "slice"])
        .groupBy("file_name", F.coalesce("own_start", "earlier_start").alias("begins"))
        .agg(F.first("source_name").alias("source_name"), F.regexp_replace(text, "\r\\z", "").alias("line"))
        .where("line != ''")
    )
    headers = records.groupBy("file_name").agg(F.min("begins").alias("header"))
    return records.join(headers, "file_name").select(
        "file_name", "source_name", (F.col("begins") - F.col("header")).alias("line_no"), "line"
    )


def file_lines(files: DataFrame) -> DataFrame:
    """Text lines of files kept whole in ``content`` (with file_name and source_name)."""
    return files.select("file_name", "source_name", F.posexplode(F.split("content", "\n")).alias("line_no", "line")).withColumn(
        "line_no", F.col("line_no").cast("long")
    )
