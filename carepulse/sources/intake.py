"""Uploaded CSV files as rows of text lines, and the per-source intake settings.

Uploads arrive as one row per text line (file, source, line number, line).
Parsing is a distributed projection: each line is split on its source's
delimiter outside double quotes, fields are unquoted, and data lines are
paired with their file's header through a broadcast of the (small) per-file
header table, so a huge file is parsed by many tasks at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepulse.operators.latest import latest_per_key
from carepulse.operators.sequence import sequence_within

# Inside of a field that begins with a double quote: anything but a quote, or two quotes.
QUOTED = '(?:[^"]++|"")*+'
LINES_PER_SLICE = 100_000


def json_list(c: str) -> Column:
    """JSON array text -> array<string>; null or unparsable text gives an empty list."""
    return F.coalesce(F.from_json(F.col(c), "array<string>"), F.array().cast("array<string>"))


def json_map(c: str) -> Column:
    """JSON object text -> map<string,string>; null or unparsable text gives an empty map."""
    return F.coalesce(
        F.from_json(F.col(c), "map<string,string>"), F.create_map().cast("map<string,string>")
    )


def source_config_lookup(config: DataFrame) -> DataFrame:
    """One row per source with an active row (the newest by last_updated), JSON parsed."""
    active = config.where(F.col("is_active"))
    latest = latest_per_key(
        active, ["source_name"], ["last_updated"],
        payload=[c for c in config.columns if c not in ("source_name", "last_updated")],
    )
    return latest.select(
        "source_name",
        json_list("expected_columns").alias("expected_columns"),
        json_list("optional_columns").alias("optional_columns"),
        json_list("coalesce_fields").alias("coalesce_fields"),
        json_map("column_mapping").alias("column_mapping"),
        "national_id_col", "national_id_length", "national_id_filter", "csv_delimiter",
    )


def field_patterns(delimiter: Column) -> tuple[Column, Column]:
    """Patterns of the delimiter itself, and of any text up to the next one."""
    mark = F.concat(F.lit(r"\Q"), delimiter, F.lit(r"\E"))
    return mark, F.concat(F.lit("(?:(?!"), mark, F.lit(")[\\s\\S])*+"))


def split_fields(line: Column, delimiter: Column) -> Column:
    """Split a CSV line on ``delimiter`` outside double quotes, then unquote each field.

    Quotes count only where a field begins with one: that field ends at its
    closing quote, loses both, and its doubled quotes become one. A quote in
    other text is part of it, as all text is kept exactly, padding included.
    Empty fields are null.
    """
    mark, other = field_patterns(delimiter)
    field = F.concat(mark, F.lit(f'("{QUOTED}(?:"'), other, F.lit("|\\z)|"), other, F.lit(")"))
    raw = F.regexp_extract_all(F.concat(delimiter, line), field, F.lit(1))

    def unquote(f: Column) -> Column:
        inner = F.regexp_extract(f, f'^"({QUOTED})', 1)
        rest = F.substring(f, F.length(inner) + 3, F.length(f))
        value = F.when(f.startswith('"'), F.concat(F.regexp_replace(inner, '""', '"'), rest)).otherwise(f)
        return F.when(value != "", value)

    return F.transform(raw, unquote)


def parse_intake_lines(lines: DataFrame, file_headers: DataFrame) -> DataFrame:
    """Data lines of the files in ``file_headers``, as header-named fields.

    ``file_headers`` has one row per file to parse: file_name, csv_delimiter
    and headers (trimmed header names in file order). Spark broadcasts it when
    it is small, and splits the rows of a very large file when it is not.

    Output: file_name, source_name, row_number (0-based among non-empty data
    lines, in line order), headers, values (field texts aligned with headers)
    and fields (map header -> value).
    """
    # A file without a header line has nothing to name its fields by.
    files = file_headers.where(F.col("headers").isNotNull()).select(
        "file_name", "csv_delimiter", "headers"
    )
    data = lines.where((F.col("line_no") > 0) & (F.col("line") != ""))
    # Raw lines are numbered first, so each line is split once.
    numbered = sequence_within(
        data.select("file_name", "source_name", "line_no", "line"),
        ["file_name"], [F.col("line_no").asc()],
        F.floor(F.col("line_no") / LINES_PER_SLICE), "row_number", start=0,
    )
    data = numbered.join(files, "file_name")
    n = F.size("headers")
    values = split_fields(F.col("line"), F.col("csv_delimiter"))
    aligned = F.slice(F.concat(values, F.array_repeat(F.lit(None).cast("string"), n)), 1, n)
    data = data.select(
        "file_name", "source_name", "row_number", "headers", aligned.alias("values")
    )
    return data.select(
        "file_name", "source_name", "row_number", "headers", "values",
        first_occurrence_map("headers", "values").alias("fields"),
    )


def first_lines(lines: DataFrame, rows: int) -> DataFrame:
    """The header and the first ``rows`` data lines of each file.

    The limit on the line's rank also holds within each task before the
    shuffle, so no more than these lines of a file ever leave one.
    """
    place = F.row_number().over(Window.partitionBy("file_name").orderBy("line_no"))
    data = lines.where((F.col("line_no") > 0) & (F.col("line") != ""))
    first = data.withColumn("__place", place).where(F.col("__place") <= rows).drop("__place")
    return lines.where(F.col("line_no") == 0).unionByName(first)


def first_occurrence_map(keys: str, values: str) -> Column:
    """map(keys -> values) keeping the first of repeated keys."""
    entries = F.filter(
        F.transform(
            F.arrays_zip(F.col(keys).alias("k"), F.col(values).alias("v")),
            lambda e, i: F.struct(e["k"].alias("k"), e["v"].alias("v"), i.alias("i")),
        ),
        lambda e: F.array_position(F.col(keys), e["k"]) == e["i"] + 1,
    )
    return F.map_from_entries(F.transform(entries, lambda e: F.struct(e["k"], e["v"])))


# Independent DuckDB statement of the settings lookup.
SOURCE_CONFIG_LOOKUP_SQL = """
WITH a AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY source_name ORDER BY last_updated DESC NULLS LAST,
      file_format DESC NULLS LAST, expected_columns DESC NULLS LAST, optional_columns DESC NULLS LAST,
      coalesce_fields DESC NULLS LAST, column_mapping DESC NULLS LAST) AS rn
  FROM source_config WHERE is_active)
SELECT source_name,
  COALESCE(CASE WHEN json_valid(expected_columns) AND json_type(expected_columns) = 'ARRAY'
                THEN CAST(from_json(expected_columns, '["VARCHAR"]') AS VARCHAR[]) END, CAST([] AS VARCHAR[])) AS expected_columns,
  COALESCE(CASE WHEN json_valid(optional_columns) AND json_type(optional_columns) = 'ARRAY'
                THEN CAST(from_json(optional_columns, '["VARCHAR"]') AS VARCHAR[]) END, CAST([] AS VARCHAR[])) AS optional_columns,
  COALESCE(CASE WHEN json_valid(coalesce_fields) AND json_type(coalesce_fields) = 'ARRAY'
                THEN CAST(from_json(coalesce_fields, '["VARCHAR"]') AS VARCHAR[]) END, CAST([] AS VARCHAR[])) AS coalesce_fields,
  COALESCE(CASE WHEN json_valid(column_mapping) AND json_type(column_mapping) = 'OBJECT'
                THEN CAST(CAST(column_mapping AS JSON) AS MAP(VARCHAR, VARCHAR)) END,
           CAST(MAP {} AS MAP(VARCHAR, VARCHAR))) AS column_mapping,
  national_id_col, national_id_length, national_id_filter, csv_delimiter
FROM a WHERE rn = 1
"""
