"""Uploaded CSV files on disk, as rows of text lines.

The intake works on one row per text line: (file_name, source_name, line_no,
line). ``read_upload_lines`` builds that from a folder of uploads laid out as
``<root>/<source_name>/<file>.csv``, with the text source, so a large file is
read by many tasks. A line's number is exact: lines are ordered by the byte
offset of their file split and by their position inside the split, then
numbered with ``sequence_within`` (no task ever holds a whole file). Lines end
at line feeds; ``records.join_records`` makes records of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.operators.sequence import sequence_within


def read_upload_lines(spark: SparkSession, root: str, pattern: str = "*/*.csv") -> DataFrame:
    """Lines of every upload under ``root`` (``<source>/<file>``), numbered from 0."""
    raw = (
        spark.read.option("lineSep", "\n").text(f"{root.rstrip('/')}/{pattern}")
        .select(
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("pos"),
        )
    )
    parts = F.split(F.col("path"), "/")
    named = raw.select(
        F.concat_ws("/", F.element_at(parts, -2), F.element_at(parts, -1)).alias("file_name"),
        F.element_at(parts, -2).alias("source_name"),
        "block", "pos", "line",
    )
    numbered = sequence_within(
        named, ["file_name"], [F.col("block").asc(), F.col("pos").asc()], F.col("block"), "line_no", start=0
    )
    return numbered.select("file_name", "source_name", "line_no", "line")
