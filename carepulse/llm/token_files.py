"""Token-id files: Parquet tables of encoded documents for training readers.

Each file holds a contiguous range of document ids in ascending order, one
row per document: its id, the number of ids before it in the file, its token
count and its ids. Ids are dictionary-encoded (two bytes each or fewer),
the ascending columns delta-encoded. Row groups and pages are small and
indexed, so a reader that wants some documents or only the counts reads just
those pages.

Missing texts are empty documents holding only the end id. Documents with
equal ids all get their own row, in an order of their own; null ids come first.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.llm.storage import open_table, scratch_path
from carepulse.llm.word_tokens import tokenizer_path, word_tokenizer
from carepulse.llm.words import larger_batches, small_batches

END_ID = 1
ROW_GROUP_BYTES = 16 << 20
PAGE_BYTES = 128 << 10
TEXT_BYTES_AT_ONCE = 4 << 20
"""Arrays made while encoding take about 30 times the text, so a batch of text is kept small."""
FILE_SCHEMA = "doc_id long, first long, n_tokens long, ids array<int>"


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: str | None = None,
    end_id: int = END_ID,
    row_group_bytes: int = ROW_GROUP_BYTES,
    page_bytes: int = PAGE_BYTES,
) -> None:
    """Encode ``docs`` (doc_id, text) and write their ids to a new folder ``path``."""
    small_batches(docs.sparkSession)
    file = tokenizer_path(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, before = word_tokenizer(file), 0
        for table in larger_batches(batches, "text", TEXT_BYTES_AT_ONCE):
            ids, at = coder.encode(table["text"])
            ids = np.insert(ids, at[1:], end_id).astype(np.int32)
            at = at + np.arange(len(at))
            lists = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids))
            columns = [table["doc_id"].combine_chunks(), before + at[:-1], np.diff(at), lists]
            yield pa.RecordBatch.from_arrays(
                [x if isinstance(x, pa.Array) else pa.array(x, pa.int64()) for x in columns],
                ["doc_id", "first", "n_tokens", "ids"],
            )
            before += int(at[-1])

    (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(encode, FILE_SCHEMA)
        .withColumn("part", F.spark_partition_id())
        .write.option("parquet.block.size", row_group_bytes)
        .option("parquet.page.size", page_bytes)
        .option("parquet.writer.version", "v2")
        .option("parquet.enable.dictionary#doc_id", "false")
        .option("parquet.enable.dictionary#first", "false")
        .parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Rows of token files with ``start``: the number of ids in all documents before."""
    rows = spark.read.schema(f"{FILE_SCHEMA}, part int").parquet(path)
    sizes = rows.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    return rows.join(F.broadcast(starts), "part").select(
        "doc_id", (F.col("before") + F.col("first")).alias("start"), "n_tokens", "ids"
    )


def id_checksums(rows: DataFrame) -> DataFrame:
    """CRC-32 of each document's ids, taken as little-endian unsigned 32-bit integers."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            at = lists.offsets.to_numpy()
            ids = memoryview(lists.values.to_numpy().astype("<u4").tobytes())
            sums = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(at[:-1], at[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "start", "n_tokens")), pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    return rows.mapInArrow(check, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files, read them back and return one digest row each."""
    path = scratch_path(spark, "token-files")
    write_token_files(open_table(spark, tables_dir, "documents"), path)
    return id_checksums(read_token_files(spark, path))
