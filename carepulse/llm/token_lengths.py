"""Exact token totals and truncation losses for every context limit.

Documents are counted by encoded length once. Sums over that histogram then
answer, for any limit, how many documents fit, how many tokens they hold and
how many tokens remain when longer documents are cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.llm.storage import open_table, stored
from carepulse.llm.word_tokens import tokenizer_path, word_tokenizer
from carepulse.llm.words import larger_batches, small_batches

LENGTHS_PER_BLOCK = 512


def length_histogram(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Number of documents for each encoded length (n_tokens, n_docs).

    Only ``text`` is read. Null and empty texts have length 0; repeated rows
    count each time; an empty table has an empty histogram.
    """
    small_batches(docs.sparkSession)
    file = tokenizer_path(tokenizer)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = word_tokenizer(file)
        for table in larger_batches(batches, "text"):
            _, at = coder.encode(table["text"])
            lengths, docs_of = np.unique(np.diff(at), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(lengths, pa.int64()), pa.array(docs_of, pa.int64())], ["n_tokens", "n_docs"]
            )

    parts = docs.select("text").mapInArrow(count, "n_tokens long, n_docs long")
    return parts.groupBy("n_tokens").agg(F.sum("n_docs").alias("n_docs"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """What each occurring length would give as a context limit.

    Columns: ``context_limit``; ``n_docs`` of exactly that length;
    ``docs_within`` and ``docs_longer``; ``tokens_within``, the tokens of
    documents that fit; ``truncated_total``, all tokens left when longer
    documents are cut at the limit; ``total_tokens``; ``quantile``, the share
    of documents that fit. Between two occurring lengths, ``truncated_total``
    grows by ``docs_longer`` a token.

    Sums run over blocks of lengths first and then inside each block, so no
    task gets the whole histogram.
    """
    rows = histogram.withColumn("block", F.floor(F.col("n_tokens") / LENGTHS_PER_BLOCK))
    blocks = rows.groupBy("block").agg(
        F.sum("n_docs").alias("docs"), F.sum(F.col("n_docs") * F.col("n_tokens")).alias("tokens")
    )
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    blocks = blocks.select(
        "block",
        F.coalesce(F.sum("docs").over(earlier), F.lit(0)).alias("docs_before"),
        F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("tokens_before"),
        F.sum("docs").over(everything).alias("all_docs"),
        F.sum("tokens").over(everything).alias("total_tokens"),
    )
    upto = Window.partitionBy("block").orderBy("n_tokens").rowsBetween(Window.unboundedPreceding, 0)
    within = F.col("docs_before") + F.sum("n_docs").over(upto)
    tokens = F.col("tokens_before") + F.sum(F.col("n_docs") * F.col("n_tokens")).over(upto)
    return (
        rows.join(blocks, "block")
        .withColumns({"docs_within": within, "tokens_within": tokens})
        .withColumn("docs_longer", F.col("all_docs") - F.col("docs_within"))
        .select(
            F.col("n_tokens").alias("context_limit"),
            "n_docs",
            "docs_within",
            "docs_longer",
            "tokens_within",
            (F.col("tokens_within") + F.col("docs_longer") * F.col("n_tokens")).alias("truncated_total"),
            "total_tokens",
            (F.col("docs_within") / F.col("all_docs")).alias("quantile"),
        )
    )


def document_context_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Context-limit table of all documents."""
    # stored, as the totals and the lengths both read it
    histogram = stored(length_histogram(open_table(spark, tables_dir, "documents")), "token-lengths")
    return context_limits(histogram)
