"""Turn raw documents into an encoded training corpus, stage by stage.

Every stage takes the documents that the one before it kept, and its result is
written before the next one starts, so a lost executor repeats one stage's
tasks at most. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm.mixing import mix_sources
from carepulse.llm.near_duplicates import near_duplicate_groups
from carepulse.llm.pieces import decode_pieces, encode_pieces
from carepulse.llm.storage import open_table, stored
from carepulse.llm.toxicity import THRESHOLD, score_toxicity, train_toxicity

MIN_SIMILARITY = 80
"""Percent of common shingles from which a corpus keeps only one of two documents."""


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity is below the threshold, by a model of their labels in ``tables_dir``.

    Null texts are scored as empty ones, which are never toxic. Repeated rows
    and ids are scored one by one.
    """
    labels = open_table(spark, tables_dir, "labels")
    scored = score_toxicity(docs, train_toxicity(docs, labels), "__toxicity")
    return scored.where(F.col("__toxicity") < THRESHOLD).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id.

    Of rows with the same id one stays, and so does one of equal texts without an id.
    """
    groups = near_duplicate_groups(docs, MIN_SIMILARITY)
    dropped = stored(groups.where("not kept").select("doc_id").distinct(), "dropped")
    # always a merge join: the rows are then already in place for the next step
    rest = docs.join(dropped.hint("merge"), "doc_id", "left_anti")
    unnamed = F.when(F.col("doc_id").isNull(), F.xxhash64("text"))
    return rest.withColumn("__unnamed", unnamed).dropDuplicates(["doc_id", "__unnamed"]).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in the order and as often as the mix of their sources takes them.

    Documents without words are never taken. Rows without an id are mixed like
    others; rows of the same id come together, as often as one of them is taken.
    """
    taken = (
        mix_sources(docs).where("repeats > 0").groupBy(F.col("doc_id").alias("__id"))
        .agg(F.max("repeats").alias("__repeats"), F.min("finish").alias("__finish"),
             F.max(F.col("source_size") / F.col("target")).alias("__pass"))
    )
    return (
        docs.join(taken.hint("merge"), F.col("doc_id").eqNullSafe(F.col("__id")))
        .withColumn("__turn", F.explode(F.sequence(F.lit(0), F.col("__repeats") - 1)))
        .withColumn("__at", F.col("__finish") + F.col("__turn") * F.col("__pass"))
        .repartitionByRange("__at", "doc_id").sortWithinPartitions("__at", "doc_id")
        .select(*docs.columns)
    )


def encode_corpus(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with their ``pieces``, and in ``exact`` whether these decode to the text.

    ``position`` rises with the place of a document in ``docs``, a stored table:
    Spark reads its files in any order, but a document stays in its row. Null
    texts are empty and have no pieces. Columns that have one of these three
    names already are replaced.
    """
    part = lambda pattern: F.regexp_extract("_metadata.file_name", pattern, 1).cast("long")
    # the number of the file, of its part if it was split, and of the row inside
    position = F.shiftleft(part(r"part-(\d+)"), 40) + F.shiftleft(part(r"-c(\d+)"), 32) + F.col("_metadata.row_index")
    docs = docs.withColumn("position", position)
    decoded = decode_pieces(encode_pieces(docs), column="__decoded")
    exact = F.col("__decoded") == F.coalesce("text", F.lit(""))
    return decoded.withColumn("exact", exact).drop("__decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix_to_weights),
    ("pieces", encode_corpus),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``.

    Sorted by ``position``, the result has the order of the mix.
    """
    docs = open_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
