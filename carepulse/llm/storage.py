"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from carepulse.llm.words import small_batches
from carepulse.session import OWN_FOLDER, apply_recommended_conf, shared_dir

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new path below the folder that ``spark.checkpoint.dir`` names.

    Only a session on a single machine may leave that setting out; it then
    gets a temporary folder.
    """
    named = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not named and spark.sparkContext.master.split("[")[0] == "local":
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    return f"{shared_dir(spark)}/{OWN_FOLDER}/llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str, by: str | None = None) -> DataFrame:
    """Compute ``df`` once into a shared Parquet table and return that table.

    With ``by``, each value of that column has files of its own, so a filter on
    it reads no others.

    Later steps and repeated tasks read the files, so a lost executor costs
    no more than its own tasks, and every reader sees the same rows.
    """
    path = scratch_path(df.sparkSession, name)
    writer = df.write.option("compression", "zstd")
    (writer.partitionBy(by) if by else writer).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Queries that run inside leave no shuffle files behind.

    Otherwise these stay until the driver collects its garbage, while later
    steps write their own. For steps whose results are stored or collected once.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def open_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of Parquet tables, in a session set up for these jobs."""
    apply_recommended_conf(spark)
    small_batches(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
