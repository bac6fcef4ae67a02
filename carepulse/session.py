"""Session settings and the shared working folder of the jobs."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

# Settings every job of this package assumes. AQE re-plans joins from runtime
# sizes (broadcast when a shuffled side turns out small, split skewed
# partitions), so a hot patient or a hot source file does not pin one task.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    # ids are random text, which takes half the space that it takes with snappy
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def apply_recommended_conf(spark: SparkSession) -> SparkSession:
    """Set the runtime SQL settings the jobs rely on (idempotent).

    Also points ``DataFrame.checkpoint`` at the shared folder named by
    ``spark.checkpoint.dir`` when the context has no checkpoint folder yet.
    """
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    if not spark.sparkContext.getCheckpointDir():
        named = spark.conf.get("spark.checkpoint.dir", None)
        if named:
            spark.sparkContext.setCheckpointDir(named)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Written tables, checkpoints and stream progress live below it so that
    every executor sees them and they survive the loss of any executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for job outputs"
        )
    return path.rstrip("/")


OWN_FOLDER = "carepulse"
"""The library writes only below ``<shared folder>/carepulse``."""


def workspace(spark: SparkSession, tables_dir: str) -> str:
    """Output folder for the jobs that read ``tables_dir``.

    One folder per input folder (its name plus a short hash of its full
    path), so runs over different inputs never mix, even when two input
    folders share a name.
    """
    path = os.path.normpath(tables_dir)
    name = os.path.basename(path) or "tables"
    tag = hashlib.sha1(path.encode("utf-8")).hexdigest()[:8]
    return f"{shared_dir(spark)}/{OWN_FOLDER}/{name}-{tag}"
