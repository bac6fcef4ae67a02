"""Continuous intake: each uploaded file is ingested once, as it arrives.

Uploaded files land as Parquet files of text lines (one upload per file).
A micro-batch takes all uploads that arrived since the last one, in their order
and up to ``BATCH_BYTES``, and runs the batch intake on them
(``plans.intake_run.ingest_lines``). Small uploads thus don't wait for a run each.
Every output of that run is stored per upload file, so a micro-batch replayed after
a failure rewrites the same rows, and the checkpoint records which files were processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from carepulse.plans.intake_run import ingest_lines
from carepulse.sources.tables import INTAKE_LINES

BATCH_BYTES = 256 << 20


def read_uploads(spark: SparkSession, source_dir: str) -> DataFrame:
    return (
        spark.readStream.schema(INTAKE_LINES)
        .option("maxBytesPerTrigger", BATCH_BYTES)
        .parquet(source_dir)
    )


def intake_stream(
    uploads: DataFrame,
    config: DataFrame,
    patients: DataFrame,
    paths: dict[str, str],
    checkpoint_dir: str,
) -> StreamingQuery:
    """Run the intake once on every arriving upload; runs until the input is drained."""

    def ingest(batch: DataFrame, batch_id: int) -> None:
        # The intake reads its batch several times (stage, reject, merge, count).
        batch.persist()
        try:
            ingest_lines(batch, config, patients, paths).count()
        finally:
            batch.unpersist()

    return (
        uploads.writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(ingest)
        .trigger(availableNow=True)
        .start()
    )
