"""Structured Streaming over arriving vitals readings.

Readings arrive as Parquet files in a folder, in arrival (``ingested_at``)
order. Three continuous jobs run over them, each with its progress (and
state) in a checkpoint folder, so a restart resumes without loss or repeats:

* ``dedup_stream``         drops re-sent readings: a row is kept unless a
                           row with the same vital_id was kept at most seven
                           days of arrival time before it;
* ``latest_vitals_stream`` keeps the newest silver reading per patient;
* ``anomaly_stream``       emits each reading's anomaly flags once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from carepulse.operators.latest import latest_per_key, latest_struct
from carepulse.plans.anomalies import detect_anomalies
from carepulse.plans.bronze import bronze_vitals
from carepulse.plans.gold import LATEST_VITAL_COLUMNS, LATEST_VITAL_ORDER
from carepulse.plans.silver import silver_vitals
from carepulse.sources import store
from carepulse.sources.tables import VITALS

RESEND_WINDOW = dt.timedelta(days=7)
BATCH_COLUMN = "stream_batch"
DAY_COLUMN = "arrival_day"


def _start(spark: SparkSession, state_partitions: int | None, start):
    """Start a query with ``state_partitions`` state-store partitions.

    The partition count of a stateful query is fixed by its first run and
    kept in the checkpoint; it comes from ``spark.sql.shuffle.partitions`` at
    start, so it is set for the start only.
    """
    if state_partitions is None:
        return start()
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return start()
    finally:
        spark.conf.set(key, before)


def read_arrivals(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Stream of raw readings from Parquet files arriving in ``source_dir``."""
    return (
        spark.readStream.schema(VITALS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


def kept_readings(batch: DataFrame, earlier: DataFrame, window: dt.timedelta = RESEND_WINDOW) -> DataFrame:
    """Readings of ``batch`` that are no re-sends, given the ``earlier`` kept ones (vital_id, ingested_at).

    Rows are taken in arrival order (ties: greatest recorded_at, then greatest
    systolic_bp). One is kept unless a kept row with its vital_id arrived at most
    ``window`` before it. A late row is also a re-send if an earlier batch kept
    one that arrived up to ``window`` after it. Rows without an id or an
    arrival time are always kept.
    """
    span = F.lit(int(window.total_seconds() * 1_000_000))
    micros = lambda c: F.unix_micros(F.col(c).cast("timestamp"))
    last = F.lit(2**63 - 1)
    known = F.col("vital_id").isNotNull() & F.col("ingested_at").isNotNull()
    row = F.struct(
        micros("ingested_at").alias("at"), F.coalesce(-micros("recorded_at"), last).alias("by_time"),
        F.coalesce(-F.col("systolic_bp").cast("long"), last).alias("by_pressure"), F.struct(*VITALS.fieldNames()).alias("row"),
    )
    sent = batch.where(known).groupBy("vital_id").agg(F.sort_array(F.collect_list(row)).alias("sent"))
    near = earlier.groupBy("vital_id").agg(F.collect_set(micros("ingested_at")).alias("near"))
    seen = F.coalesce("near", F.array().cast("array<bigint>"))

    def take(kept: Column, r: Column) -> Column:
        # before the first kept row there is no last one: null, which counts as far away
        after_last = F.coalesce(r["at"] - F.try_element_at(kept, F.lit(-1))["at"] <= span, F.lit(False))
        again = after_last | F.exists(seen, lambda at: F.abs(r["at"] - at) <= span)
        return F.when(again, kept).otherwise(F.concat(kept, F.array(r)))

    none = F.filter("sent", lambda r: F.lit(False))
    kept = sent.join(near, "vital_id", "left").select(F.explode(F.aggregate("sent", none, take)).alias("k"))
    return kept.select("k.row.*").unionByName(batch.where(~known).select(*VITALS.fieldNames()))


def dedup_stream(
    arrivals: DataFrame, table_path: str, checkpoint_dir: str, window: dt.timedelta = RESEND_WINDOW
) -> StreamingQuery:
    """Append readings that are no re-sends to the table at ``table_path``; runs to the end of input.

    The table itself is the memory: its rows are stored by batch and arrival
    day, and a batch is compared with the ids of the days around its own only.
    So files may come late by any time, and a batch that is replayed after a
    failure replaces its own rows.
    """
    schema = T.StructType([*VITALS.fields, T.StructField(BATCH_COLUMN, T.LongType()), T.StructField(DAY_COLUMN, T.DateType())])

    def append(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = spark.createDataFrame([], "vital_id string, ingested_at timestamp_ntz")
        first, last = batch.agg(F.min("ingested_at"), F.max("ingested_at")).first()
        if first is not None and store.path_exists(spark, table_path):
            earlier = (
                spark.read.schema(schema).parquet(table_path)
                .where(F.col(DAY_COLUMN).between((first - window).date(), (last + window).date()))
                .where(F.col(BATCH_COLUMN) < batch_id)
                .select("vital_id", "ingested_at")
            )
        kept = kept_readings(batch, earlier, window).withColumns(
            {BATCH_COLUMN: F.lit(batch_id), DAY_COLUMN: F.to_date("ingested_at")}
        )
        # a day's rows come together, or every task would write a file for every day
        store.replace_partitions(kept.hint("rebalance", DAY_COLUMN), table_path, BATCH_COLUMN, DAY_COLUMN)

    return (
        arrivals.writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(append)
        .trigger(availableNow=True)
        .start()
    )


def read_kept(spark: SparkSession, table_path: str) -> DataFrame:
    """All readings that ``dedup_stream`` kept (none before its first batch)."""
    if not store.path_exists(spark, table_path):
        return spark.createDataFrame([], VITALS)
    return spark.read.schema(VITALS).parquet(table_path).select(*VITALS.fieldNames())


COMPACT_EVERY = 10


def latest_vitals_stream(
    arrivals: DataFrame,
    table_path: str,
    checkpoint_dir: str,
    state_partitions: int | None = None,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Maintain the newest silver reading per patient as a base plus per-batch deltas.

    A streaming ``max(struct)`` per patient holds the newest reading in the
    state store (late rows with an older recorded_at never win). Each
    micro-batch writes only its changed patients, as delta version
    ``batch_id``; every ``compact_every`` batches the deltas are folded into a
    new base version. A batch replayed after a failure rewrites the same
    versions, so the table never counts a batch twice, and a batch costs its
    changed patients, not the whole table.
    """
    silver = silver_vitals(bronze_vitals(arrivals)).where(F.col("patient_id").isNotNull())
    newest = silver.groupBy("patient_id").agg(
        latest_struct(LATEST_VITAL_ORDER, list(LATEST_VITAL_COLUMNS)).alias("latest_vital")
    )
    columns = ["patient_id", *[F.col(f"latest_vital.{s}").alias(d) for s, d in LATEST_VITAL_COLUMNS.items()]]

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changed = batch.select(*columns, F.lit(batch_id).cast("long").alias(BATCH_COLUMN))
        store.write_version(changed, f"{table_path}/deltas", batch_id)
        if (batch_id + 1) % compact_every == 0:
            folded = _read_latest(spark, table_path, upto=batch_id)
            store.write_version(
                folded.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long")),
                f"{table_path}/base", batch_id,
            )

    return _start(
        arrivals.sparkSession, state_partitions,
        lambda: newest.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(merge)
        .trigger(availableNow=True)
        .start(),
    )


def _latest_schema() -> T.StructType:
    return T.StructType(
        [T.StructField("patient_id", T.StringType())]
        + [T.StructField(d, VITALS[s].dataType) for s, d in LATEST_VITAL_COLUMNS.items()]
        + [T.StructField(BATCH_COLUMN, T.LongType())]
    )


def _read_latest(spark: SparkSession, table_path: str, upto: int | None = None) -> DataFrame:
    """Newest row per patient over the newest base and the deltas after it."""
    schema = _latest_schema()
    bases = [v for v in store.committed_versions(spark, f"{table_path}/base") if upto is None or v <= upto]
    start = bases[-1] if bases else -1
    deltas = [
        v for v in store.committed_versions(spark, f"{table_path}/deltas")
        if v > start and (upto is None or v <= upto)
    ]
    paths = [store.version_path(f"{table_path}/base", start)] if bases else []
    paths += [store.version_path(f"{table_path}/deltas", v) for v in deltas]
    payload = [f.name for f in schema.fields if f.name not in ("patient_id", BATCH_COLUMN)]
    if not paths:
        return spark.createDataFrame([], schema).select("patient_id", *payload)
    rows = spark.read.schema(schema).parquet(*paths)
    return latest_per_key(rows, ["patient_id"], [BATCH_COLUMN], payload)


def read_latest_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The maintained newest reading per patient (empty before the first batch)."""
    return _read_latest(spark, table_path)


def anomaly_stream(arrivals: DataFrame, sink_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Append the anomaly flags of each arriving reading to ``sink_dir`` exactly once."""
    flags = detect_anomalies(bronze_vitals(arrivals))
    return (
        flags.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start(sink_dir)
    )
