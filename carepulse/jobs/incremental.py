"""Named queries that keep bronze tables current by incremental upserts.

Vitals are merged by vital_id with the watermark on arrival time
(``ingested_at``); medications are merged load by load (``loaded_at``). Each
job first restarts from the stored watermark of the target, then catches up
in bounded increments, committing one target version per increment.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.jobs.medallion import output_root
from carepulse.operators.upsert import UpsertTable, increment_after
from carepulse.plans.bronze import BRONZE_MEDICATIONS_SQL, BRONZE_VITALS_SQL, bronze_medications, bronze_vitals
from carepulse.plans.silver import MEDICATION_TIE_ORDER
from carepulse.sources.tables import MEDICATIONS, VITALS, read_raw

VITALS_ORDER = [
    "ingested_at", "recorded_at", "systolic_bp", "diastolic_bp", "heart_rate", "spo2_pct",
    "temperature_c",
]
VITALS_INITIAL_CUTOFF = "2024-01-15 00:00:00"
VITALS_STEP = dt.timedelta(days=7)


def vitals_table(path: str) -> UpsertTable:
    """Bronze readings, one per vital_id: the one that arrived last."""
    return UpsertTable(path, VITALS, ["vital_id"], VITALS_ORDER, "ingested_at")


def medications_table(path: str) -> UpsertTable:
    """Bronze prescriptions, one per med_id: the one of the latest load."""
    return UpsertTable(path, MEDICATIONS, ["med_id"], MEDICATION_TIE_ORDER, "loaded_at")


def upsert_vitals(spark: SparkSession, source: DataFrame, table: UpsertTable,
                  initial_cutoff: str = VITALS_INITIAL_CUTOFF,
                  step: dt.timedelta = VITALS_STEP) -> DataFrame:
    """Bring the vitals target up to date with ``source``; return its newest version.

    Rows past the stored watermark are merged ``step`` of arrival time at a
    time, until the source has nothing newer; all that arrived before
    ``initial_cutoff`` is merged at once.
    """
    mark, cutoff = table.stored_watermark(spark), dt.datetime.fromisoformat(initial_cutoff)
    while True:
        newest = increment_after(source, "ingested_at", mark).agg(F.min("ingested_at").alias("t")).collect()[0]["t"]
        if newest is None:
            break
        until = cutoff - dt.timedelta(microseconds=1) if newest < cutoff else newest + step
        mark = table.upsert(increment_after(source, "ingested_at", mark, str(until)))
    return table.read(spark)


def upsert_medications(spark: SparkSession, source: DataFrame, table: UpsertTable) -> DataFrame:
    """Merge each load of ``source`` (by ``loaded_at``, ascending) not yet merged."""
    mark = table.stored_watermark(spark)
    while True:
        # As text: a Python time would be shifted by the time zone of this process.
        first = F.min("loaded_at").cast("string")
        load = increment_after(source, "loaded_at", mark).agg(first).first()[0]
        if load is None:
            break
        mark = table.upsert(increment_after(source, "loaded_at", mark, load))
    return table.read(spark)


def vitals_incremental_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep bronze vitals current: merge arrivals by vital_id past the stored arrival watermark."""
    root = output_root(spark, tables_dir)
    source = bronze_vitals(read_raw(spark, tables_dir, "vitals"))
    return upsert_vitals(spark, source, vitals_table(f"{root}/incremental/vitals"))


def medications_incremental_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep bronze medications current: merge each load not yet merged, by med_id."""
    root = output_root(spark, tables_dir)
    source = bronze_medications(read_raw(spark, tables_dir, "medications"))
    return upsert_medications(spark, source, medications_table(f"{root}/incremental/medications"))


# Independent DuckDB statements of the final state, whatever the split into runs.

VITALS_INCREMENTAL_UPSERT_SQL = f"""
WITH b AS ({BRONZE_VITALS_SQL}),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY vital_id ORDER BY ingested_at DESC NULLS LAST,
        recorded_at DESC NULLS LAST, systolic_bp DESC NULLS LAST, diastolic_bp DESC NULLS LAST,
        heart_rate DESC NULLS LAST, spo2_pct DESC NULLS LAST, temperature_c DESC NULLS LAST,
        patient_id DESC NULLS LAST, weight_kg DESC NULLS LAST, source_system DESC NULLS LAST) AS rn
      FROM b)
SELECT vital_id, patient_id, recorded_at, systolic_bp, diastolic_bp, heart_rate, temperature_c,
       spo2_pct, weight_kg, source_system, ingested_at
FROM r WHERE rn = 1
"""

MEDICATIONS_INCREMENTAL_UPSERT_SQL = f"""
WITH b AS ({BRONZE_MEDICATIONS_SQL}),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY med_id ORDER BY loaded_at DESC NULLS LAST,
        prescribed_at DESC NULLS LAST, drug_name DESC NULLS LAST, dosage_mg DESC NULLS LAST,
        frequency DESC NULLS LAST, prescribing_doc DESC NULLS LAST, patient_id DESC NULLS LAST) AS rn
      FROM b)
SELECT med_id, patient_id, drug_name, dosage_mg, frequency, prescribed_at, prescribing_doc, loaded_at
FROM r WHERE rn = 1
"""
