"""Named queries on how patients changed: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse import AS_OF_DATE
from carepulse.jobs.medallion import output_root, silver_frames
from carepulse.plans import history
from carepulse.plans.bronze import bronze_patients
from carepulse.plans.intake import staging_rows
from carepulse.plans.intake_run import intake_frames, store_by
from carepulse.plans.master_index import master_index
from carepulse.sources.store import write_table
from carepulse.sources.tables import read_raw

FIRST_POINT = dt.date(2023, 2, 1)


def patient_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each patient's master data over the loads, stored as a history table."""
    root = output_root(spark, tables_dir)
    versions = history.patient_history(bronze_patients(read_raw(spark, tables_dir, "patients")))
    return write_table(versions, f"{root}/history/patients")


def risk_history(spark: SparkSession, tables_dir: str, month: dt.date | None = None) -> DataFrame:
    """Each patient's risk at the start of every month, stored by month.

    With ``month`` (its first day), only that month is rebuilt and returned.
    """
    root = output_root(spark, tables_dir)
    points = history.month_starts(FIRST_POINT, dt.date.fromisoformat(AS_OF_DATE))
    if month is not None:
        points = [p for p in points if p <= month][-2:]
    levels = history.risk_history(*silver_frames(spark, tables_dir), points)
    if month is not None:
        levels = levels.where(F.col("as_of") == F.lit(month))
    stored = store_by(levels, f"{root}/history/risk", "as_of")
    return stored if month is None else stored.where(F.col("as_of") == F.lit(month))


def master_patient_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One entry per real person across loaded patients, registration forms and uploads."""
    root = output_root(spark, tables_dir)
    uploads = intake_frames(read_raw(spark, tables_dir, "intake_lines"), read_raw(spark, tables_dir, "source_config"))
    index = master_index(
        read_raw(spark, tables_dir, "patients"), read_raw(spark, tables_dir, "registrations"),
        staging_rows(uploads.screened),
    )
    return write_table(index, f"{root}/master_patient_index")


def alert_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unbroken runs of abnormal readings: one alert each instead of one per reading."""
    output_root(spark, tables_dir)
    return history.alert_episodes(read_raw(spark, tables_dir, "vitals"))
