"""Named queries for clinical studies on trustworthy readings: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.jobs.medallion import output_root, silver_frames
from carepulse.jobs.operations import store_run
from carepulse.operators.concurrent import run_together
from carepulse.operators.materialize import materialize
from carepulse.plans import personal_alerts as alerts
from carepulse.plans import prescribed_drugs, research
from carepulse.plans import trusted_vitals as readings
from carepulse.sources import store
from carepulse.sources.tables import read_raw

PERSONAL_ALERTS_RUN = "personal_alerts"
KEY_BYTES = 32


def trusted_vitals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store one trustworthy row per reading; values that can't be trusted go to a quarantine table."""
    root = output_root(spark, tables_dir)
    judged = materialize(readings.judged_vitals(read_raw(spark, tables_dir, "vitals")))
    stored, _ = run_together(
        lambda: store.write_table(readings.trusted(judged), f"{root}/trusted/vitals"),
        lambda: store.write_table(readings.quarantine(judged), f"{root}/trusted/vitals_quarantine"),
    )
    return stored


def _prescriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    patients, _, medications = silver_frames(spark, tables_dir)
    return prescribed_drugs.with_drug(patients, medications)


def medication_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store one line per patient and drug, and how many prescriptions name no drug."""
    root = output_root(spark, tables_dir)
    prescriptions = materialize(_prescriptions(spark, tables_dir))
    report = prescriptions.agg(
        F.count(F.lit(1)).alias("prescriptions"), F.count_if(F.col("drug").isNull()).alias("without_drug_name")
    )
    stored, _ = run_together(
        lambda: store.write_table(
            prescribed_drugs.medication_reconciliation(prescriptions), f"{root}/trusted/medications"
        ),
        lambda: store.write_table(report, f"{root}/trusted/medications_report"),
    )
    return stored


def drug_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How patients' readings moved in the 30 days after they first got each drug."""
    output_root(spark, tables_dir)
    vitals = readings.trusted_vitals(read_raw(spark, tables_dir, "vitals"))
    return prescribed_drugs.drug_response(_prescriptions(spark, tables_dir), vitals)


def personal_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store readings that are unusual for their patient, also as warnings among the anomaly flags."""
    root = output_root(spark, tables_dir)
    found = alerts.personal_alerts(readings.trusted_vitals(read_raw(spark, tables_dir, "vitals")))
    stored = store.write_table(found, f"{root}/anomalies/personal_alerts")
    store_run(alerts.as_anomaly_flags(stored), f"{root}/anomalies/anomaly_flags", "run_id", PERSONAL_ALERTS_RUN)
    return stored


def _research_key(spark: SparkSession, path: str) -> DataFrame:
    """The secret key in its own one-row table, made by the first run and kept for later ones."""
    if store.current_version(spark, path) is None:
        store.write_next_version(spark.createDataFrame([(secrets.token_hex(KEY_BYTES),)], "key string"), path)
    return store.read_current(spark, path, "key string")


def research_extract(spark: SparkSession, tables_dir: str, removed: DataFrame | None = None) -> DataFrame:
    """Store readings and prescriptions in which no patient can be recognised; return the readings.

    Only ``research/`` may be shared. The key, the patients behind the pseudonyms
    and the number withheld stay in ``research_private/``. Pseudonyms are the same
    in every run. Patients of ``removed`` (patient_id) are left out before groups are formed.
    """
    root = output_root(spark, tables_dir)
    patients, _, medications = silver_frames(spark, tables_dir)
    if removed is not None:
        patients = patients.join(removed, "patient_id", "left_anti")
    vitals = materialize(readings.trusted_vitals(read_raw(spark, tables_dir, "vitals")))
    private = f"{root}/research_private"
    # read within the query, so that the key stands in no plan or log
    key = _research_key(spark, f"{private}/key").scalar()
    links = store.write_table(
        research.with_pseudonyms(research.described_patients(patients, vitals), key), f"{private}/links"
    )
    report = links.agg(F.count(F.lit(1)).alias("patients"), F.count_if(~F.col("published")).alias("withheld"))
    stored, *_ = run_together(
        lambda: store.write_table(research.research_readings(links, vitals), f"{root}/research/readings"),
        lambda: store.write_table(research.research_prescriptions(links, medications), f"{root}/research/prescriptions"),
        lambda: store.write_table(report, f"{private}/report"),
    )
    return stored
