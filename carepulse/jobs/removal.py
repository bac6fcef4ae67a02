"""Named query that removes patients on request: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.jobs.incremental import medications_table, vitals_table
from carepulse.jobs.medallion import output_root
from carepulse.jobs.studies import research_extract
from carepulse.operators.concurrent import run_together
from carepulse.operators.materialize import materialize
from carepulse.plans import patients_table, removal
from carepulse.plans.build import build_medallion
from carepulse.plans.intake_run import intake_paths
from carepulse.sources import store
from carepulse.sources.tables import read_raw

# Outputs of other jobs with rows of patients, and the column each is stored by.
STORED_OUTPUTS = {
    "history/patients": None,
    "history/risk": "as_of",
    "submissions/registrations": "batch_id",
    "submissions/vitals": "batch_id",
    "submissions/medications": "batch_id",
    "anomalies/anomaly_flags": "run_id",
    "anomalies/personal_alerts": None,
    "trusted/vitals": None,
    "trusted/vitals_quarantine": None,
    "trusted/medications": None,
    "models/risk_predictions": "run_key",
    "master_patient_index": None,
}
ID_COLUMNS = ("patient_id", "national_id", "person_id")


def removed_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All patients removed so far, with the time of their first request."""
    table = f"{output_root(spark, tables_dir)}/removed_patients"
    schema = "patient_id string, first_requested_at timestamp_ntz"
    found = store.read_current(spark, table, schema)
    return spark.createDataFrame([], schema) if found is None else found


def rebuild_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build all layers from the tables as loaded now, without removed patients; return the dashboard.

    Run this instead of the plain build once patients have been removed: a
    later load may send them again. It also writes new versions of the five
    tables with patient rows (``tables/``).
    """
    root, gone = output_root(spark, tables_dir), removed_patients(spark, tables_dir)

    def keep_others(name: str) -> DataFrame:
        left = removal.without_patients(read_raw(spark, tables_dir, name), gone)
        return store.write_next_version(left, f"{root}/tables/{name}")[1]

    names = list(removal.PATIENT_TABLES)
    left = dict(zip(names, run_together(*[lambda n=name: keep_others(n) for name in names]), strict=True))
    layers = build_medallion(
        spark, left["patients"], left["vitals"], left["medications"], root, run_layer_checks=False
    )
    return layers.doctor_dashboard


def _clean_outputs(spark: SparkSession, root: str, gone: DataFrame) -> None:
    """Take the patients ``gone`` out of what other jobs have stored."""
    for name, stored_by in STORED_OUTPUTS.items():
        path = f"{root}/{name}"
        if not store.path_exists(spark, path):
            continue
        table = spark.read.option("mergeSchema", "true").parquet(path)
        for column in (c for c in ID_COLUMNS if c in table.columns):
            table = table.join(gone.withColumnRenamed("patient_id", column), column, "left_anti").select(*table.columns)
        store.write_table(materialize(table), path, [stored_by] if stored_by else None)
    for table in (vitals_table(f"{root}/incremental/vitals"), medications_table(f"{root}/incremental/medications")):
        if table.current_version(spark):
            table.replace(removal.without_patients(table.read(spark), gone))
    patients_table.remove_patients(spark, intake_paths(f"{root}/intake")["patients"], gone)


def patient_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove patients who asked for it from every table and layer; return the receipt.

    All layers are rebuilt, and the stored results of other jobs lose their
    rows. The list of removed patients is kept, so ``rebuild_layers`` and later
    runs leave them out again, even if their requests are gone. Older versions
    of tables stay until they are deleted by hand. Where a prescription's latest
    load was a removed patient's and an earlier one was another's, the other
    patient has it again.
    """
    root = output_root(spark, tables_dir)
    asked = removal.asked_patients(read_raw(spark, tables_dir, "removal_requests"))
    asked = asked.unionByName(removed_patients(spark, tables_dir)).groupBy("patient_id").agg(
        F.min("first_requested_at").alias("first_requested_at")
    )
    _, asked = store.write_next_version(asked, f"{root}/removed_patients")
    rebuild_layers(spark, tables_dir)
    _clean_outputs(spark, root, asked.select("patient_id"))
    if store.path_exists(spark, f"{root}/research"):
        # made anew, as the groups that hide patients must not shrink
        research_extract(spark, tables_dir, asked.select("patient_id"))
    raw = {name: read_raw(spark, tables_dir, name) for name in removal.PATIENT_TABLES}
    return store.write_table(removal.removal_receipt(raw, asked), f"{root}/removal_receipts")
