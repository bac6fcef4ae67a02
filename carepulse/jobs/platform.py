"""Named query that runs a whole working day: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.jobs.intake import intake_ingest
from carepulse.jobs.medallion import output_root
from carepulse.jobs.operations import patient_registration
from carepulse.operators.materialize import materialize
from carepulse.plans import patients_table
from carepulse.plans.build import build_medallion
from carepulse.plans.intake_run import intake_paths
from carepulse.sources.store import write_table
from carepulse.sources.tables import read_raw

REFRESH_COLUMNS = [
    "patient_id", "origin", "full_name", "age_years", "gender", "blood_type", "contact_email", "risk_level",
    "composite_risk_score", "total_readings", "active_medications", "flag_no_readings",
]


def platform_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take in uploads, then registration forms, and rebuild all layers from the patients they leave.

    Returns every patient's dashboard row with its ``origin``: existing, upload
    or form. How many patients each origin has is stored as ``refresh_report``.
    """
    root = output_root(spark, tables_dir)
    intake_ingest(spark, tables_dir)
    patient_registration(spark, tables_dir)
    table = intake_paths(f"{root}/intake")["patients"]
    loaded = read_raw(spark, tables_dir, "patients")
    layers = build_medallion(
        spark, patients_table.all_patients(spark, table, loaded),
        read_raw(spark, tables_dir, "vitals"), read_raw(spark, tables_dir, "medications"), root,
    )
    # "existing" comes before the other origins in alphabetical order; both outputs read them
    origins = materialize(
        loaded.select("patient_id", F.lit("existing").alias("origin"))
        .unionByName(patients_table.added_patients(spark, table).select("patient_id", "origin"))
        .where("patient_id is not null")
        .groupBy("patient_id").agg(F.min("origin").alias("origin"))
    )
    write_table(origins.groupBy("origin").agg(F.count(F.lit(1)).alias("patients")), f"{root}/refresh_report")
    return layers.doctor_dashboard.join(origins, "patient_id").select(*REFRESH_COLUMNS)
