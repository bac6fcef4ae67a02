"""Full medallion build: raw tables -> bronze -> silver -> gold, with checks.

Every layer is written as a full-refresh Parquet table and read back before
the next layer plans on it; the independent writes of a layer run as
concurrent jobs. That cuts the lineage at each layer (a lost
executor recomputes from the last written layer, not from the raw scan) and
lets the next layer start from stored statistics. A rerun overwrites each
table, so nothing is ever appended twice.

The declared checks run after each layer and are stored per layer; failing
checks are reported, never raised, so the build always completes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse import AS_OF_DATE
from carepulse.operators.checks import run_checks
from carepulse.operators.concurrent import run_together
from carepulse.plans import bronze, gold, silver
from carepulse.plans.data_checks import DECLARED_CHECKS
from carepulse.sources.store import write_table


@dataclass
class MedallionTables:
    bronze_patients: DataFrame
    bronze_vitals: DataFrame
    bronze_medications: DataFrame
    silver_patients: DataFrame
    silver_vitals: DataFrame
    silver_medications: DataFrame
    patient_summary: DataFrame
    risk_scores: DataFrame
    doctor_dashboard: DataFrame
    checks: DataFrame


def layer_checks(layer: str, checks=DECLARED_CHECKS):
    return [c for c in checks if c.layer == layer]


def build_medallion(
    spark: SparkSession,
    patients: DataFrame,
    vitals: DataFrame,
    medications: DataFrame,
    out_root: str,
    as_of: str = AS_OF_DATE,
    run_layer_checks: bool = True,
    checks=DECLARED_CHECKS,
) -> MedallionTables:
    """Build and write every layer under ``out_root``; return the written tables."""
    root = out_root.rstrip("/")
    bp, bv, bm = run_together(
        lambda: write_table(bronze.bronze_patients(patients), f"{root}/bronze/patients"),
        lambda: write_table(bronze.bronze_vitals(vitals), f"{root}/bronze/vitals"),
        lambda: write_table(bronze.bronze_medications(medications), f"{root}/bronze/medications"),
    )
    models: dict[str, DataFrame] = {
        "patients": patients, "vitals": vitals, "medications": medications,
        "bronze_patients": bp, "bronze_vitals": bv, "bronze_medications": bm,
    }
    # Bronze checks run while silver is built; silver checks while gold is built.
    bronze_checks, sp, sv, sm = run_together(
        lambda: _checks(spark, dict(models), "bronze", root, checks) if run_layer_checks else None,
        lambda: write_table(silver.silver_patients(bp, as_of), f"{root}/silver/patients"),
        lambda: write_table(silver.silver_vitals(bv), f"{root}/silver/vitals"),
        lambda: write_table(silver.silver_medications(bm), f"{root}/silver/medications"),
    )
    models.update(silver_patients=sp, silver_vitals=sv, silver_medications=sm)
    silver_checks, wide = run_together(
        lambda: _checks(spark, dict(models), "silver", root, checks) if run_layer_checks else None,
        lambda: write_table(gold.patient_wide(sp, sv, sm), f"{root}/gold/patient_wide"),
    )
    summary, risk, dashboard = run_together(
        lambda: write_table(gold.patient_summary(wide), f"{root}/gold/patient_summary"),
        lambda: write_table(gold.risk_scores(wide), f"{root}/gold/risk_scores"),
        lambda: write_table(gold.doctor_dashboard(wide), f"{root}/gold/doctor_dashboard"),
    )
    models.update(patient_summary=summary, risk_scores=risk, doctor_dashboard=dashboard)
    gold_checks = _checks(spark, models, "gold", root, checks) if run_layer_checks else None

    checks = None
    for part in (bronze_checks, silver_checks, gold_checks):
        if part is not None:
            checks = part if checks is None else checks.unionByName(part)
    return MedallionTables(bp, bv, bm, sp, sv, sm, summary, risk, dashboard, checks)


def _checks(
    spark: SparkSession, models: dict[str, DataFrame], layer: str, root: str, checks
) -> DataFrame:
    result = run_checks(spark, models, layer_checks(layer, checks)).withColumn(
        "status", F.when(F.col("records_failed") == 0, "PASS").otherwise("FAIL")
    )
    return write_table(result, f"{root}/quality/layer_checks/layer={layer}")
