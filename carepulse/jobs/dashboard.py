"""Named queries of the dashboard panels and vitals charts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from carepulse.jobs import medallion
from carepulse.plans import dashboard as D
from carepulse.plans import silver
from carepulse.plans.bronze import bronze_vitals
from carepulse.sources.tables import read_raw


def _dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard as a plan that isn't written, so a panel computes only the columns it shows."""
    return medallion.dashboard_plan(spark, tables_dir)


def _silver_vitals(spark: SparkSession, tables_dir: str) -> DataFrame:
    medallion.output_root(spark, tables_dir)
    return silver.silver_vitals(bronze_vitals(read_raw(spark, tables_dir, "vitals")))


def dashboard_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients raising each of the four dashboard alert flags, with their share."""
    return D.dashboard_flags(_dashboard(spark, tables_dir))


def dashboard_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard headline numbers: patients, high-risk patients, mean pressure and SpO2."""
    return D.dashboard_kpis(_dashboard(spark, tables_dir))


def risk_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of dashboard patients per risk level."""
    return D.risk_distribution(_dashboard(spark, tables_dir))


def top_risk_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty patients with the highest composite risk score."""
    return D.top_risk_patients(_dashboard(spark, tables_dir))


def dashboard_filtered(
    spark: SparkSession, tables_dir: str, levels: Sequence[str] = D.DEFAULT_LEVELS
) -> DataFrame:
    """Dashboard rows at the given risk levels, in the twelve columns of the patient table view."""
    return D.dashboard_filtered(_dashboard(spark, tables_dir), levels)


def vitals_timeseries(spark: SparkSession, tables_dir: str, patient_id: str | None = None) -> DataFrame:
    """Readings of one patient, or of every patient, in time order."""
    return D.vitals_timeseries(_silver_vitals(spark, tables_dir), patient_id)


def vitals_chart(spark: SparkSession, tables_dir: str, patient_id: str | None = None) -> DataFrame:
    """Chart series of one patient, by default the one with the most readings."""
    sv = _silver_vitals(spark, tables_dir)
    return D.vitals_chart(sv, patient_id or D.busiest_patient(sv))
