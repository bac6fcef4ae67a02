"""Named queries of the medallion layers: ``(spark, tables_dir) -> DataFrame``.

Each job reads the raw tables of ``tables_dir`` with declared schemas,
builds its model, writes it under the session's shared folder (see
``carepulse.session.workspace``) and returns the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carepulse.plans import bronze, build, gold, silver
from carepulse.session import apply_recommended_conf, workspace
from carepulse.sources.store import write_table
from carepulse.sources.tables import read_raw


def output_root(spark: SparkSession, tables_dir: str) -> str:
    """Apply the session settings the jobs rely on; return the output folder for ``tables_dir``."""
    apply_recommended_conf(spark)
    return workspace(spark, tables_dir)


def _bronze(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    raw = read_raw(spark, tables_dir, name)
    return {
        "patients": bronze.bronze_patients,
        "vitals": bronze.bronze_vitals,
        "medications": bronze.bronze_medications,
    }[name](raw)


def silver_frames(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Unwritten silver plans straight from the raw tables."""
    return (
        silver.silver_patients(_bronze(spark, tables_dir, "patients")),
        silver.silver_vitals(_bronze(spark, tables_dir, "vitals")),
        silver.silver_medications(_bronze(spark, tables_dir, "medications")),
    )


def scan_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw patients table, read with its declared schema."""
    output_root(spark, tables_dir)
    return read_raw(spark, tables_dir, "patients")


def scan_vitals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw vitals table, read with its declared schema."""
    output_root(spark, tables_dir)
    return read_raw(spark, tables_dir, "vitals")


def scan_medications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw medications table, read with its declared schema."""
    output_root(spark, tables_dir)
    return read_raw(spark, tables_dir, "medications")


SCAN_PATIENTS_SQL = "SELECT * FROM patients"
SCAN_VITALS_SQL = "SELECT * FROM vitals"
SCAN_MEDICATIONS_SQL = "SELECT * FROM medications"


def bronze_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write bronze patients: trimmed names and defaults, upper-cased gender, lineage."""
    root = output_root(spark, tables_dir)
    return write_table(_bronze(spark, tables_dir, "patients"), f"{root}/bronze/patients")


def bronze_vitals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write bronze vitals: zero readings to null, default temperature and SpO2, source tag."""
    root = output_root(spark, tables_dir)
    return write_table(_bronze(spark, tables_dir, "vitals"), f"{root}/bronze/vitals")


def bronze_medications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write bronze medications: defaults for blank drug, frequency and doctor."""
    root = output_root(spark, tables_dir)
    return write_table(_bronze(spark, tables_dir, "medications"), f"{root}/bronze/medications")


def silver_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write silver patients: latest load per patient, title case, age, gender code."""
    root = output_root(spark, tables_dir)
    df = silver.silver_patients(_bronze(spark, tables_dir, "patients"))
    return write_table(df, f"{root}/silver/patients")


def silver_vitals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write silver vitals: readings outside physiological ranges set to null."""
    root = output_root(spark, tables_dir)
    df = silver.silver_vitals(_bronze(spark, tables_dir, "vitals"))
    return write_table(df, f"{root}/silver/vitals")


def silver_medications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write silver medications: latest load per med_id, title case, frequency codes."""
    root = output_root(spark, tables_dir)
    df = silver.silver_medications(_bronze(spark, tables_dir, "medications"))
    return write_table(df, f"{root}/silver/medications")


def vitals_agg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per patient: reading count, rounded averages and the last reading time."""
    output_root(spark, tables_dir)
    return gold.vitals_agg(silver.silver_vitals(_bronze(spark, tables_dir, "vitals")))


def meds_agg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per patient: distinct drugs and the sorted list of every prescribed drug."""
    output_root(spark, tables_dir)
    return gold.meds_agg(silver.silver_medications(_bronze(spark, tables_dir, "medications")))


def latest_vitals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest silver reading per patient."""
    output_root(spark, tables_dir)
    return gold.latest_vitals(silver.silver_vitals(_bronze(spark, tables_dir, "vitals")))


def latest_medication(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest silver prescription per patient."""
    output_root(spark, tables_dir)
    return gold.latest_medication(
        silver.silver_medications(_bronze(spark, tables_dir, "medications"))
    )


def patient_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The written wide gold table (summary + latest readings) for ``tables_dir``."""
    root = output_root(spark, tables_dir)
    return write_table(_wide_plan(spark, tables_dir), f"{root}/gold/patient_wide")


def _wide_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    sp, sv, sm = silver_frames(spark, tables_dir)
    return gold.patient_wide(sp, sv, sm)


# A single gold table is one projection of the wide plan, written once; the
# full build instead writes the wide table and projects all three from it.

def patient_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the gold summary: one row per patient with reading and drug aggregates."""
    root = output_root(spark, tables_dir)
    return write_table(gold.patient_summary(_wide_plan(spark, tables_dir)), f"{root}/gold/patient_summary")


def risk_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write gold risk scores: rule-based level and composite score per patient."""
    root = output_root(spark, tables_dir)
    return write_table(gold.risk_scores(_wide_plan(spark, tables_dir)), f"{root}/gold/risk_scores")


def dashboard_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The doctor dashboard straight from the raw tables, without writing it."""
    output_root(spark, tables_dir)
    return gold.doctor_dashboard(_wide_plan(spark, tables_dir))


def doctor_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the doctor dashboard: one row per patient with risk, latest readings and flags."""
    root = output_root(spark, tables_dir)
    return write_table(gold.doctor_dashboard(_wide_plan(spark, tables_dir)), f"{root}/gold/doctor_dashboard")


MEDALLION_BUILD_COLUMNS = [
    "patient_id", "full_name", "risk_level", "composite_risk_score", "total_readings",
    "active_medications", "flag_high_risk", "flag_low_spo2", "flag_high_bp", "flag_no_readings",
]


MEDALLION_BUILD_SQL = (
    f"WITH d AS ({gold.DOCTOR_DASHBOARD_SQL})\n"
    f"SELECT {', '.join(MEDALLION_BUILD_COLUMNS)} FROM d"
)


def medallion_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full build; every check the layers declare runs after its layer.

    Returns the dashboard's headline columns.
    """
    root = output_root(spark, tables_dir)
    tables = build.build_medallion(
        spark,
        read_raw(spark, tables_dir, "patients"),
        read_raw(spark, tables_dir, "vitals"),
        read_raw(spark, tables_dir, "medications"),
        root,
    )
    return tables.doctor_dashboard.select(*MEDALLION_BUILD_COLUMNS)
