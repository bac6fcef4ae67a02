"""Bronze layer: raw rows made usable, one output row per input row.

Bronze fills blanks with explicit defaults and adds lineage; it never drops
or deduplicates, so every raw row can be traced. All three models are pure
projections: they run in the same stage as the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.functions.columns import blank_to, zero_to_null

TEMPERATURE_DEFAULT_C = 37.0
SPO2_DEFAULT_PCT = 98.0


def bronze_patients(patients: DataFrame, source_table: str = "patients") -> DataFrame:
    """Trimmed names with defaults, upper-cased gender, source lineage."""
    return patients.select(
        "patient_id",
        "national_id",
        blank_to("first_name", "UNKNOWN").alias("first_name"),
        blank_to("last_name", "UNKNOWN").alias("last_name"),
        "date_of_birth",
        F.upper(blank_to("gender", "UNSPECIFIED")).alias("gender"),
        blank_to("blood_type", "UNKNOWN").alias("blood_type"),
        "contact_email",
        "created_at",
        "loaded_at",
        F.lit(source_table).alias("source_table"),
    )


def bronze_vitals(vitals: DataFrame) -> DataFrame:
    """Zero pressures / heart rate to null, default temperature and SpO2, source tag."""
    return vitals.select(
        "vital_id",
        "patient_id",
        "recorded_at",
        zero_to_null("systolic_bp").alias("systolic_bp"),
        zero_to_null("diastolic_bp").alias("diastolic_bp"),
        zero_to_null("heart_rate").alias("heart_rate"),
        F.coalesce("temperature_c", F.lit(TEMPERATURE_DEFAULT_C)).alias("temperature_c"),
        F.coalesce("spo2_pct", F.lit(SPO2_DEFAULT_PCT)).alias("spo2_pct"),
        "weight_kg",
        F.coalesce("source_system", F.lit("manual")).alias("source_system"),
        "ingested_at",
    )


def bronze_medications(medications: DataFrame) -> DataFrame:
    """Defaults for blank drug, frequency and doctor; dosage kept as given."""
    return medications.select(
        "med_id",
        "patient_id",
        blank_to("drug_name", "UNKNOWN").alias("drug_name"),
        "dosage_mg",
        blank_to("frequency", "unknown").alias("frequency"),
        "prescribed_at",
        blank_to("prescribing_doc", "UNASSIGNED").alias("prescribing_doc"),
        "loaded_at",
    )


# Independent statement of the same models in DuckDB SQL over the raw tables.

BRONZE_PATIENTS_SQL = """
SELECT patient_id, national_id,
       COALESCE(NULLIF(TRIM(first_name, ' '), ''), 'UNKNOWN') AS first_name,
       COALESCE(NULLIF(TRIM(last_name, ' '), ''), 'UNKNOWN') AS last_name,
       date_of_birth,
       UPPER(COALESCE(NULLIF(TRIM(gender, ' '), ''), 'UNSPECIFIED')) AS gender,
       COALESCE(NULLIF(TRIM(blood_type, ' '), ''), 'UNKNOWN') AS blood_type,
       contact_email, created_at, loaded_at,
       'patients' AS source_table
FROM patients
"""

BRONZE_VITALS_SQL = """
SELECT vital_id, patient_id, recorded_at,
       NULLIF(systolic_bp, 0) AS systolic_bp,
       NULLIF(diastolic_bp, 0) AS diastolic_bp,
       NULLIF(heart_rate, 0) AS heart_rate,
       COALESCE(temperature_c, 37.0) AS temperature_c,
       COALESCE(spo2_pct, 98.0) AS spo2_pct,
       weight_kg,
       COALESCE(source_system, 'manual') AS source_system,
       ingested_at
FROM vitals
"""

BRONZE_MEDICATIONS_SQL = """
SELECT med_id, patient_id,
       COALESCE(NULLIF(TRIM(drug_name, ' '), ''), 'UNKNOWN') AS drug_name,
       dosage_mg,
       COALESCE(NULLIF(TRIM(frequency, ' '), ''), 'unknown') AS frequency,
       prescribed_at,
       COALESCE(NULLIF(TRIM(prescribing_doc, ' '), ''), 'UNASSIGNED') AS prescribing_doc,
       loaded_at
FROM medications
"""
