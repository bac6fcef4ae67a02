"""Silver layer: deduplicated, normalised, range-checked records.

Deduplication keeps the latest load per key with a total tie-break (see
``operators.latest``), so a rebuild always keeps the same row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse import AS_OF_DATE
from carepulse.functions.columns import clamp, normalize_frequency, title_case
from carepulse.operators.latest import latest_per_key
from carepulse.plans.bronze import (
    BRONZE_MEDICATIONS_SQL,
    BRONZE_PATIENTS_SQL,
    BRONZE_VITALS_SQL,
)

# Inclusive physiological ranges; a silver reading outside its range is null.
VITAL_RANGES = {
    "systolic_bp": (60, 250),
    "diastolic_bp": (40, 150),
    "heart_rate": (30, 220),
    "temperature_c": (34, 43),
    "spo2_pct": (70, 100),
}

PATIENT_TIE_ORDER = ["loaded_at", "created_at", "last_name", "first_name", "contact_email"]
MEDICATION_TIE_ORDER = [
    "loaded_at", "prescribed_at", "drug_name", "dosage_mg", "frequency",
    "prescribing_doc", "patient_id",
]


def silver_patients(
    bronze: DataFrame, as_of: str = AS_OF_DATE, accept_short_gender: bool = False,
    per_load: bool = False,
) -> DataFrame:
    """Latest load per patient; title-cased names, age, gender code, e-mail lower.

    Gender: 'MALE' -> M, 'FEMALE' -> F, anything else UNSPECIFIED, so stored
    short codes 'M' / 'F' become UNSPECIFIED; ``accept_short_gender`` keeps
    them as M / F instead. ``per_load`` keeps one row of every load instead of
    the latest load only.
    """
    key = ["patient_id", "loaded_at"] if per_load else ["patient_id"]
    payload = [
        "first_name", "last_name", "date_of_birth", "gender", "blood_type",
        "contact_email", "created_at", "loaded_at",
    ]
    latest = latest_per_key(bronze, key, PATIENT_TIE_ORDER, [c for c in payload if c not in key])
    first = title_case("first_name")
    last = title_case("last_name")
    return latest.select(
        "patient_id",
        first.alias("first_name"),
        last.alias("last_name"),
        F.concat(first, F.lit(" "), last).alias("full_name"),
        "date_of_birth",
        (F.datediff(F.lit(as_of).cast("date"), F.col("date_of_birth")) / F.lit(365.0)).alias(
            "age_years"
        ),
        gender_code(F.col("gender"), accept_short_gender).alias("gender"),
        "blood_type",
        F.lower("contact_email").alias("contact_email"),
        "created_at",
        "loaded_at",
    )


def gender_code(g, accept_short: bool = False):
    male = g.isin("MALE", "M") if accept_short else (g == "MALE")
    female = g.isin("FEMALE", "F") if accept_short else (g == "FEMALE")
    return F.when(male, "M").when(female, "F").otherwise("UNSPECIFIED")


def silver_vitals(bronze: DataFrame) -> DataFrame:
    """Readings outside their physiological range become null; no dedup."""
    return bronze.select(
        "vital_id",
        "patient_id",
        "recorded_at",
        *[
            clamp(c, *VITAL_RANGES[c]).alias(c)
            for c in ("systolic_bp", "diastolic_bp", "heart_rate", "temperature_c", "spo2_pct")
        ],
        "weight_kg",
        "source_system",
        "ingested_at",
    )


def silver_medications(bronze: DataFrame) -> DataFrame:
    """Latest load per med_id; title case, positive dose, frequency vocabulary."""
    latest = latest_per_key(
        bronze,
        ["med_id"],
        MEDICATION_TIE_ORDER,
        payload=[
            "patient_id", "drug_name", "dosage_mg", "frequency", "prescribed_at",
            "prescribing_doc", "loaded_at",
        ],
    )
    return latest.select(
        "med_id",
        "patient_id",
        title_case("drug_name").alias("drug_name"),
        F.when(F.col("dosage_mg") > 0, F.col("dosage_mg")).alias("dosage_mg"),
        normalize_frequency("frequency").alias("frequency"),
        "prescribed_at",
        title_case("prescribing_doc").alias("prescribing_doc"),
        "loaded_at",
    )


# Independent DuckDB statement over the raw tables. DuckDB has no initcap, so
# title case is spelled out word by word.

def title_case_sql(expr: str) -> str:
    return (
        f"CASE WHEN {expr} IS NULL THEN NULL ELSE array_to_string(list_transform("
        f"string_split({expr}, ' '), lambda w: upper(substring(w, 1, 1)) || lower(substring(w, 2))), ' ') END"
    )


SILVER_PATIENTS_SQL = f"""
WITH b AS ({BRONZE_PATIENTS_SQL}),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY patient_id ORDER BY
      loaded_at DESC NULLS LAST, created_at DESC NULLS LAST, last_name DESC NULLS LAST,
      first_name DESC NULLS LAST, contact_email DESC NULLS LAST,
      date_of_birth DESC NULLS LAST, gender DESC NULLS LAST, blood_type DESC NULLS LAST) AS rn
  FROM b)
SELECT patient_id,
       {title_case_sql('first_name')} AS first_name,
       {title_case_sql('last_name')} AS last_name,
       {title_case_sql('first_name')} || ' ' || {title_case_sql('last_name')} AS full_name,
       date_of_birth,
       CAST(date_diff('day', date_of_birth, DATE '2024-02-01') AS DOUBLE) / 365.0 AS age_years,
       CASE WHEN gender = 'MALE' THEN 'M' WHEN gender = 'FEMALE' THEN 'F' ELSE 'UNSPECIFIED' END AS gender,
       blood_type,
       lower(contact_email) AS contact_email,
       created_at, loaded_at
FROM ranked WHERE rn = 1
"""

SILVER_VITALS_SQL = f"""
WITH b AS ({BRONZE_VITALS_SQL})
SELECT vital_id, patient_id, recorded_at,
       CASE WHEN systolic_bp BETWEEN 60 AND 250 THEN systolic_bp END AS systolic_bp,
       CASE WHEN diastolic_bp BETWEEN 40 AND 150 THEN diastolic_bp END AS diastolic_bp,
       CASE WHEN heart_rate BETWEEN 30 AND 220 THEN heart_rate END AS heart_rate,
       CASE WHEN temperature_c BETWEEN 34 AND 43 THEN temperature_c END AS temperature_c,
       CASE WHEN spo2_pct BETWEEN 70 AND 100 THEN spo2_pct END AS spo2_pct,
       weight_kg, source_system, ingested_at
FROM b
"""

SILVER_MEDICATIONS_SQL = f"""
WITH b AS ({BRONZE_MEDICATIONS_SQL}),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY med_id ORDER BY
      loaded_at DESC NULLS LAST, prescribed_at DESC NULLS LAST, drug_name DESC NULLS LAST,
      dosage_mg DESC NULLS LAST, frequency DESC NULLS LAST, prescribing_doc DESC NULLS LAST,
      patient_id DESC NULLS LAST) AS rn
  FROM b)
SELECT med_id, patient_id,
       {title_case_sql('drug_name')} AS drug_name,
       CASE WHEN dosage_mg > 0 THEN dosage_mg END AS dosage_mg,
       CASE upper(trim(frequency, ' '))
         WHEN 'ONCE DAILY' THEN 'once_daily' WHEN 'DAILY' THEN 'once_daily' WHEN 'QD' THEN 'once_daily'
         WHEN 'TWICE DAILY' THEN 'twice_daily' WHEN 'BID' THEN 'twice_daily'
         WHEN 'THREE TIMES' THEN 'three_times_daily' WHEN 'TID' THEN 'three_times_daily'
         WHEN 'FOUR TIMES' THEN 'four_times_daily' WHEN 'QID' THEN 'four_times_daily'
         WHEN 'AS NEEDED' THEN 'as_needed' WHEN 'PRN' THEN 'as_needed'
         ELSE lower(trim(frequency, ' ')) END AS frequency,
       prescribed_at,
       {title_case_sql('prescribing_doc')} AS prescribing_doc,
       loaded_at
FROM ranked WHERE rn = 1
"""
