"""Gold layer: one row per patient with aggregates, risk and latest readings.

Plan shape (what makes it cheap at scale):

* ``vitals_profile`` reads silver vitals once and produces, per patient, the
  count, four averages, the last reading time *and* the latest reading (a
  ``max(struct)``), all in one hash aggregate with a map-side partial step.
  A patient holding a large share of all readings therefore costs one row
  per task in the shuffle.
* ``medication_profile`` aggregates in two levels: first per (patient, drug)
  (count and latest prescription), then per patient. The per-patient drug
  list is rebuilt from (drug, count) pairs, so the shuffle carries one row
  per distinct drug and patient instead of every prescription.
* ``patient_wide`` joins silver patients to both profiles once. The summary,
  the risk scores and the dashboard are projections of it: all of them are
  1:1 with silver patients, so the four-way join of the dashboard collapses
  into no join at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.functions.columns import false_if_null, round_half_up
from carepulse.operators.latest import latest_struct
from carepulse.plans.silver import (
    SILVER_MEDICATIONS_SQL,
    SILVER_PATIENTS_SQL,
    SILVER_VITALS_SQL,
)

NO_SUMMARY_NAME = "New Patient / No Summary Yet"

LATEST_VITAL_ORDER = [
    "recorded_at", "ingested_at", "vital_id", "systolic_bp", "diastolic_bp",
    "heart_rate", "spo2_pct", "temperature_c",
]
LATEST_VITAL_COLUMNS = {
    "systolic_bp": "latest_systolic_bp",
    "diastolic_bp": "latest_diastolic_bp",
    "heart_rate": "latest_heart_rate",
    "spo2_pct": "latest_spo2_pct",
    "temperature_c": "latest_temperature_c",
    "recorded_at": "latest_recorded_at",
}
LATEST_MED_COLUMNS = {
    "drug_name": "latest_drug",
    "dosage_mg": "latest_dosage_mg",
    "frequency": "latest_frequency",
    "prescribed_at": "latest_prescribed_at",
    "prescribing_doc": "prescribing_doc",
}

VITALS_AGG_COLUMNS = [
    "total_readings", "avg_systolic_bp", "avg_diastolic_bp", "avg_heart_rate",
    "avg_spo2_pct", "last_reading_at",
]


def vitals_profile(silver_vitals: DataFrame) -> DataFrame:
    """Per patient (null patient_id is one group): aggregates plus the latest reading."""
    return silver_vitals.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("total_readings"),
        round_half_up(F.avg("systolic_bp"), 1).alias("avg_systolic_bp"),
        round_half_up(F.avg("diastolic_bp"), 1).alias("avg_diastolic_bp"),
        round_half_up(F.avg("heart_rate"), 1).alias("avg_heart_rate"),
        round_half_up(F.avg("spo2_pct"), 2).alias("avg_spo2_pct"),
        F.max("recorded_at").alias("last_reading_at"),
        latest_struct(LATEST_VITAL_ORDER, list(LATEST_VITAL_COLUMNS)).alias("latest_vital"),
    )


def medication_profile(silver_medications: DataFrame) -> DataFrame:
    """Per patient: distinct drugs, sorted drug list with repeats, latest prescription."""
    per_drug = silver_medications.groupBy("patient_id", "drug_name").agg(
        F.count(F.lit(1)).alias("n"),
        latest_struct(["prescribed_at", "med_id"], list(LATEST_MED_COLUMNS)).alias("latest_med"),
    )
    per_patient = per_drug.groupBy("patient_id").agg(
        F.count("drug_name").alias("active_medications"),
        F.sort_array(F.collect_list(F.struct("drug_name", "n"))).alias("drug_counts"),
        F.max("latest_med").alias("latest_med"),
    )
    medication_list = F.flatten(
        F.transform("drug_counts", lambda x: F.array_repeat(x["drug_name"], x["n"].cast("int")))
    )
    return per_patient.select(
        "patient_id", "active_medications", medication_list.alias("medication_list"), "latest_med"
    )


def vitals_agg(silver_vitals: DataFrame) -> DataFrame:
    return vitals_profile(silver_vitals).select("patient_id", *VITALS_AGG_COLUMNS)


def meds_agg(silver_medications: DataFrame) -> DataFrame:
    return medication_profile(silver_medications).select(
        "patient_id", "active_medications", "medication_list"
    )


def latest_vitals(silver_vitals: DataFrame) -> DataFrame:
    """Newest reading per non-null patient, null readings kept."""
    return _latest_vital_columns(
        vitals_profile(silver_vitals.where(F.col("patient_id").isNotNull()))
    )


def latest_medication(silver_medications: DataFrame) -> DataFrame:
    """Newest prescription per non-null patient (ties: greatest med_id)."""
    return _latest_med_columns(
        medication_profile(silver_medications.where(F.col("patient_id").isNotNull()))
    )


def _latest_vital_columns(profile: DataFrame) -> DataFrame:
    return profile.select(
        "patient_id",
        *[F.col(f"latest_vital.{src}").alias(dst) for src, dst in LATEST_VITAL_COLUMNS.items()],
    )


def _latest_med_columns(profile: DataFrame) -> DataFrame:
    return profile.select(
        "patient_id",
        *[F.col(f"latest_med.{src}").alias(dst) for src, dst in LATEST_MED_COLUMNS.items()],
    )


def patient_wide(
    silver_patients: DataFrame, silver_vitals: DataFrame, silver_medications: DataFrame
) -> DataFrame:
    """Silver patients with both profiles attached; source of every gold table."""
    vp = vitals_profile(silver_vitals.where(F.col("patient_id").isNotNull()))
    mp = medication_profile(silver_medications.where(F.col("patient_id").isNotNull()))
    joined = (
        silver_patients.select(
            "patient_id", "full_name", "age_years", "gender", "blood_type", "contact_email"
        )
        .join(vp, "patient_id", "left")
        .join(mp, "patient_id", "left")
    )
    return joined.select(
        "patient_id", "full_name", "age_years", "gender", "blood_type", "contact_email",
        *VITALS_AGG_COLUMNS,
        F.coalesce("active_medications", F.lit(0).cast("bigint")).alias("active_medications"),
        F.coalesce("medication_list", F.array().cast("array<string>")).alias("medication_list"),
        *[F.col(f"latest_vital.{s}").alias(d) for s, d in LATEST_VITAL_COLUMNS.items()],
        *[F.col(f"latest_med.{s}").alias(d) for s, d in LATEST_MED_COLUMNS.items()],
    )


SUMMARY_COLUMNS = [
    "patient_id", "full_name", "age_years", "gender", "blood_type", *VITALS_AGG_COLUMNS,
    "active_medications", "medication_list",
]


def patient_summary(wide: DataFrame) -> DataFrame:
    return wide.select(*SUMMARY_COLUMNS)


def risk_level(s: Column, d: Column, o: Column, a: Column, m: Column) -> Column:
    """Ordered rules; the first that holds wins, an unknown rule does not hold."""
    return (
        F.when((s > 140) & (d > 90), "HIGH")
        .when((s > 120) | (d > 80), "MEDIUM")
        .when(o < 94, "HIGH")
        .when((a > 65) & (m > 3), "MEDIUM")
        .otherwise("LOW")
    )


def composite_risk_score(s: Column, a: Column, m: Column) -> Column:
    return round_half_up(
        (F.coalesce(s, F.lit(120.0)) - 80) / 2
        + F.greatest(F.lit(0.0), F.coalesce(a, F.lit(0.0)) - 50) * 0.5
        + m * 2,
        1,
    )


def with_risk(summary: DataFrame) -> DataFrame:
    s, d, o = F.col("avg_systolic_bp"), F.col("avg_diastolic_bp"), F.col("avg_spo2_pct")
    a, m = F.col("age_years"), F.col("active_medications")
    return summary.withColumns(
        {
            "risk_level": risk_level(s, d, o, a, m),
            "composite_risk_score": composite_risk_score(s, a, m),
        }
    )


RISK_COLUMNS = [
    "patient_id", "full_name", "age_years", "risk_level", "composite_risk_score",
    "avg_systolic_bp", "avg_diastolic_bp", "avg_spo2_pct", "active_medications",
    "last_reading_at",
]


def risk_scores(summary: DataFrame) -> DataFrame:
    return with_risk(summary).select(*RISK_COLUMNS)


DASHBOARD_COLUMNS = [
    "patient_id", "full_name", "age_years", "gender", "blood_type", "contact_email",
    "risk_level", "composite_risk_score", "avg_systolic_bp", "avg_diastolic_bp",
    "avg_heart_rate", "avg_spo2_pct", "total_readings", "latest_systolic_bp",
    "latest_diastolic_bp", "latest_heart_rate", "latest_spo2_pct", "latest_temperature_c",
    "latest_recorded_at", "active_medications", "medication_list", "latest_drug",
    "latest_dosage_mg", "latest_frequency", "latest_prescribed_at", "prescribing_doc",
    "flag_high_risk", "flag_low_spo2", "flag_high_bp", "flag_no_readings",
]


def doctor_dashboard(wide: DataFrame) -> DataFrame:
    """One row per registered patient with risk, latest readings and four flags."""
    w = with_risk(wide)
    zero = F.lit(0.0)
    return w.select(
        "patient_id",
        F.coalesce("full_name", F.lit(NO_SUMMARY_NAME)).alias("full_name"),
        "age_years", "gender", "blood_type", "contact_email", "risk_level",
        F.coalesce("composite_risk_score", zero).alias("composite_risk_score"),
        F.coalesce("avg_systolic_bp", zero).alias("avg_systolic_bp"),
        F.coalesce("avg_diastolic_bp", zero).alias("avg_diastolic_bp"),
        F.coalesce("avg_heart_rate", zero).alias("avg_heart_rate"),
        F.coalesce("avg_spo2_pct", zero).alias("avg_spo2_pct"),
        F.coalesce("total_readings", F.lit(0).cast("bigint")).alias("total_readings"),
        "latest_systolic_bp", "latest_diastolic_bp", "latest_heart_rate", "latest_spo2_pct",
        "latest_temperature_c", "latest_recorded_at", "active_medications", "medication_list",
        "latest_drug", "latest_dosage_mg", "latest_frequency", "latest_prescribed_at",
        "prescribing_doc",
        false_if_null(F.col("risk_level") == "HIGH").alias("flag_high_risk"),
        false_if_null(F.col("latest_spo2_pct") < 94).alias("flag_low_spo2"),
        false_if_null(
            (F.col("latest_systolic_bp") > 140) | (F.col("latest_diastolic_bp") > 90)
        ).alias("flag_high_bp"),
        (F.coalesce("total_readings", F.lit(0)) == 0).alias("flag_no_readings"),
    )


# Independent DuckDB statement over the raw tables. Rounding goes through
# DECIMAL so that exact halves round up, as the half-up rule asks.

def _round_sql(expr: str, digits: int) -> str:
    return f"CAST(ROUND(CAST({expr} AS DECIMAL(38, 12)), {digits}) AS DOUBLE)"


VITALS_AGG_SQL = f"""
WITH sv AS ({SILVER_VITALS_SQL})
SELECT patient_id,
       CAST(COUNT(*) AS BIGINT) AS total_readings,
       {_round_sql('AVG(systolic_bp)', 1)} AS avg_systolic_bp,
       {_round_sql('AVG(diastolic_bp)', 1)} AS avg_diastolic_bp,
       {_round_sql('AVG(heart_rate)', 1)} AS avg_heart_rate,
       {_round_sql('AVG(spo2_pct)', 2)} AS avg_spo2_pct,
       MAX(recorded_at) AS last_reading_at
FROM sv GROUP BY patient_id
"""

MEDS_AGG_SQL = f"""
WITH sm AS ({SILVER_MEDICATIONS_SQL})
SELECT patient_id,
       CAST(COUNT(DISTINCT drug_name) AS BIGINT) AS active_medications,
       list_sort(LIST(drug_name)) AS medication_list
FROM sm GROUP BY patient_id
"""

PATIENT_SUMMARY_SQL = f"""
WITH sp AS ({SILVER_PATIENTS_SQL}),
va AS ({VITALS_AGG_SQL}),
ma AS ({MEDS_AGG_SQL})
SELECT sp.patient_id, sp.full_name, sp.age_years, sp.gender, sp.blood_type,
       va.total_readings, va.avg_systolic_bp, va.avg_diastolic_bp, va.avg_heart_rate,
       va.avg_spo2_pct, va.last_reading_at,
       COALESCE(ma.active_medications, 0) AS active_medications,
       COALESCE(ma.medication_list, CAST([] AS VARCHAR[])) AS medication_list
FROM sp LEFT JOIN va ON sp.patient_id = va.patient_id
        LEFT JOIN ma ON sp.patient_id = ma.patient_id
"""

RISK_SCORES_SQL = f"""
WITH s AS ({PATIENT_SUMMARY_SQL})
SELECT patient_id, full_name, age_years,
       CASE WHEN avg_systolic_bp > 140 AND avg_diastolic_bp > 90 THEN 'HIGH'
            WHEN avg_systolic_bp > 120 OR avg_diastolic_bp > 80 THEN 'MEDIUM'
            WHEN avg_spo2_pct < 94 THEN 'HIGH'
            WHEN age_years > 65 AND active_medications > 3 THEN 'MEDIUM'
            ELSE 'LOW' END AS risk_level,
       {_round_sql('(COALESCE(avg_systolic_bp, 120) - 80) / 2 + GREATEST(0, COALESCE(age_years, 0) - 50) * 0.5 + 2 * active_medications', 1)} AS composite_risk_score,
       avg_systolic_bp, avg_diastolic_bp, avg_spo2_pct, active_medications, last_reading_at
FROM s
"""

LATEST_VITALS_SQL = f"""
WITH sv AS ({SILVER_VITALS_SQL}),
r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY patient_id ORDER BY
     recorded_at DESC NULLS LAST, ingested_at DESC NULLS LAST, vital_id DESC NULLS LAST,
     systolic_bp DESC NULLS LAST, diastolic_bp DESC NULLS LAST, heart_rate DESC NULLS LAST,
     spo2_pct DESC NULLS LAST, temperature_c DESC NULLS LAST) AS rn
  FROM sv WHERE patient_id IS NOT NULL)
SELECT patient_id, systolic_bp AS latest_systolic_bp, diastolic_bp AS latest_diastolic_bp,
       heart_rate AS latest_heart_rate, spo2_pct AS latest_spo2_pct,
       temperature_c AS latest_temperature_c, recorded_at AS latest_recorded_at
FROM r WHERE rn = 1
"""

LATEST_MEDICATION_SQL = f"""
WITH sm AS ({SILVER_MEDICATIONS_SQL}),
r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY patient_id ORDER BY
     prescribed_at DESC NULLS LAST, med_id DESC NULLS LAST) AS rn
  FROM sm WHERE patient_id IS NOT NULL)
SELECT patient_id, drug_name AS latest_drug, dosage_mg AS latest_dosage_mg,
       frequency AS latest_frequency, prescribed_at AS latest_prescribed_at, prescribing_doc
FROM r WHERE rn = 1
"""

DOCTOR_DASHBOARD_SQL = f"""
WITH sp AS ({SILVER_PATIENTS_SQL}),
s AS ({PATIENT_SUMMARY_SQL}),
rs AS ({RISK_SCORES_SQL}),
lv AS ({LATEST_VITALS_SQL}),
lm AS ({LATEST_MEDICATION_SQL})
SELECT sp.patient_id,
       COALESCE(s.full_name, '{NO_SUMMARY_NAME}') AS full_name,
       s.age_years, s.gender, s.blood_type, sp.contact_email, rs.risk_level,
       COALESCE(rs.composite_risk_score, 0) AS composite_risk_score,
       COALESCE(s.avg_systolic_bp, 0) AS avg_systolic_bp,
       COALESCE(s.avg_diastolic_bp, 0) AS avg_diastolic_bp,
       COALESCE(s.avg_heart_rate, 0) AS avg_heart_rate,
       COALESCE(s.avg_spo2_pct, 0) AS avg_spo2_pct,
       COALESCE(s.total_readings, 0) AS total_readings,
       lv.latest_systolic_bp, lv.latest_diastolic_bp, lv.latest_heart_rate, lv.latest_spo2_pct,
       lv.latest_temperature_c, lv.latest_recorded_at,
       s.active_medications, s.medication_list,
       lm.latest_drug, lm.latest_dosage_mg, lm.latest_frequency, lm.latest_prescribed_at,
       lm.prescribing_doc,
       COALESCE(rs.risk_level = 'HIGH', false) AS flag_high_risk,
       COALESCE(lv.latest_spo2_pct < 94, false) AS flag_low_spo2,
       COALESCE(lv.latest_systolic_bp > 140 OR lv.latest_diastolic_bp > 90, false) AS flag_high_bp,
       COALESCE(s.total_readings, 0) = 0 AS flag_no_readings
FROM sp LEFT JOIN s ON sp.patient_id = s.patient_id
        LEFT JOIN rs ON sp.patient_id = rs.patient_id
        LEFT JOIN lv ON sp.patient_id = lv.patient_id
        LEFT JOIN lm ON sp.patient_id = lm.patient_id
"""
