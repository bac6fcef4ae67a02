"""Prescriptions by drug: one line per patient and drug, and how readings moved after a drug's start.

Drug names come with strengths and in several spellings, so one drug may be
listed many times. Here a drug is its name without strength or remarks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.plans.silver import SILVER_MEDICATIONS_SQL, SILVER_PATIENTS_SQL
from carepulse.plans.trusted_vitals import METRICS, TRUSTED_VITALS_SQL

STRENGTH_OR_REMARK = r"(?is)( [0-9]+(\.[0-9]+)? *mg| —).*"
"""From the first strength, such as " 2.5 mg", or dash to the end of the name."""
DOSES_A_DAY = {"once_daily": 1, "twice_daily": 2, "three_times_daily": 3, "four_times_daily": 4}
UNNAMED = ("", "Unknown")
RESPONSE_DAYS = 30
LEAST_CHANGE = 1e-6
RECONCILED_COLUMNS = [
    "patient_id", "drug", "prescriptions", "doctors", "prescribed_at", "dosage_mg", "frequency", "prescribing_doc",
    "daily_dose_mg", "previous_daily_dose_mg",
]


def with_drug(silver_patients: DataFrame, silver_medications: DataFrame) -> DataFrame:
    """Prescriptions of registered patients with their ``drug``; null if the name tells none."""
    drug = F.trim(F.regexp_replace("drug_name", STRENGTH_OR_REMARK, ""))
    known = silver_medications.join(silver_patients.select("patient_id"), "patient_id", "left_semi")
    return known.withColumn("drug", F.when(~drug.isin(*UNNAMED), drug))


def medication_reconciliation(prescriptions: DataFrame) -> DataFrame:
    """One line per patient and drug of ``with_drug``: the current prescription and the dose before it.

    Tasks keep the two newest prescriptions of each line before anything is
    shuffled, so a line with very many costs no more than others.
    """
    key = ["patient_id", "drug"]
    named = prescriptions.where("drug is not null")
    doses = F.create_map(*[F.lit(x) for pair in DOSES_A_DAY.items() for x in pair])
    newest_first = Window.partitionBy(*key).orderBy(F.desc_nulls_last("prescribed_at"), F.desc("med_id"))
    newest = (
        named.withColumn("daily_dose_mg", F.col("dosage_mg") * doses[F.col("frequency")])
        .withColumn("place", F.row_number().over(newest_first)).where("place <= 2")
    )

    def at(place: int, column: str):
        return F.max(F.when(F.col("place") == place, F.col(column)))

    current = ["prescribed_at", "dosage_mg", "frequency", "prescribing_doc", "daily_dose_mg"]
    lines = newest.groupBy(*key).agg(
        *[at(1, c).alias(c) for c in current], at(2, "daily_dose_mg").alias("previous_daily_dose_mg")
    )
    doctor = F.when(F.col("prescribing_doc") != "Unassigned", F.col("prescribing_doc"))
    counts = named.groupBy(*key).agg(
        F.count(F.lit(1)).alias("prescriptions"), F.count_distinct(doctor).alias("doctors")
    )
    return lines.join(counts, key).select(*RECONCILED_COLUMNS)


def drug_response(prescriptions: DataFrame, trusted_vitals: DataFrame) -> DataFrame:
    """Per drug and metric: patients' mean readings in the 30 days before and after they first got it.

    Every patient counts once, however closely watched. Starts and readings meet
    by patient and 30-day block, so the readings of one patient spread over many tasks.
    """
    block = lambda time: F.floor(F.datediff(time, F.lit("1970-01-01").cast("date")) / RESPONSE_DAYS)
    span = F.expr(f"interval {RESPONSE_DAYS} days")
    starts = (
        prescriptions.where("drug is not null").groupBy("patient_id", "drug")
        .agg(F.min("prescribed_at").alias("start")).where("start is not null")
        .withColumn("block", F.explode(F.sequence(block("start") - 1, block("start") + 1)))
    )
    readings = trusted_vitals.select("patient_id", "recorded_at", *METRICS, block("recorded_at").alias("block"))
    near = readings.join(starts, ["patient_id", "block"]).where(
        (F.col("recorded_at") >= F.col("start") - span) & (F.col("recorded_at") < F.col("start") + span)
    )
    after = F.col("recorded_at") >= F.col("start")
    means = near.groupBy("patient_id", "drug").agg(
        *[F.avg(F.when(~after, F.col(m))).alias(f"{m}_before") for m in METRICS],
        *[F.avg(F.when(after, F.col(m))).alias(f"{m}_after") for m in METRICS],
    )
    by_metric = F.array(*[
        F.struct(F.lit(m).alias("metric_name"), F.col(f"{m}_before").alias("before"), F.col(f"{m}_after").alias("after"))
        for m in METRICS
    ])
    moved = F.col("after") - F.col("before")
    return (
        means.select("drug", F.inline(by_metric)).where(moved.isNotNull())
        .groupBy("drug", "metric_name").agg(
            F.count(F.lit(1)).alias("patients"), F.avg("before").alias("mean_before"), F.avg("after").alias("mean_after"),
            F.count_if(moved < -LEAST_CHANGE).alias("fell"), F.count_if(moved > LEAST_CHANGE).alias("rose"),
        )
    )


# Independent DuckDB statements.
PRESCRIPTIONS_SQL = f"""
SELECT *, trim(regexp_replace(drug_name, '( [0-9]+(\\.[0-9]+)? *mg| —).*', '', 'is'), ' ') AS drug,
       dosage_mg * CASE frequency WHEN 'once_daily' THEN 1 WHEN 'twice_daily' THEN 2
           WHEN 'three_times_daily' THEN 3 WHEN 'four_times_daily' THEN 4 END AS dose
FROM ({SILVER_MEDICATIONS_SQL}) WHERE patient_id IN (SELECT patient_id FROM ({SILVER_PATIENTS_SQL}))
"""

MEDICATION_RECONCILIATION_SQL = f"""
WITH p AS ({PRESCRIPTIONS_SQL}),
placed AS (
  SELECT *, row_number() OVER w AS place, lead(dose) OVER w AS dose_before,
         count(*) OVER (PARTITION BY patient_id, drug) AS prescriptions
  FROM p WHERE drug NOT IN ('', 'Unknown')
  WINDOW w AS (PARTITION BY patient_id, drug ORDER BY prescribed_at DESC NULLS LAST, med_id DESC)),
doctors AS (
  SELECT patient_id, drug, count(DISTINCT prescribing_doc) FILTER (prescribing_doc <> 'Unassigned') AS doctors
  FROM p GROUP BY ALL)
SELECT patient_id, drug, prescriptions, doctors, prescribed_at, dosage_mg, frequency, prescribing_doc,
       dose AS daily_dose_mg, dose_before AS previous_daily_dose_mg
FROM placed JOIN doctors USING (patient_id, drug) WHERE place = 1
"""

DRUG_RESPONSE_SQL = f"""
WITH starts AS (
  SELECT patient_id, drug, min(prescribed_at) AS start FROM ({PRESCRIPTIONS_SQL})
  WHERE drug NOT IN ('', 'Unknown') GROUP BY ALL HAVING start IS NOT NULL),
readings AS (
  UNPIVOT (SELECT patient_id, recorded_at, systolic_bp::DOUBLE AS systolic_bp, diastolic_bp::DOUBLE AS diastolic_bp,
                  heart_rate::DOUBLE AS heart_rate, temperature_c, spo2_pct FROM ({TRUSTED_VITALS_SQL}))
  ON systolic_bp, diastolic_bp, heart_rate, temperature_c, spo2_pct INTO NAME metric_name VALUE v),
means AS (
  SELECT patient_id, drug, metric_name, avg(v) FILTER (recorded_at < start) AS b, avg(v) FILTER (recorded_at >= start) AS a
  FROM readings JOIN starts USING (patient_id)
  WHERE recorded_at >= start - INTERVAL 720 HOURS AND recorded_at < start + INTERVAL 720 HOURS GROUP BY ALL)
SELECT drug, metric_name, count(*) AS patients, avg(b) AS mean_before, avg(a) AS mean_after,
       count(*) FILTER (a - b < -1e-6) AS fell, count(*) FILTER (a - b > 1e-6) AS rose
FROM means WHERE a IS NOT NULL AND b IS NOT NULL GROUP BY ALL
"""
