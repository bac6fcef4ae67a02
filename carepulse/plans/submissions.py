"""Screening of form submissions in batches: registrations, vitals, prescriptions.

The single-record form checks become column expressions over a whole batch,
and existence checks become joins against the distinct registered ids, so a
batch of any size is screened in one distributed pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse import RUN_TIME
from carepulse.functions.columns import ONLY_WHITESPACE, national_id_reason

FIRST_NAME_REQUIRED = "First name is required."
LAST_NAME_REQUIRED = "Last name is required."
ALREADY_REGISTERED = "Patient already registered."

FORM_COLUMNS = [
    "national_id", "first_name", "last_name", "date_of_birth", "gender", "blood_type",
    "contact_email",
]


def registered_ids(patients: DataFrame) -> DataFrame:
    """Distinct registered patient ids with a ``known`` marker, for left joins."""
    return (
        patients.where(F.col("patient_id").isNotNull())
        .select("patient_id").distinct()
        .withColumn("known", F.lit(True))
    )


def patient_exists(registrations: DataFrame, patients: DataFrame) -> DataFrame:
    """Is each submitted national ID (trimmed) already a registered patient_id?"""
    ids = registered_ids(patients)
    probe = registrations.withColumn("__probe", F.trim("national_id"))
    return probe.join(ids, probe["__probe"] == ids["patient_id"], "left").select(
        "national_id", "submitted_at", F.coalesce("known", F.lit(False)).alias("exists")
    )


def national_id_reasons(registrations: DataFrame, length: int = 14) -> DataFrame:
    reason = national_id_reason("national_id", length)
    return registrations.select(
        "national_id", "submitted_at", reason.isNull().alias("valid"), reason.alias("reason")
    )


def _blank(c: str):
    return F.col(c).isNull() | F.col(c).rlike(ONLY_WHITESPACE)


def screen_registrations(
    registrations: DataFrame, patients: DataFrame, length: int = 14
) -> DataFrame:
    """Errors per submission in rule order, and whether it is accepted.

    Identical submissions are grouped first (a count per distinct row), so
    the "already registered earlier in this batch" rule is decided per
    national ID by one aggregate: the earliest submission (by time, then row
    content) that passes every other rule is the one accepted; every later
    submission of that ID is refused. Copies of the accepted row are refused
    too, except the first.
    """
    rows = registrations.groupBy(*FORM_COLUMNS, "submitted_at").agg(
        F.count(F.lit(1)).alias("__copies")
    )
    base_errors = F.array_compact(
        F.array(
            national_id_reason("national_id", length),
            F.when(_blank("first_name"), F.lit(FIRST_NAME_REQUIRED)),
            F.when(_blank("last_name"), F.lit(LAST_NAME_REQUIRED)),
        )
    )
    ids = registered_ids(patients)
    order_key = F.struct("submitted_at", *FORM_COLUMNS)
    rows = (
        rows.withColumn("__base", base_errors)
        .join(ids, rows["national_id"] == ids["patient_id"], "left")
        .drop("patient_id")
        .withColumn("__key", order_key)
    )
    winners = (
        rows.where((F.size("__base") == 0) & F.col("known").isNull())
        .groupBy(F.col("national_id").alias("__wid"))
        .agg(F.min("__key").alias("__winner"))
    )
    rows = rows.join(winners, rows["national_id"] == winners["__wid"], "left")
    copies = rows.select("*", F.explode(F.sequence(F.lit(1), F.col("__copies").cast("int"))).alias("__copy"))
    is_winner_copy = (
        F.col("__winner").isNotNull() & (F.col("__key") == F.col("__winner")) & (F.col("__copy") == 1)
    )
    later_than_winner = F.col("__winner").isNotNull() & ~is_winner_copy & (
        F.col("__key") >= F.col("__winner")
    )
    already = F.coalesce(F.col("known"), F.lit(False)) | later_than_winner
    errors = F.when(already, F.concat("__base", F.array(F.lit(ALREADY_REGISTERED)))).otherwise(
        F.col("__base")
    )
    return copies.select(
        *FORM_COLUMNS, "submitted_at", errors.alias("errors")
    ).withColumn("accepted", F.size("errors") == 0)


def registered_patients(screened: DataFrame, loaded_at: str = RUN_TIME) -> DataFrame:
    """Accepted submissions in the patients shape: the ID becomes the patient_id."""
    return screened.where("accepted").select(
        F.col("national_id").alias("patient_id"),
        F.lit(None).cast("string").alias("national_id"),
        "first_name", "last_name", "date_of_birth", "gender", "blood_type", "contact_email",
        F.col("submitted_at").alias("created_at"),
        F.lit(loaded_at).cast("timestamp_ntz").alias("loaded_at"),
    )


def screen_vitals(vitals: DataFrame, patients: DataFrame, length: int = 14) -> DataFrame:
    """First failing form rule per reading: id rule, pressure order, known patient."""
    # One patient may hold a large share of all readings: the ids are one row each,
    # and Spark broadcasts them or splits the patient's rows.
    joined = vitals.join(registered_ids(patients), "patient_id", "left")
    s, d = F.col("systolic_bp"), F.col("diastolic_bp")
    reason = (
        F.when(national_id_reason("patient_id", length).isNotNull(), "invalid_id")
        .when(s.isNull() | d.isNull() | (s <= d), "systolic_not_above_diastolic")
        .when(F.col("known").isNull(), "unknown_patient")
    )
    return joined.select(*vitals.columns, reason.alias("reason")).withColumn(
        "accepted", F.col("reason").isNull()
    )


def screen_prescriptions(medications: DataFrame) -> DataFrame:
    reason = F.when(_blank("drug_name"), F.lit("empty_drug_name"))
    return medications.select(*medications.columns, reason.alias("reason")).withColumn(
        "accepted", F.col("reason").isNull()
    )


# Independent DuckDB statements.

PATIENT_EXISTS_SQL = """
SELECT national_id, submitted_at,
       COALESCE(trim(national_id, ' ') IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL), false)
         AS exists
FROM registrations
"""

_ID_REASON_SQL = """CASE WHEN national_id IS NULL OR regexp_matches(national_id, '^[\\s\\p{Z}]*$') THEN 'National ID cannot be empty.'
            WHEN NOT regexp_matches(national_id, '^\\p{Nd}+$') THEN 'National ID must contain digits only.'
            WHEN length(national_id) <> 14 THEN 'National ID must be exactly 14 digits (got ' || length(national_id) || ').'
       END"""

NATIONAL_ID_REASONS_SQL = f"""
SELECT national_id, submitted_at, ({_ID_REASON_SQL}) IS NULL AS valid, {_ID_REASON_SQL} AS reason
FROM registrations
"""

VITALS_SUBMISSION_SQL = f"""
SELECT vital_id, patient_id, reason IS NULL AS accepted, reason FROM (
  SELECT vital_id, patient_id,
         CASE WHEN ({_ID_REASON_SQL.replace('national_id', 'patient_id')}) IS NOT NULL THEN 'invalid_id'
              WHEN systolic_bp IS NULL OR diastolic_bp IS NULL OR systolic_bp <= diastolic_bp
                THEN 'systolic_not_above_diastolic'
              WHEN patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)
                THEN 'unknown_patient'
         END AS reason
  FROM vitals)
"""

PRESCRIPTION_SUBMISSION_SQL = """
SELECT med_id, patient_id,
       NOT (drug_name IS NULL OR regexp_matches(drug_name, '^[\\s\\p{Z}]*$')) AS accepted,
       CASE WHEN drug_name IS NULL OR regexp_matches(drug_name, '^[\\s\\p{Z}]*$') THEN 'empty_drug_name' END AS reason
FROM medications
"""
