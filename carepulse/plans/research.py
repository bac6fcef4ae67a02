"""Readings and prescriptions for research, in which nobody can be recognised.

Patients get a pseudonym and all their dates move by the same number of days,
both made with a secret key. What else describes them is made coarser until at
least five patients share it; the rest are withheld.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepulse.plans.trusted_vitals import METRICS

LEAST_GROUP = 5
MOST_DAYS = 365
HIDDEN = "*"
GROUP_COLUMNS = ["age_band", "gender", "blood_type"]
EXTRACT_COLUMNS = ["pseudonym", *GROUP_COLUMNS, "recorded_at", *METRICS]
PRESCRIPTION_COLUMNS = ["pseudonym", *GROUP_COLUMNS, "drug_name", "dosage_mg", "frequency", "prescribed_at"]


def age_band(years: Column) -> Column:
    """Ten years of age as text; '90+' from 90, 'unknown' for none or a birth date to come."""
    low = (F.floor(years / 10) * 10).cast("int")
    return (
        F.when(years >= 90, "90+").when(years >= 0, F.format_string("%d-%d", low, low + 9)).otherwise("unknown")
    )


def described_patients(silver_patients: DataFrame, trusted_vitals: DataFrame) -> DataFrame:
    """Patients with readings, and the description under which each may be published.

    ``published`` is false for those whose group stays too small. Groups are put
    together from their counts, so no task holds the patients of a group.
    """
    people = silver_patients.join(trusted_vitals.select("patient_id"), "patient_id", "left_semi").select(
        "patient_id", age_band(F.col("age_years")).alias("age_band"), "gender",
        F.coalesce(F.upper("blood_type"), F.lit("UNKNOWN")).alias("blood_type"),
    )
    small = lambda size: F.col(size) < LEAST_GROUP
    among = lambda test, *by: F.sum(F.when(test, F.col("size"))).over(Window.partitionBy(*by))
    groups = (
        people.groupBy(*GROUP_COLUMNS).agg(F.count(F.lit(1)).alias("size"))
        .withColumn("any_blood", among(small("size"), "age_band", "gender"))
        .withColumn("any_gender", among(small("size") & small("any_blood"), "age_band"))
    )
    hide_blood, hide_gender = small("size"), small("size") & small("any_blood")
    shown = groups.select(
        *GROUP_COLUMNS,
        F.when(hide_gender, HIDDEN).otherwise(F.col("gender")).alias("shown_gender"),
        F.when(hide_blood, HIDDEN).otherwise(F.col("blood_type")).alias("shown_blood_type"),
        (~(hide_gender & small("any_gender"))).alias("published"),
    )
    return people.join(shown, GROUP_COLUMNS).select(
        "patient_id", "age_band", F.col("shown_gender").alias("gender"),
        F.col("shown_blood_type").alias("blood_type"), "published",
    )


def with_pseudonyms(patients: DataFrame, key: Column) -> DataFrame:
    """Add each patient's ``pseudonym`` and the ``days`` to move dates back, from the secret ``key``."""
    keyed = lambda use: F.sha2(F.concat(key, F.sha2(F.concat(key, F.lit(use), F.col("patient_id")), 256)), 256)
    days = F.conv(F.substring(keyed("days"), 1, 12), 16, 10).cast("bigint") % MOST_DAYS + 1
    return patients.withColumns({"pseudonym": keyed("name"), "days": days.cast("int")})


def _moved(time: str) -> Column:
    return (F.col(time) - F.make_dt_interval(F.col("days"))).alias(time)


def research_readings(links: DataFrame, trusted_vitals: DataFrame) -> DataFrame:
    """All readings of the published patients of ``links``."""
    return trusted_vitals.join(links.where("published"), "patient_id").select(
        *[_moved(c) if c == "recorded_at" else c for c in EXTRACT_COLUMNS]
    )


def research_prescriptions(links: DataFrame, silver_medications: DataFrame) -> DataFrame:
    """All prescriptions of the published patients of ``links``, without their ids and doctors."""
    return silver_medications.join(links.where("published"), "patient_id").select(
        *[_moved(c) if c == "prescribed_at" else c for c in PRESCRIPTION_COLUMNS]
    )
