"""Removal of patients who asked for it, with a receipt of the rows that were theirs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tables that hold rows of patients, and the receipt's column for each.
PATIENT_TABLES = {
    "patients": "patients_rows",
    "vitals": "vitals_rows",
    "medications": "medications_rows",
    "risk_predictions": "prediction_rows",
    "anomaly_flags": "anomaly_rows",
}


def asked_patients(requests: DataFrame) -> DataFrame:
    """Each patient to remove once, with the time of the first request; blank ids are ignored."""
    return (
        requests.select(F.trim("patient_id").alias("patient_id"), "requested_at")
        .where(F.col("patient_id") != "")
        .groupBy("patient_id").agg(F.min("requested_at").alias("first_requested_at"))
    )


def without_patients(table: DataFrame, asked: DataFrame) -> DataFrame:
    """Rows of all other patients, and those without a patient_id."""
    return table.join(asked.select("patient_id"), "patient_id", "left_anti").select(*table.columns)


def removal_receipt(tables: dict[str, DataFrame], asked: DataFrame) -> DataFrame:
    """One row per patient of ``asked``: how many rows each of ``tables`` holds of them."""
    counts = [
        tables[name].join(asked.select("patient_id"), "patient_id", "left_semi")
        .groupBy("patient_id").agg(F.count(F.lit(1)).alias(column))
        for name, column in PATIENT_TABLES.items()
    ]
    joined = reduce(lambda a, b: a.join(b, "patient_id", "left"), counts, asked)
    return joined.fillna(0, list(PATIENT_TABLES.values()))


# Independent DuckDB statement.
REMOVAL_RECEIPT_SQL = """
WITH asked AS (
  SELECT trim(patient_id, ' ') AS patient_id, min(requested_at) AS first_requested_at
  FROM removal_requests WHERE trim(patient_id, ' ') <> '' GROUP BY 1)
SELECT patient_id, first_requested_at,
       (SELECT count(*) FROM patients t WHERE t.patient_id = a.patient_id) AS patients_rows,
       (SELECT count(*) FROM vitals t WHERE t.patient_id = a.patient_id) AS vitals_rows,
       (SELECT count(*) FROM medications t WHERE t.patient_id = a.patient_id) AS medications_rows,
       (SELECT count(*) FROM risk_predictions t WHERE t.patient_id = a.patient_id) AS prediction_rows,
       (SELECT count(*) FROM anomaly_flags t WHERE t.patient_id = a.patient_id) AS anomaly_rows
FROM asked a
"""
