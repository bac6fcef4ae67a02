"""Declared schemas of the raw tables and their readers.

Raw tables are read with a declared ``StructType`` rather than an inferred
one, so a file with a drifting type fails loudly at the scan and Catalyst
can prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PATIENTS = _schema(
    ("patient_id", S), ("national_id", S), ("first_name", S), ("last_name", S),
    ("date_of_birth", T.DateType()), ("gender", S), ("blood_type", S),
    ("contact_email", S), ("created_at", TS), ("loaded_at", TS),
)

VITALS = _schema(
    ("vital_id", S), ("patient_id", S), ("recorded_at", TS),
    ("systolic_bp", T.IntegerType()), ("diastolic_bp", T.IntegerType()),
    ("heart_rate", T.IntegerType()), ("temperature_c", T.DoubleType()),
    ("spo2_pct", T.DoubleType()), ("weight_kg", T.DoubleType()),
    ("source_system", S), ("ingested_at", TS),
)

MEDICATIONS = _schema(
    ("med_id", S), ("patient_id", S), ("drug_name", S), ("dosage_mg", T.DoubleType()),
    ("frequency", S), ("prescribed_at", TS), ("prescribing_doc", S), ("loaded_at", TS),
)

REGISTRATIONS = _schema(
    ("national_id", S), ("first_name", S), ("last_name", S),
    ("date_of_birth", T.DateType()), ("gender", S), ("blood_type", S),
    ("contact_email", S), ("submitted_at", TS),
)

INTAKE_LINES = _schema(
    ("file_name", S), ("source_name", S), ("line_no", T.LongType()), ("line", S),
)

SOURCE_CONFIG = _schema(
    ("source_name", S), ("file_format", S), ("is_active", T.BooleanType()),
    ("expected_columns", S), ("optional_columns", S), ("coalesce_fields", S),
    ("column_mapping", S), ("national_id_col", S), ("national_id_length", T.IntegerType()),
    ("national_id_filter", T.BooleanType()), ("csv_delimiter", S),
    ("last_ingested_at", TS), ("last_file_loaded", S),
    ("total_rows_loaded", T.LongType()), ("total_rows_rejected", T.LongType()),
    ("last_updated", TS),
)

QUALITY_RESULTS = _schema(
    ("run_id", S), ("run_started_at", TS), ("layer", S), ("rule_name", S),
    ("check_type", S), ("records_checked", T.LongType()), ("records_failed", T.LongType()),
    ("failure_rate_pct", T.DoubleType()), ("status", S), ("message", S), ("checked_at", TS),
)

RISK_PREDICTIONS = _schema(
    ("patient_id", S), ("predicted_risk", S), ("confidence_high", T.DoubleType()),
    ("confidence_medium", T.DoubleType()), ("confidence_low", T.DoubleType()),
    ("scored_at", TS),
)

ANOMALY_FLAGS = _schema(
    ("patient_id", S), ("anomaly_type", S), ("metric_name", S),
    ("metric_value", T.DoubleType()), ("expected_range", S), ("severity", S),
    ("detected_at", TS),
)

MODEL_RUNS = _schema(
    ("run_id", S), ("model_name", S), ("accuracy", T.DoubleType()),
    ("f1_score", T.DoubleType()), ("training_rows", T.LongType()), ("trained_at", TS),
)

REMOVAL_REQUESTS = _schema(("request_id", T.LongType()), ("patient_id", S), ("requested_at", TS))

UPLOAD_FILES = _schema(("file_name", S), ("source_name", S), ("uploaded_at", TS), ("content", S))

SCHEMAS: dict[str, T.StructType] = {
    "patients": PATIENTS,
    "vitals": VITALS,
    "medications": MEDICATIONS,
    "registrations": REGISTRATIONS,
    "intake_lines": INTAKE_LINES,
    "source_config": SOURCE_CONFIG,
    "quality_results": QUALITY_RESULTS,
    "risk_predictions": RISK_PREDICTIONS,
    "anomaly_flags": ANOMALY_FLAGS,
    "model_runs": MODEL_RUNS,
    "removal_requests": REMOVAL_REQUESTS,
    "upload_files": UPLOAD_FILES,
}


def read_raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``tables_dir/name.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")

