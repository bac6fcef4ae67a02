"""Named queries of submissions, anomaly detection, monitoring and insight reports.

Jobs that store rows (accepted submissions, anomaly flags) write them into
a table partitioned by a run id and replace only that run's partition, so
a rerun replaces its own rows and never appends them twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.jobs.medallion import output_root
from carepulse.plans import anomalies, insights, monitoring, patients_table, silver, submissions
from carepulse.plans.bronze import bronze_patients, bronze_vitals
from carepulse.plans.intake_run import intake_paths
from carepulse.sources import store
from carepulse.sources.exports import export_csv
from carepulse.sources.tables import read_raw

BATCH_ID = "batch_20240201_000000"


def store_run(df: DataFrame, path: str, run_column: str, run_id: str) -> DataFrame:
    """Replace the ``run_id`` partition of the table at ``path``; return that partition."""
    store.replace_partitions(df.withColumn(run_column, F.lit(run_id)), path, run_column)
    spark = df.sparkSession
    return spark.read.parquet(path).where(F.col(run_column) == run_id).drop(run_column)


def _raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    output_root(spark, tables_dir)
    return read_raw(spark, tables_dir, name)


def _silver_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.silver_patients(bronze_patients(_raw(spark, tables_dir, "patients")))


# ------------------------------------------------------------ submissions

def patient_exists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each registration submission, whether its ID is already a registered patient."""
    return submissions.patient_exists(
        _raw(spark, tables_dir, "registrations"), _raw(spark, tables_dir, "patients")
    )


def national_id_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first failing national-ID rule of each submission, with its message."""
    return submissions.national_id_reasons(_raw(spark, tables_dir, "registrations"))


def patient_registration(spark: SparkSession, tables_dir: str, batch_id: str = BATCH_ID) -> DataFrame:
    """Screen the registration batch and add accepted patients to the patients table.

    A batch that runs again is compared with the patients of all other sources.
    """
    root = output_root(spark, tables_dir)
    table = intake_paths(f"{root}/intake")["patients"]
    batch = spark.createDataFrame([(f"form/{batch_id}",)], "source string")
    known = patients_table.all_patients(spark, table, _raw(spark, tables_dir, "patients"), without=batch)
    screened = submissions.screen_registrations(_raw(spark, tables_dir, "registrations"), known)
    stored = store_run(screened, f"{root}/submissions/registrations", "batch_id", batch_id)
    accepted = submissions.registered_patients(stored).withColumn("source", F.lit(f"form/{batch_id}"))
    patients_table.commit(table, accepted, batch, "form")
    return stored.select("national_id", "submitted_at", "accepted", "errors")


def vitals_submission(spark: SparkSession, tables_dir: str, batch_id: str = BATCH_ID) -> DataFrame:
    """Screen readings as submissions; accepted and rejected rows are both stored."""
    root = output_root(spark, tables_dir)
    screened = submissions.screen_vitals(
        _raw(spark, tables_dir, "vitals"), _raw(spark, tables_dir, "patients")
    )
    stored = store_run(screened, f"{root}/submissions/vitals", "batch_id", batch_id)
    return stored.select("vital_id", "patient_id", "accepted", "reason")


def prescription_submission(spark: SparkSession, tables_dir: str, batch_id: str = BATCH_ID) -> DataFrame:
    """Screen prescriptions as form submissions (drug name required); store both sides."""
    root = output_root(spark, tables_dir)
    screened = submissions.screen_prescriptions(_raw(spark, tables_dir, "medications"))
    stored = store_run(screened, f"{root}/submissions/medications", "batch_id", batch_id)
    return stored.select("med_id", "patient_id", "accepted", "reason")


# ------------------------------------------------------------ anomalies and monitors

def detect_anomalies(spark: SparkSession, tables_dir: str, run_id: str = BATCH_ID) -> DataFrame:
    """Flag bronze readings and store the flags as one detector run."""
    root = output_root(spark, tables_dir)
    flags = anomalies.detect_anomalies(bronze_vitals(_raw(spark, tables_dir, "vitals")))
    return store_run(flags, f"{root}/anomalies/anomaly_flags", "run_id", run_id)


def approx_distinct_patients_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct patients and exact readings per vitals source."""
    return monitoring.approx_distinct_patients_by_source(
        bronze_vitals(_raw(spark, tables_dir, "vitals"))
    )


def approx_vital_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of each silver reading."""
    return monitoring.approx_vital_quantiles(
        silver.silver_vitals(bronze_vitals(_raw(spark, tables_dir, "vitals")))
    )


def late_vitals_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source: readings that arrived more than a day after they were recorded."""
    return monitoring.late_vitals_report(_raw(spark, tables_dir, "vitals"))


def ingestion_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intake monitor: one row per source config, newest ingestion first."""
    return monitoring.ingestion_stats(_raw(spark, tables_dir, "source_config"))


def ingestion_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intake headline numbers: active sources, rows loaded and rejected, rejection rate."""
    return monitoring.ingestion_kpis(_raw(spark, tables_dir, "source_config"))


# ------------------------------------------------------------ insight reports

def risk_predictions_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model predictions of registered patients with confidences as percentages."""
    return insights.risk_predictions_report(
        _raw(spark, tables_dir, "risk_predictions"), _silver_patients(spark, tables_dir)
    )


def top_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty predictions with the highest HIGH-risk confidence."""
    return insights.top_predictions(
        _raw(spark, tables_dir, "risk_predictions"), _silver_patients(spark, tables_dir)
    )


def prediction_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prediction rows per predicted level (all three levels present)."""
    return insights.prediction_counts(
        _raw(spark, tables_dir, "risk_predictions"), _silver_patients(spark, tables_dir)
    )


def anomaly_report(spark: SparkSession, tables_dir: str, severity: str = "ALL") -> DataFrame:
    """The 200 most urgent anomaly flags of registered patients, critical first."""
    return insights.anomaly_report(
        _raw(spark, tables_dir, "anomaly_flags"), _silver_patients(spark, tables_dir), severity
    )


def anomaly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Critical and warning flag counts of registered patients."""
    return insights.anomaly_counts(
        _raw(spark, tables_dir, "anomaly_flags"), _silver_patients(spark, tables_dir)
    )


def model_metrics_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten newest training runs with accuracy and F1 as percentages."""
    return insights.model_metrics_report(_raw(spark, tables_dir, "model_runs"))


def export_anomalies_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The anomaly report (all severities, without rank) as a downloadable CSV file."""
    report = anomaly_report(spark, tables_dir, "ALL").drop("rank")
    return export_csv(report, f"{output_root(spark, tables_dir)}/exports/anomaly_report_csv", typed=True)
