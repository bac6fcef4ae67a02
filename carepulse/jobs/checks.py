"""Named queries of the data checks and quality gates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carepulse import RUN_TIME
from carepulse.jobs.medallion import output_root
from carepulse.operators import checks as C
from carepulse.plans import build, data_checks, quality
from carepulse.sources import store
from carepulse.sources.tables import read_raw

GATE_RUN_ID = "gate_20240201_000000"


def _models(spark: SparkSession, tables_dir: str) -> dict:
    output_root(spark, tables_dir)
    return data_checks.models_from_raw(
        read_raw(spark, tables_dir, "patients"),
        read_raw(spark, tables_dir, "vitals"),
        read_raw(spark, tables_dir, "medications"),
    )


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with a null key or required column, per declared not-null column of the raw tables."""
    return C.not_null_counts(_models(spark, tables_dir), C.NOT_NULL_CHECKS)


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key values occurring more than once in the raw tables (nulls never reported)."""
    return C.duplicate_values(_models(spark, tables_dir), C.UNIQUE_CHECKS)


def check_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values outside the gender and frequency vocabularies, counted per value and model."""
    return C.unexpected_values(_models(spark, tables_dir), C.ACCEPTED_VALUES_CHECKS)


def check_relationships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings and prescriptions whose patient_id is not a registered patient, per id."""
    return C.orphan_keys(_models(spark, tables_dir), C.RELATIONSHIP_CHECKS)


def check_accepted_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows outside inclusive bounds for the declared silver and gold range checks."""
    return C.range_counts(_models(spark, tables_dir), C.RANGE_CHECKS)


def check_bp_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver readings with an out-of-range pressure or systolic not above diastolic."""
    return C.bp_violations(_models(spark, tables_dir)["silver_vitals"])


def _built_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build (and write) all layers, running the checks they declare after each layer."""
    root = output_root(spark, tables_dir)
    tables = build.build_medallion(
        spark,
        read_raw(spark, tables_dir, "patients"),
        read_raw(spark, tables_dir, "vitals"),
        read_raw(spark, tables_dir, "medications"),
        root,
    )
    return tables.checks


def check_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build all layers, then one PASS/FAIL row per check that they declare."""
    return data_checks.suite_report(_built_checks(spark, tables_dir))


def declared_check_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The check suite with the layer of each check."""
    return _built_checks(spark, tables_dir).select(
        "layer", "check_name", "check_type", "model", "records_checked", "records_failed", "status"
    )


GATE_COLUMNS = [
    "layer", "rule_name", "check_type", "records_checked", "records_failed",
    "failure_rate_pct", "status", "run_status",
]


def quality_gate_run(
    spark: SparkSession,
    tables_dir: str,
    run_id: str = GATE_RUN_ID,
    run_time: str = RUN_TIME,
    warn_pct: float = quality.DEFAULT_WARN_PCT,
) -> DataFrame:
    """Grade every declared check and store the run in the quality-results table.

    The table is partitioned by run_id and only this run's partition is
    replaced, so a rerun of the same run id replaces its rows instead of
    appending them twice, and other runs are untouched.
    """
    root = output_root(spark, tables_dir)
    graded = quality.grade_checks(_built_checks(spark, tables_dir), run_id, run_time, warn_pct)
    path = f"{root}/quality/quality_results"
    store.replace_partitions(graded, path, "run_id")
    stored = spark.read.parquet(path).where(f"run_id = '{run_id}'")
    return stored.select(*GATE_COLUMNS)


def latest_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest stored quality result per (layer, rule), with a failures-first sort key."""
    output_root(spark, tables_dir)
    return quality.latest_quality(read_raw(spark, tables_dir, "quality_results"))


def quality_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored quality run: counts by status and overall status, newest ten runs."""
    output_root(spark, tables_dir)
    return quality.quality_health(read_raw(spark, tables_dir, "quality_results"))
