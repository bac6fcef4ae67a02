"""Named queries of the CSV intake: parse, shape, screen, stage, reject, count, merge.

Stored outputs live under ``<workspace>/intake`` (see ``plans.intake_run``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse import RUN_TIME
from carepulse.jobs.medallion import output_root
from carepulse.operators.materialize import materialize
from carepulse.plans import intake as P
from carepulse.plans.intake_run import (
    IntakeFrames,
    file_summary,
    ingest_lines,
    intake_frames,
    intake_paths,
    merge_patients,
    store_by,
    store_screened,
    write_counters,
)
from carepulse.sources.exports import export_csv
from carepulse.sources.intake import first_lines, source_config_lookup
from carepulse.sources.records import file_lines, join_records
from carepulse.sources.tables import read_raw

REPORT_LIMIT = 500
PREVIEW_ROWS = 5
REPORT_COLUMNS = ["rejection_id", "source_name", "file_name", "national_id_value", "rejection_reason"]


def _frames(spark: SparkSession, tables_dir: str) -> IntakeFrames:
    output_root(spark, tables_dir)
    return intake_frames(
        read_raw(spark, tables_dir, "intake_lines"), read_raw(spark, tables_dir, "source_config")
    )


# ------------------------------------------------------------ read-only stages

def source_config_lookup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active intake settings per source, JSON text parsed into lists and a rename map."""
    output_root(spark, tables_dir)
    return source_config_lookup(read_raw(spark, tables_dir, "source_config"))


def intake_csv_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines of every upload of an active source as header-named text fields."""
    return _frames(spark, tables_dir).parsed.select("file_name", "source_name", "row_number", "fields")


def intake_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five parsed data rows of each upload, shown before ingestion."""
    output_root(spark, tables_dir)
    lines = first_lines(read_raw(spark, tables_dir, "intake_lines"), PREVIEW_ROWS)
    return intake_frames(lines, read_raw(spark, tables_dir, "source_config")).parsed.select("file_name", "row_number", "fields")


def intake_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed rows renamed by the source mapping and cut to the seven patient columns."""
    return _frames(spark, tables_dir).shaped.select(*P.SHAPE_COLUMNS)


def intake_file_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploads refused whole: no active config, or required columns missing."""
    return _frames(spark, tables_dir).refused


def national_id_screen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each shaped row's national ID value and whether it passes its source's ID rule."""
    return _frames(spark, tables_dir).screened.select(
        "file_name", "row_number", "national_id_value", "valid"
    )


# ------------------------------------------------------------ stages that store rows

def _paths(spark: SparkSession, tables_dir: str) -> dict[str, str]:
    return intake_paths(f"{output_root(spark, tables_dir)}/intake")


def reject_records_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reject records of every uploaded file, stored per file."""
    f = _frames(spark, tables_dir)
    rejects = P.reject_records(f.screened, RUN_TIME)
    stored = store_by(rejects, _paths(spark, tables_dir)["rejected"], "file_name")
    return stored.join(f.lines.select("file_name").distinct(), "file_name", "left_semi").drop(
        "rejected_at"
    )


def staging_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging rows of every uploaded file, stored per file."""
    f = _frames(spark, tables_dir)
    stored = store_by(P.staging_rows(f.screened), _paths(spark, tables_dir)["staging"], "_ingestion_run_id")
    return stored.join(
        f.lines.select(F.col("file_name").alias("_ingestion_run_id")).distinct(),
        "_ingestion_run_id", "left_semi",
    ).select(*P.STAGING_COLUMNS)


def source_counters_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New version of the config table with this batch's counts applied."""
    f = _frames(spark, tables_dir)
    staged = P.staging_rows(f.screened)
    rejects = P.reject_records(f.screened)
    summary = file_summary(f.headers, f.refused, f.parsed, staged, rejects, None)
    return write_counters(_paths(spark, tables_dir), f.config, summary, keep_results=False)


def patient_merge_insert_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients after merging this batch's staged rows (existing rows unchanged)."""
    f = _frames(spark, tables_dir)
    patients = read_raw(spark, tables_dir, "patients")
    _, everyone = merge_patients(spark, _paths(spark, tables_dir), f.lines, patients, P.staging_rows(f.screened))
    return everyone


def merge_staged_present(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows whose patient_id is in patients after the merge, and rows inserted."""
    f = _frames(spark, tables_dir)
    staged = P.staging_rows(f.screened)
    patients = read_raw(spark, tables_dir, "patients")
    inserted, everyone = merge_patients(spark, _paths(spark, tables_dir), f.lines, patients, staged)
    present = staged.join(everyone.select("patient_id").distinct(), "patient_id", "left_semi")
    tagged = present.select(F.lit(1).alias("p"), F.lit(0).alias("i")).unionByName(
        inserted.select(F.lit(0).alias("p"), F.lit(1).alias("i"))
    )
    return tagged.agg(
        F.coalesce(F.sum("p"), F.lit(0)).cast("bigint").alias("staged_present"),
        F.coalesce(F.sum("i"), F.lit(0)).cast("bigint").alias("rows_inserted"),
    )


def intake_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest every uploaded file end to end; one summary row per file."""
    output_root(spark, tables_dir)
    return ingest_lines(
        read_raw(spark, tables_dir, "intake_lines"),
        read_raw(spark, tables_dir, "source_config"),
        read_raw(spark, tables_dir, "patients"),
        intake_paths(f"{output_root(spark, tables_dir)}/intake"),
    )


def upload_files_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage or reject every record of uploads kept as whole files; refused files are listed apart."""
    paths = _paths(spark, tables_dir)
    config = read_raw(spark, tables_dir, "source_config")
    lines = file_lines(read_raw(spark, tables_dir, "upload_files"))
    f = intake_frames(materialize(join_records(lines, source_config_lookup(config))), config)
    store_screened(f, paths)
    store_by(f.refused, paths["refused"], "file_name")
    return f.screened.select(*P.SHAPE_COLUMNS, "valid")


# ------------------------------------------------------------ reports and exports

def rejected_records_report(spark: SparkSession, tables_dir: str, source: str = "ALL") -> DataFrame:
    """The 500 newest rejected intake rows, optionally of one source."""
    f = _frames(spark, tables_dir)
    rejects = P.reject_records(f.screened, RUN_TIME)
    if source != "ALL":
        rejects = rejects.where(F.col("source_name") == source)
    return (
        rejects.orderBy(F.col("rejected_at").desc(), F.col("rejection_id").asc())
        .limit(REPORT_LIMIT)
        .select(*REPORT_COLUMNS)
    )


def export_rejects_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rejected-records report written as one downloadable CSV file."""
    report = rejected_records_report(spark, tables_dir, "ALL")
    return export_csv(report, f"{output_root(spark, tables_dir)}/exports/rejected_records_csv")
