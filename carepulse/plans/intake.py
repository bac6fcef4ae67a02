"""Metadata-driven intake of uploaded patient CSV files.

Pipeline per upload batch, all distributed:

    lines --parse--> parsed rows --shape--> seven patient columns
          --screen--> valid / rejected --> staging rows, reject records
          --> counters per source, insert-only merge into patients

Per-file decisions (refusal for an inactive source or missing required
columns) are made on the small per-file header table and joined back.
Every output is keyed by file, so re-ingesting a file replaces exactly its
own rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse import RUN_TIME
from carepulse.functions.columns import national_id_valid
from carepulse.operators.latest import latest_per_key
from carepulse.sources.intake import first_occurrence_map, split_fields

PATIENT_COLUMNS = [
    "national_id", "first_name", "last_name", "date_of_birth", "gender", "blood_type",
    "contact_email",
]
STAGING_COLUMNS = [
    *PATIENT_COLUMNS, "_source_file", "_source_name", "_ingested_at", "_ingestion_run_id",
    "patient_id",
]
INGESTED_AT_TEXT = "2024-02-01T00:00:00"
ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"


def _renamed(headers: Column, mapping: Column) -> Column:
    return F.transform(headers, lambda h: F.coalesce(F.element_at(mapping, h), h))


def _required(expected: Column, optional: Column) -> Column:
    return F.filter(expected, lambda c: ~F.array_contains(optional, c))


def require_columns(
    headers: list[str], expected: list[str], optional: list[str], mapping: dict[str, str]
) -> list[str]:
    """Check one upload's header before ingesting it; raise naming what is missing.

    Headers are trimmed and renamed by ``mapping``; the required columns are
    the expected ones that are not optional. Returns the renamed headers.
    """
    renamed = [mapping.get(h.strip(" "), h.strip(" ")) for h in headers]
    missing = [c for c in expected if c not in optional and c not in renamed]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    return renamed


def file_headers(lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """One row per uploaded file: its source's settings (if active) and renamed headers.

    ``lookup`` (one row per source) is expected to be broadcast already.
    """
    files = lines.groupBy("file_name").agg(F.first("source_name", ignorenulls=True).alias("source_name"))
    header_lines = lines.where(F.col("line_no") == 0).select("file_name", "line")
    settings = lookup.withColumn("__active", F.lit(True))
    files = files.join(settings, "source_name", "left").join(header_lines, "file_name", "left")
    headers = F.transform(
        split_fields(F.col("line"), F.col("csv_delimiter")),
        lambda h: F.coalesce(F.trim(h), F.lit("")),
    )
    return files.withColumn("headers", headers).withColumn(
        "renamed", _renamed(F.col("headers"), F.col("column_mapping"))
    ).drop("line")


def file_errors(headers: DataFrame) -> DataFrame:
    """Files refused whole: no active config, or required columns missing after renaming."""
    missing = F.filter(
        _required(F.col("expected_columns"), F.col("optional_columns")),
        lambda c: ~F.array_contains(F.coalesce(F.col("renamed"), F.array().cast("array<string>")), c),
    )
    with_missing = headers.withColumn(
        "missing_columns",
        F.when(F.col("__active").isNull(), F.array().cast("array<string>")).otherwise(missing),
    )
    error = (
        F.when(F.col("__active").isNull(), "no_active_config")
        .when(F.size("missing_columns") > 0, "missing_required")
    )
    return with_missing.select(
        "file_name", "source_name", error.alias("error"), "missing_columns"
    ).where(F.col("error").isNotNull())


def shape(parsed: DataFrame, lookup: DataFrame, refused: DataFrame) -> DataFrame:
    """Renamed, allowed columns of accepted files; absent columns are null.

    ``lookup`` (one row per source) is expected to be broadcast already.

    Keeps the shaped map of allowed columns (for the reject JSON) and the
    source settings needed by screening.
    """
    settings = lookup
    rows = parsed.join(
        refused.select("file_name"), "file_name", "left_anti"
    ).join(settings, "source_name", "inner")
    allowed = F.array_distinct(F.concat("expected_columns", "optional_columns"))
    renamed = _renamed(F.col("headers"), F.col("column_mapping"))
    rows = rows.withColumn("__renamed", renamed).withColumn("allowed", allowed)
    rows = rows.withColumn("__by_name", first_occurrence_map("__renamed", "values"))
    shaped_map = F.map_from_arrays(
        F.col("allowed"), F.transform("allowed", lambda c: F.element_at(F.col("__by_name"), c))
    )
    rows = rows.withColumn("shaped", shaped_map)
    cols = [
        F.when(F.array_contains("allowed", c), F.element_at(F.col("__by_name"), c)).alias(c)
        for c in PATIENT_COLUMNS
    ]
    return rows.select(
        "file_name", "source_name", "row_number", *cols, "shaped", "national_id_col",
        "national_id_length", "national_id_filter",
    )


SHAPE_COLUMNS = ["file_name", "source_name", "row_number", *PATIENT_COLUMNS]


def screen(shaped: DataFrame) -> DataFrame:
    """Valid / rejected by the source's national-ID rule."""
    id_value = F.coalesce(
        F.element_at(F.col("shaped"), F.col("national_id_col")), F.col("national_id")
    )
    value = F.when(F.col("national_id_filter"), F.trim(id_value)).otherwise(id_value)
    valid = F.when(F.col("national_id_filter"), national_id_valid(value, F.col("national_id_length"))).otherwise(
        value.isNotNull()
    )
    return shaped.withColumn("national_id_value", value).withColumn("valid", valid)


def reject_records(screened: DataFrame, rejected_at: str | None = None) -> DataFrame:
    """Rejected rows in the reject-table shape."""
    out = screened.where(~F.col("valid")).select(
        F.concat_ws("_", "file_name", F.col("row_number").cast("string")).alias("rejection_id"),
        "source_name", "file_name", "row_number", "national_id_value",
        F.format_string("Invalid ID: Must be %d digits", F.col("national_id_length")).alias(
            "rejection_reason"
        ),
        F.to_json("shaped").alias("raw_data"),
    )
    if rejected_at is not None:
        out = out.withColumn("rejected_at", F.lit(rejected_at).cast("timestamp_ntz"))
    return out


def new_patient_id(file_name: Column, row_number: Column) -> Column:
    """Identifier of a staged row: fresh per (file, row), the same on re-ingest."""
    h = F.md5(F.concat_ws("|", file_name, row_number.cast("string")))
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
        F.substring(h, 17, 4), F.substring(h, 21, 12),
    )


def staging_rows(screened: DataFrame, id_strategy: str = "row") -> DataFrame:
    """Valid rows as all-text staging rows with lineage and a patient id.

    ``id_strategy="row"`` gives each row a new id (fresh per file and row,
    stable when the file is ingested again); ``"national_id"`` uses the
    screened national ID, so the insert-only merge recognises patients that
    are already registered.
    """
    def none_to_null(c: str) -> Column:
        return F.when(F.col(c) != "None", F.col(c))

    if id_strategy == "row":
        patient_id = new_patient_id(F.col("file_name"), F.col("row_number"))
    elif id_strategy == "national_id":
        patient_id = F.col("national_id_value")
    else:
        raise ValueError(f"unknown id strategy {id_strategy!r}")

    return screened.where("valid").select(
        F.col("national_id_value").alias("national_id"),
        *[none_to_null(c).alias(c) for c in PATIENT_COLUMNS[1:]],
        F.col("file_name").alias("_source_file"),
        F.col("source_name").alias("_source_name"),
        F.lit(INGESTED_AT_TEXT).alias("_ingested_at"),
        F.col("file_name").alias("_ingestion_run_id"),
        patient_id.alias("patient_id"),
    )


def updated_counters(config: DataFrame, totals: DataFrame, run_time: str = RUN_TIME) -> DataFrame:
    """Config rows with counters raised by the ``totals`` of their source name."""
    per_source = totals.select(
        "source_name", F.col("loaded").alias("__loaded"), F.col("rejected").alias("__rejected"),
        F.col("last_file").alias("__last_file"),
    )
    joined = config.join(per_source, "source_name", "left")
    hit = F.col("__loaded").isNotNull()
    stamp = F.lit(run_time).cast("timestamp_ntz")
    # Columns a run changes for sources with ingested files; a null counter
    # stays null (null plus a count is null).
    changed = {
        "total_rows_loaded": F.col("total_rows_loaded") + F.col("__loaded"),
        "total_rows_rejected": F.col("total_rows_rejected") + F.col("__rejected"),
        "last_file_loaded": F.col("__last_file"),
        "last_ingested_at": stamp,
        "last_updated": stamp,
    }
    return joined.select(
        *[
            (F.when(hit, changed[c]).otherwise(F.col(c)) if c in changed else F.col(c)).alias(c)
            for c in config.columns
        ]
    )


def real_date(c: str) -> Column:
    """Text written YYYY-MM-DD as a date; null for other text and for days that don't exist."""
    return F.when(F.col(c).rlike(ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def merge_candidates(staged: DataFrame, run_time: str = RUN_TIME) -> DataFrame:
    """Distinct staged rows with a patient id, one per id, in the patients shape."""
    rows = staged.where(F.col("patient_id").isNotNull()).dropDuplicates()
    one = latest_per_key(rows, ["patient_id"], [c for c in STAGING_COLUMNS if c != "patient_id"])
    stamp = F.lit(run_time).cast("timestamp_ntz")
    return one.select(
        "patient_id", "national_id", "first_name", "last_name", real_date("date_of_birth").alias("date_of_birth"),
        "gender", "blood_type", "contact_email", stamp.alias("created_at"),
        stamp.alias("loaded_at"), "_source_file",
    )


def insert_only(candidates: DataFrame, existing_ids: DataFrame) -> DataFrame:
    """Candidates whose patient_id is absent from ``existing_ids`` (anti-join)."""
    return candidates.join(existing_ids.select("patient_id"), "patient_id", "left_anti")
