"""One intake run over a batch of uploaded lines, with every output stored per file.

Stored tables (under one intake root), each partitioned by the file its rows
came from, so ingesting a file again replaces exactly its own rows:

* ``staging``         valid rows, by ``_ingestion_run_id`` (the file name)
* ``rejected``        reject records, by ``file_name``
* ``refused``         files refused whole, by ``file_name``
* ``file_results``    one summary row per file, by ``file_name``
* ``patients``        versioned: patients added by uploads and forms (``plans.patients_table``)
* ``source_totals``   versioned: rows loaded and rejected so far, by source
* ``source_config``   versioned: each run writes the base config plus the totals
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepulse import RUN_TIME
from carepulse.operators.concurrent import run_together
from carepulse.operators.materialize import materialize
from carepulse.plans import intake as P
from carepulse.plans import patients_table
from carepulse.sources import store
from carepulse.sources.intake import parse_intake_lines, source_config_lookup
from carepulse.sources.records import join_records
from carepulse.sources.tables import PATIENTS
from carepulse.sources.uploads import read_upload_lines

FILES_BY_NAME = 1000
SUMMARY_COLUMNS = ["file_name", "source_name", "status", "total_rows", "loaded", "rejected", "merged"]


FILE_RESULTS = T.StructType([
    *[T.StructField(c, T.StringType()) for c in SUMMARY_COLUMNS[:3]],
    *[T.StructField(c, T.LongType()) for c in (*SUMMARY_COLUMNS[3:], "before_loaded", "before_rejected", "counts_in")],
])
SOURCE_TOTALS = T.StructType([
    T.StructField("source_name", T.StringType()), T.StructField("loaded", T.LongType()),
    T.StructField("rejected", T.LongType()), T.StructField("last_file", T.StringType()),
])


@dataclass
class IntakeFrames:
    lines: DataFrame
    config: DataFrame
    lookup: DataFrame
    headers: DataFrame
    refused: DataFrame
    parsed: DataFrame
    shaped: DataFrame
    screened: DataFrame


def intake_frames(lines: DataFrame, config: DataFrame) -> IntakeFrames:
    """Plans of every intake stage for one batch of uploaded lines.

    The per-file headers come from the uploads themselves, so they are computed
    once and checkpointed to the shared folder; later stages read a few stored
    rows instead of rescanning the uploads.
    """
    lookup = source_config_lookup(config)
    headers = materialize(P.file_headers(lines, lookup))
    refused = P.file_errors(headers)
    parsed = parse_intake_lines(lines, headers.where(F.col("__active").isNotNull()))
    shaped = P.shape(parsed, lookup, refused)
    return IntakeFrames(lines, config, lookup, headers, refused, parsed, shaped, P.screen(shaped))


def store_by(df: DataFrame, path: str, key: str) -> DataFrame:
    """Replace the partitions of ``key`` values present in ``df``; return the whole table."""
    store.replace_partitions(df, path, key)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def of_files(table: DataFrame, column: str, files: DataFrame) -> DataFrame:
    """Rows of a table stored by file that belong to ``files`` (file_name, each once).

    For a batch of a few files only their partitions are read.
    """
    names = [r.file_name for r in files.select("file_name").limit(FILES_BY_NAME + 1).collect()]
    if len(names) <= FILES_BY_NAME:
        return table.where(F.col(column).isin(names))
    return table.join(files.select(F.col("file_name").alias(column)), column, "left_semi").select(*table.columns)


def intake_paths(intake_root: str) -> dict[str, str]:
    """Stored intake tables under ``intake_root``."""
    return {
        name: f"{intake_root}/{name}"
        for name in ("staging", "rejected", "refused", "file_results", "source_totals", "patients", "source_config")
    }


def file_summary(
    headers: DataFrame, refused: DataFrame, parsed: DataFrame, staged: DataFrame,
    rejects: DataFrame, inserted: DataFrame | None,
) -> DataFrame:
    """One row per file: status and its total / loaded / rejected / merged counts."""
    total = parsed.groupBy("file_name").agg(F.count(F.lit(1)).alias("total_rows"))
    loaded = staged.groupBy(F.col("_source_file").alias("file_name")).agg(F.count(F.lit(1)).alias("loaded"))
    rejected = rejects.groupBy("file_name").agg(F.count(F.lit(1)).alias("rejected"))
    out = (
        headers.select("file_name", "source_name")
        .join(refused.select("file_name", F.lit(True).alias("__refused")), "file_name", "left")
        .join(total, "file_name", "left")
        .join(loaded, "file_name", "left")
        .join(rejected, "file_name", "left")
    )
    if inserted is not None:
        merged = inserted.groupBy(F.col("source").alias("file_name")).agg(
            F.count(F.lit(1)).alias("merged")
        )
        out = out.join(merged, "file_name", "left")
    else:
        out = out.withColumn("merged", F.lit(None).cast("bigint"))
    refused_flag = F.col("__refused").isNotNull()
    zero = F.lit(0).cast("bigint")

    def count(c: str):
        return F.when(refused_flag, zero).otherwise(F.coalesce(F.col(c), zero))

    return out.select(
        "file_name", "source_name",
        F.when(refused_flag, "refused").otherwise("ingested").alias("status"),
        count("total_rows").alias("total_rows"), count("loaded").alias("loaded"),
        count("rejected").alias("rejected"), count("merged").alias("merged"),
    )


def source_totals(paths: dict[str, str], summary: DataFrame, keep_results: bool) -> DataFrame:
    """Rows loaded and rejected so far by source, with the files of ``summary``.

    The totals before this batch are raised by what its files change, so the
    results of other files are not read. A file's stored result says in which
    version of the totals it counts and what the file counted before. A batch
    that stopped between writing its results and its totals is thus counted
    once when it runs again. ``keep_results`` stores both.
    """
    spark = summary.sparkSession
    current = store.current_version(spark, paths["source_totals"]) or 0
    totals = store.read_current(spark, paths["source_totals"], SOURCE_TOTALS)
    counts = ["loaded", "rejected"]
    if store.path_exists(spark, paths["file_results"]):
        stored = of_files(spark.read.schema(FILE_RESULTS).parquet(paths["file_results"]), "file_name", summary)
        counted = F.col("counts_in") <= current
        before = stored.select("file_name", *[F.when(counted, F.col(c)).otherwise(F.col(f"before_{c}")).alias(f"before_{c}") for c in counts])
    else:
        before = spark.createDataFrame([], "file_name string, before_loaded long, before_rejected long")
    results = summary.join(before, "file_name", "left").fillna(0, [f"before_{c}" for c in counts]).withColumn(
        "counts_in", F.lit(current + 1).cast("long")
    ).select(*FILE_RESULTS.fieldNames())
    if keep_results:
        # read from the table it replaces, so computed before it is written
        results = of_files(store_by(materialize(results), paths["file_results"], "file_name"), "file_name", summary)
    ingested = F.col("status") == "ingested"
    change = results.where(ingested | (F.col("before_loaded") + F.col("before_rejected") > 0)).select(
        "source_name", *[(F.col(c) - F.col(f"before_{c}")).alias(c) for c in counts],
        F.when(ingested, F.col("file_name")).alias("last_file"),
    )
    totals = (change if totals is None else totals.unionByName(change)).groupBy("source_name").agg(
        *[F.sum(c).alias(c) for c in counts], F.max("last_file").alias("last_file")
    )
    return store.write_version(totals, paths["source_totals"], current + 1) if keep_results else totals


def write_counters(
    paths: dict[str, str], config: DataFrame, summary: DataFrame, keep_results: bool = True
) -> DataFrame:
    """Next version of the config table, with the counters that ``summary`` leads to.

    ``keep_results`` stores ``summary`` and the totals. A summary without merged
    counts is only used, so that it doesn't replace results that have them.
    """
    updated = P.updated_counters(config, source_totals(paths, summary, keep_results), RUN_TIME)
    _, written = store.write_next_version(updated, paths["source_config"])
    return written.select(
        "source_name", "is_active", "total_rows_loaded", "total_rows_rejected",
        "last_file_loaded", "last_ingested_at", "last_updated",
    )


def merge_patients(
    spark: SparkSession, paths: dict[str, str], lines: DataFrame, patients: DataFrame, staged: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Insert-only merge of staged patients; returns the inserted rows, and these with ``patients``.

    Both are the same whether other sources or earlier runs of these files have
    added patients or not, unless one of them holds the same patient_id.
    """
    files = lines.select(F.col("file_name").alias("source")).distinct()
    known = patients_table.all_patients(spark, paths["patients"], patients, without=files)
    inserted = P.insert_only(P.merge_candidates(staged, RUN_TIME), known).withColumnRenamed("_source_file", "source")
    inserted = patients_table.commit(paths["patients"], inserted, files, "upload")
    return inserted, patients.unionByName(inserted.select(*PATIENTS.fieldNames()))


def store_screened(f: IntakeFrames, paths: dict[str, str]) -> tuple[DataFrame, DataFrame]:
    """Store this batch's valid rows in staging and the others as rejects; return both."""
    # Staging, rejects and the per-file counts all read the screened rows:
    # parse them once and keep them in the shared checkpoint folder.
    f.screened = materialize(f.screened)
    staged, rejects = run_together(
        lambda: store_by(P.staging_rows(f.screened), paths["staging"], "_ingestion_run_id"),
        lambda: store_by(P.reject_records(f.screened, RUN_TIME), paths["rejected"], "file_name"),
    )
    return of_files(staged, "_ingestion_run_id", f.headers), of_files(rejects, "file_name", f.headers)


def ingest_lines(
    lines: DataFrame, config: DataFrame, patients: DataFrame, paths: dict[str, str]
) -> DataFrame:
    """Full intake of ``lines``: stage, reject, merge, count; every output stored per file.

    Returns the summary rows of the files in ``lines``.
    """
    spark = lines.sparkSession
    f = intake_frames(lines, config)
    staged, rejects = store_screened(f, paths)
    inserted, _ = merge_patients(spark, paths, lines, patients, staged)
    # Refused files count 0 rows, so the screened rows give every total.
    summary = file_summary(f.headers, f.refused, f.screened, staged, rejects, inserted)
    write_counters(paths, config, summary)
    results = spark.read.schema(FILE_RESULTS).parquet(paths["file_results"])
    return of_files(results, "file_name", f.headers).select(*SUMMARY_COLUMNS)


def ingest_uploads(
    spark: SparkSession,
    upload_root: str,
    config: DataFrame,
    patients: DataFrame,
    paths: dict[str, str],
) -> DataFrame:
    """Full intake of the CSV files under ``upload_root`` (``<source>/<file>.csv``)."""
    records = join_records(read_upload_lines(spark, upload_root), source_config_lookup(config))
    return ingest_lines(materialize(records), config, patients, paths)
