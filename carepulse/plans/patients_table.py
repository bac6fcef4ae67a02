"""The patients table: the loaded patients and those that jobs add, in versions.

Uploads and registration forms add patients to one table. Each commit writes the
rows of the sources it covers (an uploaded file, a batch of forms) as a new
version; nothing is rewritten, and of every source the newest commit counts. So
a source that is ingested again replaces its own patients and adds nobody twice,
and a commit costs its own rows only. Jobs commit one after another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepulse.operators.materialize import materialize
from carepulse.sources import store
from carepulse.sources.tables import PATIENTS

_SOURCE = [T.StructField("source", T.StringType()), T.StructField("origin", T.StringType())]
ADDED = T.StructType(PATIENTS.fields + _SOURCE)
COMMITS = T.StructType([*_SOURCE, T.StructField("patients", T.LongType())])


def _read(spark: SparkSession, path: str, part: str, schema: T.StructType) -> DataFrame:
    """All committed rows of ``part`` with the version ``v`` that wrote them."""
    schema = T.StructType([*schema.fields, T.StructField("v", T.IntegerType())])
    folders = [store.version_path(f"{path}/{part}", v) for v in store.committed_versions(spark, f"{path}/commits")]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{path}/{part}").parquet(*folders)


def commits(spark: SparkSession, path: str) -> DataFrame:
    """Every source of every version, with its origin and the number of patients it added."""
    return _read(spark, path, "commits", COMMITS)


def added_patients(spark: SparkSession, path: str, without: DataFrame | None = None) -> DataFrame:
    """Patients added by all sources, or by all but those listed in ``without``."""
    newest = commits(spark, path).groupBy("source").agg(F.max("v").alias("v"))
    if without is not None:
        newest = newest.join(without, "source", "left_anti")
    return _read(spark, path, "rows", ADDED).join(newest, ["source", "v"], "left_semi").select(*ADDED.fieldNames())


def all_patients(spark: SparkSession, path: str, loaded: DataFrame, without: DataFrame | None = None) -> DataFrame:
    """The patients table: ``loaded`` patients, then the added ones."""
    return loaded.unionByName(added_patients(spark, path, without).select(*PATIENTS.fieldNames()))


def commit(path: str, rows: DataFrame, sources: DataFrame, origin: str) -> DataFrame:
    """Commit the patients of ``sources`` as the next version and return them.

    ``rows`` has the patients columns and ``source``. A listed source without
    rows adds nobody, also if it did before.
    """
    spark = rows.sparkSession
    version = (store.current_version(spark, f"{path}/commits") or 0) + 1
    rows = rows.withColumn("origin", F.lit(origin)).select(*ADDED.fieldNames())
    written = store.write_version(rows, f"{path}/rows", version)
    counts = written.groupBy("source").agg(F.count(F.lit(1)).alias("patients"))
    listed = sources.distinct().join(counts, "source", "left").select(
        "source", F.lit(origin).alias("origin"), F.coalesce("patients", F.lit(0)).alias("patients")
    )
    store.write_version(listed, f"{path}/commits", version)
    return written


def remove_patients(spark: SparkSession, path: str, gone: DataFrame) -> None:
    """Commit every source that added one of ``gone`` (patient_id) again, without them."""
    added = added_patients(spark, path)
    touched = materialize(added.join(gone, "patient_id", "left_semi").select("source", "origin").distinct())
    for row in touched.select("origin").distinct().collect():
        sources = touched.where(F.col("origin") == row.origin).select("source")
        left = added.join(sources, "source", "left_semi").join(gone, "patient_id", "left_anti")
        commit(path, left.select(*PATIENTS.fieldNames(), "source"), sources, row.origin)
