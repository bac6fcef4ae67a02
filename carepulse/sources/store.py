"""Parquet tables under a shared folder: full-refresh tables and versioned tables.

A full-refresh table is overwritten as a whole by each build, so a rerun
replaces its output and never appends twice.

A versioned table is never rewritten in place: each change (merge, upsert,
counter update) writes a new ``v=NNNNNN`` folder next to the older ones.
This is what makes "read the table, merge into it, write it back" safe: the
job reads version n and writes version n+1, and a reader always sees the
newest *committed* version (one with Spark's ``_SUCCESS`` marker). A job
that dies half-way leaves an uncommitted folder that readers skip and the
next run of the same version overwrites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carepulse.session import OWN_FOLDER, shared_dir

VERSION_PREFIX = "v="


def check_owned(spark: SparkSession, path: str) -> str:
    """Refuse to replace anything outside the library's folder in the shared folder.

    Every writer that replaces files (full refresh, partition replacement,
    version rewrite, export) calls this first, so a rerun can only ever
    replace outputs this library wrote, never a caller's or the data's path.
    """
    root = f"{shared_dir(spark)}/{OWN_FOLDER}"
    if path != root and not path.startswith(root + "/"):
        raise ValueError(f"refusing to replace {path}: outside {root}")
    return path


def replace_partitions(df: DataFrame, path: str, *keys: str) -> None:
    """Replace only the partitions of ``keys`` values present in ``df``."""
    check_owned(df.sparkSession, path)
    (
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(*keys).parquet(path)
    )


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (markers, stored watermarks) through Hadoop FS."""
    fs, hpath = _fs(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Full refresh: overwrite the table at ``path`` and return it read back.

    Reading back cuts the lineage, so downstream layers plan from the stored
    Parquet (with its statistics) instead of recomputing the upstream plan.
    """
    check_owned(df.sparkSession, path)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def committed_versions(spark: SparkSession, table_path: str) -> list[int]:
    """Committed version numbers of a versioned table, ascending."""
    fs, hpath = _fs(spark, table_path)
    if not fs.exists(hpath):
        return []
    jvm = spark.sparkContext._jvm
    versions = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                versions.append(int(name[len(VERSION_PREFIX):]))
    return sorted(versions)


def total_bytes(spark: SparkSession, paths: list[str]) -> int:
    """Size of all files below ``paths``."""
    sizes = (fs.getContentSummary(hpath).getLength() for fs, hpath in (_fs(spark, p) for p in paths))
    return sum(sizes)


def version_path(table_path: str, version: int) -> str:
    return f"{table_path}/{VERSION_PREFIX}{version:06d}"


def current_version(spark: SparkSession, table_path: str) -> int | None:
    versions = committed_versions(spark, table_path)
    return versions[-1] if versions else None


def read_current(spark: SparkSession, table_path: str, schema) -> DataFrame | None:
    """The newest committed version, or None when the table has none yet."""
    version = current_version(spark, table_path)
    if version is None:
        return None
    return spark.read.schema(schema).parquet(version_path(table_path, version))


def write_next_version(df: DataFrame, table_path: str) -> tuple[int, DataFrame]:
    """Write ``df`` as the next version of the table; return (version, frame read back)."""
    spark = df.sparkSession
    current = current_version(spark, table_path)
    version = 1 if current is None else current + 1
    return version, write_version(df, table_path, version)


def write_version(df: DataFrame, table_path: str, version: int) -> DataFrame:
    """Write ``df`` as version ``version`` (rewriting an uncommitted attempt of it)."""
    path = check_owned(df.sparkSession, version_path(table_path, version))
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
