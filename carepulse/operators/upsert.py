"""Incremental upsert by key into a versioned Parquet table, with a stored watermark.

Each run reads only source rows past the stored watermark and writes them, one
per key, as the next version. A reader takes the newest base and the increments
after it and keeps, per key, the row greatest by a total order. Once the
increments are as large as the base, they are folded into a new one. So a run
costs what its increment costs, reading costs at most twice the table, and over
time each row is rewritten a few times only. Properties:

* late rows are never lost: the watermark is on *arrival* time, so a
  reading recorded long ago but arriving now is in the next increment;
* idempotent: merging an increment that is already in the target keeps the
  same rows (latest-per-key of a union with itself);
* restartable: a run that dies before committing leaves no committed
  version, and the next run starts again from the last stored watermark.

The merge is a ``latest_per_key``, a hash aggregate with a map-side partial
step, so a hot key costs one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepulse.operators.latest import latest_per_key
from carepulse.sources import store

WATERMARK_DIR = "_watermarks"
START_OF_TIME = "0001-01-01 00:00:00"


@dataclass
class UpsertTable:
    """A table kept by upserts: where it is, its columns, and which row of a key counts."""

    path: str
    schema: T.StructType
    key: Sequence[str]
    order: Sequence[str]
    watermark_column: str

    def current_version(self, spark: SparkSession) -> int | None:
        """Number of the newest committed run; None before the first."""
        return max(self._versions(spark, "base") + self._versions(spark, "increments"), default=None)

    def _versions(self, spark: SparkSession, part: str) -> list[int]:
        return store.committed_versions(spark, f"{self.path}/{part}")

    def _folders(self, spark: SparkSession, upto: int | None) -> tuple[list[str], list[str]]:
        """The newest base up to a version, and the increments after it."""
        reached = lambda part: [v for v in self._versions(spark, part) if upto is None or v <= upto]
        base = reached("base")[-1:]
        later = [v for v in reached("increments") if not base or v > base[0]]
        return tuple(
            [store.version_path(f"{self.path}/{part}", v) for v in versions]
            for part, versions in (("base", base), ("increments", later))
        )

    def read(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        """One row per key, as of version ``upto`` or now; empty before the first run."""
        base, later = self._folders(spark, upto)
        if not base + later:
            return spark.createDataFrame([], self.schema)
        return self._latest(spark.read.schema(self.schema).parquet(*base, *later))

    def _latest(self, rows: DataFrame) -> DataFrame:
        payload = [c for c in self.schema.fieldNames() if c not in self.key]
        return latest_per_key(rows, self.key, self.order, payload).select(*self.schema.fieldNames())

    def stored_watermark(self, spark: SparkSession) -> str | None:
        """Watermark of the newest committed version (None before the first run).

        If a run stopped after committing its version but before recording the
        mark, the mark is computed from the table.
        """
        version = self.current_version(spark)
        if version is None:
            return None
        text = store.read_text_file(spark, f"{self.path}/{WATERMARK_DIR}/{version:06d}")
        if text and text.strip():
            return text.strip()
        return self._mark(self.read(spark))

    def _mark(self, rows: DataFrame) -> str | None:
        return rows.agg(F.max(self.watermark_column).cast("string")).first()[0]

    def replace(self, rows: DataFrame) -> None:
        """Commit ``rows`` as the whole table; the next run reads its source from the start."""
        spark = rows.sparkSession
        version = (self.current_version(spark) or 0) + 1
        store.write_version(rows, f"{self.path}/base", version)
        store.write_text_file(spark, f"{self.path}/{WATERMARK_DIR}/{version:06d}", START_OF_TIME)

    def upsert(self, increment: DataFrame) -> str | None:
        """Commit ``increment`` as the next version; return the new watermark."""
        spark = increment.sparkSession
        before = self.stored_watermark(spark)
        version = (self.current_version(spark) or 0) + 1
        first = version == 1
        written = store.write_version(self._latest(increment), f"{self.path}/{'base' if first else 'increments'}", version)
        marks = [m for m in (before, self._mark(written)) if m]
        base, later = self._folders(spark, None)
        if store.total_bytes(spark, later) > store.total_bytes(spark, base):
            store.write_version(self.read(spark), f"{self.path}/base", version)
        mark = max(marks, default=None)
        store.write_text_file(spark, f"{self.path}/{WATERMARK_DIR}/{version:06d}", mark or "")
        return mark


def increment_after(source: DataFrame, watermark_column: str, watermark: str | None,
                    until: str | None = None) -> DataFrame:
    """Source rows with the watermark column above ``watermark`` (and up to ``until``)."""
    df = source
    col = F.col(watermark_column)
    if watermark is not None:
        df = df.where(col > F.lit(watermark).cast(source.schema[watermark_column].dataType))
    if until is not None:
        df = df.where(col <= F.lit(until).cast(source.schema[watermark_column].dataType))
    return df
