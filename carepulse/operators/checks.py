"""Declarative data checks on built tables.

Each check is data: ``Check(check_type, model, column, ...)``. The runner
turns a list of checks over a dict of models into one result frame:

* row-level rules of one model (not null, accepted values, ranges, blood
  pressure bounds) become ``count_if`` terms of a single ``agg`` per model,
  so each model is scanned once however many rules it carries;
* ``unique`` counts per value with a partial (map-side) aggregation and keeps
  only values seen more than once;
* ``relationships`` first aggregates the child per key (so a key holding a
  third of the child rows is one row after the partial step) and only then
  looks the keys up among the distinct parent keys. The row-level rules of the
  child are counted in the same pass.

A check whose model or column is missing yields an ERROR row instead of
failing the run, so a quality gate can report it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepulse.plans.silver import VITAL_RANGES


@dataclass(frozen=True)
class Check:
    check_type: str  # not_null | unique | accepted_values | relationships | accepted_range | bp_bounds
    model: str
    column: str
    values: tuple = ()
    min_value: float | None = None
    max_value: float | None = None
    parent: str | None = None
    parent_column: str | None = None
    layer: str = field(default="bronze", compare=False)
    reported_column: str | None = None
    """Name of the column in reports, where it isn't the model's own."""

    @property
    def name(self) -> str:
        return f"{self.check_type}:{self.model}.{self.reported_column or self.column}"


BRONZE_GENDERS = ("MALE", "FEMALE", "UNSPECIFIED", "M", "F", "m", "f")
SILVER_GENDERS = ("M", "F", "UNSPECIFIED")
FREQUENCY_VOCABULARY = (
    "once_daily", "twice_daily", "three_times_daily", "four_times_daily", "as_needed", "unknown",
)

NOT_NULL_CHECKS = [
    Check("not_null", "patients", "patient_id"),
    Check("not_null", "patients", "national_id"),
    Check("not_null", "vitals", "vital_id"),
    Check("not_null", "vitals", "patient_id"),
    Check("not_null", "vitals", "recorded_at"),
    Check("not_null", "medications", "med_id"),
    Check("not_null", "medications", "patient_id"),
    Check("not_null", "medications", "drug_name"),
]
UNIQUE_CHECKS = [
    Check("unique", "patients", "patient_id"),
    Check("unique", "vitals", "vital_id"),
    Check("unique", "medications", "med_id"),
]
ACCEPTED_VALUES_CHECKS = [
    Check("accepted_values", "bronze_patients", "gender", values=BRONZE_GENDERS),
    Check("accepted_values", "silver_patients", "gender", values=SILVER_GENDERS, layer="silver"),
    Check(
        "accepted_values", "silver_medications", "frequency", values=FREQUENCY_VOCABULARY,
        layer="silver",
    ),
]
RELATIONSHIP_CHECKS = [
    Check("relationships", "vitals", "patient_id", parent="patients", parent_column="patient_id"),
    Check(
        "relationships", "medications", "patient_id", parent="patients", parent_column="patient_id"
    ),
]
RANGE_CHECKS = [
    *[
        Check("accepted_range", "silver_vitals", c, min_value=lo, max_value=hi, layer="silver")
        for c, (lo, hi) in VITAL_RANGES.items()
        if c != "temperature_c"
    ],
    Check("accepted_range", "silver_patients", "age_years", min_value=0, max_value=130,
          layer="silver"),
    Check("accepted_range", "silver_medications", "dosage_mg", min_value=0, layer="silver"),
    Check("accepted_range", "patient_summary", "avg_systolic_bp", min_value=60, max_value=250,
          layer="gold"),
    Check("accepted_range", "risk_scores", "composite_risk_score", min_value=0, max_value=200,
          layer="gold"),
]
BP_CHECK = Check("bp_bounds", "silver_vitals", "systolic_bp", layer="silver")

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("check_name", T.StringType()),
        T.StructField("check_type", T.StringType()),
        T.StructField("layer", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("records_checked", T.LongType()),
        T.StructField("records_failed", T.LongType()),
        T.StructField("error", T.StringType()),
    ]
)

SBP, DBP = VITAL_RANGES["systolic_bp"], VITAL_RANGES["diastolic_bp"]


# ---------------------------------------------------------------- row rules

def range_failure(c: Column, lo: float | None, hi: float | None) -> Column:
    """Non-null value outside the inclusive bounds (either bound optional)."""
    cond = F.lit(False)
    if lo is not None:
        cond = cond | (c < lo)
    if hi is not None:
        cond = cond | (c > hi)
    return c.isNotNull() & cond


def bp_out_of_range(s: Column, d: Column) -> Column:
    return range_failure(s, *SBP) | range_failure(d, *DBP)


def bp_failure(s: Column, d: Column) -> Column:
    return bp_out_of_range(s, d) | (s.isNotNull() & d.isNotNull() & (s <= d))


def row_failure(check: Check) -> Column:
    c = F.col(check.column)
    if check.check_type == "not_null":
        return c.isNull()
    if check.check_type == "accepted_values":
        return c.isNotNull() & ~c.isin(*check.values)
    if check.check_type == "accepted_range":
        return range_failure(c, check.min_value, check.max_value)
    if check.check_type == "bp_bounds":
        return bp_failure(F.col("systolic_bp"), F.col("diastolic_bp"))
    raise ValueError(check.check_type)


ROW_LEVEL = {"not_null", "accepted_values", "accepted_range", "bp_bounds"}


def _columns_of(check: Check) -> list[str]:
    if check.check_type == "bp_bounds":
        return ["systolic_bp", "diastolic_bp"]
    return [check.column]


# ---------------------------------------------------------------- detail outputs

def not_null_counts(models: dict[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """table_name, column_name, records_checked, records_failed per not-null check."""
    parts = []
    for model, group in _by_model(checks).items():
        df = models[model]
        agg = df.agg(
            F.count(F.lit(1)).alias("n"),
            *[F.count_if(F.col(c.column).isNull()).alias(f"f{i}") for i, c in enumerate(group)],
        )
        parts.append(
            agg.select(
                F.inline(
                    F.array(
                        *[
                            F.struct(
                                F.lit(model).alias("table_name"),
                                F.lit(c.column).alias("column_name"),
                                F.col("n").alias("records_checked"),
                                F.col(f"f{i}").alias("records_failed"),
                            )
                            for i, c in enumerate(group)
                        ]
                    )
                )
            )
        )
    return _union(parts)


def duplicate_values(models: dict[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """table_name, column_name, value, occurrences for values seen more than once."""
    parts = []
    for c in checks:
        df = models[c.model]
        parts.append(
            df.where(F.col(c.column).isNotNull())
            .groupBy(F.col(c.column).cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(
                F.lit(c.model).alias("table_name"),
                F.lit(c.column).alias("column_name"),
                "value",
                "occurrences",
            )
        )
    return _union(parts)


def unexpected_values(models: dict[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """model, column_name, value, rows for non-null values outside the vocabulary."""
    parts = []
    for c in checks:
        df = models[c.model]
        parts.append(
            df.where(row_failure(c))
            .groupBy(F.col(c.column).cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(c.model).alias("model"), F.lit(c.column).alias("column_name"),
                    "value", "rows")
        )
    return _union(parts)


def orphan_keys(models: dict[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """child_table, <key>, rows: non-null child keys with no equal parent key."""
    parts = []
    for c in checks:
        child = (
            models[c.model]
            .where(F.col(c.column).isNotNull())
            .groupBy(F.col(c.column).alias("key"))
            .agg(F.count(F.lit(1)).alias("rows"))
        )
        parent = models[c.parent].select(F.col(c.parent_column).alias("key")).distinct()
        parts.append(
            child.join(parent, "key", "left_anti").select(
                F.lit(c.model).alias("child_table"), F.col("key").alias(c.column), "rows"
            )
        )
    return _union(parts)


def range_counts(models: dict[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """model, column_name, records_checked (non-null), records_failed per range check."""
    parts = []
    for model, group in _by_model(checks).items():
        df = models[model]
        agg = df.agg(
            *[F.count(c.column).alias(f"n{i}") for i, c in enumerate(group)],
            *[F.count_if(row_failure(c)).alias(f"f{i}") for i, c in enumerate(group)],
        )
        parts.append(
            agg.select(
                F.inline(
                    F.array(
                        *[
                            F.struct(
                                F.lit(model).alias("model"),
                                F.lit(c.column).alias("column_name"),
                                F.col(f"n{i}").alias("records_checked"),
                                F.col(f"f{i}").alias("records_failed"),
                            )
                            for i, c in enumerate(group)
                        ]
                    )
                )
            )
        )
    return _union(parts)


def bp_violations(silver_vitals: DataFrame) -> DataFrame:
    """Readings out of bounds, or with systolic not above diastolic, with a reason."""
    s, d = F.col("systolic_bp"), F.col("diastolic_bp")
    return silver_vitals.where(bp_failure(s, d)).select(
        "vital_id", "patient_id", "recorded_at", "systolic_bp", "diastolic_bp",
        F.when(bp_out_of_range(s, d), "out_of_range")
        .otherwise("systolic_not_above_diastolic")
        .alias("reason"),
    )


# ---------------------------------------------------------------- suite

def run_checks(
    spark: SparkSession, models: dict[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """One result row per check (schema ``RESULT_SCHEMA``), all checks in one plan."""
    parts: list[DataFrame] = []
    errors: list[tuple] = []
    row_level: dict[str, list[Check]] = {}
    relationships: list[Check] = []
    for c in checks:
        missing = _missing(models, c)
        if missing:
            errors.append((c.name, c.check_type, c.layer, c.model, c.column, None, None, missing))
        elif c.check_type in ROW_LEVEL:
            row_level.setdefault(c.model, []).append(c)
        elif c.check_type == "unique":
            parts.append(_unique_result(models[c.model], c))
        elif c.check_type == "relationships":
            relationships.append(c)
        else:
            raise ValueError(f"unknown check type {c.check_type}")
    for c in relationships:
        parts.append(_relationship_results(models, c, row_level.pop(c.model, [])))
    for model, group in row_level.items():
        parts.append(_row_level_results(models[model], group))
    if errors:
        parts.append(spark.createDataFrame(errors, RESULT_SCHEMA))
    if not parts:
        return spark.createDataFrame([], RESULT_SCHEMA)
    return _union(parts).select(*[F.col(f.name).cast(f.dataType) for f in RESULT_SCHEMA])


def _row_level_results(df: DataFrame, group: list[Check]) -> DataFrame:
    return _results_from(df.agg(F.count(F.lit(1)).alias("n"), *_failure_counts(group)), group)


def _failure_counts(group: list[Check]) -> list[Column]:
    return [F.count_if(row_failure(c)).alias(f"f{i}") for i, c in enumerate(group)]


def _results_from(totals: DataFrame, group: list[Check]) -> DataFrame:
    """Result rows of ``group`` from one row with ``n`` checked and ``f0``, ``f1``, ... failed records."""
    return totals.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        *_meta(c),
                        F.col("n").alias("records_checked"),
                        F.col(f"f{i}").alias("records_failed"),
                        F.lit(None).cast("string").alias("error"),
                    )
                    for i, c in enumerate(group)
                ]
            )
        )
    )


def _unique_result(df: DataFrame, c: Check) -> DataFrame:
    counts = df.groupBy(F.col(c.column).alias("value")).agg(F.count(F.lit(1)).alias("k"))
    return counts.agg(
        F.coalesce(F.sum("k"), F.lit(0)).alias("records_checked"),
        F.coalesce(
            F.sum(F.when(F.col("value").isNotNull() & (F.col("k") > 1), F.col("k"))), F.lit(0)
        ).alias("records_failed"),
    ).select(*_meta(c), "records_checked", "records_failed", F.lit(None).cast("string").alias("error"))


def _relationship_results(models: dict[str, DataFrame], c: Check, row_rules: list[Check]) -> DataFrame:
    """Results of a relationship and of ``row_rules`` on the same model, from one pass over it."""
    child = models[c.model].groupBy(F.col(c.column).alias("key")).agg(
        F.count(F.lit(1)).alias("k"), *_failure_counts(row_rules)
    )
    parent = (
        models[c.parent].select(F.col(c.parent_column).alias("key")).distinct()
        .withColumn("known", F.lit(True))
    )
    unknown = F.col("key").isNotNull() & F.col("known").isNull()
    failed = [*[F.col(f"f{i}") for i in range(len(row_rules))], F.when(unknown, F.col("k"))]
    totals = child.join(parent, "key", "left").agg(
        F.coalesce(F.sum("k"), F.lit(0)).alias("n"),
        *[F.coalesce(F.sum(f), F.lit(0)).alias(f"f{i}") for i, f in enumerate(failed)],
    )
    return _results_from(totals, [*row_rules, c])


def _meta(c: Check) -> list[Column]:
    return [
        F.lit(c.name).alias("check_name"),
        F.lit(c.check_type).alias("check_type"),
        F.lit(c.layer).alias("layer"),
        F.lit(c.model).alias("model"),
        F.lit(c.column).alias("column_name"),
    ]


def _missing(models: dict[str, DataFrame], c: Check) -> str | None:
    if c.model not in models:
        return f"model {c.model} is missing"
    cols = set(models[c.model].columns)
    for name in _columns_of(c):
        if name not in cols:
            return f"column {c.model}.{name} is missing"
    if c.check_type == "relationships":
        if c.parent not in models:
            return f"model {c.parent} is missing"
        if c.parent_column not in models[c.parent].columns:
            return f"column {c.parent}.{c.parent_column} is missing"
    return None


def _by_model(checks: Sequence[Check]) -> dict[str, list[Check]]:
    out: dict[str, list[Check]] = {}
    for c in checks:
        out.setdefault(c.model, []).append(c)
    return out


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
