"""How patients changed over time: master data versions, risk by month, alert episodes.

A patient may hold a large share of all readings, so nothing here sorts such a
patient's whole history in one task: readings are reduced per month or quarter
first, and these are put together from the small rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepulse.functions.columns import round_half_up
from carepulse.operators.latest import latest_per_key
from carepulse.operators.materialize import materialize
from carepulse.operators.sequence import sequence_within
from carepulse.plans.anomalies import METRIC_BOUNDS, reading_severity
from carepulse.plans.gold import with_risk
from carepulse.plans.silver import silver_patients

MASTER_COLUMNS = ["full_name", "date_of_birth", "gender", "blood_type", "contact_email"]
NEVER_ZERO = ("systolic_bp", "diastolic_bp", "heart_rate")
CORRECTION_ORDER = [
    "ingested_at", "recorded_at", "patient_id", "systolic_bp", "diastolic_bp", "heart_rate",
    "temperature_c", "spo2_pct",
]


def patient_history(bronze_patients: DataFrame) -> DataFrame:
    """Versions of each patient's master data, with their time of validity and what changed.

    A load that brings the same data again, or none for a patient, starts no version.
    """
    loads = silver_patients(bronze_patients, per_load=True)
    in_order = Window.partitionBy("patient_id").orderBy("loaded_at")
    changed = F.array_compact(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.lag(c).over(in_order)), F.lit(c)) for c in MASTER_COLUMNS])
    )
    first = F.row_number().over(in_order) == 1
    versions = (
        loads.withColumns({
            "first": first,
            "changed_columns": F.when(first, F.array().cast("array<string>")).otherwise(changed),
        })
        .where(F.col("first") | (F.size("changed_columns") > 0))
    )
    return versions.select(
        "patient_id",
        F.row_number().over(in_order).cast("bigint").alias("version"),
        F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(in_order).alias("valid_to"),
        *MASTER_COLUMNS,
        "changed_columns",
    )


def month_starts(first: dt.date, last: dt.date) -> list[dt.date]:
    """First days of the months from ``first`` to ``last``, both included."""
    months = range(first.year * 12 + first.month - 1, last.year * 12 + last.month)
    return [dt.date(m // 12, m % 12 + 1, 1) for m in months]


def _at_later_points(df: DataFrame, points: Sequence[dt.date]) -> DataFrame:
    """Each row once for every point after its ``month``, as ``as_of``."""
    every = F.array(*[F.lit(p) for p in points])
    return df.withColumn("as_of", F.explode(F.filter(every, lambda p: p > F.col("month"))))


def risk_history(
    silver_patients: DataFrame, silver_vitals: DataFrame, silver_medications: DataFrame,
    points: Sequence[dt.date],
) -> DataFrame:
    """Risk of each patient at each of ``points`` (first days of months), from what came before it.

    ``previous_level`` is the level at the point before, so the first of
    ``points`` has none.
    """
    return risk_summaries(silver_patients, silver_vitals, silver_medications, points).select(
        "as_of", "patient_id", "risk_level", "previous_level", "composite_risk_score",
        "total_readings", "active_medications",
    )


def risk_summaries(
    silver_patients: DataFrame, silver_vitals: DataFrame, silver_medications: DataFrame,
    points: Sequence[dt.date],
) -> DataFrame:
    """What the risk at each point follows from: averages, counts and age, with the levels.

    Readings are summed by patient and month once; only these sums are repeated
    for the later points.
    """
    month = lambda time: F.trunc(time, "month").alias("month")
    averaged = {"avg_systolic_bp": ("systolic_bp", 1), "avg_diastolic_bp": ("diastolic_bp", 1),
                "avg_spo2_pct": ("spo2_pct", 2)}
    monthly = silver_vitals.groupBy("patient_id", month("recorded_at")).agg(
        F.count(F.lit(1)).alias("readings"),
        *[F.sum(F.col(c).cast("double")).alias(f"{c}_sum") for c, _ in averaged.values()],
        *[F.count(c).alias(f"{c}_count") for c, _ in averaged.values()],
    )
    readings = _at_later_points(monthly, points).groupBy("as_of", "patient_id").agg(
        F.sum("readings").alias("total_readings"),
        *[round_half_up(F.try_divide(F.sum(f"{c}_sum"), F.sum(f"{c}_count")), digits).alias(name)
          for name, (c, digits) in averaged.items()],
    )
    first_given = silver_medications.groupBy("patient_id", "drug_name").agg(
        F.trunc(F.min("prescribed_at"), "month").alias("month")
    )
    drugs = _at_later_points(first_given, points).groupBy("as_of", "patient_id").agg(
        F.count("drug_name").alias("active_medications")
    )
    people = _at_later_points(
        silver_patients.select("patient_id", "date_of_birth", month("created_at")), points
    )
    summary = (
        people.join(readings, ["as_of", "patient_id"], "left").join(drugs, ["as_of", "patient_id"], "left")
        .withColumn("active_medications", F.coalesce("active_medications", F.lit(0).cast("bigint")))
        .withColumn("age_years", F.datediff("as_of", "date_of_birth") / F.lit(365.0))
    )
    before = F.lag("risk_level").over(Window.partitionBy("patient_id").orderBy("as_of"))
    return with_risk(summary).withColumn("previous_level", before)


NORMAL, WARNING, CRITICAL = 0, 1, 2
BUSY_PATIENTS = 1000


def _graded_readings(vitals: DataFrame) -> DataFrame:
    """One row per reading's latest correction, with a grade for each metric (null: no reading)."""
    current = latest_per_key(
        vitals, ["vital_id"], CORRECTION_ORDER, ["patient_id", "recorded_at", *METRIC_BOUNDS]
    ).where(F.col("patient_id").isNotNull() & F.col("recorded_at").isNotNull())

    def grade(metric: str) -> Column:
        value, severity = F.col(metric).cast("double"), reading_severity(metric)
        real = value.isNotNull() & ~F.isnan(value)
        if metric in NEVER_ZERO:
            real &= value != 0
        grades = F.when(severity == "CRITICAL", CRITICAL).when(severity == "WARNING", WARNING).otherwise(NORMAL)
        return F.when(real, grades).cast("tinyint").alias(metric)

    return current.select("patient_id", "vital_id", "recorded_at", *map(grade, METRIC_BOUNDS))


def _busy_patients(vitals: DataFrame) -> DataFrame:
    """The patients with the most readings: all who hold more than about a thousandth of them.

    At most ``BUSY_PATIENTS`` rows at any size. Who is listed only decides how the work is cut.
    """
    top = F.expr(f"approx_top_k(patient_id, {BUSY_PATIENTS}, {10 * BUSY_PATIENTS})")
    return vitals.select(top.alias("top")).select(F.inline("top")).select(
        F.col("item").alias("patient_id"), F.lit(True).alias("busy")
    )


def _runs(graded: DataFrame, busy: DataFrame) -> DataFrame:
    """Runs of abnormal readings, with the normal reading that ends them.

    The histories of ``busy`` patients are cut by ``quarter``, which is null for all
    others: their runs are whole. ``run`` is the number of normal readings before it
    in the quarter or history. The row of a quarter's last reading also tells how many
    ``normal_readings`` the quarter has.
    """
    in_order = Window.partitionBy("patient_id", "quarter").orderBy("recorded_at", "vital_id")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    metrics = F.array(*[
        F.struct(
            F.lit(m).alias("metric_name"), F.col(m).alias("grade"),
            F.coalesce(F.count_if(F.col(m) == NORMAL).over(earlier), F.lit(0)).alias("run"),
            F.last(m, ignorenulls=True).over(earlier).alias("grade_before"),
        )
        for m in METRIC_BOUNDS
    ])
    cut = F.col("quarter").isNotNull()
    rows = (
        graded.join(F.broadcast(busy), "patient_id", "left")
        .withColumn("quarter", F.when(F.col("busy"), F.trunc("recorded_at", "quarter")))
        .select("patient_id", "quarter", "recorded_at", F.lead(F.lit(False), 1, True).over(in_order).alias("is_last"), metrics.alias("metrics"))
        .select("patient_id", "quarter", "recorded_at", (F.col("is_last") & cut).alias("is_last"), F.inline("metrics"))
    )
    normal, abnormal = F.col("grade") == NORMAL, F.col("grade") > NORMAL
    # a normal reading after a normal one ends no run; the first of a quarter may end an earlier quarter's
    ends_run = normal & F.coalesce(F.col("grade_before") > NORMAL, cut)
    return rows.where(abnormal | ends_run | F.col("is_last")).groupBy("patient_id", "metric_name", "quarter", "run").agg(
        F.min(F.when(abnormal, F.col("recorded_at"))).alias("started_at"),
        F.max(F.when(abnormal, F.col("recorded_at"))).alias("ended_at"),
        F.max(F.when(normal, F.col("recorded_at"))).alias("recovered_at"),
        F.count_if(abnormal).alias("readings"),
        F.max("grade").alias("grade"),
        F.max(F.when(F.col("is_last"), F.col("run") + F.when(normal, 1).otherwise(0))).alias("normal_readings"),
    )


def _joined_quarters(runs: DataFrame) -> DataFrame:
    """Episodes from the runs of single quarters.

    All readings between two normal ones share the number of normal readings
    before them: those of the quarter, raised by those of earlier quarters.
    """
    key = ["patient_id", "metric_name"]
    before = Window.partitionBy(*key).orderBy("quarter").rowsBetween(Window.unboundedPreceding, -1)
    quarters = runs.where("normal_readings is not null").select(
        *key, "quarter", F.coalesce(F.sum("normal_readings").over(before), F.lit(0)).alias("before")
    )
    return (
        runs.drop("normal_readings").where("readings > 0 or recovered_at is not null").join(quarters, [*key, "quarter"])
        .groupBy(*key, (F.col("run") + F.col("before")).alias("run"))
        .agg(
            F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
            F.max("recovered_at").alias("recovered_at"), F.sum("readings").alias("readings"),
            F.max("grade").alias("grade"),
        )
        .where("readings > 0")
    )


def alert_episodes(vitals: DataFrame) -> DataFrame:
    """Unbroken runs of abnormal readings per patient and metric, from raw readings.

    Most patients' runs are found in one sorted history each. Only the few patients
    with very many readings have theirs cut by quarters and joined again, so that no
    task sorts a large share of all readings. All metrics of a reading stay in one
    row until its runs are found.
    """
    key = ["patient_id", "metric_name"]
    runs = materialize(_runs(_graded_readings(vitals), _busy_patients(vitals)))
    # numbering reads the episodes twice
    joined = materialize(_joined_quarters(runs.where("quarter is not null"))).withColumn("month", F.trunc("started_at", "month"))
    whole = runs.where("quarter is null").withColumn("month", F.lit(None).cast("date"))
    episodes = whole.select(*joined.columns).unionByName(joined)
    numbered = sequence_within(episodes, key, [F.col("run").asc()], F.col("month"), "episode", start=1)
    return numbered.select(
        *key, F.col("episode").cast("bigint").alias("episode"), "started_at", "ended_at", "recovered_at",
        "readings", F.when(F.col("grade") == CRITICAL, "CRITICAL").otherwise("WARNING").alias("severity"),
    )


# Independent DuckDB statement: one window over each patient's whole history.
ALERT_EPISODES_SQL = """
WITH bounds(metric_name, lo, hi, above, below) AS (VALUES
    ('systolic_bp', 60, 250, 140, NULL), ('diastolic_bp', 40, 150, 90, NULL), ('spo2_pct', 70, 100, NULL, 94),
    ('heart_rate', 30, 220, NULL, NULL), ('temperature_c', 34, 43, NULL, NULL)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY vital_id ORDER BY ingested_at DESC, recorded_at DESC NULLS LAST,
      patient_id DESC NULLS LAST, systolic_bp DESC NULLS LAST, diastolic_bp DESC NULLS LAST,
      heart_rate DESC NULLS LAST, temperature_c DESC NULLS LAST, spo2_pct DESC NULLS LAST) AS place
  FROM vitals),
readings AS (
  SELECT patient_id, vital_id, recorded_at, b.*,
         CASE metric_name WHEN 'systolic_bp' THEN nullif(systolic_bp, 0) WHEN 'diastolic_bp' THEN nullif(diastolic_bp, 0)
              WHEN 'heart_rate' THEN nullif(heart_rate, 0) WHEN 'spo2_pct' THEN spo2_pct ELSE temperature_c END AS v
  FROM ranked, bounds b WHERE place = 1 AND patient_id IS NOT NULL AND recorded_at IS NOT NULL),
graded AS (
  SELECT *, CASE WHEN v < lo OR v > hi THEN 'CRITICAL' WHEN v > above OR v < below THEN 'WARNING' END AS severity
  FROM readings WHERE v IS NOT NULL AND NOT isnan(v)),
runs AS (
  SELECT *,
    count(*) FILTER (severity IS NULL) OVER (PARTITION BY patient_id, metric_name ORDER BY recorded_at, vital_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run,
    min(recorded_at) FILTER (severity IS NULL) OVER (PARTITION BY patient_id, metric_name ORDER BY recorded_at, vital_id
      ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS next_normal
  FROM graded)
SELECT patient_id, metric_name, row_number() OVER (PARTITION BY patient_id, metric_name ORDER BY run) AS episode,
       min(recorded_at) AS started_at, max(recorded_at) AS ended_at, min(next_normal) AS recovered_at,
       count(*) AS readings, min(severity) AS severity
FROM runs WHERE severity IS NOT NULL GROUP BY patient_id, metric_name, run
"""
