"""Anomaly detection on bronze vitals readings.

Each reading is unpivoted into one candidate per bounded metric and kept
when it is outside the hard physiological range (CRITICAL) or inside it but
past the dashboard's warning limit (WARNING). The bounds are literals inside
the projection, so detection is a narrow map over the readings: no join,
no shuffle, and it works unchanged on a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.plans.bronze import BRONZE_VITALS_SQL

# metric: (hard low, hard high, warn when above, warn when below)
METRIC_BOUNDS = {
    "systolic_bp": (60, 250, 140, None),
    "diastolic_bp": (40, 150, 90, None),
    "spo2_pct": (70, 100, None, 94),
    "heart_rate": (30, 220, None, None),
    "temperature_c": (34, 43, None, None),
}

FLAG_COLUMNS = [
    "vital_id", "patient_id", "metric_name", "metric_value", "expected_range", "severity",
    "anomaly_type", "detected_at",
]


def reading_severity(metric: str) -> Column:
    """CRITICAL, WARNING, or null for a normal value of a bounded metric."""
    lo, hi, warn_above, warn_below = METRIC_BOUNDS[metric]
    value = F.col(metric)
    severity = F.when((value < lo) | (value > hi), "CRITICAL")
    if warn_above is not None:
        severity = severity.when(value > warn_above, "WARNING")
    if warn_below is not None:
        severity = severity.when(value < warn_below, "WARNING")
    return severity


def detect_anomalies(bronze_vitals: DataFrame) -> DataFrame:
    """One flag row per (reading, metric) outside its range or past its warning limit."""
    candidates = F.array(
        *[
            F.struct(
                F.lit(metric).alias("metric_name"),
                F.col(metric).cast("double").alias("metric_value"),
                F.lit(lo).cast("double").alias("lo"),
                F.lit(hi).cast("double").alias("hi"),
                F.lit(warn_above).cast("double").alias("warn_above"),
                F.lit(warn_below).cast("double").alias("warn_below"),
            )
            for metric, (lo, hi, warn_above, warn_below) in METRIC_BOUNDS.items()
        ]
    )
    per_metric = bronze_vitals.select(
        "vital_id", "patient_id", F.col("recorded_at").alias("detected_at"),
        F.inline(candidates),
    ).where(F.col("metric_value").isNotNull())
    v = F.col("metric_value")
    outside = (v < F.col("lo")) | (v > F.col("hi"))
    past_warning = F.coalesce(v > F.col("warn_above"), F.lit(False)) | F.coalesce(
        v < F.col("warn_below"), F.lit(False)
    )
    severity = F.when(outside, "CRITICAL").when(past_warning, "WARNING")
    return (
        per_metric.withColumn("severity", severity)
        .where(F.col("severity").isNotNull())
        .select(
            "vital_id", "patient_id", "metric_name", "metric_value",
            F.format_string("%d-%d", F.col("lo").cast("int"), F.col("hi").cast("int")).alias(
                "expected_range"
            ),
            "severity",
            F.when(outside, "out_of_range").otherwise("warning_limit").alias("anomaly_type"),
            "detected_at",
        )
    )


def _metric_sql(metric: str, lo, hi, warn_above, warn_below) -> str:
    warn = []
    if warn_above is not None:
        warn.append(f"{metric} > {warn_above}")
    if warn_below is not None:
        warn.append(f"{metric} < {warn_below}")
    warn_cond = " OR ".join(warn) if warn else "false"
    return (
        f"SELECT vital_id, patient_id, '{metric}' AS metric_name, CAST({metric} AS DOUBLE) AS metric_value, "
        f"'{lo}-{hi}' AS expected_range, "
        f"CASE WHEN {metric} < {lo} OR {metric} > {hi} THEN 'CRITICAL' ELSE 'WARNING' END AS severity, "
        f"CASE WHEN {metric} < {lo} OR {metric} > {hi} THEN 'out_of_range' ELSE 'warning_limit' END AS anomaly_type, "
        f"recorded_at AS detected_at FROM bv WHERE {metric} IS NOT NULL AND "
        f"({metric} < {lo} OR {metric} > {hi} OR {warn_cond})"
    )


DETECT_ANOMALIES_SQL = f"WITH bv AS ({BRONZE_VITALS_SQL})\n" + "\nUNION ALL\n".join(
    _metric_sql(m, *b) for m, b in METRIC_BOUNDS.items()
)
