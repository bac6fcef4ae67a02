"""Reports over model predictions, anomaly flags and training runs.

Reports restrict to registered patients (those of the gold summary). The
summary is one row per silver patient and copies name, age and gender from
silver patients, so the reports join the much smaller silver patients
projection instead of planning the whole gold layer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.functions.columns import round_half_up
from carepulse.plans.silver import SILVER_PATIENTS_SQL

LEVELS = ["HIGH", "MEDIUM", "LOW"]
TOP_PREDICTIONS_N = 20
ANOMALY_REPORT_N = 200
MODEL_RUNS_N = 10

REPORT_COLUMNS = [
    "patient_id", "predicted_risk", "pct_high", "pct_medium", "pct_low", "scored_at",
    "full_name", "age_years", "gender",
]


def _pct(c: str, digits: int) -> F.Column:
    return round_half_up(F.col(c) * 100.0, digits)


def predictions_of_registered(predictions: DataFrame, patients: DataFrame) -> DataFrame:
    """Predictions with percentages, for patients present in ``patients``."""
    people = patients.select("patient_id", "full_name", "age_years", "gender")
    return predictions.join(people, "patient_id", "inner").select(
        "patient_id", "predicted_risk",
        _pct("confidence_high", 1).alias("pct_high"),
        _pct("confidence_medium", 1).alias("pct_medium"),
        _pct("confidence_low", 1).alias("pct_low"),
        "scored_at", "full_name", "age_years", "gender", "confidence_high",
    )


def risk_predictions_report(predictions: DataFrame, patients: DataFrame) -> DataFrame:
    return predictions_of_registered(predictions, patients).select(*REPORT_COLUMNS)


def top_predictions(predictions: DataFrame, patients: DataFrame, n: int = TOP_PREDICTIONS_N) -> DataFrame:
    order = [
        F.col("confidence_high").desc_nulls_last(), F.col("patient_id").asc(),
        F.col("scored_at").desc(),
    ]
    top = predictions_of_registered(predictions, patients).orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "patient_id", "predicted_risk", "pct_high", "scored_at", "full_name",
    )


def prediction_counts(predictions: DataFrame, patients: DataFrame) -> DataFrame:
    """Rows per predicted level; all three levels always present."""
    registered = predictions.join(patients.select("patient_id"), "patient_id", "left_semi")
    counts = registered.agg(
        *[F.count_if(F.col("predicted_risk") == lvl).alias(lvl) for lvl in LEVELS]
    )
    return counts.select(
        F.inline(
            F.array(
                *[F.struct(F.lit(lvl).alias("predicted_risk"), F.col(lvl).alias("predictions"))
                  for lvl in LEVELS]
            )
        )
    )


def anomaly_report(
    flags: DataFrame, patients: DataFrame, severity: str = "ALL", n: int = ANOMALY_REPORT_N
) -> DataFrame:
    """Most urgent flags of registered patients: CRITICAL first, then newest."""
    df = flags
    if severity != "ALL":
        df = df.where(F.col("severity") == severity)
    # Flags concentrate on a few patients, whose rows Spark splits in the join.
    df = df.join(patients.select("patient_id", "full_name"), "patient_id", "inner")
    order = [
        F.when(F.col("severity") == "CRITICAL", 0).otherwise(1).asc(),
        F.col("detected_at").desc(),
        F.col("patient_id").asc(), F.col("metric_name").asc(), F.col("metric_value").asc(),
        F.col("anomaly_type").asc(), F.col("expected_range").asc(), F.col("severity").asc(),
    ]
    top = df.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "patient_id", "full_name", "anomaly_type", "metric_name", "metric_value",
        "expected_range", "severity", "detected_at",
    )


def anomaly_counts(flags: DataFrame, patients: DataFrame) -> DataFrame:
    registered = flags.join(patients.select("patient_id"), "patient_id", "left_semi")
    return registered.agg(
        F.count_if(F.col("severity") == "CRITICAL").alias("critical"),
        F.count_if(F.col("severity") == "WARNING").alias("warning"),
    )


def model_metrics_report(runs: DataFrame, n: int = MODEL_RUNS_N) -> DataFrame:
    return (
        runs.orderBy(F.col("trained_at").desc(), F.col("run_id").desc())
        .limit(n)
        .select(
            "run_id", "model_name",
            _pct("accuracy", 2).alias("accuracy_pct"),
            _pct("f1_score", 2).alias("f1_pct"),
            "training_rows", "trained_at",
        )
    )


# Independent DuckDB statements.

def _pct_sql(c: str, digits: int) -> str:
    return f"CAST(ROUND(CAST({c} * 100.0 AS DECIMAL(38, 12)), {digits}) AS DOUBLE)"


_SP = f"sp AS ({SILVER_PATIENTS_SQL})"

_REPORT_BODY = f"""
SELECT p.patient_id, p.predicted_risk, {_pct_sql('p.confidence_high', 1)} AS pct_high,
       {_pct_sql('p.confidence_medium', 1)} AS pct_medium, {_pct_sql('p.confidence_low', 1)} AS pct_low,
       p.scored_at, sp.full_name, sp.age_years, sp.gender, p.confidence_high
FROM risk_predictions p JOIN sp ON p.patient_id = sp.patient_id
"""

RISK_PREDICTIONS_REPORT_SQL = f"""WITH {_SP}, r AS ({_REPORT_BODY})
SELECT {', '.join(REPORT_COLUMNS)} FROM r
"""

TOP_PREDICTIONS_SQL = f"""WITH {_SP}, r AS ({_REPORT_BODY})
SELECT CAST(ROW_NUMBER() OVER (ORDER BY confidence_high DESC NULLS LAST, patient_id ASC, scored_at DESC) AS INTEGER) AS rank,
       patient_id, predicted_risk, pct_high, scored_at, full_name
FROM r ORDER BY confidence_high DESC NULLS LAST, patient_id ASC, scored_at DESC LIMIT 20
"""

PREDICTION_COUNTS_SQL = f"""WITH {_SP}, r AS ({_REPORT_BODY}),
lv AS (SELECT * FROM (VALUES ('HIGH'), ('MEDIUM'), ('LOW')) t(predicted_risk))
SELECT lv.predicted_risk, CAST(COUNT(r.patient_id) AS BIGINT) AS predictions
FROM lv LEFT JOIN r ON r.predicted_risk = lv.predicted_risk GROUP BY lv.predicted_risk
"""

ANOMALY_REPORT_SQL = f"""WITH {_SP}
SELECT CAST(ROW_NUMBER() OVER (ORDER BY CASE WHEN a.severity = 'CRITICAL' THEN 0 ELSE 1 END,
           a.detected_at DESC, a.patient_id, a.metric_name, a.metric_value, a.anomaly_type,
           a.expected_range, a.severity) AS INTEGER) AS rank,
       a.patient_id, sp.full_name, a.anomaly_type, a.metric_name, a.metric_value,
       a.expected_range, a.severity, a.detected_at
FROM anomaly_flags a JOIN sp ON a.patient_id = sp.patient_id
ORDER BY CASE WHEN a.severity = 'CRITICAL' THEN 0 ELSE 1 END, a.detected_at DESC,
         a.patient_id, a.metric_name, a.metric_value, a.anomaly_type, a.expected_range, a.severity
LIMIT 200
"""

ANOMALY_COUNTS_SQL = f"""WITH {_SP}
SELECT CAST(COUNT(*) FILTER (WHERE severity = 'CRITICAL') AS BIGINT) AS critical,
       CAST(COUNT(*) FILTER (WHERE severity = 'WARNING') AS BIGINT) AS warning
FROM anomaly_flags WHERE patient_id IN (SELECT patient_id FROM sp)
"""

MODEL_METRICS_REPORT_SQL = f"""
SELECT run_id, model_name, {_pct_sql('accuracy', 2)} AS accuracy_pct, {_pct_sql('f1_score', 2)} AS f1_pct,
       training_rows, trained_at
FROM model_runs ORDER BY trained_at DESC, run_id DESC LIMIT 10
"""
