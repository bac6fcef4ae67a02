"""Dashboard panels over the gold doctor dashboard and silver vitals.

Each panel is its own small Spark aggregation or top-k, so only its few
result rows ever leave the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.functions.columns import round_half_up
from carepulse.operators.sequence import sequence_within
from carepulse.plans.gold import DOCTOR_DASHBOARD_SQL
from carepulse.plans.silver import SILVER_VITALS_SQL

FLAGS = ["flag_high_risk", "flag_low_spo2", "flag_high_bp", "flag_no_readings"]
SPO2_WARNING = 94
DEFAULT_LEVELS = ("HIGH", "MEDIUM")
TOP_RISK_N = 20

FILTERED_COLUMNS = [
    "patient_id", "full_name", "age_years", "gender", "risk_level", "composite_risk_score",
    "latest_systolic_bp", "latest_diastolic_bp", "latest_spo2_pct", "latest_heart_rate",
    "latest_recorded_at", "latest_drug",
]


def dashboard_flags(dashboard: DataFrame) -> DataFrame:
    """Patients raising each alert flag and their share of all dashboard rows."""
    totals = dashboard.agg(
        F.count(F.lit(1)).alias("total"), *[F.count_if(F.col(f)).alias(f) for f in FLAGS]
    )
    rows = F.array(
        *[F.struct(F.lit(f).alias("flag"), F.col(f).alias("patients")) for f in FLAGS]
    )
    return totals.select("total", F.inline(rows)).select(
        "flag",
        "patients",
        F.coalesce(
            round_half_up(F.col("patients") * 100.0 / F.nullif(F.col("total"), F.lit(0)), 2), F.lit(0.0)
        ).alias("share_pct"),
    )


def dashboard_kpis(dashboard: DataFrame, readings_only: bool = False) -> DataFrame:
    """Headline numbers.

    By default the means include patients without readings with their filled
    0 values, as the dashboard shows them; ``readings_only`` averages over
    patients that have readings instead.
    """
    has = F.col("total_readings") > 0

    def mean(c: str):
        return F.avg(F.when(has, F.col(c))) if readings_only else F.avg(c)

    return dashboard.agg(
        F.count(F.lit(1)).alias("total_patients"),
        F.count_if(F.col("risk_level") == "HIGH").alias("high_risk_patients"),
        mean("avg_systolic_bp").alias("mean_systolic_bp"),
        mean("avg_spo2_pct").alias("mean_spo2_pct"),
    )


def risk_distribution(dashboard: DataFrame) -> DataFrame:
    return (
        dashboard.where(F.col("risk_level").isNotNull())
        .groupBy("risk_level")
        .agg(F.count(F.lit(1)).alias("patients"))
    )


def top_risk_patients(dashboard: DataFrame, n: int = TOP_RISK_N) -> DataFrame:
    """Highest composite scores (ties by patient_id); a top-k, not a full sort."""
    order = [F.col("composite_risk_score").desc(), F.col("patient_id").asc()]
    top = dashboard.select(
        "patient_id", "full_name", "composite_risk_score", "risk_level"
    ).orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "patient_id", "full_name", "composite_risk_score", "risk_level",
    )


def dashboard_filtered(dashboard: DataFrame, levels: Sequence[str] = DEFAULT_LEVELS) -> DataFrame:
    return dashboard.where(F.col("risk_level").isin(*levels)).select(*FILTERED_COLUMNS)


TIMESERIES_ORDER = [
    "recorded_at", "ingested_at", "vital_id", "systolic_bp", "diastolic_bp", "heart_rate",
    "spo2_pct", "temperature_c",
]


def vitals_timeseries(silver_vitals: DataFrame, patient_id: str | None = None) -> DataFrame:
    """Readings in time order with a per-patient position ``seq``."""
    df = silver_vitals
    if patient_id is not None:
        df = df.where(F.col("patient_id") == patient_id)
    df = df.select(
        "patient_id", "recorded_at", "ingested_at", "vital_id", "systolic_bp", "diastolic_bp",
        "heart_rate", "spo2_pct", "temperature_c",
    )
    order = [F.col(c).asc_nulls_last() for c in TIMESERIES_ORDER]
    month = F.date_trunc("month", "recorded_at")
    return sequence_within(df, ["patient_id"], order, month, "seq").select(
        "patient_id", "seq", "recorded_at", "systolic_bp", "diastolic_bp", "heart_rate",
        "spo2_pct", "temperature_c",
    )


def vitals_chart(silver_vitals: DataFrame, patient: str | DataFrame) -> DataFrame:
    """Chart series of one patient, given as an id or a one-column frame of ids."""
    df = silver_vitals.where(F.col("recorded_at").isNotNull())
    if isinstance(patient, str):
        df = df.where(F.col("patient_id") == patient)
    else:
        df = df.join(F.broadcast(patient.select("patient_id").limit(1)), "patient_id", "left_semi")
    return df.select(
        "recorded_at", "systolic_bp", "diastolic_bp", "heart_rate", "spo2_pct",
        F.coalesce(F.col("spo2_pct") < SPO2_WARNING, F.lit(False)).alias("below_warning"),
    )


def busiest_patient(silver_vitals: DataFrame) -> DataFrame:
    """One-row frame: the patient with the most readings (ties: smallest id)."""
    return (
        silver_vitals.where(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("patient_id").asc())
        .limit(1)
        .select("patient_id")
    )


# Independent DuckDB statements.

_D = f"WITH d AS ({DOCTOR_DASHBOARD_SQL})"

DASHBOARD_FLAGS_SQL = f"""{_D},
t AS (SELECT COUNT(*) AS total,
             COUNT(*) FILTER (WHERE flag_high_risk) AS flag_high_risk,
             COUNT(*) FILTER (WHERE flag_low_spo2) AS flag_low_spo2,
             COUNT(*) FILTER (WHERE flag_high_bp) AS flag_high_bp,
             COUNT(*) FILTER (WHERE flag_no_readings) AS flag_no_readings FROM d),
u AS (SELECT 'flag_high_risk' AS flag, flag_high_risk AS patients, total FROM t
      UNION ALL SELECT 'flag_low_spo2', flag_low_spo2, total FROM t
      UNION ALL SELECT 'flag_high_bp', flag_high_bp, total FROM t
      UNION ALL SELECT 'flag_no_readings', flag_no_readings, total FROM t)
SELECT flag, CAST(patients AS BIGINT) AS patients,
       CAST(ROUND(CAST(100.0 * patients / total AS DECIMAL(38, 12)), 2) AS DOUBLE) AS share_pct
FROM u
"""

DASHBOARD_KPIS_SQL = f"""{_D}
SELECT CAST(COUNT(*) AS BIGINT) AS total_patients,
       CAST(COUNT(*) FILTER (WHERE risk_level = 'HIGH') AS BIGINT) AS high_risk_patients,
       AVG(avg_systolic_bp) AS mean_systolic_bp,
       AVG(avg_spo2_pct) AS mean_spo2_pct
FROM d
"""

RISK_DISTRIBUTION_SQL = f"""{_D}
SELECT risk_level, CAST(COUNT(*) AS BIGINT) AS patients FROM d
WHERE risk_level IS NOT NULL GROUP BY risk_level
"""

TOP_RISK_PATIENTS_SQL = f"""{_D}
SELECT CAST(ROW_NUMBER() OVER (ORDER BY composite_risk_score DESC, patient_id ASC) AS INTEGER) AS rank,
       patient_id, full_name, composite_risk_score, risk_level
FROM d ORDER BY composite_risk_score DESC, patient_id ASC LIMIT 20
"""

DASHBOARD_FILTERED_SQL = f"""{_D}
SELECT {', '.join(FILTERED_COLUMNS)} FROM d WHERE risk_level IN ('HIGH', 'MEDIUM')
"""

VITALS_TIMESERIES_SQL = f"""
WITH sv AS ({SILVER_VITALS_SQL})
SELECT patient_id,
       ROW_NUMBER() OVER (PARTITION BY patient_id ORDER BY recorded_at ASC NULLS LAST,
           ingested_at ASC NULLS LAST, vital_id ASC NULLS LAST, systolic_bp ASC NULLS LAST,
           diastolic_bp ASC NULLS LAST, heart_rate ASC NULLS LAST, spo2_pct ASC NULLS LAST,
           temperature_c ASC NULLS LAST) AS seq,
       recorded_at, systolic_bp, diastolic_bp, heart_rate, spo2_pct, temperature_c
FROM sv
"""

VITALS_CHART_SQL = f"""
WITH sv AS ({SILVER_VITALS_SQL}),
busiest AS (SELECT patient_id FROM sv WHERE patient_id IS NOT NULL GROUP BY patient_id
            ORDER BY COUNT(*) DESC, patient_id ASC LIMIT 1)
SELECT recorded_at, systolic_bp, diastolic_bp, heart_rate, spo2_pct,
       COALESCE(spo2_pct < 94, false) AS below_warning
FROM sv WHERE recorded_at IS NOT NULL AND patient_id IN (SELECT patient_id FROM busiest)
"""
