"""Intake and arrival monitors: source counters, late arrivals, approximate profiles.

Approximate operators (HyperLogLog++ distinct counts, Greenwald-Khanna
quantiles) merge partial sketches, so their memory per group is fixed no
matter how many readings a source or a metric holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.plans.bronze import BRONZE_VITALS_SQL
from carepulse.plans.silver import SILVER_VITALS_SQL

# HyperLogLog++ relative standard deviation: 0.5% keeps the estimate within
# 5% of the exact count by a wide margin and near-exact for small counts.
# Sketches of 2^14 registers count exactly while few ids have been seen, and within 1% after that.
SKETCH_SIZE = 14
# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
QUANTILES = [0.5, 0.9, 0.99]
QUANTILE_METRICS = ["systolic_bp", "diastolic_bp", "heart_rate", "temperature_c", "spo2_pct"]
LATE_AFTER_HOURS = 24

STATS_COLUMNS = [
    "source_name", "file_format", "total_rows_loaded", "total_rows_rejected",
    "last_file_loaded", "last_ingested_at", "is_active",
]


def ingestion_stats(config: DataFrame) -> DataFrame:
    """Config rows, newest ingestion first (nulls last); ``recency`` is the position.

    The control table has one row per source (a handful), so one ordered
    window over it is cheap.
    """
    order = [
        F.col("last_ingested_at").desc_nulls_last(), F.col("source_name").asc(),
        F.col("is_active").desc(),
    ]
    return config.select(
        F.row_number().over(Window.orderBy(*order)).alias("recency"), *STATS_COLUMNS
    )


def ingestion_kpis(config: DataFrame) -> DataFrame:
    totals = config.agg(
        F.count_if(F.col("is_active")).alias("active_sources"),
        F.coalesce(F.sum("total_rows_loaded"), F.lit(0)).cast("bigint").alias("total_loaded"),
        F.coalesce(F.sum("total_rows_rejected"), F.lit(0)).cast("bigint").alias("total_rejected"),
    )
    denom = F.col("total_loaded") + F.col("total_rejected")
    return totals.withColumn(
        "rejection_rate_pct",
        F.when(denom > 0, F.col("total_rejected") * 100.0 / denom).otherwise(F.lit(0.0)),
    )


def delay_hours(recorded: str = "recorded_at", ingested: str = "ingested_at") -> F.Column:
    return F.timestamp_diff("MICROSECOND", F.col(recorded), F.col(ingested)) / F.lit(3.6e9)


def late_vitals_report(vitals: DataFrame, late_after_hours: float = LATE_AFTER_HOURS) -> DataFrame:
    """Per source as sent: rows, rows ingested more than a day after recording, max delay."""
    delay = F.when(F.col("recorded_at").isNotNull(), delay_hours())
    return vitals.groupBy("source_system").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(delay > late_after_hours).alias("late_rows"),
        F.max(delay).alias("max_delay_hours"),
    )


def approx_distinct_patients_by_source(bronze_vitals: DataFrame) -> DataFrame:
    return bronze_vitals.groupBy("source_system").agg(
        F.coalesce(
            F.hll_sketch_estimate(F.hll_sketch_agg("patient_id", SKETCH_SIZE)), F.lit(0)
        ).alias("patients_approx"),
        F.count(F.lit(1)).alias("readings"),
    )


def approx_vital_quantiles(silver_vitals: DataFrame) -> DataFrame:
    """p50 / p90 / p99 of every reading, one aggregate pass for all metrics."""
    probs = F.array(*[F.lit(q) for q in QUANTILES])
    stats = silver_vitals.agg(
        *[F.count(m).alias(f"n_{m}") for m in QUANTILE_METRICS],
        *[
            F.percentile_approx(F.col(m).cast("double"), probs, QUANTILE_ACCURACY).alias(f"q_{m}")
            for m in QUANTILE_METRICS
        ],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(m).alias("metric_name"),
                F.col(f"n_{m}").alias("readings"),
                F.col(f"q_{m}")[0].alias("p50"),
                F.col(f"q_{m}")[1].alias("p90"),
                F.col(f"q_{m}")[2].alias("p99"),
            )
            for m in QUANTILE_METRICS
        ]
    )
    return stats.select(F.inline(rows))


# Independent DuckDB statements (exact counts stand in for the estimates).

INGESTION_STATS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY last_ingested_at DESC NULLS LAST, source_name ASC,
           is_active DESC) AS INTEGER) AS recency,
       source_name, file_format, total_rows_loaded, total_rows_rejected, last_file_loaded,
       last_ingested_at, is_active
FROM source_config
"""

INGESTION_KPIS_SQL = """
SELECT CAST(COUNT(*) FILTER (WHERE is_active) AS BIGINT) AS active_sources,
       CAST(COALESCE(SUM(total_rows_loaded), 0) AS BIGINT) AS total_loaded,
       CAST(COALESCE(SUM(total_rows_rejected), 0) AS BIGINT) AS total_rejected,
       CASE WHEN COALESCE(SUM(total_rows_loaded), 0) + COALESCE(SUM(total_rows_rejected), 0) > 0
            THEN 100.0 * COALESCE(SUM(total_rows_rejected), 0)
                 / (COALESCE(SUM(total_rows_loaded), 0) + COALESCE(SUM(total_rows_rejected), 0))
            ELSE 0.0 END AS rejection_rate_pct
FROM source_config
"""

LATE_VITALS_REPORT_SQL = """
SELECT source_system, CAST(COUNT(*) AS BIGINT) AS total_rows,
       CAST(COUNT(*) FILTER (WHERE recorded_at IS NOT NULL
            AND epoch_us(ingested_at) - epoch_us(recorded_at) > CAST(24 AS BIGINT) * 3600000000) AS BIGINT) AS late_rows,
       MAX(CASE WHEN recorded_at IS NOT NULL
                THEN (epoch_us(ingested_at) - epoch_us(recorded_at)) / 3600000000.0 END) AS max_delay_hours
FROM vitals GROUP BY source_system
"""

EXACT_DISTINCT_PATIENTS_BY_SOURCE_SQL = f"""
WITH bv AS ({BRONZE_VITALS_SQL})
SELECT source_system, CAST(COUNT(DISTINCT patient_id) AS BIGINT) AS patients_approx,
       CAST(COUNT(*) AS BIGINT) AS readings
FROM bv GROUP BY source_system
"""

EXACT_VITAL_COUNTS_SQL = f"""
WITH sv AS ({SILVER_VITALS_SQL})
SELECT 'systolic_bp' AS metric_name, COUNT(systolic_bp) AS readings FROM sv
UNION ALL SELECT 'diastolic_bp', COUNT(diastolic_bp) FROM sv
UNION ALL SELECT 'heart_rate', COUNT(heart_rate) FROM sv
UNION ALL SELECT 'temperature_c', COUNT(temperature_c) FROM sv
UNION ALL SELECT 'spo2_pct', COUNT(spo2_pct) FROM sv
"""
