"""Quality gates: grading check results, the latest result per rule, run health."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.functions.columns import round_half_up
from carepulse.operators.latest import latest_per_key

DEFAULT_WARN_PCT = 1.0
HEALTH_RUNS = 10

LATEST_QUALITY_COLUMNS = [
    "layer", "rule_name", "check_type", "records_checked", "records_failed",
    "failure_rate_pct", "status", "message", "checked_at",
]


def status_rank(status: Column) -> Column:
    """Sort key of a check status: failures first."""
    return (
        F.when(status == "FAIL", 1).when(status == "ERROR", 2).when(status == "WARN", 3)
        .otherwise(4).cast("int")
    )


def run_status(statuses: Column) -> Column:
    """Overall run status from the statuses of its checks (an array column)."""
    return (
        F.when(F.array_contains(statuses, "ERROR"), "ERROR")
        .when(F.array_contains(statuses, "FAIL"), "FAILED")
        .when(F.array_contains(statuses, "WARN"), "WARNING")
        .otherwise("PASSED")
    )


def latest_quality(results: DataFrame) -> DataFrame:
    """Newest result per (layer, rule_name); ties: greatest run_id, then records_failed."""
    latest = latest_per_key(
        results,
        ["layer", "rule_name"],
        ["checked_at", "run_id", "records_failed"],
        payload=[c for c in LATEST_QUALITY_COLUMNS if c not in ("layer", "rule_name")],
    )
    return latest.select(*LATEST_QUALITY_COLUMNS, status_rank(F.col("status")).alias("status_rank"))


def quality_health(results: DataFrame, runs: int = HEALTH_RUNS) -> DataFrame:
    """Per run: counts by status and overall status; the newest ``runs`` runs."""
    s = F.col("status")
    per_run = results.distinct().groupBy("run_id").agg(
        F.max("run_started_at").alias("run_started_at"),
        F.count(F.lit(1)).alias("total_checks"),
        F.count_if(s == "PASS").alias("passed"),
        F.count_if(s == "WARN").alias("warned"),
        F.count_if(s == "FAIL").alias("failed"),
        F.count_if(s == "ERROR").alias("errored"),
    )
    overall = (
        F.when(F.col("errored") > 0, "ERROR")
        .when(F.col("failed") > 0, "FAILED")
        .when(F.col("warned") > 0, "WARNING")
        .otherwise("PASSED")
    )
    return (
        per_run.withColumn("overall_status", overall)
        .orderBy(F.col("run_started_at").desc_nulls_last(), F.col("run_id").desc())
        .limit(runs)
    )


def grade_checks(
    checks: DataFrame, run_id: str, run_time: str, warn_pct: float = DEFAULT_WARN_PCT
) -> DataFrame:
    """Check results -> graded quality rows of one run, with the run status on every row.

    Expects the columns of ``operators.checks.RESULT_SCHEMA``. The failure
    rate is 0 when nothing was checked; a check whose model or column is
    missing is ERROR.
    """
    checked, failed = F.col("records_checked"), F.col("records_failed")
    rate = F.when(checked > 0, round_half_up(failed * 100.0 / checked, 2)).otherwise(F.lit(0.0))
    status = (
        F.when(F.col("error").isNotNull(), "ERROR")
        .when(failed == 0, "PASS")
        .when(F.col("failure_rate_pct") <= warn_pct, "WARN")
        .otherwise("FAIL")
    )
    stamp = F.lit(run_time).cast("timestamp_ntz")
    graded = checks.select(
        F.lit(run_id).alias("run_id"),
        stamp.alias("run_started_at"),
        "layer",
        F.col("check_name").alias("rule_name"),
        "check_type",
        "records_checked",
        "records_failed",
        F.when(F.col("error").isNull(), rate).alias("failure_rate_pct"),
        F.col("error").alias("message"),
        stamp.alias("checked_at"),
        "error",
    ).withColumn("status", status)
    per_run = graded.groupBy("run_id").agg(run_status(F.collect_set("status")).alias("run_status"))
    return graded.join(F.broadcast(per_run), "run_id").drop("error")


# Independent DuckDB statements.

LATEST_QUALITY_SQL = """
WITH r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY layer, rule_name ORDER BY
      checked_at DESC NULLS LAST, run_id DESC NULLS LAST, records_failed DESC NULLS LAST,
      check_type DESC NULLS LAST, records_checked DESC NULLS LAST,
      failure_rate_pct DESC NULLS LAST, status DESC NULLS LAST, message DESC NULLS LAST) AS rn
  FROM quality_results)
SELECT layer, rule_name, check_type, records_checked, records_failed, failure_rate_pct,
       status, message, checked_at,
       CAST(CASE status WHEN 'FAIL' THEN 1 WHEN 'ERROR' THEN 2 WHEN 'WARN' THEN 3 ELSE 4 END AS INTEGER)
         AS status_rank
FROM r WHERE rn = 1
"""

QUALITY_HEALTH_SQL = """
WITH d AS (SELECT DISTINCT * FROM quality_results),
p AS (
  SELECT run_id, MAX(run_started_at) AS run_started_at,
         CAST(COUNT(*) AS BIGINT) AS total_checks,
         CAST(COUNT(*) FILTER (WHERE status = 'PASS') AS BIGINT) AS passed,
         CAST(COUNT(*) FILTER (WHERE status = 'WARN') AS BIGINT) AS warned,
         CAST(COUNT(*) FILTER (WHERE status = 'FAIL') AS BIGINT) AS failed,
         CAST(COUNT(*) FILTER (WHERE status = 'ERROR') AS BIGINT) AS errored
  FROM d GROUP BY run_id)
SELECT *, CASE WHEN errored > 0 THEN 'ERROR' WHEN failed > 0 THEN 'FAILED'
               WHEN warned > 0 THEN 'WARNING' ELSE 'PASSED' END AS overall_status
FROM p ORDER BY run_started_at DESC NULLS LAST, run_id DESC LIMIT 10
"""
