"""Readings that are unusual for the patient they belong to.

Each reading is compared with the same patient's readings of the 90 days before.
A window over a patient's whole history would put a closely watched patient in
one task and sum up 90 days anew for every reading. So time is cut into blocks of
30 days, and every block is a group of its own. Its sums begin with those of the
three blocks before. They grow by each reading at its time, and 90 days later they
lose it again. All metrics of a reading stay in one row until the alerts are found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepulse.operators.materialize import materialize
from carepulse.plans.trusted_vitals import TRUSTED_VITALS_SQL

# metric: (usual value, least standard deviation)
METRICS = {
    "systolic_bp": (120.0, 1.0),
    "diastolic_bp": (80.0, 1.0),
    "heart_rate": (75.0, 1.0),
    "temperature_c": (37.0, 0.1),
    "spo2_pct": (97.0, 0.1),
}
BLOCK = 30 * 86_400_000_000
"""Thirty days in microseconds."""
BLOCKS = 3
LEAST_READINGS = 5
DEVIATIONS = 3
ROUNDING = 1e-7
"""Readings must pass their limit by this much, so that the noise of sums never decides."""
ALERT_COLUMNS = [
    "vital_id", "patient_id", "metric_name", "metric_value", "direction", "baseline_readings", "baseline_mean",
    "baseline_sd", "detected_at",
]
_SUMS = [f"{part}_{m}" for m in METRICS for part in ("n", "total", "squares")]


def _readings(trusted_vitals: DataFrame) -> DataFrame:
    """One row per reading, with its block and the metrics as numbers."""
    time = F.unix_micros(F.col("recorded_at").cast("timestamp"))
    return trusted_vitals.select(
        "vital_id", "patient_id", "recorded_at", time.alias("time"),
        F.floor((time - F.pmod(time, F.lit(BLOCK))) / BLOCK).alias("block"),
        *[F.col(m).cast("double").alias(m) for m in METRICS],
    )


def _parts() -> dict[str, Column]:
    """What a reading adds to the sums: for each metric 1, its distance from the usual value, and the square of that."""
    parts = {}
    for m, (usual, _) in METRICS.items():
        off = F.col(m) - usual
        parts |= {f"n_{m}": F.col(m).isNotNull().cast("bigint"), f"total_{m}": off, f"squares_{m}": off * off}
    return parts


def _with_baselines(rows: DataFrame) -> DataFrame:
    """Readings with the sums over the same patient's readings of the 90 days before, as ``before``."""
    blocks = rows.groupBy("patient_id", "block").agg(*[F.sum(part).alias(c) for c, part in _parts().items()])
    last_blocks = Window.partitionBy("patient_id").orderBy("block").rangeBetween(-BLOCKS, -1)
    carried = blocks.select(
        "patient_id", "block", (F.col("block") * BLOCK - 1).alias("time"),
        F.struct(*[F.sum(c).over(last_blocks).alias(c) for c in _SUMS]).alias("carried"),
    ).where("carried.n_" + " + carried.n_".join(METRICS) + " > 0")
    turns = F.explode(F.array(F.lit(0), F.lit(BLOCKS))).alias("later")
    moved = rows.select("*", turns).withColumns({
        "block": F.col("block") + F.col("later"), "time": F.col("time") + F.col("later") * F.lit(BLOCK),
        "sign": F.when(F.col("later") == 0, 1).otherwise(-1),
        **{c: F.when(F.col("later") == 0, F.col(c)) for c in ("vital_id", "recorded_at")},
    }).drop("later")
    earlier = Window.partitionBy("patient_id", "block").orderBy("time").rangeBetween(Window.unboundedPreceding, -1)
    sums = [
        F.sum(F.coalesce(F.col(f"carried.{c}"), F.col("sign") * part)).over(earlier).alias(c)
        for c, part in _parts().items()
    ]
    return moved.unionByName(carried, True).select("*", F.struct(*sums).alias("before")).where("sign = 1")


def personal_alerts(trusted_vitals: DataFrame) -> DataFrame:
    """Readings over three standard deviations from the patient's mean of the 90 days before."""
    compared = _with_baselines(materialize(_readings(trusted_vitals)))
    metrics = F.array(*[
        F.struct(
            F.lit(m).alias("metric_name"), F.col(m).alias("metric_value"), F.lit(usual).alias("usual"),
            F.lit(least).alias("least_sd"), *[F.col(f"before.{part}_{m}").alias(part) for part in ("n", "total", "squares")],
        )
        for m, (usual, least) in METRICS.items()
    ])
    n, total, squares = F.col("n"), F.col("total"), F.col("squares")
    variance = (squares - total * total / n) / (n - 1)
    apart = F.col("metric_value") - F.col("baseline_mean")
    return (
        compared.select("vital_id", "patient_id", "recorded_at", F.inline(metrics))
        .where(F.col("metric_value").isNotNull() & (n >= LEAST_READINGS))
        .withColumns({
            "baseline_mean": F.col("usual") + total / n,
            "baseline_sd": F.greatest(F.sqrt(F.greatest(variance, F.lit(0.0))), "least_sd"),
        })
        .where(F.abs(apart) > DEVIATIONS * F.col("baseline_sd") + ROUNDING)
        .withColumns({
            "direction": F.when(apart > 0, "high").otherwise("low"),
            "baseline_readings": n, "detected_at": F.col("recorded_at"),
        })
        .select(*ALERT_COLUMNS)
    )


def as_anomaly_flags(alerts: DataFrame) -> DataFrame:
    """The alerts as warnings of the anomaly table, with the range expected of the patient."""
    reach = DEVIATIONS * F.col("baseline_sd")
    expected = F.format_string("%.1f-%.1f", F.col("baseline_mean") - reach, F.col("baseline_mean") + reach)
    return alerts.select(
        "vital_id", "patient_id", "metric_name", "metric_value", expected.alias("expected_range"),
        F.lit("WARNING").alias("severity"), F.lit("unusual_for_patient").alias("anomaly_type"), "detected_at",
    )


# Independent DuckDB statement: one window over each patient's whole history.
PERSONAL_ALERTS_SQL = f"""
WITH readings AS (
  UNPIVOT (SELECT vital_id, patient_id, recorded_at, systolic_bp::DOUBLE AS systolic_bp,
                  diastolic_bp::DOUBLE AS diastolic_bp, heart_rate::DOUBLE AS heart_rate, temperature_c, spo2_pct
           FROM ({TRUSTED_VITALS_SQL}))
  ON systolic_bp, diastolic_bp, heart_rate, temperature_c, spo2_pct INTO NAME metric_name VALUE metric_value),
compared AS (
  SELECT *, count(*) OVER w AS n, avg(metric_value) OVER w AS mean,
         greatest(stddev_samp(metric_value) OVER w, CASE WHEN metric_name IN ('temperature_c', 'spo2_pct') THEN 0.1 ELSE 1 END) AS sd
  FROM readings
  WINDOW w AS (PARTITION BY patient_id, metric_name ORDER BY recorded_at
               RANGE BETWEEN INTERVAL 2160 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING))
SELECT vital_id, patient_id, metric_name, metric_value, CASE WHEN metric_value > mean THEN 'high' ELSE 'low' END AS direction,
       n AS baseline_readings, mean AS baseline_mean, sd AS baseline_sd, recorded_at AS detected_at
FROM compared WHERE n >= 5 AND abs(metric_value - mean) > 3 * sd + 1e-7
"""
