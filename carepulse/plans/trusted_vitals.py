"""One trustworthy row per reading, and a quarantine of what could not be trusted.

The bronze and silver layers keep every row and fill gaps with defaults, which
suits a dashboard. Studies of readings need the opposite: each reading once, in
its latest correction, with nothing invented.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.operators.latest import latest_per_key
from carepulse.plans.history import CORRECTION_ORDER, NEVER_ZERO
from carepulse.plans.silver import VITAL_RANGES

METRICS = list(VITAL_RANGES)
FAHRENHEIT = (93.2, 109.4)
"""Body temperatures of 34 to 43 degrees Celsius."""
FRACTION = (0.7, 1.0)
TRUSTED_COLUMNS = ["vital_id", "patient_id", "recorded_at", *METRICS, "weight_kg", "repaired", "rejected"]


def _real(name: str) -> Column:
    """A value as sent; null if it is no number, or a zero that stands for no reading."""
    value = F.col(name)
    if name in NEVER_ZERO:
        return F.nullif(value, F.lit(0))
    return F.when(~F.isnan(value), value)


def _names(conditions: dict[str, Column]) -> Column:
    """Names whose condition holds, in order; an unknown condition doesn't."""
    return F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in conditions.items()]))


def judged_vitals(vitals: DataFrame) -> DataFrame:
    """The latest correction of every reading, judged, with the values ``as_sent``.

    Fahrenheit temperatures and oxygen saturations given as fractions are
    converted. Values outside their range are rejected, and so are both
    pressures if the systolic one isn't the higher.
    """
    sent = [*METRICS, "weight_kg"]
    latest = latest_per_key(
        vitals, ["vital_id"], [*CORRECTION_ORDER, "weight_kg"], ["patient_id", "recorded_at", *sent]
    )
    rows = latest.withColumn("as_sent", F.struct(*sent)).withColumns({c: _real(c) for c in sent})
    repairs = {
        "temperature_c": (F.col("temperature_c").between(*FAHRENHEIT), (F.col("temperature_c") - 32) * 5 / 9),
        "spo2_pct": (F.col("spo2_pct").between(*FRACTION), F.col("spo2_pct") * 100),
    }
    rows = rows.withColumn("repaired", _names({c: test for c, (test, _) in repairs.items()}))
    outside = {
        c: ~F.col(c).between(low, high) & ~F.array_contains("repaired", c) for c, (low, high) in VITAL_RANGES.items()
    }
    rows = rows.withColumn("outside", _names(outside))
    rows = rows.withColumns({
        c: F.when(~F.array_contains("outside", c), F.when(repairs[c][0], repairs[c][1]).otherwise(F.col(c)) if c in repairs else F.col(c))
        for c in METRICS
    })
    crossed = F.coalesce(F.col("systolic_bp") <= F.col("diastolic_bp"), F.lit(False))
    rows = rows.withColumn("crossed", crossed)
    pressures = F.array(F.lit("systolic_bp"), F.lit("diastolic_bp"))
    return rows.withColumns({
        "systolic_bp": F.when(~F.col("crossed"), F.col("systolic_bp")),
        "diastolic_bp": F.when(~F.col("crossed"), F.col("diastolic_bp")),
        "rejected": F.when(F.col("crossed"), F.concat(pressures, "outside")).otherwise(F.col("outside")),
    })


def _placed() -> Column:
    return F.col("patient_id").isNotNull() & F.col("recorded_at").isNotNull()


def trusted(judged: DataFrame) -> DataFrame:
    """Judged readings with a patient and a time."""
    return judged.where(_placed()).select(*TRUSTED_COLUMNS)


def trusted_vitals(vitals: DataFrame) -> DataFrame:
    """One row per reading that has a patient and a time, from raw vitals."""
    return trusted(judged_vitals(vitals))


def quarantine(judged: DataFrame) -> DataFrame:
    """Every rejected value as it was sent, and every value of the rows left out, with the reason."""
    reason = (
        F.when(F.col("patient_id").isNull(), "no patient")
        .when(F.col("recorded_at").isNull(), "no time of recording")
    )
    values = F.array(*[
        F.struct(
            F.lit(c).alias("metric_name"), F.col(f"as_sent.{c}").cast("double").alias("value_as_sent"),
            F.coalesce(
                reason, F.when(F.array_contains("outside", c), "outside the possible range"),
                F.when(F.array_contains("rejected", c), "systolic pressure not above diastolic"),
            ).alias("reason"),
        )
        for c in [*METRICS, "weight_kg"]
    ])
    return judged.select("vital_id", "patient_id", "recorded_at", F.inline(values)).where("reason is not null")


# Independent DuckDB statement, with a window in place of the aggregate.
TRUSTED_VITALS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY vital_id ORDER BY ingested_at DESC, recorded_at DESC NULLS LAST,
      patient_id DESC NULLS LAST, systolic_bp DESC NULLS LAST, diastolic_bp DESC NULLS LAST,
      heart_rate DESC NULLS LAST, temperature_c DESC NULLS LAST, spo2_pct DESC NULLS LAST,
      weight_kg DESC NULLS LAST) AS place
  FROM vitals),
sent AS (
  SELECT vital_id, patient_id, recorded_at, nullif(systolic_bp, 0) AS s, nullif(diastolic_bp, 0) AS d,
         nullif(heart_rate, 0) AS h, nullif(temperature_c, 'nan'::DOUBLE) AS t, nullif(spo2_pct, 'nan'::DOUBLE) AS o,
         nullif(weight_kg, 'nan'::DOUBLE) AS weight_kg
  FROM ranked WHERE place = 1 AND patient_id IS NOT NULL AND recorded_at IS NOT NULL),
ranged AS (
  SELECT *, CASE WHEN s BETWEEN 60 AND 250 THEN s END AS s1, CASE WHEN d BETWEEN 40 AND 150 THEN d END AS d1,
         CASE WHEN h BETWEEN 30 AND 220 THEN h END AS h1,
         CASE WHEN t BETWEEN 93.2 AND 109.4 THEN (t - 32) * 5 / 9 WHEN t BETWEEN 34 AND 43 THEN t END AS t1,
         CASE WHEN o BETWEEN 0.7 AND 1 THEN o * 100 WHEN o BETWEEN 70 AND 100 THEN o END AS o1
  FROM sent),
final AS (SELECT *, coalesce(s1 <= d1, false) AS crossed FROM ranged)
SELECT vital_id, patient_id, recorded_at, CASE WHEN NOT crossed THEN s1 END AS systolic_bp,
       CASE WHEN NOT crossed THEN d1 END AS diastolic_bp, h1 AS heart_rate, t1 AS temperature_c, o1 AS spo2_pct,
       weight_kg,
       list_filter([CASE WHEN t BETWEEN 93.2 AND 109.4 THEN 'temperature_c' END,
                    CASE WHEN o BETWEEN 0.7 AND 1 THEN 'spo2_pct' END], lambda x: x IS NOT NULL) AS repaired,
       list_filter([CASE WHEN s IS NOT NULL AND (s1 IS NULL OR crossed) THEN 'systolic_bp' END,
                    CASE WHEN d IS NOT NULL AND (d1 IS NULL OR crossed) THEN 'diastolic_bp' END,
                    CASE WHEN h IS NOT NULL AND h1 IS NULL THEN 'heart_rate' END,
                    CASE WHEN t IS NOT NULL AND t1 IS NULL THEN 'temperature_c' END,
                    CASE WHEN o IS NOT NULL AND o1 IS NULL THEN 'spo2_pct' END], lambda x: x IS NOT NULL) AS rejected
FROM final
"""
