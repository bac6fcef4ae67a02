"""The physical plans keep the shapes that make them hold up on large data."""

from carepulse.jobs import medallion
from carepulse.plans import gold
from carepulse.plans.intake_run import intake_frames
from carepulse.plans.submissions import screen_vitals


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_gold_reduces_before_shuffling_and_has_no_window(spark, sf_mid):
    sp, sv, sm = medallion.silver_frames(spark, sf_mid)
    plan = _plan(gold.patient_wide(sp, sv, sm))
    assert "Window" not in plan
    # Every aggregate has its map-side partial step.
    assert plan.count("partial_") >= 4


def test_vitals_scan_is_pruned(spark, sf_mid):
    sp, sv, sm = medallion.silver_frames(spark, sf_mid)
    scans = [line for line in _plan(gold.patient_wide(sp, sv, sm)).splitlines() if "vitals.parquet" in line]
    assert scans and all("weight_kg" not in s and "source_system" not in s for s in scans)


def test_intake_joins_headers_by_broadcast(spark, sf_mid):
    f = intake_frames(spark.read.parquet(f"{sf_mid}/intake_lines.parquet"),
                      spark.read.parquet(f"{sf_mid}/source_config.parquet"))
    plan = _plan(f.parsed)
    assert "BroadcastHashJoin" in plan
    assert "Window" in plan  # only the bounded per-slice offsets window


def test_readings_lookup_is_broadcast_when_small(spark, sf_mid):
    vitals = spark.read.parquet(f"{sf_mid}/vitals.parquet")
    patients = spark.read.parquet(f"{sf_mid}/patients.parquet")
    plan = _plan(screen_vitals(vitals, patients))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
