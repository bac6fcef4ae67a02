import datetime as dt
from collections import defaultdict

import pytest
from compare import assert_same_rows, normalized, shuffled_rows
from pyspark.sql import functions as F

from carepulse.jobs import history as jobs
from carepulse.jobs.medallion import silver_frames
from carepulse.plans import gold, history, silver
from carepulse.plans.bronze import bronze_patients
from carepulse.sources.tables import VITALS, read_raw


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_alert_episodes(spark, odd_dir, sf_mid, which):
    tables_dir = odd_dir if which == "odd" else sf_mid
    assert_same_rows(jobs.alert_episodes(spark, tables_dir), tables_dir, history.ALERT_EPISODES_SQL)


def test_normal_readings_are_not_kept_to_find_episodes(spark):
    # made up for the test: a fever from the end of March to the start of May, and a short one in June
    start = dt.datetime(2023, 1, 1)
    fever = {*range(88, 121), 160}
    rows = [
        (str(k), "p", start + dt.timedelta(k), 120, 80, 70, 44.0 if k in fever else 36.6, 97.0, 70.0, "monitor", start)
        for k in range(300)
    ]
    found = history.alert_episodes(spark.createDataFrame(rows, VITALS))
    assert shuffled_rows(found) < len(rows)
    day = lambda k: start + dt.timedelta(k)
    assert sorted(map(tuple, found.collect())) == [
        ("p", "temperature_c", 1, day(88), day(120), day(121), 33, "CRITICAL"),
        ("p", "temperature_c", 2, day(160), day(160), day(161), 1, "CRITICAL"),
    ]


def test_only_busy_histories_are_cut_by_quarters(spark):
    # made up for the test: "few" has one fever over two quarters, "many" has one reading a day
    start = dt.datetime(2023, 1, 1)
    reading = lambda k, patient, day, warm: (
        f"{patient}{k}", patient, start + dt.timedelta(day), 120, 80, 70, warm, 97.0, 70.0, "monitor", start
    )
    rows = [reading(k, "few", day, warm) for k, (day, warm) in enumerate([(5, 36.6), (80, 44.0), (100, 44.0), (200, 36.6), (300, 36.6)])]
    rows += [reading(k, "many", k, 44.0 if 85 < k < 95 else 36.6) for k in range(300)]
    vitals = spark.createDataFrame(rows, VITALS)
    busy = spark.createDataFrame([("many", True)], "patient_id string, busy boolean")
    runs = history._runs(history._graded_readings(vitals), busy).where("patient_id = 'few'").collect()
    assert [(r.metric_name, r.readings, r.recovered_at) for r in runs] == [("temperature_c", 2, start + dt.timedelta(200))]


@pytest.mark.parametrize("busy", [1, 20])
def test_episodes_do_not_depend_on_who_is_busy(spark, odd_dir, monkeypatch, busy):
    monkeypatch.setattr(history, "BUSY_PATIENTS", busy)
    assert_same_rows(jobs.alert_episodes(spark, odd_dir), odd_dir, history.ALERT_EPISODES_SQL)


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_patient_history_equals_a_walk_over_the_loads(spark, odd_dir, sf_mid, which):
    tables_dir = odd_dir if which == "odd" else sf_mid
    bronze = bronze_patients(read_raw(spark, tables_dir, "patients"))
    seen = defaultdict(list)
    for (load,) in sorted(bronze.select("loaded_at").distinct().collect()):
        for row in silver.silver_patients(bronze.where(F.col("loaded_at") == F.lit(load).cast("timestamp_ntz"))).collect():
            data = [row[c] for c in history.MASTER_COLUMNS]
            versions = seen[row.patient_id]
            changed = [c for c, a, b in zip(history.MASTER_COLUMNS, data, versions[-1][1], strict=True) if a != b] if versions else []
            if changed or not versions:
                versions.append((load, data, changed))
    want = [
        (key, n + 1, start, versions[n + 1][0] if n + 1 < len(versions) else None, *data, changed)
        for key, versions in seen.items() for n, (start, data, changed) in enumerate(versions)
    ]
    assert normalized(jobs.patient_history(spark, tables_dir).collect()) == normalized(want)


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_risk_history_equals_builds_of_single_months(spark, odd_dir, sf_mid, which):
    tables_dir = odd_dir if which == "odd" else sf_mid
    got = jobs.risk_history(spark, tables_dir).cache()
    assert got.select("as_of").distinct().count() == 13
    patients, vitals, medications = silver_frames(spark, tables_dir)
    for day in (dt.date(2023, 3, 1), dt.date(2024, 2, 1)):
        before = lambda df, time, day=day: df.where(F.col(time) < F.lit(str(day)).cast("timestamp_ntz"))
        aged = before(patients, "created_at").withColumn(
            "age_years", F.datediff(F.lit(day), "date_of_birth") / F.lit(365.0)
        )
        wide = gold.patient_wide(aged, before(vitals, "recorded_at"), before(medications, "prescribed_at"))
        columns = ["patient_id", "risk_level", "total_readings", "active_medications"]
        assert normalized(gold.with_risk(wide).select(*columns).collect()) == normalized(
            got.where(F.col("as_of") == F.lit(day)).select(*columns).collect()
        )
    alone = jobs.risk_history(spark, tables_dir, dt.date(2023, 7, 1)).collect()
    assert normalized(alone) == normalized(got.where("as_of = '2023-07-01'").collect())
    got.unpersist()
