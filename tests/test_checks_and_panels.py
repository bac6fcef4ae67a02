import pytest
from compare import assert_same_rows

from carepulse.jobs import checks as check_jobs
from carepulse.jobs import dashboard as dash_jobs
from carepulse.operators.checks import Check, run_checks
from carepulse.plans import dashboard as D
from carepulse.plans import data_checks as DC
from carepulse.session import workspace
from carepulse.plans import quality as Q

CASES = [
    ("check_not_null", check_jobs.check_not_null, DC.CHECK_NOT_NULL_SQL),
    ("check_unique", check_jobs.check_unique, DC.CHECK_UNIQUE_SQL),
    ("check_accepted_values", check_jobs.check_accepted_values, DC.CHECK_ACCEPTED_VALUES_SQL),
    ("check_relationships", check_jobs.check_relationships, DC.CHECK_RELATIONSHIPS_SQL),
    ("check_accepted_range", check_jobs.check_accepted_range, DC.CHECK_ACCEPTED_RANGE_SQL),
    ("check_bp_bounds", check_jobs.check_bp_bounds, DC.CHECK_BP_BOUNDS_SQL),
    ("check_suite", check_jobs.check_suite, DC.CHECK_SUITE_SQL),
    ("latest_quality", check_jobs.latest_quality, Q.LATEST_QUALITY_SQL),
    ("quality_health", check_jobs.quality_health, Q.QUALITY_HEALTH_SQL),
    ("dashboard_flags", dash_jobs.dashboard_flags, D.DASHBOARD_FLAGS_SQL),
    ("dashboard_kpis", dash_jobs.dashboard_kpis, D.DASHBOARD_KPIS_SQL),
    ("risk_distribution", dash_jobs.risk_distribution, D.RISK_DISTRIBUTION_SQL),
    ("top_risk_patients", dash_jobs.top_risk_patients, D.TOP_RISK_PATIENTS_SQL),
    ("dashboard_filtered", dash_jobs.dashboard_filtered, D.DASHBOARD_FILTERED_SQL),
    ("vitals_timeseries", dash_jobs.vitals_timeseries, D.VITALS_TIMESERIES_SQL),
    ("vitals_chart", dash_jobs.vitals_chart, D.VITALS_CHART_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_at_sf001(spark, sf_mid, name, job, sql):
    assert_same_rows(job(spark, sf_mid), sf_mid, sql)


def test_expected_failures_are_reported(spark, sf_mid):
    rows = {r.check_name: r for r in check_jobs.check_suite(spark, sf_mid).collect()}
    # The national_id column carries nulls and readings are sent again by design.
    assert rows["not_null:bronze_patients.national_id"].status == "FAIL"
    assert rows["unique:bronze_vitals.vital_id"].status == "FAIL"
    # Clamped silver readings can never fail their range.
    assert rows["accepted_range:silver_vitals.systolic_bp"].status == "PASS"


def test_quality_gate_grades_and_reruns_idempotently(spark, sf_small):
    first = sorted(check_jobs.quality_gate_run(spark, sf_small).collect())
    second = sorted(check_jobs.quality_gate_run(spark, sf_small).collect())
    assert first == second
    statuses = {r.status for r in first}
    assert statuses <= {"PASS", "WARN", "FAIL", "ERROR"}
    run_status = {r.run_status for r in first}
    assert len(run_status) == 1
    expected = "FAILED" if "FAIL" in statuses else ("WARNING" if "WARN" in statuses else "PASSED")
    assert run_status == {expected}
    for r in first:
        if r.records_failed == 0:
            assert r.status == "PASS"
        elif r.failure_rate_pct <= 1.0:
            assert r.status == "WARN"
        else:
            assert r.status == "FAIL"


def test_sequence_splits_a_hot_group(spark):
    from pyspark.sql import functions as F

    from carepulse.operators.sequence import sequence_within

    # One hot group of 5,000 rows next to small groups, cut into slices of 300.
    rows = [("hot", i) for i in range(5000)] + [(f"g{i % 7}", i) for i in range(300)]
    rows += [(None, 1), (None, 2)]
    df = spark.createDataFrame(rows, "g string, v int")
    out = sequence_within(df, ["g"], [F.col("v").asc()], F.floor(F.col("v") / 300), "seq")
    got = {(r.g, r.v): r.seq for r in out.collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        vs = sorted(v for gg, v in rows if gg == g)
        for i, v in enumerate(vs):
            expected[(g, v)] = i + 1
    assert got == expected


KEYS = {
    "bronze_patients": "patient_id", "bronze_vitals": "vital_id", "bronze_medications": "med_id",
    "silver_patients": "patient_id", "silver_vitals": "vital_id", "silver_medications": "med_id",
    "patient_summary": "patient_id", "risk_scores": "patient_id", "doctor_dashboard": "patient_id",
}
CHECKED = {
    "not_null": """bronze_patients.patient_id bronze_patients.national_id bronze_patients.first_name
        bronze_patients.last_name bronze_patients._bronze_loaded_at bronze_patients._dbt_run_id
        bronze_vitals.vital_id bronze_vitals.patient_id bronze_vitals.recorded_at bronze_vitals.source_system
        bronze_medications.med_id bronze_medications.patient_id bronze_medications.drug_name
        bronze_medications._bronze_loaded_at silver_patients.patient_id silver_patients.full_name
        silver_patients.age_years silver_patients._silver_loaded_at silver_vitals.vital_id silver_vitals.patient_id
        silver_vitals.recorded_at silver_medications.med_id silver_medications.patient_id silver_medications.drug_name
        silver_medications._silver_loaded_at patient_summary.patient_id patient_summary.full_name
        risk_scores.patient_id risk_scores.composite_risk_score doctor_dashboard.patient_id
        doctor_dashboard.flag_high_risk doctor_dashboard.flag_low_spo2 doctor_dashboard.flag_high_bp""",
    "unique": " ".join(f"{model}.{key}" for model, key in KEYS.items()),
    "accepted_values": """bronze_patients.gender silver_patients.gender silver_medications.frequency
        risk_scores.risk_level doctor_dashboard.risk_level""",
    "relationships": """bronze_vitals.patient_id bronze_medications.patient_id silver_vitals.patient_id
        silver_medications.patient_id""",
    "accepted_range": """silver_vitals.systolic_bp silver_vitals.diastolic_bp silver_vitals.heart_rate
        silver_vitals.spo2_pct silver_patients.age_years silver_medications.dosage_mg patient_summary.avg_systolic_bp
        risk_scores.composite_risk_score""",
    "bp_bounds": "silver_vitals.systolic_bp",
}


def test_all_sixty_checks_with_plain_counts(spark, odd_dir):
    found = check_jobs.declared_check_suite(spark, odd_dir).collect()
    rows = {r.check_name: r for r in found}
    assert len(found) == 60
    assert set(rows) == {f"{kind}:{column}" for kind, columns in CHECKED.items() for column in columns.split()}
    graded = {r.rule_name: r for r in check_jobs.quality_gate_run(spark, odd_dir).collect()}
    assert {n: (r.records_checked, r.records_failed) for n, r in graded.items()} == {
        n: (r.records_checked, r.records_failed) for n, r in rows.items()
    }
    root = workspace(spark, odd_dir)
    for model, key in KEYS.items():
        layer, _, table = model.partition("_")
        path = f"{root}/{layer}/{table}" if layer in ("bronze", "silver") else f"{root}/gold/{model}"
        built = spark.read.parquet(path).toPandas()
        assert {r.records_checked for r in found if r.model == model} == {len(built)}
        repeated = built[key].notna() & built[key].duplicated(keep=False)
        assert rows[f"unique:{model}.{key}"].records_failed == repeated.sum()
        for name, row in rows.items():
            column = name.rpartition(".")[2]
            if row.model == model and row.check_type == "not_null":
                assert row.records_failed == (0 if column.startswith("_") else built[column].isna().sum()), name
            if row.check_type == "relationships" and row.model == model:
                known = set(spark.read.parquet(f"{root}/{layer}/patients").toPandas()["patient_id"].dropna())
                unknown = built["patient_id"].dropna().map(lambda p: p not in known)
                assert row.records_failed == unknown.sum()


def test_rules_and_relationship_of_a_table_share_one_pass(spark, scratch_dir):
    # made-up rows: a null key, an unknown patient and a repeated reading
    rows = [("r1", "a", 70), ("r1", "a", 70), ("r2", None, None), ("r3", "x", 500), (None, "b", 80)]
    for name, df in {
        "vitals": spark.createDataFrame(rows, "vital_id string, patient_id string, heart_rate int"),
        "patients": spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "patient_id string"),
    }.items():
        df.write.parquet(f"{scratch_dir}/{name}")
    models = {name: spark.read.parquet(f"{scratch_dir}/{name}") for name in ("vitals", "patients")}
    checks = [
        Check("not_null", "vitals", "vital_id"), Check("not_null", "vitals", "patient_id"),
        Check("accepted_range", "vitals", "heart_rate", min_value=30, max_value=220), Check("unique", "vitals", "vital_id"),
        Check("relationships", "vitals", "patient_id", parent="patients", parent_column="patient_id"),
    ]
    found = run_checks(spark, models, checks)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Relation [vital_id") == 2
    counts = {r.check_name: (r.records_checked, r.records_failed) for r in found.collect()}
    assert [counts[c.name] for c in checks] == [(5, 1), (5, 1), (5, 1), (5, 2), (5, 1)]
    empty = run_checks(spark, {name: df.where("false") for name, df in models.items()}, checks)
    assert {(r.records_checked, r.records_failed) for r in empty.collect()} == {(0, 0)}
