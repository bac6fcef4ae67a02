import pytest
from compare import assert_same_rows

from carepulse.jobs import medallion as jobs
from carepulse.plans import bronze, gold, silver

LAYER_CASES = [
    ("bronze_patients", jobs.bronze_patients, bronze.BRONZE_PATIENTS_SQL),
    ("bronze_vitals", jobs.bronze_vitals, bronze.BRONZE_VITALS_SQL),
    ("bronze_medications", jobs.bronze_medications, bronze.BRONZE_MEDICATIONS_SQL),
    ("silver_patients", jobs.silver_patients, silver.SILVER_PATIENTS_SQL),
    ("silver_vitals", jobs.silver_vitals, silver.SILVER_VITALS_SQL),
    ("silver_medications", jobs.silver_medications, silver.SILVER_MEDICATIONS_SQL),
    ("vitals_agg", jobs.vitals_agg, gold.VITALS_AGG_SQL),
    ("meds_agg", jobs.meds_agg, gold.MEDS_AGG_SQL),
    ("latest_vitals", jobs.latest_vitals, gold.LATEST_VITALS_SQL),
    ("latest_medication", jobs.latest_medication, gold.LATEST_MEDICATION_SQL),
    ("patient_summary", jobs.patient_summary, gold.PATIENT_SUMMARY_SQL),
    ("risk_scores", jobs.risk_scores, gold.RISK_SCORES_SQL),
    ("doctor_dashboard", jobs.doctor_dashboard, gold.DOCTOR_DASHBOARD_SQL),
]


@pytest.mark.parametrize("name,job,sql", LAYER_CASES, ids=[c[0] for c in LAYER_CASES])
def test_layer_matches_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize(
    "name,job,sql", LAYER_CASES[-3:], ids=[c[0] for c in LAYER_CASES[-3:]]
)
def test_gold_matches_sql_at_sf001(spark, sf_mid, name, job, sql):
    assert_same_rows(job(spark, sf_mid), sf_mid, sql)


def test_medallion_build_equals_dashboard_and_is_rerunnable(spark, sf_small):
    first = jobs.medallion_build(spark, sf_small)
    rows1 = sorted(first.collect())
    second = jobs.medallion_build(spark, sf_small)
    rows2 = sorted(second.collect())
    assert rows1 == rows2
    dash = jobs.doctor_dashboard(spark, sf_small).select(*jobs.MEDALLION_BUILD_COLUMNS)
    assert sorted(dash.collect()) == rows1
    assert len(rows1) == spark.read.parquet(f"{sf_small}/patients.parquet").select(
        "patient_id").distinct().count()
