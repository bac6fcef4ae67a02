import pytest
from compare import assert_same_rows, normalized
from pyspark.sql import functions as F

from carepulse.jobs import studies
from carepulse.jobs.history import patient_history, risk_history
from carepulse.jobs.incremental import vitals_incremental_upsert, vitals_table
from carepulse.jobs.medallion import dashboard_plan
from carepulse.jobs.operations import detect_anomalies, patient_registration, vitals_submission
from carepulse.jobs.removal import ID_COLUMNS, STORED_OUTPUTS, patient_removal, rebuild_layers
from carepulse.plans import patients_table, removal
from carepulse.plans.intake_run import intake_paths
from carepulse.session import workspace
from carepulse.sources import store
from carepulse.sources.tables import SCHEMAS, read_raw


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_removed_from_every_table_and_layer(spark, odd_dir, sf_mid, which):
    tables_dir = odd_dir if which == "odd" else sf_mid
    receipt = patient_removal(spark, tables_dir)
    assert_same_rows(receipt, tables_dir, removal.REMOVAL_RECEIPT_SQL)
    root, gone = workspace(spark, tables_dir), receipt.select("patient_id")
    for name, column in removal.PATIENT_TABLES.items():
        left = store.read_current(spark, f"{root}/tables/{name}", SCHEMAS[name])
        removed = receipt.agg(F.sum(column)).first()[0]
        assert left.count() + removed == read_raw(spark, tables_dir, name).count()
        assert left.join(gone, "patient_id", "left_semi").isEmpty()
    dashboard = spark.read.parquet(f"{root}/gold/doctor_dashboard")
    assert dashboard.join(gone, "patient_id", "left_semi").isEmpty()
    others = dashboard_plan(spark, tables_dir).join(gone, "patient_id", "left_anti")
    # A prescription that a removed patient shared falls back to its rows of other patients.
    medications = read_raw(spark, tables_dir, "medications")
    shared = medications.join(medications.join(gone, "patient_id").select("med_id"), "med_id", "left_semi")
    dashboard, others = (df.join(shared, "patient_id", "left_anti") for df in (dashboard, others))
    assert normalized(dashboard.collect()) == normalized(others.select(*dashboard.columns).collect())


def test_removed_patients_stay_out_of_later_loads(spark, scratch_dir):
    # made-up ids: the second load sends patient 1 again, without a request
    def load(requests):
        for name in [*removal.PATIENT_TABLES, "removal_requests"]:
            rows = spark.createDataFrame([], SCHEMAS[name])
            if name == "risk_predictions":
                rows = spark.createDataFrame([("1", *[None] * 5), ("2", *[None] * 5)], SCHEMAS[name])
            if name == "removal_requests":
                rows = spark.createDataFrame([(k, p, None) for k, p in enumerate(requests)], SCHEMAS[name])
            rows.write.mode("overwrite").parquet(f"{scratch_dir}/{name}.parquet")

    path = f"{workspace(spark, scratch_dir)}/tables/risk_predictions"
    for requests in ([" 1 ", "  ", None], []):
        load(requests)
        assert [r.prediction_rows for r in patient_removal(spark, scratch_dir).collect()] == [1]
        left = store.read_current(spark, path, SCHEMAS["risk_predictions"])
        assert [r.patient_id for r in left.collect()] == ["2"]


def test_no_stored_table_keeps_or_revives_them(spark, odd_dir, scratch_dir):
    for name in [*removal.PATIENT_TABLES, "removal_requests", "registrations"]:
        read_raw(spark, odd_dir, name).write.parquet(f"{scratch_dir}/{name}.parquet")
    # made-up requests: a loaded patient, and one whom a form will register
    accepted = [r.national_id for r in patient_registration(spark, scratch_dir).collect() if r.accepted]
    loaded = read_raw(spark, odd_dir, "vitals").join(read_raw(spark, odd_dir, "patients"), "patient_id").first().patient_id
    asked = [loaded, accepted[0]]
    requests = spark.createDataFrame([(k, p, None) for k, p in enumerate(asked)], SCHEMAS["removal_requests"])
    requests.write.mode("overwrite").parquet(f"{scratch_dir}/removal_requests.parquet")
    jobs = [patient_history, risk_history, detect_anomalies, vitals_submission, vitals_incremental_upsert]
    jobs += [studies.trusted_vitals, studies.medication_reconciliation, studies.personal_alerts, studies.research_extract]
    for job in jobs:
        job(spark, scratch_dir)
    root = workspace(spark, scratch_dir)

    def holders():
        added = patients_table.added_patients(spark, intake_paths(f"{root}/intake")["patients"])
        tables = {"added": added, "upserted": vitals_table(f"{root}/incremental/vitals").read(spark)}
        for path in [*STORED_OUTPUTS, "research_private/links", "gold/doctor_dashboard", "silver/vitals", "bronze/patients"]:
            if store.path_exists(spark, f"{root}/{path}"):
                tables[path] = spark.read.parquet(f"{root}/{path}")
        found = lambda df: any(not df.where(F.col(c).isin(asked)).isEmpty() for c in ID_COLUMNS if c in df.columns)
        return {name for name, df in tables.items() if found(df)}, {name: df.count() for name, df in tables.items()}

    before, rows = holders()
    assert before >= {"added", "upserted", "history/patients", "history/risk", "submissions/vitals", "submissions/registrations"}
    patient_removal(spark, scratch_dir)
    after, left = holders()
    assert not after and all(0 < left[name] <= rows[name] for name in rows)
    # the source of the upserts is compared as a whole again, and here still holds them
    assert vitals_incremental_upsert(spark, scratch_dir).count() == rows["upserted"]
    patient_removal(spark, scratch_dir)
    # the loaded tables still hold them, as a later load would
    assert rebuild_layers(spark, scratch_dir).count() == left["gold/doctor_dashboard"]
    assert not holders()[0]
