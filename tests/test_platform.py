"""A working day: uploads and forms become patients of one table, and all layers follow."""

import pytest
from compare import normalized
from pyspark.sql import functions as F

from carepulse.jobs.intake import merge_staged_present, patient_merge_insert_only
from carepulse.jobs.medallion import dashboard_plan
from carepulse.jobs.operations import patient_registration
from carepulse.jobs.platform import REFRESH_COLUMNS, platform_refresh
from carepulse.plans import patients_table
from carepulse.plans.intake_run import intake_paths
from carepulse.session import workspace
from carepulse.sources.tables import PATIENTS, read_raw


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_a_day_adds_every_patient_once(spark, odd_dir, sf_mid, which):
    tables_dir = odd_dir if which == "odd" else sf_mid
    rows = platform_refresh(spark, tables_dir).collect()
    by_origin = {o: [r for r in rows if r.origin == o] for o in ("existing", "upload", "form")}
    assert sum(map(len, by_origin.values())) == len(rows) == len({r.patient_id for r in rows})
    today = dashboard_plan(spark, tables_dir).withColumn("origin", F.lit("existing")).select(*REFRESH_COLUMNS)
    assert normalized(by_origin["existing"]) == normalized(today.collect())
    assert len(by_origin["upload"]) == merge_staged_present(spark, tables_dir).first().rows_inserted > 0
    accepted = [r.national_id for r in patient_registration(spark, tables_dir).collect() if r.accepted]
    assert sorted(r.patient_id for r in by_origin["form"]) == sorted(accepted) != []
    report = {r.origin: r.patients for r in spark.read.parquet(f"{workspace(spark, tables_dir)}/refresh_report").collect()}
    assert report == {o: len(own) for o, own in by_origin.items()}
    # all ways lead to the same table, and running them again changes nothing
    patient_merge_insert_only(spark, tables_dir)
    assert normalized(platform_refresh(spark, tables_dir).collect()) == normalized(rows)


def test_a_source_replaces_its_own_patients(spark, odd_dir):
    # made-up patients
    table = f"{workspace(spark, odd_dir)}/versioned_patients"
    assert patients_table.added_patients(spark, table).count() == 0

    def commit(rows, sources, origin):
        added = spark.createDataFrame([(p, s) for p, s in rows], "patient_id string, source string")
        for field in PATIENTS.fields[1:]:
            added = added.withColumn(field.name, F.lit(None).cast(field.dataType))
        return patients_table.commit(table, added, spark.createDataFrame([(s,) for s in sources], "source string"), origin)

    assert commit([("1", "a"), ("2", "b")], ["a", "b", "c"], "upload").count() == 2
    commit([("9", "form/1")], ["form/1"], "form")
    commit([("3", "a"), ("4", "a")], ["a"], "upload")
    commit([], ["b"], "upload")
    added = patients_table.added_patients(spark, table)
    assert {(r.patient_id, r.origin) for r in added.collect()} == {("3", "upload"), ("4", "upload"), ("9", "form")}
    others = patients_table.added_patients(spark, table, spark.createDataFrame([("a",)], "source string"))
    assert [r.patient_id for r in others.collect()] == ["9"]
    counts = {(r.v, r.source): r.patients for r in patients_table.commits(spark, table).collect()}
    assert counts == {(1, "a"): 1, (1, "b"): 1, (1, "c"): 0, (2, "form/1"): 1, (3, "a"): 2, (4, "b"): 0}
    loaded = read_raw(spark, odd_dir, "patients")
    assert patients_table.all_patients(spark, table, loaded).count() == loaded.count() + 3
