"""Trusted readings, prescriptions by drug, personal alerts and the research extract."""

import datetime as dt

import pytest
from compare import assert_same_rows, normalized, shuffled_rows
from pyspark.sql import functions as F

from carepulse.jobs import studies
from carepulse.jobs.medallion import output_root, silver_frames
from carepulse.plans import personal_alerts, prescribed_drugs, research, trusted_vitals
from carepulse.sources.tables import VITALS, read_raw

DAY = dt.datetime(2023, 5, 1)


@pytest.fixture(params=["odd", "sf0.01"])
def tables(request, odd_dir, sf_mid):
    return odd_dir if request.param == "odd" else sf_mid


@pytest.mark.parametrize("job, sql", [
    (studies.trusted_vitals, trusted_vitals.TRUSTED_VITALS_SQL),
    (studies.medication_reconciliation, prescribed_drugs.MEDICATION_RECONCILIATION_SQL),
    (studies.drug_response, prescribed_drugs.DRUG_RESPONSE_SQL),
    (studies.personal_alerts, personal_alerts.PERSONAL_ALERTS_SQL),
])
def test_equals_sql(spark, tables, job, sql):
    assert_same_rows(job(spark, tables), tables, sql)


def vital(name, patient="p", at=DAY, s=None, d=None, h=None, t=None, o=None, w=None, sent=DAY):
    return (name, patient, at, s, d, h, t, o, w, "made up for the test", sent)


def test_judged_values(spark):
    nan = float("nan")
    rows = [
        vital("a", s=120, d=80, h=0, t=98.6, o=0.97, w=nan), vital("a", s=300, sent=DAY - dt.timedelta(1)),
        vital("b", s=80, d=80, h=999, t=nan, o=0.5), vital("c", s=300, d=80, t=93.1, o=1.0),
        vital("d", patient=None, s=120), vital("e", at=None, h=60), vital("f"),
    ]
    judged = trusted_vitals.judged_vitals(spark.createDataFrame(rows + rows, VITALS))
    got = {r.vital_id: tuple(r)[3:] for r in trusted_vitals.trusted(judged).collect()}
    assert normalized(got.pop(k) for k in "abcf") == normalized([
        (120, 80, None, 37.0, 97.0, None, ["temperature_c", "spo2_pct"], []),
        (None, None, None, None, None, None, [], ["systolic_bp", "diastolic_bp", "heart_rate", "spo2_pct"]),
        (None, 80, None, None, 100.0, None, ["spo2_pct"], ["systolic_bp", "temperature_c"]),
        (None, None, None, None, None, None, [], []),
    ])
    assert not got
    kept = {(r.vital_id, r.metric_name): (r.value_as_sent, r.reason) for r in trusted_vitals.quarantine(judged).collect()}
    assert kept["b", "heart_rate"] == (999, "outside the possible range")
    assert kept["b", "systolic_bp"] == (80, "systolic pressure not above diastolic")
    assert kept["d", "systolic_bp"] == (120, "no patient") and kept["e", "heart_rate"] == (60, "no time of recording")


def test_baseline_ends_after_ninety_days(spark):
    at = lambda days, micros=0: DAY + dt.timedelta(days=days, microseconds=micros)
    rows = [vital(f"v{k}", at=at(k), h=70) for k in range(5)]
    rows += [vital("in", at=at(90), h=90), vital("same time", at=at(90), h=200), vital("late", patient="q", at=at(90, 1), h=90)]
    rows += [vital(f"q{k}", patient="q", at=at(k), h=70) for k in range(5)]
    found = personal_alerts.personal_alerts(trusted_vitals.trusted_vitals(spark.createDataFrame(rows, VITALS)))
    assert sorted((r.vital_id, r.baseline_readings, r.baseline_mean, r.baseline_sd) for r in found.collect()) == [
        ("in", 5, 70.0, 1.0), ("same time", 5, 70.0, 1.0)
    ]


def test_readings_are_sent_twice_at_most_to_find_alerts(spark):
    # one reading a day of every metric, made up for the test
    rows = [vital(str(k), at=DAY + dt.timedelta(k), s=120 + k % 3, d=80, h=70, t=36.6, o=97.0) for k in range(300)]
    rows.append(vital("unusual", at=DAY + dt.timedelta(300), h=90))
    readings = trusted_vitals.trusted_vitals(spark.createDataFrame(rows, VITALS))
    found = personal_alerts.personal_alerts(readings)
    assert shuffled_rows(found) < 3 * len(rows)
    assert [(r.vital_id, r.baseline_readings) for r in found.collect()] == [("unusual", 90)]


def test_drug_names(spark):
    names = ["Aspirin 2.5 Mg Daily", "Aspirin — Old", "Aspirin", "Vitamin B 12", "Unknown", " 5mg", "B12 10MG — x", None]
    silver = spark.createDataFrame([("p", n) for n in names] + [("nobody", "Aspirin")], "patient_id string, drug_name string")
    got = prescribed_drugs.with_drug(spark.createDataFrame([("p",)], "patient_id string"), silver)
    assert {r.drug_name: r.drug for r in got.collect()} == dict(
        zip(names, ["Aspirin", "Aspirin", "Aspirin", "Vitamin B 12", None, None, "B12", None], strict=True)
    )


def test_research_extract_keeps_its_laws(spark, tables):
    extract = studies.research_extract(spark, tables).cache()
    root = output_root(spark, tables)
    links = spark.read.parquet(f"{root}/research_private/links")
    sizes = extract.groupBy("age_band", "gender", "blood_type").agg(F.count_distinct("pseudonym").alias("n"))
    assert sizes.where("n < 5").count() == 0
    days = links.agg(F.min("days"), F.max("days"), F.count_distinct("pseudonym"), F.count("*")).first()
    assert days[0] >= 1 and days[1] <= 365 and days[2] == days[3]
    vitals = trusted_vitals.trusted_vitals(read_raw(spark, tables, "vitals"))
    back = extract.join(links.select("pseudonym", "patient_id", "days"), "pseudonym").select(
        "patient_id", F.col("recorded_at") + F.make_dt_interval(F.col("days")), *trusted_vitals.METRICS
    )
    published = vitals.join(links.where("published"), "patient_id", "left_semi")
    assert normalized(back.collect()) == normalized(
        published.select("patient_id", "recorded_at", *trusted_vitals.METRICS).collect()
    )
    # the same groups by a plain walk
    people = silver_frames(spark, tables)[0].join(vitals, "patient_id", "left_semi").select("patient_id", "age_years", "gender", "blood_type").collect()
    assert {r.patient_id: (r.age_band, r.gender, r.blood_type) for r in links.where("published").collect()} == walk(people)
    again = studies.research_extract(spark, tables)
    assert again.select("pseudonym").distinct().exceptAll(extract.select("pseudonym").distinct()).count() == 0


def walk(people):
    def band(age):
        return "unknown" if age is None or age < 0 else "90+" if age >= 90 else f"{int(age) // 10 * 10}-{int(age) // 10 * 10 + 9}"

    left = {p.patient_id: (band(p.age_years), p.gender, p.blood_type.upper()) for p in people}
    published = {}
    for coarser in (lambda g: (*g[:2], "*"), lambda g: (g[0], "*", "*"), None):
        groups = {}
        for patient, group in left.items():
            groups.setdefault(group, []).append(patient)
        published |= {p: g for g, members in groups.items() if len(members) >= 5 for p in members}
        left = {p: coarser(g) for g, members in groups.items() if len(members) < 5 for p in members} if coarser else {}
    return published


def test_empty_tables(spark):
    none = trusted_vitals.trusted_vitals(spark.createDataFrame([], VITALS))
    assert none.count() == 0 and personal_alerts.personal_alerts(none).count() == 0
    people = spark.createDataFrame([], "patient_id string, age_years double, gender string, blood_type string")
    assert research.described_patients(people, none).count() == 0
