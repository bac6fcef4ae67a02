"""Unit tests of column helpers and operators on small hand-made rows."""

import csv
import datetime as dt
import uuid

from pyspark.sql import functions as F

from carepulse.functions.columns import normalize_frequency, round_half_up, title_case
from carepulse.operators.latest import latest_per_key
from carepulse.plans import dashboard, silver
from carepulse.session import workspace
from carepulse.sources import store
from carepulse.sources.intake import split_fields


def test_latest_per_key_orders_nulls_lowest(spark):
    rows = [("a", None, "x"), ("a", 1, "y"), ("a", 1, "z"), ("b", None, "p"), ("b", None, "q")]
    df = spark.createDataFrame(rows, "k string, t int, v string")
    got = {r.k: (r.t, r.v) for r in latest_per_key(df, ["k"], ["t"]).collect()}
    assert got == {"a": (1, "z"), "b": (None, "q")}


def test_split_fields_matches_csv_module(spark):
    # Made-up lines with quoted delimiters, doubled quotes, padding and empty fields.
    lines = [
        'a,"b,c",d', '"x ""y"" z",,  pad  ', ",,", '"",x', "one", 'p;"q;r";s',
    ]
    delims = [",", ",", ",", ",", ",", ";"]
    df = spark.createDataFrame(list(zip(lines, delims)), "line string, d string")
    got = [r[0] for r in df.select(split_fields(F.col("line"), F.col("d"))).collect()]
    for line, d, fields in zip(lines, delims, got):
        expected = [v if v != "" else None for v in next(csv.reader([line], delimiter=d))]
        assert fields == expected, line


def test_round_half_up_and_title_case(spark):
    df = spark.createDataFrame([(29.549999999999997, "o'dara-levi  SMITH")], "x double, s string")
    r = df.select(round_half_up("x", 1).alias("r"), title_case("s").alias("t")).collect()[0]
    assert r.r == 29.6
    assert r.t == "O'dara-levi  Smith"


def test_frequency_vocabulary(spark):
    df = spark.createDataFrame([(" Once Daily ",), ("bid",), ("weekly",), ("PRN",)], "f string")
    got = [r[0] for r in df.select(normalize_frequency("f")).collect()]
    assert got == ["once_daily", "twice_daily", "weekly", "as_needed"]


def test_short_gender_option(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [(f"p{i}", g, t) for i, g in enumerate(["MALE", "M", "F", "FEMALE", "X"])]
    bronze = spark.createDataFrame(rows, "patient_id string, gender string, loaded_at timestamp")
    for c in ["first_name", "last_name", "blood_type", "contact_email"]:
        bronze = bronze.withColumn(c, F.lit("a"))
    bronze = bronze.withColumn("date_of_birth", F.lit(None).cast("date")).withColumn(
        "created_at", F.col("loaded_at"))
    default = {r.patient_id: r.gender for r in silver.silver_patients(bronze).collect()}
    short = {r.patient_id: r.gender for r in silver.silver_patients(bronze, accept_short_gender=True).collect()}
    assert default == {"p0": "M", "p1": "UNSPECIFIED", "p2": "UNSPECIFIED", "p3": "F", "p4": "UNSPECIFIED"}
    assert short == {"p0": "M", "p1": "M", "p2": "F", "p3": "F", "p4": "UNSPECIFIED"}


def test_kpis_readings_only(spark):
    rows = [("a", "HIGH", 150.0, 90.0, 3), ("b", "LOW", 0.0, 0.0, 0)]
    dash = spark.createDataFrame(
        rows, "patient_id string, risk_level string, avg_systolic_bp double, avg_spo2_pct double, total_readings long")
    filled = dashboard.dashboard_kpis(dash).collect()[0]
    only = dashboard.dashboard_kpis(dash, readings_only=True).collect()[0]
    assert (filled.mean_systolic_bp, only.mean_systolic_bp) == (75.0, 150.0)
    assert filled.high_risk_patients == 1 and filled.total_patients == 2


def test_writers_refuse_paths_outside_own_folder(spark, odd_dir, scratch_dir):
    import pytest

    from carepulse.sources import store

    df = spark.createDataFrame([(1,)], "x int")
    with pytest.raises(ValueError):
        store.write_table(df, f"{scratch_dir}/elsewhere")
    with pytest.raises(ValueError):
        store.replace_partitions(df, odd_dir, "x")


def test_run_together_keeps_order_and_raises(spark):
    import pytest

    from carepulse.operators.concurrent import run_together

    a = spark.range(100)
    assert run_together(lambda: a.count(), lambda: a.where("id < 10").count()) == [100, 10]

    def boom():
        raise RuntimeError("failed job")

    with pytest.raises(RuntimeError):
        run_together(lambda: a.count(), boom)


def test_materialize(spark):
    from carepulse.operators.materialize import materialize

    df = spark.range(50).withColumnRenamed("id", "k")
    kept = materialize(df.where("k % 2 = 0"))
    assert kept.count() == 25
    # Materialized rows are read from the checkpoint, not recomputed from the plan.
    assert "Filter" not in kept._jdf.queryExecution().optimizedPlan().toString()


def test_latest_table_is_empty_before_first_batch(spark, odd_dir):
    from carepulse.session import workspace
    from carepulse.streaming.vitals import read_latest_table

    df = read_latest_table(spark, f"{workspace(spark, odd_dir)}/never-started")
    assert df.count() == 0 and df.columns[0] == "patient_id"


def test_cli_finds_every_job():
    from carepulse.cli import job_functions

    jobs = job_functions()
    assert {"medallion_build", "doctor_dashboard", "intake_ingest", "score_patients"} <= set(jobs)
    assert "output_root" not in jobs and "silver_frames" not in jobs


def test_tables_of_ids_take_half_their_length(spark, odd_dir):
    ids = spark.range(20_000).selectExpr("md5(cast(id as string)) as id").coalesce(1)
    path = f"{workspace(spark, odd_dir)}/test-{uuid.uuid4().hex}"
    store.write_table(ids, path)
    assert store.total_bytes(spark, [path]) < 0.7 * 32 * 20_000
