import datetime as dt
import uuid

from compare import assert_same_rows
from pyspark.sql import functions as F

from carepulse.jobs import incremental as inc
from carepulse.operators.upsert import UpsertTable
from carepulse.plans.bronze import bronze_vitals
from carepulse.session import workspace


def test_vitals_final_state(spark, odd_dir):
    assert_same_rows(inc.vitals_incremental_upsert(spark, odd_dir), odd_dir,
                     inc.VITALS_INCREMENTAL_UPSERT_SQL)


def test_medications_final_state(spark, odd_dir):
    assert_same_rows(inc.medications_incremental_upsert(spark, odd_dir), odd_dir,
                     inc.MEDICATIONS_INCREMENTAL_UPSERT_SQL)


def test_split_restart_and_replay(spark, odd_dir):
    source = bronze_vitals(spark.read.parquet(f"{odd_dir}/vitals.parquet"))
    table = inc.vitals_table(f"{workspace(spark, odd_dir)}/split-test-{uuid.uuid4().hex}")
    # A different split: a longer step, stopped after the first run and restarted.
    inc.upsert_vitals(spark, source.where(F.col("ingested_at") < "2023-06-01"), table,
                      initial_cutoff="2023-03-01 00:00:00", step=dt.timedelta(days=40))
    assert table.stored_watermark(spark) is not None
    final = inc.upsert_vitals(spark, source, table, step=dt.timedelta(days=40))
    expected = sorted(map(tuple, inc.vitals_incremental_upsert(spark, odd_dir).collect()), key=repr)
    assert sorted(map(tuple, final.collect()), key=repr) == expected
    # Replaying an increment that is already merged changes nothing.
    version, mark = table.current_version(spark), table.stored_watermark(spark)
    assert table.upsert(source.where(F.col("ingested_at") >= "2023-12-01")) == mark
    assert table.current_version(spark) == version + 1
    assert sorted(map(tuple, table.read(spark).collect()), key=repr) == expected


def test_an_increment_writes_its_own_rows_only(spark, odd_dir):
    schema = "k long, v long, at string"
    path = f"{workspace(spark, odd_dir)}/cost-test-{uuid.uuid4().hex}"
    table = UpsertTable(path, spark.createDataFrame([], schema).schema, ["k"], ["at", "v"], "at")
    assert table.read(spark).count() == 0 and table.stored_watermark(spark) is None
    assert table.upsert(spark.range(50_000).selectExpr("id k", "id * 7 % 1000 v", "'a' at")) == "a"
    assert table.upsert(spark.createDataFrame([(3, -1, "b"), (3, -2, "b"), (70_000, 5, "b")], schema)) == "b"
    increment = spark.read.parquet(f"{path}/increments/v=000002")
    assert sorted(map(tuple, increment.collect())) == [(3, -1, "b"), (70_000, 5, "b")]
    assert not table._versions(spark, "base")[1:]
    now = table.read(spark)
    assert now.count() == 50_001 and now.where("k = 3").first().v == -1
    assert table.read(spark, upto=1).where("k = 3").first().v == 21
    # as much again as the base: folded, and still one row per key
    assert table.upsert(spark.range(60_000).selectExpr("id k", "id * 3 % 1000 v", "'c' at")) == "c"
    assert table._versions(spark, "base") == [1, 3]
    assert table.read(spark).count() == 60_001 and table.read(spark).where("at = 'c'").count() == 60_000
