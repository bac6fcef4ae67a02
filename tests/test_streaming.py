"""Streaming jobs over small arrival files built by the test."""

import datetime as dt
import os
import uuid

from pyspark.sql import functions as F

from carepulse.plans.intake_run import FILE_RESULTS, intake_paths
from carepulse.session import workspace
from carepulse.sources.tables import VITALS, read_raw
from carepulse.streaming import intake as intake_streams
from carepulse.streaming import vitals as streams

T0 = dt.datetime(2024, 1, 1)


def _row(vid, pid, rec_h, ing_h, sbp=120, dbp=80):
    rec = None if rec_h is None else T0 + dt.timedelta(hours=rec_h)
    return (vid, pid, rec, sbp, dbp, 70, 36.6, 97.0, 70.0, "monitor", T0 + dt.timedelta(hours=ing_h))


# Made-up readings: re-sends inside and outside seven days, a same-time tie,
# a null reading time and a null systolic pressure.
BATCHES = [
    [_row("a", "p1", 0, 1), _row("b", "p1", 2, 2), _row("c", "p2", 1, 3, sbp=None)],
    [_row("a", "p1", 0, 50), _row("b", "p1", 5, 2 + 24 * 8), _row("d", "p2", None, 60)],
    [_row("a", "p1", 0, 300, sbp=150), _row("a", "p1", 1, 300, sbp=140), _row("c", "p2", 9, 310)],
]


def _arrivals(spark, root):
    folder = f"{root}/arrivals"
    for i, rows in enumerate(BATCHES):
        spark.createDataFrame(rows, VITALS).coalesce(1).write.parquet(f"{folder}/part={i}")
        for name in os.listdir(f"{folder}/part={i}"):
            if name.endswith(".parquet"):
                os.utime(f"{folder}/part={i}/{name}", (1_700_000_000 + i, 1_700_000_000 + i))
    return folder


def _expected_dedup():
    rows = [r for b in BATCHES for r in b]
    ordered = sorted(rows, key=lambda r: (r[10], -(r[2] or T0 - dt.timedelta(days=9999)).timestamp(),
                                          -(r[3] if r[3] is not None else -1e9)))
    last, kept = {}, []
    for r in ordered:
        if r[0] not in last or r[10] - last[r[0]] > dt.timedelta(days=7):
            kept.append(r)
            last[r[0]] = r[10]
    return sorted(kept, key=repr)


def test_dedup_and_latest_streams(spark, odd_dir):
    root = f"{workspace(spark, odd_dir)}/stream-test-{uuid.uuid4().hex}"
    folder = _arrivals(spark, root)
    arrivals = streams.read_arrivals(spark, folder)
    for _ in range(2):  # a restart with nothing new appends nothing
        streams.dedup_stream(streams.read_arrivals(spark, folder), f"{root}/kept", f"{root}/ck1").awaitTermination()
        assert sorted(map(tuple, streams.read_kept(spark, f"{root}/kept").collect()), key=repr) == _expected_dedup()

    streams.latest_vitals_stream(arrivals, f"{root}/latest", f"{root}/ck2", state_partitions=2,
                                 compact_every=2).awaitTermination()
    latest = {r.patient_id: r for r in streams.read_latest_table(spark, f"{root}/latest").collect()}
    # p1: the newest reading time is 5h (vital b, its late re-send); p2: 9h (vital c).
    assert latest["p1"].latest_recorded_at == T0 + dt.timedelta(hours=5)
    assert latest["p2"].latest_recorded_at == T0 + dt.timedelta(hours=9)


def test_anomaly_stream_emits_each_flag_once(spark, odd_dir):
    from carepulse.plans.anomalies import detect_anomalies
    from carepulse.plans.bronze import bronze_vitals

    root = f"{workspace(spark, odd_dir)}/stream-test-{uuid.uuid4().hex}"
    folder = _arrivals(spark, root)
    streams.anomaly_stream(streams.read_arrivals(spark, folder), f"{root}/flags", f"{root}/ck").awaitTermination()
    streams.anomaly_stream(streams.read_arrivals(spark, folder), f"{root}/flags", f"{root}/ck").awaitTermination()
    batch = detect_anomalies(bronze_vitals(spark.read.schema(VITALS).parquet(folder)))
    got = spark.read.parquet(f"{root}/flags")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, batch.collect()), key=repr)
    assert got.where(F.col("severity") == "WARNING").count() >= 1


def test_late_files_lose_nothing(spark, odd_dir):
    root = f"{workspace(spark, odd_dir)}/stream-test-{uuid.uuid4().hex}"
    day = 24
    batches = [
        [_row("a", "p", 0, 40 * day), _row("b", "p", 0, 40 * day)],
        # older than 30 days, than 7 days, and within 7 days of the kept row; another reading; no id
        [_row("a", "p", 0, 1 * day), _row("a", "p", 0, 20 * day), _row("a", "p", 0, 35 * day), _row("c", "p", 0, 2 * day),
         _row(None, "p", 0, 3 * day), _row(None, "p", 0, 3 * day)],
        [_row("a", "p", 0, 9 * day), _row("b", "p", 0, 48 * day), _row("c", "p", 0, 8 * day)],
    ]
    table, hours = f"{root}/kept", lambda r: (r.vital_id, (r.ingested_at - T0).days)
    for number, rows in enumerate(batches):
        spark.createDataFrame(rows, VITALS).coalesce(1).write.parquet(f"{root}/arrivals/part={number}")
        arrivals = streams.read_arrivals(spark, f"{root}/arrivals")
        streams.dedup_stream(arrivals, table, f"{root}/checkpoint").awaitTermination()
    got = sorted(map(hours, streams.read_kept(spark, table).collect()), key=repr)
    want = [("a", 1), ("a", 9), ("a", 20), ("a", 40), ("b", 40), ("b", 48), ("c", 2), (None, 3), (None, 3)]
    assert got == sorted(want, key=repr)


def test_waiting_uploads_share_a_batch(spark, odd_dir):
    root = f"{workspace(spark, odd_dir)}/stream-test-{uuid.uuid4().hex}"
    lines, paths = read_raw(spark, odd_dir, "intake_lines"), intake_paths(f"{root}/intake")
    names = sorted(r.file_name for r in lines.select("file_name").distinct().collect())[:4]
    tables = [read_raw(spark, odd_dir, name) for name in ("source_config", "patients")]
    seen = []
    for turn in (names[:3], names[3:], []):
        for name in turn:
            lines.where(F.col("file_name") == name).coalesce(1).write.mode("append").parquet(f"{root}/uploads")
        uploads = intake_streams.read_uploads(spark, f"{root}/uploads")
        query = intake_streams.intake_stream(uploads, *tables, paths, f"{root}/checkpoint")
        query.awaitTermination()
        seen.append(sum(p.numInputRows > 0 for p in query.recentProgress))
    assert seen == [1, 1, 0]
    results = spark.read.schema(FILE_RESULTS).parquet(paths["file_results"])
    assert sorted(r.file_name for r in results.collect()) == names


def test_kept_readings_of_a_day_share_a_file(spark, odd_dir):
    root = f"{workspace(spark, odd_dir)}/stream-test-{uuid.uuid4().hex}"
    rows = [_row(f"v{k}" if k % 2 else None, "p", 0, 24 * (k % 5)) for k in range(100)]
    spark.createDataFrame(rows, VITALS).coalesce(1).write.parquet(f"{root}/arrivals")
    streams.dedup_stream(streams.read_arrivals(spark, f"{root}/arrivals"), f"{root}/kept", f"{root}/checkpoint").awaitTermination()
    kept = streams.read_kept(spark, f"{root}/kept")
    assert kept.count() == 100 and len(kept.inputFiles()) == 5
