"""Intake stages checked against a plain-Python statement of the same rules."""

import csv
import json
import os
import re
import uuid

import pyarrow.parquet as pq
import pytest
from compare import assert_same_rows

from carepulse.jobs import intake as jobs
from carepulse.plans.intake_run import intake_paths, source_totals
from carepulse.session import workspace
from carepulse.sources import store
from carepulse.sources.intake import SOURCE_CONFIG_LOOKUP_SQL, first_lines
from carepulse.sources.tables import read_raw

PATIENT_COLUMNS = ["national_id", "first_name", "last_name", "date_of_birth", "gender",
                   "blood_type", "contact_email"]


def _json(text, kind):
    try:
        v = json.loads(text)
    except (TypeError, ValueError):
        return kind()
    return v if isinstance(v, kind) else kind()


def brute_force(tables_dir):
    lines = pq.read_table(f"{tables_dir}/intake_lines.parquet").to_pylist()
    config = pq.read_table(f"{tables_dir}/source_config.parquet").to_pylist()
    lookup = {}
    for row in sorted((r for r in config if r["is_active"]), key=lambda r: r["last_updated"]):
        lookup[row["source_name"]] = row
    files = {}
    for r in lines:
        files.setdefault(r["file_name"], {"source": r["source_name"], "lines": []})
        files[r["file_name"]]["lines"].append((r["line_no"], r["line"]))
    parsed, errors, shaped = {}, {}, {}
    for name, f in files.items():
        cfg = lookup.get(f["source"])
        if cfg is None:
            errors[name] = ("no_active_config", ())
            continue
        d = cfg["csv_delimiter"]
        ordered = sorted(f["lines"])
        header = next(csv.reader([ordered[0][1]], delimiter=d, quotechar='"'))
        header = [h.strip(" ") for h in header]
        mapping = _json(cfg["column_mapping"], dict)
        expected = _json(cfg["expected_columns"], list)
        optional = _json(cfg["optional_columns"], list)
        renamed = [mapping.get(h, h) for h in header]
        missing = tuple(c for c in expected if c not in optional and c not in renamed)
        data = [line for no, line in ordered if no > 0 and not re.fullmatch(r"\s*", line)]
        allowed = list(dict.fromkeys(expected + optional))
        for i, line in enumerate(data):
            values = next(csv.reader([line], delimiter=d, quotechar='"'))
            values = (values + [None] * len(header))[: len(header)]
            values = [v if v != "" else None for v in values]
            fields, by_name = {}, {}
            for h, r, v in zip(header, renamed, values):
                fields.setdefault(h, v)
                by_name.setdefault(r, v)
            parsed[(name, i)] = fields
            if not missing:
                shaped[(name, i)] = (f["source"], cfg, {c: by_name.get(c) for c in allowed})
        if missing:
            errors[name] = ("missing_required", missing)
    return parsed, errors, shaped


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def case(request, odd_dir, sf_mid):
    d = odd_dir if request.param == "odd" else sf_mid
    return d, brute_force(d)


def test_source_config_lookup(spark, odd_dir):
    assert_same_rows(jobs.source_config_lookup_job(spark, odd_dir), odd_dir, SOURCE_CONFIG_LOOKUP_SQL)


def test_parse(spark, case):
    d, (parsed, _, _) = case
    got = {(r.file_name, r.row_number): dict(r.fields) for r in jobs.intake_csv_parse(spark, d).collect()}
    assert got == parsed


def test_preview_is_first_five(spark, case):
    d, (parsed, _, _) = case
    got = {(r.file_name, r.row_number) for r in jobs.intake_preview(spark, d).collect()}
    assert got == {k for k in parsed if k[1] < 5}


def test_preview_shuffles_few_lines(spark, case):
    lines = first_lines(read_raw(spark, case[0], "intake_lines"), 5)
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert plan.index("WindowGroupLimit") < plan.index("Exchange") < plan.rindex("WindowGroupLimit")


def test_totals_count_each_upload_once(spark, odd_dir):
    # Made-up results of two batches, one of them sent again with other counts, one stopped half-way.
    paths = intake_paths(f"{workspace(spark, odd_dir)}/totals-{uuid.uuid4().hex}")

    def totals(*files):
        summary = spark.createDataFrame(
            [(name, source, status, loaded + rejected, loaded, rejected, 0) for name, source, status, loaded, rejected in files],
            "file_name string, source_name string, status string, total_rows long, loaded long, rejected long, merged long",
        )
        return {r.source_name: tuple(r)[1:] for r in source_totals(paths, summary, keep_results=True).collect()}

    assert totals(("a1", "a", "ingested", 5, 1), ("b1", "b", "ingested", 7, 0), ("c1", "c", "refused", 0, 0)) == {
        "a": (5, 1, "a1"), "b": (7, 0, "b1")}
    assert totals(("a2", "a", "ingested", 2, 2)) == {"a": (7, 3, "a2"), "b": (7, 0, "b1")}
    assert totals(("a1", "a", "ingested", 4, 3)) == {"a": (6, 5, "a2"), "b": (7, 0, "b1")}
    # results written, totals not: as if the last version had never been committed
    spark._jvm.org.apache.hadoop.fs.Path(paths["source_totals"]).getFileSystem(
        spark._jsc.hadoopConfiguration()
    ).delete(spark._jvm.org.apache.hadoop.fs.Path(f"{store.version_path(paths['source_totals'], 3)}/_SUCCESS"), False)
    assert totals(("a1", "a", "ingested", 4, 3)) == {"a": (6, 5, "a2"), "b": (7, 0, "b1")}


def test_file_errors(spark, case):
    d, (_, errors, _) = case
    got = {r.file_name: (r.error, tuple(r.missing_columns)) for r in jobs.intake_file_errors(spark, d).collect()}
    assert got == errors


def test_shape_and_screen(spark, case):
    d, (_, _, shaped) = case
    got = {(r.file_name, r.row_number): r for r in jobs.intake_shape(spark, d).collect()}
    assert set(got) == set(shaped)
    for key, (_, _, cols) in shaped.items():
        assert tuple(getattr(got[key], c) for c in PATIENT_COLUMNS) == tuple(
            cols.get(c) for c in PATIENT_COLUMNS
        )
    screened = {(r.file_name, r.row_number): r for r in jobs.national_id_screen(spark, d).collect()}
    for key, (_, cfg, cols) in shaped.items():
        raw = cols.get(cfg["national_id_col"])
        if cfg["national_id_filter"]:
            value = raw.strip(" ") if raw is not None else None
            valid = bool(value) and all(ch.isdecimal() for ch in value) and len(value) == cfg["national_id_length"]
        else:
            value, valid = raw, raw is not None
        assert (screened[key].national_id_value, screened[key].valid) == (value, valid), key


def test_rejects_staging_and_ingest(spark, case):
    d, (parsed, errors, shaped) = case
    rejects = jobs.reject_records_build(spark, d).collect()
    staged = jobs.staging_rows(spark, d).collect()
    assert len(rejects) + len(staged) == len(shaped)
    for r in rejects:
        _, cfg, cols = shaped[(r.file_name, r.row_number)]
        assert r.rejection_id == f"{r.file_name}_{r.row_number}"
        assert r.rejection_reason == f"Invalid ID: Must be {cfg['national_id_length']} digits"
        assert json.loads(r.raw_data) == cols
        assert list(json.loads(r.raw_data)) == list(cols)
    ids = [s.patient_id for s in staged]
    assert len(set(ids)) == len(ids)
    assert all(s._ingested_at == "2024-02-01T00:00:00" for s in staged)
    assert all(s.first_name != "None" for s in staged)
    again = {s.patient_id for s in jobs.staging_rows(spark, d).collect()}
    assert again == set(ids)

    summary = {r.file_name: r for r in jobs.intake_ingest(spark, d).collect()}
    assert set(summary) == {f for f, _ in parsed} | set(errors)
    for name, row in summary.items():
        if name in errors:
            assert (row.status, row.total_rows, row.loaded, row.rejected, row.merged) == (
                "refused", 0, 0, 0, 0)
        else:
            assert row.status == "ingested"
            assert row.total_rows == row.loaded + row.rejected
            assert row.total_rows == sum(1 for k in parsed if k[0] == name)
            assert row.merged == row.loaded
    # Ingesting again replaces each file's outputs: same summary, no double counting.
    summary2 = {r.file_name: tuple(r) for r in jobs.intake_ingest(spark, d).collect()}
    assert summary2 == {k: tuple(v) for k, v in summary.items()}
    counters = jobs.source_counters_update(spark, d).collect()
    config = pq.read_table(f"{d}/source_config.parquet").to_pylist()
    per_source = {}
    for row in summary.values():
        if row.status == "ingested":
            agg = per_source.setdefault(row.source_name, [0, 0, ""])
            agg[0] += row.loaded
            agg[1] += row.rejected
            agg[2] = max(agg[2], row.file_name)
    stamp = "2024-02-01 00:00:00"
    expected = []
    for c in config:
        if c["source_name"] in per_source:
            loaded, rejected, last = per_source[c["source_name"]]
            expected.append((
                c["source_name"], c["is_active"],
                None if c["total_rows_loaded"] is None else c["total_rows_loaded"] + loaded,
                None if c["total_rows_rejected"] is None else c["total_rows_rejected"] + rejected,
                last, stamp, stamp,
            ))
        else:
            expected.append((
                c["source_name"], c["is_active"], c["total_rows_loaded"], c["total_rows_rejected"],
                c["last_file_loaded"],
                None if c["last_ingested_at"] is None else str(c["last_ingested_at"]),
                str(c["last_updated"]),
            ))
    got = [
        (r.source_name, r.is_active, r.total_rows_loaded, r.total_rows_rejected, r.last_file_loaded,
         None if r.last_ingested_at is None else str(r.last_ingested_at), str(r.last_updated))
        for r in counters
    ]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_merge_counts(spark, odd_dir):
    out = jobs.merge_staged_present(spark, odd_dir).collect()[0]
    staged = jobs.staging_rows(spark, odd_dir).count()
    assert out.staged_present == staged
    assert out.rows_inserted == len({r.patient_id for r in jobs.staging_rows(spark, odd_dir).collect()})
    merged = jobs.patient_merge_insert_only(spark, odd_dir)
    raw = spark.read.parquet(f"{odd_dir}/patients.parquet")
    assert merged.count() == raw.count() + out.rows_inserted


def test_export_round_trip(spark, odd_dir):
    report = jobs.rejected_records_report(spark, odd_dir)
    exported = jobs.export_rejects_csv(spark, odd_dir)
    assert sorted(map(tuple, exported.collect())) == sorted(
        tuple(None if v is None else str(v) for v in r) for r in report.collect()
    )


def test_national_id_strategy_recognises_registered_patients(spark, odd_dir):
    from carepulse.plans import intake as P
    from carepulse.plans.intake_run import intake_frames

    f = intake_frames(spark.read.parquet(f"{odd_dir}/intake_lines.parquet"),
                      spark.read.parquet(f"{odd_dir}/source_config.parquet"))
    staged = P.staging_rows(f.screened, id_strategy="national_id")
    assert staged.where("patient_id <> national_id").count() == 0
    patients = spark.read.parquet(f"{odd_dir}/patients.parquet")
    known = staged.join(patients.select("patient_id").distinct(), "patient_id", "left_semi").count()
    inserted = P.insert_only(P.merge_candidates(staged), patients).count()
    distinct_new = staged.join(patients.select("patient_id"), "patient_id", "left_anti").select("patient_id").distinct().count()
    assert inserted == distinct_new
    assert known + staged.join(patients.select("patient_id"), "patient_id", "left_anti").count() == staged.count()


def test_upload_files_round_trip(spark, odd_dir, scratch_dir):
    """Uploads written as files read back as the same numbered lines."""
    from carepulse.sources.uploads import read_upload_lines

    rows = pq.read_table(f"{odd_dir}/intake_lines.parquet").to_pylist()
    files = {}
    for r in rows:
        files.setdefault(r["file_name"], []).append((r["line_no"], r["line"]))
    for name, lines in files.items():
        path = os.path.join(scratch_dir, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(line for _, line in sorted(lines)) + "\n")
    # Small splits force each file to be read by several tasks.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        got = read_upload_lines(spark, scratch_dir).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = sorted((r["file_name"], r["source_name"], r["line_no"], r["line"]) for r in rows)
    assert sorted(tuple(r) for r in got) == expected


def test_upload_template_is_header_only(spark, odd_dir):
    import glob

    from carepulse.session import workspace
    from carepulse.sources.exports import UPLOAD_TEMPLATE_COLUMNS, export_upload_template

    path = f"{workspace(spark, odd_dir)}/exports/upload_template"
    back = export_upload_template(spark, path)
    assert back.count() == 0 and back.columns == UPLOAD_TEMPLATE_COLUMNS
    (csv_file,) = glob.glob(f"{path}/*.csv")
    assert open(csv_file).read() == ",".join(UPLOAD_TEMPLATE_COLUMNS) + "\n"


def test_file_without_header_line_is_refused(spark):
    from carepulse.plans.intake_run import intake_frames

    # Made-up upload whose header line is missing: only data lines arrive.
    lines = spark.createDataFrame(
        [("clinic_north/x.csv", "clinic_north", 1, "20000000000001,Ann,Lee,1990-01-01,F,,")],
        "file_name string, source_name string, line_no long, line string",
    )
    config = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "source_config.parquet"))
    f = intake_frames(lines, config)
    assert [r.error for r in f.refused.collect()] == ["missing_required"]
    assert f.parsed.count() == 0 and f.screened.count() == 0


def test_require_columns_names_what_is_missing():
    from carepulse.plans.intake import require_columns

    expected = ["national_id", "first_name", "last_name", "blood_type"]
    assert require_columns([" NationalID", "first_name ", "last_name"], expected, ["blood_type"],
                           {"NationalID": "national_id"}) == ["national_id", "first_name", "last_name"]
    with pytest.raises(ValueError, match="first_name, last_name"):
        require_columns(["national_id"], expected, ["blood_type"], {})


def test_ingest_from_upload_files_equals_lines_table(spark, odd_dir, scratch_dir):
    """Uploads written as files and ingested from the folder give the same per-file results."""
    import uuid

    from carepulse.plans.intake_run import ingest_uploads, intake_paths
    from carepulse.session import workspace

    rows = pq.read_table(f"{odd_dir}/intake_lines.parquet").to_pylist()
    files = {}
    for r in rows:
        files.setdefault(r["file_name"], []).append((r["line_no"], r["line"]))
    for name, lines in files.items():
        path = os.path.join(scratch_dir, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(line for _, line in sorted(lines)) + "\n")
    paths = intake_paths(f"{workspace(spark, odd_dir)}/upload-test-{uuid.uuid4().hex}")
    from_files = ingest_uploads(
        spark, scratch_dir, spark.read.parquet(f"{odd_dir}/source_config.parquet"),
        spark.read.parquet(f"{odd_dir}/patients.parquet"), paths,
    )
    from_table = jobs.intake_ingest(spark, odd_dir)
    assert sorted(map(tuple, from_files.collect())) == sorted(map(tuple, from_table.collect()))
