import datetime as dt

import pytest
from compare import assert_same_rows, duckdb_rows

from carepulse.functions.columns import national_id_reason
from carepulse.jobs import operations as ops
from carepulse.plans import anomalies, insights, monitoring, submissions

CASES = [
    ("patient_exists", ops.patient_exists, submissions.PATIENT_EXISTS_SQL),
    ("national_id_reasons", ops.national_id_reasons, submissions.NATIONAL_ID_REASONS_SQL),
    ("vitals_submission", ops.vitals_submission, submissions.VITALS_SUBMISSION_SQL),
    ("prescription_submission", ops.prescription_submission,
     submissions.PRESCRIPTION_SUBMISSION_SQL),
    ("detect_anomalies", ops.detect_anomalies, anomalies.DETECT_ANOMALIES_SQL),
    ("late_vitals_report", ops.late_vitals_report, monitoring.LATE_VITALS_REPORT_SQL),
    ("ingestion_stats", ops.ingestion_stats, monitoring.INGESTION_STATS_SQL),
    ("ingestion_kpis", ops.ingestion_kpis, monitoring.INGESTION_KPIS_SQL),
    ("risk_predictions_report", ops.risk_predictions_report,
     insights.RISK_PREDICTIONS_REPORT_SQL),
    ("top_predictions", ops.top_predictions, insights.TOP_PREDICTIONS_SQL),
    ("prediction_counts", ops.prediction_counts, insights.PREDICTION_COUNTS_SQL),
    ("anomaly_report", ops.anomaly_report, insights.ANOMALY_REPORT_SQL),
    ("anomaly_counts", ops.anomaly_counts, insights.ANOMALY_COUNTS_SQL),
    ("model_metrics_report", ops.model_metrics_report, insights.MODEL_METRICS_REPORT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_matches_sql(spark, odd_dir, sf_mid, which, name, job, sql):
    d = odd_dir if which == "odd" else sf_mid
    assert_same_rows(job(spark, d), d, sql)


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_approx_distinct_within_bounds(spark, odd_dir, sf_mid, which):
    d = odd_dir if which == "odd" else sf_mid
    got = {r.source_system: r for r in ops.approx_distinct_patients_by_source(spark, d).collect()}
    _, exact = duckdb_rows(d, monitoring.EXACT_DISTINCT_PATIENTS_BY_SOURCE_SQL)
    assert set(got) == {r[0] for r in exact}
    for source, n, readings in exact:
        est = got[source].patients_approx
        assert got[source].readings == readings
        if n < 100:
            assert est == n
        else:
            assert abs(est - n) <= 0.05 * n


def test_approx_quantiles_rank_error(spark, odd_dir):
    import duckdb

    got = {r.metric_name: r for r in ops.approx_vital_quantiles(spark, odd_dir).collect()}
    _, counts = duckdb_rows(odd_dir, monitoring.EXACT_VITAL_COUNTS_SQL)
    from carepulse.plans.silver import SILVER_VITALS_SQL

    con = duckdb.connect()
    con.execute(f"CREATE VIEW vitals AS SELECT * FROM read_parquet('{odd_dir}/vitals.parquet')")
    for metric, n in counts:
        assert got[metric].readings == n
        values = sorted(
            v for (v,) in con.execute(
                f"WITH sv AS ({SILVER_VITALS_SQL}) SELECT {metric} FROM sv WHERE {metric} IS NOT NULL"
            ).fetchall()
        )
        for q, est in ((0.5, got[metric].p50), (0.9, got[metric].p90), (0.99, got[metric].p99)):
            assert est in values
            lo = values.index(est) + 1
            hi = len(values) - values[::-1].index(est)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_registration_matches_brute_force(spark, odd_dir):
    """Every submission is checked against a plain-Python statement of the rules."""
    regs = spark.read.parquet(f"{odd_dir}/registrations.parquet")
    pats = spark.read.parquet(f"{odd_dir}/patients.parquet")
    got = submissions.screen_registrations(regs, pats).select(
        "national_id", "submitted_at", "accepted", "errors"
    ).collect()
    known = {r.patient_id for r in pats.select("patient_id").collect()}
    rows = [tuple(r) for r in regs.collect()]
    cols = regs.columns

    def reason(v):
        import re

        if v is None or re.fullmatch(r"\s*", v):
            return "National ID cannot be empty."
        if not all(ch.isdecimal() for ch in v) or v == "":
            return "National ID must contain digits only."
        if len(v) != 14:
            return f"National ID must be exactly 14 digits (got {len(v)})."
        return None

    def blank(v):
        return v is None or v.strip() == ""

    def key(r):
        d = dict(zip(cols, r))
        fields = [d["submitted_at"]] + [d[c] for c in submissions.FORM_COLUMNS]
        return tuple((x is not None, x if x is not None else "") for x in fields)

    expected = []
    accepted_ids = set()
    for r in sorted(rows, key=key):
        d = dict(zip(cols, r))
        errs = [e for e in (
            reason(d["national_id"]),
            "First name is required." if blank(d["first_name"]) else None,
            "Last name is required." if blank(d["last_name"]) else None,
        ) if e]
        if d["national_id"] in known or d["national_id"] in accepted_ids:
            errs.append("Patient already registered.")
        if not errs:
            accepted_ids.add(d["national_id"])
        expected.append((d["national_id"], d["submitted_at"], not errs, tuple(errs)))
    norm = sorted(((r.national_id, r.submitted_at, r.accepted, tuple(r.errors)) for r in got),
                  key=repr)
    assert norm == sorted(expected, key=repr)


def test_registration_odd_rows(spark):
    # Made-up submissions: a duplicate pair, a padded id, an Arabic-Indic id, blank names.
    t = dt.datetime(2024, 1, 1)
    rows = [
        ("12345678901234", "A", "B", None, "M", None, None, t),
        ("12345678901234", "A", "B", None, "M", None, None, t),
        ("12345678901234", "C", "D", None, "M", None, None, t + dt.timedelta(hours=1)),
        (" 12345678901235", "A", "B", None, "M", None, None, t),
        ("١٢٣٤٥٦٧٨٩٠١٢٣٤", "A", "B", None, "M", None, None, t),
        ("22345678901234", " ", None, None, "F", None, None, t),
        ("99999999999999", "E", "F", None, "F", None, None, t),
        (None, "G", "H", None, "F", None, None, t),
    ]
    schema = ("national_id string, first_name string, last_name string, date_of_birth date, "
              "gender string, blood_type string, contact_email string, submitted_at timestamp_ntz")
    regs = spark.createDataFrame(rows, schema)
    pats = spark.createDataFrame([("99999999999999",)], "patient_id string")
    out = sorted(
        (r.national_id or "", r.first_name or "", r.accepted, tuple(r.errors))
        for r in submissions.screen_registrations(regs, pats).collect()
    )
    assert out == sorted([
        ("12345678901234", "A", True, ()),
        ("12345678901234", "A", False, ("Patient already registered.",)),
        ("12345678901234", "C", False, ("Patient already registered.",)),
        (" 12345678901235", "A", False, ("National ID must contain digits only.",)),
        ("١٢٣٤٥٦٧٨٩٠١٢٣٤", "A", True, ()),
        ("22345678901234", " ", False, ("First name is required.", "Last name is required.")),
        ("99999999999999", "E", False, ("Patient already registered.",)),
        ("", "G", False, ("National ID cannot be empty.",)),
    ])


def test_national_id_reason_messages(spark):
    df = spark.createDataFrame([("123",), ("12a",), ("   ",), (None,), ("12345678901234",)], "v string")
    got = [r[0] for r in df.select(national_id_reason("v")).collect()]
    assert got == [
        "National ID must be exactly 14 digits (got 3).",
        "National ID must contain digits only.",
        "National ID cannot be empty.",
        "National ID cannot be empty.",
        None,
    ]


def test_export_anomalies_round_trip(spark, odd_dir):
    report = ops.anomaly_report(spark, odd_dir).drop("rank")
    exported = ops.export_anomalies_csv(spark, odd_dir)
    assert exported.columns == report.columns
    assert sorted(map(tuple, exported.collect())) == sorted(map(tuple, report.collect()))
