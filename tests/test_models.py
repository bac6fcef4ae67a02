import datetime as dt

from carepulse.jobs import history, medallion, models
from carepulse.plans import risk_forecast
from carepulse.session import workspace
from carepulse.sources.tables import read_raw


def test_train_meets_accuracy_law(spark, sf_mid):
    row = models.train_risk_model(spark, sf_mid).collect()[0]
    n_train = sum(
        1 for r in medallion.patient_summary(spark, sf_mid).select("patient_id").collect()
        if r.patient_id[-1] not in "01"
    )
    assert row.training_rows == n_train
    assert 0.70 <= row.accuracy <= 1.0
    assert 0.0 <= row.f1_score <= 1.0


def test_scores_are_distributions_and_agree_with_rules(spark, sf_mid):
    scored = {r.patient_id: r for r in models.score_patients(spark, sf_mid).collect()}
    risk = {r.patient_id: r.risk_level for r in medallion.risk_scores(spark, sf_mid).collect()}
    assert set(scored) == set(risk)
    agree = 0
    for pid, r in scored.items():
        probs = [r.confidence_high, r.confidence_medium, r.confidence_low]
        assert all(0.0 <= p <= 1.0 for p in probs)
        assert abs(sum(probs) - 1.0) < 1e-6
        best = max(probs)
        expected = ["HIGH", "MEDIUM", "LOW"][probs.index(best)]
        assert r.predicted_risk == expected
        assert str(r.scored_at) == "2024-02-01 00:00:00"
        agree += r.predicted_risk == risk[pid]
    assert agree >= 0.70 * len(scored)


def _check_forecast(spark, tables_dir):
    rows = models.risk_forecast(spark, tables_dir).collect()
    levels = {(str(r.as_of), r.patient_id): r.risk_level for r in history.risk_history(spark, tables_dir).collect()}
    now = {p: level for (day, p), level in levels.items() if day == "2024-01-01"}
    assert {r.patient_id: r.current_level for r in rows} == now and len(rows) == len(now)
    kept = right = 0
    for r in rows:
        assert r.actual_level == levels["2024-02-01", r.patient_id]
        shares = [r.confidence_high, r.confidence_medium, r.confidence_low]
        assert min(shares) >= 0 and abs(sum(shares) - 1) < 1e-6
        assert r.predicted_level == ["HIGH", "MEDIUM", "LOW"][shares.index(max(shares))]
        kept += r.current_level == r.actual_level
        right += r.predicted_level == r.actual_level
    assert right >= kept - 0.05 * len(rows)
    return {r.patient_id: (r.predicted_level, r.confidence_high, r.confidence_medium) for r in rows}


def test_forecast_uses_nothing_from_the_month_it_predicts(spark, sf_mid, scratch_dir):
    whole = _check_forecast(spark, sf_mid)
    cuts = {"patients": "true", "vitals": "recorded_at < '2024-01-01'", "medications": "prescribed_at < '2024-01-01'"}
    for name, rest in cuts.items():
        read_raw(spark, sf_mid, name).where(rest).write.parquet(f"{scratch_dir}/{name}.parquet")
    before = {
        r.patient_id: (r.predicted_level, r.confidence_high, r.confidence_medium)
        for r in models.risk_forecast(spark, scratch_dir).collect()
    }
    assert before.keys() == whole.keys()
    same = [all(abs(a - b) < 1e-9 for a, b in zip(before[p][1:], whole[p][1:], strict=True)) for p in whole]
    assert all(same)
    runs = spark.read.parquet(f"{workspace(spark, sf_mid)}/models/model_runs").where("model_name = 'risk_forecast_forest'")
    assert runs.count() == 1 and runs.first().accuracy > 0.8


def test_forecast_on_odd_and_empty_tables(spark, odd_dir, scratch_dir):
    _check_forecast(spark, odd_dir)
    for name in ("patients", "vitals", "medications"):
        read_raw(spark, odd_dir, name).limit(0).write.parquet(f"{scratch_dir}/{name}.parquet")
    assert models.risk_forecast(spark, scratch_dir).count() == 0


def test_the_level_a_month_later_needs_no_join(spark):
    # made up for the test: a patient with every month, and one with a gap
    points = [("p", 3, "LOW"), ("p", 4, "HIGH"), ("p", 5, "LOW"), ("q", 3, "LOW"), ("q", 5, "HIGH")]
    rows = [(dt.date(2023, m, 1), p, level, None, *[1.0] * len(risk_forecast.FEATURES)) for p, m, level in points]
    schema = "as_of date, patient_id string, risk_level string, previous_level string, "
    summaries = spark.createDataFrame(rows, schema + ", ".join(f"{c} double" for c in risk_forecast.FEATURES))
    found = risk_forecast.examples(summaries)
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert {(r.patient_id, r.as_of.month): r.actual_level for r in found.collect()} == {
        ("p", 3): "HIGH", ("p", 4): "LOW", ("p", 5): None, ("q", 3): None, ("q", 5): None
    }
