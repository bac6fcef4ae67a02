"""Named queries of the risk model: train (and record the run), score (and store)."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse import AS_OF_DATE, RUN_TIME
from carepulse.jobs.history import FIRST_POINT
from carepulse.jobs.medallion import output_root, patient_wide, silver_frames
from carepulse.jobs.operations import store_run
from carepulse.plans import gold, risk_model
from carepulse.plans.history import month_starts, risk_summaries
from carepulse.plans.risk_forecast import FORECAST_COLUMNS, MODEL_NAME, forecast
from carepulse.sources import store

RUN_ID = "risk_rf_20240201_000000"


def _model_path(root: str) -> str:
    return f"{root}/models/{risk_model.MODEL_NAME}"


def _store_model_run(root: str, run_id: str, metrics: DataFrame) -> DataFrame:
    run = metrics.select(
        F.lit(run_id).alias("run_id"), "model_name", "accuracy", "f1_score", "training_rows",
        F.lit(RUN_TIME).cast("timestamp_ntz").alias("trained_at"),
    )
    return store_run(run, f"{root}/models/model_runs", "run_key", run_id)


def train_risk_model(spark: SparkSession, tables_dir: str, run_id: str = RUN_ID) -> DataFrame:
    """Fit on gold features, save the model, append the run to the model-runs table."""
    root = output_root(spark, tables_dir)
    wide = patient_wide(spark, tables_dir)
    model, metrics = risk_model.train(gold.patient_summary(wide), gold.risk_scores(wide))
    model.write().overwrite().save(_model_path(root))
    stored = _store_model_run(root, run_id, metrics)
    return stored.select("model_name", "training_rows", "accuracy", "f1_score")


def risk_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each patient's risk level a month ahead; save the model and its test metrics.

    The month to predict is the last one, so each forecast stands beside what
    came true. Without any history to learn from there are no rows.
    """
    root = output_root(spark, tables_dir)
    last = dt.date.fromisoformat(AS_OF_DATE)
    points = month_starts(FIRST_POINT, last)
    summaries = risk_summaries(*silver_frames(spark, tables_dir), points)
    found = forecast(summaries, points[-2])
    if found is None:
        return spark.createDataFrame([], ", ".join(f"{c} {'double' if 'confidence' in c else 'string'}" for c in FORECAST_COLUMNS))
    found.model.write().overwrite().save(f"{root}/models/{MODEL_NAME}")
    metrics = spark.createDataFrame(
        [(MODEL_NAME, found.accuracy, found.f1_score, found.training_rows)],
        "model_name string, accuracy double, f1_score double, training_rows long",
    )
    _store_model_run(root, f"{MODEL_NAME}_{last:%Y%m%d}", metrics)
    return found.rows


def score_patients(spark: SparkSession, tables_dir: str, run_id: str = RUN_ID) -> DataFrame:
    """Score every gold patient with the saved model (trained first if absent)."""
    root = output_root(spark, tables_dir)
    path = _model_path(root)
    if not store.path_exists(spark, f"{path}/metadata"):
        train_risk_model(spark, tables_dir, run_id)
    model = PipelineModel.load(path)
    wide = patient_wide(spark, tables_dir)
    scores = risk_model.score(model, gold.patient_summary(wide), RUN_TIME)
    return store_run(scores, f"{root}/models/risk_predictions", "run_key", run_id)
