"""Each patient's risk level one month ahead, learnt from the months before.

An example is a patient at the start of a month, described by what was known
then; its label is the patient's level a month later. The newest month is held
out, so the model is tested on what came after all it learnt from.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepulse.operators.materialize import materialize
from carepulse.plans.risk_model import LEVELS, MISSING, SEED, most_confident

MODEL_NAME = "risk_forecast_forest"
FEATURES = [
    "age_years", "avg_systolic_bp", "avg_diastolic_bp", "avg_spo2_pct", "total_readings", "active_medications",
    "composite_risk_score",
]
FORECAST_COLUMNS = [
    "patient_id", "current_level", "predicted_level", "actual_level", "confidence_high", "confidence_medium",
    "confidence_low",
]


def _place(level: str) -> Column:
    return (F.array_position(F.array(*map(F.lit, LEVELS)), F.col(level)) - 1).cast("double")


def examples(summaries: DataFrame) -> DataFrame:
    """Patients at each point with numeric features, and their level a month later (null if unknown yet)."""
    in_order = Window.partitionBy("patient_id").orderBy("as_of")
    follows = F.lead("as_of").over(in_order) == F.add_months("as_of", 1)
    known = summaries.withColumn("actual_level", F.when(follows, F.lead("risk_level").over(in_order)))
    numbers = [F.coalesce(F.col(c).cast("double"), F.lit(MISSING)).alias(f"f_{c}") for c in FEATURES]
    levels = [F.coalesce(_place(c), F.lit(MISSING)).alias(f"f_{c}") for c in ("risk_level", "previous_level")]
    return known.select(
        "as_of", "patient_id", F.col("risk_level").alias("current_level"), "actual_level", *numbers, *levels,
        _place("actual_level").alias("label"),
    )


@dataclass
class Forecast:
    model: PipelineModel
    accuracy: float
    f1_score: float
    training_rows: int
    rows: DataFrame


def forecast(summaries: DataFrame, month: dt.date) -> Forecast | None:
    """Learn from all months before ``month`` and predict the levels one month after it.

    ``None`` if no patient has two months of history to learn from.
    """
    # every pass of the training reads the examples
    rows = materialize(examples(summaries))
    past = rows.where((F.col("as_of") < F.lit(month)) & F.col("label").isNotNull())
    training_rows = past.count()
    if not training_rows:
        return None
    inputs = [c for c in rows.columns if c.startswith("f_")]
    forest = RandomForestClassifier(numTrees=20, maxDepth=8, featureSubsetStrategy="all", seed=SEED)
    model = Pipeline(stages=[VectorAssembler(inputCols=inputs, outputCol="features"), forest]).fit(past)
    predicted = model.transform(rows.where(F.col("as_of") == F.lit(month)))
    measure = MulticlassClassificationEvaluator()
    known = predicted.where(F.col("label").isNotNull())
    accuracy, f1 = (measure.setMetricName(m).evaluate(known) for m in ("accuracy", "weightedFMeasure"))
    # levels beyond the last one seen in training have no place in the result
    shares = vector_to_array("probability")
    confidences = {f"confidence_{level.lower()}": F.coalesce(F.get(shares, k), F.lit(0.0)) for k, level in enumerate(LEVELS)}
    out = predicted.withColumns(confidences).withColumn("predicted_level", most_confident()).select(*FORECAST_COLUMNS)
    return Forecast(model, accuracy, f1, training_rows, out)
