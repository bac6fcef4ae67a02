"""A three-class risk model over gold summary features, trained and applied with Spark ML.

Examples are gold summary patients; the label is the rule-based risk level.
Patients whose id ends in 0 or 1 are held out for testing, the rest train.
The rules are thresholds on the features, so a tree ensemble fits them:
missing vitals become a sentinel value plus a "has readings" indicator,
which lets a split reproduce "a comparison with null never holds".

Training and scoring are ordinary distributed ``pyspark.ml`` stages; the
fitted pipeline is saved under the shared folder and reloaded to score.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MODEL_NAME = "risk_random_forest"
LEVELS = ["HIGH", "MEDIUM", "LOW"]
NUMERIC_FEATURES = [
    "age_years", "avg_systolic_bp", "avg_diastolic_bp", "avg_heart_rate", "avg_spo2_pct",
    "total_readings", "active_medications",
]
MISSING = -1.0
SEED = 42


def features(summary: DataFrame) -> DataFrame:
    """Numeric features with a sentinel for missing values, plus indicators and gender."""
    cols = [F.coalesce(F.col(c).cast("double"), F.lit(MISSING)).alias(f"f_{c}") for c in NUMERIC_FEATURES]
    return summary.select(
        "*",
        *cols,
        F.col("avg_systolic_bp").isNotNull().cast("double").alias("f_has_readings"),
        F.col("age_years").isNotNull().cast("double").alias("f_has_age"),
        F.coalesce(F.col("gender"), F.lit("UNSPECIFIED")).alias("f_gender"),
    )


def is_test_patient(patient_id: str = "patient_id") -> F.Column:
    return F.substring(F.col(patient_id), -1, 1).isin("0", "1")


def pipeline() -> Pipeline:
    gender = StringIndexer(inputCol="f_gender", outputCol="f_gender_idx", handleInvalid="keep")
    label = StringIndexer(inputCol="risk_level", outputCol="label", stringOrderType="alphabetAsc")
    assembler = VectorAssembler(
        inputCols=[f"f_{c}" for c in NUMERIC_FEATURES] + ["f_has_readings", "f_has_age", "f_gender_idx"],
        outputCol="features",
    )
    forest = RandomForestClassifier(
        featuresCol="features", labelCol="label", numTrees=40, maxDepth=12,
        featureSubsetStrategy="all", subsamplingRate=1.0, seed=SEED,
    )
    return Pipeline(stages=[gender, label, assembler, forest])


def train(summary: DataFrame, risk: DataFrame) -> tuple[PipelineModel, DataFrame]:
    """Fit on training patients; return the model and a one-row metrics frame."""
    examples = features(summary).join(risk.select("patient_id", "risk_level"), "patient_id", "inner")
    train_set = examples.where(~is_test_patient())
    test_set = examples.where(is_test_patient())
    model = pipeline().fit(train_set)
    predicted = model.transform(test_set)
    accuracy = MulticlassClassificationEvaluator(metricName="accuracy").evaluate(predicted)
    f1 = MulticlassClassificationEvaluator(metricName="weightedFMeasure").evaluate(predicted)
    metrics = train_set.agg(F.count(F.lit(1)).alias("training_rows")).select(
        F.lit(MODEL_NAME).alias("model_name"), "training_rows",
        F.lit(float(accuracy)).alias("accuracy"), F.lit(float(f1)).alias("f1_score"),
    )
    return model, metrics


def most_confident() -> F.Column:
    """The level with the greatest confidence; the more serious one of equals."""
    h, m, low = F.col("confidence_high"), F.col("confidence_medium"), F.col("confidence_low")
    return F.when((h >= m) & (h >= low), "HIGH").when(m >= low, "MEDIUM").otherwise("LOW")


def score(model: PipelineModel, summary: DataFrame, scored_at: str) -> DataFrame:
    """Predicted level and the three class confidences per patient."""
    gender, label_model, assembler, forest = model.stages
    labels = list(label_model.labels)
    scorer = PipelineModel(stages=[gender, assembler, forest])
    scored = scorer.transform(features(summary))
    probs = vector_to_array("probability")
    conf = {lvl: (probs[labels.index(lvl)] if lvl in labels else F.lit(0.0)) for lvl in LEVELS}
    out = scored.select(
        "patient_id",
        conf["HIGH"].alias("confidence_high"),
        conf["MEDIUM"].alias("confidence_medium"),
        conf["LOW"].alias("confidence_low"),
    )
    return out.select(
        "patient_id", most_confident().alias("predicted_risk"), "confidence_high", "confidence_medium",
        "confidence_low", F.lit(scored_at).cast("timestamp_ntz").alias("scored_at"),
    )

