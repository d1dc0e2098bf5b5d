"""Shared training utilities: feature hashing, time-based train/test splits and fit logging."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Params
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwarden.sources.sinks import append, run_concurrently

logger = logging.getLogger(__name__)

Scores = dict[str, float | None]


@dataclass(frozen=True)
class FitResult:
    """A model's predictions, saved path and metrics on held-out examples.

    `model_path` is `None` if the training data had fewer than two classes. Undefined metrics are `None`.
    """

    predictions: DataFrame
    model_path: str | None
    scores: Scores


def categorical_token(name: str, *values: Column | str) -> Column:
    """Build a categorical feature token such as `project=SVY`. Null is its own category."""
    return F.concat_ws("=", F.lit(name), *values)


def build_classifier_stages(
    num_features: int, regularization: float, iterations: int
) -> list[Params]:
    """Build stages that map `tokens` to class probabilities. Hashing avoids collecting a vocabulary."""
    return [
        HashingTF(
            inputCol="tokens",
            outputCol="features",
            numFeatures=num_features,
            binary=True,
        ),
        LogisticRegression(
            regParam=regularization, maxIter=iterations, standardization=False
        ),
    ]


def with_risk(examples_df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add a `risk` column, predicted from `tokens` by a model from `fit_risk_model`."""
    risk = vector_to_array("probability")[1].alias("risk")
    return model.transform(examples_df).select(*examples_df.columns, risk)


def fit_risk_model(
    examples_df: DataFrame, label_col: str, is_train: Column, output: str
) -> FitResult:
    """Fit the boolean `label_col` on rows matching `is_train` and predict `risk` for the rest."""
    labelled_df = examples_df.withColumn("label", F.col(label_col).cast("double"))
    count_rows = labelled_df.groupBy(is_train, label_col).count().collect()
    class_counts = {(in_train, label): count for in_train, label, count in count_rows}
    positives = class_counts.get((True, True), 0)
    negatives = class_counts.get((True, False), 0)

    if positives and negatives:
        # Use a fixed-strength prior, so regularization weakens as the training set grows.
        stages = build_classifier_stages(
            2**14, regularization=5 / (positives + negatives), iterations=20
        )
        model = Pipeline(stages=stages).fit(labelled_df.where(is_train))
        predictions_df = with_risk(labelled_df.where(~is_train), model)
    else:
        model = None
        base_rate = F.lit((positives + 1) / (positives + negatives + 2))
        predictions_df = labelled_df.where(~is_train).withColumn("risk", base_rate)

    def compute_metrics() -> Scores:
        has_both_classes = (False, True) in class_counts and (
            False,
            False,
        ) in class_counts
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk")
        return {
            "area_under_roc": (
                evaluator.evaluate(predictions_df) if has_both_classes else None
            )
        }

    return save_model_and_metrics(
        predictions_df.drop("tokens", "label"), model, compute_metrics, output
    )


def save_model_and_metrics(
    predictions_df: DataFrame,
    model: PipelineModel | None,
    compute_metrics: Callable[[], Scores],
    output: str,
) -> FitResult:
    """Save the model to a new directory under `models` and append its metrics to the `fits` JSON log."""
    spark = predictions_df.sparkSession
    model_path = f"{output}/models/{uuid.uuid4().hex}" if model else None
    metrics, _ = run_concurrently(
        spark, compute_metrics, lambda: model and model.save(model_path)
    )
    log_entry_df = spark.range(0, 1, numPartitions=1).select(
        F.current_timestamp().alias("fitted_at"),
        F.lit(model_path).cast("string").alias("model_path"),
        *(F.lit(value).cast("double").alias(name) for name, value in metrics.items()),
    )
    append(log_entry_df, f"{output}/fits", fmt="json")
    logger.info("fitted %s with held-out scores %s", model_path, metrics)
    return FitResult(predictions_df, model_path, metrics)


def load_latest_model(spark: SparkSession, output: str) -> PipelineModel:
    """Load the most recently saved model under `output`."""
    fits_df = spark.read.json(
        f"{output}/fits", schema="fitted_at timestamp, model_path string"
    )
    model_path = fits_df.dropna().agg(F.max_by("model_path", "fitted_at")).first()[0]
    if model_path is None:
        raise FileNotFoundError(f"no model has been saved under {output}")
    return PipelineModel.load(model_path)
