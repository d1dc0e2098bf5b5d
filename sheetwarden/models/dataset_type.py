"""Classify a dataset's type from its sheet names and headers."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IndexToString
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetwarden.functions.cells import index_of
from sheetwarden.functions.text import folded
from sheetwarden.models.training import (
    FitResult,
    Scores,
    save_model_and_metrics,
    categorical_token,
    build_classifier_stages,
)
from sheetwarden.operators.datasets import get_sheet_headers
from sheetwarden.operators.skew import lookup_join
from sheetwarden.sources.warehouse import Warehouse
from sheetwarden.sources.workspace import materialize

_NUM_FEATURES = 2**12


def extract_file_features(sheet_rows_df: DataFrame) -> DataFrame:
    """Return each file's hashed sheet names and column names as `tokens`."""
    column_tokens = F.transform(
        F.array_compact("header"), lambda name: categorical_token("column", name)
    )
    tokens = F.array_append(
        column_tokens, categorical_token("sheet", folded("sheet_name"))
    )
    # Hash before aggregating to bound the row size, even for extremely wide files.
    hashed_token = F.pmod(F.xxhash64("name"), F.lit(16 * _NUM_FEATURES)).cast("string")
    return (
        get_sheet_headers(sheet_rows_df)
        .select("file_id", F.explode(tokens).alias("name"))
        .groupBy("file_id")
        .agg(F.collect_set(hashed_token).alias("tokens"))
    )


def with_predicted_type(features_df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add `predicted_type` and `confidence` to the output of `extract_file_features`."""
    confidence = F.array_max(vector_to_array("probability")).alias("confidence")
    return model.transform(features_df).select(
        *features_df.columns, "predicted_type", confidence
    )


def fit_type_detector(warehouse: Warehouse, output: str, cutoff: datetime) -> FitResult:
    """Train on the declared types of files landed before `cutoff` and predict every file's type.

    Files whose declared type has no specs are `unlabelled`: they get predictions but are excluded
    from training and evaluation. The baseline always predicts the training set's majority class.
    """
    examples_df = materialize(_build_examples(warehouse, cutoff))
    train_df = examples_df.where(F.col("data_split") == "train")
    # Safe to collect: every training type has specs, so the spec table bounds the row count.
    type_counts = train_df.groupBy("declared_type").count().collect()
    types = [
        name for name, _ in sorted(type_counts, key=lambda row: (-row["count"], row[0]))
    ]
    majority_type = F.lit(types[0] if types else None).cast("string")

    if len(types) > 1:
        label = index_of(F.lit(types), F.col("declared_type"))
        stages = [
            *build_classifier_stages(_NUM_FEATURES, regularization=0.01, iterations=10),
            IndexToString(
                inputCol="prediction", outputCol="predicted_type", labels=types
            ),
        ]
        model = Pipeline(stages=stages).fit(train_df.withColumn("label", label))
        predictions_df = with_predicted_type(examples_df, model)
    else:
        model = None
        confidence = F.when(majority_type.isNotNull(), 1.0)
        predictions_df = examples_df.withColumns(
            {"predicted_type": majority_type, "confidence": confidence}
        )

    def compute_metrics() -> Scores:
        declared_type = F.col("declared_type")
        metrics_df = predictions_df.where(F.col("data_split") == "test").agg(
            F.avg((declared_type == F.col("predicted_type")).cast("int")).alias(
                "accuracy"
            ),
            F.avg((declared_type == majority_type).cast("int")).alias(
                "baseline_accuracy"
            ),
        )
        return metrics_df.first().asDict()

    return save_model_and_metrics(
        predictions_df.drop("tokens"), model, compute_metrics, output
    )


def _build_examples(warehouse: Warehouse, cutoff: datetime) -> DataFrame:
    spec_types_df = warehouse["dataset_specs"].select(
        "dataset_type", F.lit(True).alias("has_specs")
    )
    files_df = lookup_join(
        warehouse["dataset_files"], spec_types_df.distinct(), ["dataset_type"]
    )
    split = (
        F.when(F.col("has_specs").isNull(), "unlabelled")
        .when(F.col("landed_at") < cutoff, "train")
        .otherwise("test")
    )
    return files_df.join(
        extract_file_features(warehouse["sheet_rows"]), "file_id"
    ).select(
        "file_id",
        F.col("dataset_type").alias("declared_type"),
        split.alias("data_split"),
        "tokens",
    )
