"""Predict which raw records a team will correct or remove."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetwarden.functions.cells import is_decimal, schema_violation, value_at
from sheetwarden.functions.columns import evaluate_once
from sheetwarden.models.training import FitResult, fit_risk_model, categorical_token
from sheetwarden.operators.cleaning import get_logged_records
from sheetwarden.operators.datasets import CLEAN, DATASET_KEY, RAW, Datasets
from sheetwarden.operators.skew import lookup_join
from sheetwarden.sources.warehouse import Warehouse
from sheetwarden.sources.workspace import materialize


def extract_record_features(datasets: Datasets) -> DataFrame:
    """Return each raw record with its file's `landed_at` and its cell categories as `tokens`.

    Each cell is categorized as blank, a violation of the clean sheet's spec, a number bucketed by
    magnitude, or text. The record ID is excluded from the features.
    """
    landing_times_df = datasets.files.select(*DATASET_KEY, "landed_at")
    raw_sheets_df = materialize(
        lookup_join(datasets.sole_sheets(RAW), landing_times_df, DATASET_KEY)
    )
    records_df = datasets.records(
        raw_sheets_df, record=F.struct("header", "cells", "key_index", "landed_at")
    )
    cells_df = records_df.select(
        "*", F.posexplode_outer("record.header").alias("index", "column_name")
    )
    is_feature = F.col("column_name").isNotNull() & (
        F.col("index") != F.col("record.key_index")
    )
    clean_specs_df = datasets.column_specs().where(F.col("sheet") == CLEAN)
    categorized_df = (
        lookup_join(cells_df, clean_specs_df, ["dataset_type", "column_name"])
        .withColumn("value", evaluate_once(value_at("index", "record.cells")))
        .withColumn("look", evaluate_once(F.when(is_feature, _cell_category())))
    )
    cell_tokens = F.array(
        categorical_token("cell", "column_name", "look"),
        categorical_token("any", "look"),
    )
    tokens = F.when(F.col("look").isNotNull(), cell_tokens)
    # A record's cells are still in the same partition, so this aggregation needs no extra shuffle.
    return (
        categorized_df.groupBy("record_id", *DATASET_KEY, "record.landed_at")
        .agg(F.flatten(F.collect_list(tokens)).alias("tokens"))
        .select("file_id", "record_id", "landed_at", "tokens")
    )


def _cell_category() -> Column:
    value = F.col("value")
    number = value.try_cast("double")
    log_bucket = F.floor(2 * F.log2(F.least(number, F.lit(1e18)) + 1)).cast("string")
    magnitude = F.when(
        is_decimal(value), F.when(number < 0, "negative").otherwise(log_bucket)
    )
    violation = schema_violation(value, F.col("data_type"), F.col("allowed"))
    return F.when(value.isNull(), "blank").otherwise(
        F.coalesce(violation, magnitude, F.lit("text"))
    )


def fit_correction_risk(
    warehouse: Warehouse, output: str, cutoff: datetime
) -> FitResult:
    """Train on the cleaning logs of files landed before `cutoff` and score later files' records."""
    datasets = Datasets.open(warehouse)
    corrected_df = get_logged_records(datasets.cleaning_log, "change", "remove")
    examples_df = (
        extract_record_features(datasets)
        .join(
            corrected_df.withColumn("corrected", F.lit(True)),
            ["file_id", "record_id"],
            "left",
        )
        .fillna({"corrected": False})
    )
    return fit_risk_model(
        materialize(examples_df), "corrected", F.col("landed_at") < cutoff, output
    )
