"""Queries for trends, data profiling, dataset lineage and predictions."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from sheetwarden.analytics import lineage, profiling, runs, service
from sheetwarden.analytics.spec_grouping import assign_sheets
from sheetwarden.analytics.spec_proposals import propose_columns
from sheetwarden.models.dataset_type import fit_type_detector
from sheetwarden.models.record_correction import fit_correction_risk
from sheetwarden.models.run_failure import fit_failure_risk
from sheetwarden.operators.datasets import Datasets
from sheetwarden.operators.publishing import route_reports
from sheetwarden.operators.responses import parse_runs
from sheetwarden.operators.submissions import filter_accepted, validate_requests
from sheetwarden.plans.validation import open_datasets
from sheetwarden.sources.warehouse import Warehouse
from sheetwarden.sources.workspace import create_scratch_folder

# Models are trained on data before this timestamp and evaluated on the rest.
TRAINING_CUTOFF = datetime(2026, 5, 15, tzinfo=UTC)


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_runs(Warehouse(spark, data_dir)["validator_responses"])


def _load_datasets(spark: SparkSession, data_dir: str) -> Datasets:
    return Datasets.open(Warehouse(spark, data_dir)).materialized()


def rule_failure_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top failing rules per week and dataset type, with the previous week's rate."""
    return runs.weekly_rule_failures(_runs(spark, data_dir))


def resubmission_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return what each resubmission fixed, broke or left failing."""
    return runs.compare_consecutive_runs(_runs(spark, data_dir))


def time_to_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attempts and hours that tickets need to pass, by month of first attempt."""
    return runs.attempts_until_pass(_runs(spark, data_dir))


def project_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pass rates, errors and undelivered reports per project and month, with totals."""
    service_desks = Warehouse(spark, data_dir)["service_desks"]
    return runs.compute_project_metrics(
        route_reports(_runs(spark, data_dir), service_desks)
    )


def failing_rule_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of rules that frequently fail together, suggesting a common root cause."""
    return runs.find_frequent_failure_sets(_runs(spark, data_dir))


def request_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wait time from each accepted request to the next run on its ticket."""
    warehouse = Warehouse(spark, data_dir)
    requests = filter_accepted(validate_requests(warehouse["webhook_requests"]))
    return service.match_requests_to_runs(requests, warehouse["validator_responses"])


def queue_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak queue depth per hour and the worker count the scaling rule would request."""
    return service.hourly_backlog(Warehouse(spark, data_dir)["queue_deliveries"])


def dataset_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each version of a ticket's clean data with the previous version."""
    return lineage.compare_versions(_load_datasets(spark, data_dir))


def reused_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find datasets that contain records first submitted on another ticket."""
    return lineage.find_reused_records(_load_datasets(spark, data_dir))


def dataset_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group datasets into families of versions and follow-ups based on shared records."""
    return lineage.group_related_datasets(_load_datasets(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of every extracted sheet."""
    return profiling.profile_columns(Warehouse(spark, data_dir)["sheet_rows"])


def column_distinct_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of each spec column across all datasets."""
    return profiling.estimate_distinct_values(_load_datasets(spark, data_dir))


def frequent_bad_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top invalid values, such as placeholders, that cause most schema violations."""
    return profiling.common_bad_values(_load_datasets(spark, data_dir))


def _load_datasets_without_spec(spark: SparkSession, data_dir: str) -> Datasets:
    warehouse = Warehouse(spark, data_dir)
    files = warehouse["dataset_files"].join(
        warehouse["dataset_specs"], "dataset_type", "left_anti"
    )
    return open_datasets(warehouse, files)


def spec_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each sheet of the datasets without a spec to a proposed dataset type and sheet."""
    return assign_sheets(_load_datasets_without_spec(spark, data_dir)).drop("alias")


def spec_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer specs for datasets that have none, listing every observed column with its support."""
    datasets = _load_datasets_without_spec(spark, data_dir)
    return propose_columns(datasets, assign_sheets(datasets))


def dataset_type_detect(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict each dataset's type from its sheets and return it with the declared type."""
    output = create_scratch_folder(spark, "model")
    return fit_type_detector(Warehouse(spark, data_dir), output, cutoff).predictions


def run_failure_risk(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Return the predicted failure risk and actual outcome of each run after the cutoff."""
    fit = fit_failure_risk(
        Warehouse(spark, data_dir), create_scratch_folder(spark, "model"), cutoff
    )
    return fit.predictions.drop("finished_at")


def record_correction_risk(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Return the predicted correction risk and actual outcome of each raw record after the cutoff."""
    fit = fit_correction_risk(
        Warehouse(spark, data_dir), create_scratch_folder(spark, "model"), cutoff
    )
    return fit.predictions.drop("landed_at")
