"""Queries for request forms, links, and resolving a submission's dataset and type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwarden.operators import forms, resolution
from sheetwarden.operators.skew import lookup_join
from sheetwarden.operators.submissions import (
    normalize_submissions,
    filter_processable,
    route_deliveries,
)
from sheetwarden.operators.triage import get_tickets_with_context, triage_deliveries
from sheetwarden.sources.warehouse import Warehouse


def first_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each issue's request form: its first listed form, provided that it was submitted."""
    request_forms = Warehouse(spark, data_dir)["issue_forms"].where(
        forms.is_request_form()
    )
    return request_forms.select("issue_id", "form_id", "form_name", "updated")


def form_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the answered questions of each request form, with choices decoded to their labels."""
    return forms.get_answered_questions(Warehouse(spark, data_dir)["issue_forms"])


def choice_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each choice selected on a request form, in selection order, with its label if any."""
    return forms.explode_selected_choices(Warehouse(spark, data_dir)["issue_forms"])


def answer_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each issue's answers by label and by question key."""
    return forms.index_answers(Warehouse(spark, data_dir)["issue_forms"])


def form_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the repository page, dataset type, resource link and action from each issue's form."""
    return forms.extract_issue_contexts(Warehouse(spark, data_dir)["issue_forms"])


def dataset_type_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the dataset type used to validate each processable delivery, and that type's source."""
    warehouse = Warehouse(spark, data_dir)
    submissions = filter_processable(route_deliveries(warehouse["queue_deliveries"]))
    with_context = lookup_join(
        submissions, get_tickets_with_context(warehouse), ["issue_key"]
    )
    resolved = resolution.with_dataset_type(with_context)
    return resolved.select("delivery_id", "issue_key", "dataset_type", "type_source")


def url_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each fetched URL and submitted secure link is allowed, and its log-safe form."""
    warehouse = Warehouse(spark, data_dir)
    submitted_links = normalize_submissions(warehouse["queue_deliveries"]).select(
        "secure_link"
    )
    fetched_links = warehouse["dataset_files"].select(F.col("url").alias("link"))
    links = fetched_links.union(submitted_links.where(F.col("secure_link") != ""))
    return resolution.check_links(links.distinct())


def link_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first workbook link from each repository page."""
    return resolution.extract_workbook_links(
        Warehouse(spark, data_dir)["resource_pages"]
    )


def source_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the dataset of each delivery on a known ticket: attachment, then page, then secure link."""
    warehouse = Warehouse(spark, data_dir)
    submissions = filter_processable(route_deliveries(warehouse["queue_deliveries"]))
    matched = triage_deliveries(submissions, warehouse).dropna(subset="issue_id")
    return matched.select(
        "delivery_id", "issue_key", "source_kind", "file_id", "file_name"
    )
