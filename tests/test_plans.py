"""Tests for physical plan properties needed to scale to large inputs."""

import re

import pytest
from pyspark.sql import functions as F

from sheetwarden import Warehouse
from sheetwarden.operators import responses
from sheetwarden.operators.datasets import Datasets
from sheetwarden.operators.rule_packs import LIMITS_SCHEMA, extended_rules
from sheetwarden.operators.validation import find_violations
from tests.comparing import QUERIES


@pytest.fixture
def plan_of(cluster_like, folders):
    cluster_like.conf.set("spark.sql.maxMetadataStringLength", "2000")

    def get_plan(query):
        df = QUERIES[query](cluster_like, folders["large"])
        return df._jdf.queryExecution().executedPlan().toString()

    return get_plan


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        ("submission_normalize", 0),
        ("form_answers", 0),
        ("link_extract", 0),
        ("message_route", 1),
        ("latest_dataset", 1),
        ("rule_counts", 1),
        ("detail_budget", 1),
        # One shuffle to deduplicate before the Python pass, and one to apply the row budget after it.
        ("detail_union", 2),
        ("finding_summary", 1),
    ],
)
def test_number_of_shuffles(plan_of, query, shuffles):
    assert plan_of(query).count("Exchange ") == shuffles


@pytest.mark.parametrize(
    "query",
    ["source_resolve", "comment_document", "check_cleaning_log", "column_profile"],
)
def test_queries_use_equi_joins_and_stay_in_the_jvm(plan_of, query):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|Python|InArrow", plan_of(query)
    )


@pytest.mark.parametrize("query", ["freshness_guard", "doc_links", "latency_quantiles"])
def test_json_is_parsed_once_despite_filters(plan_of, query):
    assert plan_of(query).count("parseJson") == 1


@pytest.mark.parametrize(
    ("query", "unread"),
    [
        ("source_resolve", "workbook"),
        ("source_resolve", "display_name"),
        ("issue_lookup", "issue_fields"),
        ("publish_route", "response:"),
        ("check_duplicate_sheets", "cells"),
    ],
)
def test_scans_prune_large_columns(plan_of, query, unread):
    scans = re.findall(r"ReadSchema: .*", plan_of(query))
    assert scans and not any(unread in scan for scan in scans)


def test_column_profile_scans_rows_once(plan_of):
    plan = plan_of("column_profile")
    assert (plan.count("FileScan"), plan.count("Exchange ")) == (1, 4)


def test_all_rules_share_one_scan_and_shuffle_of_the_rows(cluster_like, odd):
    datasets = Datasets.open(Warehouse(cluster_like, odd.root)).materialized()
    violations_df = find_violations(
        datasets, extended_rules(cluster_like.createDataFrame([], LIMITS_SCHEMA))
    )
    violations_df.collect()
    final_plan = (
        violations_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert len(re.findall(r"FileScan .*cells#", final_plan)) == 1


def test_duplicates_and_responses_without_details_skip_python_udf(spark, monkeypatch):
    input_count = spark.sparkContext.accumulator(0)
    extract_details = responses._RAW_JSON_EXTRACTORS["detail_table"]
    counting_udf = F.udf(lambda text: input_count.add(int(text is not None)) or text)
    monkeypatch.setitem(
        responses._RAW_JSON_EXTRACTORS,
        "probe",
        lambda text: extract_details(counting_udf(text)),
    )
    detailed_response = '{"errors": [{"rule": "R", "details": {"row": [1]}}]}'
    rows = [(1, detailed_response, "")] * 3 + [
        (2, '{"errors": [{"rule": "R"}]}', ""),
        (3, "{", ""),
    ]
    responses_df = spark.createDataFrame(
        rows, "run_id bigint, response string, dataset_type string"
    )
    assert (
        len(responses.parse_runs(responses_df, ["probe"]).collect()) == 3
        and input_count.value == 1
    )
