"""Invariant checks for columns that have no single expected value."""

import json

import pytest

from tests.brute_force import datasets, intake, runs, service
from tests.brute_force.common import group_by, load_tables

pytestmark = pytest.mark.parametrize("folder", ["odd", "sample"])


@pytest.fixture
def rows(result_of, folder):
    return lambda query: result_of(query, folder).to_pylist()


@pytest.fixture
def tables(folders, folder):
    return load_tables(folders[folder])


def find_nodes(tree, node_type):
    matches = [tree] if tree["type"] == node_type else []
    children = [*tree.get("content", []), *tree.get("marks", [])]
    return matches + [
        node for child in children for node in find_nodes(child, node_type)
    ]


def extract_texts(tree):
    return [node["text"] for node in find_nodes(tree, "text")]


def test_reject_reason_is_set_iff_submission_is_invalid(rows):
    for row in rows("submission_normalize"):
        assert (row["reject_reason"] is None) if row["valid"] else row["reject_reason"]


def test_issue_has_at_most_one_unforced_report(rows):
    for row in rows("submission_worker_stream"):
        assert row["reports"] - row["forced_reports"] in (0, 1)
        assert (row["reports"] > 0) == row["published"]


def test_comments_include_all_run_details(rows, tables):
    runs_by_id = {run.run_id: run for run in runs.runs(tables)}
    links_by_run = group_by(runs.doc_links(tables), lambda link: link[0])
    for row in rows("comment_document"):
        run, tree = runs_by_id[row["run_id"]], json.loads(row["comment_json"])
        assert (tree["version"], tree["type"]) == (1, "doc")
        assert all(extract_texts(tree))
        assert row["verdict"] in extract_texts(tree["content"][0])[0]

        table = [
            extract_texts(table_row) for table_row in find_nodes(tree, "tableRow")
        ][1:]
        counts = runs.rule_table(run)
        assert table == [
            [rule or "(unnamed)", label, str(n)] for _, rule, label, n, _ in counts
        ]

        _, validation_date, _, validator_version, spec_version = run.metadata
        summary_texts = [row["action_text"], row["resource_text"], row["type_text"]]
        _, _, size = runs.route(tables, run)
        expected_texts = [
            *summary_texts,
            *runs.get_cleanly_passed_rules(run),
            validation_date,
            validator_version,
            spec_version,
            size,
        ]
        assert all(
            text in " ".join(extract_texts(tree)) for text in expected_texts if text
        )
        urls = [node["attrs"]["href"] for node in find_nodes(tree, "link")]
        help_urls = [url for url in urls if url != row["resource_text"]]
        assert help_urls == [link[3] for link in links_by_run[run.run_id]]


def test_outbox_bodies_match_comments_and_notices(rows, tables):
    comments = {
        str(row["run_id"]): row["comment_json"] for row in rows("comment_document")
    }
    notices = {
        (kind, ref): text for ref, kind, _, _, text in intake.failure_notices(tables)
    }
    for item in rows("publish_outbox"):
        if item["kind"] == "report":
            assert item["body"] is None
        elif item["kind"] == "comment":
            assert item["body"] == comments[item["source_ref"]]
        else:
            assert extract_texts(json.loads(item["body"])) == [
                notices[item["kind"], item["source_ref"]]
            ]


def test_audit_timestamps_are_non_decreasing(rows):
    for events in group_by(
        rows("run_audit"), lambda event: event["delivery_id"]
    ).values():
        timestamps = [
            event["logged_at"] for event in sorted(events, key=lambda e: e["stage_no"])
        ]
        assert None not in timestamps and timestamps == sorted(timestamps)


def test_latency_quantile_rank_error_is_within_one_percent(rows, tables):
    durations = service.durations(tables)
    for row in rows("latency_quantiles"):
        samples = durations[row["log_month"], row["logger"], row["message"]]
        estimates = {0.5: row["p50_ms"], 0.95: row["p95_ms"], 0.99: row["p99_ms"]}
        for quantile, estimate in estimates.items():
            assert estimate in samples
            assert (
                sum(x < estimate for x in samples)
                <= (quantile + 0.01) * len(samples) + 1
            )
            assert (
                sum(x <= estimate for x in samples)
                >= (quantile - 0.01) * len(samples) - 1
            )


def test_distinct_estimates_are_within_five_percent(rows, tables):
    values_by_column = datasets.collect_column_values(tables)
    for row in rows("column_distinct_estimates"):
        exact = len(
            set(values_by_column[row["dataset_type"], row["sheet"], row["column_name"]])
        )
        assert abs(row["distinct_estimate"] - exact) <= max(2, 0.05 * exact)
        assert 1 <= row["distinct_estimate"] <= row["filled_cells"]


def test_predictions_are_probabilities(rows):
    assert all(0 <= row["risk"] <= 1 for row in rows("run_failure_risk"))
    assert all(0 <= row["risk"] <= 1 for row in rows("record_correction_risk"))
    files = rows("dataset_type_detect")
    train_labels = {
        row["declared_type"] for row in files if row["data_split"] == "train"
    }
    assert all(
        row["predicted_type"] in train_labels and 0 <= row["confidence"] <= 1
        for row in files
    )


def test_exported_files_are_not_empty(rows):
    assert all(row["size_bytes"] > 0 for row in rows("workbook_export"))
