"""Tests that models beat chance on held-out data, avoid leakage and handle insufficient training data."""

from collections import Counter

import pytest

from sheetwarden import Warehouse
from sheetwarden.models.dataset_type import fit_type_detector
from sheetwarden.models.record_correction import extract_record_features
from sheetwarden.models.run_failure import extract_run_features, fit_failure_risk
from sheetwarden.models.training import load_latest_model, with_risk
from sheetwarden.operators.datasets import Datasets
from sheetwarden.operators.responses import parse_runs
from sheetwarden.queries.analytics import TRAINING_CUTOFF
from tests.comparing import assert_same_rows, collect_rows
from tests.odd_tables import at, finding, response, run, sheet_rows


def area_under_roc(rows, label_col):
    positive_scores = [row["risk"] for row in rows if row[label_col]]
    negative_scores = [row["risk"] for row in rows if not row[label_col]]
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2
        for pos in positive_scores
        for neg in negative_scores
    )
    return u_statistic / (len(positive_scores) * len(negative_scores))


def test_type_detection_halves_baseline_errors(result_of):
    files = result_of("dataset_type_detect", "sample").to_pylist()
    train_counts = Counter(
        file["declared_type"] for file in files if file["data_split"] == "train"
    )
    held_out = [file for file in files if file["data_split"] == "test"]
    model_errors = sum(
        file["declared_type"] != file["predicted_type"] for file in held_out
    )
    baseline_errors = sum(
        file["declared_type"] != train_counts.most_common(1)[0][0] for file in held_out
    )
    assert 2 * model_errors <= baseline_errors


def test_correction_risk_ranks_held_out_records(result_of):
    records = result_of("record_correction_risk", "sample").to_pylist()
    assert area_under_roc(records, "corrected") >= 0.7


def test_failure_risk_ranks_held_out_runs_and_saved_model_reproduces_scores(
    spark, folders, output
):
    warehouse = Warehouse(spark, folders["large"])
    fit = fit_failure_risk(warehouse, output, TRAINING_CUTOFF)
    exact_auc = area_under_roc(fit.predictions.collect(), "failed")
    assert exact_auc >= 0.58
    assert fit.scores["area_under_roc"] == pytest.approx(exact_auc, abs=0.01)

    features_df = extract_run_features(parse_runs(warehouse["validator_responses"]))
    features_df = features_df.where(features_df["finished_at"] >= TRAINING_CUTOFF)
    rescored_df = with_risk(features_df, load_latest_model(spark, output))
    assert_same_rows(
        *(
            collect_rows(df.select("run_id", "risk"))
            for df in (rescored_df, fit.predictions)
        )
    )


def test_run_features_do_not_leak_own_or_unfinished_run_outcomes(table):
    def get_third_run_tokens(*failures):
        rows = [
            run(
                n,
                response(not failed, errors=[finding("R")] * failed),
                finished_at=at(minute),
            )
            for n, (minute, failed) in enumerate(
                zip([0, 1, 1, 2], failures, strict=True)
            )
        ]
        features_df = extract_run_features(
            parse_runs(table("validator_responses", rows))
        )
        return features_df.where("attempt_no = 3").first()["tokens"]

    all_failed_tokens = get_third_run_tokens(True, True, True, True)
    assert get_third_run_tokens(True, False, False, False) == all_failed_tokens
    assert get_third_run_tokens(False, True, True, True) != all_failed_tokens


def test_record_features_use_raw_cells_and_exclude_record_id(odd, table):
    raw_sheet = [
        ["hh_size", "uuid", "water"],
        ["3", "1", "Tap"],
        ["3", "other", " Tap"],
        ["-99", "2"],
    ]
    rows_df = table("sheet_rows", sheet_rows({1: {"raw_data": raw_sheet}}))
    datasets = Datasets.open(odd.with_tables(sheet_rows=rows_df))
    tokens = {
        row["record_id"]: set(row["tokens"])
        for row in extract_record_features(datasets).collect()
    }
    assert tokens["1"] == tokens["other"] >= {"cell=water=not_allowed"}
    assert tokens["2"] == {
        "cell=hh_size=negative",
        "any=negative",
        "cell=water=blank",
        "any=blank",
    }


def test_empty_training_set_produces_no_model(odd, output):
    cutoff = at(days=-1)
    risk_fit = fit_failure_risk(odd, output, cutoff)
    assert risk_fit.model_path is None
    assert collect_rows(risk_fit.predictions.select("risk").distinct()) == [(0.5,)]
    predictions_df = fit_type_detector(odd, output, cutoff).predictions
    assert collect_rows(
        predictions_df.select("predicted_type", "confidence").distinct()
    ) == [(None, None)]
    with pytest.raises(FileNotFoundError):
        load_latest_model(odd.spark, output)


def test_single_training_class_is_always_predicted(odd, output):
    predictions_df = fit_type_detector(odd, output, at(hours=1)).predictions
    assert collect_rows(
        predictions_df.select("predicted_type", "confidence").distinct()
    ) == [("msna", 1.0)]
