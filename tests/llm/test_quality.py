"""Quality classifier tests: held-out accuracy, pairwise training, quantile cutoff, edge cases."""

import itertools
import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import regex

from sheetwarden.llm import quality, queries
from sheetwarden.llm.quality import fit_labels, fit_preferences, score_quality
from tests.llm.corpus import make_edge_case_rows, generate_text, make_row

LABELS_SCHEMA = "doc_id bigint, quality int"


def spoiled(text):
    # Synthetic low-quality text for testing.
    return text.upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(10)
    pairs = [
        (generate_text(rng, 1 + n % 9), spoiled(generate_text(rng, 1 + n % 7)))
        for n in range(60)
    ]
    pairs.append((None, ""))
    return fit_preferences(spark.createDataFrame(pairs, "better string, worse string"))


def test_held_out_labels_are_predicted(spark, sample_dir, sample_rows):
    labels = dict(
        queries.read_table(spark, sample_dir, "labels").drop("toxic").collect()
    )
    result = queries.document_quality(spark, sample_dir).collect()
    assert len(result) == len(sample_rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in result
    )
    for label in (0, 1):
        held_out_rows = [
            row for row in result if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= 0.9


def compute_reference_statistics(text):
    data = text.encode()
    words = [word.decode() for word in data.split()]
    lines = list(filter(None, text.split("\n")))

    def fraction(flags):
        return np.mean(list(flags) or [0])

    def duplicate_ngram_fraction(items, n):
        ngrams = list(zip(*(items[offset:] for offset in range(n))))
        return 1 - len(set(ngrams)) / len(ngrams) if ngrams else 0

    return [
        *(
            fraction(chr(byte) in byte_class for byte in data)
            for byte_class in quality._BYTE_CLASSES
        ),
        *(
            fraction(bool(regex.search(pattern, word)) for word in words)
            for pattern in quality._WORD_PATTERNS
        ),
        *np.log1p(
            [
                len(words),
                len(data) / max(len(words), 1),
                len(words) / max(len(lines), 1),
            ]
        ),
        math.log1p(len(set(words))) / math.log1p(max(len(words), 1)),
        (max(Counter(words).values(), default=1) - 1) / max(len(words), 1),
        *(
            duplicate_ngram_fraction(*args)
            for args in [(words, 2), (words, 5), (lines, 1)]
        ),
        fraction(line.rstrip(" \t\f\r").endswith(tuple(".!?\"'")) for line in lines),
    ]


def test_query_scores_and_cutoff_match_reference_implementation(spark, saved, odd_docs):
    labels = [(n, 1) for n in range(30)] + [
        (n, 0) for n in (112, 120, 123, 124, 131, 132)
    ]
    result = queries.document_quality(
        spark,
        saved(
            make_edge_case_rows(), labels=spark.createDataFrame(labels, LABELS_SCHEMA)
        ),
    )
    train_labels = [label for label in labels if zlib.crc32(str(label[0]).encode()) % 5]
    model = fit_labels(odd_docs, spark.createDataFrame(train_labels, LABELS_SCHEMA))

    def compute_logit(text):
        total, weights = model.bias, iter(model.weights)
        for value, knots in zip(
            compute_reference_statistics(text or ""), model.knots, strict=True
        ):
            for (low, high), weight in zip(itertools.pairwise(knots), weights):
                total += (
                    weight * np.clip((value - low) / (high - low), 0, 1)
                    if high > low
                    else 0
                )
        return total

    logits = [
        (compute_logit(text), doc_id) for doc_id, text, *_ in make_edge_case_rows()
    ]
    ranked = sorted(logits, key=lambda pair: pair[0])
    actual = sorted(result.collect(), key=lambda row: row.score)
    assert Counter(row.doc_id for row in actual[:20]) == Counter(
        pair[1] for pair in ranked[:20]
    )
    shift = math.log(actual[0].score / (1 - actual[0].score)) - ranked[0][0]
    expected = [1 / (1 + math.exp(-logit - shift)) for logit, _ in ranked]
    # Word n-grams are compared by 32-bit hash, and two of them collide in the longest text.
    assert [row.score for row in actual] == pytest.approx(expected, rel=1e-5)
    num_rejected = sum(not row.predicted for row in actual)
    assert abs(num_rejected - sum(1 / (1 + math.exp(pair[0])) for pair in ranked)) <= 1


def test_weights_minimise_pairwise_logistic_loss():
    rng = np.random.default_rng(1)
    better, worse = (
        rng.normal(mean, 1, (80, quality._NUM_STATISTICS)) for mean in (0.3, 0)
    )
    model = quality._fit_pairwise_model(better, worse)
    differences = quality._build_spline_features(
        better, model.knots
    ) - quality._build_spline_features(worse, model.knots)
    weights = np.zeros(len(model.weights))
    for _ in range(5000):
        weights += 0.01 * (
            differences.T @ (1 / (1 + np.exp(differences @ weights))) - weights
        )
    assert weights == pytest.approx(model.weights, abs=1e-4)


def test_unseen_documents_are_ranked_by_preference_and_thresholded_at_quantile(
    documents, model
):
    rng = random.Random(11)
    rows = [
        make_row(n, (spoiled if n < 10 else str)(generate_text(rng, 5)))
        for n in range(40)
    ]
    result = score_quality(documents(rows), model, reject_share=0.25).collect()
    assert {row.doc_id for row in result if not row.quality.passed} == set(range(10))
    scores = [
        row.quality.score
        for row in sorted(result, key=lambda row: row.quality.strength)
    ]
    assert scores == sorted(scores)


def test_rows_tied_at_threshold_get_same_prediction(documents, model):
    docs = documents([make_row(n, "All the same.") for n in range(4)])
    for reject_share, passed in ((0.5, True), (0.75, False)):
        result = score_quality(docs, model, reject_share).collect()
        assert {row.quality.passed for row in result} == {passed}


def test_ignores_invalid_labels_and_scores_all_edge_case_rows(spark, odd_docs):
    labels = [(n, 1) for n in range(20)] + [
        (131, 0),
        (132, 0),
        (120, 0),
        (140, 1),
        (141, 1),
    ]
    ignored = [(None, 1), (30, None), (31, 7), (32, 0), (32, 1), (999, 0), (0, 1)]
    label_dfs = (
        spark.createDataFrame(rows, LABELS_SCHEMA)
        for rows in (labels, labels + ignored)
    )
    models = [fit_labels(odd_docs, labels_df) for labels_df in label_dfs]
    assert np.array_equal(models[0].weights, models[1].weights)

    result = score_quality(odd_docs, models[1]).collect()
    assert sorted((row[:5] for row in result), key=repr) == sorted(
        make_edge_case_rows(), key=repr
    )
    assert all(
        0 <= row.quality.score <= 1 and row.score == "own score" for row in result
    )
    scores = {row.text or "": row.quality.score for row in result}
    assert all(row.quality.score == scores[row.text or ""] for row in result)


def test_no_training_pairs_passes_all_rows_and_empty_input_stays_empty(
    spark, documents
):
    docs = documents([make_row(1, "One."), make_row(2, None)])
    model = fit_labels(docs, spark.createDataFrame([(1, 1)], LABELS_SCHEMA))
    predictions = [tuple(row.quality) for row in score_quality(docs, model).collect()]
    assert predictions == [(0, pytest.approx(0.5), True)] * 2
    model = fit_labels(documents([]), spark.createDataFrame([], LABELS_SCHEMA))
    assert score_quality(documents([]), model).collect() == []
