"""Tests for Stupid Backoff scoring against a dictionary-based reference implementation."""

from collections import Counter

import pytest

from sheetwarden.llm import queries
from sheetwarden.llm.backoff import NgramCounts, count_ngrams, ngram_id, score_documents
from tests.llm.brute_force import compute_backoff_scores
from tests.llm.corpus import make_edge_case_rows, make_row


def assert_scores(actual, rows, training_texts=None, order=3, backoff=0.4):
    scores = compute_backoff_scores(
        [text for _, text, *_ in rows], training_texts, order, backoff
    )
    expected = [
        (str(row[0]), n, matched, total)
        for row, (n, total, matched) in zip(rows, scores)
    ]
    actual = sorted(
        (str(doc_id), n, list(matched), total) for doc_id, n, total, matched in actual
    )
    assert actual == [
        (*exact_fields, pytest.approx(total))
        for *exact_fields, total in sorted(expected)
    ]


def test_query_matches_brute_force(spark, sample_dir, sample_rows):
    result = queries.backoff_scores(spark, sample_dir).collect()
    assert_scores([(*row[:3], row[4:]) for row in result], sample_rows)


def test_edge_cases_match_brute_force_across_blocks_and_partitions(odd_docs):
    result = score_documents(
        odd_docs, order=4, block_bytes=1000, partition_words=3000
    ).collect()
    assert_scores([row[:4] for row in result], make_edge_case_rows(), order=4)
    assert all((row.perplexity is None) == (row.n_words == 0) for row in result)


@pytest.mark.parametrize(
    "training", [make_edge_case_rows()[:66], []], ids=["some", "none"]
)
def test_scores_with_separate_training_corpus(documents, odd_docs, training):
    result = score_documents(
        odd_docs, documents(training), 2, 0.5, partition_words=500
    ).collect()
    texts = [text for _, text, *_ in training]
    assert_scores(
        [row[:4] for row in result], make_edge_case_rows(), texts, order=2, backoff=0.5
    )


@pytest.mark.parametrize(
    "training", [None, make_edge_case_rows()[:66]], ids=["itself", "another corpus"]
)
def test_tree_aggregation_matches_brute_force(documents, odd_docs, training):
    size_options = {"block_bytes": 1000, "partition_words": 12_000, "team_blocks": 5}
    result = score_documents(
        odd_docs, training and documents(training), 2, **size_options
    ).collect()
    texts = training and [text for _, text, *_ in training]
    assert_scores([row[:4] for row in result], make_edge_case_rows(), texts, order=2)


@pytest.mark.parametrize("rows", [[], [make_row(1, None)]], ids=["no rows", "no words"])
def test_scoring_handles_corpus_without_words(documents, rows):
    assert_scores([row[:4] for row in score_documents(documents(rows)).collect()], rows)


def test_count_table_has_one_row_per_ngram(documents):
    texts = ["The cat  the CAT\nsat", "the cat", "the cat", "É", None, " "]
    counts = count_ngrams(
        documents([make_row(1, text) for text in texts]), block_bytes=1
    )
    expected = Counter(
        (length, ngram_id(b" ".join(words[start : start + length]).decode()))
        for words in ((text or "").encode().lower().split() for text in texts)
        for length in (1, 2, 3)
        for start in range(len(words) - length + 1)
    )
    assert sorted(counts.table.collect()) == sorted(
        (*key, n) for key, n in expected.items()
    )


@pytest.mark.parametrize("team_blocks", [5, 1000])
def test_scores_from_merged_and_reloaded_counts_match_brute_force(
    spark, documents, odd_docs, output, team_blocks
):
    training = make_edge_case_rows()[:66]
    partial_counts = count_ngrams(documents(training[:30]), 2), count_ngrams(
        documents(training[30:]), 3
    )
    (partial_counts[0] + partial_counts[1]).save(output)
    size_options = {
        "block_bytes": 1000,
        "partition_words": 12_000,
        "team_blocks": team_blocks,
    }
    result = score_documents(
        odd_docs, NgramCounts.load(spark, output), 2, **size_options
    ).collect()
    texts = [text for _, text, *_ in training]
    assert_scores([row[:4] for row in result], make_edge_case_rows(), texts, order=2)


def test_empty_counts_treat_words_as_unseen_and_reject_higher_order(
    spark, documents, output
):
    count_ngrams(documents([]), order=2).save(output)
    counts = NgramCounts.load(spark, output)
    rows = [make_row(1, "a b")]
    result = score_documents(documents(rows), counts, order=2).collect()
    assert_scores([row[:4] for row in result], rows, [], order=2)
    with pytest.raises(ValueError, match="order 2"):
        score_documents(documents(rows), counts, order=3)
