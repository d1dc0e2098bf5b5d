"""Tests for BM25 search against brute-force scoring of every query-document pair."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sheetwarden.llm import lexical_search, queries
from sheetwarden.llm.lexical_search import (
    Bm25,
    index_documents,
    top_k_with_early_termination,
    search_index,
)
from sheetwarden.sources.workspace import scratch_scope
from tests.llm.corpus import (
    make_oversized_row,
    make_edge_case_rows,
    generate_text,
    make_row,
)


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def find_top_bm25_matches(query_rows, rows, k, k1=8, b=90):
    docs = [
        (doc_id, Counter(terms))
        for doc_id, text, *_ in rows
        if (terms := tokenize(text))
    ]
    total_terms = sum(counts.total() for _, counts in docs)
    doc_freqs = Counter(term for _, counts in docs for term in counts)
    norms = [
        100 - b + b * counts.total() * len(docs) // total_terms for _, counts in docs
    ]
    for query_id, text in set(query_rows):
        idf = {
            term: math.floor(
                1000 * math.log((2 * len(docs) + 2) / (2 * doc_freqs[term] + 1))
            )
            for term in tokenize(text)
        }
        scored_docs = []
        for (doc_id, tf), norm in zip(docs, norms):
            matched_terms = idf.keys() & tf.keys()
            score = sum(
                idf[t] * (10**9 * tf[t] // (1000 * tf[t] + k1 * norm))
                for t in matched_terms
            )
            scored_docs += [(-score, doc_id is None, doc_id or 0, doc_id)] * (score > 0)
        for rank, (score, *_, doc_id) in enumerate(
            sorted(scored_docs, key=lambda entry: entry[:3])[:k], 1
        ):
            yield query_id, rank, doc_id, -score


def make_edge_case_queries():
    rng = random.Random(8)
    rows = make_edge_case_rows()
    texts = [generate_text(rng, 1, lang) for lang in ("aa", "bb", "cc") * 4]
    texts += [
        None,
        "",
        "?!",
        "unheard",
        "AB ab aB",
        "İß 😀 we'll",
        "a" * 20_000,
        generate_text(rng, 400),
    ]
    query_rows = list(enumerate([*texts, rows[64][1], rows[66][1]]))
    return [*query_rows, query_rows[0], (0, "12345"), (None, "ka lo")]


def to_posting_arrays(lists):
    sorted_lists = [
        sorted(impacts.items(), key=lambda posting: -posting[1]) for impacts in lists
    ]
    docs, impacts = np.array(
        [posting for postings in sorted_lists for posting in postings]
    ).T
    end_offsets = np.cumsum([len(postings) for postings in sorted_lists])
    return (
        docs,
        impacts,
        end_offsets - [len(postings) for postings in sorted_lists],
        end_offsets,
    )


POSTINGS = st.dictionaries(st.integers(0, 24), st.integers(0, 4), min_size=1)


@given(st.lists(POSTINGS, min_size=1, max_size=5), st.integers(1, 6), st.integers(1, 9))
def test_early_termination_matches_exhaustive_top_k(lists, k, min_score):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(lexical_search, "_FIRST_READ", 1)
        ranking = top_k_with_early_termination(*to_posting_arrays(lists), 25, k)
        pruned_ranking = top_k_with_early_termination(
            *to_posting_arrays(lists), 25, k, min_score
        )
    scores = sum(map(Counter, lists), Counter())
    expected = sorted(scores.items(), key=lambda entry: (-entry[1], entry[0]))[:k]
    assert list(zip(ranking.docs.tolist(), ranking.scores.tolist())) == expected
    expected_pruned = [(doc, score) for doc, score in expected if score >= min_score]
    assert (
        list(zip(pruned_ranking.docs.tolist(), pruned_ranking.scores.tolist()))
        == expected_pruned
    )


def test_shard_scan_terminates_early_when_min_score_is_unreachable():
    rng = random.Random(9)
    posting_arrays = to_posting_arrays(
        [{doc: 10**6 // rng.randint(9, 999) for doc in range(9000)} for _ in "abcd"]
    )
    baseline = top_k_with_early_termination(*posting_arrays, 9000, 10)
    pruned = top_k_with_early_termination(
        *posting_arrays, 9000, 10, floor=2 * int(baseline.scores[0])
    )
    assert not len(pruned.docs) and 10 * pruned.postings_read < baseline.postings_read


def test_posting_scan_terminates_early_for_common_terms():
    common_postings = {doc: 10_000 - doc for doc in range(10_000)}
    ranking = top_k_with_early_termination(
        *to_posting_arrays([common_postings, common_postings, {70: 10**6, 3: 10**6}]),
        10_000,
        3,
    )
    assert ranking.docs.tolist() == [3, 70, 0] and ranking.postings_read < 500


def test_query_matches_brute_force_on_edge_cases(spark, saved):
    rows = [*make_edge_case_rows(), make_oversized_row()]
    benchmark_df = spark.createDataFrame(
        make_edge_case_queries(), "item_id long, text string"
    )
    conflicting_columns = {
        name: F.lit("own") for name in ("id", "query", "term", "score", "doc_id")
    }
    result = queries.benchmark_matches(
        spark, saved(rows, benchmark=benchmark_df.withColumns(conflicting_columns))
    )
    assert Counter(map(tuple, result.collect())) == Counter(
        find_top_bm25_matches(make_edge_case_queries(), rows, 10)
    )


def test_query_matches_sql(spark, sample_dir, assert_as_sql):
    assert_as_sql(
        queries.benchmark_matches(spark, sample_dir), queries.BENCHMARK_MATCHES_SQL
    )


def test_duplicate_documents_rank_consistently_across_shards_and_blocks(
    spark, documents, monkeypatch
):
    monkeypatch.setattr(lexical_search, "_MAX_BROADCAST_BYTES", 0)
    rows = [
        *make_edge_case_rows(),
        *(make_row(900 - n, "ka lo") for n in range(60)),
        make_row(None, "ka lo"),
    ]
    index = index_documents(documents(rows), Bm25(12, 75), shard_postings=300)
    assert index.lists.select("shard").distinct().count() > 8
    queries_df = spark.createDataFrame(
        make_edge_case_queries(), "query_id long, text string"
    )
    result = search_index(index, queries_df, k=70, block_bytes=20_000).collect()
    assert Counter(map(tuple, result)) == Counter(
        find_top_bm25_matches(make_edge_case_queries(), rows, 70, 12, 75)
    )


def test_ties_are_broken_by_smallest_id_across_waves(spark, documents):
    rows = [
        *make_edge_case_rows(),
        *(make_row(900 - n, "ka lo") for n in range(200)),
        make_row(None, "ka lo"),
    ]
    index = index_documents(documents(rows).repartitionByRange(12, F.desc("doc_id")))
    wave_sizes = [
        index.lists.where(predicate).count()
        for predicate in lexical_search._wave_predicates(3)
    ]
    assert min(wave_sizes) > 0 and sum(wave_sizes) == index.lists.count()
    queries_df = spark.createDataFrame(
        make_edge_case_queries(), "query_id long, text string"
    )
    result = search_index(index, queries_df, k=5, waves=3).collect()
    assert Counter(map(tuple, result)) == Counter(
        find_top_bm25_matches(make_edge_case_queries(), rows, 5)
    )


@pytest.mark.parametrize(
    ("rows", "items"),
    [
        ([], [(1, "a")]),
        ([make_row(1, None)], [(1, "a")]),
        ([make_row(1, "a")], []),
        ([make_row(1, "a")], [(1, "b")]),
    ],
)
def test_search_returns_no_rows_without_matching_terms_or_queries(
    spark, documents, rows, items
):
    queries_df = spark.createDataFrame(items, "query_id long, text string")
    assert search_index(index_documents(documents(rows)), queries_df).collect() == []


def test_saved_index_is_searchable_after_scratch_cleanup(spark, odd_docs, output):
    with pytest.raises(FileNotFoundError):
        lexical_search.LexicalIndex.load(spark, output)
    with scratch_scope():
        index_documents(odd_docs, shard_postings=300).save(output)
    queries_df = spark.createDataFrame(
        make_edge_case_queries(), "query_id long, text string"
    )
    result = search_index(
        lexical_search.LexicalIndex.load(spark, output), queries_df
    ).collect()
    assert Counter(map(tuple, result)) == Counter(
        find_top_bm25_matches(make_edge_case_queries(), make_edge_case_rows(), 10)
    )
