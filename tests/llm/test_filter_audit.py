"""Tests for the filter audit against a reference that applies the filters sequentially."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sheetwarden.llm import queries
from sheetwarden.llm.filter_audit import (
    audit_filter_orders,
    compute_text_metrics,
    build_failure_postings,
    find_removed_documents,
)
from sheetwarden.llm.galloping import galloping_merge
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    make_oversized_row,
    make_edge_case_rows,
    make_row,
)

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def get_failed_filters(doc_id, text, rows):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lower_id_rows = (
        other for other in rows if None not in (other[0], doc_id) and other[0] < doc_id
    )
    failure_flags = {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": re.search(r"[#$%&*|]", text),
        "E": any((other[1] or "") == text for other in lower_id_rows),
    }
    return {name for name, failed in failure_flags.items() if failed}


def compute_expected_audit(docs, filter_names):
    """Yield the expected audit rows for `docs`, given as `(group, failed filters, labels...)` tuples."""
    for group in {doc[0] for doc in docs}:
        group_docs, steps, shapley = (
            [doc[1:] for doc in docs if doc[0] == group],
            [],
            Counter(),
        )
        for order in itertools.permutations(filter_names):
            remaining = group_docs
            for step, name in enumerate(order, 1):
                removed = [doc for doc in remaining if name in doc[0]]
                remaining = [doc for doc in remaining if name not in doc[0]]
                redundant = sum(name in doc[0] for doc in group_docs) - len(removed)
                exclusive = sum(doc[0] == {name} for doc in group_docs)
                removed_by_label = (
                    sum(doc[i] for doc in removed) for i in range(1, len(group_docs[0]))
                )
                counts = (
                    len(remaining),
                    len(removed),
                    redundant,
                    exclusive,
                    *removed_by_label,
                )
                steps.append((name, (group, "".join(order), step, *counts)))
                shapley[name] += len(removed)
        yield from ((*counts, shapley[name], name) for name, counts in steps)


ID_SETS = st.sets(st.integers(0, 300) | st.integers(-(2**63), 2**63 - 2), max_size=200)


@given(ID_SETS, st.lists(ID_SETS, max_size=4))
def test_galloping_merge_matches_set_union_and_difference(base_ids, id_sets):
    arrays = [np.array(sorted(ids), np.int64) for ids in (base_ids, *id_sets)]
    for ids, merge in zip(id_sets, galloping_merge(arrays[0], arrays[1:]), strict=True):
        assert merge.union().tolist() == sorted(base_ids | ids)
        assert merge.difference().tolist() == sorted(ids - base_ids)


def test_query_matches_brute_force_on_edge_cases(spark, saved):
    distinct_words = [f"w{number}" for number in range(100)]
    boundary_texts = [
        " ".join(distinct_words),
        " ".join(distinct_words[1:]),
        " ".join(distinct_words[:80] + distinct_words[:20]),
        " ".join(distinct_words[:79] + distinct_words[:21]),
        " ".join(distinct_words[:50] + [word.upper() for word in distinct_words[:50]]),
        *("Aééééééééé", "Aéééééééé", "ÉÉÉ", "a|b", "#", "a\xa0b"),
    ]
    rows = [
        *make_edge_case_rows(),
        make_oversized_row(),
        *(make_row(200 + n, text, "") for n, text in enumerate(boundary_texts)),
    ]
    labels = [(n, n % 2, n % 3 // 2) for n in range(0, 210, 3)] + [
        (n, 0, 1) for n in (5, 111, 111)
    ]
    labels += [(None, 1, 1), (140, 1, None), (999, 1, 1)]
    input_dir = saved(rows, labels=spark.createDataFrame(labels, LABELS_SCHEMA))
    quality_ids, toxic_ids = (
        {label[0] for label in labels if label[i] == 1} - {None} for i in (1, 2)
    )
    docs = [
        (
            lang or "",
            get_failed_filters(doc_id, text, rows),
            doc_id in quality_ids,
            doc_id in toxic_ids,
        )
        for doc_id, text, lang, *_ in rows
    ]
    result = queries.filter_interactions(spark, input_dir).collect()
    assert Counter(map(tuple, result)) == Counter(compute_expected_audit(docs, "ABCDE"))


def test_query_matches_sql(spark, sample_dir, assert_as_sql):
    assert_as_sql(
        queries.filter_interactions(spark, sample_dir), queries.FILTER_INTERACTIONS_SQL
    )


def test_skewed_group_is_split_into_ranges_without_changing_counts(spark):
    rng = random.Random(5)
    flags = [[rng.choice([True, False, None]) for _ in "xyz"] for _ in range(900)]
    rows = [
        (n, "rare" if n % 90 == 0 else "hot", *row_flags)
        for n, row_flags in enumerate(flags)
    ]
    docs = spark.createDataFrame(
        rows, "doc_id long, kind string, x boolean, y boolean, z boolean"
    )
    postings = build_failure_postings(
        docs, {name: F.col(name) for name in "xyz"}, "kind", range_rows=50
    )
    assert postings.lists.agg(F.max("documents")).first()[0] <= 50
    exploded_df = postings.lists.select(F.explode(F.col("failing")[0]).alias("number"))
    failing_ids = {
        row.doc_id for row in exploded_df.join(postings.rows, "number").collect()
    }
    assert failing_ids == {row[0] for row in rows if row[2]}
    expected = compute_expected_audit(
        [(row[1], set(itertools.compress("xyz", row[2:]))) for row in rows], "xyz"
    )
    assert Counter(map(tuple, audit_filter_orders(postings).collect())) == Counter(
        expected
    )


def test_compute_text_metrics_preserves_input_columns(documents):
    (result,) = compute_text_metrics(
        documents([make_row(1, "A a a$")]), output="found"
    ).collect()
    assert result[:-1] == (
        *make_row(1, "A a a$"),
        *(f"own {name}" for name in CONFLICTING_COLUMN_NAMES),
    )
    assert tuple(result.found) == (3, 3, 1, 1, 6, False)


def test_empty_table_returns_no_audit_rows(spark, saved):
    labels = spark.createDataFrame([], LABELS_SCHEMA)
    assert queries.filter_interactions(spark, saved([], labels=labels)).collect() == []


@pytest.mark.parametrize("count", [0, 9])
def test_rejects_out_of_range_filter_count(documents, count):
    with pytest.raises(ValueError, match="1 to 8 filters"):
        build_failure_postings(
            documents([]), {str(n): F.lit(True) for n in range(count)}, "lang"
        )


def test_removed_documents_are_identified_regardless_of_scan_partitioning(spark):
    session = spark.newSession()
    divisors = {"even": 2, "thirds": 3, "none": 999, "fifths": 5}
    docs = session.range(1, 300, numPartitions=6).toDF("doc_id")
    filters = {
        name: F.col("doc_id") % divisor == 0 for name, divisor in divisors.items()
    }
    postings = build_failure_postings(docs, filters, F.col("doc_id") % 7, range_rows=16)
    row_number_mapping = dict(postings.rows.collect())
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    assert dict(postings.rows.select("*").collect()) == row_number_mapping

    order, expected = ["fifths", "none", "even"], []
    for doc_id in range(1, 300):
        failures = [
            (step, name)
            for step, name in enumerate(order, 1)
            if doc_id % divisors[name] == 0
        ]
        expected += [
            (doc_id, str(doc_id % 7), *first_failure) for first_failure in failures[:1]
        ]
    assert sorted(find_removed_documents(postings, order).collect()) == expected
    for invalid_order in ([], ["even", "even"], ["odd"]):
        with pytest.raises(ValueError, match="each once"):
            find_removed_documents(postings, invalid_order)


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows(), []], ids=["odd rows", "no rows"]
)
def test_removals_are_reported_per_row_for_null_and_duplicate_ids(documents, rows):
    filters = {"long": F.length("text") > 50, "all": F.lit(True)}
    removed_df = find_removed_documents(
        build_failure_postings(documents(rows), filters, F.lit(None)), [*filters]
    )
    steps = {True: (1, "long"), False: (2, "all")}
    expected = ((doc_id, "", *steps[len(text or "") > 50]) for doc_id, text, *_ in rows)
    assert Counter(map(tuple, removed_df.collect())) == Counter(expected)
