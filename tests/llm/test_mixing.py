"""Tests for source mixing: targets against a reference allocation, weighted sampling and edge cases."""

import itertools
import math
import string
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sheetwarden.llm import queries
from sheetwarden.llm.mixing import Mixture, mix_sources, plan_mix
from tests.llm.brute_force import tokenize
from tests.llm.corpus import make_edge_case_rows, make_row


def compute_source_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    uncapped_weights = dict(zip(names, itertools.cycle((5, 2, 1))))
    targets = {}
    while True:
        scale = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            uncapped_weights.values()
        )
        capped_sources = [
            name
            for name, weight in uncapped_weights.items()
            if scale * weight > 2 * sizes[name]
        ]
        if not capped_sources:
            return targets | {
                name: scale * weight for name, weight in uncapped_weights.items()
            }
        targets |= {name: 2 * sizes[name] for name in capped_sources}
        uncapped_weights = {
            name: w
            for name, w in uncapped_weights.items()
            if name not in capped_sources
        }


def assert_standard_mix(plan_rows, rows):
    sizes = Counter()
    rows_by_source = defaultdict(list)
    for _, text, _, source, _ in rows:
        sizes[source] += len(tokenize(text))
    assert Counter((row.doc_id, row.size) for row in plan_rows) == Counter(
        (doc_id, len(tokenize(text))) for doc_id, text, *_ in rows
    )
    for row in plan_rows:
        rows_by_source[row.source].append(row)
    for source, target in compute_source_targets(sizes).items():
        source_rows = rows_by_source[source]
        (size_and_target,) = {(row.source_size, row.target) for row in source_rows}
        assert size_and_target == (sizes[source], pytest.approx(target))
        sampled_size = sum(row.size * row.copies for row in source_rows)
        assert abs(sampled_size - target) <= max(row.size for row in source_rows) / 2
        copy_counts = {row.copies for row in source_rows}
        assert max(copy_counts) <= 2 and max(copy_counts) - min(copy_counts) <= 1


def test_query_meets_all_source_targets(spark, sample_dir, sample_rows):
    plan_rows = queries.source_mix(spark, sample_dir).collect()
    assert_standard_mix(plan_rows, sample_rows)
    assert all(row.taken == row.size * row.copies for row in plan_rows)


def test_null_source_is_assigned_its_weight_last(spark, saved):
    rows = [
        make_row(n, "word " * 100, source=name)
        for n, name in enumerate(["a", "b", None])
    ]
    targets = dict(
        queries.source_mix(spark, saved(rows)).select("source", "target").collect()
    )
    assert targets == pytest.approx({"a": 200, "b": 500 / 3, None: 250 / 3})


def test_query_selects_documents_with_smallest_sampling_keys(
    spark, sample_dir, sample_rows
):
    docs = queries.read_table(spark, sample_dir, "documents")
    hashes = dict(
        docs.select("doc_id", F.xxhash64("doc_id", "text", F.lit(0))).collect()
    )
    entries_by_source = defaultdict(list)
    for doc_id, text, _, source, _ in sample_rows:
        words = tokenize(text)
        digit_punct_count = sum(map(text.count, string.digits + string.punctuation))
        lexical_diversity = math.log1p(len(set(words))) / math.log1p(max(len(words), 1))
        quality = max(
            lexical_diversity * (1 - digit_punct_count / max(len(text.encode()), 1)),
            1e-6,
        )
        exponential_variate = -math.log(((hashes[doc_id] % 2**64 >> 11) + 1) / 2**53)
        entries_by_source[source].append(
            (exponential_variate / quality, doc_id, len(words))
        )

    sizes = {
        name: sum(entry[2] for entry in entries)
        for name, entries in entries_by_source.items()
    }
    expected = {}
    for source, target in compute_source_targets(sizes).items():
        epochs, remaining_budget = divmod(target, sizes[source])
        for _, doc_id, size in sorted(entries_by_source[source]):
            expected[doc_id] = size * (epochs + (size / 2 < remaining_budget))
            remaining_budget -= size
    result = queries.source_mix(spark, sample_dir).select("doc_id", "taken")
    assert dict(result.collect()) == expected


def test_edge_case_mix_matches_plan_regardless_of_partitioning(odd_docs):
    plan_df = plan_mix(odd_docs, queries.MIXTURE, output="plan")
    assert_standard_mix(
        plan_df.select("doc_id", "source", "plan.*").collect(), make_edge_case_rows()
    )
    expected = Counter(
        row[:-1] for row in plan_df.collect() for _ in range(row.plan.copies)
    )
    mixed_df = mix_sources(odd_docs.repartition(5), queries.MIXTURE)
    assert Counter(map(tuple, mixed_df.collect())) == expected


def test_sampling_is_quality_weighted_and_excludes_unlisted_sources(documents):
    docs = documents(
        [
            make_row(n, "word", source="web" if n < 6000 else "other")
            for n in range(6100)
        ]
    )
    quality = F.get(
        F.array(F.lit(4.0), F.lit(1.0), F.lit(None)), (F.col("doc_id") % 3).cast("int")
    )
    mixed_rows = mix_sources(
        docs, Mixture({"web": 1}, share=400 / 6100), quality
    ).collect()
    tier_counts = Counter(row.doc_id % 3 for row in mixed_rows)
    assert len(mixed_rows) == 400 and {row.source for row in mixed_rows} == {"web"}
    assert 2.8 < tier_counts[0] / tier_counts[1] < 5 and tier_counts[2] == 0


def test_corpus_without_words_produces_empty_mix(documents):
    (plan_row,) = plan_mix(documents([make_row(1, None)]), queries.MIXTURE).collect()
    assert tuple(plan_row.mix) == (0, 0, 0, 0)
    assert mix_sources(documents([]), queries.MIXTURE).collect() == []
