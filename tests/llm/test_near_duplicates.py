"""Tests for near-duplicate grouping against brute-force pairwise comparison."""

import random
from collections import Counter

from sheetwarden.llm import near_duplicates, queries
from sheetwarden.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.brute_force import find_near_duplicate_groups
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    make_edge_case_rows,
    make_row,
    generate_words,
)


def assert_groups(result, rows, shingle_words):
    result = result.collect()
    assert Counter(row[:3] for row in result) == Counter(
        find_near_duplicate_groups(rows, shingle_words)
    )
    assert all(row.kept == (row.doc_id == row.component_id) for row in result)


def apply_random_edits(rng, words, edit_count):
    words = list(words)
    for _ in range(edit_count):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return words


def test_query_matches_brute_force(spark, sample_dir, sample_rows):
    assert_groups(queries.near_duplicate_groups(spark, sample_dir), sample_rows, 4)


def test_edge_cases_match_brute_force(odd_docs):
    assert_groups(find_near_duplicates(odd_docs), make_edge_case_rows(), 5)


def test_finds_near_threshold_matches_across_blocks(documents):
    rng = random.Random(12)
    original = generate_words(rng, 400)
    boilerplate = generate_words(rng, 60)
    edit_chain = [generate_words(rng, 200)]
    for _ in range(30):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 5))
    numeric_tokens = [str(n) for n in range(104)]
    texts = [
        *(apply_random_edits(rng, original, rng.randint(4, 16)) for _ in range(60)),
        *(boilerplate + generate_words(rng, rng.randint(4, 30)) for _ in range(60)),
        *edit_chain,
        *(
            numeric_tokens[:83],
            numeric_tokens[:103],
            ["a", *numeric_tokens[:24:-1]],
            numeric_tokens[::-1],
        ),
    ]
    rng.shuffle(texts)
    rows = [make_row(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
    result = find_near_duplicates(
        documents(rows), SimilarityConfig(shingle_words=4), block_bytes=40_000
    )
    assert_groups(result, rows, 4)


def test_tile_row_count_is_linear_in_group_size(documents, monkeypatch):
    rng = random.Random(13)
    tile_row_counts = []
    original_links = near_duplicates._links

    def spy_on_links(tiles, *args):
        tile_row_counts.append(tiles.count())
        return original_links(tiles, *args)

    monkeypatch.setattr(near_duplicates, "_links", spy_on_links)
    words = generate_words(rng, 300)
    rows = [
        make_row(doc_id, " ".join(apply_random_edits(rng, words, 1)))
        for doc_id in range(600)
    ]
    result = find_near_duplicates(documents(rows), block_bytes=160_000)
    assert {row.component_id for row in result.collect()} == {0}
    assert tile_row_counts[0] < 6 * len(rows) and tile_row_counts[1] == 0


def test_deduplication_retains_one_unchanged_row_per_group(documents):
    text = " ".join(generate_words(random.Random(14), 80))
    rows = [
        make_row(5, text),
        make_row(5, text),
        make_row(5, text + " more"),
        make_row(9, text),
        make_row(None, text),
    ]
    blank_rows = [make_row(1, None), make_row(2, ""), make_row(3, "")]
    deduplicated = (
        drop_near_duplicates(documents(rows + blank_rows)).orderBy("doc_id").collect()
    )
    assert [row[:5] for row in deduplicated[:-1]] == blank_rows and deduplicated[-1][
        :5
    ] in rows[:3]
    assert {row[5:] for row in deduplicated} == {
        tuple(f"own {name}" for name in CONFLICTING_COLUMN_NAMES)
    }


def test_empty_table_has_no_groups(documents):
    assert find_near_duplicates(documents([])).collect() == []
