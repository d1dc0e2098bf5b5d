"""Tests for the corpus pipeline stages, run individually and end to end."""

from collections import Counter

import pytest

import corpus_pipeline
from sheetwarden.llm.bpe import BytePairCodec
from sheetwarden.llm.queries import RANKS_FILE
from tests.llm.brute_force import find_near_duplicate_groups
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    make_oversized_row,
    make_edge_case_rows,
    make_row,
)


def test_each_stage_processes_previous_stage_output(spark, odd_docs, tmp_path):
    docs, results = odd_docs, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == odd_docs.dtypes
        stage(spark, docs, "unused").write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        results.append(docs.collect())
    language_filtered, line_deduped, near_deduped, mixed, encoded = results
    id_counts = [Counter(row.doc_id for row in result) for result in results]

    assert id_counts[0].keys() >= set(range(60)) and not id_counts[0].keys() & {
        120,
        121,
        122,
        123,
        126,
    }
    assert (
        id_counts[1].keys() >= {*range(60), 110, 112}
        and id_counts[1][111] == 0
        and id_counts[1][140] == 1
    )
    assert all(row.n_chars == len(row.text) for row in line_deduped)
    assert sum(row.n_chars for row in line_deduped) < sum(
        row.n_chars for row in language_filtered
    )
    groups = find_near_duplicate_groups(line_deduped, 5)
    assert id_counts[2] == Counter(
        doc_id for doc_id, _, min_doc_id in groups if doc_id == min_doc_id
    )
    assert id_counts[2][112] == id_counts[2][113] == 0 and set(near_deduped) <= set(
        line_deduped
    )
    assert set(mixed) <= set(near_deduped) and max(Counter(mixed).values()) == 2
    assert {row[5:] for row in mixed} == {
        tuple(f"own {name}" for name in CONFLICTING_COLUMN_NAMES)
    }
    assert id_counts[4] == id_counts[3] and all(
        row.round_trip and row.n_tokens for row in encoded
    )


def test_text_larger_than_chunk_passes_through_pipeline_intact(spark, saved):
    doc_id, text, *_ = make_oversized_row()
    text = "\n".join(dict.fromkeys(text.split("\n")))
    rows = [
        *make_edge_case_rows()[:60],
        make_row(doc_id, text),
        make_row(doc_id + 1, text.replace("\n", " ")),
    ]
    encoded_df = corpus_pipeline.run(spark, saved(rows)).where(f"doc_id >= {doc_id}")
    decoded_df = encoded_df.select(
        "doc_id", BytePairCodec(spark, RANKS_FILE).decode("token_ids")
    )
    assert {(row_id, bytes(data)) for row_id, data in decoded_df.collect()} == {
        (doc_id, text.encode())
    }


EMPTY_TEXT_ROWS = [
    make_row(None, None, None, None),
    make_row(1, None),
    make_row(2, "", None),
    make_row(3, " \n", source=None),
]


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", []),
        ("line_dedup", EMPTY_TEXT_ROWS),
        ("minhash_near_dedup", EMPTY_TEXT_ROWS),
        ("source_mixing", []),
    ],
)
def test_stage_handles_all_null_or_blank_input(spark, documents, name, kept):
    docs = documents(EMPTY_TEXT_ROWS)
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, "unused")
    assert result.dtypes == docs.dtypes
    assert Counter(row[:5] for row in result.collect()) == Counter(kept)


def test_tokenizes_null_blank_and_duplicate_rows(spark, documents):
    result = corpus_pipeline.tokenize(
        spark, documents(EMPTY_TEXT_ROWS * 2), "unused"
    ).collect()
    actual = [(row.doc_id, row.n_tokens > 0, row.round_trip) for row in result]
    assert actual == [
        (doc_id, bool(text), True) for doc_id, text, *_ in EMPTY_TEXT_ROWS * 2
    ]


def test_pipeline_handles_empty_table(spark, documents, tmp_path):
    documents([]).write.parquet(str(tmp_path / "documents.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.collect() == [] and "token_ids" in result.columns
