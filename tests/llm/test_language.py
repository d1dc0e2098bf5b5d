"""Tests for language identification: held-out accuracy, greedy parsing and edge cases."""

import itertools
import math
import random
import re
import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sheetwarden.llm import cuckoo, language, queries
from sheetwarden.llm.language import fit_languages, identify_language, filter_identified
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    SYLLABLES,
    make_oversized_row,
    make_edge_case_rows,
    generate_text,
    make_row,
    generate_words,
)


@pytest.fixture(scope="module")
def automata(odd_docs):
    return fit_languages(odd_docs)


def test_held_out_documents_are_identified(spark, sample_dir, sample_rows):
    labels = {doc_id: lang for doc_id, _, lang, *_ in sample_rows}
    result = queries.document_languages(spark, sample_dir).collect()
    is_correct = [row.lang_pred == labels[row.doc_id] for row in result if row.held_out]
    assert len(result) == len(labels) and 0.2 < len(is_correct) / len(result) < 0.3
    assert np.mean(is_correct) >= 0.98
    assert all(0 <= row.score <= 1 for row in result)


def normalize_letters(text):
    return re.sub(rb"[^a-z\x80-\xff]+", b" ", text.lower().encode())


def estimate_greedy_parse_bits(letters, sample):
    phrase_count, start = 1, 0
    for position in range(1, len(letters)):
        if letters[start : position + 1] not in sample:
            phrase_count, start = phrase_count + 1, position
    return (phrase_count - 0.5) * (math.log2(len(sample) + 1) + 8)


@pytest.mark.parametrize("run_up", [language._RUN_UP_BYTES, 1])
def test_query_matches_unchunked_greedy_parse(spark, saved, monkeypatch, run_up):
    monkeypatch.setattr(language, "_RUN_UP_BYTES", run_up)
    rng = random.Random(2)
    samples = {lang: generate_text(rng, 40, lang) + " aaaaaaa" for lang in SYLLABLES}
    training_ids = (
        n for n in itertools.count() if zlib.crc32(str(n).encode()) % 4 != 2
    )
    rows = [make_row(next(training_ids), text, lang) for lang, text in samples.items()]
    texts = [
        generate_text(rng, lines, lang) for lang in SYLLABLES for lines in (1, 9, 80)
    ]
    texts += ["a" * 5000, "qq", samples["bb"][100:] * 2, texts[2] + texts[5] + texts[8]]
    rows += [make_row(100 + n, text, None) for n, text in enumerate(texts)]

    predictions = {
        row.doc_id: row
        for row in queries.document_languages(spark, saved(rows)).collect()
    }
    for doc_id, text, *_ in rows:
        letters = normalize_letters(text)
        bits, lang = min(
            (
                estimate_greedy_parse_bits(letters, normalize_letters(samples[label])),
                label,
            )
            for label in samples
        )
        assert predictions[doc_id].lang_pred == lang
        assert predictions[doc_id].score == pytest.approx(
            2 ** (-bits / len(letters) / 8), rel=1e-12
        )


def test_fit_samples_whole_texts_within_byte_budget(documents):
    rng = random.Random(10)
    texts = [" ".join(generate_words(rng, 150)) for _ in range(20)]
    long_text = " ".join(generate_words(rng, 2000, "bb"))
    docs = documents(
        [
            *(make_row(0, text) for text in texts),
            make_row(1, long_text, "bb"),
            make_row(2, long_text * 2, "bb"),
        ]
    )
    aa_model, bb_model = fit_languages(docs, sample_bytes=5000)
    sampled_texts = [text for text in texts if text.encode() in aa_model.letters]
    assert (
        len(" ".join(sampled_texts)) == len(aa_model.letters)
        and 4000 < len("".join(sampled_texts)) <= 5000
    )
    assert bb_model.letters == long_text.encode()
    with pytest.raises(ValueError, match="max_bytes"):
        fit_languages(docs, max_bytes=5000)


def test_identifies_text_larger_than_one_chunk(documents, automata):
    assert (
        identify_language(documents([make_oversized_row()]), automata)
        .first()
        .language.lang
        == "aa"
    )


def test_every_edge_case_row_gets_a_prediction(odd_docs, automata):
    result = identify_language(odd_docs, automata).collect()
    assert [tuple(row[:5]) for row in result] == make_edge_case_rows()
    for row in result:
        if any(map(str.isalpha, row.text or "")):
            assert row.language.lang in SYLLABLES and 0 < row.language.score <= 1
        else:
            assert tuple(row.language) == ("und", 0, 0, False)
    assert all(row.language.lang == row.lang for row in result[:60])


def test_prediction_uses_full_text_and_ignores_label(documents, automata):
    rng = random.Random(3)
    text = generate_text(rng, 200, "aa") + generate_text(rng, 2000, "bb")
    assert (
        identify_language(documents([make_row(1, text)]), automata)
        .first()
        .language.lang
        == "bb"
    )


def test_filter_drops_texts_matching_no_language(documents, automata):
    texts = [
        generate_text(random.Random(4), 3, "cc"),
        "xqjf wfxj qqjx",
        "404",
        "",
        None,
    ]
    docs = documents([make_row(*id_and_text) for id_and_text in enumerate(texts)])
    (retained_row,) = filter_identified(docs, automata).collect()
    assert tuple(retained_row) == (
        *make_row(0, texts[0]),
        *(f"own {name}" for name in CONFLICTING_COLUMN_NAMES),
    )
    assert filter_identified(docs, []).count() == 2


@pytest.mark.parametrize("left_out", ["en", "de"])
def test_filter_drops_unseen_language_and_retains_clean_or_short_texts(
    documents, sample_rows, left_out
):
    known_lang_rows = [row for row in sample_rows if row[2] != left_out]
    unseen_lang_rows = [row for row in sample_rows if row[2] == left_out]
    models = fit_languages(documents(known_lang_rows[::2]))
    held_out_rows = known_lang_rows[1::2]
    short_rows = [
        make_row(0, " ".join(row[1].split()[:count]))
        for row in held_out_rows
        for count in (1, 2, 5)
    ]

    def compute_retention_rate(rows):
        return filter_identified(documents(rows), models).count() / len(rows)

    assert compute_retention_rate(unseen_lang_rows) <= 0.05
    assert (
        compute_retention_rate(held_out_rows) >= 0.99
        and compute_retention_rate(short_rows) >= 0.98
    )


def test_explicit_threshold_overrides_fitted_thresholds(documents, automata):
    docs = documents(
        [make_row(1, generate_text(random.Random(4), 3)), make_row(2, "xqjf wfxj qqjx")]
    )
    assert [
        filter_identified(docs, automata, threshold).count()
        for threshold in (0, None, 1)
    ] == [2, 1, 0]


def test_filter_retains_single_short_training_text_per_language(documents):
    docs = documents(
        [make_row(1, "a"), make_row(2, "ęk", "bb"), make_row(3, "ка ло", "cc")]
    )
    assert filter_identified(docs, fit_languages(docs)).count() == 3


def test_unlabeled_or_empty_input_identifies_no_language(documents, automata):
    assert (
        fit_languages(documents([]))
        == fit_languages(documents([make_row(1, "a", None)]))
        == []
    )
    assert (
        identify_language(documents([make_row(1, "word")]), []).first().language.lang
        == "und"
    )
    assert identify_language(documents([]), automata).collect() == []


def test_ties_are_broken_alphabetically(documents):
    docs = documents([make_row(1, "same words", "zz"), make_row(2, "same words", "yy")])
    prediction = identify_language(docs, fit_languages(docs)).first().language
    assert (prediction.lang, prediction.margin) == ("yy", 0)


@pytest.mark.parametrize("count", [1, 256])
def test_bottom_k_sample_selects_smallest_hashes_per_language_under_skew(spark, count):
    doc_id = F.col("id") % 20_000
    lang = F.when(doc_id < 3, "rare").when(doc_id < 700, "small").otherwise("hot")
    hashes_df = spark.range(30_000).select(
        lang.alias("lang"), F.xxhash64(doc_id).alias("draw")
    )
    sorted_rows = sorted(set(hashes_df.collect()))
    sampled_rows = sorted(
        language._bottom_k_sample(hashes_df, count, 3).select("lang", "draw").collect()
    )
    for name in ("rare", "small", "hot"):
        expected = [row for row in sorted_rows if row.lang == name][:count]
        assert [row for row in sampled_rows if row.lang == name] == expected


def test_fit_rejects_too_many_languages(odd_docs):
    with pytest.raises(ValueError, match="3 languages"):
        fit_languages(odd_docs, max_languages=2)


@given(st.dictionaries(st.integers(0, 2**40 - 2), st.integers(0, cuckoo.MISSING - 1)))
def test_cuckoo_table_lookups_match_dict(entries):
    table = cuckoo.build_table(
        np.array(list(entries)), np.array(list(entries.values()))
    )
    keys = [0, *entries, *(key + 1 for key in entries)]
    values = cuckoo.look_up(table, np.array(keys, np.uint64))
    assert values.tolist() == [entries.get(key, cuckoo.MISSING) for key in keys]
    assert values.tolist() == [cuckoo.look_up_one(table, key) for key in keys]
