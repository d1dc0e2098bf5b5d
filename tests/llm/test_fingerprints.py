"""Tests for I-Match: lexicon and signatures against reference implementations, and edit sensitivity."""

import random
import re
import struct
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from sheetwarden.llm.batches import chain_hashes
from sheetwarden.llm.fingerprints import (
    SignatureConfig,
    add_fingerprint,
    build_lexicon,
    signature_similarity,
)
from tests.llm.corpus import (
    make_oversized_row,
    make_edge_case_rows,
    make_row,
    generate_words,
)


def get_term_hashes(text):
    terms = re.findall(
        r"[a-z0-9\x80-\U0010ffff]+", (text or "").replace("İ", "i").lower()
    )
    digests = (xxhash.xxh3_64_digest(term.encode()) for term in terms)
    return {int.from_bytes(digest, signed=True) for digest in digests}


@pytest.fixture(scope="module")
def lexicon(odd_docs):
    return build_lexicon(odd_docs)


def test_first_signature_hashes_sorted_terms_in_frequency_band(odd_docs, lexicon):
    rows = make_edge_case_rows()
    doc_freqs = Counter(term for _, text, *_ in rows for term in get_term_hashes(text))
    band_terms = {
        term
        for term, n in doc_freqs.items()
        if len(rows) ** 0.2 <= n <= len(rows) ** 0.8
    }
    assert dict(lexicon.terms.collect()) == {
        term: doc_freqs[term] for term in band_terms
    }

    result = add_fingerprint(odd_docs, lexicon).collect()
    assert [tuple(row[:5]) for row in result] == rows
    for row in result:
        terms = sorted(get_term_hashes(row.text) & band_terms)
        expected = xxhash.xxh3_64_hexdigest(struct.pack(f"<{len(terms)}q", *terms))
        assert (row.fingerprint.signatures[:16], row.fingerprint.n_terms) == (
            expected,
            len(terms),
        )


def sample_band_terms(band_terms, signature_index):
    hashes = np.array(band_terms, np.int64).view(np.uint64)
    salt = np.uint64(xxhash.xxh3_64_intdigest(f"0 {signature_index}".encode()))
    sample_keys = chain_hashes(hashes ^ salt, hashes) / 2.0**64
    return {
        term
        for term, key in zip(band_terms, sample_keys)
        if key <= SignatureConfig().share(signature_index)
    }


def test_additional_signatures_hash_fixed_lexicon_subsets_or_are_empty(
    documents, lexicon
):
    band_terms = [row.term for row in lexicon.terms.collect()]
    subsets = [
        sample_band_terms(band_terms, i) for i in range(1, SignatureConfig().count)
    ]
    for row in add_fingerprint(
        documents([*make_edge_case_rows(), make_oversized_row()]), lexicon
    ).collect():
        terms = get_term_hashes(row.text)
        for subset, signature in zip(
            subsets, row.fingerprint.signatures.split(":")[1:], strict=True
        ):
            data = struct.pack(f"<{len(terms & subset)}q", *sorted(terms & subset))
            assert signature == (xxhash.xxh3_64_hexdigest(data) if data else "")


def test_half_overlapping_texts_are_more_similar_than_unrelated_texts(
    spark, sample_dir, sample_rows
):
    word_lists = [
        words for _, text, *_ in sample_rows if len(set(words := text.split())) >= 40
    ]
    variants = [
        [
            " ".join(variant)
            for variant in (
                base,
                base[: len(base) // 2] + other[: len(base) // 2],
                other,
            )
        ]
        for base, other in zip(word_lists, word_lists[1:])
    ]
    variants_df = spark.createDataFrame(
        variants, "own string, spliced string, other string"
    )
    lexicon = build_lexicon(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    for name in variants_df.columns:
        variants_df = add_fingerprint(variants_df, lexicon, text=name, output=name)
        variants_df = variants_df.withColumn(name, F.col(name)["signatures"])
    is_spliced_closer = signature_similarity("own", "spliced") > signature_similarity(
        "own", "other"
    )
    assert np.mean(variants_df.select(is_spliced_closer).collect()) >= 0.97


def test_joined_and_broadcast_lexicons_produce_same_fingerprints(odd_docs, lexicon):
    joined_lexicon = build_lexicon(odd_docs, max_broadcast_terms=10)
    assert joined_lexicon.shared is None
    results = [
        Counter(add_fingerprint(odd_docs, variant).collect())
        for variant in (lexicon, joined_lexicon)
    ]
    assert results[0] == results[1]


def test_similarity_decreases_with_fraction_of_words_replaced(documents, lexicon):
    rng = random.Random(5)
    words = generate_words(rng, 300)
    replacements = generate_words(rng, 300, "bb")
    texts = [
        words,
        [*reversed(words), "typoo"],
        *(words[n:] + replacements[:n] for n in (6, 150, 300)),
    ]
    docs = add_fingerprint(
        documents([make_row(0, " ".join(text)) for text in texts]), lexicon
    )
    original_signatures = F.lit(docs.first().fingerprint.signatures)
    identical, reordered, few_replaced, half_replaced, all_replaced = (
        value
        for (value,) in docs.select(
            signature_similarity("fingerprint.signatures", original_signatures)
        ).collect()
    )
    assert (
        1 == identical == reordered > few_replaced > half_replaced > all_replaced == 0
    )


def test_empty_lexicon_still_produces_fingerprints(documents):
    lexicon = build_lexicon(documents([]))
    assert add_fingerprint(documents([]), lexicon).collect() == []
    fingerprinted_df = add_fingerprint(
        documents([make_row(1, None), make_row(2, ""), make_row(3, "?")]), lexicon
    )
    self_similarity = signature_similarity(
        "fingerprint.signatures", "fingerprint.signatures"
    )
    null_row, empty_row, punctuation_row = fingerprinted_df.select(
        "fingerprint.*", self_similarity
    ).collect()
    assert null_row == empty_row == punctuation_row and null_row[1:] == (0, 1)
