"""I-Match fingerprints with randomised lexicons.

The lexicon holds the terms that are neither common nor rare in a corpus. A text's signature is the
hash of its sorted distinct lexicon terms, so it is insensitive to word order, stop words and
typos. Additional signatures use random subsets of the lexicon, and are unaffected by edits to
terms outside their subset (Kolcz, Chowdhury and Alspector, "Improved robustness of signature-based
near-replica detection via lexicon randomization", 2004). The subsets get progressively smaller, so
the fraction of matching signatures falls gradually as texts diverge. The first signatures serve as
grouping keys for near-duplicates. The later ones measure similarity: their subsets are numerous
and small, so that a text of any length has a few terms in dozens of them. A subset that contains
none of a text's terms produces an empty signature.

A term is a lowercased run of letters, digits and non-ASCII characters.
"""

from __future__ import annotations

import functools
import itertools
import string
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetwarden.functions.columns import struct_of
from sheetwarden.llm.batches import (
    CHUNK_BYTES,
    chain_hashes,
    iter_chunk_slices,
    hash_strings,
    to_list_array,
    split_words,
    to_struct_array,
    count_codes_by_text,
    text_udf,
)
from sheetwarden.llm.frames import checkpoint, unique_column_name, text_of
from sheetwarden.operators.skew import lookup_join

_TERM_TRANSLATION = bytes(
    (
        byte
        if byte > 127 or chr(byte) in string.ascii_letters + string.digits
        else ord(" ")
    )
    for byte in range(256)
)
_SEPARATOR = ":"
_FINGERPRINT_TYPE = "struct<signatures: string, n_terms: bigint>"


@dataclass(frozen=True)
class Lexicon:
    """Hashes of the selected terms, as a DataFrame and, if small enough, a broadcast variable."""

    terms: DataFrame
    shared: Broadcast | None


@dataclass(frozen=True)
class SignatureConfig:
    """Settings for `count` signatures, each using its own lexicon subset sampled with `seed`."""

    count: int = 128
    seed: int = 0

    def share(self, index: int) -> float:
        """Return the sampling fraction for subset `index`: 1 at 0, about 0.2 at 9, 0.001 at 88."""
        return 1 / (6 * 1.06**index - 5)


def build_lexicon(
    docs: DataFrame,
    idf_range: tuple[float, float] = (0.2, 0.8),
    max_broadcast_terms: int = 8_000_000,
) -> Lexicon:
    """Select the terms whose normalised inverse document frequency (IDF) is within `idf_range`.

    For a term in `df` of `n` rows, this is `log(n / df) / log(n)`: 0 if it occurs in every row and
    1 if it occurs in only one. Duplicate rows and rows with null or empty text count towards `n`.
    Empty input gives an empty lexicon. A lexicon larger than `max_broadcast_terms` is joined
    instead of broadcast, which produces the same fingerprints.
    """
    num_docs = docs.count()
    min_docs = num_docs ** (1 - idf_range[1]) * (1 - 1e-12)
    max_docs = num_docs ** (1 - idf_range[0]) * (1 + 1e-12)
    terms_df = checkpoint(
        docs.select(text_of().alias("text"))
        .mapInArrow(_count_document_frequencies, "term bigint, documents bigint")
        .groupBy("term")
        .agg(F.sum("documents").alias("documents"))
        .where(F.col("documents").between(min_docs, max_docs))
    )
    if terms_df.count() > max_broadcast_terms:
        return Lexicon(terms_df, None)
    hashes = np.sort(terms_df.select("term").toArrow()["term"].to_numpy())
    return Lexicon(terms_df, docs.sparkSession.sparkContext.broadcast(hashes))


def add_fingerprint(
    docs: DataFrame,
    lexicon: Lexicon,
    text: str = "text",
    output: str = "fingerprint",
    signatures: SignatureConfig = SignatureConfig(),
) -> DataFrame:
    """Add or replace the struct column `output` with the fingerprint of the full `text`:

    - `signatures`: colon-separated hex digests. The first uses the whole lexicon. Any other is
      empty if its subset contains none of the text's terms.
    - `n_terms`: the number of distinct lexicon terms in the text. Matching signatures are weak
      evidence when it is low: all texts with no lexicon terms share the same signatures. Only
      group texts that have enough terms.

    Null text is treated as empty, and identical texts have identical fingerprints. All rows are
    preserved, including duplicates, and empty input gives empty output. Task memory is about 20
    times the size of the longest text.
    """
    return add_fingerprints(docs, lexicon, {output: text}, signatures)


def add_fingerprints(
    docs: DataFrame,
    lexicon: Lexicon,
    texts: Mapping[str, str],
    signatures: SignatureConfig = SignatureConfig(),
) -> DataFrame:
    """Apply `add_fingerprint` to several columns, using one Python worker per task.

    `texts` maps each output column to its input text column.
    """
    if lexicon.shared is None:
        for output, text in texts.items():
            docs = _add_fingerprint_by_join(docs, lexicon, text, output, signatures)
        return docs
    fingerprint_fn = functools.partial(
        _fingerprint_by_broadcast, lexicon=lexicon.shared, signatures=signatures
    )
    fingerprints = text_udf(fingerprint_fn, f"array<{_FINGERPRINT_TYPE}>")(
        *map(text_of, texts.values())
    )
    temp_col = unique_column_name(docs, "signed")
    outputs = {output: F.col(temp_col)[i] for i, output in enumerate(texts)}
    return (
        docs.withColumn(temp_col, fingerprints)
        .withColumns(outputs)
        .drop(*{temp_col} - outputs.keys())
    )


def signature_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching `signatures`, ignoring positions where both are empty."""
    matches = F.zip_with(
        F.split(left, _SEPARATOR),
        F.split(right, _SEPARATOR),
        lambda x, y: F.when((x != "") | (y != ""), x == y),
    )
    return F.size(F.filter(matches, lambda is_match: is_match)) / F.size(
        F.array_compact(matches)
    )


def _add_fingerprint_by_join(
    docs: DataFrame,
    lexicon: Lexicon,
    text: str,
    output: str,
    signatures: SignatureConfig,
) -> DataFrame:
    key_col = unique_column_name(docs, "text_key")
    terms_col = unique_column_name(docs, "known")
    digest = struct_of(
        low=F.xxhash64(text_of(text)), high=F.xxhash64(F.lit(1), text_of(text))
    )
    terms = F.explode_outer(
        text_udf(_extract_term_hashes, "array<bigint>")(text_of(text))
    )
    doc_terms_df = docs.select(digest.alias(key_col), terms.alias("term"))
    matched_df = lookup_join(
        doc_terms_df, lexicon.terms.select("term"), ["term"], "left_semi"
    )
    terms_by_text_df = matched_df.groupBy(key_col).agg(
        F.collect_set("term").alias(terms_col)
    )
    fingerprint_udf = text_udf(
        functools.partial(_fingerprint_by_join, signatures=signatures),
        _FINGERPRINT_TYPE,
    )
    joined_df = docs.join(terms_by_text_df, digest == F.col(key_col), "left")
    return joined_df.withColumn(output, fingerprint_udf(text_of(text), terms_col)).drop(
        key_col, terms_col
    )


def _build_postings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted term hashes, each text's sorted distinct indices into them, and offsets."""
    words = split_words(pc.utf8_lower(texts), _TERM_TRANSLATION)
    terms, ranks = np.unique(
        hash_strings(words.vocabulary).view(np.int64), return_inverse=True
    )
    text_indices, term_ids, _ = count_codes_by_text(ranks[words.codes], words.offsets)
    return terms, term_ids, text_indices.searchsorted(np.arange(len(texts) + 1))


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"], 2 * CHUNK_BYTES):
            terms, term_ids, _ = _build_postings(batch["text"][chunk])
            doc_freqs = np.bincount(term_ids, minlength=len(terms))
            yield pa.record_batch({"term": terms, "documents": doc_freqs}).filter(
                doc_freqs > 0
            )


def _extract_term_hashes(texts: pa.Array) -> pa.Array:
    terms, term_ids, offsets = _build_postings(texts)
    return to_list_array(terms[term_ids], offsets)


def _fingerprint_by_broadcast(
    *columns: pa.Array, lexicon: Broadcast, signatures: SignatureConfig
) -> pa.Array:
    """Return each row's fingerprints as a list. Duplicate texts are fingerprinted only once."""
    texts = pa.concat_arrays(columns).dictionary_encode()
    distinct = texts.dictionary
    fingerprints = [
        _compute_fingerprints(distinct[chunk], lexicon.value, signatures)
        for chunk in iter_chunk_slices(distinct)
    ]
    row_major_indices = texts.indices.to_numpy().reshape(len(columns), -1).ravel("F")
    offsets = np.arange(0, len(texts) + 1, len(columns))
    return to_list_array(
        pa.concat_arrays(fingerprints).take(row_major_indices), offsets
    )


def _fingerprint_by_join(
    texts: pa.Array, known: pa.Array, signatures: SignatureConfig
) -> pa.Array:
    return _compute_fingerprints(texts, np.sort(known.flatten().to_numpy()), signatures)


def _compute_fingerprints(
    texts: pa.Array, lexicon: np.ndarray, signatures: SignatureConfig
) -> pa.Array:
    terms, term_ids, offsets = _build_postings(texts)
    in_lexicon = lexicon.searchsorted(terms, "right") > lexicon.searchsorted(terms)
    matched = np.flatnonzero(in_lexicon[term_ids])
    term_ids = (in_lexicon.cumsum() - 1)[term_ids[matched]]
    offsets = matched.searchsorted(offsets)
    terms = terms[in_lexicon].view(np.uint64)

    term_hashes = terms[term_ids].astype("<u8")
    hexdigest = xxhash.xxh3_64_hexdigest
    columns = []
    for index in range(signatures.count):
        salt = np.uint64(
            xxhash.xxh3_64_intdigest(f"{signatures.seed} {index}".encode())
        )
        in_subset = (
            chain_hashes(terms ^ salt, terms) <= signatures.share(index) * 2.0**64
        )
        selected = np.flatnonzero(in_subset.take(term_ids))
        data = term_hashes[selected].tobytes()
        byte_ranges = itertools.pairwise((8 * selected.searchsorted(offsets)).tolist())
        empty_signature = "" if index else hexdigest(b"")
        columns.append(
            [hexdigest(data[a:b]) if a < b else empty_signature for a, b in byte_ranges]
        )
    joined = pa.array(map(_SEPARATOR.join, zip(*columns, strict=True)), pa.string())
    return to_struct_array(signatures=joined, n_terms=np.diff(offsets))
