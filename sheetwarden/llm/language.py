"""Language identification by cross-parsing entropy.

A text is greedily parsed into the longest phrases that occur in a language's training sample, using
the sample's suffix automaton. The fewer phrases it takes, the better the language matches the
text (Ziv and Merhav, "A measure of relative entropy between individual sequences", 1993).

A model is a bounded sample of whole texts per language. The automata are about 60 times larger, so
they are never broadcast: each Python worker builds them once. Prediction needs no shuffle.
"""

from __future__ import annotations

import functools
import itertools
import math
import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from sheetwarden.llm.batches import (
    to_byte_buffer,
    lengths_to_offsets,
    offsets_to_parent_indices,
    to_struct_array,
    text_udf,
)
from sheetwarden.llm.cuckoo import MISSING, build_table, look_up, look_up_one
from sheetwarden.llm.frames import checkpoint, text_of
from sheetwarden.sources.workspace import release_materialized, share

UNDETERMINED = "und"

# Texts are parsed in vectorized segments, each after a warm-up over the preceding bytes.
_SEGMENT_BYTES = 512
_RUN_UP_BYTES = 96
_MAX_SAMPLE_TEXTS = 2048
# Ranking this many extra hashes keeps the probability of undersampling below 1e-20 at any size.
_OVERSAMPLE_MARGIN = 64
# Bits needed to encode a phrase's length, in addition to its offset in the sample.
_LENGTH_BITS = 8
# Every n-th chunk of a language's sample is held out to calibrate its threshold.
_HOLDOUT_INTERVAL = 5
_PIECE_CHARS = 128
_SPACE = ord(" ")
_LETTER_TRANSLATION = bytes(
    byte if byte > 127 or chr(byte) in string.ascii_letters else _SPACE
    for byte in range(256)
)
_PREDICTION_TYPE = (
    "struct<lang: string, score: double, margin: double, has_letter: boolean>"
)
_LANGUAGE_SCHEMA = "lang string, letters binary, min_score double"


class LanguageProfile(NamedTuple):
    """A language's normalized training sample (`letters`) and its score threshold."""

    lang: str
    letters: bytes
    min_score: float


class _SuffixAutomaton(NamedTuple):
    """The suffix automaton of a sample. Transitions from start state 0 are stored separately."""

    phrase_bits: float
    from_start: np.ndarray
    moves: np.ndarray


def fit_languages(
    labelled_df: DataFrame,
    sample_texts: int = 256,
    sample_bytes: int = 1 << 17,
    max_languages: int = 256,
    max_bytes: int = 1 << 23,
) -> list[LanguageProfile]:
    """Fit a profile per non-null `lang` on up to `sample_texts` whole texts within `sample_bytes`.

    Distinct texts containing letters are sampled by hash, so ids and row order do not matter. They
    are added greedily while they fit, with those over a sixteenth of `sample_bytes` considered last
    so that no single text dominates a language. If none fits, the shortest is used.

    Raises `ValueError` for more than `max_languages` languages or `max_bytes` of samples in total.
    This bounds the collected and broadcast data, and each worker's automata. Empty input returns
    an empty list.
    """
    if not 0 < sample_texts <= _MAX_SAMPLE_TEXTS:
        raise ValueError(f"sample_texts must be between 1 and {_MAX_SAMPLE_TEXTS}")
    valid_df = (
        labelled_df.select("lang", text_of().alias("text"))
        .where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
        .withColumns({"draw": F.xxhash64("text"), "bytes": F.octet_length("text")})
    )
    candidates_df = _bottom_k_sample(valid_df.drop("text"), sample_texts, max_languages)
    selected_rows = list(_limit_to_byte_budget(candidates_df.collect(), sample_bytes))
    release_materialized(candidates_df)
    if (total_bytes := sum(row.bytes for row in selected_rows)) > max_bytes:
        raise ValueError(
            f"the samples take {total_bytes} bytes; max_bytes is {max_bytes}"
        )
    if not selected_rows:
        return []

    table = pa.Table.from_pylist([row.asDict() for row in selected_rows])
    selected_df = labelled_df.sparkSession.createDataFrame(table)
    samples_df = valid_df.join(
        F.broadcast(selected_df), ["lang", "draw"], "left_semi"
    ).distinct()
    profiles = (
        samples_df.groupBy("lang")
        .applyInArrow(_fit_language, _LANGUAGE_SCHEMA)
        .collect()
    )
    return sorted(
        LanguageProfile(lang, bytes(letters), score)
        for lang, letters, score in profiles
    )


def identify_language(
    docs: DataFrame, languages: Sequence[LanguageProfile], output: str = "language"
) -> DataFrame:
    """Add or replace the struct column `output` with a prediction based only on the full `text`.

    - `lang`: the language whose phrases encode the text in the fewest bits; ties go to the first.
      Case, digits and ASCII punctuation are ignored.
    - `score`: `2 ** -(bits per byte / 8)`. At 0.5 the encoding is the same size as the raw bytes.
    - `margin`: the fraction of bits saved over the second-best language; 1 if there is none.
    - `has_letter`: whether the text contains a Unicode letter.

    Null, empty and letterless texts get `und` with score and margin 0, as do all texts when
    `languages` is empty. All rows are preserved, including duplicates, and empty input gives empty
    output. A task needs memory of about 20 times the size of the longest text.
    """
    predict = text_udf(
        functools.partial(_predict, model=_broadcast_languages(docs, languages)),
        _PREDICTION_TYPE,
    )
    return docs.withColumn(output, predict(text_of()))


def filter_identified(
    docs: DataFrame,
    languages: Sequence[LanguageProfile],
    min_score: float | None = None,
) -> DataFrame:
    """Keep rows whose text contains letters and meets the predicted language's `min_score`.

    The learned threshold is relaxed by one phrase per text, so that a single rare word does not
    get a short text dropped. An explicit `min_score` overrides it and is applied exactly.

    If `languages` is empty, all texts containing letters are kept. Rows are returned unchanged.
    """
    predicate = functools.partial(
        _passes_threshold,
        model=_broadcast_languages(docs, languages),
        min_score=min_score,
    )
    return docs.where(text_udf(predicate, "boolean")(text_of()))


def _broadcast_languages(
    docs: DataFrame, languages: Sequence[LanguageProfile]
) -> Broadcast:
    """Broadcast the profiles as a dict in which each worker caches its automata across tasks."""
    return share(docs.sparkSession, dict.fromkeys(map(tuple, languages)))


def _iter_automata(
    model: Broadcast,
) -> Iterator[tuple[LanguageProfile, _SuffixAutomaton]]:
    for language in map(LanguageProfile._make, model.value):
        model.value[language] = model.value[language] or _build_automaton(
            language.letters
        )
        yield language, model.value[language]


def _bottom_k_sample(hashes_df: DataFrame, count: int, max_languages: int) -> DataFrame:
    """Return the `count` smallest distinct hashes (`draw`) for each language.

    Hashes are uniform, so a cutoff can be estimated from a language's row count. Only about twice
    the requested number reach the ranking task, regardless of the number of rows or partitions.
    """
    distinct_df = checkpoint(hashes_df.distinct())
    counts_df = distinct_df.groupBy("lang").count()
    if (num_languages := counts_df.count()) > max_languages:
        raise ValueError(
            f"{num_languages} languages are labelled; max_languages is {max_languages}"
        )
    expected_rank = (F.col("draw") / 2.0**64 + 0.5) * F.col("count")
    is_candidate = expected_rank <= 2 * count + _OVERSAMPLE_MARGIN
    candidates_df = distinct_df.join(F.broadcast(counts_df), "lang").where(is_candidate)
    rank = (
        F.row_number().over(Window.partitionBy("lang").orderBy("draw")).alias("place")
    )
    sampled_df = checkpoint(
        candidates_df.select(*hashes_df.columns, rank).where(F.col("place") <= count)
    )
    release_materialized(distinct_df)
    return sampled_df


def _limit_to_byte_budget(candidates: list[Row], budget: int) -> Iterator[Row]:
    ordered = sorted(
        candidates, key=lambda text: (text.lang, 16 * text.bytes > budget, text.draw)
    )
    for _, group in itertools.groupby(ordered, lambda text: text.lang):
        texts, remaining_bytes = list(group), budget
        for text in texts:
            if text.bytes <= remaining_bytes:
                remaining_bytes -= text.bytes
                yield text
        if remaining_bytes == budget:
            yield min(texts, key=lambda text: text.bytes)


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase the texts and collapse each run of non-letter ASCII into a single space."""
    data, offsets = to_byte_buffer(pc.utf8_lower(texts))
    data = np.frombuffer(data.tobytes().translate(_LETTER_TRANSLATION), np.uint8)
    after_space = np.concatenate([[False], data == _SPACE])
    after_space[offsets] = False
    extra_spaces = np.flatnonzero(after_space[:-1] & (data == _SPACE))
    return np.delete(data, extra_spaces), offsets - extra_spaces.searchsorted(offsets)


def _fit_language(sample: pa.Table) -> pa.Table:
    joined = " ".join(sample.sort_by("draw")["text"].to_pylist())
    letters = _normalize_texts(pa.array([joined]))[0].tobytes()
    min_score = _calibrate_threshold(letters.decode())
    return pa.table(
        {"lang": sample["lang"][:1], "letters": [letters], "min_score": [min_score]}
    )


def _build_automaton(letters: bytes) -> _SuffixAutomaton:
    start, *states = _build_transitions(letters)
    from_start = np.zeros(256, np.uint64)
    from_start[list(start)] = list(start.values())
    keys = [
        state << 8 | byte
        for state, transitions in enumerate(states, 1)
        for byte in transitions
    ]
    targets = [target for transitions in states for target in transitions.values()]
    table = build_table(np.array(keys), np.array(targets))
    return _SuffixAutomaton(
        math.log2(len(letters) + 1) + _LENGTH_BITS, from_start, table
    )


def _calibrate_threshold(sample: str) -> float:
    """Return the midpoint between the scores of held-out text and of the same letters shuffled.

    Both rise with sample size and bytes per letter, so a fixed threshold would not work. Held-out
    scores use the lower quartile, since chunks that duplicate training text score far too high.
    """
    chunks = [sample[i : i + _PIECE_CHARS] for i in range(0, len(sample), _PIECE_CHARS)]
    holdout = chunks[::_HOLDOUT_INTERVAL]
    del chunks[::_HOLDOUT_INTERVAL]
    automaton = _build_automaton("".join(chunks).encode())
    shuffle = np.random.default_rng(0).permutation
    shuffled = ["".join(shuffle(list(chunk))) for chunk in holdout]

    def score_texts(texts: list[str]) -> np.ndarray:
        data, offsets = to_byte_buffer(pa.array(texts))
        return _bits_to_score(_TextSegments(data, offsets).bits(automaton), offsets)

    return (
        float(
            np.quantile(score_texts(holdout), 0.25) + np.median(score_texts(shuffled))
        )
        / 2
    )


def _build_transitions(text: bytes) -> list[dict[int, int]]:
    """Build each state's transitions using the online construction of Blumer et al. (1985)."""
    transitions: list[dict[int, int]] = [{}]
    suffix_link, max_length, last = [-1], [0], 0
    for byte in text:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_link.append(0)
        max_length.append(max_length[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_link[state]
        if state < 0:
            continue
        suffix_link[last] = target = transitions[state][byte]
        if max_length[target] > max_length[state] + 1:
            transitions.append(dict(transitions[target]))
            suffix_link.append(suffix_link[target])
            max_length.append(max_length[state] + 1)
            suffix_link[target] = suffix_link[last] = clone = len(transitions) - 1
            while state >= 0 and transitions[state].get(byte) == target:
                transitions[state][byte] = clone
                state = suffix_link[state]
    return transitions


class _TextSegments:
    """Texts split into segments so that an automaton can process them in one vectorized pass.

    A new phrase starts wherever the next byte cannot extend the current match. Greedy parses
    converge quickly, so the warm-up almost always enters a segment in the previous segment's exit
    state. Segments where the states differ are re-parsed from that exit state, so the result is
    identical to a sequential pass over the whole text.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        segment_offsets = lengths_to_offsets(-(-np.diff(offsets) // _SEGMENT_BYTES))
        self._data = data
        self._texts = len(offsets) - 1
        self._owners = offsets_to_parent_indices(segment_offsets)
        index_in_text = np.arange(segment_offsets[-1]) - segment_offsets[self._owners]
        self._starts = offsets[self._owners] + index_in_text * _SEGMENT_BYTES
        self._lengths = np.minimum(
            offsets[self._owners + 1] - self._starts, _SEGMENT_BYTES
        )
        self._continues = np.append(index_in_text > 0, False)
        continuation_starts = self._starts[index_in_text > 0]
        self._run_up = [
            data[continuation_starts + i]
            for i in range(-_RUN_UP_BYTES, 0)
            if len(continuation_starts)
        ]

        self._order = np.argsort(-self._lengths, kind="stable")
        active_counts = (-self._lengths[self._order]).searchsorted(
            -np.arange(_SEGMENT_BYTES)
        )
        starts = self._starts[self._order]
        self._columns = [
            data[starts[:count] + i] for i, count in enumerate(active_counts) if count
        ]

    def bits(self, automaton: _SuffixAutomaton) -> np.ndarray:
        """Return the number of bits needed to encode each text as phrases."""
        continuations = np.flatnonzero(self._continues)
        entry_states, exit_states, phrase_counts = np.zeros(
            (3, len(self._owners)), np.uint64
        )
        entry_states[continuations] = _run_automaton(
            automaton, entry_states[continuations], self._run_up
        )[0]
        parsed = _run_automaton(automaton, entry_states[self._order], self._columns)
        exit_states[self._order], phrase_counts[self._order] = parsed

        get_next_state = functools.cache(
            functools.partial(look_up_one, automaton.moves)
        )
        for i in continuations[
            entry_states[continuations] != exit_states[continuations - 1]
        ]:
            while self._continues[i] and entry_states[i] != exit_states[i - 1]:
                entry_states[i] = exit_states[i - 1]
                state, count = int(entry_states[i]), 0
                for byte in self._data[self._starts[i] :][: self._lengths[i]].tolist():
                    if (state := get_next_state(state << 8 | byte)) == MISSING:
                        state = int(automaton.from_start[byte])
                        count = count + 1
                exit_states[i], phrase_counts[i] = state, count
                i += 1
        # The last phrase is truncated by the end of the text, so it counts as half a phrase.
        return (
            np.bincount(self._owners, phrase_counts, self._texts) - 0.5
        ) * automaton.phrase_bits


def _run_automaton(
    automaton: _SuffixAutomaton, states: np.ndarray, columns: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Advance the first `len(column)` states by each column of bytes, counting new phrases."""
    phrase_counts = np.zeros(len(states), np.uint16)
    for column in columns:
        next_states = look_up(
            automaton.moves, states[: len(column)] << np.uint64(8) | column
        )
        unmatched = np.flatnonzero(next_states == MISSING)
        next_states[unmatched] = automaton.from_start[column[unmatched]]
        states[: len(column)] = next_states
        phrase_counts[unmatched] += 1
    return states, phrase_counts


def _bits_to_score(bits: np.ndarray | float, offsets: np.ndarray) -> np.ndarray:
    return np.exp2(-bits / (8 * np.maximum(np.diff(offsets), 1)))


def _predict(texts: pa.Array, model: Broadcast) -> pa.Array:
    data, offsets = _normalize_texts(texts)
    segments = _TextSegments(data, offsets)
    has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    labels = [UNDETERMINED] * 2
    bits = [np.full(len(texts), np.inf)] * 2
    for language, automaton in _iter_automata(model):
        bits.append(np.where(has_letter, segments.bits(automaton), np.inf))
        labels.append(language.lang)
    best, second_best = np.sort(bits, axis=0)[:2]
    return to_struct_array(
        lang=pa.array(labels).take(np.argmin(bits, axis=0)),
        score=_bits_to_score(best, offsets),
        margin=1
        - np.divide(
            best, second_best, out=np.ones(len(texts)), where=np.isfinite(best)
        ),
        has_letter=has_letter,
    )


def _passes_threshold(
    texts: pa.Array, model: Broadcast, min_score: float | None
) -> pa.Array:
    predictions = _predict(texts, model)
    offsets = _normalize_texts(texts)[1]
    lang, score, _, has_letter = (
        field.to_numpy(zero_copy_only=False) for field in predictions.flatten()
    )
    threshold = np.zeros(len(texts))
    for language, automaton in _iter_automata(model):
        language_threshold = language.min_score * _bits_to_score(
            automaton.phrase_bits, offsets
        )
        threshold = np.where(lang == language.lang, language_threshold, threshold)
    if min_score is not None and model.value:
        threshold = min_score
    return pa.array(has_letter & (score >= threshold))
