"""Brute-force reference implementations of the corpus operators."""

import itertools
import math
import re
from collections import Counter


def tokenize(text):
    return (text or "").encode().lower().split()


def get_shingles(text, width):
    words = tokenize(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def find_near_duplicate_groups(rows, width, threshold_pct=80):
    """Return each row's ID, its shingle count and the minimum ID in its near-duplicate group."""
    shingle_sets = [get_shingles(text, width) for _, text, *_ in rows]
    groups = list(range(len(rows)))
    for i, j in itertools.combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            groups = [groups[i] if group == groups[j] else group for group in groups]
    min_ids = {}
    for group, (doc_id, *_) in zip(groups, rows):
        if doc_id is not None:
            min_ids[group] = min(doc_id, min_ids.get(group, doc_id))
    return [
        (row[0], len(shingles), min_ids.get(group))
        for row, shingles, group in zip(rows, shingle_sets, groups)
    ]


def remove_repeated_passages(texts, window):
    """Yield the removed spans and the remaining bytes of each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(data[i : i + window] for data in encoded for i in range(len(data)))
    for data in encoded:
        removal_mask = bytearray(len(data))
        for i in range(len(data) - window + 1):
            if counts[data[i : i + window]] > 1:
                removal_mask[i : i + window] = b"x" * window
        spans = tuple(match.span() for match in re.finditer(b"x+", removal_mask))
        yield spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def remove_repeated_lines(texts, min_lines, min_chars):
    """Deduplicate runs of lines, processing the texts in corpus order.

    For each text, yield the remaining text, the deleted line numbers, the length of the longest
    repeated run, and the start and length of every maximal repeated run.
    """
    doc_lines = [(text or "").split("\n") for text in texts]
    nonblank_indices = [
        [i for i, line in enumerate(lines) if line.encode().strip()]
        for lines in doc_lines
    ]
    line_counts = Counter(line for lines in doc_lines for line in lines)

    def iter_candidate_runs(lines, indices):
        for first in range(len(indices)):
            for last in range(first, len(indices)):
                if line_counts[lines[indices[last]]] == 1:
                    break
                run = tuple(lines[i] for i in indices[first : last + 1])
                yield run, range(indices[first], indices[last] + 1)

    run_counts = Counter(
        run
        for doc in zip(doc_lines, nonblank_indices)
        for run, _ in iter_candidate_runs(*doc)
    )
    seen = set()
    for text, lines, indices in zip(texts, doc_lines, nonblank_indices):
        deleted, max_run_length, runs_by_end = set(), 0, {}
        for run, line_range in iter_candidate_runs(lines, indices):
            if run in seen and (
                len(run) >= min_lines or sum(map(len, run)) >= min_chars
            ):
                deleted.update(line_range)
            seen.add(run)
            if run_counts[run] > 1:
                max_run_length = max(max_run_length, len(run))
                runs_by_end.setdefault(line_range.stop, (line_range.start, len(run)))
        remaining = "\n".join(line for i, line in enumerate(lines) if i not in deleted)
        yield text and remaining, tuple(sorted(deleted)), max_run_length, tuple(
            dict(runs_by_end.values()).items()
        )


def compute_backoff_scores(texts, training_texts, order, backoff):
    """Yield each text's word count, log score and number of matches at each n-gram length."""

    def count_ngrams(text):
        words = tokenize(text)
        spans = (
            (end - n, end) for n in range(order + 1) for end in range(1, len(words) + 1)
        )
        return Counter(tuple(words[start:end]) for start, end in spans if start >= 0)

    counts = Counter()
    for text in texts if training_texts is None else training_texts:
        counts.update(count_ngrams(text))
    for text in texts:
        held_out = count_ngrams(text) if training_texts is None else Counter()
        words, log_score, match_counts = tokenize(text), 0.0, [0] * (order + 1)
        for end in range(1, len(words) + 1):
            ngram = tuple(words[max(end - order, 0) : end])
            factor = 1.0
            while ngram and counts[ngram] == held_out[ngram]:
                ngram, factor = ngram[1:], factor * backoff
            ngram_count = counts[ngram] - held_out[ngram] if ngram else 1
            log_score += math.log10(
                factor * ngram_count / max(counts[ngram[:-1]] - held_out[ngram[:-1]], 1)
            )
            match_counts[len(ngram)] += 1
        yield len(words), log_score, match_counts


def find_top_k_matches(queries, rows, k):
    """Yield (query ID, rank, vector ID, score) for each query's top k matches by dot product."""

    def drop_nulls(pairs):
        return [
            (i, v)
            for i, v in pairs
            if i is not None and v is not None and None not in v
        ]

    for query_id, query in drop_nulls(queries):
        scores = [
            (
                max(
                    min(sum(x * y for x, y in zip(query, vector)), 2**63 - 1), -(2**63)
                ),
                vec_id,
            )
            for vec_id, vector in drop_nulls(rows)
            if vec_id != query_id
        ]
        scores.sort(key=lambda match: (-match[0], match[1]))
        for rank, (score, vec_id) in enumerate(scores[:k], 1):
            yield query_id, rank, vec_id, score
