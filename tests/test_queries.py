"""Tests that each query matches its pure Python reference implementation."""

import os

import pytest

from tests.comparing import (
    QUERIES,
    assert_same_rows,
    get_brute_force_query,
    compute_expected_rows,
    to_comparable_rows,
)

# These queries are tested separately in `test_validation.py` and `test_spec_proposals.py`.
NONDETERMINISTIC_QUERIES = {"validate_extended_rules", "spec_inference"}


@pytest.mark.parametrize(
    "query", [name for name in QUERIES if name not in NONDETERMINISTIC_QUERIES]
)
@pytest.mark.parametrize("folder", ["odd", "sample", "dirty"])
def test_query_matches_brute_force(result_of, folders, query, folder):
    if not os.path.isdir(folders[folder]) and folder == "dirty":
        pytest.skip("the sample tables come without a dirty copy")
    expected = compute_expected_rows(query, folders[folder])
    assert expected, "the input does not exercise this query"
    assert_same_rows(to_comparable_rows(query, result_of(query, folder)), expected)


def test_every_deterministic_query_has_a_reference_implementation():
    assert {
        name for name in QUERIES if not get_brute_force_query(name)
    } == NONDETERMINISTIC_QUERIES
