"""Tests that each query with a SQL spec returns the same result as that spec."""

import pytest

from deskfunnel.catalog import QUERIES
from deskfunnel.specs import has_spec
from tests.comparing import assert_matches_spec

QUERIES_WITH_SPECS = [name for name in QUERIES if has_spec(name)]


@pytest.mark.parametrize("name", QUERIES_WITH_SPECS)
def test_query_matches_spec_on_sample_data(spark, sample_dir, name):
    assert_matches_spec(QUERIES[name](spark, sample_dir), name, sample_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SPECS)
def test_query_matches_spec_on_edge_cases_with_hot_key_splitting(
    spark, awkward_dir, dense_sample, name
):
    assert_matches_spec(QUERIES[name](spark, awkward_dir), name, awkward_dir)
