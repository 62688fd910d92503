"""Test that every exact (non-approximate) report matches its equivalent SQL query."""

import pytest

from bordereau.equivalent_sql import load_sql_statements
from bordereau.plans import presets
from tests.support.compare import assert_matches_sql
from tests.support.extracts import supplied

SQL = load_sql_statements("bordereau.plans")

pytestmark = pytest.mark.parametrize("name", SQL)


def check(spark, name, extract_path):
    assert_matches_sql(
        getattr(presets, name)(spark, extract_path), SQL[name], extract_path
    )


def test_matches_sql_on_supplied_extract(spark, name):
    check(spark, name, supplied("sf0.01"))


def test_matches_sql_on_edge_cases_with_skewed_groups_split(
    spark, name, awkward_extract, as_on_a_cluster
):
    check(spark, name, awkward_extract)


def test_matches_sql_on_empty_tables(spark, name, empty_extract):
    check(spark, name, empty_extract)
