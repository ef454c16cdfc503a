"""Tests that every plan with a reference SQL statement matches DuckDB's result for that statement."""

import sys

import pytest

from reelwise.plans import all_plans
from tests.support import assert_matches_sql

PLANS = all_plans()
STATEMENTS = {
    name: statement
    for name, plan in PLANS.items()
    if (statement := getattr(sys.modules[plan.__module__], f"{name.upper()}_SQL", None))
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_generated_data(spark, data_root, name):
    data_dir = f"{data_root}/sf0.01"
    assert_matches_sql(PLANS[name](spark, data_dir), STATEMENTS[name], data_dir)


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_edge_cases_without_broadcasts(
    spark, awkward_dir, no_broadcast, name
):
    assert_matches_sql(PLANS[name](spark, awkward_dir), STATEMENTS[name], awkward_dir)


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(PLANS[name](spark, empty_dir), STATEMENTS[name], empty_dir)
