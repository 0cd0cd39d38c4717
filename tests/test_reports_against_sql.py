"""Test that exact (non-approximate) reports match their SQL definitions."""

import pytest

from nightledger.definitions import load_sql_definition
from nightledger.reports import guests, occupancy, payments
from tests.support import run_sql


def test_idle_gaps_match_sql_without_limit(spark, awkward_tables):
    sql_without_limit = load_sql_definition("longest_idle_gaps").replace("LIMIT 20", "")
    gaps = occupancy.longest_idle_gaps(spark, awkward_tables, top=1000).collect()
    assert list(map(tuple, gaps)) == run_sql(awkward_tables, sql_without_limit)
