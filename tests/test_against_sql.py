"""Check that every job with a reference SQL query matches it on typical and edge-case input."""

import pytest

from tallyhouse.registry import discover_queries
from tallyhouse.sql_files import has_sql, load_sql
from tallyhouse.warehouse import EmptyResultError
from tests.support.compare import assert_matches_sql
from tests.support.settings import LARGE_SCALE_CONF

QUERIES = {name: query for name, query in discover_queries().items() if has_sql(name)}
QUERIES_REJECTING_EMPTY_RESULTS = {"nps_summary_refresh", "user_profile_table"}


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_sample_data(spark, sample_dir, name):
    assert_matches_sql(QUERIES[name](spark, sample_dir), load_sql(name), sample_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_edge_cases_with_large_scale_conf(
    spark, configure, awkward_dir, name
):
    configure(LARGE_SCALE_CONF)
    assert_matches_sql(QUERIES[name](spark, awkward_dir), load_sql(name), awkward_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_or_raises_on_empty_tables(spark, empty_dir, name):
    if name in QUERIES_REJECTING_EMPTY_RESULTS:
        with pytest.raises(EmptyResultError):
            QUERIES[name](spark, empty_dir)
    else:
        assert_matches_sql(QUERIES[name](spark, empty_dir), load_sql(name), empty_dir)
