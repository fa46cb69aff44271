"""Check that every catalog query with a SQL spec returns the same result as that spec."""

import pytest

from tests.compare import assert_matches_sql
from tradetape.catalog import discover_queries
from tradetape.sql_specs import has_sql_spec, load_sql_spec

QUERIES = discover_queries()
QUERIES_WITH_SPECS = [name for name in QUERIES if has_sql_spec(name)]
JOB_QUERIES = [
    name
    for name in QUERIES_WITH_SPECS
    if not QUERIES[name].__module__.endswith("steps")
]


@pytest.mark.parametrize("name", QUERIES_WITH_SPECS)
def test_matches_spec_on_edge_cases_with_all_keys_hot(
    spark, awkward_dir, everything_is_hot, name
):
    result_df = QUERIES[name](spark, awkward_dir)
    assert assert_matches_sql(result_df, awkward_dir, load_sql_spec(name)) > 0


@pytest.mark.slow
@pytest.mark.parametrize("name", JOB_QUERIES)
def test_matches_spec_on_sample_data(spark, medium_dir, name):
    assert (
        assert_matches_sql(
            QUERIES[name](spark, medium_dir), medium_dir, load_sql_spec(name)
        )
        > 0
    )


@pytest.mark.slow
@pytest.mark.parametrize(
    "name", [n for n in QUERIES if n in JOB_QUERIES or n not in QUERIES_WITH_SPECS]
)
def test_handles_empty_tables(spark, empty_dir, name):
    result_df = QUERIES[name](spark, empty_dir)
    if name in QUERIES_WITH_SPECS:
        assert_matches_sql(result_df, empty_dir, load_sql_spec(name))
    else:
        assert result_df.count() == 0
