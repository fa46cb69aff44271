"""Test that prefiltering before a join keeps every matching row at any broadcast size limit."""

import pytest
from pyspark.sql import functions as F

from tests.test_plans import get_shuffled_columns
from tradetape.llm import queries
from tradetape.llm.columns import MAX_BROADCAST_BYTES, prefilter_by_key
from tradetape.workspace import write_step


@pytest.fixture
def allow_broadcasts_of(spark):
    """Yield a function that sets the maximum broadcast size in bytes."""
    yield lambda max_bytes: spark.conf.set(MAX_BROADCAST_BYTES.setting, max_bytes)
    spark.conf.unset(MAX_BROADCAST_BYTES.setting)


@pytest.mark.parametrize("key", ["id", "struct(nullif(id, 0) AS id, 1 AS other)"])
@pytest.mark.parametrize(
    "size, most_rows", [(16_000, 1_000), (4_000, 1_600), (0, 20_000)]
)
def test_prefilter_keeps_all_matches_with_bounded_false_positives(
    spark, allow_broadcasts_of, key, size, most_rows
):
    allow_broadcasts_of(size)
    df = spark.range(20_000).selectExpr("id", f"{key} AS key", "string(id) AS text")
    join_keys = write_step(
        df.filter("id % 20 = 0").select("key"), bytes=16 * F.count("*")
    )
    filtered_df = prefilter_by_key(df, join_keys, "key")
    retained_ids = [row.id for row in filtered_df.collect()]
    assert set(range(0, 20_000, 20)) <= set(retained_ids)
    assert len(set(retained_ids)) == len(retained_ids) <= most_rows
    assert filtered_df.columns == df.columns
    assert not any("text" in columns for columns in get_shuffled_columns(filtered_df))


@pytest.mark.parametrize("query", [queries.near_duplicates, queries.benchmark_overlap])
def test_bloom_filter_does_not_change_results(
    spark, small_dir, allow_broadcasts_of, query
):
    expected = sorted(query(spark, small_dir).collect())
    allow_broadcasts_of(64)
    assert sorted(query(spark, small_dir).collect()) == expected
