"""Shared fixtures for the corpus tests."""

import pytest

from tradetape.llm.columns import MAX_BROADCAST_BYTES


@pytest.fixture
def nothing_is_small(spark, everything_is_hot):
    """Disable broadcast joins so small inputs use the shuffled and salted plans for large data."""
    conf_overrides = {
        MAX_BROADCAST_BYTES.setting: 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    for key, value in conf_overrides.items():
        spark.conf.set(key, value)
    yield
    for key in conf_overrides:
        spark.conf.unset(key)
