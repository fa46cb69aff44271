"""Check that physical plans contain no unnecessary reads, shuffles or broadcasts."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import DataFrame

from tests.builders import (
    DEFAULT_ALERT,
    CHANNEL,
    WATCHED_CHANNELS,
    write_landing_file,
    make_ledger_df,
    message,
    trade,
)
from tradetape import workspace
from tradetape.ingest.queries import extract_trades
from tradetape.ingest.rules import LIVE_RULES, extract_history_trades, validate_messages
from tradetape.models.recommendations import backtest_recommendations
from tradetape.models.skill import wallet_skill_ratings
from tradetape.operators.skew import lookup_join, repeated_lookup
from tradetape.plans import steps
from tradetape.reports import queries as reports
from tradetape.reports import wallets
from tradetape.schemas import MESSAGES_SCHEMA
from tradetape.session import MAX_BROADCAST_ROWS
from tradetape.sources.messages import read_messages
from tradetape.sources.tables import live_messages, wallet_transactions
from tradetape.workspace import materialize, row_count


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_shuffled_columns(df: DataFrame) -> list[str]:
    """Return the input columns of each shuffle exchange in the physical plan."""
    return re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", get_query_plan(df))


@pytest.fixture
def no_guessed_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_backfill_pushes_down_filters_and_shuffles_once_without_text_columns(
    spark, tmp_path
):
    # The alerts are synthetic.
    for index in range(spark.sparkContext.defaultParallelism):
        write_landing_file(
            tmp_path, [message(index + 1, DEFAULT_ALERT)], MESSAGES_SCHEMA
        )
    trades_df = extract_history_trades(
        read_messages(spark, str(tmp_path)), WATCHED_CHANNELS
    )
    (shuffled_columns,) = get_shuffled_columns(trades_df)
    assert "description" not in shuffled_columns and "embeds" not in shuffled_columns
    assert f"EqualTo(channel_id,{CHANNEL})" in get_query_plan(trades_df)
    assert "row_number(), 1, Partial" in get_query_plan(trades_df)
    assert get_query_plan(trades_df).count("regexp_extract(") == 9
    assert "Python" not in get_query_plan(trades_df)


@pytest.mark.parametrize(
    "query", [extract_trades, steps.extract_wallet, steps.live_embed_cutoff]
)
def test_extraction_shuffles_once_without_text_columns(spark, awkward_dir, query):
    result_df = query(spark, awkward_dir)
    (shuffled_columns,) = get_shuffled_columns(result_df)
    assert "description" not in shuffled_columns and "embeds" not in shuffled_columns
    assert "Sort" not in get_query_plan(result_df)


def test_live_message_validation_does_not_shuffle(spark, awkward_dir):
    assert (
        get_shuffled_columns(
            validate_messages(live_messages(spark, awkward_dir), LIVE_RULES)
        )
        == []
    )


def test_wallet_totals_hash_aggregate_the_ledger_before_any_sort(
    spark, small_dir, monkeypatch
):
    plans = []

    def materialize_spy(df: DataFrame, **metrics) -> DataFrame:
        plans.append(get_query_plan(df))
        return materialize(df, **metrics)

    monkeypatch.setattr(wallets, "materialize", materialize_spy)
    wallets.side_totals(wallet_transactions(spark, small_dir))
    assert (
        re.findall(r"(?m)^\(\d+\) (\w*Aggregate|Sort)", plans[0])[:2]
        == ["HashAggregate"] * 2
    )


def test_reports_use_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = get_query_plan(
        wallets.wallet_sell_stats(wallet_transactions(spark, small_dir))
    )
    (read_schema,) = re.findall(r"ReadSchema: (.*)", plan)
    assert "EqualTo(action,SELL)" in plan
    assert set(re.findall(r"(\w+):", read_schema)) == {
        "message_id",
        "wallet_address",
        "contract_address",
        "action",
        "pnl",
    }


def test_chained_running_totals_share_one_shuffle(spark, small_dir):
    assert len(get_shuffled_columns(reports.wallet_drawdown(spark, small_dir))) == 1


@pytest.mark.parametrize("excess, is_broadcast", [(0, True), (1, False), (None, False)])
def test_lookup_table_is_broadcast_only_within_row_limit(
    spark, no_guessed_broadcasts, excess, is_broadcast
):
    table_rows = None if excess is None else MAX_BROADCAST_ROWS.default + excess
    joined_df = lookup_join(spark.range(9), spark.range(3), "id", table_rows=table_rows)
    assert ("BroadcastHashJoin" in get_query_plan(joined_df)) == is_broadcast
    assert joined_df.count() == 3


def test_repeated_lookup_shuffles_its_input_only_once(
    spark, everything_is_hot, no_guessed_broadcasts
):
    edges_df = materialize(
        spark.range(600).selectExpr("IF(id % 3 = 0, 0, id) AS key", "id AS edge")
    )
    lookup_df = spark.range(600).selectExpr("id AS key", "-id AS score")
    with repeated_lookup(edges_df, "key", 600) as join_lookup:
        joined_df = join_lookup(lookup_df)
        assert get_query_plan(joined_df).count("ENSURE_REQUIREMENTS") == 1
        assert sorted(joined_df.collect()) == sorted(
            edges_df.join(lookup_df, "key").collect()
        )


@pytest.fixture
def stored_plans(spark, monkeypatch):
    """Capture the plan of every materialized result, with the broadcast limit set to two rows."""
    plans, original_store = [], workspace._store

    def store_spy(df, *args):
        plans.append(get_query_plan(df))
        return original_store(df, *args)

    monkeypatch.setattr(workspace, "_store", store_spy)
    spark.conf.set(MAX_BROADCAST_ROWS.setting, 2)
    yield plans
    spark.conf.unset(MAX_BROADCAST_ROWS.setting)


def closed_positions(spark) -> DataFrame:
    """Build a ledger of twelve wallets that each bought and sold five of nine tokens."""
    trades = [
        trade(f"W{wallet}", f"T{(wallet + token) % 9}", action, sol)
        for wallet in range(12)
        for token in range(5)
        for action, sol in (("BUY", 2), ("SELL", 1 + wallet % 3))
    ]
    return workspace.write_step(make_ledger_df(spark, trades))


def test_skill_ratings_do_not_broadcast_large_tables(spark, stored_plans):
    ratings_df = wallet_skill_ratings(closed_positions(spark))
    assert not any(
        "BroadcastExchange" in plan
        for plan in [*stored_plans, get_query_plan(ratings_df)]
    )
    assert [row.positions for row in ratings_df.collect()] == [5] * 12


def test_recommendations_do_not_broadcast_large_tables(spark, stored_plans):
    recommendations_df = backtest_recommendations(closed_positions(spark))
    assert not any(
        "BroadcastExchange" in plan
        for plan in [*stored_plans, get_query_plan(recommendations_df)]
    )
    assert (
        sorted(row.is_hidden for row in recommendations_df.collect())
        == [False] * 48 + [True] * 12
    )


def test_row_count_of_materialized_result_triggers_no_job(spark):
    materialized_df = materialize(spark.range(7))
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    last_job_id = max(get_job_ids())
    assert row_count(materialized_df) == 7
    assert max(get_job_ids()) == last_job_id
