"""Test reports on ties and boundary values against hand-calculated results.

All wallets, tokens and alerts are synthetic. The base timestamp, 2024-01-10, is a Wednesday.
"""

from datetime import UTC, date, timedelta
from decimal import Decimal

import pytest

from tests.builders import (
    CHANNEL,
    OTHER_CHANNEL,
    START_TIME,
    WATCHED_CHANNELS,
    make_df,
    make_ledger_df,
    message,
    make_messages_df,
    trade,
)
from tradetape.ingest import feed_health
from tradetape.network.affinity import similar_wallets
from tradetape.reports import dollars, names, price_moves, rankings, timelines, wallets
from tradetape.schemas import TRADE_QUANTITIES_SCHEMA
from tradetape.upkeep.audit import reconcile

TICK, HOUR, DAY = 1e-6, 3600, 24 * 3600


def at(seconds: float):
    return START_TIME + timedelta(seconds=seconds)


@pytest.fixture
def run(spark):
    """Return a helper that runs a report on the given trades and collects its sorted rows."""
    return lambda report, *trades: sorted(
        report(make_ledger_df(spark, list(trades))).collect()
    )


def test_drawdown_includes_starting_balance_and_uses_first_trough(run):
    # On tied timestamps a null message id sorts first, so the running total is 5, -3, 5, -3, -2.
    assert run(
        timelines.wallet_drawdown,
        trade("A", "X", "BUY", 8, message_id=1, id="a"),
        trade("A", "Y", "SELL", 5, id="z"),
        trade("A", "X", "SELL", 8, 1),
        trade("A", "X", "BUY", 8, 2),
        trade("A", "X", "SELL", 1, 3),
        trade("B", "X", "SELL", 2),
        trade("C", "X", "BUY", 2),
    ) == [
        ("A", -2, 5, 3, 8, START_TIME),
        ("B", 2, 2, 0, 0, None),
        ("C", -2, 0, 2, 2, START_TIME),
    ]


def test_win_streaks_ignore_buys_and_treat_zero_and_null_pnl_as_non_wins(run):
    assert run(
        timelines.win_streaks,
        trade("A", "X", "SELL", 1, 0, pnl=TICK),
        trade("A", "X", "BUY", 1, 1),
        trade("A", "Y", "SELL", 1, 2, pnl=1, id="z"),
        trade("A", "X", "SELL", 1, 2, pnl=0, message_id=1, id="a"),
        trade("A", "X", "SELL", 1, 3),
        trade("A", "X", "SELL", 1, 4, pnl=-1),
        trade("B", "X", "SELL", 1, pnl=1),
        trade("C", "X", "BUY", 1, pnl=1),
    ) == [("A", 5, 2, 3, -3), ("B", 1, 1, 0, 1)]


def test_outsized_buy_exceeds_five_times_baseline_of_five_prior_buys_in_30_days(run):
    baseline_buys = [
        trade(wallet, f"T{n}", "BUY", 2) for wallet in "AB" for n in range(5)
    ]
    assert run(
        timelines.outsized_buys,
        *baseline_buys,
        trade("A", "X", "BUY", 10, 30 * DAY),
        trade("A", "X", "BUY", 11, 30 * DAY, id="large"),
        trade("B", "X", "BUY", 99),
        trade("B", "X", "BUY", 999, 30 * DAY + TICK),
    ) == [("large", "A", "X", at(30 * DAY), 11, 5, 2, 5.5)]


def test_trailing_history_uses_calendar_day_windows(run):
    rows = run(
        timelines.trailing_history,
        trade("A", "X", "BUY", 2, DAY - TICK),
        trade("A", "X", "SELL", 0.995, DAY),
        trade("B", "X", "SELL", 1, 40 * DAY),
    )
    metrics_by_day = {
        (row[1] - START_TIME.date()).days: " ".join(map(str, row[2:])) for row in rows
    }
    assert list(metrics_by_day) == [*range(31), 40] and len(rows) == 32
    assert [metrics_by_day[day] for day in (0, 1, 6, 7, 8, 30)] == [
        "-2.00 -2.00 -2.00 -100.00 -100.00 -100.00",
        "1.00 -1.01 -1.01 None -50.25 -50.25",
        "0.00 -1.01 -1.01 None -50.25 -50.25",
        "0.00 1.00 -1.01 None None -50.25",
        "0.00 0.00 -1.01 None None -50.25",
        "0.00 0.00 1.00 None None None",
    ]


def test_reused_alias_starts_new_history_record_and_becomes_latest(run):
    trades = [
        trade("A", "X", "BUY", 1, 0, wallet_alias="m"),
        trade("A", "X", "BUY", 1, 1, wallet_alias="m", id="z"),
        trade("A", "X", "BUY", 1, 1, wallet_alias="m ", message_id=1, id="a"),
        trade("A", "X", "BUY", 1, 1, wallet_alias="M", message_id=2, id="b"),
        trade("A", "X", "BUY", 1, 1, wallet_alias="m", message_id=2, id="c"),
    ]
    assert run(names.alias_history, *trades) == [
        ("A", 1, "m", at(0), at(1), 2),
        ("A", 2, "m ", at(1), at(1), 1),
        ("A", 3, "M", at(1), at(1), 1),
        ("A", 4, "m", at(1), None, 1),
    ]
    assert run(wallets.latest_aliases, *trades) == [("A", "m")]


def test_leaderboard_breaks_ties_by_address_and_reports_previous_rank_outside_top_ten(
    run,
):
    sunday_trades = [
        trade(wallet, "X", "SELL", 1, 5 * DAY - TICK) for wallet in "ABCDEFGHIJK"
    ]
    later_trades = [trade("K", "X", "BUY", 2, 5 * DAY)]
    later_trades.append(trade("A", "X", "BUY", 3, 12 * DAY, wallet_alias="n"))
    rows = run(rankings.weekly_leaderboard, *sunday_trades, *later_trades)
    assert [row[1:3] for row in rows[:10]] == list(enumerate("ABCDEFGHIJ", 1))
    assert [rows[0], *rows[10:]] == [
        (date(2024, 1, 8), 1, "A", "n", 1, 1, None),
        (date(2024, 1, 15), 1, "K", "k", -2, 1, 11),
        (date(2024, 1, 22), 1, "A", "n", -3, 1, None),
    ]


def test_pnl_quintiles_handle_ties_and_fewer_than_five_wallets(run):
    january_trades = [
        trade(wallet, "X", "SELL", 1, 22 * DAY - TICK) for wallet in "ABCDEF"
    ]
    february_trades = [
        trade("A", "X", "BUY", 1, 22 * DAY),
        trade("F", "X", "SELL", 1, 22 * DAY),
    ]
    transitions = [
        (1, 0, 1, 0.5),
        (1, 3, 1, 0.5),
        (2, 0, 1, 1),
        (3, 0, 1, 1),
        (4, 0, 1, 1),
        (5, 1, 1, 1),
    ]
    rows = run(rankings.pnl_persistence, *january_trades, *february_trades)
    assert rows == [(date(2024, 1, 1), *transition) for transition in transitions]


def test_cohorts_include_inactive_weeks_through_last_ledger_week(run):
    assert run(
        rankings.wallet_cohorts,
        trade("A", "X", "BUY", 1),
        trade("B", "X", "BUY", 2, 5 * DAY - TICK),
        trade("C", "X", "SELL", 4, 5 * DAY),
        trade("A", "X", "SELL", 8, 12 * DAY),
    ) == [
        (date(2024, 1, 8), 0, 2, 2, -3, -3),
        (date(2024, 1, 8), 1, 2, 0, 0, -3),
        (date(2024, 1, 8), 2, 2, 1, 8, 5),
        (date(2024, 1, 15), 0, 1, 1, 4, 4),
        (date(2024, 1, 15), 1, 1, 0, 0, 4),
    ]


def test_early_buyers_require_ten_distinct_buyers_and_break_ties_by_address(run):
    ten_wallet_buys = [
        trade(wallet, "X", "BUY", 1, wallet != "J") for wallet in "ABCDEFGHIJ"
    ]
    nine_wallet_buys = [trade(wallet, "Y", "BUY", 1) for wallet in "BCDEFGHIZZ"]
    rows = run(
        rankings.early_buyers,
        *ten_wallet_buys,
        *nine_wallet_buys,
        trade("A", "X", "SELL", 5, -1),
    )
    expected_early = [("A", 1, 1, 100, 4), ("B", 1, 1, 100, -1), ("J", 1, 1, 100, -1)]
    assert rows == sorted(
        expected_early + [(wallet, 1, 0, 0, 0) for wallet in "CDEFGHI"]
    )


PRICED_TRADES = [
    trade("A", "X", "BUY", 1, HOUR - TICK),
    trade("B", "X", "BUY", 1, HOUR, amount_usd=100),
    trade("B", "X", "SELL", 2, 2 * HOUR - TICK, amount_usd=240),
    trade("B", "X", "SELL", 0, HOUR, amount_usd=7),
    trade("A", "X", "BUY", 5, HOUR, amount_usd=0),
    trade("A", "X", "SELL", 3, 3 * HOUR),
]


def test_sol_usd_rate_is_median_quote_and_is_forward_filled(run):
    assert run(dollars.sol_usd_rate, *PRICED_TRADES) == [
        (at(0), 0, None, None),
        (at(HOUR), 2, 110, at(HOUR)),
        (at(2 * HOUR), 0, 110, at(HOUR)),
        (at(3 * HOUR), 0, 110, at(HOUR)),
    ]


def test_usd_flows_keep_zero_amounts_and_leave_rows_before_first_rate_unpriced(run):
    assert run(dollars.wallet_usd_flows, *PRICED_TRADES) == [
        ("A", 0, 330, 1, 1),
        ("B", 100, 247, 0, 0),
    ]


def test_listener_gap_ends_only_at_history_message_also_received_live(spark):
    message_times = [(1, 5), (2, 9), (2, 3), (4, 0), (5, 6), (7, 7)]
    history = [
        message(n, created_at=at(t).replace(tzinfo=UTC), ingest_seq=t)
        for n, t in message_times
    ]
    live = [message(4, channel_id=OTHER_CHANNEL), message(6)]
    duplicated_dfs = (make_messages_df(spark, rows * 2) for rows in (history, live))
    assert sorted(
        feed_health.listener_gaps(*duplicated_dfs, WATCHED_CHANNELS).collect()
    ) == [
        (CHANNEL, 1, 2, 2, at(3), at(5)),
        (CHANNEL, 5, 7, 2, at(6), at(7)),
    ]


def test_first_delivery_is_late_when_lag_exceeds_ten_minutes(spark):
    arrivals = [(1, 1000), (2, 400), (3, 400 - TICK), (1, 0), (2, -1)]
    live = [
        message(n, created_at=at(t).replace(tzinfo=UTC), ingest_seq=seq)
        for seq, (n, t) in enumerate(arrivals)
    ]
    assert sorted(
        feed_health.delivery_lateness(make_messages_df(spark, live * 2)).collect()
    ) == [
        (CHANNEL, date(2024, 1, 9), 1, 1, 0, None),
        (CHANNEL, date(2024, 1, 10), 4, 1, 1, 600),
    ]


def test_reconcile_is_null_safe_and_excludes_null_message_ids(spark):
    stored_trades = [
        trade("A", "X", "BUY", 1, message_id=1, id="a"),
        trade("A", "X", "BUY", 1.5, TICK, message_id=1, id="b", pnl=0),
        trade("A", "X", "BUY", 1, message_id=2, id="c"),
        trade("A", "X", "BUY", 1, id="d"),
    ]
    rebuilt_df = make_ledger_df(
        spark, [trade("A", "X", "BUY", 1, message_id=n) for n in (1, 3)]
    )
    assert sorted(
        reconcile(make_ledger_df(spark, stored_trades), rebuilt_df.drop("id")).collect()
    ) == [
        (1, "a", "same", None, 0),
        (1, "b", "differs", "timestamp,amount_sol,pnl", Decimal("-0.5")),
        (2, "c", "ledger_only", None, None),
        (3, None, "missing", None, None),
    ]


def test_price_after_buys_uses_last_trade_within_elapsed_horizon(spark):
    trades = [
        trade("A", "X", "BUY", 1, id="first"),
        trade("A", "X", "BUY", 2, id="second"),
        trade("B", "X", "SELL", 9, 300, id="without a message"),
        trade("B", "X", "BUY", 4, 300, id="misread", message_id=1, sold_percent=50),
        trade("C", "X", "BUY", 8, 300 + TICK, id="beyond"),
        trade("B", "X", "SELL", 99, HOUR, id="read again"),
    ]
    quantities = [(row["id"], 10) for row in trades] + [("read again", None)]
    rows = [
        dict(zip(TRADE_QUANTITIES_SCHEMA.names, (n, *values)))
        for n, values in enumerate(quantities)
    ]
    input_dfs = make_ledger_df(spark, trades), make_df(
        spark, rows, TRADE_QUANTITIES_SCHEMA
    )
    assert sorted(price_moves.price_after_buys(*input_dfs).collect()) == [
        ("A", 5, 2, 2, 3),
        ("A", 60, 2, 2, 6),
        ("A", 1440, 2, 0, None),
        *[("C", minutes, 1, 0, None) for minutes in (5, 60, 1440)],
    ]


def test_similar_wallets_match_at_jaccard_threshold_when_all_tokens_are_hot_keys(
    run, everything_is_hot
):
    wallet_tokens = {
        "A": "abcdef",
        "B": "cdefgh",
        "C": "abcdef",
        "D": "abegh",
        "E": "abcd",
        "F": "ghijk",
    }
    trades = [
        trade(wallet, token, "BUY", 1)
        for wallet, tokens in wallet_tokens.items()
        for token in tokens
    ]
    expected = [("A", "B", 4, 0.5), ("A", "C", 6, 1), ("B", "C", 4, 0.5)]
    assert run(similar_wallets, *trades) == expected
