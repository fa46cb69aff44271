"""Check FIFO lots, holdings and token rotation against hand-computed cases with synthetic alerts."""

from datetime import UTC, timedelta

import pytest

from tests.builders import (
    START_TIME,
    TOKEN,
    WATCHED_CHANNELS,
    make_alert,
    make_ledger_df,
    message,
    make_messages_df,
    trade,
)
from tradetape.models.backtest import follow_backtest
from tradetape.network.rotation import token_rotation
from tradetape.reports.holdings import token_holders_daily, wallet_exposure
from tradetape.reports.lots import fifo_lots, priced_trades, unrealized_pnl

HOUR, DAY = 3600, 24 * 3600

# (action, token amount, SOL amount) for the trades of a single position, one minute apart.
SWAPS = [
    ("SELL", "40", "1"),
    ("BUY", "100", "1"),
    ("BUY", "100", "3"),
    ("SELL", "150", "6"),
    ("SELL", "80", "4"),
    ("BUY", "1,000", "20"),
    ("SELL", "400", "9,000"),
]


@pytest.fixture(scope="module")
def trades(spark):
    messages = [
        message(
            message_id,
            make_alert(
                "SELL",
                action,
                "**1,234.5**",
                f"**{tokens}** **[TOK](u)** for **{sol}**",
            ),
            created_at=START_TIME.replace(tzinfo=UTC) + timedelta(minutes=message_id),
        )
        for message_id, (action, tokens, sol) in enumerate(SWAPS, 1)
    ]
    return priced_trades(make_messages_df(spark, messages), WATCHED_CHANNELS)


def test_sells_match_only_earlier_buys_in_fifo_order(trades):
    lots_df = fifo_lots(trades).drop("wallet_address", "contract_address", "bought_at")
    assert {row[:4]: pytest.approx(row[4:]) for row in lots_df.collect()} == {
        (2, 4, 120, 100): (1, 4),
        (3, 4, 60, 50): (1.5, 2),
        (3, 5, 120, 50): (1.5, 2.5),
        (6, 7, 60, 400): (8, 9000),
        (6, None, None, 600): (12, None),
    }


def test_unrealized_pnl_is_robust_to_a_price_outlier(trades):
    (position,) = unrealized_pnl(trades).collect()
    assert (position.tokens_held, position.price_sol) == (600, 0.05)
    assert (position.realized_sol, position.unrealized_sol) == pytest.approx(
        (8996.5, 18)
    )


def test_sold_tokens_are_reported_as_matched_or_unmatched(trades):
    (position,) = unrealized_pnl(trades).collect()
    assert (position.matched_tokens, position.unmatched_tokens) == (
        150 + 50 + 400,
        40 + 30,
    )
    assert position.unmatched_sol == pytest.approx(1 + 1.5)


def test_misclassified_sell_opens_no_lot_and_all_positions_are_reported(spark):
    misclassified_alert = make_alert(
        "#TOK", "#BUYBACK", "**1,234.5**", "**10** **[TOK](u)** for **2**"
    )
    unpriced_alert = make_alert(TOKEN, TOKEN + "2")
    messages_df = make_messages_df(
        spark, [message(1, misclassified_alert), message(2, unpriced_alert)]
    )
    trades_df = priced_trades(messages_df, WATCHED_CHANNELS)
    assert fifo_lots(trades_df).collect() == []
    positions_df = unrealized_pnl(trades_df).select(
        "unpriced_trades",
        "unmatched_tokens",
        "unmatched_sol",
        "realized_sol",
        "unrealized_sol",
    )
    assert sorted(positions_df.collect()) == [(0, 10, 2, 0, 0), (1, 0, 0, 0, 0)]


def test_holding_spans_first_buy_to_full_sell(spark):
    ledger_df = make_ledger_df(
        spark,
        [
            trade("A", "X", "BUY", 1),
            trade("A", "X", "BUY", 1, HOUR),
            trade("A", "Y", "BUY", 1, 2 * HOUR),
            trade("A", "X", "SELL", 1, DAY, sold_percent=100),
            trade("A", "Z", "BUY", 1, DAY),
            trade("B", "X", "SELL", 1, sold_percent=100),
            trade("B", "X", "BUY", 1, HOUR),
        ],
    )
    daily_df = (
        token_holders_daily(ledger_df)
        .filter("contract_address = 'X'")
        .orderBy("trade_date")
    )
    assert [row[2:] for row in daily_df.collect()] == [(2, 0, 2), (0, 1, 1)]
    assert min(wallet_exposure(ledger_df).collect()) == (
        "A",
        3,
        2,
        2,
        START_TIME.replace(hour=2),
    )


def test_rotation_requires_next_buy_to_be_a_different_token(spark):
    events = [("X", "SELL", 5, 0), ("Y", "BUY", 3, HOUR), ("Z", "BUY", 1, HOUR + 1)]
    events += [("Y", "SELL", 1, DAY), ("Y", "BUY", 1, DAY + 1)]
    events += [("Z", "SELL", 1, 2 * DAY), ("X", "BUY", 1, 2 * DAY + HOUR + 1e-6)]
    rotations = token_rotation(
        make_ledger_df(spark, [trade("A", *event) for event in events])
    ).collect()
    assert rotations == [("X", "Y", 1, 1, 3, START_TIME.replace(hour=1))]


def test_backtest_follows_wallet_only_from_the_week_after_it_qualifies(spark):
    wins = [trade("A", "X", "SELL", 1, n, message_id=n, pnl=1) for n in range(1, 11)]
    buys = [trade("A", "X", "BUY", 5), trade("A", "Y", "BUY", 2, 7 * DAY)]
    weeks = (
        follow_backtest(make_ledger_df(spark, wins + buys))
        .orderBy("week_start")
        .collect()
    )
    assert [(week.followed, week.roi_percentage) for week in weeks] == [
        (False, 100),
        (True, -100),
    ]
