"""Test parsing and validation of alerts and messages, using valid and malformed synthetic data."""

from decimal import Decimal

import pytest

from tests.builders import (
    DEFAULT_ALERT,
    LISTENER,
    OTHER_CHANNEL,
    START_TIME,
    TOKEN,
    WALLET,
    WATCHED_CHANNELS,
    make_alert,
    make_df,
    message,
    make_messages_df,
    staged,
)
from tradetape.ingest.rules import (
    BACKFILL_RULES,
    LIVE_RULES,
    IngestRules,
    filter_eligible_messages,
    select_first_valid_trades,
    validate_messages,
)
from tradetape.ingest.validate import scaled_market_cap, validate_trades
from tradetape.schemas import STAGED_TRADES_SCHEMA

DEFAULT_TRADE = {
    "timestamp": START_TIME,
    "wallet_address": WALLET,
    "wallet_alias": "alice",
    "contract_address": TOKEN,
    "ticker": "TOK",
    "action": "SELL",
    "amount_sol": Decimal("1234.5"),
    "amount_usd": Decimal(185175),
    "market_cap": Decimal("950.25"),
    "sold_percent": Decimal(50),
    "pnl": Decimal("2.25"),
}

# Maps replacements in the default alert to the fields expected to differ from DEFAULT_TRADE.
ACCEPTED_CASES = {
    (): {},
    ("SELL", "BUY"): {"action": "BUY"},
    ("#TOK", "#BUYBACK"): {"action": "BUY", "ticker": "BUYBACK"},
    (f"`{WALLET}`\n", ""): {"wallet_address": TOKEN},
    ("**alice**\n", ""): {"wallet_alias": "1,234.5"},
    ("alice", " a\rb c "): {"wallet_alias": " a\rb c "},
    ("#TOK", "#A_B"): {"ticker": TOKEN[:20]},
    ("1,234.5", "0.0000001"): {"amount_sol": 0},
    ("$185,175.00", "$185"): {"amount_usd": None},
    ("950.25", "1.5M"): {"market_cap": Decimal("1.50")},
    ("950.25", "500K"): {"market_cap": None},
    ("950.25", "1.2B"): {"market_cap": Decimal("1.20")},
    ("50%", "12.5%"): {"sold_percent": None},
    ("+2.25", "-0.75"): {"pnl": Decimal("-0.75")},
    ("📈", "📉"): {"pnl": None},
    ("+2.25", "+1,200.5"): {"pnl": None},
}
# Maps replacements in the default alert to the expected verdict and missing fields.
REJECTED_CASES = {
    ("SELL", "sell"): ("missing_fields", "action"),
    ("alice", "TransferKing"): ("excluded", None),
    ("SELL on dex", "Close Token Account"): ("excluded", None),
    ("SELL on dex", "buy usdc"): ("excluded", None),
    ("alice", ""): ("missing_fields", "wallet_alias"),
    ("\n\n[TX]", "\n[TX]"): ("missing_fields", "contract_address"),
    ("\n\n[TX]", "", "#TOK", ""): ("missing_fields", "contract_address,ticker"),
    ("1,234.5", "0.00"): ("missing_fields", "amount_sol"),
    ("1,234.5", "１２"): ("missing_fields", "amount_sol"),
    ("1,234.5", "1,000,000"): ("out_of_range", None),
    ("1,234.5", ","): ("malformed_number", None),
    ("50%", "1000%"): ("out_of_range", None),
    ("+2.25", "1.2.3"): ("malformed_number", None),
}

EXCLUDED = make_alert("SELL", "TRANSFER")
INCOMPLETE = make_alert("SELL", "")
OVERFLOWING = make_alert("50%", "1000%")
MALFORMED = make_alert("+2.25", "1.2.3")
# Each case is (message, embed position stored by the listener, position stored by a backfill).
MESSAGE_CASES = [
    (message(1, DEFAULT_ALERT, channel_id=OTHER_CHANNEL), None, None),
    (message(2, DEFAULT_ALERT, author_id=LISTENER), None, 0),
    (message(3), None, None),
    (message(4, "", None, DEFAULT_ALERT), 2, 2),
    (message(5, DEFAULT_ALERT, DEFAULT_ALERT), 0, 0),
    (message(6, DEFAULT_ALERT, EXCLUDED), 0, 0),
    (message(7, EXCLUDED, DEFAULT_ALERT), None, 1),
    (message(8, INCOMPLETE, DEFAULT_ALERT), 1, 1),
    (message(9, OVERFLOWING, DEFAULT_ALERT), 1, 1),
    (message(10, MALFORMED, DEFAULT_ALERT), None, 1),
]


@pytest.fixture(scope="module")
def judged(spark) -> dict:
    changes = [*ACCEPTED_CASES, *REJECTED_CASES]
    messages = [
        message(message_id, make_alert(*change))
        for message_id, change in enumerate(changes, 1)
    ]
    rows = validate_messages(
        make_messages_df(spark, messages), BACKFILL_RULES
    ).collect()
    return {changes[row.message_id - 1]: row for row in rows}


@pytest.mark.parametrize("change", ACCEPTED_CASES, ids=str)
def test_alert_is_accepted(judged, change):
    row = judged[change]
    assert row.trade.asDict() == {
        "message_id": row.message_id,
        **DEFAULT_TRADE,
        **ACCEPTED_CASES[change],
    }


@pytest.mark.parametrize("change", REJECTED_CASES, ids=str)
def test_alert_is_rejected(judged, change):
    row = judged[change]
    assert (row.verdict, row.missing_fields, row.trade) == (
        *REJECTED_CASES[change],
        None,
    )


@pytest.mark.parametrize(
    "rules, column", [(LIVE_RULES, 1), (BACKFILL_RULES, 2)], ids=["live", "backfill"]
)
def test_selects_expected_embed_per_message(spark, rules, column):
    messages_df = make_messages_df(spark, [case[0] for case in MESSAGE_CASES] * 2)
    trades_df = select_first_valid_trades(
        validate_messages(
            filter_eligible_messages(messages_df, WATCHED_CHANNELS, rules), rules
        )
    )
    expected = [(case[0]["message_id"], case[column]) for case in MESSAGE_CASES]
    assert sorted(trades_df.select("message_id", "embed_pos").collect()) == [
        pair for pair in expected if pair[1] is not None
    ]


@pytest.mark.parametrize(
    "rules, stored",
    [
        (LIVE_RULES, None),
        (BACKFILL_RULES, 1.5),
        (IngestRules(scaled_market_cap, False, False), 1_500_000),
    ],
)
def test_market_cap_with_suffix(spark, rules, stored):
    messages_df = make_messages_df(spark, [message(1, make_alert("950.25", "1.5M"))])
    assert (
        select_first_valid_trades(validate_messages(messages_df, rules))
        .first()
        .market_cap
        == stored
    )


def test_numbers_are_rounded_before_range_check(spark):
    amounts = {
        "999999.9999994": Decimal("999999.999999"),
        "999999.9999995": None,
        "-0.0000005": Decimal("-0.000001"),
        "0.0000004" + "9" * 60: 0,
        "0" * 60 + "7": 7,
    }
    rows = [
        staged(stage_id, amount_sol=text) for stage_id, text in enumerate(amounts, 1)
    ]
    validated_df = validate_trades(make_df(spark, rows, STAGED_TRADES_SCHEMA))
    assert (
        dict(validated_df.select("amount_sol", "trade.amount_sol").collect()) == amounts
    )


def test_long_text_is_fully_parsed_in_linear_time(spark):
    filler = "**" + "1" * 500_000 + " and on" * 100_000 + "\n"
    messages = [
        message(1, filler + DEFAULT_ALERT),
        message(2, DEFAULT_ALERT + filler + "transfer"),
    ]
    first, second = sorted(
        validate_messages(make_messages_df(spark, messages), BACKFILL_RULES).collect()
    )
    assert first.trade.asDict() == {"message_id": 1, **DEFAULT_TRADE}
    assert second.verdict == "excluded"
