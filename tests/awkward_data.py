"""Generate a small edge-case dataset with ties, boundary values, hot keys and invalid values.

All data is synthetic, including the deliberately corrupted alerts and JSON lines.
"""

import json
import random
from datetime import UTC, datetime, timedelta, timezone

from tests.builders import (
    CHANNEL,
    CHANNEL_ROWS,
    LISTENER,
    OTHER_CHANNEL,
    POSTER,
    TOKEN,
    WALLET,
    make_alert,
    message,
    staged,
    trade,
    fill_missing_ids,
)

SECOND_CHANNEL, UNKNOWN_CHANNEL = 3, 404
CHANNEL_ID_CHOICES = [CHANNEL] * 7 + [OTHER_CHANNEL, SECOND_CHANNEL, UNKNOWN_CHANNEL]

# Month, week and horizon boundaries, plus a time in the DST gap of the test session's time zone.
BASE_TIMESTAMPS = [
    datetime(2023, 10, 1, 2, 10),
    datetime(2023, 12, 31, 23, 59, 50),
    datetime(2024, 1, 1),
    datetime(2024, 1, 24),
    datetime(2024, 1, 30),
    datetime(2024, 1, 31),
]
# Offsets at and near the time thresholds for duplicates, copy trades, flips, windows and sessions.
OFFSET_SECONDS = [
    -1e-6,
    0,
    0,
    0.5,
    10,
    10.000001,
    20,
    60,
    60.000001,
    300,
    300.000001,
    600,
    2400,
    4200.5,
]
WALLETS = ["hot"] * 6 + [f"w{n}" for n in range(10)] + ["Ｗ", "𝐖", "w0 ", "t1"]
TOKENS = ["moon"] * 4 + [f"t{n}" for n in range(7)] + ["a token with a long address"]
ALIASES = ["same"] * 6 + [
    " Same ",
    "SAME",
    "Émile",
    "émile",
    "1,234.5",
    "12\n",
    "",
    "  ",
    "🐋" * 99,
]
AMOUNTS = [1, 1, 1, 2.005, 0.005, 0.000001, 0, -3, 7.25, 40, 999999.999999]

NUMERIC_STRINGS = [
    *[
        None,
        "",
        "0",
        "-0.00",
        "0.0000001",
        "0.0000005",
        "1,234.5",
        "+2.25",
        "-.5",
        "5.",
        "999.995",
    ],
    *["999999.9999995", "1" * 45, "0." + "3" * 45],
    *[",", ".", "1.2.3", "1e3", " 1", "1\n", "１", "NaN"],
]
MARKET_CAP_STRINGS = [
    None,
    "",
    "950.25",
    "1.5M",
    "500K",
    "1,000.5K",
    "n/a",
    "1234567890123456789.5K",
]
TOKEN_AMOUNTS = [
    "",
    *[
        f" for **{text}** **[TOK](u)**"
        for text in ("100", "100", "50", "50", "1,000.5", "0", ",")
    ],
]
ALERT_REPLACEMENTS = [
    *[()] * 14,
    ("**#TOK**", "**#BUYBACK**"),
    ("**#TOK**", "**#A_B**"),
    ("alice", "TransferKing"),
    ("alice", "tranſfer"),
    ("alice", "al ice\r"),
    ("**alice**", "****"),
    ("**alice**\n", ""),
    (" on dex", " Close Token Account"),
    ("\n\n[TX]", "\n[TX]"),
    ("\n\n[TX]", "\n\n🧾 [TX]"),
    ("\n", "\r\n"),
    ("swapped **", "swapped **0.00** **[SOL] **"),
    ("swapped **", "swapped **,** **[SOL] **"),
    ("swapped **", "swapped **1,000,00"),
    ("50%", "1000%"),
    ("50%", "12.5%"),
    ("📈PnL: **+", "📉PnL: **-"),
    ("+2.25", "+1,200.5"),
    ("+2.25", "1.2.3"),
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for all seven input tables, keyed by table name."""
    rng = random.Random(seed)
    extra_channels = [
        {
            "channel_id": SECOND_CHANNEL,
            "channel_name": "☕",
            "watched": True,
            "listener_id": POSTER,
        },
        {
            "channel_id": 5,
            "channel_name": "silent",
            "watched": True,
            "listener_id": LISTENER,
        },
    ]
    ledger = fill_missing_ids([*_generate_trades(rng), *_generate_copy_trades()])
    return {
        "wallet_transactions": ledger,
        "message_history": [
            *_generate_messages(rng),
            message(200, make_alert("alice", "BUYER")),
        ],
        "live_messages": _generate_messages(rng),
        "message_lines": _generate_json_lines(rng),
        "staged_trades": _generate_staged_trades(rng),
        "trade_quantities": _generate_trade_quantities(rng, ledger),
        "channels": CHANNEL_ROWS + extra_channels,
    }


def _random_timestamp(rng: random.Random) -> datetime:
    return rng.choice(BASE_TIMESTAMPS) + timedelta(seconds=rng.choice(OFFSET_SECONDS))


def _generate_trades(rng: random.Random) -> list[dict]:
    trades = [
        trade(
            rng.choice(WALLETS),
            rng.choice(TOKENS),
            rng.choice(["BUY", "SELL"] * 12 + ["buy", "SWAP"]),
            rng.choice(AMOUNTS),
            _random_timestamp(rng),
            wallet_alias=rng.choice(ALIASES),
            ticker=rng.choice(["MOON", "moon ", "X", "a token with a long "]),
            message_id=rng.choice([None, 30, rng.randrange(40), rng.randrange(2**62)]),
            amount_usd=rng.choice([None, None, 0, -5, 150, 151.37, 99999.99]),
            market_cap=rng.choice([None, 1.5, 950.25]),
            sold_percent=rng.choice([None, -5, 0, 33.33, 50, 99.99, 99.99, 100, 150]),
            pnl=rng.choice([None, -1.5, 0, 0.000001, 3]),
        )
        for _ in range(700)
    ]
    profitable_wallet_trades = [
        trade(
            WALLET,
            TOKEN,
            "SELL",
            2,
            _random_timestamp(rng),
            pnl=n - 3,
            message_id=9000 + n,
        )
        for n in range(10)
    ]
    return trades + trades[:40] + profitable_wallet_trades


def _generate_copy_trades() -> list[dict]:
    """Generate copy trades forming a long chain, a cycle, and a follower of two root wallets."""
    chain = [(f"chain{n + 1}", f"chain{n}") for n in range(7)]
    cycle = [(f"cycle{n}", f"cycle{(n + 1) % 3}") for n in range(3)]
    fork = [("between", "origin b"), ("between", "origin a"), ("chain5", "between")]
    return [
        trade(
            wallet,
            f"{follower}>{leader} {n}",
            "BUY",
            1,
            BASE_TIMESTAMPS[3] + timedelta(seconds=delay),
        )
        for follower, leader in chain + cycle + fork
        for n in range(3)
        for wallet, delay in ((leader, 0), (follower, 60))
    ]


def _random_description(rng: random.Random) -> str | None:
    if rng.random() < 0.1:
        return rng.choice([None, "", "just chatter"])
    return make_alert(
        *("SELL", rng.choice(["BUY", "SELL"])),
        *(WALLET, WALLET[:-1] + rng.choice("0012")),
        *(TOKEN, TOKEN[:-1] + rng.choice("012")),
        *("1,234.5", rng.choice(["1,234.5", "2", "0.0000001"])),
        *(
            "950.25",
            rng.choice(
                ["950.25", "0.5", "1.5M", "9.999995K", "1.2B", "9" * 17 + ".5K"]
            ),
        ),
        *(".00)", ".00)" + rng.choice(TOKEN_AMOUNTS)),
        *rng.choice(ALERT_REPLACEMENTS),
    )


def _generate_messages(rng: random.Random) -> list[dict]:
    messages_by_key = {}
    for _ in range(260):
        message_id = rng.choice([50, rng.randrange(160), rng.randrange(160)])
        row = message(
            message_id,
            *[_random_description(rng) for _ in range(rng.choice([0, 1, 1, 1, 2, 4]))],
            channel_id=rng.choice(CHANNEL_ID_CHOICES),
            author_id=rng.choice([POSTER] * 5 + [LISTENER]),
            created_at=_random_timestamp(rng).replace(tzinfo=UTC),
            ingest_seq=rng.randrange(200),
        )
        if rng.random() < 0.03:
            row["embeds"] = None
        messages_by_key[message_id, row["ingest_seq"]] = row
    rows = list(messages_by_key.values())
    return rows + rng.choices(rows, k=40)


def _generate_json_lines(rng: random.Random) -> list[dict]:
    payloads = [None, "", "timed out", "[]", '{"error": "slow down"}']
    for row in _generate_messages(rng)[:120]:
        tz = timezone(timedelta(minutes=rng.choice([0, 330, -480])))
        fields = {
            name: str(row[name]) for name in ("message_id", "channel_id", "author_id")
        }
        fields |= {
            "created_at": row["created_at"].astimezone(tz).isoformat(),
            "pinned": True,
        }
        text = json.dumps(
            {"embeds": row["embeds"], **fields}, ensure_ascii=rng.random() < 0.5
        )
        payloads.append(rng.choice([text] * 10 + [text[:-1], text + text]))
    return [
        {"line_id": 3 * n, "payload": payload} for n, payload in enumerate(payloads)
    ]


def _generate_staged_trades(rng: random.Random) -> list[dict]:
    cases = [
        *[
            {name: text}
            for name in ("amount_sol", "sold_percent", "pnl")
            for text in NUMERIC_STRINGS
        ],
        *[{"market_cap": text, "amount_usd": text} for text in MARKET_CAP_STRINGS],
        *[{"market_cap": text} for text in MARKET_CAP_STRINGS],
        *[{"action": text} for text in (None, "", "buy", "SELL", "SELL ")],
        *[{"ticker": text} for text in (None, "", " ", "🐋" * 25)],
        {"message_id": None, "wallet_alias": "", "timestamp": None},
        {"message_id": 0, "wallet_address": None, "contract_address": ""},
    ]
    return [
        staged(
            n,
            **{
                "message_id": rng.randrange(25, 70),
                "timestamp": _random_timestamp(rng),
                **overrides,
            },
        )
        for n, overrides in enumerate(cases)
    ]


def _generate_trade_quantities(rng: random.Random, ledger: list[dict]) -> list[dict]:
    trade_ids = rng.choices(
        [row["id"] for row in ledger] + ["unknown"], k=2 * len(ledger)
    )
    quantities = [None, 0, -1, 1, 2, 2, 50, 1000, 10**13]
    return [
        {
            "reading_id": -n,
            "trade_id": trade_id,
            "token_quantity": rng.choice(quantities),
        }
        for n, trade_id in enumerate(trade_ids)
    ]
