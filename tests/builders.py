"""Builders for small test inputs. All wallets, tokens, alerts and IDs are synthetic."""

import hashlib
import os
import uuid
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tradetape import schemas
from tradetape.sources.messages import Channel

WALLET = "W" + "0" * 43
TOKEN = "C" + "0" * 43
CHANNEL, OTHER_CHANNEL = 1, 2
POSTER, LISTENER = 7, 99
WATCHED_CHANNELS = [Channel(CHANNEL, LISTENER)]
START_TIME = datetime(2024, 1, 10)

CHANNEL_ROWS = [
    {
        "channel_id": CHANNEL,
        "channel_name": "alerts",
        "watched": True,
        "listener_id": LISTENER,
    },
    {
        "channel_id": OTHER_CHANNEL,
        "channel_name": "fun",
        "watched": False,
        "listener_id": LISTENER,
    },
]
TABLE_SCHEMAS = {
    "wallet_transactions": schemas.LEDGER_SCHEMA,
    "message_history": schemas.MESSAGES_SCHEMA,
    "live_messages": schemas.MESSAGES_SCHEMA,
    "message_lines": schemas.MESSAGE_LINES_SCHEMA,
    "staged_trades": schemas.STAGED_TRADES_SCHEMA,
    "trade_quantities": schemas.TRADE_QUANTITIES_SCHEMA,
    "channels": schemas.CHANNELS_SCHEMA,
}

DEFAULT_ALERT = f"""SELL on dex
**alice**
`{WALLET}`
swapped **1,234.5** **[SOL](u)** ($185,175.00)
➖Sold: 50%
📈PnL: **+2.25** SOL
🔗 **#TOK** | **MC**: $950.25
`{TOKEN}`

[TX](u)"""


def make_alert(*replacements: str) -> str:
    """Return the default alert with replacements applied, given as alternating old, new strings."""
    text = DEFAULT_ALERT
    for old, new in zip(replacements[::2], replacements[1::2], strict=True):
        assert old in text
        text = text.replace(old, new)
    return text


def message(message_id: int, *descriptions: str | None, **overrides) -> dict:
    """Build a message row in the watched channel with one embed per description."""
    return {
        "message_id": message_id,
        "channel_id": CHANNEL,
        "author_id": POSTER,
        "created_at": START_TIME.replace(tzinfo=UTC),
        "embeds": [{"description": text} for text in descriptions],
        "ingest_seq": message_id,
        **overrides,
    }


def trade(
    wallet: str,
    token: str,
    action: str,
    amount,
    event_time: datetime | float = 0,
    **overrides,
) -> dict:
    """Build a ledger row. A numeric ``event_time`` is in seconds after :data:`START_TIME`."""
    row = {
        "timestamp": (
            event_time
            if isinstance(event_time, datetime)
            else START_TIME + timedelta(seconds=event_time)
        ),
        "wallet_address": wallet,
        "wallet_alias": wallet.lower(),
        "contract_address": token,
        "ticker": token[:20],
        "action": action,
        "amount_sol": amount,
        **overrides,
    }
    decimal_fields = {
        name: Decimal(str(row[name]))
        for name in schemas.NUMBER_TYPES
        if row.get(name) is not None
    }
    return row | decimal_fields


def staged(stage_id: int, **overrides) -> dict:
    """Build a staged trade row that is valid by default."""
    row = trade(WALLET, TOKEN, "BUY", 1)
    return row | {
        "stage_id": stage_id,
        "message_id": stage_id,
        "amount_sol": "1.5",
        **overrides,
    }


def fill_missing_ids(trades: list[dict]) -> list[dict]:
    """Assign a deterministic, hash-based UUID to each trade that has no ID."""
    digests = (
        hashlib.md5(f"{index}{row}".encode()).digest()
        for index, row in enumerate(trades)
    )
    return [
        {"id": str(uuid.UUID(bytes=d)), **row}
        for d, row in zip(digests, trades, strict=True)
    ]


def make_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    """Create an Arrow table from rows, filling missing fields with null."""
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(spark: SparkSession, rows: list[dict], schema: StructType) -> DataFrame:
    """Create a DataFrame from rows with the given schema."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_ledger_df(spark: SparkSession, trades: list[dict]) -> DataFrame:
    """Create a ledger DataFrame from trades, filling in missing IDs."""
    return make_df(spark, fill_missing_ids(trades), schemas.LEDGER_SCHEMA)


def make_messages_df(spark: SparkSession, messages: list[dict]) -> DataFrame:
    """Create a DataFrame from message rows."""
    return make_df(spark, messages, schemas.MESSAGES_SCHEMA)


def make_channels_df(spark: SparkSession) -> DataFrame:
    """Create a DataFrame with one watched and one unwatched channel."""
    return make_df(spark, CHANNEL_ROWS, schemas.CHANNELS_SCHEMA)


def write_landing_file(directory: Path, rows: list[dict], schema: StructType) -> None:
    """Write rows to a new Parquet file in the directory, simulating a collector."""
    directory.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, schema),
        directory / f"{len(list(directory.iterdir()))}.parquet",
    )


def write_data_dir(data_dir: Path, **tables: list[dict]) -> str:
    """Write the input tables to a data directory and return its path. Omitted tables are empty.

    Message history is split into one file per core so that duplicate rows span different files.
    """
    for name, schema in TABLE_SCHEMAS.items():
        num_files = os.cpu_count() if name == "message_history" else 1
        for file_index in range(num_files):
            write_landing_file(
                data_dir / f"{name}.parquet",
                tables.get(name, [])[file_index::num_files],
                schema,
            )
    return str(data_dir)
