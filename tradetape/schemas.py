"""Explicit schemas for all job inputs. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

MAX_TICKER_LENGTH = 20
ACTIONS = ("BUY", "SELL")

# Numeric trade fields and their data types in the ledger.
NUMBER_TYPES = {
    "amount_sol": DecimalType(12, 6),
    "amount_usd": DecimalType(20, 2),
    "market_cap": DecimalType(20, 2),
    "sold_percent": DecimalType(5, 2),
    "pnl": DecimalType(12, 6),
}
TEXT_FIELDS = ("wallet_address", "wallet_alias", "contract_address", "ticker", "action")
ALERT_FIELDS = (*TEXT_FIELDS, *NUMBER_TYPES)
TRADE_COLUMNS = ("message_id", "timestamp", *ALERT_FIELDS)
LEDGER_COLUMNS = ("id", *TRADE_COLUMNS)

# Report column types: exact SOL totals, and metrics rounded to two decimal places.
SOL_TOTAL_TYPE = DecimalType(38, 6)
ROUNDED_TYPE = DecimalType(38, 2)

LEDGER_SCHEMA = StructType(
    [
        StructField("id", StringType(), False),
        StructField("message_id", LongType()),
        StructField("timestamp", TimestampNTZType(), False),
        *[StructField(name, StringType(), False) for name in TEXT_FIELDS],
        *[
            StructField(name, dtype, name != "amount_sol")
            for name, dtype in NUMBER_TYPES.items()
        ],
    ]
)

MESSAGES_SCHEMA = StructType(
    [
        StructField("message_id", LongType()),
        StructField("channel_id", LongType()),
        StructField("author_id", LongType()),
        StructField("created_at", TimestampType()),
        StructField(
            "embeds", ArrayType(StructType([StructField("description", StringType())]))
        ),
        StructField("ingest_seq", LongType()),
    ]
)

MESSAGE_LINES_SCHEMA = StructType(
    [StructField("line_id", LongType()), StructField("payload", StringType())]
)

STAGED_TRADES_SCHEMA = StructType(
    [
        StructField("stage_id", LongType()),
        StructField("message_id", LongType()),
        StructField("timestamp", TimestampNTZType()),
        *[StructField(name, StringType()) for name in ALERT_FIELDS],
    ]
)

TRADE_QUANTITIES_SCHEMA = StructType(
    [
        StructField("reading_id", LongType()),
        StructField("trade_id", StringType()),
        StructField("token_quantity", DecimalType(20, 6)),
    ]
)

CHANNELS_SCHEMA = StructType(
    [
        StructField("channel_id", LongType()),
        StructField("channel_name", StringType()),
        StructField("watched", BooleanType()),
        StructField("listener_id", LongType()),
    ]
)
