"""Readers for a data folder's input tables, each a Parquet file or folder named after the table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tradetape import schemas
from tradetape.sources.files import FileSystemClient
from tradetape.sources.ledger import Ledger
from tradetape.sources.messages import Channel, select_channels, read_messages

# Default reference time for the lookback windows of reports on a data folder.
AS_OF = datetime(2024, 1, 31)


def _table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")


def wallet_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current trade ledger from ``ledger``, falling back to a Parquet dump."""
    if FileSystemClient(spark, data_dir).exists(f"{data_dir}/ledger"):
        return Ledger(spark, f"{data_dir}/ledger").read().drop("trade_date")
    return _table(spark, data_dir, "wallet_transactions", schemas.LEDGER_SCHEMA)


def message_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the message history fetched from the chat channels."""
    return read_messages(spark, f"{data_dir}/message_history.parquet")


def live_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the messages received by the listener; ``ingest_seq`` is the arrival order."""
    return read_messages(spark, f"{data_dir}/live_messages.parquet")


def message_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the numbered lines of a raw JSON Lines export."""
    return _table(spark, data_dir, "message_lines", schemas.MESSAGE_LINES_SCHEMA)


def staged_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read unvalidated candidate trades from other collectors."""
    return _table(spark, data_dir, "staged_trades", schemas.STAGED_TRADES_SCHEMA)


def trade_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the token quantities reported for each trade; later records supersede earlier ones."""
    return _table(spark, data_dir, "trade_quantities", schemas.TRADE_QUANTITIES_SCHEMA)


def channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the known channels and their settings."""
    return _table(spark, data_dir, "channels", schemas.CHANNELS_SCHEMA)


def get_watched_channels(spark: SparkSession, data_dir: str) -> list[Channel]:
    """Return the channels that the ingest jobs load."""
    return select_channels(channels(spark, data_dir))
