"""An incrementally updated table of wallets and their latest aliases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradetape.functions.trades import latest_trade_struct
from tradetape.sources.keyed import KeyedTable
from tradetape.sources.versioned import BatchId
from tradetape.streaming.batches import MergedTable
from tradetape.workspace import materialize

_SCHEMA = """
    wallet_address string,
    last struct<timestamp: timestamp_ntz, message_id: bigint, id: string, wallet_alias: string>,
    first_seen timestamp_ntz,
    trades bigint
"""


class WalletDirectory(MergedTable):
    """The wallet table at ``path``, created by the first batch.

    Each alias is stored with its trade's sort key, so batches can arrive out of order.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, ["wallet_address"], _SCHEMA)

    def update(self, trades: DataFrame, batch_id: BatchId) -> None:
        """Upsert the wallets from a batch of trades.

        ``batch_id`` is committed with the data, which makes replays idempotent. Previous batches
        are not reprocessed.
        """
        base = self._table.current()
        if base.stored_in(batch_id):
            return
        updates_df = materialize(
            trades.groupBy("wallet_address").agg(
                latest_trade_struct("wallet_alias").alias("last"),
                F.min("timestamp").alias("first_seen"),
                F.count("*").alias("trades"),
            )
        )
        merged_df = (
            updates_df.unionByName(self._table.read(base, matching=updates_df))
            .groupBy("wallet_address")
            .agg(
                F.max("last").alias("last"),
                F.min("first_seen").alias("first_seen"),
                F.sum("trades").alias("trades"),
            )
        )
        self._table.upsert(merged_df, batch_id, base)

    def read(self) -> DataFrame:
        """Return each wallet's latest alias, first and last trade timestamps, and trade count."""
        return self._table.read().select(
            "wallet_address",
            "last.wallet_alias",
            "first_seen",
            F.col("last.timestamp").alias("last_seen"),
            "trades",
        )
