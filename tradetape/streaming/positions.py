"""A live table of the tokens that each wallet still holds."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradetape.functions.trades import (
    POSITION_KEY,
    TRADE_SORT_KEY,
    is_buy,
    is_full_sell,
    is_sell,
    sum_sol_if,
    trade_date,
)
from tradetape.operators.skew import lookup_join
from tradetape.sources.keyed import KeyedTable
from tradetape.sources.versioned import BatchId
from tradetape.streaming.batches import LiveTable, for_each_batch
from tradetape.streaming.day_log import DayLog, collect_distinct_days
from tradetape.workspace import materialize, get_observed_metrics

LOG_COLUMNS = [*POSITION_KEY, *TRADE_SORT_KEY, "action", "amount_sol"]
TOTAL_COLUMNS = ["opened_at", "last_trade_at", "trades", "sol_in", "sol_out"]

_POSITIONS_SCHEMA = """
    wallet_address string, contract_address string,
    opened_at timestamp_ntz, last_trade_at timestamp_ntz, trades bigint,
    sol_in decimal(38,6), sol_out decimal(38,6)
"""
_TRADES_SCHEMA = """
    wallet_address string, contract_address string, timestamp timestamp_ntz, message_id bigint,
    id string, action string, amount_sol decimal(12,6)
"""


class LiveOpenPositions(LiveTable):
    """The positions with a buy since their last full sell, stored at ``path``.

    For each position, streaming state holds the sort keys of its last full sell and last buy, its
    trade dates and its all-time totals. That is enough to delete a closed position or update one
    that was never closed. Only reopened positions are recomputed from the trade log, reading just
    their trade dates since that sell. A batch never needs a lookup in the positions table.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._positions = KeyedTable(
            spark, f"{path}/positions", POSITION_KEY, _POSITIONS_SCHEMA
        )
        self._log = DayLog(spark, f"{path}/trades", _TRADES_SCHEMA, "timestamp")

    def read(self) -> DataFrame:
        """Return the open positions as of the last completed batch."""
        return self._positions.read()

    def follow(
        self, trades: DataFrame, checkpoint: str, until_idle=False
    ) -> StreamingQuery:
        sort_key = F.struct(*TRADE_SORT_KEY)
        states = trades.groupBy(POSITION_KEY).agg(
            F.max(F.when(is_full_sell(), sort_key)).alias("closed"),
            F.max(F.when(is_buy(), sort_key)).alias("last_buy"),
            F.collect_set(trade_date()).alias("days"),
            *_position_aggregates(),
        )
        # Full sells need no logging, since only trades after the last one are re-aggregated.
        trades_to_log = trades.filter(~is_full_sell().eqNullSafe(True)).select(
            LOG_COLUMNS
        )
        states_and_trades = states.unionByName(trades_to_log, allowMissingColumns=True)
        return for_each_batch(
            states_and_trades, self._store, checkpoint, until_idle, "update"
        )

    def _store(self, batch_df: DataFrame, batch: BatchId) -> None:
        """Log the trades of a batch, then upsert the positions they changed."""
        is_trade = F.col("id").isNotNull()
        is_reopened = F.col("last_buy") > F.col("closed")
        days_since_close = F.filter(
            "days", lambda day: day >= F.col("closed.timestamp").cast("date")
        )
        # Explode each reopened position to one row per day to read; the first is its lookup row.
        exploded_days = F.posexplode_outer(F.when(is_reopened, days_since_close)).alias(
            "day_number", "day"
        )
        is_lookup_row = is_reopened & (F.coalesce("day_number", F.lit(0)) == 0)
        batch_df = materialize(
            batch_df.select("*", exploded_days).drop("days"),
            reopened=F.count_if(is_lookup_row),
            days=F.collect_set("day"),
        )
        trades = batch_df.filter(is_trade).select(LOG_COLUMNS)

        resolved = batch_df.filter(
            "last_buy IS NOT NULL AND (closed IS NULL OR last_buy < closed)"
        )
        if not self._positions.current().number:
            # A new table has no closed positions to delete.
            resolved = resolved.filter("closed IS NULL")
        is_closed = F.col("closed").isNotNull()
        changes = resolved.select(
            *POSITION_KEY, *TOTAL_COLUMNS, is_closed.alias(KeyedTable.REMOVED)
        )
        if reopened_count := get_observed_metrics(batch_df)["reopened"]:
            reopened = batch_df.filter(is_lookup_row).select(*POSITION_KEY, "closed")
            trade_history = self._trades_on(
                collect_distinct_days(batch_df), trades, batch
            )
            trades_since_close = (
                lookup_join(
                    trade_history, reopened, POSITION_KEY, table_rows=reopened_count
                )
                .filter(F.struct(*TRADE_SORT_KEY) > F.col("closed"))
                .groupBy(POSITION_KEY)
            )
            changes = changes.union(
                trades_since_close.agg(*_position_aggregates(), F.lit(False))
            )
        self._log.append(trades, batch)
        self._positions.upsert(changes, batch)

    def _trades_on(
        self, days: list[date], new_trades: DataFrame, batch: BatchId
    ) -> DataFrame:
        """Return logged and new trades on ``days``. On replay, the log already has the new ones."""
        logged = self._log.read(days)
        if self._log.holds(batch):
            return logged
        return logged.unionByName(new_trades.filter(trade_date().isin(days)))


def _position_aggregates() -> list[Column]:
    return [
        F.min(F.when(is_buy(), F.col("timestamp"))).alias("opened_at"),
        F.max("timestamp").alias("last_trade_at"),
        F.count("*").alias("trades"),
        sum_sol_if(is_buy()).alias("sol_in"),
        sum_sol_if(is_sell()).alias("sol_out"),
    ]
