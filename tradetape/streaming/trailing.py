"""Streaming trailing PnL and ROI, where old trades expire as event time advances."""

from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradetape.functions.times import time_literal
from tradetape.functions.trades import is_buy, is_sell, sum_sol, trade_date
from tradetape.reports.wallets import HORIZON_DAYS, in_horizon, pnl_columns, roi_columns
from tradetape.sources.versioned import BatchId, VersionedTable
from tradetape.streaming.batches import MergedTable
from tradetape.workspace import materialize, get_observed_metrics

_TRADES_SCHEMA = """
    wallet_address string, timestamp timestamp_ntz, action string, amount_sol decimal(12,6),
    trade_date date
"""


class LiveTrailingReport(MergedTable):
    """Each wallet's trailing PnL and ROI as of the latest trade of any wallet, stored at ``path``.

    The report stores exact running sums. Each batch adds its own trades and subtracts those that
    have expired from each horizon, reading only the date partitions that contain them.
    """

    def __init__(
        self, spark: SparkSession, path: str, horizons: Sequence[int] = HORIZON_DAYS
    ):
        self._horizons = horizons
        self._shown = [f"{metric}_{n}d" for metric in ("pnl", "roi") for n in horizons]
        self._sums = [f"{side}_{n}d" for n in horizons for side in ("bought", "sold")]
        columns = [
            "wallet_address string, as_of timestamp_ntz",
            *[f"{name} decimal(38,2)" for name in self._shown],
            *[f"{name} decimal(38,6)" for name in self._sums],
        ]
        schema = StructType.fromDDL(",".join(columns))
        self._report = VersionedTable(spark, f"{path}/report", schema)
        self._recent = VersionedTable(
            spark, f"{path}/trades", StructType.fromDDL(_TRADES_SCHEMA), "trade_date"
        )

    def read(self) -> DataFrame:
        """Return the report as of the last completed batch."""
        return self._report.read().select("wallet_address", "as_of", *self._shown)

    def update(self, trades: DataFrame, batch: BatchId) -> None:
        """Process a batch. The report is written first so it does not see the batch in the log."""
        trades = trades.select("wallet_address", "timestamp", "action", "amount_sol")
        trades = materialize(trades, newest=F.max("timestamp"))
        max_timestamp = get_observed_metrics(trades)["newest"]
        if max_timestamp is None:
            return
        base = self._report.current()
        prev_as_of = (
            datetime.fromisoformat(base.notes["as_of"])
            if base.number
            else max_timestamp
        )
        as_of = max(prev_as_of, max_timestamp)

        def has_expired_rows(day: str) -> bool:
            expiry_dates = [
                date.fromisoformat(day) + timedelta(days=n) for n in self._horizons
            ]
            return prev_as_of < as_of and any(
                prev_as_of.date() <= expiry <= as_of.date() for expiry in expiry_dates
            )

        additions = self._amounts(
            trades, F.col("amount_sol"), lambda n: in_horizon(n, as_of)
        )
        retractions = self._amounts(
            self._recent.read(partitions=has_expired_rows),
            -F.col("amount_sol"),
            lambda n: in_horizon(n, prev_as_of) & ~in_horizon(n, as_of),
        )
        report = (
            additions.union(retractions)
            .union(self._report.read(base).select(additions.columns))
            .groupBy("wallet_address")
            .agg(*[sum_sol(F.col(name)).alias(name) for name in self._sums])
            .select(
                "wallet_address",
                time_literal(as_of).alias("as_of"),
                *pnl_columns(self._horizons),
                *roi_columns(self._horizons),
                *self._sums,
            )
        )
        self._report.replace(report, batch, base, notes={"as_of": as_of.isoformat()})
        recent_trades = trades.filter(in_horizon(max(self._horizons), as_of))
        by_day = recent_trades.withColumn("trade_date", trade_date()).hint(
            "rebalance", "trade_date"
        )
        self._recent.append(by_day, batch)
        self._recent.fold_appends()

    def _amounts(
        self, trades: DataFrame, amount: Column, horizon_filter: Callable[[int], Column]
    ) -> DataFrame:
        """Project each trade's ``amount`` into the sum columns for its side and matching horizons."""
        amounts = [
            F.when(horizon_filter(n) & side, amount)
            for n in self._horizons
            for side in (is_buy(), is_sell())
        ]
        return trades.select("wallet_address", *amounts).toDF(
            "wallet_address", *self._sums
        )
