"""Wallet holdings over time. A holding lasts from a round trip's first buy to its full sell."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradetape.functions.trades import POSITION_KEY, is_buy, trade_date
from tradetape.operators.ordered import SUM, OrderedGroups, so_far
from tradetape.reports.positions import group_by_round_trip, closed_at


def holding_changes(ledger: DataFrame) -> DataFrame:
    """Return one event row each time a holding is ``opened`` or ``closed``."""
    opened_at = F.min(F.when(is_buy(), F.col("timestamp"))).alias("opened_at")
    unpivot_expr = (
        "stack(2, opened_at, 1, 0, closed_at, 0, 1) AS (timestamp, opened, closed)"
    )
    holdings = (
        group_by_round_trip(ledger)
        .agg(opened_at, closed_at())
        .dropna(subset="opened_at")
    )
    return holdings.selectExpr(*POSITION_KEY, unpivot_expr).dropna(subset="timestamp")


def token_holders_daily(ledger: DataFrame) -> DataFrame:
    """Count each token's end-of-day holders on days when one of its holdings opened or closed."""
    # Each window partition has at most one row per day.
    cumulative_window = Window.partitionBy("contract_address").orderBy("trade_date")
    return (
        holding_changes(ledger)
        .groupBy("contract_address", trade_date().alias("trade_date"))
        .agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
        .withColumn(
            "holders", F.sum(F.col("opened") - F.col("closed")).over(cumulative_window)
        )
    )


def wallet_exposure(ledger: DataFrame) -> DataFrame:
    """Compute each wallet's peak concurrent holdings, which a copy trader would have to match.

    Changes with the same timestamp are netted. ``peak_at`` is when the peak was first reached.
    """
    net_changes = (
        holding_changes(ledger)
        .groupBy("wallet_address", "timestamp")
        .agg(
            F.sum("opened").alias("opened"),
            F.expr("sum(opened - closed)").alias("change"),
        )
    )
    first_peak = F.min(F.struct((-F.col("held")).alias("depth"), "timestamp"))
    return (
        OrderedGroups.of_result(net_changes, ["wallet_address"], ["timestamp"])
        .scan(held=so_far(SUM, F.col("change")))
        .rows.groupBy("wallet_address")
        .agg(
            F.sum("opened").alias("holdings"),
            F.sum("change").alias("held_now"),
            F.max("held").alias("peak_held"),
            first_peak["timestamp"].alias("peak_at"),
        )
    )
