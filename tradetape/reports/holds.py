"""Reports on token hold times.

A pair is a buy and any strictly later sell of the same position. A position can have up to
buys * sells pairs, so only :func:`hold_times`, which returns them, enumerates them all.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradetape.functions.times import (
    SECOND,
    to_epoch_micros,
    micros_between,
    round_to_seconds,
)
from tradetape.functions.trades import POSITION_KEY, TRADE_SORT_KEY, is_buy, is_sell
from tradetape.operators.ordered import LAST, MAX, MIN, SUM, OrderedGroups, so_far
from tradetape.operators.pairs import tiled_inequality_join
from tradetape.reports.wallets import attach_alias


def hold_times(ledger: DataFrame) -> DataFrame:
    """Compute the seconds from each buy to each later sell with the same wallet and token."""

    def select_side(condition, prefix: str) -> DataFrame:
        trade_micros = to_epoch_micros(F.col("timestamp")).alias(f"{prefix}_at")
        return ledger.filter(condition).select(
            *POSITION_KEY, trade_micros, F.hash("id").alias(f"{prefix}_row")
        )

    sides = select_side(is_buy(), "bought"), select_side(is_sell(), "sold")
    hold_time = round_to_seconds(F.col("sold_at") - F.col("bought_at")).alias(
        "hold_time_seconds"
    )
    return tiled_inequality_join(*sides, POSITION_KEY, "bought_at", "sold_at").select(
        *POSITION_KEY, hold_time
    )


def position_timelines(ledger: DataFrame) -> OrderedGroups:
    """Order each position's buys and sells by time, with columns ``micros`` and ``is_buy``.

    Sells sort first on timestamp ties, so the buys before a sell are exactly those it pairs with.
    """
    trades = ledger.filter(is_buy() | is_sell()).select(
        *POSITION_KEY,
        to_epoch_micros(F.col("timestamp")).alias("micros"),
        is_buy().alias("is_buy"),
        F.xxhash64("id").alias("tiebreak"),
    )
    return OrderedGroups.of(trades, POSITION_KEY, ["micros", "is_buy", "tiebreak"])


def summarize_pairs_per_sell(ledger: DataFrame) -> DataFrame:
    """Return one summary row for each sell that has at least one earlier buy.

    ``buys`` counts the earlier buys. ``time_sum``, ``first_buy`` and ``last_buy`` are the sum,
    minimum and maximum of their timestamps in epoch microseconds.
    """
    bought_at = F.when(F.col("is_buy"), F.col("micros"))
    return (
        position_timelines(ledger)
        .scan(
            buys=so_far(SUM, F.col("is_buy").cast("int")),
            time_sum=so_far(SUM, bought_at.cast("decimal(22,0)")),
            first_buy=so_far(MIN, bought_at),
            last_buy=so_far(MAX, bought_at),
        )
        .rows.filter(~F.col("is_buy") & (F.col("buys") > 0))
    )


def wallet_hold_summary(ledger: DataFrame) -> DataFrame:
    """Compute each wallet's pair count and minimum, maximum and mean hold time."""
    sells = summarize_pairs_per_sell(ledger)
    sold_at = F.col("micros")
    total_hold_micros = sold_at.cast("decimal(19,0)") * F.col("buys") - F.col(
        "time_sum"
    )
    summary = sells.groupBy("wallet_address").agg(
        F.sum("buys").alias("pairs"),
        F.count_distinct("contract_address").alias("contracts"),
        round_to_seconds(F.min(sold_at - F.col("last_buy"))).alias("min_hold_seconds"),
        round_to_seconds(F.max(sold_at - F.col("first_buy"))).alias("max_hold_seconds"),
        (F.sum(total_hold_micros).cast("double") / F.sum("buys") / SECOND).alias(
            "mean_hold_seconds"
        ),
    )
    summary_with_alias = attach_alias(summary, ledger)
    return summary_with_alias.select(
        "wallet_address", "wallet_alias", *summary.columns[1:]
    )


def last_buy_hold_times(ledger: DataFrame) -> DataFrame:
    """Match each sell to the position's latest strictly earlier buy and compute the hold time."""
    trades = ledger.filter(is_buy() | is_sell()).select(
        *POSITION_KEY, *TRADE_SORT_KEY, "amount_sol", is_buy().alias("is_buy")
    )
    buy = F.when(F.col("is_buy"), F.struct("id", "amount_sol", "timestamp"))
    hold_micros = micros_between(F.col("buy.timestamp"), F.col("timestamp"))
    return (
        OrderedGroups.of(
            trades, POSITION_KEY, ["timestamp", "is_buy", "message_id", "id"]
        )
        .scan(buy=so_far(LAST, buy))
        .rows.filter(~F.col("is_buy"))
        .select(
            F.col("id").alias("sell_id"),
            *POSITION_KEY,
            F.col("timestamp").alias("sold_at"),
            F.col("buy.id").alias("buy_id"),
            F.col("buy.amount_sol").alias("buy_amount_sol"),
            round_to_seconds(hold_micros).alias("hold_time_seconds"),
        )
    )
