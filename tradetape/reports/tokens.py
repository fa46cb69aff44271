"""Market-level reports on tokens, trading volumes and market caps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradetape.functions.alerts import extract_scaled_market_cap
from tradetape.functions.trades import (
    POSITION_KEY,
    net_cash_flow,
    is_buy,
    latest_trade_struct,
    roi,
    buy_sell_aggregates,
    sum_sol,
    trade_date,
    trade_hour,
)
from tradetape.ingest.rules import extract_history_trades
from tradetape.schemas import ACTIONS, ROUNDED_TYPE
from tradetape.sources.messages import Channel

ROLLUP_ALL_LABEL = "ALL"


def token_scorecard(ledger: DataFrame) -> DataFrame:
    """Compute each token's volumes, ROI and number of profitable wallets."""
    positions = ledger.groupBy(POSITION_KEY).agg(
        F.count("*").alias("trades"),
        F.min("timestamp").alias("first_trade_at"),
        latest_trade_struct("ticker").alias("last"),
        *buy_sell_aggregates(),
    )
    tokens = positions.groupBy("contract_address").agg(
        F.max("last")["ticker"].alias("ticker"),
        F.sum("trades").alias("trades"),
        F.min("first_trade_at").alias("first_trade_at"),
        F.max("last")["timestamp"].alias("last_trade_at"),
        F.count_if(F.col("buys") > 0).alias("buyers"),
        F.count_if(F.col("sells") > 0).alias("sellers"),
        F.sum("sol_bought").alias("sol_bought"),
        F.sum("sol_sold").alias("sol_sold"),
        F.count_if(net_cash_flow() > 0).alias("wallets_in_profit"),
    )
    return tokens.select(
        *tokens.columns[:-1], roi().alias("roi_percentage"), "wallets_in_profit"
    )


def volume_rollup(ledger: DataFrame) -> DataFrame:
    """Roll up trades, volumes and distinct wallets and tokens by period, per side and overall.

    Periods are day, month and all time. Data is pre-aggregated to daily grain, so only the daily
    rows are exploded for the coarser levels.
    """
    daily_keys = [trade_date().alias("day"), "action"]

    def group_by_rollup_levels(daily: DataFrame):
        day_str = F.col("day").cast("string")
        periods = F.array(
            day_str, F.substring_index(day_str, "-", 2), F.lit(ROLLUP_ALL_LABEL)
        )
        trade_side = F.when(F.col("action").isin(*ACTIONS), F.col("action"))
        return (
            daily.withColumn("period", F.explode(periods))
            .withColumn("side", F.explode(F.array(trade_side, F.lit(ROLLUP_ALL_LABEL))))
            .filter(F.col("side").isNotNull())
            .groupBy("period", "side")
        )

    def count_distinct(column: str, output_col: str) -> DataFrame:
        daily = ledger.select(*daily_keys, column).distinct()
        return group_by_rollup_levels(daily).agg(
            F.count_distinct(column).alias(output_col)
        )

    daily_totals = ledger.groupBy(daily_keys).agg(
        F.count("*").alias("trades"),
        F.sum("amount_sol").alias("sol"),
        F.sum("amount_usd").alias("usd"),
        F.count("amount_usd").alias("priced"),
    )
    totals = group_by_rollup_levels(daily_totals).agg(
        F.sum("trades").alias("trades"),
        sum_sol(F.col("sol")).alias("total_sol"),
        F.sum("usd").cast(ROUNDED_TYPE).alias("total_usd"),
        F.sum(F.col("trades") - F.col("priced")).alias("trades_without_usd"),
    )
    return (
        totals.join(count_distinct("wallet_address", "wallets"), ["period", "side"])
        .join(count_distinct("contract_address", "contracts"), ["period", "side"])
        .select(*totals.columns[:3], "wallets", "contracts", *totals.columns[3:])
    )


def trades_with_scaled_cap(
    history: DataFrame, channels: Sequence[Channel]
) -> DataFrame:
    """Extract trades from the message history with the scaled market cap as ``true_cap``.

    The market cap stored in the ledger is not scaled correctly.
    """
    scaled_cap = extract_scaled_market_cap(F.col("description")).alias("true_cap")
    return extract_history_trades(history, channels, scaled_cap)


def market_cap_candles(trades: DataFrame) -> DataFrame:
    """Compute hourly OHLC candles of each token's ``true_cap`` from buys where it is not null."""
    time_ordered_cap = F.struct("timestamp", "message_id", "true_cap")
    return (
        trades.filter(is_buy() & F.col("true_cap").isNotNull())
        .groupBy("contract_address", trade_hour().alias("hour_start"))
        .agg(
            F.min(time_ordered_cap)["true_cap"].alias("open_cap"),
            F.max("true_cap").alias("high_cap"),
            F.min("true_cap").alias("low_cap"),
            F.max(time_ordered_cap)["true_cap"].alias("close_cap"),
            F.count("*").alias("buys"),
            sum_sol(F.col("amount_sol")).alias("sol_bought"),
        )
    )


def entry_cap_performance(trades: DataFrame) -> DataFrame:
    """Compute position ROI bucketed by the order of magnitude of ``true_cap`` at the first buy."""
    first_buy = F.min(F.when(is_buy(), F.struct("timestamp", "message_id", "true_cap")))
    entry_cap = F.col("first_buy.true_cap")
    # Count digits to avoid the floating-point error of a logarithm.
    power_of_ten = F.rpad(F.lit("1"), F.length(F.floor(entry_cap).cast("string")), "0")
    cap_floor = F.when(entry_cap >= 1, power_of_ten.cast("bigint")).otherwise(0)
    return (
        trades.groupBy(POSITION_KEY)
        .agg(first_buy.alias("first_buy"), *buy_sell_aggregates())
        .filter(F.col("buys") > 0)
        .groupBy(cap_floor.alias("cap_floor"))
        .agg(
            F.count("*").alias("positions"),
            F.count_if(net_cash_flow() > 0).alias("winning_positions"),
            F.sum("sol_bought").alias("sol_bought"),
            F.sum("sol_sold").alias("sol_sold"),
        )
        .withColumn("roi_percentage", roi())
    )
