"""Token rotation: SOL moved directly from one token into another."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradetape.functions.times import MINUTE, micros_to_interval
from tradetape.functions.trades import (
    POSITION_KEY,
    TRADE_SORT_KEY,
    is_buy,
    is_sell,
    sum_sol,
)
from tradetape.operators.ordered import LAST, OrderedGroups, before


def token_rotation(ledger: DataFrame, within_minutes: int = 60) -> DataFrame:
    """Aggregate the count and SOL volume of rotations for each ordered pair of tokens.

    A rotation is a sell where the wallet's next trade is a buy of another token, at most
    ``within_minutes`` later. Its volume is the smaller of the two amounts. Each trade is compared
    only with the previous one, so even a very active wallet adds at most one token pair per trade.
    """
    trades = ledger.select(*POSITION_KEY, *TRADE_SORT_KEY, "action", "amount_sol")
    trade_struct = F.struct(
        "contract_address", "timestamp", "amount_sol", is_sell().alias("is_sell")
    )
    prev_trade = F.col("last")
    return (
        OrderedGroups.of(trades, ["wallet_address"], TRADE_SORT_KEY)
        .scan(last=before(LAST, trade_struct))
        .rows.filter(is_buy() & prev_trade["is_sell"])
        .filter(F.col("contract_address") != prev_trade["contract_address"])
        .filter(
            F.col("timestamp")
            <= prev_trade["timestamp"] + micros_to_interval(within_minutes * MINUTE)
        )
        .groupBy(
            prev_trade["contract_address"].alias("from_contract"),
            F.col("contract_address").alias("to_contract"),
        )
        .agg(
            F.count("*").alias("rotations"),
            F.count_distinct("wallet_address").alias("wallets"),
            sum_sol(F.least("amount_sol", prev_trade["amount_sol"])).alias("sol_moved"),
            F.max("timestamp").alias("last_at"),
        )
    )
