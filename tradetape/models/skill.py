"""Wallet skill ratings that control for token effects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradetape.functions.trades import POSITION_KEY, buy_sell_aggregates
from tradetape.operators.ridge import fit_two_way_effects


def wallet_skill_ratings(ledger: DataFrame, penalty: float = 5.0) -> DataFrame:
    """Estimate each wallet's typical return multiple, both raw and adjusted for token effects.

    The log return of a position with buys and sells is modelled as the global mean plus a wallet
    effect and a token effect. The ridge penalty shrinks both effects towards 0, as if each had
    ``penalty`` extra average positions, so a few lucky trades do not produce a high rating. A
    multiple of 1 is average.
    """
    log_returns = (
        ledger.groupBy(POSITION_KEY)
        .agg(*buy_sell_aggregates())
        .filter("sol_bought > 0 AND sol_sold > 0")
        .select(
            F.col("wallet_address").alias("row"),
            F.col("contract_address").alias("column"),
            (F.log("sol_sold") - F.log("sol_bought")).alias("y"),
        )
    )
    return fit_two_way_effects(log_returns, penalty).select(
        F.col("row").alias("wallet_address"),
        F.col("count").alias("positions"),
        F.exp("mean").alias("raw_multiple"),
        F.exp("effect").alias("skill_multiple"),
    )
