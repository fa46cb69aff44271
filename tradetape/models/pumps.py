"""Pump-and-dump detection: coordinated early buying followed by selling to later buyers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradetape.functions.times import SECOND, micros_to_interval
from tradetape.functions.trades import (
    POSITION_KEY,
    net_cash_flow,
    is_buy,
    is_sell,
    latest_trade_struct,
    buy_sell_aggregates,
    sum_sol,
)
from tradetape.operators.ordered import (
    MAX,
    MIN,
    OrderedGroups,
    before,
    group_size_scan,
    overall,
    row_number,
)

# Wallet count at which a token's sample-size weight reaches 0.5.
HALF_SATURATION_WALLETS = 5


def pump_scheme_scores(
    ledger: DataFrame, early_share: float = 0.25, max_entry_gap_seconds: int = 120
) -> DataFrame:
    """Return three pump-and-dump signals and a ``pump_score`` per bought token, all in [0, 1].

    A token's early wallets are the first ``early_share`` of its buyers, with a minimum of two.

    - ``coordination``: share of early wallets that entered within ``max_entry_gap_seconds`` of the
      previous one.
    - ``exit_share``: share of early wallets that made a profit and sold after later buyers entered.
    - ``transfer``: share of the later buyers' SOL that they lost and the early wallets gained.

    The score is the geometric mean of the signals, so all three must be present, and is discounted
    for tokens with few wallets. It flags tokens for review but is not proof: one lucky wallet
    followed by copy traders produces the same pattern.
    """
    positions = (
        ledger.groupBy(POSITION_KEY)
        .agg(
            F.min(F.when(is_buy(), F.col("timestamp"))).alias("entered_at"),
            F.max(F.when(is_sell(), F.col("timestamp"))).alias("last_sold_at"),
            latest_trade_struct("ticker").alias("last"),
            *buy_sell_aggregates(),
        )
        .filter(F.col("buys") > 0)
    )
    entered_at = F.col("entered_at")
    is_early = F.col("place") <= F.greatest(
        F.ceil(F.col("wallets") * early_share), F.lit(2)
    )
    ranked_positions = (
        OrderedGroups.of_result(
            positions, ["contract_address"], ["entered_at", "wallet_address"]
        )
        .scan(
            place=row_number(),
            wallets=group_size_scan(),
            last_entry=before(MAX, entered_at),
        )
        .scan(crowd_came_at=overall(MIN, F.when(~is_early, entered_at)))
        .rows
    )

    is_coordinated = entered_at <= F.col("last_entry") + micros_to_interval(
        max_entry_gap_seconds * SECOND
    )
    is_profitable_exit = (F.col("last_sold_at") > F.col("crowd_came_at")) & (
        net_cash_flow() > 0
    )
    token_stats = ranked_positions.groupBy("contract_address", "wallets").agg(
        F.max("last")["ticker"].alias("ticker"),
        F.min(entered_at).alias("launched_at"),
        F.count_if(is_early).alias("early_wallets"),
        sum_sol(F.when(is_early, net_cash_flow())).alias("early_net_sol"),
        sum_sol(F.when(~is_early, net_cash_flow())).alias("later_net_sol"),
        sum_sol(F.when(~is_early, F.col("sol_bought"))).alias("later_sol_bought"),
        F.avg(F.when(is_early, is_coordinated.cast("int"))).alias("coordination"),
        (F.count_if(is_early & is_profitable_exit) / F.count_if(is_early)).alias(
            "exit_share"
        ),
    )
    transferred_sol = F.least(
        "early_net_sol", -F.col("later_net_sol"), "later_sol_bought"
    ).cast("double")
    signal_product = F.col("coordination") * F.col("exit_share") * F.col("transfer")
    sample_size_weight = F.col("wallets") / (F.col("wallets") + HALF_SATURATION_WALLETS)
    return (
        token_stats.withColumn(
            "transfer",
            F.when(transferred_sol > 0, transferred_sol / F.col("later_sol_bought")),
        )
        .fillna(0.0, ["coordination", "transfer"])
        .withColumn("pump_score", F.cbrt(signal_product) * sample_size_weight)
    )
