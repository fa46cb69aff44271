"""Token price movements after a wallet's buys, used to identify wallets with actionable alerts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradetape.functions.times import MINUTE, to_epoch_micros
from tradetape.functions.trades import is_buy, is_sell
from tradetape.operators.ordered import LAST, SUM, OrderedGroups, overall, so_far
from tradetape.workspace import materialize

HORIZON_MINUTES = (5, 60, 1440)


def trade_prices(ledger: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute the ``price`` in SOL of each trade with a positive SOL amount and latest quantity.

    A row stored as BUY with a sold percentage or PnL is a misparsed sell, so its
    ``is_buy`` is false.
    """
    latest_quantities = readings.groupBy(F.col("trade_id").alias("id")).agg(
        F.max_by("token_quantity", "reading_id").alias("quantity")
    )
    return (
        ledger.filter((is_buy() | is_sell()) & (F.col("amount_sol") > 0))
        .join(latest_quantities.filter("quantity > 0"), "id")
        .select(
            "wallet_address",
            "contract_address",
            to_epoch_micros(F.col("timestamp")).alias("micros"),
            "message_id",
            "id",
            (is_buy() & F.isnull("sold_percent") & F.isnull("pnl")).alias("is_buy"),
            (
                F.col("amount_sol").cast("double") / F.col("quantity").cast("double")
            ).alias("price"),
        )
    )


def price_after_buys(
    ledger: DataFrame, readings: DataFrame, horizons: Sequence[int] = HORIZON_MINUTES
) -> DataFrame:
    """Compute the buy count and median price multiple for each wallet and horizon.

    Each buy is compared with the token's last trade, by any wallet, strictly after the buy and
    within the horizon. The multiple is null if there is no such trade or the horizon extends past
    the end of the ledger. The as-of lookup adds one probe row per buy and horizon to the token's
    timeline, which avoids joining buys to later trades.
    """
    trades = materialize(trade_prices(ledger, readings))
    probes = (
        trades.filter("is_buy")
        .withColumn("horizon_minutes", F.explode(F.lit(list(horizons))))
        .withColumn(
            "micros", F.col("micros") + F.col("horizon_minutes").cast("long") * MINUTE
        )
    )
    timeline = probes.unionByName(
        trades.drop("wallet_address"), allowMissingColumns=True
    )
    is_trade = F.col("horizon_minutes").isNull()
    sort_keys = ["micros", "horizon_minutes", "message_id", "id"]
    as_of_prices = OrderedGroups.of(timeline, ["contract_address"], sort_keys).scan(
        later=so_far(LAST, F.when(is_trade, F.struct("micros", "price")))
    )
    ledger_end = ledger.agg(to_epoch_micros(F.max("timestamp"))).scalar()
    bought_at = F.col("micros") - F.col("horizon_minutes").cast("long") * MINUTE
    is_measured = (F.col("later.micros") > bought_at) & (F.col("micros") <= ledger_end)
    multiple = F.when(is_measured, F.col("later.price") / F.col("price")).alias(
        "multiple"
    )
    group_keys = ["wallet_address", "horizon_minutes"]
    multiples = as_of_prices.rows.filter(~is_trade).select(*group_keys, multiple, "id")

    measured_flag = F.col("multiple").isNotNull().cast("int")
    ranked = OrderedGroups.of_result(multiples, group_keys, ["multiple", "id"]).scan(
        rank=so_far(SUM, measured_flag), measured=overall(SUM, measured_flag)
    )
    is_median_row = (2 * F.col("rank") - F.col("measured")).between(0, 2)
    return ranked.rows.groupBy(group_keys).agg(
        F.count("*").alias("buys"),
        F.count("multiple").alias("measured_buys"),
        F.avg(F.when(is_median_row, F.col("multiple"))).alias("median_multiple"),
    )
