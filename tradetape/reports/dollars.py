"""USD reports, using a SOL/USD exchange rate derived from the trades."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradetape.functions.times import HOUR, from_epoch_micros, period_index
from tradetape.functions.trades import is_buy, is_sell
from tradetape.operators.ordered import (
    MAX,
    OrderedGroups,
    group_size_scan,
    row_number,
    so_far,
)
from tradetape.operators.skew import broadcast_if_small
from tradetape.workspace import materialize


def sol_usd_rate(ledger: DataFrame) -> DataFrame:
    """Compute the median SOL/USD rate for every hour the ledger spans, forward-filling gaps."""
    hour = period_index(F.col("timestamp"), HOUR)
    min_hour, max_hour = ledger.agg(F.min(hour), F.max(hour)).first()
    bounds = (0, 0) if min_hour is None else (min_hour, max_hour + 1)
    hours = (
        ledger.sparkSession.range(*bounds)
        .toDF("hour")
        .withColumn("currency", F.lit("USD"))
    )
    observed_rate = F.when(F.col("quotes") > 0, F.struct("hour", "median"))
    hourly_quotes = hours.join(_hourly_median_quotes(ledger), "hour", "left")
    return (
        OrderedGroups.of_result(hourly_quotes, ["currency"], ["hour"])
        .scan(rate=so_far(MAX, observed_rate))
        .rows.select(
            from_epoch_micros(F.col("hour") * HOUR).alias("hour_start"),
            F.coalesce("quotes", F.lit(0)).alias("quotes"),
            F.col("rate.median").alias("usd_per_sol"),
            from_epoch_micros(F.col("rate.hour") * HOUR).alias("rate_hour"),
        )
    )


def wallet_usd_flows(ledger: DataFrame) -> DataFrame:
    """Sum each wallet's buys and sells in USD, estimating missing amounts from the hourly rate."""
    hour = period_index(F.col("hour_start"), HOUR).alias("hour")
    rates = materialize(sol_usd_rate(ledger).select(hour, "usd_per_sol"))
    has_usd = F.col("amount_usd").isNotNull()
    reported = (
        ledger.filter(has_usd)
        .groupBy("wallet_address", "action")
        .agg(F.sum("amount_usd").cast("double").alias("usd"))
    )
    estimated = (
        ledger.filter(~has_usd)
        .groupBy(
            "wallet_address",
            "action",
            period_index(F.col("timestamp"), HOUR).alias("hour"),
        )
        .agg(F.sum("amount_sol").alias("sol"), F.count("*").alias("trades"))
        .join(broadcast_if_small(rates), "hour")
        .withColumn("usd", F.col("sol") * F.col("usd_per_sol"))
    )
    usd, trade_count = F.col("usd"), F.col("trades")
    return (
        reported.unionByName(estimated, allowMissingColumns=True)
        .groupBy("wallet_address")
        .agg(
            F.sum(F.when(is_buy(), usd)).alias("usd_bought"),
            F.sum(F.when(is_sell(), usd)).alias("usd_sold"),
            F.sum(F.when(usd.isNotNull(), trade_count)).alias("estimated_trades"),
            F.sum(F.when(usd.isNull(), trade_count)).alias("unpriced_trades"),
        )
        .fillna(0)
    )


def _hourly_median_quotes(ledger: DataFrame) -> DataFrame:
    """Compute exact hourly median quotes by rank; ``median`` would buffer an hour in one task."""
    quotes = ledger.filter("amount_usd > 0 AND amount_sol > 0").select(
        period_index(F.col("timestamp"), HOUR).alias("hour"),
        F.try_divide(F.col("amount_usd").cast("double"), "amount_sol").alias("quote"),
        F.xxhash64("id").alias("tiebreak"),
    )
    return (
        OrderedGroups.of(quotes, ["hour"], ["quote", "tiebreak"])
        .scan(rank=row_number(), quotes=group_size_scan())
        .rows.filter("2 * rank BETWEEN quotes AND quotes + 2")
        .groupBy("hour", "quotes")
        .agg(F.avg("quote").alias("median"))
    )
