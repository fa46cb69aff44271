"""Approximate reports with known error bounds, using bounded-size sketches over all rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradetape.functions.times import round_to_seconds
from tradetape.functions.trades import POSITION_KEY, trade_date, trade_week
from tradetape.operators.ordered import SUM, OrderedGroups, overall, so_far
from tradetape.operators.pairs import tiled_join
from tradetape.reports.holds import position_timelines
from tradetape.reports.wallets import HORIZON_DAYS
from tradetape.workspace import materialize

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
# Quantiles have a relative rank error of about 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# A frequent-items sketch of this size overcounts by at most 0.03% of its input rows.
MAX_TRACKED_TOKENS = 10_000
# A position's first buys and last sells, up to twice this many, are not downsampled.
EXACT_RANKS = 128


def approx_active_wallets(
    ledger: DataFrame, horizons: Sequence[int] = HORIZON_DAYS
) -> DataFrame:
    """Estimate distinct wallets and tokens over trailing windows by merging daily HLL sketches."""
    columns_by_metric = {"wallets": "wallet_address", "contracts": "contract_address"}
    daily_sketches = ledger.groupBy(trade_date().alias("day")).agg(
        F.count("*").alias("trades"),
        *[
            F.hll_sketch_agg(c, HLL_LG_CONFIG_K).alias(name)
            for name, c in columns_by_metric.items()
        ],
    )
    age = F.col("age")
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(F.when(age < n, F.col(name)))).alias(
            f"{name}_{n}d"
        )
        for name in columns_by_metric
        for n in horizons
    ]
    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(horizons) - 1)))
        )
        .groupBy(F.date_add("day", age).alias("report_date"))
        .agg(F.sum(F.when(age == 0, F.col("trades"))).alias("trades"), *estimates)
        .filter(F.col("trades").isNotNull())
    )


def approx_trade_size_quantiles(
    ledger: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate trade size quantiles per week and side. Each quantile is an observed amount."""
    quantiles = F.percentile_approx(
        "amount_sol", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return ledger.groupBy(trade_week().alias("week_start"), "action").agg(
        F.count("*").alias("trades"),
        F.min("amount_sol").alias("min_sol"),
        F.max("amount_sol").alias("max_sol"),
        *[quantiles[index].alias(f"p{p}_sol") for index, p in enumerate(percentiles)],
    )


def approx_trending_tokens(ledger: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find tokens with at least ``min_share`` of a week's trades; may include some just below."""
    cutoff = 0.9 * min_share
    max_candidates = int(1.25 / cutoff)
    top_tokens = F.expr(
        f"approx_top_k(contract_address, {max_candidates}, {MAX_TRACKED_TOKENS})"
    )
    return (
        ledger.groupBy(trade_week().alias("week_start"))
        .agg(F.count("*").alias("week_trades"), top_tokens.alias("frequent"))
        .select("*", F.inline("frequent").alias("contract_address", "estimated_trades"))
        .filter(F.col("estimated_trades") >= cutoff * F.col("week_trades"))
        .select("week_start", "contract_address", "week_trades", "estimated_trades")
    )


def approx_hold_quantiles(
    ledger: DataFrame, percentiles: Sequence[int] = (10, 50, 90)
) -> DataFrame:
    """Estimate each token's hold time quantiles over all buy-sell pairs, within 0.8% rank error.

    Pairs that exceed a given hold time match a position's earliest buys to its latest sells, so
    buys are ranked oldest first and sells newest first. Consecutive ranks are bucketed, and each
    bucket is represented by its middle trade, weighted by bucket size. A bucket's size is at most
    1/128 of its rank, which bounds the error of each such pair count to 1/256 per side and leaves
    only a few thousand trades to join, even for the largest position. The result is deterministic,
    and ``pairs`` is exact.
    """
    is_buy = F.col("is_buy")
    timeline = position_timelines(ledger).scan(
        buys=so_far(SUM, is_buy.cast("int")),
        sells=so_far(SUM, (~is_buy).cast("int")),
        all_sells=overall(SUM, (~is_buy).cast("int")),
    )
    bucket_size_expr = f"shiftleft(1L, length(bin(rank div {EXACT_RANKS})) - 1)"
    trades = materialize(
        timeline.rows.withColumn(
            "rank", F.expr("IF(is_buy, buys, all_sells - sells + 1)")
        )
        .withColumn("weight", F.expr(bucket_size_expr))
        .select(*POSITION_KEY, "micros", "is_buy", "buys", "rank", "weight")
    )
    pair_counts = (
        trades.filter(~is_buy)
        .groupBy("contract_address")
        .agg(F.sum("buys").alias("exact"))
    )

    bucket_midpoints = trades.filter("rank % weight = weight div 2")
    trade = F.struct("micros", "rank", "weight")
    buys = bucket_midpoints.filter(is_buy).select(*POSITION_KEY, trade.alias("buy"))
    sells = bucket_midpoints.filter(~is_buy).select(*POSITION_KEY, trade.alias("sell"))
    hold_micros = F.col("sell.micros") - F.col("buy.micros")
    histogram = (
        tiled_join(buys, sells, POSITION_KEY)
        .filter(hold_micros > 0)
        .groupBy("contract_address", round_to_seconds(hold_micros).alias("seconds"))
        .agg(
            F.sum(F.col("buy.weight").cast("double") * F.col("sell.weight")).alias(
                "weight"
            )
        )
    )
    tail_weight = F.col("total") - F.col("reached")
    quantiles = [
        F.min(
            F.when(100 * tail_weight <= (100.0 - p) * F.col("pairs"), F.col("seconds"))
        )
        for p in percentiles
    ]
    counts = histogram.unionByName(pair_counts, allowMissingColumns=True)
    return (
        OrderedGroups.of_result(counts, ["contract_address"], ["seconds"])
        .scan(
            reached=so_far(SUM, F.col("weight")),
            total=overall(SUM, F.col("weight")),
            pairs=overall(SUM, F.col("exact")),
        )
        .rows.filter(F.col("seconds").isNotNull())
        .groupBy("contract_address", "pairs")
        .agg(
            *[
                value.alias(f"p{p}_seconds")
                for p, value in zip(percentiles, quantiles, strict=True)
            ]
        )
    )
