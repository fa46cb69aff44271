"""Wallet time series reports: trailing returns, drawdowns, streaks and outlier buys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradetape.functions.times import DAY, micros_to_interval
from tradetape.functions.trades import (
    POSITION_KEY,
    TRADE_SORT_KEY,
    is_buy,
    is_sell,
    is_win,
    signed_sol_amount,
    sum_sol,
    sum_sol_if,
    trade_date,
)
from tradetape.operators.ordered import MAX, SUM, OrderedGroups, row_number, so_far
from tradetape.reports.wallets import HORIZON_DAYS, pnl_columns, roi_columns
from tradetape.schemas import SOL_TOTAL_TYPE


def trailing_history(
    ledger: DataFrame, horizons: Sequence[int] = HORIZON_DAYS
) -> DataFrame:
    """Compute trailing PnL and ROI for each wallet and date with trades in the longest horizon."""
    daily = ledger.groupBy("wallet_address", trade_date().alias("day")).agg(
        sum_sol_if(is_buy()).alias("bought"), sum_sol_if(is_sell()).alias("sold")
    )
    # Both windows have at most one row per wallet and calendar day, regardless of trade count.
    next_active = F.lead("day").over(
        Window.partitionBy("wallet_address").orderBy("day")
    )
    date_window = Window.partitionBy("wallet_address").orderBy("report_date")

    last_day = ledger.agg(F.max("timestamp").cast("date")).scalar()
    end_date = F.least(
        F.date_add("day", max(horizons) - 1), F.date_sub(next_active, 1), last_day
    )
    date_spine = daily.withColumn("until", end_date).withColumn(
        "report_date", F.explode(F.sequence("day", "until"))
    )
    sides = ("bought", "sold")
    is_active = F.col("report_date") == F.col("day")
    running_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cumulative = date_spine.withColumns(
        {
            side: F.sum(F.when(is_active, F.col(side))).over(running_window)
            for side in sides
        }
    )
    # Date gaps only follow a full horizon without trades, so an n-row lag acts as an n-day lag.
    flows = cumulative.withColumns(
        {
            f"{side}_{n}d": F.col(side) - F.lag(side, n, 0).over(date_window)
            for side in sides
            for n in horizons
        }
    )
    return flows.select(
        "wallet_address", "report_date", *pnl_columns(horizons), *roi_columns(horizons)
    )


def wallet_drawdown(ledger: DataFrame) -> DataFrame:
    """Compute each wallet's maximum drawdown in cumulative net SOL flow and required capital."""
    trades = ledger.select(
        "wallet_address", *TRADE_SORT_KEY, signed_sol_amount().alias("flow")
    )
    balances = (
        OrderedGroups.of(trades, ["wallet_address"], TRADE_SORT_KEY)
        .scan(balance=so_far(SUM, F.col("flow")))
        .scan(peak=so_far(MAX, F.greatest("balance", F.lit(0))))
        .rows.withColumn("drawdown", F.col("peak") - F.col("balance"))
    )
    trough = F.min(F.struct((-F.col("drawdown")).alias("depth"), "timestamp"))
    return balances.groupBy("wallet_address").agg(
        sum_sol(F.col("flow")).alias("final_balance"),
        F.max("peak").cast(SOL_TOTAL_TYPE).alias("peak_balance"),
        F.greatest(-F.min("balance"), F.lit(0))
        .cast(SOL_TOTAL_TYPE)
        .alias("capital_needed"),
        F.max("drawdown").cast(SOL_TOTAL_TYPE).alias("max_drawdown"),
        F.when(trough["depth"] < 0, trough["timestamp"]).alias("trough_at"),
    )


def win_streaks(ledger: DataFrame) -> DataFrame:
    """Compute each wallet's longest and current streaks of winning and non-winning sells.

    ``current_streak`` is negative for a non-winning streak.
    """
    sells = ledger.filter(is_sell()).select(
        "wallet_address", *TRADE_SORT_KEY, is_win().alias("won")
    )
    won, length = F.col("won"), F.col("length")
    # Gaps and islands: sells in a streak share the same count of preceding opposite outcomes.
    streak_id = F.when(won, F.col("place") - F.col("wins")).otherwise(F.col("wins"))
    streaks = (
        OrderedGroups.of(sells, ["wallet_address"], TRADE_SORT_KEY)
        .scan(place=row_number(), wins=so_far(SUM, won.cast("int")))
        .rows.groupBy("wallet_address", "won", streak_id.alias("streak"))
        .agg(F.count("*").alias("length"), F.max("place").alias("ends"))
    )
    return streaks.groupBy("wallet_address").agg(
        F.sum(length).alias("sells"),
        F.max(F.when(won, length).otherwise(0)).alias("longest_win_streak"),
        F.max(F.when(won, 0).otherwise(length)).alias("longest_miss_streak"),
        F.max_by(F.when(won, length).otherwise(-length), "ends").alias(
            "current_streak"
        ),
    )


def outsized_buys(
    ledger: DataFrame, days: int = 30, min_baseline_buys: int = 5, factor: int = 5
) -> DataFrame:
    """Return buys exceeding ``factor`` times the wallet's mean buy over the preceding ``days``.

    Each buy expands into three events: compare with the baseline, add to it, and expire from it
    ``days`` later. This makes the baseline a running sum instead of a sliding window frame.
    """
    ts = F.col("timestamp")
    amount = F.col("amount_sol")
    event_specs = [(ts, 0), (ts, 1), (ts + micros_to_interval(days * DAY), -1)]
    events = [
        F.struct(
            event_time.alias("at"),
            F.lit(phase).alias("phase"),
            F.lit(weight).alias("weight"),
        )
        for phase, (event_time, weight) in enumerate(event_specs)
    ]
    is_probe = F.col("weight") == 0
    timeline = (
        ledger.filter(is_buy())
        .select("*", F.inline(F.array(*events)))
        .select(
            "wallet_address",
            "at",
            "phase",
            "weight",
            "amount_sol",
            F.xxhash64("id").alias("tiebreak"),
            F.when(is_probe, F.struct("id", "contract_address")).alias("buy"),
        )
    )
    baseline_count = F.col("baseline_buys")
    baseline_total = F.col("baseline_sol")
    baseline_mean = baseline_total.cast("double") / baseline_count
    return (
        OrderedGroups.of(timeline, ["wallet_address"], ["at", "phase", "tiebreak"])
        .scan(
            baseline_buys=so_far(SUM, F.col("weight")),
            baseline_sol=so_far(SUM, F.col("weight").cast("decimal(1,0)") * amount),
        )
        .rows.filter(
            is_probe & (baseline_count >= min_baseline_buys) & (baseline_total > 0)
        )
        .filter(amount * baseline_count > baseline_total * factor)
        .select("*", "buy.*")
        .select(
            "id",
            *POSITION_KEY,
            F.col("at").alias("timestamp"),
            "amount_sol",
            "baseline_buys",
            baseline_mean.alias("baseline_mean_sol"),
            (amount / baseline_mean).alias("size_ratio"),
        )
    )
