"""Backtest the profitability of following wallets with a strong scorecard."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradetape.functions.trades import (
    POSITION_KEY,
    net_cash_flow,
    is_buy,
    is_sell,
    is_win,
    roi,
    buy_sell_aggregates,
    trade_week,
)
from tradetape.reports.wallets import (
    STRONG_MIN_SELLS,
    STRONG_MIN_WIN_RATE,
    is_strong_wallet,
)

_TRACK_RECORD_COLUMNS = ["total_sells", "successful_sells"]
_RESULT_COLUMNS = ["positions", "winning_positions", "sol_bought", "sol_sold"]


def follow_backtest(
    ledger: DataFrame,
    min_sells: int = STRONG_MIN_SELLS,
    min_win_rate: int = STRONG_MIN_WIN_RATE,
) -> DataFrame:
    """Aggregate position results by opening week, for ``followed`` wallets versus the rest.

    This is a walk-forward test of the buy alert rule. To avoid look-ahead bias, a wallet is
    followed in a given week only if its scorecard was strong at the start of that week.
    """
    weekly = (
        _weekly_track_record_deltas(ledger)
        .unionByName(_position_results_by_open_week(ledger), allowMissingColumns=True)
        .groupBy("wallet_address", "week_start")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in _TRACK_RECORD_COLUMNS + _RESULT_COLUMNS
            ]
        )
    )
    # Each window partition has only one row per week.
    wallet_window = Window.partitionBy("wallet_address").orderBy("week_start")
    prior_weeks = wallet_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        weekly.withColumns(
            {name: F.sum(name).over(prior_weeks) for name in _TRACK_RECORD_COLUMNS}
        )
        .fillna(0, _TRACK_RECORD_COLUMNS)
        .filter(F.col("positions") > 0)
        .groupBy(
            "week_start", is_strong_wallet(min_sells, min_win_rate).alias("followed")
        )
        .agg(
            F.count("*").alias("wallets"),
            *[F.sum(name).alias(name) for name in _RESULT_COLUMNS],
        )
        .withColumn("roi_percentage", roi())
    )


def _weekly_track_record_deltas(ledger: DataFrame) -> DataFrame:
    """Return count increments for the week each message first counts as a sell, and as a win."""
    unpivot_expr = f"stack(2, sold, 1, 0, won, 0, 1) AS (week_start, {', '.join(_TRACK_RECORD_COLUMNS)})"
    return (
        ledger.filter(is_sell() & F.col("message_id").isNotNull())
        .groupBy("wallet_address", "message_id")
        .agg(
            F.min(trade_week()).alias("sold"),
            F.min(F.when(is_win(), trade_week())).alias("won"),
        )
        .selectExpr("wallet_address", unpivot_expr)
        .dropna(subset="week_start")
    )


def _position_results_by_open_week(ledger: DataFrame) -> DataFrame:
    """Return each position's lifetime results, attributed to the week of its first buy."""
    return (
        ledger.groupBy(POSITION_KEY)
        .agg(
            F.min(F.when(is_buy(), trade_week())).alias("week_start"),
            *buy_sell_aggregates(),
        )
        .dropna(subset="week_start")
        .withColumns(
            {
                "positions": F.lit(1),
                "winning_positions": (net_cash_flow() > 0).cast("int"),
            }
        )
        .select("wallet_address", "week_start", *_RESULT_COLUMNS)
    )
