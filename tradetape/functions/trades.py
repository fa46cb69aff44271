"""Shared column expressions and aggregates over ledger rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradetape.functions.numbers import percentage
from tradetape.functions.times import HOUR, period_start
from tradetape.schemas import SOL_TOTAL_TYPE

# Chronological trade order. Null message ids sort first; id is the final, unique tiebreaker.
TRADE_SORT_KEY = ["timestamp", "message_id", "id"]

# A position consists of all trades by one wallet in one token.
POSITION_KEY = ["wallet_address", "contract_address"]


def is_buy() -> Column:
    """Return whether the row is a buy."""
    return F.expr("action = 'BUY'")


def is_sell() -> Column:
    """Return whether the row is a sell."""
    return F.expr("action = 'SELL'")


def is_win() -> Column:
    """Return whether the row is a sell with a positive reported PnL. Never null."""
    return F.expr("action = 'SELL' AND (pnl > 0) IS TRUE")


def is_full_sell() -> Column:
    """Return whether the row sells the entire holding. Never null."""
    return F.expr("action = 'SELL' AND (sold_percent >= 100) IS TRUE")


def signed_sol_amount() -> Column:
    """Return the change in the wallet's SOL balance: positive for a sell, negative for a buy."""
    return F.expr(
        "CASE action WHEN 'SELL' THEN amount_sol WHEN 'BUY' THEN -amount_sol ELSE 0 END"
    )


def trade_hour() -> Column:
    """Return the trade timestamp truncated to the hour."""
    return period_start(F.col("timestamp"), HOUR)


def trade_date() -> Column:
    """Return the UTC date of the trade."""
    return F.col("timestamp").cast("date")


def trade_week() -> Column:
    """Return the start date (Monday) of the trade's week."""
    return F.trunc(trade_date(), "week")


def sum_sol(amount: Column) -> Column:
    """Aggregate: the exact sum of a SOL amount, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(SOL_TOTAL_TYPE)


def sum_sol_if(condition: Column) -> Column:
    """Aggregate: the sum of ``amount_sol`` over rows matching ``condition``."""
    return sum_sol(F.when(condition, F.col("amount_sol")))


def net_sol() -> Column:
    """Aggregate: SOL received minus SOL paid."""
    return sum_sol(signed_sol_amount())


def buy_sell_aggregates() -> list[Column]:
    """Return the ``buys``, ``sells``, ``sol_bought`` and ``sol_sold`` aggregates."""
    return [
        F.count_if(is_buy()).alias("buys"),
        F.count_if(is_sell()).alias("sells"),
        sum_sol_if(is_buy()).alias("sol_bought"),
        sum_sol_if(is_sell()).alias("sol_sold"),
    ]


def latest_trade_struct(*columns: str) -> Column:
    """Aggregate: a struct of the latest trade's sort key and its ``columns``.

    The ``max`` of these structs is also the latest trade, so partial aggregates can be merged.
    """
    return F.max(F.struct(*TRADE_SORT_KEY, *columns))


def net_cash_flow(bought_col: str = "sol_bought", sold_col: str = "sol_sold") -> Column:
    """Return SOL sold minus SOL bought, without accounting for cost basis."""
    return F.col(sold_col) - F.col(bought_col)


def roi(bought_col: str = "sol_bought", sold_col: str = "sol_sold") -> Column:
    """Return net cash flow as a percentage of the amount bought; null if nothing was bought."""
    return percentage(net_cash_flow(bought_col, sold_col), F.col(bought_col))
