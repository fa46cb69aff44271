"""FIFO lot matching and valuation of open lots.

The ledger does not store token quantities, so these reports parse them from the alerts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradetape.functions.alerts import has_sell_headline, extract_token_amount
from tradetape.functions.times import micros_between, round_to_seconds
from tradetape.functions.trades import POSITION_KEY, is_buy, is_sell
from tradetape.ingest.rules import extract_history_trades
from tradetape.operators.ordered import (
    LAST,
    MAX,
    SUM,
    OrderedGroups,
    before,
    overall,
    so_far,
)
from tradetape.operators.rows import top_n_per_group
from tradetape.operators.skew import lookup_join
from tradetape.sources.messages import Channel
from tradetape.workspace import materialize, row_count

_ORDER_COLUMNS = ["timestamp", "message_id"]


def priced_trades(history: DataFrame, channels: Sequence[Channel]) -> DataFrame:
    """Extract trades from the history with their quantity (``tokens``) and unit ``price`` in SOL.

    Both are null if the alert has no positive quantity. An alert with a SELL headline is treated as
    a sell, even if ingest classifies it as a buy. The result is materialized for reuse.
    """
    description = F.col("description")
    parsed_cols = extract_token_amount(description).alias("named"), has_sell_headline(
        description
    ).alias("sells")
    tokens = F.when(F.col("named") > 0, F.col("named"))
    return materialize(
        extract_history_trades(history, channels, *parsed_cols).select(
            *POSITION_KEY,
            *_ORDER_COLUMNS,
            F.when(F.col("sells"), "SELL").otherwise(F.col("action")).alias("action"),
            tokens.alias("tokens"),
            (F.col("amount_sol").cast("double") / tokens).alias("price"),
        )
    )


def fifo_lots(trades: DataFrame) -> DataFrame:
    """Split each buy from :func:`priced_trades` into lots matched to later sells in FIFO order.

    A lot without a sell is still open. Sold tokens with no recorded buy and trades with no quantity
    are excluded; :func:`unrealized_pnl` accounts for both.

    Each buy and sell maps to an interval of the position's cumulative bought quantity, and each
    interval start begins a lot. This finds the lots in one ordered pass, without joining buys to
    sells.
    """
    trade = F.struct(*_ORDER_COLUMNS, "price", "end")
    start = F.col("start")
    buy = F.col("buy")
    sell = F.col("sell")
    intervals = OrderedGroups.of_result(
        _with_quantity_intervals(trades), POSITION_KEY, ["start", "action"]
    ).scan(
        buy=so_far(LAST, F.when(is_buy(), trade)),
        sell=so_far(LAST, F.when(is_sell(), trade)),
        sold_up_to=overall(MAX, F.when(is_sell(), F.col("end"))),
    )

    def build_lot(tokens: Column, matched_sell: Column) -> Column:
        return F.struct(tokens.alias("tokens"), matched_sell.alias("sell"))

    closed_lot = build_lot(
        F.when(sell.isNotNull(), F.least(buy["end"], sell["end"]) - start), sell
    )
    open_lot = build_lot(
        F.when(is_buy(), buy["end"] - F.greatest(start, "sold_up_to")), F.lit(None)
    )
    hold_time = round_to_seconds(micros_between(buy["timestamp"], sell["timestamp"]))
    return (
        intervals.rows.select(
            *POSITION_KEY, buy, F.inline(F.array(closed_lot, open_lot))
        )
        .filter(F.col("tokens") > 0)
        .select(
            *POSITION_KEY,
            buy["message_id"].alias("buy_message_id"),
            sell["message_id"].alias("sell_message_id"),
            buy["timestamp"].alias("bought_at"),
            hold_time.alias("hold_time_seconds"),
            "tokens",
            (F.col("tokens") * buy["price"]).alias("cost_sol"),
            (F.col("tokens") * sell["price"]).alias("proceeds_sol"),
        )
    )


def unrealized_pnl(trades: DataFrame, last_n_trades: int = 3) -> DataFrame:
    """Compute each position's realized PnL on closed lots and unrealized PnL on open lots.

    The cash flow reports treat held tokens as a total loss. Here they are valued at the median
    price of the token's ``last_n_trades`` across all wallets, so a single misparsed amount does not
    determine the price.

    Returns one row for every position. Sales with no known cost basis are excluded from PnL and
    reported in ``unmatched_tokens`` and ``unmatched_sol``. ``unpriced_trades`` counts trades with
    no token quantity.
    """
    priced = trades.filter("tokens > 0")
    newest_first = [F.desc(column) for column in _ORDER_COLUMNS]
    prices = (
        top_n_per_group(
            priced, ["contract_address"], newest_first, last_n_trades, "age"
        )
        .groupBy("contract_address")
        .agg(
            F.median("price").alias("price_sol"), F.max("timestamp").alias("priced_at")
        )
    )
    tokens = F.col("tokens")
    is_open = F.col("sell_message_id").isNull()
    lots_by_position = fifo_lots(trades).groupBy(POSITION_KEY)
    lot_totals = lots_by_position.agg(
        F.sum(F.col("proceeds_sol") - F.col("cost_sol")).alias("realized_sol"),
        F.sum(F.when(is_open, tokens)).alias("tokens_held"),
        F.sum(F.when(is_open, F.col("cost_sol"))).alias("held_cost_sol"),
        F.sum(F.when(~is_open, tokens)).alias("matched_tokens"),
        F.sum("proceeds_sol").alias("matched_sol"),
    )
    trade_totals = trades.groupBy(POSITION_KEY).agg(
        F.sum(F.when(is_sell(), tokens)).alias("tokens_sold"),
        F.sum(F.when(is_sell(), tokens * F.col("price"))).alias("sol_sold"),
        F.count_if(tokens.isNull()).alias("unpriced_trades"),
    )
    positions = materialize(
        trade_totals.join(lot_totals, POSITION_KEY, "left").fillna(0)
    )
    unmatched_tokens = F.col("tokens_sold") - F.col("matched_tokens")
    unmatched_sol = F.when(
        unmatched_tokens > 0, F.col("sol_sold") - F.col("matched_sol")
    ).otherwise(0)
    market_value = F.coalesce(F.col("tokens_held") * F.col("price_sol"), F.lit(0))
    return lookup_join(
        positions, prices, "contract_address", "left", row_count(trades)
    ).select(
        *POSITION_KEY,
        "realized_sol",
        "tokens_held",
        "held_cost_sol",
        "price_sol",
        "priced_at",
        (market_value - F.col("held_cost_sol")).alias("unrealized_sol"),
        "matched_tokens",
        unmatched_tokens.alias("unmatched_tokens"),
        unmatched_sol.alias("unmatched_sol"),
        "unpriced_trades",
    )


def _with_quantity_intervals(trades: DataFrame) -> DataFrame:
    """Add each trade's ``start`` and ``end`` offsets in its position's cumulative buy quantity."""
    tokens = F.col("tokens")
    bought = F.col("bought")
    sold = F.col("sold")
    running_totals = (
        OrderedGroups.of(trades.filter("tokens > 0"), POSITION_KEY, _ORDER_COLUMNS)
        .scan(
            bought=so_far(SUM, F.when(is_buy(), tokens).otherwise(0)),
            sold=so_far(SUM, F.when(is_sell(), tokens).otherwise(0)),
        )
        .scan(oversold=before(MAX, sold - bought))
    )
    # Exclude tokens previously sold in excess of the balance at the time; no buy matches them.
    adjusted_sold = sold - F.greatest("oversold", F.lit(0))
    start = F.when(is_buy(), bought).otherwise(adjusted_sold) - tokens
    bounds = {"start": start, "end": F.least(start + tokens, bought)}
    intervals = running_totals.rows.withColumns(bounds).filter(
        F.col("end") > F.col("start")
    )
    return intervals.select(*POSITION_KEY, *_ORDER_COLUMNS, "action", "price", *bounds)
