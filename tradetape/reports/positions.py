"""PnL by wallet and token: in total, per round trip, and per sell."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tradetape.functions.trades import (
    POSITION_KEY,
    TRADE_SORT_KEY,
    net_cash_flow,
    is_buy,
    is_full_sell,
    is_sell,
    latest_trade_struct,
    net_sol,
    roi,
    buy_sell_aggregates,
)
from tradetape.operators.ordered import SUM, OrderedGroups, before, with_row_number
from tradetape.schemas import SOL_TOTAL_TYPE

# Cost that has decayed by a factor of e to this power is negligible at double precision.
LOG_DECAY_PER_SEGMENT = 50


def position_entries(ledger: DataFrame) -> DataFrame:
    """Return the first buy time (``entered_at``) and ``net_sol`` of each position with a buy."""
    entered_at = F.min(F.when(is_buy(), F.col("timestamp"))).alias("entered_at")
    totals = ledger.groupBy(POSITION_KEY).agg(entered_at, net_sol().alias("net_sol"))
    return totals.filter(F.col("entered_at").isNotNull())


def wallet_token_pnl(ledger: DataFrame) -> DataFrame:
    """Compute each position's net cash flow, ROI and alert-reported PnL, ranked per wallet."""
    reported_pnl = F.sum(F.when(is_sell(), F.col("pnl"))).cast(SOL_TOTAL_TYPE)
    totals = ledger.groupBy(POSITION_KEY).agg(
        latest_trade_struct("ticker")["ticker"].alias("ticker"),
        *buy_sell_aggregates(),
        reported_pnl.alias("reported_pnl"),
    )
    positions = totals.select(
        *totals.columns[:-1],
        net_cash_flow().alias("net_sol"),
        roi().alias("roi_percentage"),
        "reported_pnl",
    )
    order = [-F.col("net_sol"), F.col("contract_address")]
    return with_row_number(positions, "rank_in_wallet", order, ["wallet_address"])


def group_by_round_trip(ledger: DataFrame) -> GroupedData:
    """Group trades by position and ``trip_no``. A full sell is the last trade of its round trip."""
    trades = ledger.select(
        *POSITION_KEY,
        *TRADE_SORT_KEY,
        "action",
        "amount_sol",
        is_full_sell().alias("closes"),
    )
    trip_no = F.coalesce("closed_trips", F.lit(0)) + 1
    return (
        OrderedGroups.of(trades, POSITION_KEY, TRADE_SORT_KEY)
        .scan(closed_trips=before(SUM, F.col("closes").cast("int")))
        .rows.groupBy(*POSITION_KEY, trip_no.alias("trip_no"))
    )


def closed_at() -> Column:
    """Return the full sell time as an aggregate for :func:`group_by_round_trip`; null if open."""
    return F.max(F.when(F.col("closes"), F.col("timestamp"))).alias("closed_at")


def round_trips(ledger: DataFrame) -> DataFrame:
    """Split each position into round trips ending in a full sell; the last may still be open."""
    opened_at = F.min("timestamp").alias("opened_at")
    trips = group_by_round_trip(ledger).agg(
        opened_at, closed_at(), *buy_sell_aggregates()
    )
    return trips.withColumn("net_sol", net_cash_flow())


def cost_basis_pnl(ledger: DataFrame) -> DataFrame:
    """Compute each sell's realized PnL: proceeds minus its share of the position's cost basis.

    Each sell leaves a fraction of the cost basis. With ``decay`` as the running sum of the negative
    logs of those fractions, a buy's remaining cost is ``amount * exp(decay_at_buy - decay_now)``,
    so the cost basis can be computed as a running sum. To keep the exponents small, decay is
    measured within segments (the ``era`` column). A buy contributes to its own segment and the
    next, after which its remaining cost is negligible. A full sell advances two segments, which
    resets the cost basis to exactly 0.
    """
    sold_fraction = F.when(
        is_sell(), F.expr("least(greatest(sold_percent, 0), 100) / 100")
    ).otherwise(0)
    trades = ledger.filter(is_buy() | is_sell()).select(
        *POSITION_KEY,
        *TRADE_SORT_KEY,
        "action",
        "amount_sol",
        "sold_percent",
        "pnl",
        sold_fraction.alias("share"),
    )
    decay_step = F.when(F.col("share") < 1, -F.log(1 - F.col("share"))).otherwise(
        2 * LOG_DECAY_PER_SEGMENT
    )
    # Sum as decimals to avoid losing precision as the cumulative decay grows.
    trades_with_decay = (
        OrderedGroups.of(trades, POSITION_KEY, TRADE_SORT_KEY)
        .scan(decay=before(SUM, decay_step.cast("decimal(24,18)")))
        .rows.fillna(0, ["decay"])
    )

    base_segment = F.expr(f"decay div {LOG_DECAY_PER_SEGMENT}")
    segments = F.when(is_buy(), F.array(base_segment, base_segment + 1)).otherwise(
        F.array(base_segment)
    )
    segment_decay = (F.col("decay") % LOG_DECAY_PER_SEGMENT).cast("double") - (
        F.col("era") - base_segment
    ) * LOG_DECAY_PER_SEGMENT
    scaled = trades_with_decay.withColumn("era", F.explode(segments)).withColumn(
        "scale", F.exp(segment_decay)
    )
    sells = (
        OrderedGroups.of_result(
            scaled.drop("decay"), [*POSITION_KEY, "era"], TRADE_SORT_KEY
        )
        .scan(
            scaled_cost=before(
                SUM, F.when(is_buy(), F.col("amount_sol") * F.col("scale"))
            )
        )
        .rows.filter(is_sell())
    )

    cost_basis = F.coalesce("scaled_cost", F.lit(0.0)) / F.col("scale")
    cost_released = cost_basis * F.col("share")
    realized_pnl = F.when(
        F.col("sold_percent").isNotNull(), F.col("amount_sol") - cost_released
    )
    return sells.select(
        F.col("id").alias("sell_id"),
        *POSITION_KEY,
        cost_released.alias("cost_released"),
        (cost_basis * (1 - F.col("share"))).alias("cost_left"),
        realized_pnl.alias("realized_pnl"),
        F.col("pnl").alias("reported_pnl"),
    )
