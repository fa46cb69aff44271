"""The three wallet reports: the all-time scorecard, trailing PnL and trailing ROI.

Gain, PnL and ROI are based on cash flow: SOL received from sells versus SOL spent on buys. Only
the win rate uses the profit reported in the alerts.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradetape.functions.numbers import percentage, rounded_ratio, round_two_places
from tradetape.functions.times import (
    to_epoch_micros,
    from_epoch_micros,
    to_naive_utc,
    time_literal,
)
from tradetape.functions.trades import (
    POSITION_KEY,
    TRADE_SORT_KEY,
    net_cash_flow,
    is_buy,
    is_sell,
    is_win,
    latest_trade_struct,
    roi,
    buy_sell_aggregates,
    sum_sol_if,
)
from tradetape.operators.ordered import with_sorted_row_number
from tradetape.operators.skew import can_broadcast, lookup_join
from tradetape.workspace import materialize, get_observed_metrics, row_count

HORIZON_DAYS = (1, 7, 30)

# Minimum sell count and win rate (in percent) for a wallet to qualify as strong.
STRONG_MIN_SELLS = 10
STRONG_MIN_WIN_RATE = 60


def wallet_totals(ledger: DataFrame, *measures: Column) -> DataFrame:
    """Aggregate additive ``measures`` (sums, counts) per wallet, with its latest ``wallet_alias``.

    Aggregating a string column would force a sort of the whole ledger, so rows are first
    hash-aggregated by wallet and alias, keeping each alias's latest timestamp. The full trade sort
    key is looked up only to break ties for wallets with multiple aliases at their latest timestamp.
    """
    by_alias = ledger.groupBy("wallet_address", "wallet_alias").agg(
        to_epoch_micros(F.max("timestamp")).alias("last_at"), *measures
    )
    sums = [F.sum(c.name).cast(c.dataType).alias(c.name) for c in by_alias.schema[3:]]
    max_alias = F.max(F.struct("last_at", "wallet_alias"))["wallet_alias"]
    min_alias = F.min(F.struct(-F.col("last_at"), "wallet_alias"))["wallet_alias"]
    totals = materialize(
        by_alias.groupBy("wallet_address").agg(
            max_alias.alias("wallet_alias"),
            *sums,
            F.when(max_alias != min_alias, from_epoch_micros(F.max("last_at"))).alias(
                "tied_at"
            ),
        ),
        ties=F.count("tied_at"),
    )
    if not (tie_count := get_observed_metrics(totals)["ties"]):
        return totals.drop("tied_at")
    ties = totals.selectExpr("wallet_address", "tied_at AS timestamp").dropna()
    aliases = ledger.select("wallet_address", "wallet_alias", *TRADE_SORT_KEY)
    resolved_aliases = (
        lookup_join(aliases, ties, ties.columns, "semi", tie_count)
        .groupBy("wallet_address")
        .agg(latest_trade_struct("wallet_alias")["wallet_alias"].alias("settled"))
    )
    return (
        lookup_join(totals, resolved_aliases, "wallet_address", "left", tie_count)
        .withColumn("wallet_alias", F.coalesce("settled", "wallet_alias"))
        .drop("tied_at", "settled")
    )


def latest_aliases(ledger: DataFrame) -> DataFrame:
    """Return the latest alias for each wallet."""
    return wallet_totals(ledger)


def attach_alias(rows: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add the latest ``wallet_alias`` to ``rows``, joining on ``wallet_address``.

    If ``rows`` is small enough to broadcast, such as a leaderboard, the ledger is filtered to
    its wallets before aggregation.
    """
    rows = materialize(rows)
    if can_broadcast(rows.sparkSession, row_count(rows)):
        wallet_keys = F.broadcast(rows.select("wallet_address"))
        ledger = ledger.join(wallet_keys, "wallet_address", "left_semi")
    return lookup_join(rows, latest_aliases(ledger), "wallet_address", "left")


def rank_wallets(report: DataFrame, metric: str) -> DataFrame:
    """Sort by ``metric`` descending (nulls first), then by address, and add ``sort_position``."""
    return with_sorted_row_number(
        report, "sort_position", [-F.col(metric), F.col("wallet_address")]
    )


def wallet_sell_stats(ledger: DataFrame) -> DataFrame:
    """Count distinct sell messages, winning sell messages and tokens sold per wallet with sells."""
    # Grouping sets deduplicate sell messages and tokens, so plain counts give distinct counts.
    grouping_sets = [["wallet_address", "message_id"], POSITION_KEY]
    return (
        ledger.filter(is_sell())
        .withColumn("won", is_win())
        .groupingSets(grouping_sets, *POSITION_KEY, "message_id")
        .agg(F.bool_or("won").alias("won"))
        .groupBy("wallet_address")
        .agg(
            F.count(F.when(F.col("won"), F.col("message_id"))).alias(
                "successful_sells"
            ),
            F.count("message_id").alias("total_sells"),
            F.count("contract_address").alias("total_contracts_traded"),
        )
    )


def side_totals(ledger: DataFrame) -> DataFrame:
    """Return each wallet's latest alias, buy and sell counts, and exact SOL totals per side."""
    return wallet_totals(ledger, *buy_sell_aggregates())


def scorecard_totals(ledger: DataFrame) -> DataFrame:
    """Join :func:`side_totals` with :func:`wallet_sell_stats`, keeping only wallets with sells."""
    return side_totals(ledger).join(wallet_sell_stats(ledger), "wallet_address")


def win_rate() -> Column:
    """Compute the ``win_rate`` percentage from the counts in :func:`wallet_sell_stats`."""
    return percentage(F.col("successful_sells"), F.col("total_sells")).alias("win_rate")


def is_strong_wallet(
    min_sells: int = STRONG_MIN_SELLS, min_win_rate: int = STRONG_MIN_WIN_RATE
) -> Column:
    """Check :func:`wallet_sell_stats` against the minimum sell count and win rate. Never null."""
    return (F.col("total_sells") >= min_sells) & (
        F.coalesce(win_rate(), F.lit(0)) >= min_win_rate
    )


def strong_wallets(
    ledger: DataFrame,
    min_sells: int = STRONG_MIN_SELLS,
    min_win_rate: int = STRONG_MIN_WIN_RATE,
) -> DataFrame:
    """Return wallets that meet both thresholds, with their ``total_sells`` and ``win_rate``."""
    qualifying = wallet_sell_stats(ledger).filter(
        is_strong_wallet(min_sells, min_win_rate)
    )
    return qualifying.select("wallet_address", "total_sells", win_rate())


def scorecard_from_totals(totals: DataFrame) -> DataFrame:
    """Derive the scorecard columns from the output of :func:`scorecard_totals`."""
    mean_buy = rounded_ratio(F.col("sol_bought"), F.greatest("buys", F.lit(1)))
    return totals.select(
        "wallet_address",
        "wallet_alias",
        "successful_sells",
        "total_sells",
        win_rate(),
        mean_buy.alias("avg_buy_amount_sol"),
        round_two_places(F.col("sol_bought")).alias("total_sol_bought"),
        round_two_places(F.col("sol_sold")).alias("total_sol_sold"),
        round_two_places(net_cash_flow()).alias("total_sol_gain"),
        "total_contracts_traded",
        roi().alias("roi_percentage"),
    )


def wallet_scorecard(ledger: DataFrame) -> DataFrame:
    """Compute all-time win rate, volumes, gain and ROI for wallets with sells, ranked by ROI."""
    return _build_ranked_scorecard(scorecard_totals(ledger))


def in_horizon(days: int, as_of: datetime) -> Column:
    """Check that ``timestamp`` is at or after ``as_of`` minus ``days`` * 24h (no upper bound)."""
    return F.col("timestamp") >= time_literal(as_of - timedelta(days=days))


def trailing_flows(
    ledger: DataFrame,
    as_of: datetime | None = None,
    horizons: Sequence[int] = HORIZON_DAYS,
) -> DataFrame:
    """Return the latest alias, ``bought_<N>d`` and ``sold_<N>d`` for every wallet in the ledger."""
    return wallet_totals(ledger, *_trailing_sums(as_of, horizons))


def pnl_columns(horizons: Sequence[int] = HORIZON_DAYS) -> list[Column]:
    """Build the ``pnl_<N>d`` columns from the sums in :func:`trailing_flows`."""
    return [
        round_two_places(net_cash_flow(f"bought_{n}d", f"sold_{n}d")).alias(f"pnl_{n}d")
        for n in horizons
    ]


def roi_columns(horizons: Sequence[int] = HORIZON_DAYS) -> list[Column]:
    """Build the ``roi_<N>d`` columns from the sums in :func:`trailing_flows`."""
    return [roi(f"bought_{n}d", f"sold_{n}d").alias(f"roi_{n}d") for n in horizons]


def trailing_pnl(
    ledger: DataFrame,
    as_of: datetime | None = None,
    horizons: Sequence[int] = HORIZON_DAYS,
) -> DataFrame:
    """Compute each wallet's trailing net SOL flow relative to ``as_of``, which defaults to now.

    Wallets are ranked on the longest horizon.
    """
    return _build_ranked_trailing_report(
        trailing_flows(ledger, as_of, horizons), "pnl", horizons
    )


def trailing_roi(
    ledger: DataFrame,
    as_of: datetime | None = None,
    horizons: Sequence[int] = HORIZON_DAYS,
) -> DataFrame:
    """Compute :func:`trailing_pnl` as a percentage of the buy volume in each horizon."""
    return _build_ranked_trailing_report(
        trailing_flows(ledger, as_of, horizons), "roi", horizons
    )


def wallet_reports(
    ledger: DataFrame,
    as_of: datetime | None = None,
    horizons: Sequence[int] = HORIZON_DAYS,
) -> dict[str, DataFrame]:
    """Return all three reports keyed by name, sharing one aggregation of aliases and sums."""
    totals = wallet_totals(
        ledger, *buy_sell_aggregates(), *_trailing_sums(as_of, horizons)
    )
    return {
        "wallet_scorecard": _build_ranked_scorecard(
            totals.join(wallet_sell_stats(ledger), "wallet_address")
        ),
        "trailing_pnl": _build_ranked_trailing_report(totals, "pnl", horizons),
        "trailing_roi": _build_ranked_trailing_report(totals, "roi", horizons),
    }


def _trailing_sums(as_of: datetime | None, horizons: Sequence[int]) -> list[Column]:
    as_of = to_naive_utc(as_of)
    return [
        sum_sol_if(in_horizon(days, as_of) & is_side).alias(f"{side}_{days}d")
        for days in horizons
        for side, is_side in (("bought", is_buy()), ("sold", is_sell()))
    ]


def _build_ranked_scorecard(totals: DataFrame) -> DataFrame:
    return rank_wallets(scorecard_from_totals(totals), "roi_percentage")


def _build_ranked_trailing_report(
    flows: DataFrame, metric: str, horizons: Sequence[int]
) -> DataFrame:
    columns = {"pnl": pnl_columns, "roi": roi_columns}[metric](horizons)
    report = flows.select("wallet_address", "wallet_alias", *columns)
    return rank_wallets(report, f"{metric}_{max(horizons)}d")
